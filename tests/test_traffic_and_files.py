"""Hand-made rows for traffic reports, exact text reading, the job's plain
files, and values at the ends of the integer range. All inputs are made up."""

import os

import pytest

from roadwatch.plans import accidents, feed, job, quality, speeding, traffic
from roadwatch.plans.summaries import vehicle_violation_summary
from roadwatch.schema import LINES_SCHEMA
from roadwatch.sources.feed import read_lines
from roadwatch.sources.tables import reports_in
from tests.conftest import bag, duck, reports_df, rows_shuffled, same_as_sql

MAX = 2147483647


def test_speed_beside_traffic(spark):
    # Segment 3, minute 1: vehicle 1 twice, 2 once, 0 twice; vehicle 9 is alone in segment 4.
    rows = [(60, 1, 80, 0, 1, 0, 3, 1), (90, 1, 60, 0, 1, 0, 3, 1), (70, 2, 50, 0, 1, 0, 3, 1), (71, 0, 40, 0, 1, 0, 3, 1),
            (72, 0, 60, 0, 1, 0, 3, 1), (73, 5, None, 0, 1, 0, 3, 1), (74, 6, 0, 0, 1, 0, 3, 1), (60, 9, 99, 0, 1, 0, 4, 1)]
    got = {r.vid: tuple(r)[1:] for r in traffic.vehicle_speed_vs_traffic(reports_df(spark, rows)).collect()}
    # Around 1: (50 + 40 + 60) / 3 = 50; 80 is 30 above, 60 is 10 above.
    assert got == {1: (2, 70.0, 50.0, 1), 2: (1, 50.0, 60.0, 0), 0: (2, 50.0, 190 / 3, 0)}
    exactly = [(60, 1, 70, 0, 1, 0, 3, 1), (61, 2, 50, 0, 1, 0, 3, 1)]
    assert {r.vid: r.fast_reports for r in traffic.vehicle_speed_vs_traffic(reports_df(spark, exactly)).collect()} == {1: 0, 2: 0}


def test_reports_beside_traffic_are_shuffled_once(spark):
    """Made-up crowd in one segment, with copies and reports without an id, which count as one vehicle."""
    seen = [(60 * m + s, v or None, 40 + (v * m + s) % 50) for m in range(40) for v in range(50) for s in (5, 20, 35)]
    seen[:50] = seen[:1] * 50
    beside = traffic.vehicle_speed_vs_traffic(reports_df(spark, [(t, v, spd, 0, 1, 0, 3, 1) for t, v, spd in seen]))
    expected = {}
    for minute in range(40):
        there = [(v, spd) for t, v, spd in seen if t // 60 == minute]
        for v, spd in there:
            others = [s for u, s in there if u != v]
            expected.setdefault(v, []).append((spd, sum(others) / len(others), spd - 20 > sum(others) / len(others)))
    got = {r.vid: tuple(r)[1:] for r in beside.collect()}
    assert got.keys() == expected.keys()
    for v, rows in expected.items():
        spd, around, fast = map(sum, zip(*rows))
        assert got[v] == pytest.approx((len(rows), spd / len(rows), around / len(rows), fast), rel=1e-12)
    assert rows_shuffled(beside) < 1.3 * len(seen)


def test_tolls(spark):
    crowd = [(t, v, 30, 0, 1, d, 10, v) for v in range(10, 17) for t, d in ((65, 0), (65, 1))]  # seven vehicles in minute 1
    stop = [(t, 50, 0, 0, 1, 1, 6, 5) for t in (10, 40, 70, 100)]  # an accident four segments ahead westbound
    visits = [(120, 1, 30, 0, 1, 0, 10, 9), (240, 1, 30, 0, 1, 0, 10, 9), (361, 1, 30, 0, 1, 0, 10, 9), (130, 2, None, 0, 1, 1, 10, 9)]
    got = {r.vid: tuple(r)[1:] for r in traffic.vehicle_tolls(reports_df(spark, crowd + stop + visits * 2)).collect()}
    assert got[1] == (2, 1, 0, 8)  # 2 * (7 - 5)**2; 361 s begins a second visit
    assert got[2] == (1, 0, 1, 0)
    assert got[50] == (1, 0, 0, 0) and got[10] == (2, 0, 0, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_traffic_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    # Means depend on the order of summation in their last digits.
    expected = {r[0]: r[1:] for r in duck(tables).execute(traffic.VEHICLE_SPEED_VS_TRAFFIC_SQL).fetchall()}
    got = {r[0]: r[1:] for r in traffic.vehicle_speed_vs_traffic(reports_in(spark, tables)).collect()}
    assert got.keys() == expected.keys() and all(got[v] == pytest.approx(expected[v], rel=1e-12) for v in got)
    same_as_sql(traffic.vehicle_tolls(reports_in(spark, tables)), duck(tables), traffic.VEHICLE_TOLLS_SQL)
    assert same_as_sql(traffic.route_travel_times(reports_in(spark, tables)), duck(tables), traffic.ROUTE_TRAVEL_TIMES_SQL)


def test_travel_times(spark):
    # Westbound from segment 5: 10 mph, then 20 mph after the quarter has changed; segment 3 stands still.
    rows = [(0, 1, 10, 0, 1, 1, 5, 1), (9, 2, None, 0, 1, 1, 5, 1), (899, 1, 99, 0, 1, 1, 4, 1), (900, 1, 15, 0, 1, 1, 4, 1),
            (950, 0, 25, 0, 1, 1, 4, 1), (1800, 1, 0, 0, 1, 1, 3, 1), (0, 1, 50, 0, 1, 1, 1, 1)]
    got = {tuple(r)[2:5]: r.travel_s for r in traffic.route_travel_times(reports_df(spark, rows)).collect()}
    at = {mph: 5280 / mph * 3600 / 1609.344 for mph in (10, 20, 50, 99)}
    assert got == pytest.approx({(0, 5, 5): at[10], (0, 5, 4): at[10] + at[20], (0, 4, 4): at[99], (1, 4, 4): at[20], (0, 1, 1): at[50]})


def test_small_reports_by_hand(spark):
    # A null speed, a repeated row, vehicle 0 and a tie.
    rows = [(0, 0, 95, 0, 1, 0, 3, 16000)] * 2 + [(30, 0, None, 0, 1, 0, 3, 16010), (3600, 7, 91, 0, None, 0, 3, 16020), (3601, 8, 99, 0, 1, 0, 3, 16020)]
    rows += [(t, 9, 0, 1, 1, 1, 4, 21200) for t in (0, 30, 60, 90, 90)]
    reports = reports_df(spark, rows)
    assert bag(speeding.speeders_per_hour(reports).select("xway", "hour", "fines", "vehicles").collect()) == bag([(0, 0, 2, 1), (0, 1, 2, 2)])
    duplicates = {(r.time, r.vid): r.copies for r in quality.duplicate_reports(reports).collect()}
    assert duplicates == {(0, 0): 2, (90, 9): 2}
    minutes = {(r.xway, r.minute): (r.reports, r.vehicles, r.avg_spd) for r in quality.segment_minute_stats(reports).collect()}
    assert minutes == {(0, 0): (3, 1, 95.0), (0, 60): (2, 2, 95.0), (1, 0): (2, 1, 0.0), (1, 1): (3, 1, 0.0)}
    incident = accidents.accident_incidents(reports).collect()
    assert [(r.vid, r.first_time, r.alert_time, r.last_time, r.stopped_reports, r.alerts) for r in incident] == [(9, 0, 90, 90, 5, 2)]
    spots = accidents.accident_hotspots(reports).collect()
    assert [(r.seg, r.incidents, r.vehicles, r.alerts, r.rank) for r in spots] == [(4, 1, 1, 2, 1)]
    fines = {r.vid: r.speed_fines for r in vehicle_violation_summary(reports).collect() if r.speed_fines}
    assert fines == {0: 2, 7: 1, 8: 1}


def test_stop_rule_does_not_depend_on_reused_shuffles(spark, tables):
    rows = bag(accidents.accidents_consecutive(reports_in(spark, tables)).collect())
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert bag(accidents.accidents_consecutive(reports_in(spark, tables)).collect()) == rows
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_reports_at_the_ends_of_the_integer_range(spark, scratch):
    lines = [(1, 0, f"{MAX},1,70,0,1,0,56,{MAX}"), (2, 0, f"{MAX - 30},1,70,0,1,0,52,0"), (3, 0, f"{-MAX - 1},2,70,0,1,0,52,{-MAX - 1}")]
    spark.createDataFrame(lines, LINES_SCHEMA).write.parquet(f"{scratch}/lines")
    got = {r.report: r.rows for r in job.run_telematics_job(spark, f"{scratch}/lines", f"{scratch}/out").collect()}
    assert got == {"speedfines": 0, "avgspeedfines": 1, "accidents": 0, "rejected": 0}


def test_strict_parsing_returns_nothing_from_an_invalid_table(spark):
    lines = [(i, 0, "0,1,95,0,1,0,0,10") for i in range(50)]
    assert feed.parse_reports_strict(spark.createDataFrame(lines, LINES_SCHEMA)).count() == 50
    with pytest.raises(ValueError, match="invalid report line 99: oops"):
        feed.parse_reports_strict(spark.createDataFrame([*lines, (99, 0, "oops")], LINES_SCHEMA)).take(1)


MARKED = b"\xef\xbb\xbf0,1,95,0,1,0,0,10\n"


@pytest.mark.parametrize("streaming", [False, True])
def test_text_lines_keep_every_byte(spark, scratch, streaming):
    files = {"a": MARKED + b"x\r\n\n" * 400 + b"last", "b": b"plain\n" * 300, "c": b"\xef\xbb\xbf\n", "d": b"no end", "e": b"\xef\xbb\xbfno end", "f": b""}
    os.makedirs(f"{scratch}/in", exist_ok=True)
    for name, content in files.items():
        with open(f"{scratch}/in/{name}.txt", "wb") as file:
            file.write(content)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")  # several tasks for a file
    try:
        lines = read_lines(spark, f"{scratch}/in", streaming=streaming)
        if streaming:
            query = lines.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
            query.trigger(availableNow=True).start().awaitTermination()
            lines = spark.read.parquet(f"{scratch}/out")
        got = bag((os.path.basename(r.source)[0], r.value) for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [(n, line.decode()) for n, c in files.items() for line in c.removesuffix(b"\n").split(b"\n") if c]
    assert got == bag(expected)


def test_job_writes_three_plain_files(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/feed.txt", "wb") as file:
        file.write(MARKED + b"30,2,95,0,1,0,0,10\n" * 2 + b"oops\n")
    for _ in range(2):
        assert job.main(["job", f"{scratch}/in", f"{scratch}/out", "--text", "--files"]) == 0
    names = [n for n in os.listdir(f"{scratch}/out") if not n.startswith(".")]
    assert sorted(names) == ["accidents.csv", "avgspeedfines.csv", "speedfines.csv"]
    rows = job.read_report_files(spark, f"{scratch}/out").collect()
    assert [(r.file, r.time1, r.vid, r.spd, r.pos) for r in rows] == [("speedfines.csv", 30, 2, 95, None)] * 2
    rejected = {r.line for r in spark.read.parquet(f"{scratch}/out-rejected").collect()}
    assert rejected == {MARKED.decode().rstrip("\n"), "oops"}  # the byte-order mark makes the first line invalid
