"""The fine ledger and the notices against plain restatements of their rules."""

import pytest
from pyspark.sql import functions as F

from roadwatch.plans import fine_ledger
from roadwatch.plans.archive import latest_reports
from roadwatch.plans.average_speed import avg_speed_fines
from roadwatch.plans.feed import parse_report_lines
from roadwatch.plans.notices import fine_notices, read_fine_notices, write_fine_notices
from roadwatch.plans.speeding import speed_fines
from roadwatch.schema import LINES_SCHEMA
from roadwatch.sources.tables import lines_in
from tests.conftest import bag
from tests.test_average_speed import A, E


def fines_after(reports, newest):
    """Fines of the trips that have closed, trip by trip."""
    drives = {}
    for r in reports:
        drives.setdefault((r.vid, r.xway, r.dir), []).append((r.time, r.pos, r.seg))
    for key, points in drives.items():
        trip = []
        for point in [*sorted(points), (float("inf"), 0, 0)]:
            if trip and point[0] - trip[-1][0] > 31:
                low = min((pos, time, seg) for time, pos, seg in trip)
                high = min((-pos, time, seg) for time, pos, seg in trip)
                way, seconds = -high[0] - low[0], abs(high[1] - low[1])
                mph = way / seconds * 2.236936292054402 if seconds else float("inf") if way else 0
                if trip[-1][0] + 31 < newest and (low[2], high[2]) == (52, 56) and mph > 60:
                    times = (low[1], high[1]) if key[2] == 0 else (high[1], low[1])
                    yield (*times, *key, mph)
                trip = []
            trip.append(point)


def expected_changes(lines):
    reports = parse_report_lines(lines).where("seg between 52 and 56").collect()
    batches = sorted(r[0] for r in lines.select("batch_no").distinct().collect())
    before, changes = set(), []
    for batch in batches:
        there = [r for r in reports if r.batch_no <= batch]
        newest = float("inf") if batch == batches[-1] else max((r.time for r in there), default=0)
        now = set(fines_after(there, newest))
        changes += [(batch, "issued", *f) for f in now - before] + [(batch, "withdrawn", *f) for f in before - now]
        before = now
    return bag(changes)


@pytest.mark.parametrize("cuts", [[], [60, 60, 61, 130]])
def test_changes_equal_a_new_count_after_each_batch(spark, tables, scratch, cuts):
    lines = lines_in(spark, tables)
    for cut in cuts:
        fine_ledger.take_in(lines.where(F.col("batch_no") <= cut), scratch)
    fine_ledger.take_in(lines, scratch, end_of_feed=True)
    expected = expected_changes(lines)
    assert bag(fine_ledger.fine_changes(spark, scratch).collect()) == expected
    assert any(change[1] == "withdrawn" for change in expected)
    assert bag(fine_ledger.standing_fines(spark, scratch).collect()) == bag(avg_speed_fines(parse_report_lines(lines)).collect())
    fine_ledger.take_in(lines, scratch)  # nothing new
    with pytest.raises(ValueError, match="has ended"):
        fine_ledger.take_in(lines.withColumn("batch_no", F.col("batch_no") + 1000), scratch)


def test_a_run_that_broke_off_changes_nothing(spark, scratch, monkeypatch):
    # Made-up lines: a vehicle crosses the zone, another follows later, and a late report lies before the first.
    rows = [(0, f"0,1,99,0,1,0,52,{A}"), (0, f"30,1,99,0,1,0,56,{E}"), (1, "500,2,50,0,1,0,53,280000"), (2, f"20,1,99,0,1,0,51,{A}"), (2, "-5,1,0,0,1,0,53,274000"), (3, "bad")]
    lines = spark.createDataFrame([(i, batch, line) for i, (batch, line) in enumerate(rows)], LINES_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", lambda *args, **kwargs: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            fine_ledger.take_in(lines, scratch)
    fine_ledger.take_in(lines.limit(0), scratch)
    for batch in range(4):
        fine_ledger.take_in(lines.where(F.col("batch_no") == batch), scratch)
    fine_ledger.take_in(lines.limit(0), scratch, end_of_feed=True)
    got = [(r.batch_no, r.change, r.time1, r.time2) for r in fine_ledger.fine_changes(spark, scratch).collect()]
    # The late report moves the trip's lowest position out of the first segment.
    assert sorted(got) == [(1, "issued", 0, 30), (2, "withdrawn", 0, 30)]


def test_notices_hold_every_fine_once(spark, tables, scratch):
    lines = lines_in(spark, tables)
    write_fine_notices(lines, scratch)
    write_fine_notices(lines.union(lines), scratch)
    got = read_fine_notices(spark, scratch).collect()
    reports = latest_reports(parse_report_lines(lines)).where("vid <> 0")
    fines = [("speed_fines", "max_spd", (r.vid, r.xway, r.dir), r.time, r.time, r.spd) for r in speed_fines(reports).collect()]
    fines += [("avg_speed_fines", "max_avg_spd", (r.vid, r.xway, r.dir), r.time1, r.time2, r.avg_spd) for r in avg_speed_fines(reports).collect()]
    notices = {}
    for n in got:
        notices.setdefault((n.vid, n.xway, n.dir), []).append(n)
    held = {}
    for count, top, key, *times, speed in fines:
        (notice,) = [n for n in notices[key] if n.start_time <= min(times) and max(times) <= n.end_time]
        held.setdefault((notice, count, top), []).append(speed)
    for notice in got:
        for count, top in (("speed_fines", "max_spd"), ("avg_speed_fines", "max_avg_spd")):
            speeds = held.get((notice, count, top), [])
            assert (notice[count], notice[top]) == (len(speeds), max(speeds, default=None))
    assert fines and spark.read.parquet(f"{scratch}/unaddressed").where("vid <> 0").isEmpty()
    assert not spark.read.parquet(f"{scratch}/rejected").isEmpty()
    assert fine_notices(reports.limit(0)).isEmpty()
