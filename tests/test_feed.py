import pytest

from roadwatch.plans import feed
from roadwatch.schema import LINES_SCHEMA
from roadwatch.sources.feed import read_feed_lines, write_feed_files
from roadwatch.sources.tables import lines_in
from tests.conftest import bag, duck, same_as_sql

# Made-up lines for the test: one per rule of the line format.
LINES = [
    ("0,1,95,0,1,0,0,10", True),
    ("0,1,95,0,1,0,0,10,junk", True),
    ("0,1,95,0,1,0,0,10,", True),
    ("+0,01,95,0,1,0,0,-10", True),
    ("0,1,127,0,7,0,0,10", True),
    ("0,1,95,0,1,0,0,10,\r", True),
    ("0,1,95,0,1,0,0", False),
    ("0, 1,95,0,1,0,0,10", False),
    ("0,,95,0,1,0,0,10", False),
    ("0,1,95.0,0,1,0,0,10", False),
    ("2147483648,1,95,0,1,0,0,10", False),
    ("-2147483649,1,95,0,1,0,0,10", False),
    ("0,1,95,0,x,0,0,10", False),
    ("Time,VID,Spd,XWay,Lane,Dir,Seg,Pos", False),
    ("﻿time,vid,spd,xway,lane,dir,seg,pos", False),
    ("", False),
    ("   ", False),
    ("0,1,95,0,1,0,0,10\r", False),
    ("0;1;95;0;1;0;0;10", False),
    ("0\t1\t95\t0\t1\t0\t0\t10", False),
    ("０,1,95,0,1,0,0,10", False),
    ("0,١,95,0,1,0,0,10", False),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(i, i % 3, text) for i, (text, _) in enumerate(LINES)], LINES_SCHEMA)


def test_line_rules(lines):
    got = {r.line_id: r.valid for r in feed.validate_report_lines(lines).collect()}
    assert got == {i: ok for i, (_, ok) in enumerate(LINES)}


def test_parse_and_quarantine_partition_the_lines(lines):
    parsed = {r.line_id: r for r in feed.parse_report_lines(lines).collect()}
    quarantined = {r.line_id: r for r in feed.quarantine_report_lines(lines).collect()}
    assert set(parsed) | set(quarantined) == set(range(len(LINES)))
    assert not set(parsed) & set(quarantined)
    assert (parsed[3].time, parsed[3].vid, parsed[3].pos) == (0, 1, -10)
    assert all(q.reason for q in quarantined.values())
    assert quarantined[15].line == "" and quarantined[17].line.endswith("\r")


def test_strict_parse_fails_on_any_invalid_line(spark, lines):
    with pytest.raises(Exception, match="invalid report line"):
        feed.parse_reports_strict(lines).count()
    good = lines.where("line_id < 6")
    assert feed.parse_reports_strict(good).count() == 6


def test_strict_parse_writes_nothing(spark, lines, scratch):
    out = f"{scratch}/strict"
    with pytest.raises(Exception):
        feed.parse_reports_strict(lines).write.parquet(out)
    import os

    assert not os.path.exists(out) or not [f for f in os.listdir(out) if f.endswith(".parquet")]


def test_ingest_replaces_outputs(spark, lines, scratch):
    for _ in range(2):
        feed.ingest_report_lines(lines, f"{scratch}/reports", f"{scratch}/quarantine")
    assert spark.read.parquet(f"{scratch}/reports").count() == sum(ok for _, ok in LINES)
    assert spark.read.parquet(f"{scratch}/quarantine").count() == sum(not ok for _, ok in LINES)


def test_feed_files_round_trip(spark, lines, scratch):
    write_feed_files(lines, f"{scratch}/feed")
    got = bag((r.batch_no, r.value) for r in read_feed_lines(spark, f"{scratch}/feed").collect())
    assert got == bag((i % 3, text) for i, (text, _) in enumerate(LINES))


def test_feed_files_round_trip_table(spark, tables, scratch):
    source = lines_in(spark, tables)
    write_feed_files(source, f"{scratch}/feed")
    got = bag((r.batch_no, r.value) for r in read_feed_lines(spark, f"{scratch}/feed").collect())
    assert got == bag((r.batch_no, r.line) for r in source.collect())


@pytest.mark.parametrize("name", ["sf", "odd"])
def test_feed_audits_match_sql(spark, tables, odd_tables, name):
    folder = tables if name == "sf" else odd_tables
    con = duck(folder)
    source = lines_in(spark, folder)
    same_as_sql(feed.validate_report_lines(source), con, feed.VALIDATE_REPORT_LINES_SQL)
    same_as_sql(feed.parse_report_lines(source), con, feed.INGEST_REPORTS_SQL)
    same_as_sql(feed.feed_batch_stats(source), con, feed.FEED_BATCH_STATS_SQL)
    same_as_sql(feed.repeated_report_lines(source), con, feed.REPEATED_REPORT_LINES_SQL)
    same_as_sql(feed.out_of_order_reports(source), con, feed.OUT_OF_ORDER_REPORTS_SQL)
    same_as_sql(feed.late_zone_reports(source), con, feed.LATE_ZONE_REPORTS_SQL)
