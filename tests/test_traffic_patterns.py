"""Jams, joint accidents, vehicles that travel together, and warnings on live reports."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.plans import accidents, congestion, traffic
from roadwatch.plans.drivers import unusual_drivers
from roadwatch.plans.shared_id import unregistered_vehicle_trips
from roadwatch.schema import REPORT_SCHEMA
from roadwatch.sources.feed import read_lines
from roadwatch.sources.tables import reports_in
from roadwatch.streaming import warnings
from tests.conftest import  reports_df

# Reference SQL over a `position_reports` view.
ACCIDENT_WARNINGS_SQL = f"""
WITH a AS ({accidents.ACCIDENTS_SQL})
SELECT r.vid, r.xway, r.dir, a.seg AS accident_seg, MIN(r.time) AS warn_time
FROM position_reports r JOIN a ON a.xway = r.xway AND a.dir = r.dir AND a.vid <> r.vid
 AND r.time BETWEEN a.time2 AND a.time2 + 60
 AND CASE WHEN r.dir = 0 THEN a.seg - r.seg ELSE r.seg - a.seg END BETWEEN 0 AND 4
GROUP BY ALL
"""

SILENT_VEHICLES_SQL = """
WITH t AS (SELECT vid, time, BOOL_OR(COALESCE(lane = 4, FALSE)) AS gone, MIN((xway, dir, pos, seg)) AS place
           FROM position_reports GROUP BY vid, time),
n AS (SELECT *, LEAD(time) OVER (PARTITION BY vid ORDER BY time) AS next,
             (SELECT MAX(time) FROM position_reports) AS latest FROM t)
SELECT vid, time AS last_time, place[1] AS xway, place[2] AS dir, place[4] AS seg, place[3] AS pos
FROM n WHERE NOT gone AND COALESCE(next > time + 120, TRUE) AND latest > time + 120
"""


def jams(con):
    """Flood fill over the congested cells."""
    cells = {tuple(cell): set(vids) for *cell, vids in con.execute(congestion.CONGESTED_CELLS_SQL).fetchall()}
    left = set(cells)
    while left:
        jam = todo = {left.pop()}
        while todo:
            around = {(x, d, seg + i, minute + j) for x, d, seg, minute in todo for i in (-1, 0, 1) for j in (-1, 0, 1)}
            todo = around & left
            left -= todo
            jam = jam | todo
        xway, direction, segs, minutes = zip(*jam)
        start = min(minutes)
        vehicles = set().union(*(cells[c] for c in jam))
        yield xway[0], direction[0], start, min(c[2] for c in jam if c[3] == start), max(minutes), min(segs), max(segs), len(jam), len(vehicles)


def distances(rows):
    """Reports and distance of each vehicle, tried at every speed."""
    here, own = {}, {}
    for _, vid, spd, xway, _, way, seg, _ in rows:
        if spd is not None:
            here.setdefault((xway, way, seg), []).append(spd)
            own.setdefault(vid, []).append((spd, (xway, way, seg)))
    usual = {place: np.sort(speeds) for place, speeds in here.items()}
    tried = np.unique([s for speeds in here.values() for s in speeds])
    share = {place: np.searchsorted(speeds, tried, side="right") / len(speeds) for place, speeds in usual.items()}
    for vid, seen in own.items():
        mine = np.searchsorted(np.sort([s for s, _ in seen]), tried, side="right") / len(seen)
        yield vid, (len(seen), np.abs(mine - np.mean([share[place] for _, place in seen], axis=0)).max())


@pytest.mark.parametrize("folder, faster", [("sf0.001", 0), ("sf0.001", 1000), ("odd", 0)])
def test_unusual_drivers(spark, data_root, folder, faster):
    reports = reports_in(spark, os.path.join(data_root, folder)).withColumn("spd", F.col("spd") + faster)
    got = {r.vid: (r.reports, r.distance) for r in unusual_drivers(reports).collect()}
    expected = dict(distances([tuple(r) for r in reports.collect()]))
    assert got.keys() == expected.keys()
    assert all(got[v][0] == n and got[v][1] == pytest.approx(d, abs=1e-6) for v, (n, d) in expected.items())
    assert unusual_drivers(reports.limit(0)).isEmpty()


def stop(vid, first, last, pos, seg=3):
    """Made-up reports of a vehicle that stands at a place."""
    return [(t, vid, 0, 0, 1, 0, seg, pos) for t in (first, first, last, last)]


def test_joint_accidents_by_hand(spark):
    rows = stop(1, 0, 100, 5) + stop(2, 100, 200, 9) + stop(3, 201, 300, 7)  # the third comes when the second has gone
    rows += stop(4, 250, 260, 1) + stop(5, 261, 400, 2)  # adjoins: others change, two still stand
    rows += stop(0, 1000, 1100, 4) + stop(0, 1050, 1060, 6) + stop(8, 2000, 2100, 1) + stop(8, 2000, 2100, 2)
    got = {tuple(r)[3:] for r in accidents.multi_vehicle_accidents(reports_df(spark, rows)).collect()}
    assert got == {(100, 100, 2), (250, 300, 3), (1050, 1060, 2)}


def test_a_jam_grows_around_a_corner(spark):
    slow = lambda seg, minute, vids=(1, 2): [(60 * minute, v, 10, 0, 1, 0, seg, 1) for v in vids]
    rows = slow(5, 0) + slow(6, 1, (3, 4)) + slow(4, 2) + slow(5, 2) + slow(20, 2) + slow(8, 0, (1,)) + slow(7, 5)
    got = {tuple(r)[2:] for r in congestion.congestion_episodes(reports_df(spark, rows)).collect()}
    assert got == {(0, 5, 2, 4, 6, 4, 4), (2, 20, 2, 20, 20, 1, 2), (5, 7, 5, 7, 7, 1, 2)}


def test_a_month_of_travel_times(spark):
    """Every quarter-hour of 30 days; with speeds that never change, so are the times."""
    days = spark.range(30 * 96 * 40).selectExpr(
        "cast(id div 40 * 900 as int) time", "1 vid", "60 spd", "0 xway", "1 lane", "0 dir", "cast(id % 40 as int) seg", "0 pos"
    )
    got = traffic.route_travel_times(days).selectExpr("count(*) n", "max(travel_s / (to_seg - from_seg + 1)) high", "min(travel_s / (to_seg - from_seg + 1)) low").first()
    one = 5280 / 60 * 3600 / 1609.344
    assert got.high == pytest.approx(one) and got.low == pytest.approx(one)
    assert got.n > 30 * 96 * 40 * 41 / 2 * 0.98  # drives of the last hours end with the reports


def test_glitched_speeds_of_the_shared_id(spark):
    rows = [(t, 0, 2147483647, 0, 1, 0, 3, 16000) for t in range(0, 120, 30)]
    assert unregistered_vehicle_trips(reports_df(spark, rows)).count() == 4


@pytest.mark.parametrize("lines", [["0,1,95,0,1,0,0,10"], ["a", "", "b\r", "é" * 500]])
def test_compressed_files_keep_their_lines(spark, scratch, lines):
    frame = spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1)
    frame.write.option("lineSep", "\n").option("compression", "gzip").text(f"{scratch}/feed")
    assert [r.value for r in read_lines(spark, f"{scratch}/feed").collect()] == lines


def test_first_meetings_with_many_alerts():
    near = np.array([(t, v) for t in range(0, 200, 7) for v in (1, 2, 3)])
    alerts = np.array([(50, 1), (55, 1), (90, 2)])
    expected = {v: min(t for t, w in near if w == v and any(a <= t <= a + 60 and u != v for a, u in alerts)) for v in (1, 2, 3)}
    assert dict(zip(*(a.tolist() for a in warnings.first_meetings(near, alerts)))) == expected
    crowd = np.stack([np.zeros(200_000, int), np.arange(200_000)], axis=1)  # as many alerts as vehicles, all in one second
    assert len(warnings.first_meetings(crowd, crowd)[0]) == 200_000
