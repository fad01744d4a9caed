"""Vehicles in traffic: speeds beside those around them, congestion tolls, and travel times."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.speed import MPS_TO_MPH
from roadwatch.operators.sequences import gap_sessions
from roadwatch.plans.accidents import accidents
from roadwatch.session import ship_package

# Reference SQL over a `position_reports` view, for tests.
VEHICLE_SPEED_VS_TRAFFIC_SQL = """
WITH r AS (SELECT *, FLOOR(time / 60) AS m FROM position_reports WHERE spd > 0),
c AS (SELECT xway, dir, seg, m, COUNT(*) AS n, SUM(spd) AS s FROM r GROUP BY ALL),
v AS (SELECT xway, dir, seg, m, vid, COUNT(*) AS n, SUM(spd) AS s FROM r GROUP BY ALL),
a AS (SELECT r.vid, r.spd, (c.s - v.s)::DOUBLE / (c.n - v.n) AS around
      FROM r JOIN c USING (xway, dir, seg, m) JOIN v USING (xway, dir, seg, m, vid) WHERE c.n > v.n)
SELECT vid, COUNT(*) AS compared_reports, AVG(spd) AS mean_spd, AVG(around) AS traffic_spd,
       COUNT(*) FILTER (WHERE spd > around + 20) AS fast_reports
FROM a GROUP BY vid
"""

VEHICLE_TOLLS_SQL = """
WITH o AS (
  SELECT vid, xway, dir, seg, time,
         CASE WHEN time - LAG(time) OVER (PARTITION BY vid, xway, dir, seg ORDER BY time) <= 120 THEN 0 ELSE 1 END AS opens
  FROM position_reports),
visits AS (SELECT vid, xway, dir, seg, FLOOR(time / 60) AS m FROM o WHERE opens = 1),
busy AS (SELECT xway, dir, seg, FLOOR(time / 60) AS m, COUNT(DISTINCT vid) AS n FROM position_reports GROUP BY ALL),
stops AS (
  SELECT xway, dir, seg, time, LAG(time, 3) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time) AS time1
  FROM position_reports WHERE spd = 0),
crashes AS (SELECT DISTINCT xway, dir, seg, FLOOR(time / 60) AS m FROM stops WHERE time1 IS NOT NULL),
judged AS (
  SELECT v.vid, COALESCE(b.n, 0) AS n,
         EXISTS (SELECT 1 FROM crashes c WHERE c.xway = v.xway AND c.dir = v.dir AND c.m = v.m - 1
                 AND CASE WHEN v.dir = 0 THEN c.seg - v.seg ELSE v.seg - c.seg END BETWEEN 0 AND 4) AS crash
  FROM visits v LEFT JOIN busy b ON b.xway = v.xway AND b.dir = v.dir AND b.seg = v.seg AND b.m = v.m - 1)
SELECT vid, COUNT(*) AS visits, COUNT(*) FILTER (WHERE n > 5 AND NOT crash) AS tolled_visits,
       COUNT(*) FILTER (WHERE n > 5 AND crash) AS exempt_visits,
       CAST(COALESCE(SUM(2 * (n - 5) * (n - 5)) FILTER (WHERE n > 5 AND NOT crash), 0) AS BIGINT) AS toll
FROM judged GROUP BY vid
"""

ROUTE_TRAVEL_TIMES_SQL = f"""
WITH RECURSIVE v AS (
  SELECT xway, dir, seg, CAST(FLOOR(time / 900) AS INT) AS quarter, AVG(spd) AS mph
  FROM position_reports GROUP BY ALL HAVING AVG(spd) > 0),
drives AS (
  SELECT xway, dir, quarter AS depart_quarter, seg AS from_seg, seg AS to_seg, 5280 / mph * {MPS_TO_MPH} AS travel_s FROM v
  UNION ALL
  SELECT d.xway, d.dir, d.depart_quarter, d.from_seg, v.seg, d.travel_s + 5280 / v.mph * {MPS_TO_MPH}
  FROM drives d JOIN v ON v.xway = d.xway AND v.dir = d.dir AND v.seg = d.to_seg + CASE WHEN d.dir = 0 THEN 1 ELSE -1 END
   AND v.quarter = FLOOR((900 * d.depart_quarter + d.travel_s) / 900))
SELECT * FROM drives
"""

PLACE = ["xway", "dir", "seg"]

# A visit to a segment ends where a vehicle is not heard of for longer than this.
VISIT_GAP_SECONDS = 120
# Vehicles in a segment within a minute from which on it is free of charge.
FREE_VEHICLES = 5
# An accident in the segment or so many segments ahead makes a visit free.
SEGMENTS_AHEAD = 4

# The vehicles that report from a segment within a minute are shared out to so many tasks.
SHARES = 4

SEGMENT_METRES = 5280
# Speeds of a segment are averaged over a quarter of an hour.
QUARTER_SECONDS = 900


def _minute(time: Column | str) -> Column:
    return F.floor(F.col(time) / 60) if isinstance(time, str) else F.floor(time / 60)


def vehicle_speed_vs_traffic(reports: DataFrame, fast_mph: int = 20) -> DataFrame:
    """Compare each vehicle's speed with that of the other vehicles around it.

    The traffic around a moving report is all moving reports of other vehicles
    in the same segment, direction and minute. Per vehicle with any: compared
    reports, their mean speed, the mean speed of the traffic around them, and
    the reports more than ``fast_mph`` above it.

    Reports are shuffled once, by place and minute. There they are sorted by
    vehicle and meet the totals of their place, so no pairs of reports are formed,
    and nothing has to be held of a place but the reports of one vehicle. Each
    minute is split in ``SHARES`` by vehicle, so that a place from which very many
    report at once does not end up in one task.
    """
    moving = reports.where(F.col("spd") > 0)
    first_share = _minute("time") * SHARES
    everyone = moving.groupBy(*PLACE, first_share.alias("first")).agg(F.count("*").alias("all_n"), F.sum("spd").alias("all_total"))
    everyone = everyone.withColumn("share", F.explode(F.sequence(F.col("first"), F.col("first") + SHARES - 1)))
    moving = moving.select(*PLACE, (first_share + F.pmod(F.hash("vid"), F.lit(SHARES))).alias("share"), "vid", "spd")
    cell = [*PLACE, "share"]
    by_speed = Window.partitionBy(*cell, "vid").orderBy("spd")
    own = by_speed.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    vehicles = moving.repartition(*cell).withColumns(
        {"n": F.count("*").over(own), "total": F.sum("spd").over(own), "row": F.row_number().over(by_speed)}
    )
    around = vehicles.join(everyone, cell).where("all_n > n").select(
        "vid", "spd", "n", "row", (F.col("all_n") - F.col("n")).alias("others"), (F.col("all_total") - F.col("total")).alias("others_total")
    )
    # In whole numbers, so that exactly fast_mph above the mean is not counted.
    fast = (F.col("spd") - fast_mph) * F.col("others") > F.col("others_total")
    # Once for all reports of a vehicle in a place and minute. Summed as decimals, so that the last digits do not depend on the order of rows.
    traffic = F.when(F.col("row") == 1, F.col("n") * F.col("others_total") / F.col("others")).cast("decimal(28,14)")
    return around.groupBy("vid").agg(
        F.count("*").alias("compared_reports"),
        (F.sum("spd") / F.count("*")).alias("mean_spd"),
        (F.sum(traffic).cast("double") / F.count("*")).alias("traffic_spd"),
        F.count_if(fast).alias("fast_reports"),
    )


def vehicle_tolls(reports: DataFrame) -> DataFrame:
    """Bill every vehicle for the congested segments it drove through.

    A visit to a segment costs 2 (n - 5)**2 if n > 5 vehicles reported from
    there in the minute before it began. It is free of charge if an accident was
    reported in that minute from the segment or up to four segments ahead.
    Per vehicle: visits, visits with a toll, exempt visits and the sum of tolls.
    """
    points = reports.groupBy("vid", *PLACE, "time").agg(F.count("*").alias("reports"))
    visits = gap_sessions(points, ["vid", *PLACE], VISIT_GAP_SECONDS).select(
        "vid", *PLACE, (_minute("start_time") - 1).alias("minute")
    )
    busy = (
        reports.select(*PLACE, _minute("time").alias("minute"), "vid").distinct()
        .groupBy(*PLACE, "minute").agg(F.count("*").alias("vehicles")).where(F.col("vehicles") > FREE_VEHICLES)
    )
    behind = F.when(F.col("dir") == 0, -1).otherwise(1)
    free = (
        accidents(reports).select("xway", "dir", "seg", _minute("time2").alias("minute")).distinct()
        .withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS_AHEAD))))
        .select("xway", "dir", (F.col("seg") + behind * F.col("back")).alias("seg"), "minute", F.lit(True).alias("exempt")).distinct()
    )
    place = [*PLACE, "minute"]
    judged = visits.join(busy.join(free, place, "left"), place, "left")
    over = F.col("vehicles") - FREE_VEHICLES
    exempt, tolled = F.col("exempt").isNotNull(), F.col("vehicles").isNotNull() & F.col("exempt").isNull()
    return judged.groupBy("vid").agg(
        F.count("*").alias("visits"),
        F.count_if(tolled).alias("tolled_visits"),
        F.count_if(exempt).alias("exempt_visits"),
        F.sum(F.when(tolled, 2 * over * over).otherwise(0)).alias("toll"),
    )


def route_travel_times(reports: DataFrame) -> DataFrame:
    """Expected seconds between any two segments of a highway, for each quarter-hour of departure.

    A drive begins with the quarter and passes each segment at the mean speed
    reported there in the quarter in which it arrives. It ends before the first
    segment that has no such speed, or a mean of 0. ``travel_s`` includes both
    the first and the last segment.

    Reports shrink to one mean for each segment and quarter. All drives from one
    segment advance together through the means of their road, about 150 KB for a
    day of 100 segments; work and memory grow with the time span, not faster.
    """
    ship_package(reports.sparkSession)
    sign = F.when(F.col("dir") == 0, F.lit(1)).otherwise(F.lit(-1))
    means = (
        reports.groupBy(*PLACE, F.floor(F.col("time") / QUARTER_SECONDS).cast("int").alias("quarter"))
        .agg(F.avg("spd").alias("mph")).where("mph > 0")
        .withColumn("way", sign * F.col("seg"))  # grows in driving direction
    )
    roads = means.groupBy("xway", "dir").agg(F.array_sort(F.collect_list(F.struct("way", "quarter", "mph"))).alias("road"))
    starts = roads.select("*", F.explode(F.array_distinct("road.way")).alias("start")).repartition("xway", "dir", "start")
    starts = starts.select("xway", "dir", "start", F.col("road.way").alias("ways"), F.col("road.quarter").alias("quarters"), F.col("road.mph").alias("mphs"))
    drives = starts.mapInArrow(_drives, "xway int, dir int, depart_quarter int, start int, way int, travel_s double")
    return drives.select(
        "xway", "dir", "depart_quarter", (sign * F.col("start")).alias("from_seg"), (sign * F.col("way")).alias("to_seg"), "travel_s"
    )


def _drives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drives of every quarter from one segment of a road, as far as they get."""
    for batch in batches:
        for row in range(len(batch)):
            xway, direction, start = (batch.column(c)[row].as_py() for c in range(3))
            ways, quarters, mphs = (batch.column(c)[row].values.to_numpy() for c in range(3, 6))
            keys = (ways.astype(np.int64) << 32) + quarters
            depart = quarters[ways == start].astype(np.int64)
            travel = np.zeros(len(depart))
            for way in range(start, int(ways[-1]) + 1):
                now = np.floor((QUARTER_SECONDS * depart + travel) / QUARTER_SECONDS).astype(np.int64)
                at = np.minimum(np.searchsorted(keys, (way << 32) + now), len(keys) - 1)
                there = keys[at] == (way << 32) + now
                depart, travel = depart[there], travel[there] + SEGMENT_METRES / mphs[at[there]] * MPS_TO_MPH
                if not len(depart):
                    break
                same = [np.full(len(depart), v, np.int32) for v in (xway, direction, start, way)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (same[0], same[1], depart.astype(np.int32), same[2], same[3], travel)],
                    names=["xway", "dir", "depart_quarter", "start", "way", "travel_s"],
                )
