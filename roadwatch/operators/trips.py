"""Trips: gap-separated sessions of one vehicle on one highway and direction.

A trip is cut wherever consecutive report times differ by more than the gap
(31 s: a report exactly 31 s after the last joins, 32 s splits). Every query
here pre-aggregates reports to one point per (vehicle, highway, direction,
time) and merges points into trips with :func:`gap_sessions`, so copies of
reports and hot vehicle ids stay cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.packing import high_of, low_of, pack
from roadwatch.functions.speed import average_speed_mph, ordered_times
from roadwatch.operators.filters import ZONE_FIRST_SEG, ZONE_LAST_SEG, zone_reports
from roadwatch.operators.sequences import gap_sessions
from roadwatch.schema import TRIP_KEYS

TRIP_GAP_SECONDS = 31
ZONE_LIMIT_MPH = 60


def trip_sql(source: str, keys: str, gap: int = TRIP_GAP_SECONDS) -> str:
    """SQL numbering the trips (``sid``) of ``source`` per ``keys``, written with
    LAG and a running sum so that it checks the session operators independently.
    Peers in time share a running sum, so copies of a report stay together."""
    return f"""
marked AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY {keys} ORDER BY time) > {gap}
                 THEN 1 ELSE 0 END AS opens
  FROM {source}),
numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY {keys} ORDER BY time) AS sid FROM marked)"""


def trip_endpoint_sql(source: str, keys: str) -> str:
    """SQL of the trips of ``source`` with their endpoints and speed (``ends``)."""
    return f"""{trip_sql(source, keys)},
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {keys}, sid ORDER BY pos, time, seg) AS r_lo,
            ROW_NUMBER() OVER (PARTITION BY {keys}, sid ORDER BY pos DESC, time, seg) AS r_hi,
            MIN(time) OVER (PARTITION BY {keys}, sid) AS start_time,
            MAX(time) OVER (PARTITION BY {keys}, sid) AS end_time
  FROM numbered),
ends AS (
  SELECT lo.*, lo.time AS lo_time, lo.seg AS lo_seg, lo.pos AS lo_pos,
         hi.time AS hi_time, hi.seg AS hi_seg, hi.pos AS hi_pos,
         CASE WHEN hi.time = lo.time AND hi.pos <> lo.pos THEN CAST('Infinity' AS DOUBLE)
              WHEN hi.time = lo.time THEN CAST('NaN' AS DOUBLE)
              ELSE CAST(ABS(hi.pos - lo.pos) AS DOUBLE) / ABS(hi.time - lo.time) * 2.236936292054402e0
         END AS avg_spd
  FROM ranked lo JOIN ranked hi USING ({keys}, sid)
  WHERE lo.r_lo = 1 AND hi.r_hi = 1)"""


ZONE_TRIPS_CTE = trip_endpoint_sql("(SELECT * FROM position_reports WHERE seg BETWEEN 52 AND 56)", "vid, xway, dir")

# Reference SQL over a `position_reports` view, for tests.
TRIP_SESSIONS_SQL = f"""
WITH {trip_sql("position_reports", "vid, xway, dir")}
SELECT vid, xway, dir, MIN(time) AS start_time, MAX(time) AS end_time, COUNT(*) AS reports
FROM numbered GROUP BY vid, xway, dir, sid
"""

TRIP_SUMMARY_SQL = f"""
WITH {trip_sql("position_reports", "vid, xway, dir")}
SELECT vid, xway, dir, MIN(time) AS start_time, MAX(time) AS end_time, COUNT(*) AS reports,
       MIN(pos) AS min_pos, MAX(pos) AS max_pos, MAX(spd) AS max_spd,
       COUNT(*) FILTER (WHERE spd = 0) AS stopped_reports
FROM numbered GROUP BY vid, xway, dir, sid
"""

TRIP_ENDPOINTS_SQL = f"""
WITH {ZONE_TRIPS_CTE}
SELECT vid, xway, dir, start_time, end_time, lo_time, lo_seg, lo_pos, hi_time, hi_seg, hi_pos FROM ends
"""

TRIP_SPEEDS_SQL = f"""
WITH {ZONE_TRIPS_CTE}
SELECT vid, xway, dir, start_time, lo_time, hi_time, lo_seg, hi_seg, avg_spd FROM ends
"""

ZONE_VIOLATIONS_SQL = f"""
WITH {ZONE_TRIPS_CTE}
SELECT vid, xway, dir, start_time,
       CASE WHEN dir = 0 THEN lo_time ELSE hi_time END AS time1,
       CASE WHEN dir = 0 THEN hi_time ELSE lo_time END AS time2, avg_spd
FROM ends WHERE lo_seg = 52 AND hi_seg = 56 AND NOT isnan(avg_spd) AND avg_spd > 60
"""


def trip_sessions(reports: DataFrame, gap: int = TRIP_GAP_SECONDS, keys: Sequence[str] = TRIP_KEYS) -> DataFrame:
    """One row per trip: keys, start_time, end_time, reports (copies counted)."""
    keys = list(keys)
    points = reports.groupBy(*keys, "time").agg(F.count(F.lit(1)).alias("reports"))
    sessions = gap_sessions(points, keys, gap, [("reports", "sum")])
    return sessions.select(*keys, "start_time", "end_time", "reports")


def trip_summary(reports: DataFrame, gap: int = TRIP_GAP_SECONDS, keys: Sequence[str] = TRIP_KEYS) -> DataFrame:
    """Per trip: time span, reports, position range, top speed and stopped reports."""
    keys = list(keys)
    points = reports.groupBy(*keys, "time").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
        F.max("spd").alias("max_spd"),
        F.count(F.when(F.col("spd") == 0, True)).alias("stopped_reports"),
    )
    merge = [("reports", "sum"), ("min_pos", "min"), ("max_pos", "max"), ("max_spd", "max"), ("stopped_reports", "sum")]
    sessions = gap_sessions(points, keys, gap, merge)
    return sessions.select(
        *keys, "start_time", "end_time", "reports", "min_pos", "max_pos", "max_spd", "stopped_reports"
    )


def endpoint_points(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One point per (keys, time) with its lowest and highest report.

    At one time the lowest report has the least pos, then the least seg; the
    highest has the greatest pos, then the least seg. ``_lo_ord`` and
    ``_hi_ord`` pack (pos, time) and (~pos, time) so that ``min`` over points
    picks the earliest report at the extreme position.
    """
    keys = list(keys)
    points = reports.groupBy(*keys, "time").agg(
        F.min(pack(F.col("pos"), F.col("seg"))).alias("_lo"),
        F.min(pack(F.bitwise_not(F.col("pos")), F.col("seg"))).alias("_hi"),
    )
    lo_pos = high_of(F.col("_lo")).cast("int")
    hi_not_pos = high_of(F.col("_hi")).cast("int")
    return points.select(
        *keys,
        "time",
        pack(lo_pos, F.col("time")).alias("_lo_ord"),
        low_of(F.col("_lo")).alias("lo_seg"),
        pack(hi_not_pos, F.col("time")).alias("_hi_ord"),
        low_of(F.col("_hi")).alias("hi_seg"),
    )


ENDPOINT_MERGE = [
    ("lo_seg", "min_by", "_lo_ord"),
    ("hi_seg", "min_by", "_hi_ord"),
    ("_lo_ord", "min"),
    ("_hi_ord", "min"),
]


def unpack_endpoints(sessions: DataFrame) -> DataFrame:
    """Decode the packed endpoint keys into lo_/hi_ time and pos columns."""
    return (
        sessions.withColumn("lo_pos", high_of(F.col("_lo_ord")).cast("int"))
        .withColumn("lo_time", low_of(F.col("_lo_ord")))
        .withColumn("hi_pos", F.bitwise_not(high_of(F.col("_hi_ord")).cast("int")))
        .withColumn("hi_time", low_of(F.col("_hi_ord")))
        .drop("_lo_ord", "_hi_ord")
    )


def trip_endpoints(
    reports: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    gap: int = TRIP_GAP_SECONDS,
    keys: Sequence[str] = TRIP_KEYS,
) -> DataFrame:
    """Per trip through the zone: its span and its lowest and highest report.

    Ties at either end go to the earliest time, then the least segment.
    """
    keys = list(keys)
    points = endpoint_points(zone_reports(reports, first_seg, last_seg), keys)
    sessions = unpack_endpoints(gap_sessions(points, keys, gap, ENDPOINT_MERGE))
    return sessions.select(
        *keys, "start_time", "end_time", "lo_time", "lo_seg", "lo_pos", "hi_time", "hi_seg", "hi_pos"
    )


def with_trip_speed(trips: DataFrame) -> DataFrame:
    """Add ``avg_spd`` in mph from a trip's lowest and highest report."""
    speed = average_speed_mph(F.col("lo_pos"), F.col("hi_pos"), F.col("lo_time"), F.col("hi_time"))
    return trips.withColumn("avg_spd", speed)


def trip_speeds(
    reports: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    gap: int = TRIP_GAP_SECONDS,
) -> DataFrame:
    """Average speed of every trip through the zone, fined or not."""
    trips = with_trip_speed(trip_endpoints(reports, first_seg, last_seg, gap))
    return trips.select(*TRIP_KEYS, "start_time", "lo_time", "hi_time", "lo_seg", "hi_seg", "avg_spd")


def is_crossing(first_seg: Column, last_seg: Column) -> Column:
    """A trip spans the zone when its lowest report is in the first segment and
    its highest in the last."""
    return (F.col("lo_seg") == first_seg) & (F.col("hi_seg") == last_seg)


def is_too_fast(limit: Column) -> Column:
    """avg_spd above the limit; NaN (no distance in no time) is never above it."""
    return ~F.isnan(F.col("avg_spd")) & (F.col("avg_spd") > limit)


def zone_violations(
    trips: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    limit: int = ZONE_LIMIT_MPH,
) -> DataFrame:
    """Trips that span the zone above the limit, with (time1, time2) ordered by direction."""
    fined = trips.where(is_crossing(F.lit(first_seg), F.lit(last_seg)) & is_too_fast(F.lit(limit)))
    time1, time2 = ordered_times(F.col("dir"), F.col("lo_time"), F.col("hi_time"))
    return fined.select(
        *TRIP_KEYS, "start_time", time1.alias("time1"), time2.alias("time2"), "avg_spd"
    )
