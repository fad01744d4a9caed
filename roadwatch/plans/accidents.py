"""Stopped-vehicle alerts (possible accidents) and their summaries.

The application's rule: keep reports with spd = 0, group them by vehicle and
exact place (vid, xway, dir, seg, pos; lane is not part of it), and emit an
alert for every window of four consecutive stopped reports of a group, in
time order. Moving reports in between and gaps in time do not reset a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.filters import stopped_reports
from roadwatch.operators.sequences import gap_session_labels
from roadwatch.operators.windows import (
    ACCIDENT_WINDOW,
    count_windows,
    place_incidents,
    point_windows,
    stop_run_windows,
)
from roadwatch.plans.ranking import rank_desc
from roadwatch.schema import ACCIDENT_COLUMNS, PLACE_KEYS, TRIP_KEYS

STOP_TIMEOUT_SECONDS = 300

SEGMENT = ["xway", "dir", "seg"]

# Reference SQL over a `position_reports` view, for tests.
ACCIDENTS_SQL = """
SELECT * FROM (
  SELECT LAG(time, 3) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time) AS time1,
         time AS time2, vid, xway, seg, dir, pos
  FROM position_reports WHERE spd = 0
) WHERE time1 IS NOT NULL
"""

COUNT_WINDOWS_SQL = """
SELECT * FROM (
  SELECT vid, xway, dir, seg, pos,
         LAG(time, 3) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time) AS time1,
         time AS time2
  FROM position_reports
) WHERE time1 IS NOT NULL
"""

ACCIDENT_INCIDENTS_SQL = """
WITH s AS (
  SELECT vid, xway, dir, seg, pos, time,
         ROW_NUMBER() OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time) AS k
  FROM position_reports WHERE spd = 0)
SELECT vid, xway, dir, seg, pos, MIN(time) AS first_time,
       MIN(CASE WHEN k = 4 THEN time END) AS alert_time, MAX(time) AS last_time,
       COUNT(*) AS stopped_reports, COUNT(*) - 3 AS alerts
FROM s GROUP BY vid, xway, dir, seg, pos HAVING COUNT(*) >= 4
"""

ACCIDENT_HOTSPOTS_SQL = f"""
WITH i AS ({ACCIDENT_INCIDENTS_SQL}),
g AS (SELECT xway, dir, seg, COUNT(*) AS incidents, COUNT(DISTINCT vid) AS vehicles,
             SUM(alerts) AS alerts, MIN(alert_time) AS first_alert
      FROM i GROUP BY xway, dir, seg)
SELECT *, CAST(RANK() OVER (ORDER BY incidents DESC) AS INT) AS rank FROM g
"""

ACCIDENTS_STREAM_TIMEOUT_SQL = """
WITH s AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time) > 300
                 THEN 1 ELSE 0 END AS opens
  FROM position_reports WHERE spd = 0),
p AS (
  SELECT *, SUM(opens) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS piece FROM s)
SELECT * FROM (
  SELECT LAG(time, 3) OVER (PARTITION BY vid, xway, dir, seg, pos, piece ORDER BY time) AS time1,
         time AS time2, vid, xway, seg, dir, pos
  FROM p
) WHERE time1 IS NOT NULL
"""

ACCIDENTS_CONSECUTIVE_SQL = """
WITH d AS (SELECT DISTINCT * FROM position_reports),
o AS (
  SELECT *, LAG(time) OVER w AS pt, LAG(spd) OVER w AS ps, LAG(seg) OVER w AS pseg, LAG(pos) OVER w AS ppos
  FROM d WINDOW w AS (PARTITION BY vid, xway, dir
                      ORDER BY time, pos, seg, spd NULLS FIRST, lane NULLS FIRST)),
m AS (
  SELECT *, CASE WHEN spd = 0 AND ps = 0 AND pseg = seg AND ppos = pos AND time - pt <= 31
                 THEN 0 ELSE 1 END AS opens
  FROM o),
r AS (
  SELECT *, SUM(opens) OVER (PARTITION BY vid, xway, dir
                             ORDER BY time, pos, seg, spd NULLS FIRST, lane NULLS FIRST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM m)
SELECT time1, time2, vid, xway, seg, dir, pos FROM (
  SELECT LAG(time, 3) OVER (PARTITION BY vid, xway, dir, run
                            ORDER BY time, pos, seg, spd NULLS FIRST, lane NULLS FIRST) AS time1,
         time AS time2, vid, xway, seg, dir, pos, spd
  FROM r)
WHERE spd = 0 AND time1 IS NOT NULL
"""

# Each second of each standing vehicle is a row of its own here, which only suits small tables.
MULTI_VEHICLE_ACCIDENTS_SQL = """
WITH standing AS (
  SELECT xway, dir, seg, vid, CASE WHEN vid = 0 THEN pos END AS place, pos, MIN(time) AS t1, MAX(time) AS t2
  FROM position_reports WHERE spd = 0 GROUP BY ALL HAVING COUNT(*) >= 4),
seconds AS (SELECT DISTINCT xway, dir, seg, vid, place, UNNEST(range(t1, t2 + 1)) AS t FROM standing),
shared AS (SELECT xway, dir, seg, t FROM seconds GROUP BY ALL HAVING COUNT(*) >= 2),
runs AS (SELECT *, t - ROW_NUMBER() OVER (PARTITION BY xway, dir, seg ORDER BY t) AS run FROM shared)
SELECT xway, dir, seg, CAST(MIN(t) AS INT) AS start_time, CAST(MAX(t) AS INT) AS end_time,
       COUNT(DISTINCT (vid, place)) AS vehicles
FROM runs JOIN seconds USING (xway, dir, seg, t) GROUP BY xway, dir, seg, run
"""


def accidents(reports: DataFrame, size: int = ACCIDENT_WINDOW) -> DataFrame:
    """One alert per full window of ``size`` stopped reports at one place:
    time1, time2, vid, xway, seg, dir, pos. ``n`` stopped reports give
    ``max(0, n - size + 1)`` alerts; repeated reports count."""
    return count_windows(stopped_reports(reports), PLACE_KEYS, size).select(*ACCIDENT_COLUMNS)


def accidents_with_timeout(
    reports: DataFrame, timeout_seconds: int = STOP_TIMEOUT_SECONDS, size: int = ACCIDENT_WINDOW
) -> DataFrame:
    """Alerts where a place's count restarts after ``timeout_seconds`` of silence.

    A group's stopped reports are split where consecutive times differ by more
    than the timeout; each piece is counted on its own. This is what a stream
    with a state timeout computes, written for a table.
    """
    stopped = stopped_reports(reports)
    points = stopped.groupBy(*PLACE_KEYS, "time").agg(F.count(F.lit(1)).alias("_copies"))
    labelled = gap_session_labels(points, PLACE_KEYS, timeout_seconds)
    windows = point_windows(labelled, [*PLACE_KEYS, "start_time"], size)
    return windows.select(*ACCIDENT_COLUMNS)


def accidents_consecutive(reports: DataFrame, size: int = ACCIDENT_WINDOW, gap_seconds: int = 31) -> DataFrame:
    """Alerts by the documented rule: ``size`` consecutive reports of a vehicle
    at one position with zero speed.

    Per (vid, xway, dir), reports are ordered by time (then pos, seg, spd);
    exact copies count once. Any other report, or more than ``gap_seconds``
    between two reports, ends a stop.
    """
    windows = stop_run_windows(reports, TRIP_KEYS, size, gap_seconds)
    return windows.select(*ACCIDENT_COLUMNS)


def accident_incidents(reports: DataFrame, size: int = ACCIDENT_WINDOW) -> DataFrame:
    """One incident per vehicle and exact place with at least ``size`` stopped
    reports, however long its gaps: first, alert and last time, stopped
    reports and number of alerts."""
    incidents = place_incidents(stopped_reports(reports), PLACE_KEYS, size)
    return incidents.select(
        *PLACE_KEYS, "first_time", "alert_time", "last_time", "stopped_reports", "alerts"
    )


def accident_hotspots(reports: DataFrame, size: int = ACCIDENT_WINDOW) -> DataFrame:
    """Highway segments ranked by accident incidents (ties share a rank)."""
    incidents = accident_incidents(reports, size)
    per_vehicle = incidents.groupBy("xway", "dir", "seg", "vid").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("alerts").alias("alerts"),
        F.min("alert_time").alias("first_alert"),
    )
    per_segment = per_vehicle.groupBy("xway", "dir", "seg").agg(
        F.sum("incidents").alias("incidents"),
        F.count(F.lit(1)).alias("vehicles"),
        F.sum("alerts").alias("alerts"),
        F.min("first_alert").alias("first_alert"),
    )
    ranked = rank_desc(per_segment, "incidents", "rank")
    return ranked.select("xway", "dir", "seg", "incidents", "vehicles", "alerts", "first_alert", "rank")


def count_windows_report(reports: DataFrame, size: int = ACCIDENT_WINDOW) -> DataFrame:
    """Count windows over all reports of each vehicle and exact place, any speed."""
    return count_windows(reports, PLACE_KEYS, size).select(*PLACE_KEYS, "time1", "time2")


def multi_vehicle_accidents(reports: DataFrame, size: int = ACCIDENT_WINDOW) -> DataFrame:
    """Times at which two vehicles or more stand in one segment.

    A vehicle stands from the first to the last stopped report of an incident; many
    vehicles share id 0, so there each position is one of its own. Returns
    ``xway, dir, seg, start_time, end_time`` of every longest stretch of such seconds,
    and the number of vehicles that stood there in any of them.

    Arrivals and departures are summed up by second, so the running count of a
    segment reads a few rows for each incident, not the seconds between them.
    """
    vehicle = F.struct("vid", F.when(F.col("vid") == 0, F.col("pos")).alias("place")).alias("vehicle")
    stops = accident_incidents(reports, size).select(*SEGMENT, vehicle, "first_time", "last_time")
    # A vehicle may stand at two places of a segment by its reports; it is still one.
    stops = _merged(stops, [*SEGMENT, "vehicle"])
    change = lambda time, by: F.struct(time.alias("time"), F.lit(by).alias("by"))
    changes = stops.select(*SEGMENT, F.explode(F.array(change(F.col("first_time"), 1), change(F.col("last_time") + 1, -1))).alias("c"))
    changes = changes.groupBy(*SEGMENT, "c.time").agg(F.sum("c.by").alias("by"))
    in_time = Window.partitionBy(*SEGMENT).orderBy("time")
    several = changes.withColumn("several", F.sum("by").over(in_time) >= 2)
    turns = several.withColumn("before", F.lag("several", 1, False).over(in_time)).where("several <> before")
    spans = turns.withColumn("end_time", F.lead("time").over(in_time) - 1).where("several")
    spans = spans.select(*SEGMENT, F.col("time").alias("start_time"), "end_time")
    # Spans meet the vehicles that stood there within the hours that they touch.
    hours = lambda first, last: F.explode(F.sequence(F.floor(F.col(first) / 3600), F.floor(F.col(last) / 3600))).alias("hour")
    there = stops.select("*", hours("first_time", "last_time")).join(spans.select("*", hours("start_time", "end_time")), [*SEGMENT, "hour"])
    there = there.where("first_time <= end_time and last_time >= start_time")
    return there.groupBy(*SEGMENT, "start_time", "end_time").agg(F.count_distinct("vehicle").alias("vehicles"))


def _merged(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans of ``first_time`` to ``last_time`` of each key, where overlapping ones are one."""
    in_time = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    before = F.max("last_time").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_time") > before, F.lit(True)).cast("int")
    numbered = spans.withColumn("opens", opens).withColumn("number", F.sum("opens").over(in_time))
    return numbered.groupBy(*keys, "number").agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")).drop("number")
