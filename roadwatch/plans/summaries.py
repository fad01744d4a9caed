"""Violation summaries per vehicle and per highway.

Each report is first reduced to small per-key counts; the counts are then
unioned and summed in one aggregation instead of joined, so there is one
shuffle per summary and no join of large sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.filters import SPEED_LIMIT_MPH, ZONE_FIRST_SEG, ZONE_LAST_SEG, stopped_reports
from roadwatch.operators.trips import ZONE_LIMIT_MPH, is_crossing, is_too_fast, trip_endpoints, with_trip_speed
from roadwatch.operators.windows import ACCIDENT_WINDOW
from roadwatch.plans.speeding import speed_fines
from roadwatch.operators.trips import ZONE_TRIPS_CTE
from roadwatch.schema import PLACE_KEYS

# Reference SQL over a `position_reports` view, for tests.
_VIOLATIONS_CTE = f"""{ZONE_TRIPS_CTE},
sf AS (SELECT * FROM position_reports WHERE spd > 90),
af AS (SELECT * FROM ends WHERE lo_seg = 52 AND hi_seg = 56 AND NOT isnan(avg_spd) AND avg_spd > 60),
cr AS (SELECT * FROM ends WHERE lo_seg = 52 AND hi_seg = 56),
ac AS (SELECT vid, xway, dir, COUNT(*) - 3 AS alerts FROM position_reports WHERE spd = 0
       GROUP BY vid, xway, dir, seg, pos HAVING COUNT(*) >= 4)"""

VEHICLE_VIOLATION_SUMMARY_SQL = f"""
WITH {_VIOLATIONS_CTE},
v AS (SELECT vid FROM sf UNION SELECT vid FROM af UNION SELECT vid FROM ac)
SELECT v.vid,
       (SELECT COUNT(*) FROM sf WHERE sf.vid = v.vid) AS speed_fines,
       (SELECT COUNT(*) FROM af WHERE af.vid = v.vid) AS avg_speed_fines,
       COALESCE((SELECT SUM(alerts) FROM ac WHERE ac.vid = v.vid), 0) AS accident_alerts,
       (SELECT MAX(spd) FROM sf WHERE sf.vid = v.vid) AS max_spd,
       (SELECT MAX(avg_spd) FROM af WHERE af.vid = v.vid) AS max_avg_spd
FROM v
"""

HIGHWAY_VIOLATION_SUMMARY_SQL = f"""
WITH {_VIOLATIONS_CTE},
h AS (SELECT xway, dir, COUNT(*) AS reports FROM position_reports GROUP BY xway, dir)
SELECT h.xway, h.dir, h.reports,
       (SELECT COUNT(*) FROM sf WHERE sf.xway = h.xway AND sf.dir = h.dir) AS speed_fines,
       (SELECT COUNT(*) FROM af WHERE af.xway = h.xway AND af.dir = h.dir) AS avg_speed_fines,
       COALESCE((SELECT SUM(alerts) FROM ac WHERE ac.xway = h.xway AND ac.dir = h.dir), 0) AS accident_alerts,
       (SELECT COUNT(DISTINCT vid) FROM sf WHERE sf.xway = h.xway AND sf.dir = h.dir) AS speeding_vehicles,
       (SELECT COUNT(*) FROM af WHERE af.xway = h.xway AND af.dir = h.dir)
         / NULLIF((SELECT COUNT(*) FROM cr WHERE cr.xway = h.xway AND cr.dir = h.dir), 0) AS fined_crossings_share
FROM h
"""


def _fined_trips(reports: DataFrame) -> DataFrame:
    trips = with_trip_speed(trip_endpoints(reports, ZONE_FIRST_SEG, ZONE_LAST_SEG))
    return trips.where(is_crossing(F.lit(ZONE_FIRST_SEG), F.lit(ZONE_LAST_SEG)))


def _alerts_per_place(reports: DataFrame, size: int = ACCIDENT_WINDOW) -> DataFrame:
    """Alerts of each place: stopped reports minus size - 1, where positive.

    The number of count windows follows from the count alone, so the alerts
    are counted without being formed.
    """
    per_place = stopped_reports(reports).groupBy(*PLACE_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    return per_place.where(F.col("_n") >= size).withColumn("alerts", F.col("_n") - F.lit(size - 1))


def vehicle_violation_summary(reports: DataFrame) -> DataFrame:
    """Per vehicle with any violation: its speed fines, average-speed fines and
    accident alerts, with its top fined speed and top fined average speed."""
    null_int = F.lit(None).cast("int")
    null_double = F.lit(None).cast("double")
    zero = F.lit(0).cast("long")
    speed = speed_fines(reports, SPEED_LIMIT_MPH).groupBy("vid").agg(
        F.count(F.lit(1)).alias("speed_fines"), F.max("spd").alias("max_spd")
    )
    speed = speed.select("vid", "speed_fines", zero.alias("avg_speed_fines"), zero.alias("accident_alerts"),
                         "max_spd", null_double.alias("max_avg_spd"))
    fined = _fined_trips(reports).where(is_too_fast(F.lit(ZONE_LIMIT_MPH)))
    avg = fined.groupBy("vid").agg(F.count(F.lit(1)).alias("avg_speed_fines"), F.max("avg_spd").alias("max_avg_spd"))
    avg = avg.select("vid", zero.alias("speed_fines"), "avg_speed_fines", zero.alias("accident_alerts"),
                     null_int.alias("max_spd"), "max_avg_spd")
    acc = _alerts_per_place(reports).groupBy("vid").agg(F.sum("alerts").alias("accident_alerts"))
    acc = acc.select("vid", zero.alias("speed_fines"), zero.alias("avg_speed_fines"), "accident_alerts",
                     null_int.alias("max_spd"), null_double.alias("max_avg_spd"))
    return speed.unionByName(avg).unionByName(acc).groupBy("vid").agg(
        F.sum("speed_fines").alias("speed_fines"),
        F.sum("avg_speed_fines").alias("avg_speed_fines"),
        F.sum("accident_alerts").alias("accident_alerts"),
        F.max("max_spd").alias("max_spd"),
        F.max("max_avg_spd").alias("max_avg_spd"),
    )


def highway_violation_summary(reports: DataFrame) -> DataFrame:
    """Per highway and direction: reports, the three reports' row counts,
    distinct speeding vehicles and the share of zone crossings that were fined."""
    zero = F.lit(0).cast("long")
    cols = ["reports", "speed_fines", "avg_speed_fines", "accident_alerts", "speeding_vehicles", "crossings"]

    def shaped(df: DataFrame, **present) -> DataFrame:
        return df.select("xway", "dir", *[(present[c] if c in present else zero).alias(c) for c in cols])

    counts = shaped(reports.groupBy("xway", "dir").agg(F.count(F.lit(1)).alias("n")), reports=F.col("n"))
    per_vehicle = speed_fines(reports).groupBy("xway", "dir", "vid").agg(F.count(F.lit(1)).alias("n"))
    speed = shaped(
        per_vehicle.groupBy("xway", "dir").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")),
        speed_fines=F.col("n"),
        speeding_vehicles=F.col("v"),
    )
    trips = _fined_trips(reports).groupBy("xway", "dir").agg(
        F.count(F.lit(1)).alias("c"), F.count(F.when(is_too_fast(F.lit(ZONE_LIMIT_MPH)), True)).alias("f")
    )
    zone = shaped(trips, crossings=F.col("c"), avg_speed_fines=F.col("f"))
    acc = shaped(
        _alerts_per_place(reports).groupBy("xway", "dir").agg(F.sum("alerts").alias("a")), accident_alerts=F.col("a")
    )
    total = counts.unionByName(speed).unionByName(zone).unionByName(acc).groupBy("xway", "dir").agg(
        *[F.sum(c).alias(c) for c in cols]
    )
    share = F.when(F.col("crossings") > 0, F.col("avg_speed_fines") / F.col("crossings"))
    return total.where(F.col("reports") > 0).select(
        "xway", "dir", "reports", "speed_fines", "avg_speed_fines", "accident_alerts", "speeding_vehicles",
        share.cast("double").alias("fined_crossings_share"),
    )
