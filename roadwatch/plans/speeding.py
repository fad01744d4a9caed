"""Speed-radar reports: fines for every report above the limit, and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.filters import SPEED_LIMIT_MPH, fine_records, speeding_reports
from roadwatch.plans.ranking import rank_desc

# Reference SQL over a `position_reports` view, for tests.
SPEED_FINES_SQL = """
SELECT time, vid, xway, seg, dir, spd FROM position_reports WHERE spd > 90
"""

SPEEDERS_PER_HOUR_SQL = """
SELECT xway, CAST(time // 3600 AS INT) AS hour, COUNT(*) AS fines,
       COUNT(DISTINCT vid) AS vehicles, MAX(spd) AS max_spd
FROM position_reports WHERE spd > 90 GROUP BY 1, 2
"""

TOP_SPEEDERS_SQL = """
WITH f AS (SELECT vid, COUNT(*) AS fines, MAX(spd) AS max_spd
           FROM position_reports WHERE spd > 90 GROUP BY vid),
r AS (SELECT *, CAST(RANK() OVER (ORDER BY fines DESC) AS INT) AS rank FROM f)
SELECT vid, fines, max_spd, rank FROM r WHERE rank <= 100
"""


def speed_fines(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """One fine per report above the limit: time, vid, xway, seg, dir, spd.

    No deduplication: a vehicle is fined on every speeding report, and a
    report received twice is fined twice. A scan, a filter and a projection:
    no shuffle, and the filter reaches the Parquet reader.
    """
    return fine_records(speeding_reports(reports, limit))


def speeders_per_hour(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Per highway and hour: fines, distinct speeding vehicles and top fined speed."""
    fines = speed_fines(reports, limit).withColumn("hour", F.floor(F.col("time") / 3600).cast("int"))
    # Two-level count: one row per (xway, hour, vid) first, so the distinct count
    # is a plain sum after a partial aggregation.
    per_vehicle = fines.groupBy("xway", "hour", "vid").agg(
        F.count(F.lit(1)).alias("fines"), F.max("spd").alias("max_spd")
    )
    return per_vehicle.groupBy("xway", "hour").agg(
        F.sum("fines").alias("fines"), F.count(F.lit(1)).alias("vehicles"), F.max("max_spd").alias("max_spd")
    )


def top_speeders(reports: DataFrame, k: int = 100, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Vehicles ranked by number of fines; every vehicle ranked within ``k`` is kept."""
    per_vehicle = speed_fines(reports, limit).groupBy("vid").agg(
        F.count(F.lit(1)).alias("fines"), F.max("spd").alias("max_spd")
    )
    return rank_desc(per_vehicle, "fines", "rank", max_rank=k).select("vid", "fines", "max_spd", "rank")


def distinct_speeders_approx(reports: DataFrame, limit: int = SPEED_LIMIT_MPH, rsd: float = 0.01) -> DataFrame:
    """Per highway and direction: exact fines and a HyperLogLog++ estimate of
    distinct speeding vehicles (relative standard deviation ``rsd``).

    The sketch is a fixed-size buffer merged map-side, so the estimate costs
    one small shuffle however many vehicles there are; the same input always
    gives the same estimate.
    """
    fines = speed_fines(reports, limit)
    agg = fines.groupBy("xway", "dir").agg(
        F.count(F.lit(1)).alias("fines"), F.approx_count_distinct("vid", rsd).alias("est_vehicles")
    )
    est = F.least(F.greatest(F.col("est_vehicles"), F.lit(1)), F.col("fines"))
    return agg.select("xway", "dir", "fines", est.cast("long").alias("est_vehicles"))
