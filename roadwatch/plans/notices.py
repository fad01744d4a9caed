"""One notice for each trip with fines, from the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.sequences import gap_sessions
from roadwatch.operators.trips import TRIP_GAP_SECONDS
from roadwatch.plans.archive import latest_reports
from roadwatch.plans.average_speed import avg_speed_fines
from roadwatch.plans.feed import parse_report_lines, quarantine_report_lines
from roadwatch.plans.speeding import SPEED_LIMIT_MPH, speed_fines
from roadwatch.schema import REPORT_COLUMNS, TRIP_KEYS
from roadwatch.session import stored

#: Many vehicles share this id, so nobody can be sent its notices.
SHARED_ID = 0


def fine_notices(reports: DataFrame) -> DataFrame:
    """Trips with at least one fine: the trip, and number and greatest speed of its fines of each kind.

    ``reports`` holds each report once. The shared id gets no notice. A trip holds
    all fines of its time span; speeds are null where there is no fine.

    An average-speed fine is counted at one of its two reports, which lies in the
    trip, so fines and trips come together in one pass over the reports.
    """
    own = reports.where(F.col("vid") != SHARED_ID)
    fast = F.when(F.col("spd") > SPEED_LIMIT_MPH, F.col("spd"))
    nothing = F.lit(0).cast("long")
    seen = own.groupBy(*TRIP_KEYS, "time").agg(F.count(fast).alias("speed_fines"), F.max(fast).alias("max_spd"))
    fined = avg_speed_fines(own).select(
        *TRIP_KEYS, F.col("time1").alias("time"), nothing.alias("speed_fines"), F.lit(None).cast("int").alias("max_spd"),
        F.lit(1).cast("long").alias("avg_speed_fines"), F.col("avg_spd").alias("max_avg_spd"),
    )
    points = seen.withColumns({"avg_speed_fines": nothing, "max_avg_spd": F.lit(None).cast("double")}).union(fined)
    merge = [("speed_fines", "sum"), ("max_spd", "max"), ("avg_speed_fines", "sum"), ("max_avg_spd", "max")]
    totals = [getattr(F, how)(name).alias(name) for name, how in merge]
    trips = gap_sessions(points.groupBy(*TRIP_KEYS, "time").agg(*totals), TRIP_KEYS, TRIP_GAP_SECONDS, merge)
    return trips.where("speed_fines + avg_speed_fines > 0").select(
        *TRIP_KEYS, "start_time", "end_time", *[name for name, _ in merge]
    )


def write_fine_notices(lines: DataFrame, folder: str) -> None:
    """From raw lines to notices, as Parquet tables below ``folder``; a further run replaces them.

    ``notices`` has one row for each trip, ``unaddressed`` the single fines of the shared
    id, and ``rejected`` the invalid lines with their text. A report that was sent
    again counts once, in its latest version.
    """
    reports = stored(latest_reports(parse_report_lines(lines)).select(*REPORT_COLUMNS), "latest-reports")
    shared = reports.where(F.col("vid") == SHARED_ID)
    average = avg_speed_fines(shared).select(F.lit("average speed").alias("fine"), *TRIP_KEYS, "time1", "time2", F.col("avg_spd").alias("mph"))
    single = speed_fines(shared).select(F.lit("speed").alias("fine"), *TRIP_KEYS, "time", "time", F.col("spd").cast("double").alias("mph"))
    fine_notices(reports).write.mode("overwrite").parquet(f"{folder}/notices")
    average.union(single).write.mode("overwrite").parquet(f"{folder}/unaddressed")
    quarantine_report_lines(lines).write.mode("overwrite").parquet(f"{folder}/rejected")


def read_fine_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The notices written last."""
    return spark.read.parquet(f"{folder}/notices")
