"""An archive of the raw feed: each report once, in its latest version.

The archive folder holds ``data``, partitioned by load, highway and hour, and
``loads``, which names for each load the hours it wrote. A load merges its lines
with the archived ones of the same hours and writes those hours anew; other
hours are not touched. Readers take each hour from its latest load, so a load
counts as a whole once its row in ``loads`` is there, or not at all.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.plans.feed import parse_report_lines
from roadwatch.schema import REPORT_COLUMNS

# Reference SQL over the parsed lines of a `checked` view, for tests.
LATEST_REPORTS_SQL = """
SELECT line_id, batch_no, time, vid, spd, xway, lane, dir, seg, pos FROM checked WHERE valid
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY vid, time, CASE WHEN vid = 0 THEN (spd, xway, lane, dir, seg, pos) END
  ORDER BY batch_no DESC, line_id DESC) = 1
"""

COLUMNS = ["line_id", "batch_no", *REPORT_COLUMNS]


def latest_reports(reports: DataFrame) -> DataFrame:
    """The latest line of each report, by batch and line number.

    A vehicle is in one place at a time, so reports of one vehicle and time
    replace each other. Many vehicles share id 0; there only equal reports do.
    """
    others = [c for c in REPORT_COLUMNS if c not in ("vid", "time")]
    place = F.when(F.col("vid") == 0, F.struct(*others)).alias("place")
    latest = reports.groupBy("vid", "time", place).agg(F.max(F.struct("batch_no", "line_id", *others)).alias("last"))
    return latest.select("vid", "time", "last.*").select(*COLUMNS)


def load_lines(lines: DataFrame, archive: str) -> None:
    """Merge raw lines into the archive; loading lines again changes nothing."""
    spark = lines.sparkSession
    new = parse_report_lines(lines).select(*COLUMNS)
    hour = F.floor(F.col("time") / 3600).cast("int").alias("hour")
    loads = _loads(spark, archive)
    number = 0
    if loads is not None:
        number = loads.agg(F.max("load")).first()[0] + 1
        hours = new.select(hour).distinct()
        new = new.union(_rows(spark, archive, loads).join(hours, "hour", "left_semi").select(*COLUMNS))
    path = f"{archive}/data/load={number}"
    merged = latest_reports(new).withColumn("hour", hour).withColumn("way", F.col("xway"))
    merged.write.mode("overwrite").partitionBy("way", "hour").parquet(path)
    written = spark.read.schema("way int, hour int").parquet(path)
    written.select(F.lit(number).alias("load"), "hour").distinct().write.mode("append").parquet(f"{archive}/loads")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived reports: line_id, batch_no and the eight fields."""
    return _rows(spark, archive, spark.read.parquet(f"{archive}/loads")).select(*COLUMNS)


def _rows(spark: SparkSession, archive: str, loads: DataFrame) -> DataFrame:
    latest = loads.groupBy("hour").agg(F.max("load").alias("load"))
    return spark.read.parquet(f"{archive}/data").join(latest, ["hour", "load"], "left_semi")


def _loads(spark: SparkSession, archive: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{archive}/loads")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
