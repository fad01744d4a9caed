"""Filters and projections over position reports.

All are narrow transforms: Catalyst pushes the predicates into the Parquet
scan and prunes the columns the projections drop, so none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import SPEED_FINE_COLUMNS

SPEED_LIMIT_MPH = 90
ZONE_FIRST_SEG = 52
ZONE_LAST_SEG = 56

# Reference SQL over a `position_reports` view, for tests.
SPEEDING_REPORTS_SQL = "SELECT * FROM position_reports WHERE spd > 90"
FINE_RECORDS_SQL = "SELECT time, vid, xway, seg, dir, spd FROM position_reports"
ZONE_REPORTS_SQL = "SELECT * FROM position_reports WHERE seg BETWEEN 52 AND 56"
STOPPED_REPORTS_SQL = "SELECT * FROM position_reports WHERE spd = 0"


def speeding_reports(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Reports strictly above the speed limit; a null speed is never above it."""
    return reports.where(F.col("spd") > F.lit(limit))


def fine_records(reports: DataFrame) -> DataFrame:
    """The fine layout: time, vid, xway, seg, dir, spd (lane and pos dropped)."""
    return reports.select(*SPEED_FINE_COLUMNS)


def zone_reports(reports: DataFrame, first_seg: int = ZONE_FIRST_SEG, last_seg: int = ZONE_LAST_SEG) -> DataFrame:
    """Reports whose reported segment lies in [first_seg, last_seg]."""
    return reports.where(F.col("seg").between(F.lit(first_seg), F.lit(last_seg)))


def stopped_reports(reports: DataFrame) -> DataFrame:
    """Reports with zero speed, the input of accident detection."""
    return reports.where(F.col("spd") == F.lit(0))


def with_event_time(reports: DataFrame, delay: str | None = "1 second") -> DataFrame:
    """Add ``ts``, the instant ``time`` seconds after the Unix epoch.

    ``timestamp_seconds`` gives an instant, independent of the session time
    zone. On a stream ``ts`` also becomes the event time with a watermark
    ``delay`` behind the latest report; on a table the watermark is a no-op.
    """
    out = reports.withColumn("ts", F.timestamp_seconds(F.col("time")))
    if delay is not None and reports.isStreaming:
        out = out.withWatermark("ts", delay)
    return out
