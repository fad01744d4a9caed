"""Data-quality checks on position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import REPORT_COLUMNS

SEGMENT_METRES = 5280


def range_checks() -> list:
    """Documented value ranges, checked in this order under these names."""
    return [
        ("spd_null", F.col("spd").isNull()),
        ("spd_range", ~F.col("spd").between(0, 100)),
        ("lane_null", F.col("lane").isNull()),
        ("lane_range", ~F.col("lane").between(0, 4)),
        ("dir_range", ~F.col("dir").between(0, 1)),
        ("seg_range", ~F.col("seg").between(0, 99)),
        ("pos_range", ~F.col("pos").between(0, 527999)),
        ("xway_range", F.col("xway") < 0),
        (
            "seg_pos_mismatch",
            F.col("pos").between(0, 527999) & (F.col("seg") != F.floor(F.col("pos") / SEGMENT_METRES)),
        ),
    ]


DUPLICATE_REPORTS_SQL = """
SELECT time, vid, spd, xway, lane, dir, seg, pos, COUNT(*) AS copies
FROM position_reports GROUP BY ALL HAVING COUNT(*) >= 2
"""

REPORT_RANGE_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN spd IS NULL THEN 'spd_null' END,
      CASE WHEN spd NOT BETWEEN 0 AND 100 THEN 'spd_range' END,
      CASE WHEN lane IS NULL THEN 'lane_null' END,
      CASE WHEN lane NOT BETWEEN 0 AND 4 THEN 'lane_range' END,
      CASE WHEN dir NOT BETWEEN 0 AND 1 THEN 'dir_range' END,
      CASE WHEN seg NOT BETWEEN 0 AND 99 THEN 'seg_range' END,
      CASE WHEN pos NOT BETWEEN 0 AND 527999 THEN 'pos_range' END,
      CASE WHEN xway < 0 THEN 'xway_range' END,
      CASE WHEN pos BETWEEN 0 AND 527999 AND seg <> pos // 5280 THEN 'seg_pos_mismatch' END
    ], lambda x: x IS NOT NULL) AS issues
  FROM position_reports)
WHERE len(issues) > 0
"""


SEGMENT_MINUTE_STATS_SQL = """
SELECT xway, dir, seg, CAST(time // 60 AS INTEGER) AS minute, COUNT(*) AS reports,
       COUNT(DISTINCT vid) AS vehicles, AVG(spd) AS avg_spd
FROM position_reports GROUP BY 1, 2, 3, 4
"""


def segment_minute_stats(reports: DataFrame) -> DataFrame:
    """Per highway, direction, segment and minute: reports, distinct vehicles
    and mean reported speed (null speeds left out), the traffic picture a
    road operator watches for congestion.

    Distinct vehicles are counted in two steps, one row per vehicle first, so
    both steps are plain partial hash aggregations.
    """
    minute = F.floor(F.col("time") / 60).cast("int").alias("minute")
    keys = ["xway", "dir", "seg", "minute"]
    per_vehicle = reports.select("xway", "dir", "seg", minute, "vid", "spd").groupBy(*keys, "vid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("spd").alias("s"), F.count("spd").alias("c")
    )
    per_segment = per_vehicle.groupBy(*keys).agg(
        F.sum("n").alias("reports"), F.count(F.lit(1)).alias("vehicles"), F.sum("s").alias("s"), F.sum("c").alias("c")
    )
    return per_segment.select(*keys, "reports", "vehicles", (F.col("s") / F.col("c")).alias("avg_spd"))


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Reports received more than once (all eight columns equal, nulls equal), with copies."""
    groups = reports.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2)


def report_range_violations(reports: DataFrame) -> DataFrame:
    """Reports breaking a documented range, with the names of the failed checks in order."""
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in range_checks()])
    issues = F.filter(names, lambda n: n.isNotNull())
    flagged = reports.select(*REPORT_COLUMNS, issues.alias("issues"))
    return flagged.where(F.size("issues") > 0)


def segment_speed_p85_approx(reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per highway, direction and segment: moving reports and an approximate
    85th-percentile speed (rank error about 1/accuracy of the count)."""
    moving = reports.where(F.col("spd") > 0)
    return moving.groupBy("xway", "dir", "seg").agg(
        F.count(F.lit(1)).alias("reports"), F.percentile_approx("spd", 0.85, accuracy).cast("int").alias("p85")
    )
