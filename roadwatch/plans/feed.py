"""The raw text feed: validation, typed ingest, quarantine and feed audits.

Lines arrive in numbered batches (one per minute of arrival). A line is a
valid report when it matches the rule in :mod:`roadwatch.functions.lines`;
its first eight fields are then time, vid, spd, xway, lane, dir, seg, pos.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.lines import LINE_PATTERN, invalid_reason, is_valid_line, line_fields, parsed_report
from roadwatch.operators.filters import ZONE_FIRST_SEG, ZONE_LAST_SEG
from roadwatch.schema import REPORT_COLUMNS

VALID_LINES_CTE = """
v AS (
  SELECT line_id, batch_no, line,
         regexp_full_match(line, '[+-]?[0-9]+(,[+-]?[0-9]+){7}(,.*)?', 's') AS shape_ok
  FROM report_lines),
f AS (
  SELECT *, CASE WHEN shape_ok THEN string_split(line, ',') END AS p FROM v),
parsed AS (
  SELECT line_id, batch_no, line,
         TRY_CAST(p[1] AS INTEGER) AS time, TRY_CAST(p[2] AS INTEGER) AS vid,
         TRY_CAST(p[3] AS INTEGER) AS spd, TRY_CAST(p[4] AS INTEGER) AS xway,
         TRY_CAST(p[5] AS INTEGER) AS lane, TRY_CAST(p[6] AS INTEGER) AS dir,
         TRY_CAST(p[7] AS INTEGER) AS seg, TRY_CAST(p[8] AS INTEGER) AS pos, shape_ok
  FROM f),
checked AS (
  SELECT *, COALESCE(shape_ok AND time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL
                     AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL
                     AND seg IS NOT NULL AND pos IS NOT NULL, FALSE) AS valid
  FROM parsed)
"""

# Reference SQL over a `report_lines` view, for tests.
VALIDATE_REPORT_LINES_SQL = f"WITH {VALID_LINES_CTE} SELECT line_id, valid FROM checked"

INGEST_REPORTS_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT line_id, batch_no, time, vid, spd, xway, lane, dir, seg, pos FROM checked WHERE valid
"""

FEED_BATCH_STATS_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT batch_no, COUNT(*) AS lines, COUNT(*) FILTER (WHERE valid) AS valid_lines,
       COUNT(*) FILTER (WHERE NOT valid) AS invalid_lines,
       MIN(time) FILTER (WHERE valid) AS min_time, MAX(time) FILTER (WHERE valid) AS max_time,
       COUNT(DISTINCT vid) FILTER (WHERE valid) AS vehicles
FROM checked GROUP BY batch_no
"""

REPEATED_REPORT_LINES_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT time, vid, spd, xway, lane, dir, seg, pos, COUNT(*) AS copies,
       MIN(batch_no) AS first_batch, MAX(batch_no) AS last_batch
FROM checked WHERE valid GROUP BY time, vid, spd, xway, lane, dir, seg, pos HAVING COUNT(*) >= 2
"""

OUT_OF_ORDER_REPORTS_SQL = f"""
WITH {VALID_LINES_CTE},
b AS (SELECT vid, batch_no, MAX(time) AS mt FROM checked WHERE valid GROUP BY vid, batch_no),
a AS (SELECT vid, batch_no, MAX(mt) OVER (PARTITION BY vid ORDER BY batch_no
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM b)
SELECT c.line_id, c.batch_no, c.vid, c.time, a.ahead AS ahead_time, a.ahead - c.time AS behind
FROM checked c JOIN a USING (vid, batch_no) WHERE c.valid AND c.time < a.ahead
"""

LATE_ZONE_REPORTS_SQL = f"""
WITH {VALID_LINES_CTE},
z AS (SELECT * FROM checked WHERE valid AND seg BETWEEN 52 AND 56),
b AS (SELECT batch_no, MAX(time) AS mt FROM z GROUP BY batch_no),
w AS (SELECT batch_no, MAX(mt) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
      FROM b)
SELECT z.line_id, z.batch_no, z.time, z.vid, CAST(w.wm AS INTEGER) AS watermark,
       CAST(w.wm - z.time AS INTEGER) AS behind
FROM z JOIN w USING (batch_no) WHERE z.time < w.wm
"""


def checked_lines(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines with ``valid`` and, for valid lines, the eight report columns.

    The line is split and its fields converted once; validity and the typed
    columns are derived from those columns. ``extra`` columns are carried along.
    """
    fields = F.col("_fields")
    typed = lines.select(
        "line_id",
        "batch_no",
        *extra,
        "line",
        F.col("line").rlike(LINE_PATTERN).alias("_shape"),
        line_fields(F.col("line")).alias("_fields"),
    ).select(
        "line_id",
        "batch_no",
        *extra,
        "line",
        "_shape",
        *[F.get(fields, i).try_cast("int").alias(f"_{name}") for i, name in enumerate(REPORT_COLUMNS)],
    )
    valid = F.col("_shape")
    for name in REPORT_COLUMNS:
        valid = valid & F.col(f"_{name}").isNotNull()
    valid = F.coalesce(valid, F.lit(False))
    checked = typed.withColumn("valid", valid)
    return checked.select(
        "line_id",
        "batch_no",
        *extra,
        "line",
        "valid",
        *[F.when(F.col("valid"), F.col(f"_{name}")).alias(name) for name in REPORT_COLUMNS],
    )


def validate_report_lines(lines: DataFrame) -> DataFrame:
    """One verdict per line: line_id, valid."""
    return lines.select("line_id", is_valid_line(F.col("line")).alias("valid"))


def valid_reports(checked: DataFrame, keep: tuple[str, ...] = ("line_id", "batch_no")) -> DataFrame:
    """The typed reports of the valid rows of :func:`checked_lines`.

    A filter on ``valid`` would be pushed below the projection that splits
    the line and split it a second time; a generator that yields the report
    of a valid line and nothing for an invalid one keeps a single split.
    """
    report = F.struct(*[F.col(c) for c in REPORT_COLUMNS])
    none = F.array().cast(f"array<{report_struct_ddl()}>")
    return checked.select(*keep, F.inline(F.when(F.col("valid"), F.array(report)).otherwise(none)))


def report_struct_ddl() -> str:
    return "struct<" + ",".join(f"{c}:int" for c in REPORT_COLUMNS) + ">"


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as typed reports: line_id, batch_no and the eight fields."""
    return valid_reports(checked_lines(lines))


def quarantine_report_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines, unchanged, with a short reason for the first defect found."""
    reason = invalid_reason(F.col("line"))
    return lines.where(~is_valid_line(F.col("line"))).select("line_id", "batch_no", "line", reason.alias("reason"))


def parse_reports_strict(lines: DataFrame) -> DataFrame:
    """Typed reports of lines that must all be valid.

    The lines are searched for an invalid one first. If there is one, a
    ``ValueError`` names it and no row is returned or written.
    """
    invalid = lines.where(~is_valid_line(F.col("line"))).select("line_id", F.substring("line", 1, 200).alias("line")).first()
    if invalid:
        raise ValueError(f"invalid report line {invalid.line_id}: {invalid.line}")
    return lines.select(*parsed_report(F.col("line")))


def ingest_report_lines(lines: DataFrame, reports_path: str, quarantine_path: str) -> None:
    """Write valid lines to a typed reports table and invalid ones to a quarantine.

    Lines are checked once; both outputs are Parquet and a re-run replaces
    them. The checked lines are kept on executors' memory and disk between
    the two writes; lost blocks are recomputed from the input.
    """
    checked = checked_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where("valid").select("line_id", "batch_no", *REPORT_COLUMNS).write.mode("overwrite").parquet(
            reports_path
        )
        checked.where(~F.col("valid")).select(
            "line_id", "batch_no", "line", invalid_reason(F.col("line")).alias("reason")
        ).write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()


def feed_batch_stats(lines: DataFrame) -> DataFrame:
    """Per arrival batch: lines, valid and invalid lines, span of report times
    and distinct vehicles among valid lines."""
    checked = checked_lines(lines)
    per_vehicle = checked.groupBy("batch_no", "vid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), True)).alias("valid_lines"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )
    return per_vehicle.groupBy("batch_no").agg(
        F.sum("lines").alias("lines"),
        F.sum("valid_lines").alias("valid_lines"),
        (F.sum("lines") - F.sum("valid_lines")).alias("invalid_lines"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
        F.count("vid").alias("vehicles"),
    )


def repeated_report_lines(lines: DataFrame) -> DataFrame:
    """Reports carried by two or more valid lines, whatever their spelling."""
    reports = parse_report_lines(lines)
    groups = reports.groupBy(*REPORT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("batch_no").alias("first_batch"), F.max("batch_no").alias("last_batch")
    )
    return groups.where(F.col("copies") >= 2)


def out_of_order_reports(lines: DataFrame) -> DataFrame:
    """Valid lines arriving after a later report of the same vehicle in an earlier batch.

    The look-back runs over one row per (vehicle, batch), so a vehicle id
    shared by many transponders costs one row per batch, not per report.
    """
    reports = parse_report_lines(lines).select("line_id", "batch_no", "vid", "time")
    per_batch = reports.groupBy("vid", "batch_no").agg(F.max("time").alias("_max"))
    earlier = Window.partitionBy("vid").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    ahead = per_batch.select("vid", "batch_no", F.max("_max").over(earlier).alias("ahead_time"))
    late = reports.join(ahead.where(F.col("ahead_time").isNotNull()), ["vid", "batch_no"], "inner")
    late = late.where(F.col("time") < F.col("ahead_time"))
    return late.select(
        "line_id", "batch_no", "vid", "time", "ahead_time", (F.col("ahead_time") - F.col("time")).alias("behind")
    )


def late_zone_reports(
    lines: DataFrame, delay_seconds: int = 1, first_seg: int = ZONE_FIRST_SEG, last_seg: int = ZONE_LAST_SEG
) -> DataFrame:
    """Zone reports that arrive behind the event-time watermark of the average-speed job.

    The watermark in force for batch b is the greatest time among valid zone
    lines of earlier batches minus ``delay_seconds``. It is computed on one
    row per batch.
    """
    zone = parse_report_lines(lines).where(F.col("seg").between(first_seg, last_seg))
    per_batch = zone.groupBy("batch_no").agg(F.max("time").alias("_max"))
    earlier = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        "batch_no", (F.max("_max").over(earlier).cast("long") - F.lit(delay_seconds)).alias("watermark")
    )
    late = zone.join(marks.where(F.col("watermark").isNotNull()), "batch_no", "inner")
    late = late.where(F.col("time") < F.col("watermark"))
    return late.select(
        "line_id",
        "batch_no",
        "time",
        "vid",
        F.col("watermark").cast("int").alias("watermark"),
        (F.col("watermark") - F.col("time")).cast("int").alias("behind"),
    )
