"""The application as a batch job: raw report lines in, three CSV reports out.

    python -m roadwatch.plans.job INPUT OUTPUT_DIR [--text] [--files]

reads the raw feed once (a Parquet table of line_id, batch_no, line, or with
``--text`` a folder of text files, one report per line), sets invalid lines
aside in ``OUTPUT_DIR/rejected`` with their line_id and reason instead of
failing, and writes ``speedfines``, ``avgspeedfines`` and ``accidents`` as
headerless CSV folders in ``OUTPUT_DIR``, replacing earlier output. With
``--files`` the output folder gets exactly three plain files instead,
``speedfines.csv``, ``avgspeedfines.csv`` and ``accidents.csv``, and the invalid
lines go to ``OUTPUT_DIR-rejected``. Lines
read from text files have no line_id; their rejected rows carry the file
name in ``source`` instead.
"""

from __future__ import annotations

import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.lines import invalid_reason
from roadwatch.plans.accidents import accidents
from roadwatch.plans.average_speed import avg_speed_fines
from roadwatch.plans.feed import checked_lines
from roadwatch.plans.speeding import speed_fines
from roadwatch.schema import REPORT_COLUMNS
from roadwatch.sources.reports_csv import read_report_csv, write_report, write_reports_csv
from roadwatch.sources.feed import read_lines
from roadwatch.sources.tables import read_lines_table


def three_reports(reports: DataFrame) -> dict[str, DataFrame]:
    """The application's three reports, keyed by their file names."""
    return {
        "speedfines": speed_fines(reports),
        "avgspeedfines": avg_speed_fines(reports),
        "accidents": accidents(reports),
    }


def _counts(spark: SparkSession, paths: dict[str, str], rejected: DataFrame) -> DataFrame:
    parts = [
        read_report_csv(spark, path, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name, path in paths.items()
    ]
    parts.append(rejected.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("rejected").alias("report"), "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = read_lines(spark, path)
    return lines.select(
        F.lit(None).cast("long").alias("line_id"),
        F.lit(None).cast("int").alias("batch_no"),
        F.col("value").alias("line"),
        "source",
    )


def run_telematics_job(
    spark: SparkSession, lines_path: str, output_dir: str, text: bool = False, files: bool = False
) -> DataFrame:
    """Run the job; returns one row per output (report, rows), rejected lines included.

    The lines are parsed once and kept on executors' memory and disk while
    the four outputs are written. With ``files`` each report is one plain file,
    written by one task.
    """
    out = output_dir.rstrip("/")
    rejected = f"{out}-rejected" if files else f"{out}/rejected"
    if text:
        lines = _text_lines(spark, lines_path)
    else:
        lines = read_lines_table(spark, lines_path).withColumn("source", F.lit(lines_path))
    checked = checked_lines(lines, extra=("source",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where(~F.col("valid")).select(
            "line_id", "batch_no", "source", "line", invalid_reason(F.col("line")).alias("reason")
        ).write.mode("overwrite").parquet(rejected)
        reports = checked.where("valid").select(*REPORT_COLUMNS)
        paths = {}
        for name, df in three_reports(reports).items():
            paths[name] = f"{out}/{name}.csv" if files else f"{out}/{name}"
            write_report(df, paths[name], single_file=files)
    finally:
        checked.unpersist()
    return _counts(spark, paths, spark.read.parquet(rejected))


def deliver_report_files(reports: DataFrame, output_dir: str) -> DataFrame:
    """Write the three reports as single files speedfines.csv, avgspeedfines.csv
    and accidents.csv in ``output_dir``; returns their lines as (file, line)."""
    spark = reports.sparkSession
    paths = write_reports_csv(three_reports(reports), output_dir)
    parts = [
        spark.read.option("lineSep", "\n").text(path).select(F.lit(f"{name}.csv").alias("file"), F.col("value").alias("line"))
        for name, path in paths.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def read_report_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lines of the three plain report files: ``file``, then all fields, null where a file lacks one.

    A speed fine's time is in ``time1``.
    """
    parts = []
    for name in ("speedfines", "avgspeedfines", "accidents"):
        rows = read_report_csv(spark, f"{output_dir.rstrip('/')}/{name}.csv", name).withColumnRenamed("time", "time1")
        parts.append(rows.withColumn("file", F.lit(f"{name}.csv")))
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return rows.select("file", "time1", "time2", "vid", "xway", "seg", "dir", "pos", "spd", "avg_spd")


def main(argv: list[str]) -> int:
    args = [a for a in argv[1:] if a not in ("--text", "--files")]
    if len(args) != 2:
        print(__doc__, file=sys.stderr)
        return 2
    from roadwatch.session import build_session

    spark = build_session()
    run_telematics_job(spark, args[0], args[1], text="--text" in argv, files="--files" in argv).show()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv))
