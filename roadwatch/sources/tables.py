"""Readers of the stored tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:
``position_reports`` (the typed feed), ``report_lines`` (the raw text feed as
delivered, one row per line) and ``speed_zones`` (enforcement zones).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.schema import LINES_SCHEMA, REPORT_SCHEMA

ZONES_DDL = (
    "zone_id BIGINT, xway INT, dir INT, first_seg INT, last_seg INT, max_avg_mph INT, label STRING"
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Position reports with the fixed eight-int schema (no inference)."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path)


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed as a table: line_id, batch_no, line."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Enforcement zones."""
    return spark.read.schema(ZONES_DDL).parquet(path)


def reports_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_reports(spark, table_path(tables_dir, "position_reports"))


def lines_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines_table(spark, table_path(tables_dir, "report_lines"))


def zones_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_zones(spark, table_path(tables_dir, "speed_zones"))
