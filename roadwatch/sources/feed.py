"""The raw text feed: one UTF-8 text file per arrival batch, one report per line.

``write_feed_files`` lays a lines table out as delivered; ``read_feed_lines``
reads such a folder back keeping every character of every line. Only the line
feed separates lines: a carriage return before it, a byte-order mark, blanks
and commas all stay in the line.

Spark splits large files over many tasks, but its line reader drops a
byte-order mark at the start of a file. A file whose lines are three bytes
shorter than the file has lost one; it is put back on the file's first line.
The size of a compressed file tells nothing of its lines: there a byte-order mark
at the start stays lost, and everything else is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_DIR = "batch_no"
# Endings by which Spark knows compressed text files.
COMPRESSED = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Raw text lines with every character kept: ``value`` and ``source``, the line's file.

    Only line feeds separate lines. Large files are read by many tasks. On a
    stream each arriving file is one row until it is split, so a stream takes
    files of up to some hundred megabytes.
    """
    if streaming:
        files = spark.readStream.schema("value STRING").text(path, wholetext=True)
        pieces = files.select(F.split("value", "\n", -1).alias("lines"), F.col("_metadata.file_path").alias("source"))
        # The piece after the last line feed is a line only if it is not empty.
        ended = F.element_at("lines", -1) == ""
        lines = F.when(ended, F.slice("lines", 1, F.size("lines") - 1)).otherwise(F.col("lines"))
        return pieces.select(F.explode(lines).alias("value"), "source")
    lines = spark.read.schema("value STRING").text(path, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_size").alias("size"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id().alias("id")).alias("at"),
    )
    files = lines.groupBy("source").agg(
        F.min("at").alias("first"), (F.first("size") - F.sum(F.octet_length("value") + 1)).alias("missing")
    )
    # Three bytes are missing, or two if the last line has no line feed.
    marked = files.where(~F.col("source").rlike(COMPRESSED) & (F.col("missing") >= 2)).select(F.col("source").alias("marked"), "first")
    lost = (F.col("source") == F.col("marked")) & (F.col("at") == F.col("first"))
    value = F.when(F.col("marked").isNotNull(), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value"))
    return lines.join(marked, lost, "left").select(value.alias("value"), "source")


def write_feed_files(lines: DataFrame, folder: str) -> None:
    """Write one text file per batch_no below ``folder``, lines in line_id order.

    Each batch goes to one task, which writes ``folder/batch_no=<n>/part-*.txt``
    with every line followed by a line feed. An existing folder is replaced.
    """
    (
        lines.select("batch_no", "line_id", F.col("line").alias("value"))
        .repartition(F.col("batch_no"))
        .sortWithinPartitions("batch_no", "line_id")
        .drop("line_id")
        .write.mode("overwrite")
        .partitionBy(BATCH_DIR)
        .option("lineSep", "\n")
        .text(folder)
    )


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a feed folder: batch_no (from the file's folder) and value."""
    batch = F.regexp_extract("source", r"/batch_no=(-?[0-9]+)/", 1).cast("int")
    return read_lines(spark, folder).select(batch.alias("batch_no"), "value")
