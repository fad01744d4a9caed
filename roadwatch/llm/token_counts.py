"""Keep token totals by source, language and tokenizer up to date.

Counting a corpus again for every change would cost as much as the first count.
Instead each batch of changes is summed up and added to a ledger: inserted
documents add their tokens, deleted ones subtract them, and a revised count
does both. Totals are the sum of the ledger. A batch counts once however often
it is committed, so a job that failed half-way can simply run again.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.tables import prepare_workers

#: How the tokenizers with rank files split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]

_LOADED: dict[str, object] = {}


def _tokenizer(name: str, ranks: bytes):
    """The tokenizer of a rank file, built once in each Python worker."""
    if name not in _LOADED:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        _LOADED[name] = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
    return _LOADED[name]


def count_tokens(documents: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` for each document.

    ``rank_file`` is a tokenizer's rank file on the machine that runs the driver;
    its name without the ending is the tokenizer's version. A null or empty
    text has no tokens.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    version = os.path.basename(rank_file).rsplit(".", 1)[0]
    with open(rank_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(version, ranks.value).encode_to_numpy
        for batch in batches:
            # A few texts at a time, so that a batch of long ones is not held twice.
            numbers = np.fromiter((_length(encode, text) for text in batch.column(3)), np.int64, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(numbers)], names=["doc_id", "source", "lang", "n_tokens"])

    slim = documents.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(c).cast("string").alias(c) for c in ("source", "lang", "text")])
    counted = slim.mapInArrow(count, "doc_id long, source string, lang string, n_tokens long")
    return counted.withColumn("tokenizer", F.lit(version))


def _length(encode, text: pa.Scalar) -> int:
    return len(encode(text.as_py(), disallowed_special=())) if text.is_valid else 0


def inserted(counts: DataFrame) -> DataFrame:
    """Changes for new documents, from their counts."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), F.col("n_tokens").alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes for documents that go, from the counts they had."""
    return counts.select(*KEYS, F.lit(-1).cast("long").alias("documents"), (-F.col("n_tokens")).alias("tokens"))


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes for documents whose text, group or tokenizer changed."""
    return deleted(old).union(inserted(new))


def commit(spark: SparkSession, ledger: str, batch_id: str, changes: DataFrame) -> None:
    """Add a batch of changes to the ledger folder, unless it is there already.

    Changes are written first and become valid with their commit, one row that
    names them. If two attempts at one batch both commit, the first by name counts.
    """
    done = _read(spark, f"{ledger}/commits")
    if done is not None and not done.where(F.col("batch_id") == batch_id).isEmpty():
        return
    attempt = uuid.uuid4().hex
    name = [F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt")]
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.select(*name, *KEYS, "documents", "tokens").write.mode("append").parquet(f"{ledger}/changes")
    spark.range(1).select(*name).write.mode("append").parquet(f"{ledger}/commits")


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``n_documents`` and ``n_tokens``: the sum of all committed changes.

    Groups without any document left are not returned.
    """
    valid = spark.read.parquet(f"{ledger}/commits").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return (
        spark.read.parquet(f"{ledger}/changes")
        .join(valid, ["batch_id", "attempt"], "left_semi")
        .groupBy(*KEYS)
        .agg(F.sum("documents").alias("n_documents"), F.sum("tokens").alias("n_tokens"))
        .where("n_documents <> 0 or n_tokens <> 0")
    )


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
