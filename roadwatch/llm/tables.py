"""Reading the corpus tables, storing intermediate ones, and bounded broadcasts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.session import ship_package, work_dir

#: Bits of a sieve: 8 MB, whatever number of hashes goes in.
SIEVE_BITS = 26

#: Partial sums that one task adds up.
ADDED_TOGETHER = 8

#: Texts that go to a Python worker together, unless the session sets another number.
BATCH_TEXTS = "1000"


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers, and keep their batches small.

    Spark's default of 10,000 rows suits numbers; with texts, a batch would take
    tens of megabytes several times over, in the JVM and in Python.
    """
    ship_package(spark)
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the tables in a folder of ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so losing
    an executor does not repeat the work before this point, and a table used
    twice is computed once. ``compression`` names a codec other than the session's.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def added_up(shares: DataFrame) -> dict[int, np.ndarray]:
    """Add up vectors that tasks have summed over their share of the rows.

    ``shares`` has the columns ``name int, total binary``: vectors of 64-bit floats, of
    few different names, each name with vectors of one length. They are added
    in a tree, so no task and not the driver reads more than ``ADDED_TOGETHER`` of them,
    however many tasks there were.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield named_vectors(_total(pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist())))

    shares = stored(shares, "shares")
    while (n := shares.count()) > ADDED_TOGETHER:
        shares = stored(shares.repartition(-(-n // ADDED_TOGETHER)).mapInArrow(add, shares.schema), "shares")
    return _total(shares.collect())


def named_vectors(vectors: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Rows for :func:`added_up`."""
    totals = [np.asarray(v, np.float64).tobytes() for v in vectors.values()]
    return pa.RecordBatch.from_arrays([pa.array([*vectors], pa.int32()), pa.array(totals, pa.binary())], names=["name", "total"])


def _total(pairs: Iterable[tuple[int, bytes]]) -> dict[int, np.ndarray]:
    total: dict[int, np.ndarray] = {}
    for name, values in pairs:
        total[name] = total.get(name, 0) + np.frombuffer(values)
    return total


def sieve_of(hashes: DataFrame, column: str) -> np.ndarray:
    """Fold a column of 64-bit hashes into a bitmap of ``2 ** SIEVE_BITS`` bits.

    The bitmap's size is fixed, so it can be broadcast whatever the number of
    hashes. It lets every hash of the column through, and others with a chance
    that grows with the share of set bits: what passes still has to be joined.
    """
    words = (
        hashes.where(F.col(column).isNotNull())
        .select(F.shiftrightunsigned(column, 64 - SIEVE_BITS).alias("slot"))
        .groupBy(F.shiftrightunsigned("slot", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
        .toArrow()
    )
    sieve = np.zeros(2 ** (SIEVE_BITS - 6), dtype=np.uint64)
    sieve[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return sieve


def passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes the sieve lets through."""
    slot = hashes.view(np.uint64) >> np.uint64(64 - SIEVE_BITS)
    return (sieve[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def ragged(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """A list column from the values of all lists, one after the other, and each list's length."""
    edges = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=edges[1:])
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(values))
