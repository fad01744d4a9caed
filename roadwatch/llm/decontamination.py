"""Find documents that contain passages of evaluation benchmarks.

Documents and benchmark items are compared by winnowing. Every window of
``SPAN`` words picks the smallest hash of its ``GRAM``-word grams. Equal
windows pick equal grams, so a passage of ``SPAN`` words or more that a
document shares with an item always shows up as a common fingerprint, though
only about a quarter of all grams are kept. Where fingerprints meet, the match
is extended word by word to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.tables import passes, prepare_workers, ragged, sieve_of, stored, table
from roadwatch.llm.words import ALPHANUMERIC, Words, grams, mix, words_of

#: Words that a document and an item must share in a row.
SPAN = 13
#: Words of a fingerprinted gram; each window of SPAN words holds SPAN - GRAM + 1 of them.
GRAM = 7

FINGERPRINTS = (
    "row long, id long, n_words long, fingerprint long, gram int, position long, before array<long>, after array<long>"
)


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Measure how much of each document repeats benchmark items.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored. Words are runs of ASCII letters,
    digits and characters beyond ASCII, in lower case. A word is hit when it
    lies in ``SPAN`` consecutive words of an item; an item with fewer words
    counts where it occurs whole.

    Returns a row for each row of ``documents``: ``doc_id``, ``n_words``,
    ``n_hit``, ``n_items`` (items found), ``items_sha256`` (of their ids, sorted
    as strings and joined by commas), ``contaminated`` (a twentieth of the words
    or more is hit) and ``items`` (the sorted ids). A null or empty text has no
    words and is not contaminated; items without words are never found; an item
    without an id hits words but is not counted. Rows that repeat a ``doc_id``
    are judged one by one. An empty benchmark leaves all documents clean.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    items = stored(
        benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(lambda batches: _fingerprints(batches, None, ()), FINGERPRINTS),
        "benchmark-fingerprints",
    ).where("fingerprint is not null")
    short = tuple(r.gram for r in items.where(F.col("n_words") < SPAN).select("gram").distinct().collect())
    sieve = spark.sparkContext.broadcast(sieve_of(items, "fingerprint"))
    found = stored(
        documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(lambda batches: _fingerprints(batches, sieve, short), FINGERPRINTS),
        "document-fingerprints",
    )
    # An item that repeats itself counts once for each fingerprint and what stands around it.
    items = items.select("id", "n_words", "fingerprint", "gram", "before", "after").distinct()
    return _judged(found.where("fingerprint is null"), _extended(found.where("fingerprint is not null"), items))


def _extended(found: DataFrame, items: DataFrame) -> DataFrame:
    """Join fingerprints and extend each match; keep runs that are long enough."""
    ours, theirs = found.alias("d"), items.alias("i")
    # Entry k of before and after hashes the nearest k words, so equal entries count the equal words.
    same = "size(filter(zip_with(d.{0}, i.{0}, (x, y) -> x = y), equal -> equal))"
    return (
        ours.join(theirs, (F.col("d.fingerprint") == F.col("i.fingerprint")) & (F.col("d.gram") == F.col("i.gram")))
        .select(
            "d.row",
            F.col("i.id").alias("item_id"),
            (F.col("d.position") - F.expr(same.format("before"))).alias("first"),
            (F.col("d.position") + F.col("d.gram") + F.expr(same.format("after"))).alias("last"),
            F.least(F.lit(SPAN), F.col("i.n_words")).alias("needed"),
        )
        .where("last - first >= needed")
    )


def _judged(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum up the runs of each document; overlapping runs count once."""
    covered = """aggregate(
        array_sort(runs), named_struct('n', 0L, 'upto', 0L),
        (sum, run) -> named_struct(
            'n', sum.n + greatest(0L, run.last - greatest(run.first, sum.upto)),
            'upto', greatest(sum.upto, run.last)),
        sum -> sum.n)"""
    hits = runs.groupBy("row").agg(
        F.collect_set(F.struct("first", "last")).alias("runs"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    hits = hits.select("row", F.expr(covered).alias("n_hit"), "items")
    nothing = F.array().cast("array<string>")
    return (
        rows.select("row", F.col("id").alias("doc_id"), "n_words")
        .join(hits, "row", "left")
        .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", nothing)})
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
            "items",
        )
    )


def _fingerprints(batches: Iterator[pa.RecordBatch], sieve, short: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """A row for each text, then one for each fingerprint that passes the sieve.

    Without a sieve, all fingerprints are returned, and a text of fewer than
    SPAN words has itself as its only one. ``short`` lists the lengths of such
    items: texts are searched for them at every word.
    """
    from pyspark import TaskContext

    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for texts in words_of(batch.column(1), ALPHANUMERIC):
            n_words = np.diff(texts.first)
            ids = batch.column(0).slice(texts.rows.start, len(n_words))
            rows = np.arange(row, row + len(n_words))
            row += len(n_words)
            nothing = pa.nulls(len(rows))
            yield _batch(rows, ids, n_words, nothing, nothing, nothing, nothing, nothing)
            where = np.repeat(np.arange(len(n_words)), n_words)
            lengths = [(GRAM, _winnowed(texts, where))]
            if sieve is None:
                lengths += [(k, texts.first[:-1][n_words == k]) for k in range(1, SPAN)]
            else:
                lengths += [(k, _grams_within(where, k)) for k in short]
            for k, at in lengths:
                hashes = mix(grams(texts.hashes, k) + np.uint64(k))[at]
                if sieve is not None:
                    kept = passes(sieve.value, hashes)
                    at, hashes = at[kept], hashes[kept]
                if not len(at):
                    continue
                text = where[at]
                reach = SPAN - k if k == GRAM else 0
                yield _batch(
                    rows[text],
                    ids.take(pa.array(text)),
                    n_words[text],
                    pa.array(hashes.view(np.int64)),
                    np.full(len(at), k, np.int32),
                    at - texts.first[text],
                    _neighbours(texts.hashes, at - 1, np.minimum(at - texts.first[text], reach), -1),
                    _neighbours(texts.hashes, at + k, np.minimum(texts.first[text + 1] - at - k, reach), 1),
                )


def _batch(*columns) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 2]
    names = [field.split()[0] for field in FINGERPRINTS.split(", ")]
    columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
    return pa.RecordBatch.from_arrays([c.cast(kind) for c, kind in zip(columns, kinds)], names=names)


def _grams_within(where: np.ndarray, k: int) -> np.ndarray:
    """The words at which k words of one text begin."""
    return np.flatnonzero(where[: max(len(where) - k + 1, 0)] == where[k - 1 :])


def _winnowed(texts: Words, where: np.ndarray) -> np.ndarray:
    """The grams that windows of SPAN words pick: the smallest hash, the last one if there are several."""
    windows = _grams_within(where, SPAN)
    if not len(windows):
        return windows
    hashes = grams(texts.hashes, GRAM)
    least, at = hashes[windows], windows.copy()
    for step in range(1, SPAN - GRAM + 1):
        other = hashes[windows + step]
        smaller = other <= least
        least[smaller], at[smaller] = other[smaller], windows[smaller] + step
    return np.unique(at)


def _neighbours(hashes: np.ndarray, begin: np.ndarray, count: np.ndarray, step: int) -> pa.ListArray:
    """For each match, hashes of its nearest 1, 2, ... ``count`` words on one side."""
    most = int(count.max(initial=0))
    out = np.zeros((len(begin), most), np.uint64)
    so_far = np.zeros(len(begin), np.uint64)
    for i in range(most):
        there = count > i
        so_far[there] = mix(so_far[there] * np.uint64(31) + hashes[begin[there] + step * i])
        out[:, i] = so_far
    return ragged(out[np.arange(most) < count[:, None]].view(np.int64), count)


def uncontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    Each row is judged by its own text, whatever other rows have its ``doc_id``.
    Rows with a null or empty text stay, and so do repeated rows.
    """
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    bad = decontaminate(texts, benchmark).where("contaminated").select(F.col("doc_id").alias("bad_text")).distinct().alias("bad")
    return documents.alias("d").join(bad, F.xxhash64("d.text") == F.col("bad.bad_text"), "left_anti")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark table."""
    return decontaminate(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
