"""Score documents for quality with a kernel model over simple text statistics.

Each text is described by a dozen statistics. Random Fourier features turn
them into cosines whose products approximate a Gaussian kernel, so ridge
regression on the cosines behaves like kernel regression. Its normal equations
are sums over documents: every task adds up its own share, and only the sums
travel. Isotonic regression then maps the ridge output to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.tables import added_up, named_vectors, prepare_workers, stored, table
from roadwatch.llm.words import NOT_BLANK, words_of

#: Random cosines; the approximation error shrinks with their square root.
FEATURES = 256
#: Width of the Gaussian kernel, in standard deviations of a statistic.
WIDTH = 3.0
RIDGE = 1e-3
#: Steps per unit of ridge output in the calibration.
STEPS = 500

# Kinds of bytes that are counted: other, blank, upper case, lower case, digit,
# full stops and commas, other punctuation, symbols, line ends, beyond ASCII.
_KINDS = np.zeros(256, np.int32)
_KINDS[[0x20, *range(0x09, 0x0E)]] = 1
_KINDS[0x41:0x5B], _KINDS[0x61:0x7B], _KINDS[0x30:0x3A] = 2, 3, 4
_KINDS[list(b".,")], _KINDS[list(b"!?;:'\"()-")], _KINDS[list(b"#*$%&|<>=+~^_/\\@{}[]")] = 5, 6, 7
_KINDS[0x0A], _KINDS[0x80:0xC0], _KINDS[0xC0:] = 8, 9, 10
_N_KINDS = 11

STATISTICS = 13


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` numbers for each text; a null text counts as empty."""
    rows = [np.zeros((0, STATISTICS))]
    for t in words_of(texts, NOT_BLANK, lower=False):
        n = len(t.first) - 1
        text = np.repeat(np.arange(n, dtype=np.int32) * _N_KINDS, np.diff(t.edges))
        kinds = np.bincount(text + _KINDS[t.data], minlength=n * _N_KINDS).reshape(n, _N_KINDS).astype(float)
        chars = np.maximum(kinds.sum(1) - kinds[:, 9], 1)  # code points: continuation bytes do not count
        ink = np.maximum(chars - kinds[:, 1] - kinds[:, 8], 1)
        words = np.diff(t.first)
        some = np.maximum(words, 1)
        where = t.text_of_word()
        share = lambda flags, at: np.bincount(where[at], weights=flags, minlength=n) / some
        again = (t.hashes[1:] == t.hashes[:-1]) & (where[1:] == where[:-1])
        order = np.lexsort((t.hashes, where))
        new = np.ones(len(order), bool)
        new[1:] = (t.hashes[order][1:] != t.hashes[order][:-1]) | (where[order][1:] != where[order][:-1])
        rows.append(
            np.column_stack(
                [
                    np.log1p(words),
                    np.log1p(ink / some),
                    kinds[:, 2] / np.maximum(kinds[:, 2] + kinds[:, 3], 1),
                    kinds[:, 4] / ink,
                    kinds[:, 5] / some,
                    kinds[:, 6] / some,
                    kinds[:, 7] / some,
                    kinds[:, 10] / ink,
                    np.log1p(kinds[:, 8]) / np.log1p(some),
                    share(again.astype(float), slice(1, None)),
                    np.log1p(np.bincount(where[order], weights=new, minlength=n)) / np.log1p(some),
                    share((t.end - t.start == 1).astype(float), slice(None)),
                    words == 0,
                ]
            )
        )
    return np.concatenate(rows)


@dataclass
class QualityModel:
    """What scoring needs: the statistics' scale, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    chances: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The chance that a text is good, from 0 to 1."""
        output = cosines(statistics, self.mean, self.scale) @ self.weights
        return np.interp(output, self.outputs, self.chances)


def cosines(statistics: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features, and a constant; the same for every caller."""
    draw = np.random.default_rng(3)
    directions = draw.normal(scale=1 / WIDTH, size=(STATISTICS, FEATURES))
    phases = draw.uniform(0, 2 * np.pi, FEATURES)
    x = np.clip((statistics - mean) / scale, -10, 10)
    return np.column_stack([np.cos(x @ directions + phases) * np.sqrt(2 / FEATURES), np.ones(len(x))])


def with_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each document, stored for repeated use."""
    prepare_workers(documents.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _listed(batch.column(0), text_statistics(batch.column(1)))

    slim = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(slim.mapInArrow(measure, "doc_id long, statistics array<double>"), "text-statistics")


def _listed(ids: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    edges = np.arange(len(values) + 1, dtype=np.int32) * STATISTICS
    lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(values.ravel()))
    return pa.RecordBatch.from_arrays([ids, lists], names=["doc_id", "statistics"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def fold() -> F.Column:
    """0, 1 or 2 from a document's id; documents of fold 1 are never learnt from."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).cast("int")


def train(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model on labelled documents outside fold 1.

    ``labels`` needs ``doc_id`` and ``quality`` (1 is good); null labels are left
    out. Without any label, every document scores 0.5.
    """
    good = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label"))
    rows = stored(
        statistics.where(fold() != 1).join(good.where("label is not null"), "doc_id")
        .select(fold().alias("fold"), "label", "statistics"),
        "labelled-statistics",
    )
    moments = rows.select(
        *[f(F.col("statistics")[i]).alias(f"{f.__name__}{i}") for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]
    ).first()
    moments = np.array([x or 0.0 for x in moments])
    mean, scale = moments[:STATISTICS], np.maximum(moments[STATISTICS:], 1e-3)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x, y = cosines(_matrix(batch.column(2)), mean, scale), batch.column(1).to_numpy()
            part = batch.column(0).to_numpy() // 2
            for k in (0, 1):
                own = x[part == k]
                sums[k] += own.T @ np.column_stack([own, y[part == k]])
        yield named_vectors({0: sums[0], 2: sums[1]})

    nothing = np.zeros((FEATURES + 1) * (FEATURES + 2))
    sums = {0: nothing, 2: nothing} | added_up(rows.mapInArrow(add_up, "name int, total binary"))

    def solved(total: np.ndarray) -> np.ndarray:
        total = total.reshape(FEATURES + 1, FEATURES + 2)
        penalty = RIDGE * max(total[-1, -2], 1) * np.eye(FEATURES + 1)
        penalty[-1, -1] = 1e-9
        return np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    other = {0: solved(sums[2]), 2: solved(sums[0])}

    def out_of_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = cosines(_matrix(batch.column(2)), mean, scale)
            output = np.where(batch.column(0).to_numpy() == 0, x @ other[0], x @ other[2])
            steps = np.rint(np.clip(output, -1, 2) * STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column(1)], names=["step", "label"])

    curve = (
        rows.mapInArrow(out_of_fold, "step int, label double")
        .groupBy("step")
        .agg(F.count("*").alias("n"), F.avg("label").alias("mean"))
        .orderBy("step")
        .collect()  # at most three times STEPS rows
    )
    return QualityModel(mean, scale, solved(sums[0] + sums[2]), *isotonic([(r.step / STEPS, r.n, r.mean) for r in curve]))


def isotonic(points: list[tuple[float, int, float]]) -> tuple[np.ndarray, np.ndarray]:
    """The closest rising curve through weighted points, given in order of x.

    Neighbours that fall are pooled until none does. A curve through the pools'
    centres keeps different outputs apart.
    """
    pools: list[list[float]] = []
    for x, n, y in points:
        pools.append([x, n, y])
        while len(pools) > 1 and pools[-2][2] >= pools[-1][2]:
            x2, n2, y2 = pools.pop()
            x1, n1, y1 = pools.pop()
            n = n1 + n2
            pools.append([(x1 * n1 + x2 * n2) / n, n, (y1 * n1 + y2 * n2) / n])
    if not pools:
        return np.array([0.0]), np.array([0.5])
    x, _, y = map(np.array, zip(*pools))
    return np.concatenate([[x[0] - 1], x, [x[-1] + 1]]), np.concatenate([[0.9 * y[0]], y, [0.1 + 0.9 * y[-1]]])


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A
    null or empty text is scored as one without words. Rows that repeat an id
    are scored one by one. ``held_out`` marks documents of fold 1, whose labels
    the model has not seen; ``predicted`` is 1 from a score of 0.5.
    """
    statistics = with_statistics(documents)
    model = train(statistics, labels)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(_matrix(batch.column(1))))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    scores = statistics.mapInArrow(rate, "doc_id long, score double")
    held_out = F.coalesce(fold() == 1, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.5 or more, with all their columns."""
    model = train(with_statistics(documents), labels)
    at = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_statistics(batch.column(at))) >= 0.5))

    return documents.mapInArrow(keep, documents.schema)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of every document, learnt from the labels table."""
    return quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
