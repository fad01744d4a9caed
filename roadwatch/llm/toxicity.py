"""Predict toxicity categories one after the other with a chain of linear models.

Categories depend on each other: spam that insults is, first of all, an
insult. So the model of each category also sees the chances that the models
before it gave. While learning, those chances come from models that had not
seen the document (out of fold), as they will for new documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.tables import prepare_workers, ragged, stored, table
from roadwatch.llm.words import ALPHANUMERIC, words_of

#: Labelled documents that the models learn from; the rest is left for checks.
MAX_TRAINING_DOCUMENTS = 20_000
#: Words that tell the most about each category.
WORDS_PER_CATEGORY = 200
#: A word must occur in so many training documents.
LEAST_DOCUMENTS = 4
FOLDS = 3
PENALTY = 1.0


@dataclass
class Chain:
    """Known words, in order of their hashes, and a weight vector for each category."""

    words: np.ndarray
    weights: list[np.ndarray]

    def chances(self, texts: pa.Array) -> np.ndarray:
        """A row of chances for each text, a column for each category."""
        out = [np.zeros((0, len(self.weights)))]
        for t in words_of(texts, ALPHANUMERIC):
            out.append(self._follow(len(t.first) - 1, *present(t.hashes, t.text_of_word(), self.words)))
        return np.concatenate(out)

    def _follow(self, n: int, text: np.ndarray, word: np.ndarray) -> np.ndarray:
        chances = np.zeros((n, len(self.weights)))
        for k, w in enumerate(self.weights):
            total = np.bincount(text, weights=w[word], minlength=n) + chances[:, :k] @ w[len(self.words) : -1]
            chances[:, k] = logistic(total + w[-1])
        return chances


def present(hashes: np.ndarray, text: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text and the place of a known word in it, each once."""
    if not len(known):
        return text[:0], text[:0]
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    found = known[at] == hashes
    pairs = np.unique(text[found] * len(known) + at[found])
    return pairs // len(known), pairs % len(known)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], PENALTY)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = logistic(x @ w)
        slope = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        w -= step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w


def train(documents: DataFrame, labels: DataFrame, categories: tuple[str, ...]) -> Chain:
    """Fit the chain on at most ``MAX_TRAINING_DOCUMENTS`` labelled documents.

    ``labels`` has ``doc_id`` and a column of 0 and 1 for each category, in the
    order of the chain; a row with a null among them is left out. The documents
    with the smallest hashes of their ids are taken, so the choice is the same
    each time. Without labels every chance is 0.5.
    """
    prepare_workers(documents.sparkSession)
    marks = [F.col(c).cast("double").alias(f"mark{k}") for k, c in enumerate(categories)]
    sample = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), *marks).dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCUMENTS)
    )
    slim = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The sample has a fixed greatest size, so it can go to every task.
    chosen = slim.join(F.broadcast(sample), "doc_id").select("text", F.array(*[f"mark{k}" for k in range(len(categories))]).alias("marks"))
    rows = stored(chosen.mapInArrow(_distinct_words, "marks array<double>, words array<long>"), "toxicity-training")
    known = _telling_words(rows, len(categories))

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            text, word = present(lists.flatten().to_numpy().view(np.uint64), text, known)
            counts = np.bincount(text, minlength=len(lists))
            yield pa.RecordBatch.from_arrays([batch.column(0), ragged(word, counts)], names=["marks", "words"])

    got = rows.mapInArrow(sparse, "marks array<double>, words array<long>").toArrow().combine_chunks()
    x = np.zeros((len(got), len(known)))
    y = np.zeros((len(got), len(categories)))
    if len(got):
        lists = got["words"].combine_chunks()
        x[np.repeat(np.arange(len(got)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1
        y = got["marks"].combine_chunks().flatten().to_numpy().reshape(-1, len(categories))
    return Chain(known, _chained(x, y))


def _chained(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Weights for each category, learnt with the out-of-fold chances of those before it."""
    # Equal rows share a fold, so copies of a document do not leak into its chance.
    part = (x @ np.random.default_rng(5).random(x.shape[1]) * 1e6).astype(np.int64) % FOLDS
    weights = []
    for k in range(y.shape[1]):
        weights.append(fit(x, y[:, k]))
        unseen = np.zeros(len(x))
        for fold in range(FOLDS):
            w = fit(x[part != fold], y[part != fold, k])
            unseen[part == fold] = logistic(x[part == fold] @ w[:-1] + w[-1])
        x = np.column_stack([x, unseen])
    return weights


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in words_of(batch.column(0), ALPHANUMERIC):
            order = np.lexsort((t.hashes, text := t.text_of_word()))
            hashes, text = t.hashes[order], text[order]
            new = np.ones(len(order), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            counts = np.bincount(text[new], minlength=len(t.first) - 1)
            marks = batch.column(1).slice(t.rows.start, len(counts))
            yield pa.RecordBatch.from_arrays([marks, ragged(hashes[new].view(np.int64), counts)], names=["marks", "words"])


def _telling_words(rows: DataFrame, n_categories: int) -> np.ndarray:
    """The words whose presence separates each category best, by the chi-square statistic."""
    sums = [F.sum(F.col("marks")[k]).alias(f"with{k}") for k in range(n_categories)]
    whole = rows.select(F.count("*").alias("n"), *sums).first()
    counted = rows.select("marks", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), *sums)
    best: set[int] = set()
    for k in range(n_categories):
        total, marked = whole["n"], whole[f"with{k}"] or 0
        if not 0 < marked < total:
            continue
        expected = F.col("n") * F.lit(marked / total)
        spread = expected * F.lit(1 - marked / total) * (1 - (F.col("n") - 1) / F.lit(total)) + 1e-9
        strength = (F.col(f"with{k}") - expected) * F.abs(F.col(f"with{k}") - expected) / spread
        top = counted.where(F.col("n") >= LEAST_DOCUMENTS).orderBy(strength.desc(), "word").limit(WORDS_PER_CATEGORY)
        best.update(r.word for r in top.select("word").collect())
    return np.sort(np.array(list(best), dtype=np.int64).view(np.uint64))


def toxicity_scores(documents: DataFrame, labels: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """Chances of each category for every document, from its whole text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``<category>_chance`` for each category, and for each
    category a boolean of its name (chance of 0.5 or more). A null or empty
    text has no words and gets the chances of such a text. Rows that repeat an
    id are scored one by one.
    """
    chain = train(documents, labels, categories)
    names = [f"{c}_chance" for c in categories]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = chain.chances(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, chances.T)], names=["doc_id", *names])

    slim = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = slim.mapInArrow(rate, ", ".join(["doc_id long", *[f"`{n}` double" for n in names]]))
    return scored.withColumns({c: F.col(f"`{n}`") >= 0.5 for c, n in zip(categories, names)})


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: first whether it insults, then whether it is insulting spam.

    The labels table marks toxic and low-quality documents; those that are both
    make up the second category.
    """
    labels = table(spark, tables_dir, "labels")
    spam = (F.col("toxic") == 1) & (F.col("quality") == 0)
    marked = labels.select("doc_id", "toxic", spam.cast("int").alias("toxic_spam"))
    return toxicity_scores(table(spark, tables_dir, "documents"), marked, ("toxic", "toxic_spam"))
