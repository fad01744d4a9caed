"""Score documents by how well a small network predicts each word from both sides.

Frequent words are classes of their own, all others share classes by length and
script, and each class is split into groups by the words' hashes. The network
sees the two words before and the two after a gap, frequent ones as themselves
and others by a finer hash, and predicts the class and the group in it; corpus
counts give the word within both. A document's score is the sum of the log-probabilities of its words, each
with that word hidden and all others in place.

The network's size is fixed. It learns its first weights from a small
sample, then every task trains a copy on its share of the whole corpus, and the
copies are averaged by the number of words that they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.tables import added_up, named_vectors, prepare_workers, ragged, stored, table
from roadwatch.llm.words import ALPHANUMERIC, Words, words_of

#: Words with a class of their own.
FREQUENT = 96
#: Other words share a class by length, up to 16 bytes, and by whether they begin with an ASCII character.
SHARED = 32
CLASSES = FREQUENT + SHARED
#: Groups that words of shared classes are predicted in.
GROUPS = 64
#: Different inputs for words of shared classes.
SEEN = 2048
#: Words whose counts are sent to the tasks; the others are joined with the table of counts.
KNOWN = 50_000
#: Words that a task counts before it passes their counts on.
COUNTED_TOGETHER = 2_000_000
HIDDEN = 32
#: Places around the gap.
AROUND = (-2, -1, 1, 2)
#: Documents that the first weights are learnt from.
FIRST_DOCUMENTS = 1_000
#: Gaps that are handled together.
STEP = 2048
#: Larger steps cost less a word; they do for the pass over the whole corpus.
CORPUS_STEP = 8192


@dataclass
class Vocabulary:
    """Known words in order of their hashes, with their classes and log-shares of them."""

    hashes: np.ndarray
    classes: np.ndarray
    shares: np.ndarray
    rare: np.ndarray  # log-share of a word that occurs once, in each shared class or each group of each

    def look_up(self, t: Words) -> tuple[np.ndarray, np.ndarray]:
        """Class of each word, and the log of its share in class and group; that of an unknown word lacks the log of its count."""
        return self.find(t)[:2]

    def find(self, t: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same, and which words are known."""
        classes, known = FREQUENT + shared_class(t), np.zeros(len(t.hashes), bool)
        rare = self.rare.reshape(SHARED, -1)
        shares = rare[classes - FREQUENT, group(t.hashes) % rare.shape[1]]
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, t.hashes), len(self.hashes) - 1)
            known = self.hashes[at] == t.hashes
            classes = np.where(known, self.classes[at], classes)
            shares = np.where(known, self.shares[at], shares)
        return classes, shares, known


def shared_class(t: Words) -> np.ndarray:
    """The class that a word shares if it is not a frequent one."""
    return np.minimum(t.end - t.start, SHARED // 2) - 1 + (t.data[t.start] >= 0x80) * (SHARED // 2)


def group(hashes: np.ndarray) -> np.ndarray:
    """The group of each word in a shared class."""
    return (hashes % np.uint64(GROUPS)).astype(np.int64)


def seen_as(classes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """What the network sees of each word: its own class, or a hash beyond the classes and the mark for no word."""
    return np.where(classes < FREQUENT, classes, CLASSES + 1 + (hashes % np.uint64(SEEN)).astype(np.int64))


class Network:
    """Words around a gap to the class and group in it: one hidden layer, trained with Adam."""

    def __init__(self, weights: list[np.ndarray] | None = None):
        if weights is None:
            draw = np.random.default_rng(23)
            around = draw.normal(scale=0.1, size=(len(AROUND), CLASSES + 1 + SEEN, HIDDEN))
            weights = [around, np.zeros(HIDDEN)]
            for n in (CLASSES, GROUPS):
                weights += [draw.normal(scale=0.1, size=(HIDDEN, n)), np.zeros(n)]
        self.weights = [w.astype(np.float32) for w in weights]
        self.moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        self.steps = 0

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        places, constant = self.weights[:2]
        hidden = constant + sum(places[i][around[i]] for i in range(len(AROUND)))
        return np.tanh(hidden, out=hidden)

    def _chances(self, hidden: np.ndarray, head: int) -> np.ndarray:
        """Of all classes, or with head 1 of all groups."""
        out, constant = self.weights[2 + 2 * head : 4 + 2 * head]
        chances = hidden @ out
        chances += constant
        np.clip(chances, -30, 30, out=chances)
        np.exp(chances, out=chances)
        chances /= chances.sum(1, keepdims=True)
        return chances

    def log_probability(self, around: np.ndarray, target: np.ndarray, groups: np.ndarray | None = None) -> np.ndarray:
        """Of the class in each gap, and of the group in shared classes if groups are given."""
        result = np.empty(len(target))
        for begin in range(0, len(target), STEP):
            some = slice(begin, begin + STEP)
            hidden = self._hidden(around[:, some])
            result[some] = np.log(self._chances(hidden, 0)[np.arange(len(hidden)), target[some]])
            if groups is not None:
                shared = np.flatnonzero(target[some] >= FREQUENT)
                chances = self._chances(hidden[shared], 1)
                result[begin + shared] += np.log(chances[np.arange(len(shared)), groups[begin + shared]])
        return result

    def learn(self, around: np.ndarray, target: np.ndarray, groups: np.ndarray, rate: float, step: int = STEP) -> None:
        """One pass over the gaps, in small steps."""
        for begin in range(0, len(target), step):
            near, right, part = around[:, begin : begin + step], target[begin : begin + step], groups[begin : begin + step]
            slopes = [np.zeros_like(w) for w in self.weights[2:]]
            # A long step is worked out in blocks that fit in a core's cache.
            blocks = [slice(first, first + STEP) for first in range(0, len(right), STEP)]
            back = np.concatenate([self._back(near[:, some], right[some], part[some], slopes) for some in blocks])
            for slope in (back, *slopes):
                slope /= len(right)
            places = np.zeros_like(self.weights[0])
            for place, words in zip(places, near):
                order = np.argsort(words.astype(np.int16), kind="stable")  # 16 bits are sorted by radix
                first = np.flatnonzero(np.diff(words[order], prepend=-1))
                place[words[order[first]]] = np.add.reduceat(back[order], first)
            self._step([places, back.sum(0), *slopes], rate)

    def _back(self, near: np.ndarray, right: np.ndarray, groups: np.ndarray, slopes: list[np.ndarray]) -> np.ndarray:
        """Slopes at the hidden layer for each gap; those of the layers above are added to ``slopes``."""
        hidden = self._hidden(near)
        back = np.zeros_like(hidden)
        shared = np.flatnonzero(right >= FREQUENT)
        for head, rows, wanted in ((0, slice(None), right), (1, shared, groups[shared])):
            below = hidden[rows]
            wrong = self._chances(below, head)
            wrong[np.arange(len(wanted)), wanted] -= 1
            back[rows] += wrong @ self.weights[2 + 2 * head].T
            slopes[2 * head] += below.T @ wrong
            slopes[2 * head + 1] += wrong.sum(0)
        back *= 1 - hidden * hidden
        return back

    def _step(self, slopes: list[np.ndarray], rate: float) -> None:
        self.steps += 1
        for w, (mean, square), slope in zip(self.weights, self.moments, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            scale = np.sqrt(square / (1 - 0.999**self.steps)) + 1e-8
            w -= rate * mean / (1 - 0.9**self.steps) / scale

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights]).astype(np.float64)

    @staticmethod
    def from_flat(values: np.ndarray) -> Network:
        shapes = [w.shape for w in Network().weights]
        edges = np.cumsum([0, *(int(np.prod(s)) for s in shapes)])
        return Network([values[a:b].reshape(s) for a, b, s in zip(edges, edges[1:], shapes)])


def gaps(classes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, what is at the places around it; beyond its text, a class that means nothing."""
    around = np.full((len(AROUND), len(classes)), CLASSES)
    for row, step in zip(around, AROUND):
        k = abs(step)
        same = text[k:] == text[:-k]
        near, far = (slice(k, None), slice(None, -k)) if step < 0 else (slice(None, -k), slice(k, None))
        row[near] = np.where(same, classes[far], CLASSES)
    return around


def vocabulary(documents: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """Count all words of the corpus and derive classes and shares; also the counts, as ``word``, ``kind`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for t in words_of(batch.column(1), ALPHANUMERIC):
                parts.append((t.hashes, shared_class(t).astype(np.int32)))
                if sum(len(h) for h, _ in parts) >= COUNTED_TOGETHER:
                    yield _counted(parts)
                    parts = []
        if parts:
            yield _counted(parts)

    counts = stored(
        documents.mapInArrow(count, "word long, kind int, n long").groupBy("word").agg(F.min("kind").alias("kind"), F.sum("n").alias("n")),
        "word-counts",
    )
    known = counts.orderBy(F.desc("n"), "word").limit(KNOWN).toArrow()
    hashes, kinds, n = known["word"].to_numpy().view(np.uint64), known["kind"].to_numpy(), known["n"].to_numpy()
    order = np.lexsort((hashes, -n))
    hashes, kinds, n = hashes[order], kinds[order], n[order]
    groups, total = group(hashes), np.zeros((SHARED, GROUPS))
    # GROUPS is a power of two, so a signed remainder equals that of the unsigned hash.
    for kind, part, words in counts.groupBy("kind", F.pmod("word", F.lit(GROUPS))).agg(F.sum("n")).collect():
        total[kind, part] = words
    own, rest = slice(None, FREQUENT), slice(FREQUENT, None)
    np.subtract.at(total, (kinds[own], groups[own]), n[own])
    rare = -np.log(np.maximum(total, 1))
    classes, shares = np.arange(len(n)), np.zeros(len(n))
    classes[rest], shares[rest] = FREQUENT + kinds[rest], np.log(n[rest]) + rare[kinds[rest], groups[rest]]
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], classes[order], shares[order], rare), counts


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    hashes, first, n = np.unique(np.concatenate([h for h, _ in parts]), return_index=True, return_counts=True)
    kinds = np.concatenate([k for _, k in parts])[first]
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(kinds), pa.array(n)], names=["word", "kind", "n"])


def train(documents: DataFrame, words: Vocabulary) -> Network:
    """First weights from a small sample, then copies trained on everything and averaged."""
    ids = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST_DOCUMENTS)
    sample = documents.join(F.broadcast(ids.distinct()), "doc_id").repartition(1)  # its size is fixed
    start = None

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network() if start is None else Network.from_flat(start), 0
        for batch in batches:
            for t in words_of(batch.column(1), ALPHANUMERIC):
                classes, _ = words.look_up(t)
                around, groups = gaps(seen_as(classes, t.hashes), t.text_of_word()), group(t.hashes)
                if start is None:
                    for rate in (0.01, 0.005, 0.002):
                        network.learn(around, classes, groups, rate)
                else:
                    network.learn(around, classes, groups, 0.001, CORPUS_STEP)
                seen += len(classes)
        yield named_vectors({0: np.append(network.flat() * seen, seen)})

    for share in (sample, documents):
        copies = added_up(share.select("doc_id", "text").mapInArrow(learn, "name int, total binary"))
        if 0 in copies and copies[0][-1]:
            start = copies[0][:-1] / copies[0][-1]
    return Network() if start is None else Network.from_flat(start)


def pseudo_likelihood(documents: DataFrame) -> DataFrame:
    """Train on ``documents`` and score each of them.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are runs of ASCII letters, digits and characters beyond ASCII, in lower case.
    Returns ``doc_id``, ``n_words``, ``log_probability`` (natural logarithm, summed
    over all words) and ``mean_log_probability``, which compares texts of
    different lengths. A null or empty text has 0 words, a sum of 0 and a null
    mean. Rows that repeat an id are scored one by one.
    """
    prepare_workers(documents.sparkSession)
    slim = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    words, counts = vocabulary(slim)
    network = train(slim, words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in words_of(batch.column(1), ALPHANUMERIC):
                n_words, text = np.diff(t.first), t.text_of_word()
                classes, shares, known = words.find(t)
                logs = network.log_probability(gaps(seen_as(classes, t.hashes), text), classes, group(t.hashes)) + shares
                sums = np.bincount(text, weights=logs, minlength=len(n_words))
                ids = batch.column(0).slice(t.rows.start, len(n_words))
                rare = ragged(t.hashes[~known].view(np.int64), np.bincount(text[~known], minlength=len(n_words)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(n_words), pa.array(sums), rare], names=["doc_id", "n_words", "sums", "rare"])

    scored = slim.mapInArrow(score, "doc_id long, n_words long, sums double, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    # A word that occurs once adds a logarithm of 0.
    rest = scored.select("row", F.explode("rare").alias("word")).join(counts.where("n > 1"), "word")
    rest = rest.groupBy("row").agg(F.sum(F.log("n")).alias("rest"))
    whole = F.col("sums") + F.coalesce("rest", F.lit(0.0))
    scored = scored.join(rest, "row", "left").select("doc_id", "n_words", whole.alias("log_probability"))
    return scored.withColumn("mean_log_probability", F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words")))


def likelihood_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the whole table."""
    return pseudo_likelihood(table(spark, tables_dir, "documents"))
