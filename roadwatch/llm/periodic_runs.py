"""Find passages in which a text goes in circles, and leave one turn of each.

A run is a stretch of words that repeats with some period, at least
``LEAST_TURNS`` times and over at least ``LEAST_WORDS`` words, and that no
neighbouring word continues. Words one period apart are equal all along it, so
for each period it is enough to look at places as far apart as that stretch is
long: the numbers of places for all periods add up to a harmonic sum, not to
the square of the text. From a place where words agree, the run is followed in
both directions.

How far two places of a text agree is answered without reading on. Suffixes are
sorted only at places whose number falls, modulo ``MODULUS``, into a difference
cover: any two places reach two such samples after the same small number of
steps. So a few words are compared directly, then the samples' common part is
the least one between them in sorted order, looked up in a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tables import prepare_workers
from roadwatch.llm.words import NOT_BLANK, Words, grams, words_of

LEAST_WORDS = 24
LEAST_TURNS = 3

#: Each difference modulo 13 occurs between two of these.
MODULUS, COVER = 13, (0, 1, 3, 9)
#: Places looked at together.
PLACES = 1 << 20
#: A run's equal words reach at least this far to one side of any place in it.
LEAST_REACH = 8

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"

# For each difference, how far its first member stands from the place modulo 13.
_MEMBER = np.zeros(MODULUS, np.int64)
for _a in COVER:
    for _b in COVER:
        _MEMBER[(_b - _a) % MODULUS] = _a


class CommonWords:
    """How many words from two places of the same text on are equal.

    ``hashes`` are the words of several texts in a row, ``first`` where each
    begins, and the end. Built once, it answers many questions at a time.
    """

    def __init__(self, hashes: np.ndarray, first: np.ndarray):
        self.hashes = hashes
        lengths = np.diff(first)
        self.begin, self.end = np.repeat(first[:-1], lengths), np.repeat(first[1:], lengths)
        place = np.arange(len(hashes)) - self.begin
        sampled = np.isin(np.arange(MODULUS), COVER)[place % MODULUS]
        self.number = np.cumsum(sampled) - 1  # of the sample at a place
        at = np.flatnonzero(sampled)
        # A sample stands for its suffix in whole blocks; what is left of a text after them is no block.
        self.blocks = (self.end[at] - at) // MODULUS
        ranks = np.zeros(len(at), np.int64)
        whole = self.blocks > 0
        ranks[whole] = np.unique(grams(hashes, MODULUS)[at[whole]], return_inverse=True)[1] + 1
        # The sample one block ahead is as many samples ahead as the cover has members.
        last = np.cumsum(np.bincount(np.searchsorted(first, at, side="right") - 1, minlength=len(lengths)))
        last = last[np.searchsorted(first, at, side="right") - 1]
        levels, ahead = [ranks], len(COVER)
        while True:
            other = np.arange(len(at)) + ahead
            second = np.where(other < last, ranks[np.minimum(other, len(at) - 1)], 0)
            classes, finer = np.unique(ranks * (len(at) + 2) + second, return_inverse=True)
            if len(at) == 0 or len(classes) == len(np.unique(ranks)):
                break
            # Rank 0 stays what it is: a text's end.
            ranks = finer + 1 - (classes[0] == 0)
            levels.append(ranks)
            ahead *= 2
        order = np.argsort(ranks, kind="stable")
        self.sorted_at = np.empty(len(at), np.int64)
        self.sorted_at[order] = np.arange(len(at))
        self.least = [self._neighbours(levels, order, last)]
        while 2 ** len(self.least) < len(at):
            step = 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))

    @staticmethod
    def _neighbours(levels: list[np.ndarray], order: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Blocks that each two neighbours in sorted order have in common."""
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int32)
        inside = np.ones(len(a), bool)
        for level in reversed(range(len(levels))):
            ranks = levels[level]
            # Equal suffixes of equal length stay equal on every level.
            while True:
                equal = inside & (ranks[np.minimum(a, len(ranks) - 1)] == ranks[np.minimum(b, len(ranks) - 1)])
                equal &= ranks[np.minimum(a, len(ranks) - 1)] > 0
                if not equal.any():
                    break
                common[equal] += 2**level
                a[equal] += len(COVER) * 2**level
                b[equal] += len(COVER) * 2**level
                inside &= (a < last[order[:-1]]) & (b < last[order[1:]])
        return common

    def count(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from places ``i`` and ``j`` on, where ``i < j``."""
        steps = (_MEMBER[(j - i) % MODULUS] - (i - self.begin[i])) % MODULUS
        common = self._compared(i, j, np.zeros(len(i), np.int64), steps)
        synced = np.flatnonzero((common == steps) & (j + steps < self.end[j]))
        a, b = self.number[i[synced] + steps[synced]], self.number[j[synced] + steps[synced]]
        low, high = np.minimum(self.sorted_at[a], self.sorted_at[b]), np.maximum(self.sorted_at[a], self.sorted_at[b])
        blocks = np.minimum(self.blocks[a], self.blocks[b])
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            here = level == k
            table = self.least[k]
            blocks[here] = np.minimum(blocks[here], np.minimum(table[low[here]], table[high[here] - 2**k]))
        common[synced] += MODULUS * blocks
        common[synced] = self._compared(i[synced], j[synced], common[synced], common[synced] + MODULUS)
        return common

    def _compared(self, i: np.ndarray, j: np.ndarray, common: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """Go on word by word from ``common`` to ``upto`` at most."""
        common = common.copy()
        going = np.arange(len(i))
        while True:
            going = going[(common[going] < upto[going]) & (j[going] + common[going] < self.end[j[going]])]
            going = going[self.hashes[i[going] + common[going]] == self.hashes[j[going] + common[going]]]
            if not len(going):
                return common
            common[going] += 1


def runs_of(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of several texts: rows of text, start, length and period, in that order except for the length."""
    found = [_followed(hashes, first, *places) for places in _places(hashes, first)]
    runs = np.concatenate([np.zeros((0, 4), np.int64), *found])
    # A run also repeats with every multiple of its period; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _places(hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and period wherever a run may pass: words agree there and for some way to one side."""
    lengths = np.diff(first)
    periods = np.where(lengths >= LEAST_WORDS, lengths // LEAST_TURNS, 0)
    text = np.repeat(np.arange(len(lengths)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = _least_equal(period)
    grid = (lengths[text] - period - 1) // step + 1
    upto = np.cumsum(grid)
    begin = 0
    while begin < len(text):
        stop = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + PLACES, side="right")))
        some = np.repeat(np.arange(begin, stop), grid[begin:stop])
        nth = np.arange(len(some)) - (upto[some] - grid[some] - (upto[begin] - grid[begin]))
        at = first[text[some]] + nth * step[some]
        equal = hashes[at] == hashes[at + period[some]]
        some, at = some[equal], at[equal]
        low, high, q = first[text[some]], first[text[some] + 1], period[some]
        ahead, behind = np.ones((2, len(at)), bool)
        for k in range(1, LEAST_REACH):
            there = at + k + q < high
            ahead &= there & (hashes[np.where(there, at + k, 0)] == hashes[np.where(there, at + k + q, 0)])
            there = at - k >= low
            behind &= there & (hashes[np.where(there, at - k, 0)] == hashes[np.where(there, at - k + q, 0)])
        likely = ahead | behind
        if likely.any():
            yield text[some][likely], at[likely], q[likely]
        begin = stop


def _least_equal(period: np.ndarray) -> np.ndarray:
    """In a run of this period, at least so many places in a row have an equal word one period ahead."""
    return np.maximum(LEAST_WORDS, LEAST_TURNS * period) - period


def _followed(hashes: np.ndarray, first: np.ndarray, text: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The runs that pass places of some texts."""
    # Only texts with such places are sorted.
    used, text_at = np.unique(text, return_inverse=True)
    lengths = np.diff(first)[used]
    begin = np.concatenate([[0], np.cumsum(lengths)])
    words = np.repeat(first[used] - begin[:-1], lengths) + np.arange(begin[-1])
    own = at - first[text] + begin[text_at]
    after = CommonWords(hashes[words], begin).count(own, own + period)
    # Backwards, places count from the end of their text.
    mirrored = np.repeat(begin[:-1] + begin[1:] - 1, lengths) - np.arange(begin[-1])
    before = np.zeros(len(own), np.int64)
    more = own > begin[text_at]
    left = mirrored[own[more] - 1]
    before[more] = CommonWords(hashes[words][mirrored], begin).count(left - period[more], left)
    runs = np.stack([text, at - first[text] - before, before + after + period, period], 1)
    return runs[before + after >= _least_equal(period)]


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of every text, and the text with one turn of each.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are separated by ASCII white space and compared as they are. Returns
    ``doc_id``, ``runs`` (``start``, counted in words from 0, ``length`` and
    ``period``, by start, then period) and ``text`` for each row: the words that no
    run holds after its first period, joined by single spaces. A null or empty
    text has no runs and becomes empty. Rows that repeat are answered one by one.
    """
    prepare_workers(documents.sparkSession)
    slim = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(_collapsed, RUNS)


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in words_of(batch.column(1), NOT_BLANK, lower=False):
            n_texts = len(texts.first) - 1
            runs = runs_of(texts.hashes, texts.first)
            begin = texts.first[runs[:, 0]] + runs[:, 1]
            open_runs = np.zeros(len(texts.hashes) + 1, np.int64)
            np.add.at(open_runs, begin + runs[:, 3], 1)
            np.add.at(open_runs, begin + runs[:, 2], -1)
            kept = np.flatnonzero(np.cumsum(open_runs)[:-1] == 0)
            edges = np.concatenate([[0], np.cumsum(np.bincount(runs[:, 0], minlength=n_texts))])
            fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(texts.rows.start, n_texts),
                    pa.ListArray.from_arrays(pa.array(edges, pa.int32()), fields),
                    _joined(texts, kept),
                ],
                names=["doc_id", "runs", "text"],
            )


def _joined(texts: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by spaces."""
    sizes = texts.end[kept] - texts.start[kept] + 1
    upto = np.cumsum(sizes)
    source = np.repeat(texts.start[kept] - (upto - sizes), sizes) + np.arange(upto[-1] if len(upto) else 0)
    data = np.append(texts.data, np.uint8(0x20))[source]
    text = np.searchsorted(texts.first, kept, side="right") - 1
    last = np.ones(len(kept), bool)
    last[:-1] = text[1:] != text[:-1]
    data[upto - 1] = 0x20
    data = np.delete(data, upto[last] - 1)  # no space after a text's last word
    lengths = np.bincount(text, weights=sizes, minlength=len(texts.first) - 1).astype(np.int64)
    edges = np.concatenate([[0], np.cumsum(np.maximum(lengths - 1, 0))])
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
