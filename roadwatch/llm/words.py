"""Words of many texts at once, as NumPy arrays over an Arrow column's bytes.

The operators that run Python look at every word of every text. Doing that
word by word in Python would dominate their cost, so a batch of texts is kept
as one UTF-8 buffer: a table of 256 flags says which bytes belong to words,
word edges are the places where that flag changes, and a word's 64-bit hash is
the difference of two running sums. Both word rules used here separate words at
ASCII characters only, so looking at bytes gives the same words as looking at
characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Digits, a-z and everything beyond ASCII (text is lower-cased first).
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

# Everything but ASCII white space.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: Texts are handled together up to this many bytes; a longer text stands alone.
CHUNK_BYTES = 1 << 20
#: ... and up to this number of texts.
CHUNK_TEXTS = 1 << 12

_BASE = 0x9E3779B97F4A7C15  # odd, 5 modulo 8: its powers repeat as late as possible
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= CHUNK_BYTES + 1:
            _POWERS[base] = known
    return known[:n]


@dataclass
class Words:
    """The words of a few texts: ``hashes[first[i]:first[i + 1]]`` are those of text i."""

    rows: slice  # the texts' places in the column they come from
    hashes: np.ndarray  # uint64, one for each word
    first: np.ndarray  # int64, one more than texts
    start: np.ndarray  # each word's first byte in ``data``
    end: np.ndarray  # the byte after each word
    data: np.ndarray  # uint8, the texts' bytes, lower-cased if asked for
    edges: np.ndarray  # each text's first byte in ``data``, and the end

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(column: pa.Array | pa.ChunkedArray, is_word: np.ndarray, lower: bool = True) -> Iterator[Words]:
    """Split a column of texts into words, about ``CHUNK_BYTES`` of text at a time.

    A null text counts as empty. ``is_word`` flags the bytes that words are
    made of; ``lower`` turns A-Z into a-z first.
    """
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        yield from _split(part, is_word, lower)


def _split(column: pa.Array, is_word: np.ndarray, lower: bool) -> Iterator[Words]:
    if not len(column):
        return
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    values = np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(column):
        stop = int(np.searchsorted(offsets, offsets[begin] + CHUNK_BYTES, side="right")) - 1
        stop = min(max(stop, begin + 1), begin + CHUNK_TEXTS, len(column))
        data = values[offsets[begin] : offsets[stop]]
        data = LOWER[data] if lower else data
        edges = offsets[begin : stop + 1] - offsets[begin]
        yield _words(slice(begin, stop), data, edges, is_word)
        begin = stop


def _words(rows: slice, data: np.ndarray, edges: np.ndarray, is_word: np.ndarray) -> Words:
    n = len(data)
    inside = is_word[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = edges[:-1] < edges[1:]
    before[edges[:-1][full]] = False
    after[edges[1:][full] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers(pow(_BASE, -1, 2**64), n + 1)[start])
    return Words(rows, hashes, np.searchsorted(start, edges), start, end, data, edges)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every n consecutive words; grams that cross texts are the caller's to leave out."""
    size = max(len(hashes) - n + 1, 0)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out *= np.uint64(_BASE)
        out += hashes[i : i + size]
    return mix(out)
