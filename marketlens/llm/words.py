"""Words of an Arrow text column as numpy arrays, hashed without a Python step per word.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Its hash is a polynomial over its bytes,
taken from running sums over the whole text, then mixed.  The same word has
the same hash in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 19

_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd ``base`` modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Ranges:
    """Hashes of ranges of 64-bit ``values``, the same for equal ranges anywhere."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self._sums[1:])
        self._inverse = powers(pow(_BASE, -1, 2**64), len(values) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spread = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(spread + (ends - starts).astype(np.uint64))


def byte_ranges(data: np.ndarray) -> Ranges:
    """Hashes of byte strings within ``data``."""
    return Ranges(_BYTE_VALUES[data])


@dataclass
class Words:
    """Words of consecutive texts: hashes, byte ranges in ``data``, and each text's first word in ``first``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    bytes: Ranges

    def texts(self) -> Iterator[tuple[int, int, int]]:
        """Number, first word and end word of each text."""
        ends = self.first.tolist()
        return zip(range(len(ends) - 1), ends, ends[1:], strict=False)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each range of ``values``."""
    return Ranges(values).hashes(starts, ends)


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts in runs of about ``size`` bytes: first row, end row, bytes, and row starts within them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, side="right")) - 1)
        yield row, end, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def split_words(data: np.ndarray, rows: np.ndarray, lower: bool = False, plain: bool = False) -> Words:
    """The words of texts that lie one after another in ``data``; ``rows`` has where each begins, and the end.

    ``lower`` takes A-Z as a-z; ``plain`` lets ASCII punctuation and control characters part words as well.
    """
    if lower:
        data = _LOWER[data]
    n = len(data)
    space = np.ones(n + 2, bool)
    space[1:-1] = (_IS_BREAK if plain else _IS_SPACE)[data]
    begins = ~space[1:-1] & space[:-2]
    stops = ~space[1:-1] & space[2:]
    edges = rows[(rows > 0) & (rows < n)]  # a word never runs on into the next text
    begins[edges] = ~space[1:-1][edges]
    stops[edges - 1] = ~space[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    ranges = byte_ranges(data)
    return Words(ranges.hashes(starts, ends), starts, ends, np.searchsorted(starts, rows), data, ranges)


def column_words(column: pa.Array, lower: bool = False, plain: bool = False) -> Iterator[tuple[int, Words]]:
    """:func:`split_words` over a whole column, in runs of whole texts; each with its first row."""
    for row, _, data, rows in text_chunks(column):
        yield row, split_words(data, rows, lower, plain)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run, an empty one none."""
    w = words.hashes
    runs = np.zeros(0, np.uint64)
    if len(w) >= size:
        at = np.arange(len(w) - size + 1)
        runs = range_hashes(w, at, at + size)
    for _, a, b in words.texts():
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            yield range_hashes(w[a:b], np.array([0]), np.array([b - a]))
        else:
            yield np.zeros(0, np.uint64)
