"""Words of many texts at once: numpy arrays over the bytes of an Arrow string column.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words and windows of words are compared by 64-bit
hashes that depend on nothing but their bytes, so every task of a job names
equal words alike without exchanging a dictionary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Text bytes handled in one go; working arrays take about ten times as much.
SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xBF58476D1CE4E5B9)
_BASE = 0x5851F42D4C957F2D


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all of their bits."""
    x = (x ^ (x >> np.uint64(30))) * _ODD
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for ``n`` bytes at least."""
    size = max(1 << 18, 1 << (n - 1).bit_length())
    if size > 1 << 18:  # a single word of this length; not worth keeping
        return _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    if size not in _POWERS:
        _POWERS[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _POWERS[size]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each byte range; ranges are sorted and do not overlap."""
    out = np.empty(len(start), np.uint64)
    lo = 0
    while lo < len(start):
        first = start[lo]
        hi = max(lo + 1, int(np.searchsorted(end, first + (1 << 18), "right")))
        size = int(end[hi - 1] - first)
        power, inverse = _power_tables(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE[data[first : first + size]] * power[:size], out=sums[1:])
        a, b = start[lo:hi] - first, end[lo:hi] - first
        out[lo:hi] = (sums[b] - sums[a]) * inverse[a]
        lo = hi
    return mix(out)


class Texts:
    """The words of a slice of texts; a null text has none.

    ``start`` and ``end`` are byte positions in ``data``, ``row`` is the text
    of each word, ``first[i]:first[i + 1]`` are the words of text ``i`` and
    ``offsets[i]:offsets[i + 1]`` its bytes.
    """

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        if len(column) == 0:
            self.offsets, self.data = np.zeros(1, np.int64), np.zeros(0, np.uint8)
        else:
            _, offsets, data = column.buffers()
            self.offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
            at, size = int(self.offsets[0]), int(self.offsets[-1] - self.offsets[0])
            self.data = np.frombuffer(data, np.uint8, size, at) if size else np.zeros(0, np.uint8)
            self.offsets = self.offsets - at
        self.rows = len(column)
        letter = ~SPACE[self.data]
        begins = letter.copy()
        begins[1:] &= ~letter[:-1]
        ends = letter.copy()
        ends[:-1] &= ~letter[1:]
        edge = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        begins[edge] |= letter[edge]
        ends[edge - 1] |= letter[edge - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.row = np.repeat(np.arange(self.rows), np.diff(self.first))

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return per_row(flags, self.offsets)

    def hashes(self) -> np.ndarray:
        """A hash of each word."""
        return range_hashes(self.data, self.start, self.end)


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive bounds."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes, wherever texts end."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= _ODD
        out += words[k : n + k]
    return mix(out)


def inside(row: np.ndarray, size: int) -> np.ndarray:
    """Whether the window that starts at each word ends within the same text."""
    n = max(0, len(row) - size + 1)
    return row[:n] == row[len(row) - n :]


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window whose start is flagged."""
    sums = np.zeros(n + size, np.int64)
    sums[size : size + len(starts)] = starts
    np.cumsum(sums, out=sums)
    return sums[size:] > sums[:n]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys
