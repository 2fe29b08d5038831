"""Passages of a text that repeat with a fixed period, such as looping output or pasted list items.

A run of period q and at least max(12, 2q) words has max(12 - q, q) words or more that equal
the word q places on. So two copies of some k-gram lie q apart, where k is 6 for periods
below 12 and a power of two times 6, at most q, for longer ones. These pairs are the seeds
of diagonals: each is extended word by word to both sides, and a table of how far every
period has been covered skips the seeds that an extension has already passed.

Within a stretch that itself repeats at half of k or less, only its first copy of a k-gram
is paired with others. Any run that begins there with a longer period has such a pair, so
a text of one endlessly repeated word has few seeds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words as w
from .tables import pieces

SHORTEST = 12
GRAM = SHORTEST // 2


class Grams:
    """Which k-grams of a slice of texts are equal, for k = 6, 12, 24 and so on while any occurs twice in a text.

    ``ranks[k][i]`` is the same number for equal k-grams of one text, and negative where a
    k-gram occurs once or crosses the end of its text. ``ranks[1]`` are the words' own hashes.
    """

    def __init__(self, words: np.ndarray, row: np.ndarray):
        self.ranks = {1: words}
        at = np.flatnonzero(w.inside(row, GRAM))
        keys, k = w.window_hashes(words, GRAM)[at] + w.mix(row[at].astype(np.uint64)), GRAM
        while len(at):
            again = w.repeated(keys)
            at, keys = at[again], keys[again]
            if not len(at):
                break
            ranks = np.full(len(words), -1, np.int32)
            ranks[at] = np.unique(keys, return_inverse=True)[1]
            self.ranks[k] = ranks
            at = at[at + k < len(words)]
            at = at[(ranks[at + k] >= 0) & (row[at + k] == row[at])]
            keys, k = ranks[at].astype(np.int64) << 32 | ranks[at + k], 2 * k

    def seeds(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(first place, period) of equal k-grams; every run with a period of k to 2k - 1 (1 to 11 for k = 6) has one."""
        ranks = self.ranks[k]
        at = np.flatnonzero(ranks >= 0)
        keys = np.sort(ranks[at].astype(np.int64) << 32 | at)
        low = 1 if k == GRAM else k
        leads = np.ones(len(keys), bool)
        if k > GRAM:
            leads[1:] = np.diff(keys) > k // 2
        own = np.flatnonzero(leads)
        a, b = _pairs(own, np.searchsorted(keys, keys[own] + low), np.searchsorted(keys, keys[own] + 2 * k))
        if k > GRAM:
            d, c = _pairs(own, np.searchsorted(keys, keys[own] - 2 * k, "right"), np.searchsorted(keys, keys[own] - low, "right"))
            a, b = np.concatenate([a, c]), np.concatenate([b, d])
            stretch = np.cumsum(leads)
            apart = stretch[a] != stretch[b]
            a, b = a[apart], b[apart]
        return keys[a] & 0xFFFFFFFF, keys[b] - keys[a]

    def reach(self, a: np.ndarray, b: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words before, and from, the places ``a`` and ``b`` of the same text are equal."""
        before, after, last = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64), len(row) - 1
        steps = sorted((k for k in self.ranks if k > 1), reverse=True) + [1] * (GRAM - 1)
        for k in steps:
            ranks = self.ranks[k]
            x, y = a + after, np.minimum(b + after, last)
            after += k * ((b + after <= last) & (row[y] == row[b]) & (ranks[np.minimum(x, last)] == ranks[y]) & (ranks[y] >= 0))
            x, y = np.maximum(a - before - k, 0), np.maximum(b - before - k, 0)
            before += k * ((a - before >= k) & (row[x] == row[a]) & (ranks[x] == ranks[y]) & (ranks[y] >= 0))
        return before, after


def _pairs(own: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of ``own`` with every number from its ``low`` to before its ``high``."""
    size = high - low
    return np.repeat(own, size), np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)


def find_runs(words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs in a slice of texts, ordered by start and period.

    ``words`` are word hashes and ``row`` tells which text each belongs to.
    """
    grams = Grams(words, row)
    runs = [np.zeros((3, 0), np.int64)]
    for k in sorted(x for x in grams.ranks if x > 1):
        at, period = grams.seeds(k)
        order = np.lexsort((at, period, row[at]))
        at, period = at[order], period[order]
        _, lag = np.unique(row[at].astype(np.int64) * 2 * k + period, return_inverse=True)
        covered = np.zeros(len(at) and lag[-1] + 1, np.int64)
        while len(at):
            first = np.concatenate([[True], lag[1:] != lag[:-1]])
            a, q = at[first], period[first]
            before, after = grams.reach(a, a + q, row)
            covered[lag[first]] = a + after
            long = (before + after >= q) & (before + after + q >= SHORTEST)
            runs.append(np.stack([a - before, a + after + q, q])[:, long])
            left = at >= covered[lag]
            at, period, lag = at[left], period[left], lag[left]
    start, end, period = np.concatenate(runs, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # The same stretch also repeats at multiples of its smallest period.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs`` (doc_id, text).

    ``runs`` lists all maximal runs as (start, length, period) in words, by start and period;
    runs may overlap. ``collapsed`` is the text with the first period of each run only, its words joined by
    single spaces. A null text is an empty one. Rows are judged one by one, also where a doc_id
    is null or repeated. A task holds about 100 bytes per word of two megabytes of text, or of one longer text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text")):
                t = w.Texts(piece)
                start, end, period = find_runs(t.hashes(), t.row)
                depth = np.zeros(len(t.start) + 1, np.int64)
                np.add.at(depth, start + period, 1)
                np.add.at(depth, end, -1)
                kept = np.cumsum(depth)[:-1] == 0
                bounds = np.searchsorted(t.row[start], np.arange(t.rows + 1)).astype(np.int32)
                found = pa.StructArray.from_arrays([pa.array(x) for x in (start - t.first[t.row[start]], end - start, period)], ["start", "length", "period"])
                ids = batch.column("doc_id").slice(at, len(piece))
                at += len(piece)
                yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(bounds, found), _joined(t, kept)], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _joined(t: w.Texts, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    start, end, row = t.start[kept], t.end[kept], t.row[kept]
    last = np.ones(len(row), bool)
    last[:-1] = row[1:] != row[:-1]
    size = end - start + ~last
    offsets = np.concatenate([[0], np.cumsum(size)])
    data = np.full(offsets[-1], 0x20, np.uint8)
    word = np.zeros(len(t.data) + 1, np.int8)
    word[start] += 1
    word[end] -= 1
    letter = np.ones(len(data), bool)
    letter[(offsets[1:] - 1)[~last]] = False
    data[letter] = t.data[np.cumsum(word[:-1]) > 0]
    bounds = offsets[np.searchsorted(row, np.arange(t.rows + 1))]
    return pa.LargeStringArray.from_buffers(t.rows, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def run_summary(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs, the one that starts first counts, then the one with the smallest
    period; a text without runs has nulls there. ``exponent_milli`` is a thousand times length by period.
    """
    found = periodic_runs(docs).withColumn("best", F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.expr("-best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.expr("-best.period").alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.expr(r"sha2(array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), ''), 256)").alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
