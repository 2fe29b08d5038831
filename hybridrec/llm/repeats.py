"""Passages that documents repeat word for word, found in two ways that leave little to compare.

``remove_repeats`` looks for windows of 13 words by recompression: words are joined
into runs and pairs in rounds, so that equal texts get equal symbols whatever stands around them.
``repeated_passages`` looks for windows of 50 words with a sparse suffix array: it
keeps the suffixes that start at minimisers and compares those that begin alike.

Either way a document learns which of its symbols or suffixes others share, and only the windows
around those are then compared, which settles word for word where a repeat begins
and ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.sources.catalog import read_table

from . import words as w
from .shared_keys import shared_keys
from .tables import among, pieces, save

WINDOW = 13
PASSAGE = 50
# Words of a suffix that are compared at first, and of the pieces whose hashes select suffixes.
SUFFIX, PICK = 26, 8
FAR = np.int64(1) << 40
NONE = np.iinfo(np.uint64).max


def _joined(names: np.ndarray, low: np.ndarray, high: np.ndarray, row: np.ndarray, level: int, runs: bool):
    """One round: neighbours that belong together become one symbol.

    ``low`` and ``high`` are the first and last word that had a say in a symbol: wherever
    these words occur in this order, the same symbol arises. The end of a text
    counts as a word far away.
    """
    n = len(names)
    same = row[1:] == row[:-1]
    if runs:
        joins = same & (names[1:] == names[:-1])
    else:
        left = w.mix(names + np.uint64(level)) & np.uint64(1) == 0
        joins = same & left[:-1] & ~left[1:]
    begins = np.concatenate([[True], ~joins])
    first = np.flatnonzero(begins)
    last = np.append(first[1:], n) - 1
    before = np.where(np.concatenate([[False], same])[first], low[first - 1], -FAR)
    after = np.where(np.append(same, False)[last], high[np.minimum(last + 1, n - 1)], FAR)
    lo, hi = low[first], high[last]
    if runs:  # a run ends where another word stands
        lo, hi = np.minimum(lo, before), np.maximum(hi, after)
        new = w.mix(names[first] + (last - first).astype(np.uint64))
    else:  # a single left symbol had no right one after it, and the other way round
        single = first == last
        lo = np.where(single & ~left[first], np.minimum(lo, before), lo)
        hi = np.where(single & left[first], np.maximum(hi, after), hi)
        new = np.where(single, names[first], w.mix(names[first] * np.uint64(3) + names[last] + np.uint64(level)))
    return new, lo, hi, row[first]


def _smallest(names: np.ndarray, low: np.ndarray, high: np.ndarray, n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``n`` window starts, the first and last word of the symbol with the smallest name that is settled in the window.

    Windows without such a symbol have a first word of -1.
    """
    keep = (low >= 0) & (high - low < size)
    names, low, high = names[keep], low[keep], high[keep]
    order = np.lexsort((names, high, low))
    names, low, high = names[order], low[order], high[order]
    one = np.ones(len(low), bool)
    one[1:] = low[1:] != low[:-1]
    name, end = np.full(n + size, NONE), np.full(n + size, FAR)
    name[low[one]], end[low[one]] = names[one], high[one]
    best, start, first = np.full(n, NONE), np.arange(n), np.full(n, -1)
    for k in range(size):
        less = (end[k : n + k] < start + size) & (name[k : n + k] < best)
        best[less] = name[k : n + k][less]
        first[less] = start[less] + k
    return first, end[first]


def symbols(t: w.Texts, hashes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """For each window of ``size`` words, by its first word: a key that depends on the window's words alone.

    The key names the smallest symbol that the rounds settle within the window, or else the
    window's smallest word, as in long runs of one word, together with the words
    that stand next to it in the window, ``size // 2 + 1`` words in all.
    """
    n, around = len(hashes), size // 2 + 1
    if n < size:
        return np.zeros(n, np.uint64)
    state = hashes, np.arange(n), np.arange(n), t.row
    first, last = _smallest(*state[:3], n, size)
    for level, runs in ((1, True), (2, False)):
        state = _joined(*state, level, runs)
    top, end = _smallest(*state[:3], n, size)
    first, last = np.where(top < 0, first, top), np.where(top < 0, last, end)
    begin = np.where(first - np.arange(n) < around, first, last - around + 1)
    names = w.window_hashes(hashes, around)
    return names[np.minimum(begin, len(names) - 1)]


def suffixes(t: w.Texts, hashes: np.ndarray, size: int = PASSAGE) -> np.ndarray:
    """For each window of ``size`` words: its retained suffix, as a hash of the suffix's first words.

    A suffix is retained where a piece of ``PICK`` words has the smallest hash among those
    that leave ``SUFFIX`` words until the window's end.
    """
    n = len(hashes)
    pick, begin = np.full(n + size, NONE), np.zeros(n + size, np.uint64)
    p, b = w.window_hashes(hashes, PICK), w.window_hashes(hashes, SUFFIX)
    pick[: len(p)], begin[: len(b)] = p, b
    best, at, start = pick[:n].copy(), np.arange(n), np.arange(n)
    for k in range(1, size - SUFFIX + 1):
        less = pick[k : n + k] < best
        best[less] = pick[k : n + k][less]
        at[less] = start[less] + k
    return begin[at]


Anchors = Callable[[w.Texts, np.ndarray, int], np.ndarray]


def _keys(docs: DataFrame, anchors: Anchors, size: int, shared: bool) -> DataFrame:
    """(doc_id, key), each once per row: the anchors of all windows, or with ``shared`` the windows whose anchor is in ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text")):
                t = w.Texts(piece)
                h = t.hashes()
                whole = np.flatnonzero(w.inside(t.row, size))
                row, key = t.row[whole], anchors(t, h, size)[whole]
                if shared:
                    chosen = _listed(batch.column("keys").slice(at, len(piece)), row, key)
                    row, key = row[chosen], w.window_hashes(h, size)[whole[chosen]]
                order = np.lexsort((key, row))
                row, key = row[order], key[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
                ids = batch.column("doc_id").take(pa.array(row[new] + at))
                at += len(piece)
                yield pa.RecordBatch.from_arrays([ids, pa.array(key[new].view(np.int64))], ["doc_id", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id IS NOT NULL").mapInArrow(run, f"doc_id {kind}, key long")


def _listed(lists: pa.Array, row: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which keys are in the list of their row; a null list is empty."""
    lists = lists.fill_null([])
    own = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    values = lists.flatten().to_numpy().astype(np.int64).view(np.uint64)
    salt = w.mix(np.arange(len(lists), dtype=np.uint64) + np.uint64(1))
    return np.isin(key + salt[row], values + salt[own])


def earlier_windows(docs: DataFrame, found: DataFrame, anchors: Anchors, size: int) -> DataFrame:
    """Per document (doc_id): hashes ``keys`` of its windows of ``size`` words that also
    occur in a document with a smaller doc_id, and those documents (``sources``).

    ``found`` lists the anchors that each document shares with others."""
    windows = save(_keys(docs.join(found, "doc_id"), anchors, size, True), "windows")
    return shared_keys(windows, earlier=True)


def _repeated(t: w.Texts, lists: pa.Array, size: int) -> np.ndarray:
    """Which words lie in a window that is in their text's list."""
    whole = np.flatnonzero(w.inside(t.row, size))
    h = t.hashes()
    starts = np.zeros(max(0, len(h) - size + 1), bool)
    starts[whole] = _listed(lists, t.row[whole], w.window_hashes(h, size)[whole])
    return w.covered(starts, size, len(h))


def remove_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words, joined by single spaces, for every row of ``docs``.

    A word is removed if it lies in a window of ``size`` words that also occurs in a
    document with a smaller doc_id. Rows that share a doc_id are one document; rows without one and
    null or short texts lose nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text")):
                t, own = w.Texts(piece), batch.slice(at, len(piece))
                at += len(piece)
                gone = _repeated(t, own.column("keys"), size)
                data, kept = t.data.tobytes(), []
                for i in range(t.rows):
                    a, b = t.first[i], t.first[i + 1]
                    stay = ~gone[a:b]
                    kept.append(b" ".join([data[x:y] for x, y in zip(t.start[a:b][stay].tolist(), t.end[a:b][stay].tolist())]).decode())
                counts = [pa.array(np.diff(t.first)), pa.array(w.per_row(gone, t.first))]
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), *counts, pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    found = shared_keys(_keys(docs, symbols, size, False))
    joined = docs.join(earlier_windows(docs, found, symbols, size), "doc_id", "left")
    return joined.mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, kept string")


def repeated_passages(docs: DataFrame, size: int = PASSAGE) -> DataFrame:
    """Every stretch of words that lies in windows of ``size`` words found in earlier documents too.

    One row per stretch: ``doc_id``, the number of its first word ``start``, ``n_words`` and
    the ``passage`` itself, and as ``sources`` the first documents that have any of the
    text's repeated windows. The document with the smallest doc_id that has a passage
    keeps it and has no row for it. ``size`` is at least 34, so that a suffix fits a window.
    """
    if size < SUFFIX + PICK:
        raise ValueError(f"passages of {size} words are too short for suffixes of {SUFFIX}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text")):
                t, own = w.Texts(piece), batch.slice(at, len(piece))
                at += len(piece)
                gone = np.concatenate([[False], _repeated(t, own.column("keys"), size), [False]])
                edge = np.concatenate([[-1], t.row, [-1]])
                other = edge[1:] != edge[:-1]
                first = np.flatnonzero(gone[1:] & (~gone[:-1] | other))
                last = np.flatnonzero(gone[:-1] & (~gone[1:] | other)) - 1
                row, data = t.row[first], t.data.tobytes()
                texts = [data[a:b].decode() for a, b in zip(t.start[first].tolist(), t.end[last].tolist())]
                sources = own.column("sources").take(pa.array(row))
                values = [pa.array(first - t.first[row]), pa.array(last - first + 1), pa.array(texts, pa.string()), sources]
                yield pa.RecordBatch.from_arrays([own.column("doc_id").take(pa.array(row)), *values], ["doc_id", "start", "n_words", "passage", "sources"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    found = save(shared_keys(_keys(docs, suffixes, size, False)), "shared-suffixes")
    # Texts without a suffix that others have stay out of both joins' shuffles.
    docs = among(docs, found, "listed").where("listed").drop("listed")
    return docs.join(earlier_windows(docs, found, suffixes, size), "doc_id").mapInArrow(run, f"doc_id {kind}, start long, n_words long, passage string, sources array<{kind}>")


def without_repeats(spark: SparkSession, path: str) -> DataFrame:
    """Word counts of every document after windows known from earlier documents are removed, with a digest of what is kept."""
    found = remove_repeats(read_table(spark, path, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_document_passages(spark: SparkSession, path: str) -> DataFrame:
    """All passages of 50 words or more that documents repeat from earlier ones."""
    return repeated_passages(read_table(spark, path, "documents"))
