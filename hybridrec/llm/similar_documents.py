"""Documents with nearly the same five-word shingles, found through prefixes of their shingle sets.

All shingles have one global order: those that very many documents share come
last, the others follow by hash. Two sets with a Jaccard similarity of at least t
share ``k`` shingles or more within their first ``n - ceil(t * n) + k`` ones, for any
``k``. One shared shingle in the shortest prefix (k = 1) makes two documents neighbours; a
document with many neighbours gets a longer prefix, and then has to share as many
more shingles before its whole set is compared.

Neighbours are grouped around the first document that has a shingle, so a document
meets all its neighbours in a few groups, however many shingles they share. Groups
are compared in blocks of bounded size, and a block returns only as many links as
connect its documents, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hybridrec.operators.components import connected_components
from hybridrec.sources.catalog import read_table

from . import words as w
from .tables import among, free_name, pieces, save

SHINGLE = 5
PERCENT = 80
# How many shingles are moved to the end of the order at most, and in how many documents of a slice one must be found for that.
COMMON, COMMON_DOCS = 50_000, 4
# The prefixes that seek candidates are longer by the set's size divided by this.
LONGER = 10
# Bits of a shingle's hash that candidates are sought by; equal ones of different shingles only add candidates.
KEY_BITS = 48
# Bytes of a shingle's hash that are compared within a block.
HASH_BYTES = 5
# Documents of a group, and their shingles, that are compared at a time; a pair of blocks may have twice as many.
BLOCK, BLOCK_SHINGLES = 256, 250_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Sets:
    """The shingle sets of a slice of texts, each in the global order.

    ``tokens[first[i]:first[i + 1]]`` is the set of text ``i``. A text with fewer words than a
    shingle, but not none, has its whole sequence as one shingle.
    """

    def __init__(self, column: pa.Array, common: np.ndarray):
        t = w.Texts(column)
        t.data = LOWER[t.data]
        h, n = t.hashes(), np.diff(t.first)
        whole = w.inside(t.row, SHINGLE)
        tokens, row = [w.window_hashes(h, SHINGLE)[whole]], [t.row[: len(whole)][whole]]
        for size in range(1, SHINGLE):
            short = np.flatnonzero(n == size)
            tokens.append(w.window_hashes(h, size)[t.first[short]] + np.uint64(size) if len(short) else np.zeros(0, np.uint64))
            row.append(short)
        tokens, row = np.concatenate(tokens), np.concatenate(row)
        late = np.zeros(len(tokens), bool)
        if len(common):
            late = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens
        order = np.lexsort((tokens, late, row))
        tokens, row = tokens[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (row[1:] != row[:-1])
        self.tokens, self.row = tokens[new], row[new]
        self.first = np.searchsorted(self.row, np.arange(t.rows + 1))
        self.size = np.diff(self.first)


def needed(n: np.ndarray) -> np.ndarray:
    """The smallest overlap of a set of ``n`` shingles with a similar set."""
    return -(-PERCENT * n // 100)


def extra(n: np.ndarray) -> np.ndarray:
    """By how many shingles the prefix of a set of ``n`` is longer than the shortest one when candidates are sought."""
    return n // LONGER


def _fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, set size ``n_shingles`` and a 128-bit fingerprint ``f1``, ``f2`` of the set, for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text")):
                sets = Sets(piece, np.zeros(0, np.uint64))
                values = [pa.array(sets.size)]
                for x in (w.mix(sets.tokens), w.mix(sets.tokens ^ np.uint64(0x5DEECE66D))):
                    sums = np.zeros(len(x) + 1, np.uint64)
                    np.cumsum(x, out=sums[1:])
                    values.append(pa.array((sums[sets.first[1:]] - sums[sets.first[:-1]]).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(piece)), *values], ["doc_id", "n_shingles", "f1", "f2"])
                at += len(piece)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, f1 long, f2 long")


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the shingles that most often occur in several documents of a slice, ``COMMON`` at most.

    Which ones they are changes how much work there is, never the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                key, count = np.unique(Sets(piece, np.zeros(0, np.uint64)).tokens, return_counts=True)
                often = count >= COMMON_DOCS
                yield pa.RecordBatch.from_arrays([pa.array(key[often].view(np.int64)), pa.array(count[often])], ["key", "n"])

    often = docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    rows = often.orderBy(F.desc("n"), "key").limit(COMMON).select("key").toPandas()
    return np.sort(rows["key"].to_numpy(np.int64).view(np.uint64))


def _prefixes(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(doc_id, key, near): the shingles of each document's prefix; ``near`` marks those of the shortest one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text")):
                sets = Sets(piece, common)
                place = np.arange(len(sets.tokens)) - sets.first[sets.row]
                shortest = sets.size - needed(sets.size) + 1
                chosen = place < np.minimum(shortest + extra(sets.size), sets.size)[sets.row]
                near = place[chosen] < shortest[sets.row[chosen]]
                ids = batch.column("doc_id").take(pa.array(sets.row[chosen] + at))
                at += len(piece)
                yield pa.RecordBatch.from_arrays([ids, pa.array((sets.tokens[chosen] >> np.uint64(64 - KEY_BITS)).view(np.int64)), pa.array(near)], ["doc_id", "key", "near"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(run, f"doc_id {kind}, key long, near boolean")


def _neighbours(docs: DataFrame, common: np.ndarray, own: DataFrame) -> DataFrame:
    """(doc_id, size, group) for the documents in ``own`` (doc_id, n_shingles) that share enough with others.

    It is written before anything else happens, so that the shuffled prefixes can go.
    """
    # A window has all documents of a shingle after one shuffle; a join with their minima would shuffle the prefixes twice.
    same = Window.partitionBy("key")
    keys = _prefixes(docs, common).withColumns({"group": F.min("doc_id").over(same), "last": F.max("doc_id").over(same)})
    shared = keys.where("group < last").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.when(F.col("near"), F.col("group"))).alias("groups"))
    # A similar set has at least the needed size, and the two share more than that size's extra shingles.
    least = own.groupBy("doc_id").agg(F.min("n_shingles").alias("size"))
    enough = F.col("n") > F.floor(F.ceil(F.col("size") * PERCENT / 100) / LONGER)
    return save(shared.join(least, "doc_id").where(enough).select("doc_id", "size", F.explode("groups").alias("group")), "neighbours")


def compare(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs (i, j) that connect all similar sets among these, as few as will do.

    Each set is in the global order. A set with ``c`` shared prefix shingles in this
    block gets a prefix that is longer by ``k - 1 = log2(1 + c)``; a pair is compared in full if
    it shares the smaller ``k`` of the two within the prefixes.
    """
    count = len(sets)
    size = np.array([len(x) for x in sets])
    row = np.repeat(np.arange(count), size)
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shortest = size - needed(size) + 1
    cost = np.bincount(row, (times[token] - 1) * (place < shortest[row]), minlength=count)
    k = np.minimum(1 + np.log2(1 + cost).astype(int), needed(size))

    def overlaps(chosen: np.ndarray) -> np.ndarray:
        """How many of the chosen shingles each pair of sets shares; rare memory peaks are avoided by columns in turn."""
        held = np.zeros((count, count), np.float32)
        r = row[chosen]
        _, column, seen = np.unique(token[chosen], return_inverse=True, return_counts=True)
        several = seen > 1
        number = np.cumsum(several) - 1
        r, column = r[several[column]], number[column[several[column]]]
        order = np.argsort(column, kind="stable")
        r, column = r[order], column[order]
        for low in range(0, int(several.sum()), 8192):
            a, b = np.searchsorted(column, [low, low + 8192])
            part = np.zeros((count, int(column[b - 1]) - low + 1), np.float32)
            part[r[a:b], column[a:b] - low] = 1
            held += part @ part.T
        return held

    near = overlaps(place < (shortest + k - 1)[row]) >= np.minimum(k[:, None], k)
    near &= 100 * np.minimum(size[:, None], size) >= PERCENT * np.maximum(size[:, None], size)
    np.fill_diagonal(near, False)
    maybe = near.any(axis=1)
    if not maybe.any():
        return []
    common = overlaps(maybe[row])
    near &= 100 * common >= PERCENT * (size[:, None] + size - common)
    links, left = [], maybe.copy()
    while left.any():  # a breadth-first tree for each connected group
        frontier = np.array([int(np.argmax(left))])
        left[frontier] = False
        while len(frontier):
            reached = near[frontier] & left
            new = np.flatnonzero(reached.any(axis=0))
            links += zip(frontier[reached[:, new].argmax(axis=0)].tolist(), new.tolist())
            left[new] = False
            frontier = new
    return links


def _whole(short: bytes) -> np.ndarray:
    """Numbers from hashes of ``HASH_BYTES`` bytes each."""
    out = np.zeros((len(short) // HASH_BYTES, 8), np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(short, np.uint8).reshape(-1, HASH_BYTES)
    return out.view(np.uint64).ravel()


def _linked(sets: DataFrame, kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tokens = [], []
        for batch in batches:
            ids += batch.column("doc_id").to_pylist()
            tokens += [_whole(x) for x in batch.column("tokens").to_pylist()]
        links = compare(tokens) if len(tokens) > 1 else []
        yield pa.RecordBatch.from_arrays([pa.array([ids[p[s]] for p in links], sets_type) for s in (0, 1)], ["a", "b"])

    sets_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    return sets.groupBy("group", "i", "j").applyInArrow(run, f"a {kind}, b {kind}")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    Documents are linked when the Jaccard similarity of their shingle sets is at least
    0.8; ``component_id`` is the smallest doc_id that links lead to. Texts without words, null texts
    and rows without an id are linked with nothing. Rows that share a doc_id are one document.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    marks = save(_fingerprints(docs), "shingle-sets")
    same = marks.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("n_shingles", "f1", "f2").agg(F.min("doc_id").alias("b"))
    copies = marks.join(same, ["n_shingles", "f1", "f2"]).select(F.col("doc_id").alias("a"), "b")

    common = common_shingles(docs)
    member = _neighbours(docs, common, marks.join(same, ["n_shingles", "f1", "f2"]).where("doc_id = b"))
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int")
    size = member.groupBy("group").agg(blocks.alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1")
    own = member.join(size, "group").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    own = own.select("doc_id", "group", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    block = F.struct("group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    places = save(own.groupBy("doc_id").agg(F.collect_list(block).alias("places")), "places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text")):
                sets = Sets(piece, common)
                short = sets.tokens.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
                for i in range(len(piece)):
                    tokens = short[sets.first[i] : sets.first[i + 1]].tobytes()
                    own = batch.column("places")[at + i].values
                    ids = batch.column("doc_id").take(pa.array([at + i] * len(own)))
                    yield pa.RecordBatch.from_arrays([ids, *own.flatten(), pa.array([tokens] * len(own), pa.binary())], ["doc_id", "group", "i", "j", "tokens"])
                at += len(piece)

    sets = among(docs, places, "placed").where("placed").drop("placed").join(places, "doc_id").mapInArrow(run, f"doc_id {kind}, group {kind}, i int, j int, tokens binary")
    parts = connected_components(_linked(sets, kind).union(copies))
    return marks.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones: that with the smallest doc_id, with its columns unchanged.

    Documents without words or without an id stay. Of rows with the same doc_id all stay or none.
    """
    found = save(similar_documents(docs).where("component_id < doc_id").select("doc_id").distinct(), "dropped")
    # Only texts that may have to go are shuffled.
    maybe = free_name(docs, "maybe")
    marked = among(docs, found, maybe)
    return marked.where(~F.col(maybe)).drop(maybe).union(marked.where(maybe).join(found, "doc_id", "left_anti").select(*docs.columns))


def similar_document_groups(spark: SparkSession, path: str) -> DataFrame:
    """Shingle count and group of similar documents for every document."""
    return similar_documents(read_table(spark, path, "documents"))
