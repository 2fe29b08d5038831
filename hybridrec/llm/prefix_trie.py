"""Conversations that begin alike, as a trie of their turns with totals for every shared beginning.

Conversations are sorted by their turns and dealt to shards as ranges, so a beginning lies in
one shard unless the border of two shards runs through it. Each shard packs its beginnings into a
double array: turns have numbers from 0 on, and the child of node ``s`` by turn ``c`` is slot
``base[s] + c``, where ``check`` names ``s``. The few nodes on a border are merged afterwards. Every shard knows how many
turns it has in common with its neighbours, and counts what it shares with the one before as known, so
totals of shards simply add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import parts, save
from .words import mix

FREE = -1
# Digests that are handed on at a time.
LOT = 10_000
ODD = np.uint64(0x9E3779B97F4A7C15)
COMMON = """if({other} IS NULL, -1, coalesce(
    nullif(array_position(zip_with({own}, {other}, (x, y) -> x <=> y), false), 0) - 1, size({own})))"""
TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = "conv_id long, depth long, key long, parent_key long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, shared boolean, part int, ends array<long>"


class DoubleArray:
    """A trie in two arrays; its root is slot 0."""

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, FREE)
        self.check[0] = 0
        self.low = 1  # no slot below is free

    def _grow(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            more = max(more, len(self.check))
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE)])

    def _room(self, codes: np.ndarray) -> int:
        """The first base at which slots for all ``codes`` are free."""
        shift, at, size = codes - codes[0], self.low, 64
        while True:
            self._grow(at + size + int(shift[-1]))
            start = at + np.flatnonzero(self.check[at : at + size] == FREE)
            for s in shift[1:]:
                start = start[self.check[start + s] == FREE]
                if not len(start):
                    break
            if len(start):
                return int(start[0] - codes[0])
            at, size = at + size, 2 * size

    def _single(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        size = 2 * count + 64
        while True:
            self._grow(self.low + size)
            free = self.low + np.flatnonzero(self.check[self.low : self.low + size] == FREE)
            if len(free) >= count:
                self.low = int(free[count - 1]) + 1
                return free[:count]
            size *= 2

    def add(self, parent: np.ndarray, code: np.ndarray) -> None:
        """Add children to nodes without any; the children of a node follow each other in the order of their codes."""
        first = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]]))
        last = np.append(first[1:], len(parent))
        for a, b in zip(first[last - first > 1], last[last - first > 1]):
            self.base[parent[a]] = self._room(code[a:b])
            self.check[self.base[parent[a]] + code[a:b]] = parent[a]
        alone = first[last - first == 1]
        if len(alone):
            slots = self._single(len(alone))
            self.base[parent[alone]] = slots - code[alone]
            self.check[slots] = parent[alone]


def shard_nodes(ids: np.ndarray, size: np.ndarray, turns: np.ndarray, chars: np.ndarray, above: int, below: int, part: int) -> pa.RecordBatch:
    """All nodes of the conversations of a shard, which are sorted by their turns and then by id.

    ``size`` is the number of turns of each; ``turns`` and ``chars`` have the turns of all in a
    row. The first conversation has ``above`` turns in common with the shard before, and the last one ``below``
    turns with the shard after; -1 if there is none.
    """
    first, trie = np.cumsum(size) - size, DoubleArray()
    hashes, codes = np.unique(turns, return_inverse=True)
    live, state = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    levels, key = [], np.zeros(1, np.uint64)
    begin, slot, length = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
    while True:
        depth = len(levels)
        over = size[live] == depth
        known, open_ = np.zeros(len(slot), bool), np.zeros(len(slot), bool)
        known[0], open_[-1] = live[0] == 0 and depth <= above, live[-1] == len(ids) - 1 and depth <= below
        ends = np.concatenate([[0], np.cumsum(np.add.reduceat(over, begin, dtype=np.int64))])
        levels.append({
            "slot": slot, "key": key, "chars": length, "known": known, "open": open_, "count": np.diff(np.append(begin, len(live))),
            "conv": np.minimum.reduceat(ids[live], begin), "ends": ends, "over": ids[live[over]],
        })
        node = np.repeat(np.arange(len(begin)), levels[-1]["count"])[~over]
        live = live[~over]
        if not len(live):
            break
        code, parent = codes[first[live] + depth], state[live]
        begin = np.flatnonzero(np.concatenate([[True], (code[1:] != code[:-1]) | (parent[1:] != parent[:-1])]))
        trie.add(parent[begin], code[begin])
        state[live] = trie.base[parent] + code
        slot, length = state[live[begin]], chars[first[live[begin]] + depth]
        key = mix(key[node[begin]] * ODD + hashes[code[begin]].view(np.uint64))

    children, leaves, saved, conv, shared_key = (np.zeros(len(trie.check), np.int64) for _ in range(5))
    inner, shared = np.zeros(len(trie.check), bool), np.zeros(len(trie.check), bool)
    for level in reversed(levels):  # check leads from every node to its parent
        s, up = level["slot"], trie.check[level["slot"]]
        conv[s], shared[s], shared_key[s] = level["conv"], level["known"] | level["open"], level["key"].view(np.int64)
        saved[s] += (level["count"] - ~level["known"]) * level["chars"]
        leaves[s] += ~inner[s] & ~level["open"]
        if level is not levels[0]:
            inner[up] = True
            for total, own in ((children, ~level["known"]), (leaves, leaves[s]), (saved, saved[s])):
                np.add.at(total, up, own)

    def column(name: str) -> np.ndarray:
        return np.concatenate([level[name] for level in levels])

    s, depth = column("slot"), np.repeat(np.arange(len(levels)), [len(level["slot"]) for level in levels])
    up = trie.check[s]
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(level["ends"]) for level in levels]))]).astype(np.int32)
    values = [
        pa.array(conv[s]), pa.array(depth), pa.array(shared_key[s]), pa.array(shared_key[up], mask=(depth == 0) | ~shared[up]),
        pa.array(conv[up], mask=depth == 0), pa.array(column("count")), pa.array(children[s]), pa.array(leaves[s]), pa.array(saved[s]),
        pa.array(shared[s]), pa.array(np.full(len(s), part, np.int32)), pa.ListArray.from_arrays(bounds, pa.array(column("over"))),
    ]
    return pa.RecordBatch.from_arrays(values, [field.split()[0] for field in NODE.split(", ")])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of the shard that a task reads."""
    read = list(batches)
    if any(len(batch) for batch in read):
        rows = pa.Table.from_batches(read)
        turns, chars = (rows[name].combine_chunks() for name in ("turns", "chars"))
        numbers = [rows[name][0].as_py() for name in ("above", "below", "shard")]
        yield shard_nodes(rows["conv_id"].to_numpy(), turns.value_lengths().to_numpy(), turns.flatten().to_numpy(), chars.flatten().to_numpy(), *numbers)


def _paths(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Per conversation, hashes of its turns in order and how many characters each has."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    one = F.struct("turn", F.xxhash64(role, text).alias("hash"), F.length(text).cast("long").alias("chars"))
    rows = turns.select("conv_id", one.alias("one"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    lists = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("all"))
    return lists.select(F.col("conv_id").cast("long"), F.col("all.hash").alias("turns"), F.col("all.chars").alias("chars"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of conversations, and the conversations that end at each.

    ``turns`` has conv_id (a whole number), turn, role and text; turns are ordered by ``turn``, nulls first, and equal
    ones in an order that depends on their content only. A null role or text is an empty one. Rows
    without conv_id are left out. ``ids`` adds conversations (conv_id) that may have no turns.

    A node is a distinct sequence of first turns, the empty one included. It is named by ``conv_id``, the smallest one that begins
    so, and its ``depth``. Further columns of the first table: ``parent_conv_id``; ``n_convs`` that begin so;
    ``n_children``; ``n_leaves``, nodes without children at or below it; ``saved_tokens``, the characters
    at or below it that needn't be processed again if each node is processed once. The second table has (conv_id, depth, part, ends): the
    ids that end there, ascending over the parts in their order. Without conversations both are empty.

    A task holds one range of conversations without their texts, so its size follows from ``spark.sql.shuffle.partitions``.
    """
    count = parts(turns.sparkSession)
    dealt = save(_paths(turns, ids), "turn-hashes").repartitionByRange(count, "turns", "conv_id").withColumn("shard", F.spark_partition_id())
    dealt = save(dealt, "trie-shards")
    order = Window.orderBy("shard")  # one row per shard
    borders = dealt.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    borders = borders.withColumn("before", F.lag("last").over(order)).withColumn("after", F.lead("first").over(order))
    common = [F.expr(COMMON.format(own=a, other=b)).cast("int").alias(c) for a, b, c in (("first", "before", "above"), ("last", "after", "below"))]
    shards = dealt.join(F.broadcast(borders.select("shard", *common)), "shard").repartitionById(count, "shard").sortWithinPartitions("turns", "conv_id")
    nodes = save(shards.mapInArrow(_shards, NODE), "trie-nodes")

    merged = nodes.where("shared").groupBy("depth", "key").agg(F.min("conv_id").alias("conv_id"), F.min("parent_key").alias("parent_key"), *[F.sum(c).alias(c) for c in TOTALS])
    merged = save(merged, "border-nodes")
    above = merged.select(F.col("key").alias("parent_key"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *TOTALS]
    own = nodes.where("NOT shared")
    below = own.select("conv_id", "depth", "parent_key", *TOTALS).unionByName(merged.drop("key")).where("parent_key IS NOT NULL")
    top = merged.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    whole = own.where("parent_key IS NULL").select(*columns).union(top.select(*columns)).union(below.join(above, ["parent_key", "depth"]).select(*columns))

    lists = nodes.where("size(ends) > 0")
    split = lists.where("shared").drop("conv_id").join(merged.select("depth", "key", "conv_id"), ["depth", "key"])
    place = ["conv_id", "depth", "part", "ends"]
    return whole, lists.where("NOT shared").select(*place).union(split.select(*place))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest of the comma-joined ids of each node, whose parts follow each other."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth")), batch.column("ends")))
    found = []
    for node, lists in groupby(rows, key=lambda row: row[:2]):
        digest, comma = sha256(), ""
        for _, _, ends in lists:
            digest.update((comma + ",".join(map(str, ends.as_py()))).encode())
            comma = ","
        found.append((*node, digest.hexdigest()))
        if len(found) == LOT:
            yield _rows(found)
            found = []
    if found:
        yield _rows(found)


def _rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["conv_id", "depth", "ends_sha256"])


def trie_report(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie` with a digest of the ids that end at each, ascending and joined by commas.

    The ids of a node are hashed in one go, so the task that hashes a third of all conversations streams their ids.
    """
    nodes, ends = prefix_trie(turns, ids)
    ends = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    digests = ends.mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")
    return nodes.join(digests, ["conv_id", "depth"], "left").fillna(sha256().hexdigest(), ["ends_sha256"])
