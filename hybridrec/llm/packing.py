"""Pack tokenised documents into sequences that all hold the same mixture of sources.

Each source is a queue of tokens. Every sequence takes from every queue what its
share of the mixture asks for; the fraction of a token that cannot be served is a
deficit that the queue carries to the next sequence. After j of N sequences a
queue of T tokens has served floor(T * j / N), so any task can tell where a token
goes from its place in the queue alone, and deficits carry over partition borders.

Sources beyond the number of queues share one. There each source's documents are
spread evenly over the whole queue, so that these sources, too, last to the end.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hybridrec.sources.catalog import read_table

from . import words as w
from .tables import pieces, save

END = 2
SEQUENCE = 4096
# Words whose tokens a worker remembers.
MEMORY = 1_000_000
# New words that are tokenised at a time; the tokenizer's own result for a word takes about a kilobyte.
BATCH = 4096
# Tokens of the shared queue that one task puts in order at a time, about.
RUN_TOKENS = 8_000_000


# ASCII characters by kind: letters, digits and signs. The apostrophe can belong to a letter ('s) and has none.
KIND = np.zeros(256, np.uint8)
KIND[33:127] = 3
KIND[[*range(65, 91), *range(97, 123)]], KIND[48:58], KIND[39] = 1, 2, 0
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class WordTokens:
    """Token ids of whole texts, with those of each distinct piece of a word computed once.

    The tokenizer splits texts at white space, and words where an ASCII letter, digit or sign follows one of another
    kind, so the ids of a text are those of these pieces in order. It ignores case; pieces in plain ASCII are
    lower-cased first, and "The" and "the," share an entry.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores are Spark's
        self.tokenizer = Tokenizer.from_file(path)
        self.ids = np.array([END], np.uint32)
        self.known = np.zeros(0, np.uint64)
        self.start = self.size = self.seen = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Drop the pieces that only one slice of texts had."""
        often = self.seen > 1
        size = self.size[often]
        start = np.cumsum(size) - size
        ids = self.ids[np.repeat(self.start[often] - start, size) + np.arange(size.sum())]
        self.ids = np.concatenate([self.ids[:1], ids])
        self.known, self.start, self.size, self.seen = self.known[often], start + 1, size, np.zeros(len(size), np.int64)

    def _learn(self, t: w.Texts, new: np.ndarray, at: np.ndarray) -> None:
        data, ids, sizes = t.data.tobytes(), [self.ids], []
        for k in range(0, len(at), BATCH):
            own = zip(t.start[at[k : k + BATCH]].tolist(), t.end[at[k : k + BATCH]].tolist())
            found = [e.ids for e in self.tokenizer.encode_batch_fast([data[a:b].decode() for a, b in own], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter((i for x in found for i in x), np.uint32))
        size = np.array(sizes)
        start = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate(ids)
        place = np.searchsorted(self.known, new)
        old = (self.known, new), (self.start, start), (self.size, size), (self.seen, np.zeros(len(new), np.int64))
        self.known, self.start, self.size, self.seen = (np.insert(a, place, b) for a, b in old)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, each text closed by the end id, and the number of ids per text."""
        t = word_pieces(column)
        distinct, at, word = np.unique(t.hashes(), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > MEMORY:
            self._forget()
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        if len(self.known):
            new = self.known[np.minimum(place, len(self.known) - 1)] != distinct
        if new.any():
            self._learn(t, distinct[new], at[new])
            place = np.searchsorted(self.known, distinct)
        self.seen[place] += 1
        start = np.insert(self.start[place][word], t.first[1:], 0)
        size = np.insert(self.size[place][word], t.first[1:], 1)
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        closed = np.cumsum(np.diff(t.first) + 1)
        return ids, np.diff(ends[closed - 1], prepend=0)


def word_pieces(column: pa.Array) -> w.Texts:
    """The texts with their words cut where letters, digits and signs meet, and plain pieces in lower case.

    A word with "<|" stays as it is, since it may name a special token.
    """
    t = w.Texts(column)
    kind = KIND[t.data]
    cuts = 1 + np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0))
    special = np.zeros(len(t.start), bool)
    special[np.searchsorted(t.start, np.flatnonzero((t.data[:-1] == 60) & (t.data[1:] == 124)), "right") - 1] = True
    raw = _covered(t.start[special], t.end[special], len(t.data))
    cuts = cuts[~raw[cuts]]
    t.start, t.end = _merged(t.start, cuts, len(t.data)), _merged(t.end, cuts, len(t.data))
    t.first = np.searchsorted(t.start, t.offsets)
    foreign = np.concatenate([[0], np.cumsum(t.data >= 128)])
    mixed = foreign[t.end] > foreign[t.start]
    raw |= _covered(t.start[mixed], t.end[mixed], len(t.data))
    t.data = np.where(raw, t.data, LOWER[t.data])
    return t


def _merged(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The places from 0 to ``n`` that are in either array, in order."""
    held = np.zeros(n + 1, bool)
    held[a] = held[b] = True
    return np.flatnonzero(held)


def _covered(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` bytes lie in one of the ranges, which do not overlap."""
    step = np.zeros(n + 1, np.int8)
    step[start] += 1
    step[end] -= 1
    return np.cumsum(step[:-1]) > 0


_TOKENS: dict[str, WordTokens] = {}


def tokenize(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write each document's ids (little-endian 32-bit, closed by the end id) and its place in its source.

    ``docs`` has ``doc_id``, ``text`` (null counts as empty) and ``source``. The table
    adds ``part``, the task that read the document, and ``before``, the ids of the
    same source that this task had read earlier.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _TOKENS:
            _TOKENS[tokenizer] = WordTokens(tokenizer)
        tokens, part, seen = _TOKENS[tokenizer], TaskContext.get().partitionId(), {}
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text")):
                own = batch.slice(at, len(piece))
                at += len(piece)
                ids, size = tokens.encode(piece)
                before = []
                for q, n in zip(own.column("source").to_pylist(), size.tolist()):
                    before.append(seen.get(q, 0))
                    seen[q] = before[-1] + n
                offsets = np.concatenate([[0], np.cumsum(size) * 4]).astype(np.int32)
                binary = pa.BinaryArray.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
                columns = [own.column("doc_id"), own.column("source"), pa.array([part] * len(size), pa.int32()), pa.array(before, pa.int64()), pa.array(size, pa.int64()), binary]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "part", "before", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, source string, part int, before long, n_tokens long, ids binary"
    return save(docs.select("doc_id", "text", F.col("source").cast("string")).mapInArrow(run, schema), "tokens")


@dataclass(frozen=True)
class Stretch:
    """Sequences with one mixture: how many, the first one's number, and per queue its first token and token count."""

    first: int
    sequences: int
    begin: np.ndarray
    total: np.ndarray

    def served(self, queue: np.ndarray | int, j: np.ndarray) -> np.ndarray:
        """Tokens that a queue has given to the stretch's first ``j`` sequences."""
        whole, rest = np.divmod(self.total[queue], self.sequences)
        return whole * j + rest * j // self.sequences


def plan(totals: list[int], size: int = SEQUENCE, weights: list[float] | None = None) -> list[Stretch]:
    """Stretches of sequences for queues with these token counts.

    Without ``weights`` every queue lasts to the end. With them, queues are served in
    that proportion until one runs out; the others go on in their own proportion.
    Queues of weight 0 come last and end together.
    One token per queue is kept free in every sequence for rounding.
    """
    total = np.array(totals, np.int64)
    room = size - len(total)
    if room <= 0:
        raise ValueError(f"{len(total)} queues do not fit sequences of {size} tokens")
    share = np.ones(len(total))
    if weights is not None:
        wanted = np.array(weights, float) * total.sum()
        share = np.where(wanted > 0, total / np.maximum(wanted, 1e-12), 1e300)
    out, done, first = [], np.zeros_like(total), 0
    for until in np.unique(share[total > 0]):
        upto = np.where(share <= until, total, np.floor(total * (until / np.maximum(share, until))).astype(np.int64))
        while (upto > done).any():  # 2**31 sequences at most, so that products fit 64 bits
            part = min(1.0, room * 2.0**31 / float((upto - done).sum()))
            take = upto - done if part == 1 else np.floor((upto - done) * part).astype(np.int64)
            n = -(-int(take.sum()) // room)
            out.append(Stretch(first, n, done, take))
            first, done = first + n, done + take
    return out


def _place(stretches: list[Stretch], queue: np.ndarray, at: np.ndarray, size: np.ndarray):
    """Cut token ranges of queues where their sequence changes: (row, start in the range, length, sequence, offset)."""
    found = [np.zeros((0, 5), np.int64)]
    for s in stretches:
        low = np.maximum(at, s.begin[queue]) - s.begin[queue]
        high = np.minimum(at + size, s.begin[queue] + s.total[queue]) - s.begin[queue]
        row = np.flatnonzero(high > low)
        if not len(row):
            continue
        low, high, q = low[row], high[row], queue[row]

        def sequence(x: np.ndarray) -> np.ndarray:
            j = (x * (s.sequences / s.total[q])).astype(np.int64)  # right to within rounding
            while (wrong := s.served(q, j) > x).any():
                j -= wrong
            while (wrong := s.served(q, j + 1) <= x).any():
                j += wrong
            return j

        first, last = sequence(low), sequence(high - 1)
        n = last - first + 1
        k = np.repeat(np.arange(len(row)), n)
        j = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        begin = s.served(q[k], j)
        a, b = np.maximum(low[k], begin), np.minimum(high[k], s.served(q[k], j + 1))
        offset = a - begin
        for r in range(len(s.total)):
            offset += np.where(r < q[k], s.served(r, j + 1) - s.served(r, j), 0)
        start = a + s.begin[q[k]] - at[row[k]]
        found.append(np.stack([row[k], start, b - a, j + s.first, offset], axis=1)[b > a])
    return np.concatenate(found)


def share_queue(docs: DataFrame, tokens: int) -> DataFrame:
    """Line up documents of many sources in one queue of ``tokens`` tokens, each source spread evenly over it.

    ``at`` is a document's place in its source of ``total`` tokens, and becomes its place
    in the queue. Documents are ordered by their relative place in their source. A source's
    hash says which point of its documents counts, so that sources of one document spread, too.
    """
    point = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    docs = docs.withColumn("place", (F.col("at") + point * F.col("n_tokens")) / F.col("total"))
    docs = docs.withColumn("run", F.floor(F.col("place") * -(-tokens // RUN_TOKENS)))
    starts, at = [], 0
    for r in docs.groupBy("run").agg(F.sum("n_tokens").alias("n")).orderBy("run").collect():
        starts.append((r["run"], at))
        at += r["n"]
    starts = docs.sparkSession.createDataFrame(starts, "run long, first long")
    earlier = Window.partitionBy("run").orderBy("place", "source", "at").rowsBetween(Window.unboundedPreceding, -1)
    within = docs.withColumn("within", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return within.join(F.broadcast(starts), "run").withColumn("at", F.col("first") + F.col("within"))


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, max_queues: int = 64, weights: dict[str, float] | None = None) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``size`` tokens.

    Every ``source`` that ``weights`` names has a queue, and those with the most tokens
    fill up the number to ``max_queues``; null counts as a source. All others share one
    queue, over which each of them is spread evenly. ``weights`` gives the mixture by source
    (others: 0, which is served last); by default every sequence mirrors the whole corpus.
    Every token lies in one piece. ``ids`` are little-endian 32-bit numbers.
    """
    tokens = tokenize(docs, tokenizer)
    own = Window.partitionBy("source")
    earlier = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = tokens.groupBy("source", "part").agg(F.sum("n_tokens").alias("n"))
    held = held.select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"), F.sum("n").over(own).alias("total"))
    held = save(held, "sources")

    given = weights or {}
    named = F.coalesce(F.col("source").isin(list(given)), F.lit(False))
    sources = held.where("base = 0")  # one row each, as no document is without tokens
    most = sources.orderBy(named.desc(), F.desc("total"), "source").limit(max(max_queues, len(given)) + 1).collect()
    queues = [r for i, r in enumerate(most) if i < max_queues or r["source"] in given]
    names = [r["source"] for r in queues]
    # The position is 0 for a source that is not found, and null for null.
    position = F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col("source"))
    queue = F.coalesce(position, F.lit(names.index(None) + 1 if None in names else 0))
    shared = 0
    if len(most) > len(queues):
        shared = sources.where(queue == 0).agg(F.sum("total")).first()[0]
    mixture = None if weights is None else [0.0] + [weights.get(s, 0.0) for s in names]
    stretches = plan([shared] + [r["total"] for r in queues], size, mixture)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, n, queue = (batch.column(k).to_numpy() for k in ("at", "n_tokens", "queue"))
            row, start, length, sequence, offset = _place(stretches, queue, at, n).T
            order = np.lexsort((start, row))
            row, start, length, sequence, offset = (x[order] for x in (row, start, length, sequence, offset))
            # Pieces of a document follow each other, so all pieces together are the batch's ids in order.
            ids = batch.column("ids").cast(pa.large_binary())
            offsets = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1, ids.offset * 8)
            ends = np.append(offsets[row] + 4 * start, offsets[-1])
            binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(ends), ids.buffers()[2]])
            values = [pa.array(x) for x in (start, length, n[row], sequence, offset)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), *values, binary.cast(pa.binary())], names_out)

    names_out = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    places = held.select(F.col("source").alias("of"), F.col("part").alias("by"), "base", "total", queue.alias("queue"))
    placed = tokens.join(places, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("by")))
    placed = placed.withColumn("at", F.col("base") + F.col("before"))
    columns = ["doc_id", "queue", "at", "n_tokens", "ids"]
    if shared:
        rest = share_queue(placed.where("queue = 0"), shared).select(columns)
        placed = placed.where("queue > 0").select(columns).union(rest)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return placed.select(columns).mapInArrow(run, schema)


def default_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = pack(read_table(spark, path, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
