"""Benchmark decontamination with DataFrame functions only.

The windows of the benchmark's texts form a hash set that is sent to every task;
each document's windows are looked up in it, and a hit counts only if the words
themselves are equal.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.sources.catalog import read_table

from .tables import free_name, save

WINDOW = 13
# A word is a run of digits, A-Z, a-z and characters outside ASCII.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

def words(text: str | Column) -> Column:
    """The words of a text with A-Z in lower case; a null text has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), GAP), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items (``item_id``, ``text``): ``gram`` words, ``size``, ``hash`` and ``items``.

    An item with fewer words than a window, but not none, is one window.
    """
    w = benchmark.select("item_id", words("text").alias("w")).where(F.size("w") > 0)
    w = w.withColumn("size", F.least(F.size("w"), F.lit(window)))
    w = w.select("item_id", "size", F.explode(F.expr("transform(sequence(1, size(w) - size + 1), i -> slice(w, i, size))")).alias("gram"))
    return w.groupBy("gram", "size").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")).withColumn("hash", F.xxhash64("gram"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block: int = 500_000) -> DataFrame:
    """Per row of ``docs`` with a hit: ``hits`` (ordered word ranges from, to), the sorted ``items`` found and ``n_words``.

    A row is named by its doc_id, which may be null, and the ``digest`` of its text, so rows that share
    a doc_id keep their own hits. Every task gets ``block`` windows of the benchmark or so at a time; a larger
    benchmark takes more passes over the documents, and no document window is ever shuffled.
    """
    grams = benchmark_windows(benchmark, window)
    sizes = {r["size"]: r["count"] for r in grams.groupBy("size").count().collect()}
    passes = max(1, -(-sum(sizes.values()) // block))
    w = docs.select("doc_id", F.xxhash64("text").alias("digest"), words("text").alias("w"))
    w = w.withColumn("n", F.explode(F.array(*[F.lit(s) for s in sizes]).cast("array<int>"))).where(F.size("w") >= F.col("n"))
    hashes = F.expr("transform(sequence(1, size(w) - n + 1), i -> xxhash64(slice(w, i, n)))")
    w = w.select("doc_id", "digest", "w", "n", F.posexplode(hashes).alias("at", "hash"))

    def found(k: int) -> DataFrame:
        some = F.broadcast(grams.where(F.pmod("hash", F.lit(passes)) == k))
        same = (w["hash"] == some["hash"]) & (w["n"] == some["size"]) & (F.slice(w["w"], w["at"] + 1, w["n"]) == some["gram"])
        hit = F.struct(F.col("at").alias("from"), (F.col("at") + F.col("n")).alias("to")).alias("hit")
        return w.join(some, same).select("doc_id", "digest", F.size("w").alias("n_words"), hit, "items")

    return reduce(DataFrame.union, map(found, range(passes))).groupBy("doc_id", "digest").agg(
        F.first("n_words").alias("n_words"),
        F.array_sort(F.collect_set("hit")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def _with_hits(docs: DataFrame, hits: DataFrame, how: str, digest: str = "xxhash64(text)") -> DataFrame:
    """Join each row of ``docs`` with its own row of ``hits``; ``digest`` is the expression for that of its text."""
    names = {"doc_id": free_name(docs, "hit_id"), "digest": free_name(docs, "hit_digest")}
    own = docs["doc_id"].eqNullSafe(F.col(names["doc_id"])) & (F.expr(digest) == F.col(names["digest"]))
    return docs.join(hits.withColumnsRenamed(names), own, how)


# Words inside any of the ordered ranges, each counted once.
COVERED = """aggregate(hits, named_struct('n', 0L, 'upto', 0),
    (a, x) -> named_struct('n', a.n + greatest(0, x.to - greatest(x.from, a.upto)), 'upto', greatest(a.upto, x.to)), a -> a.n)"""


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside benchmark windows, the ``items`` found and ``contaminated``.

    A document is contaminated when at least a twentieth of its words are hit.
    """
    hits = benchmark_hits(docs, benchmark).select("doc_id", "digest", F.expr(COVERED).alias("n_hit"), "items")
    sizes = docs.select("doc_id", F.xxhash64("text").alias("own"), F.size(words("text")).cast("long").alias("n_words"))
    return _with_hits(sizes, hits, "left", "own").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")), F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged. Each row is judged by its own text, with or without a doc_id."""
    hits = benchmark_hits(docs, benchmark).where(20 * F.expr(COVERED) >= F.col("n_words"))
    # Written first, so that Spark knows the size of the list and need not shuffle texts for a short one.
    return _with_hits(docs, save(hits.select("doc_id", "digest"), "contaminated"), "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, without the words that lie in benchmark windows; what stands between words stays."""
    name = free_name(docs, "hits")
    hits = benchmark_hits(docs, benchmark).select("doc_id", "digest", F.col("hits").alias(name))
    joined = _with_hits(docs, hits, "left").select(*[docs[c] for c in docs.columns], name)
    kept = F.expr(f"""array_join(transform(split(text, r'{WORD}'), (gap, i) -> concat(gap,
        CASE WHEN exists(`{name}`, x -> x.from <= i AND i < x.to) THEN ''
        ELSE coalesce(get(array_remove(split(text, r'{GAP}'), ''), i), '') END)), '')""")
    return joined.withColumn("text", F.when(F.col(name).isNull(), F.col("text")).otherwise(kept)).drop(name)


def benchmark_contamination(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document is text of benchmark items, and which items; ``items_sha256`` fingerprints their ids."""
    found = contamination(read_table(spark, path, "documents").select("doc_id", "text"), read_table(spark, path, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
