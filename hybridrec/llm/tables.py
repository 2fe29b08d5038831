"""Small table helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.session import scratch_path

from .words import SLICE_BYTES

# Bits of the filter over documents that a join keeps: 16 MB for any input. If it fills up, it lets more texts through.
FILTER_BITS = 1 << 27


def save(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    What follows starts from the written files: a lost executor costs no
    recomputation, and values made once stay as they are.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def parts(spark: SparkSession) -> int:
    """Number of pieces a shuffle of the whole input is dealt into."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pieces(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of texts with about ``size`` bytes each; a longer text stands alone."""
    texts = column.cast(pa.large_string())
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield texts.slice(at, to - at)
        at = to


def among(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name`` that is true for every doc_id in ``ids`` and for few others; false without a doc_id.

    It keeps texts that a join would drop out of the join's shuffle. The bitmap is looked up by a
    join and not in Python, as a task that has two Python steps keeps two Python processes. The hashed
    ids are dealt by slice of the bitmap first, so each slice is made once.
    """
    at = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    part, bits = free_name(docs, "part"), free_name(docs, "bits")
    dealt = ids.select(at.alias("at")).withColumn(part, F.shiftright("at", 15)).repartition(part)
    slices = dealt.groupBy(part).agg(F.bitmap_construct_agg(F.col("at").bitwiseAND(F.lit(32767))).alias(bits))
    byte = F.substring(bits, F.shiftright(at.bitwiseAND(F.lit(32767)), 3).cast("int") + 1, F.lit(1))
    held = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), at.bitwiseAND(F.lit(7)).cast("int")) == 1
    joined = docs.withColumn(part, F.shiftright(at, 15)).join(F.broadcast(slices), part, "left")
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], F.coalesce(F.col("doc_id").isNotNull() & held, F.lit(False)).alias(name))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, where: Column | None = None) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``size`` labelled documents, chosen by a hash of doc_id.

    The chosen labels are at most ``size`` short rows, so they are sent to every
    task and the documents are not shuffled. ``where`` limits the labels used.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if where is not None:
        known = known.where(where)
    chosen = known.select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
