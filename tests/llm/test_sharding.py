"""Shards of equal size along a Hilbert curve."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hybridrec.llm import sharding as s


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_in_single_steps(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    index = s.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def balanced(got, shards):
    """Row counts differ by one at most, and slots count up from 0."""
    count = got.groupby("shard")["slot"].agg(["count", "min", "max", "nunique"]).reindex(range(shards), fill_value=0)
    assert count["count"].max() - count["count"].min() <= 1
    full = count[count["count"] > 0]
    assert (full["min"] == 0).all() and (full["max"] == full["count"] - 1).all() and (full["nunique"] == full["count"]).all()


def test_document_shards(spark, small, texts):
    got = s.document_shards(spark, small).toPandas()
    balanced(got, 40)
    for r in got.itertuples():
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))


def test_odd_rows_and_many_equal_ones(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(s, "RUN_ROWS", 10)
    dimensions = {"source": s.text_order("source"), "n": F.length("text")}
    balanced(s.shard(odd_docs, dimensions, "doc_id", 4).toPandas(), 4)
    same = spark.range(101).select(F.lit(1).alias("doc_id"), F.lit("a").alias("source"), F.lit(None).cast("string").alias("text"))
    balanced(s.shard(same, dimensions, "doc_id", 7).toPandas(), 7)
    assert s.shard(no_docs, dimensions, "doc_id", 4).count() == 0


def test_files_hold_few_values_of_each_dimension(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    sharded = s.shard(docs, {"lang": s.text_order("lang"), "n": F.col("n_chars")}, "doc_id", 8)
    s.write_shards(sharded, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == docs.count()
    assert back.groupBy("shard").agg(F.countDistinct("lang").alias("n")).agg(F.avg("n")).first()[0] < docs.select("lang").distinct().count()


def test_texts_that_begin_alike_are_told_apart(spark):
    source = F.concat(F.lit("https://example.org/"), F.col("id") % 8)
    docs = spark.range(1600).select(F.col("id").alias("doc_id"), source.alias("source"), F.hash("id").alias("n"))
    got = s.shard(docs, {"source": s.text_order("source"), "n": F.col("n")}, "doc_id", 16).toPandas()
    balanced(got, 16)
    assert got.groupby("shard")["source"].nunique().mean() <= 3


def test_cells_follow_the_share_of_rows(spark):
    rows = spark.createDataFrame([(x,) for x in ["common_a"] * 2 + ["common_b"] * 12 + ["common_c"] * 2 + [None]], "t string")
    assert s.text_cells(rows, F.col("t"), 2) == [("common_a", 0), ("common_b", 2), ("common_c", 3)]
    assert s.text_cells(rows.where("t is null"), F.col("t"), 2) == []
