"""The toxicity score on documents whose labels were not used, and on odd input."""

import zlib

from pyspark.sql import functions as F

from hybridrec.llm import toxicity as t


def test_held_out_documents(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    got = t.toxicity_scores(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").toPandas()
    assert all(h == (zlib.crc32(str(i).encode()) % 4 == 2) for i, h in zip(got["doc_id"], got["held_out"]))
    held = got[got["held_out"]]
    hit = (held["predicted"] == 1) & (held["toxic"] == 1)
    assert hit.sum() / (held["toxic"] == 1).sum() > 0.85
    assert hit.sum() / (held["predicted"] == 1).sum() > 0.85


def test_odd_rows_and_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1), (5, None), (None, 1)], "doc_id long, toxic int")
    for known in (labels, labels.where("toxic = 1"), labels.where("false")):
        scores = odd_docs.select(t.scorer(t.train(odd_docs, known))("text").alias("s"))
        assert scores.where(F.col("s").between(0, 1)).count() == odd_docs.count()
    assert no_docs.select(t.scorer(t.train(no_docs, labels))("text")).count() == 0
