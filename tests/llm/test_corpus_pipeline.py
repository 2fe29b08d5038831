"""The corpus pipeline as a whole and stage by stage."""

import numpy as np

import corpus_pipeline
from hybridrec.llm.packing import END


def test_stages_return_documents_until_the_last(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small)
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= left
    packed = corpus_pipeline.run(spark, small).toPandas()
    ends = sum((np.frombuffer(x, "<u4") == END).sum() for x in packed["ids"])
    assert ends >= packed["doc_id"].nunique() > 0


def test_odd_rows_pass_every_stage(spark, small, odd_docs, no_docs):
    every = sorted((r.doc_id for r in odd_docs.collect()), key=str)
    copies = {2, 3, 8}
    stay = {
        "near duplicates": [i for i in every if i not in copies],
        "decontamination": every,
        "personal data": every,
    }
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, small).count() == 0, name
        left = sorted((r.doc_id for r in stage(spark, odd_docs, small).select("doc_id").collect()), key=str)
        assert left == stay.get(name, left), name
