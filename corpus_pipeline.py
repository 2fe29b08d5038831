"""Prepare a text corpus for training a language model: five stages from raw documents to packed sequences.

Every stage is a function of (spark, docs, path): it takes what its predecessor
kept, reads further tables below ``path``, and returns the table the next one starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hybridrec.llm.decontamination import drop_contaminated
from hybridrec.llm.packing import default_tokenizer, pack
from hybridrec.llm.personal_data import mask_personal_data
from hybridrec.llm.quality_rules import drop_low_quality
from hybridrec.llm.similar_documents import drop_similar
from hybridrec.session import save
from hybridrec.sources.catalog import read_table


def quality(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that fail the fixed limits or a rule learned from ``labels``."""
    return drop_low_quality(docs, read_table(spark, path, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return drop_similar(docs)


def decontamination(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that consist of ``benchmark`` passages to a twentieth or more."""
    return drop_contaminated(docs, read_table(spark, path, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Token sequences of even source mixture, as pieces of documents with their ids."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """All stages in order over the ``documents`` table below ``path``, each written before the next begins."""
    docs = read_table(spark, path, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, path), name.replace(" ", "-"))
    return docs
