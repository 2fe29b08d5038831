"""Keys (hashes of pieces of text) that several documents have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_keys(keys: DataFrame, earlier: bool = False) -> DataFrame:
    """Per document (``doc_id``), its keys that other documents have too, as a list ``keys``.

    ``keys`` has columns doc_id and key. With ``earlier``, a key counts only if a
    document with a smaller doc_id has it, and ``sources`` lists
    the smallest doc_id of each. The smallest and largest doc_id of a key are
    combined before the shuffle, and the join back may split a key, so a key that a
    third of all documents share is no single task's work. Null ids are left out.
    """
    if not earlier:
        ends = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
        return keys.join(ends.select("key"), "key").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    first = keys.groupBy("key").agg(F.min("doc_id").alias("first"))
    lists = F.collect_list("key").alias("keys"), F.array_sort(F.collect_set("first")).alias("sources")
    return keys.join(first, "key").where("first < doc_id").groupBy("doc_id").agg(*lists)
