"""Near copies by SimHash: fingerprints of 64 bits that differ in two bits or fewer.

A fingerprint is cut into two halves. Of two fingerprints that differ in at most two
bits, the upper halves differ in one bit or none, or the lower halves are equal. So each
fingerprint looks up all upper halves within one bit of its own and all equal lower
halves in a table of halves, and complete distances decide.

A half that very many fingerprints have would be compared with itself all over. Its
fingerprints are linked through the complete numbers within one bit of them instead: two
fingerprints have such a number in common exactly if they differ in at most two bits, and
no number has more than 65 fingerprints around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hybridrec.operators.components import connected_components
from hybridrec.sources.catalog import read_table

from .tables import save

SHINGLE = 3
SEED = 42
# Fingerprints that may share a half before they are linked through their complete neighbours.
CROWD = 32
# Shingles whose bits are counted at a time.
LOT = 1 << 16
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

HALVES = """inline(array(
    struct('upper' AS side, shiftrightunsigned(fingerprint, 32) AS half),
    struct('lower' AS side, fingerprint & 4294967295L AS half)))"""
# A pair one bit apart is met from the fingerprint in which that bit is clear.
PROBES = """inline(concat(
    array(struct('lower' AS side, fingerprint & 4294967295L AS half),
          struct('upper' AS side, shiftrightunsigned(fingerprint, 32) AS half)),
    transform(filter(sequence(0, 31), i -> getbit(fingerprint, i + 32) = 0),
              i -> struct('upper' AS side, shiftrightunsigned(fingerprint, 32) + shiftleft(1L, i) AS half))))"""
AROUND = "explode(concat(array(a), transform(sequence(0, 63), i -> a ^ shiftleft(1L, i))))"


def fingerprint(text: str) -> int:
    """The SimHash of a text as a signed number; 0 for a text without words.

    Shingles are three consecutive words, repeats included, or all words of a shorter text. A
    bit is set if it is set in more than half of the shingles' hashes.
    """
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    size = min(SHINGLE, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, total, LOT):
        lot = words[at : min(at + LOT, total) + size - 1]
        shingles = zip(*(lot[k:] for k in range(size)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row of ``docs`` (doc_id, text); a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints in ``prints`` that differ in at most two bits."""
    halves = prints.selectExpr("fingerprint AS b", HALVES)
    crowded = halves.groupBy("side", "half").count().where(F.col("count") > CROWD).select("side", "half")
    table = halves.join(crowded, ["side", "half"], "left_anti").unionByName(crowded, allowMissingColumns=True)
    met = prints.selectExpr("fingerprint AS a", PROBES).join(table, ["side", "half"])
    met = save(met.where("b IS NULL OR (a != b AND bit_count(a ^ b) <= 2)").select("a", "b"), "close-fingerprints")
    around = met.where("b IS NULL").select("a").distinct().selectExpr("a", f"{AROUND} AS centre")
    dense = around.withColumn("b", F.min("a").over(Window.partitionBy("centre"))).where("a != b").select("a", "b").distinct()
    return met.where("b IS NOT NULL").union(dense)


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over fingerprints that differ in at most two bits. Texts
    without words have fingerprint 0 and are linked like any other. Every row is judged by its own text,
    also where a doc_id is repeated or null; a null is nobody's smallest doc_id.
    """
    marks = save(fingerprints(docs), "fingerprints")
    prints = save(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = connected_components(close_fingerprints(prints)).withColumnRenamed("node", "fingerprint")
    linked = save(prints.join(found, "fingerprint"), "linked-fingerprints")
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(smallest, "component").select("fingerprint", "component_id")
    named = named.union(prints.join(linked, "fingerprint", "left_anti").select("fingerprint", "first"))
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_copy_groups(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and group of near copies for every document."""
    found = near_copies(read_table(spark, path, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
