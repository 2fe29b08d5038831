"""Text ids (``v17``, ``u5``, ``g12``) and their packed integer form.

Novels, members and tags live in one key space as ``3 * number + offset``
(offset 0, 1, 2 for v, u, g), so mixed ids can share one BIGINT column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.functions.parsing import packed_key, parse_text_id, unpack_key


def encode_ids(df: DataFrame, col: str) -> DataFrame:
    """Add ``kind``, ``number`` and ``key`` for the text ids in ``col``; NULL when invalid."""
    kind, number = parse_text_id(col)
    out = df.withColumn("kind", kind).withColumn("number", number)
    return out.withColumn("key", packed_key(F.col("kind"), F.col("number")))


def decode_ids(df: DataFrame, col: str = "key") -> DataFrame:
    """Add ``text_id`` for the packed keys in ``col``."""
    return df.withColumn("text_id", unpack_key(col))


def packed_catalog_keys(novels: DataFrame, members: DataFrame, tag_defs: DataFrame) -> DataFrame:
    """(key) of every novel, member and tag, packed."""
    return (
        novels.select((F.col("novel_id") * 3).alias("key"))
        .unionByName(members.select((F.col("member_id") * 3 + 1).alias("key")))
        .unionByName(tag_defs.select((F.col("tag_id") * 3 + 2).alias("key")))
    )
