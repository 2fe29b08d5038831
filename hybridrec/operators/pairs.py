"""Equi-join of two keyed tables that stays balanced when one key is hot.

Item-to-item scoring joins a table with itself on a member (co-ratings) or a
tag (shared tags). The output of one key is the product of its row counts on
both sides, so a member with thousands of entries, or a tag on most novels,
would put millions of rows into a single task. Here the left rows of every
hot key are spread over ``k`` buckets by a hash of their item, and the right
rows of that key are copied once per bucket, so no task sees more than about
``bucket_rows`` left rows of one key. Cold keys (the vast majority) keep a
single bucket and are not copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Left rows per key and bucket before a key is split.
DEFAULT_BUCKET_ROWS = 1024


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_item: str,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """``left.join(right, key)``, with hot keys split into buckets.

    Key sizes are counted on ``left``, or on ``sizes`` when given: any table
    with at least as many rows per key as ``left`` (such as the raw rows
    ``left`` was folded from) that is cheaper to count. The hot-key table has
    at most ``rows / bucket_rows`` rows; the planner decides at run time
    whether it is small enough to broadcast.
    """
    counted = sizes if sizes is not None else left
    hot = (
        counted.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > bucket_rows)
        .select(key, F.ceil(F.col("_rows") / F.lit(bucket_rows)).cast("int").alias("_k"))
    )
    k = F.coalesce(F.col("_k"), F.lit(1))
    l2 = left.join(hot, key, "left").withColumn("_b", F.pmod(F.xxhash64(F.col(left_item)), k).cast("int")).drop("_k")
    r2 = right.join(hot, key, "left").withColumn("_b", F.explode(F.sequence(F.lit(0), k - 1))).drop("_k")
    return l2.join(r2, [key, "_b"]).drop("_b")
