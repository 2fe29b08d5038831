"""Dashboard figures with bounded error: distinct raters, vote quantiles, heavy hitters.

All use Spark's mergeable quantile summary or plain partial aggregates, so no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.operators.ratings import current_votes, latest_list_entries

# Accuracy of the quantile summary: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10000
# Share of all current entries that makes a novel a heavy hitter.
HEAVY_SHARE = 0.001


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """(novel_id, raters_estimate): distinct members with a valid vote per novel.

    The pairs are made distinct before they are counted, so the figure is exact and a
    popular novel's members are spread over all tasks.
    """
    pairs = ratings.select("novel_id", "member_id").distinct()
    return pairs.groupBy("novel_id").agg(F.count("member_id").cast("double").alias("raters_estimate"))


def approx_vote_quantiles(list_entries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(novel_id, votes, median, p90) over current integer votes."""
    cur = current_votes(list_entries).where(F.col("vote_int").isNotNull())
    q = F.percentile_approx("vote_int", [0.5, 0.9], accuracy)
    return cur.groupBy("novel_id").agg(F.count(F.lit(1)).alias("votes"), q.alias("_q")).select(
        "novel_id",
        "votes",
        F.get("_q", 0).cast("int").alias("median"),
        F.get("_q", 1).cast("int").alias("p90"),
    )


def popular_novels(list_entries: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """(novel_id, entries_estimate): novels holding at least ``share`` of current entries.

    Counts are exact partial aggregates (one row per novel leaves each task),
    which is already cheaper than a sketch at this grain.
    """
    counts = latest_list_entries(list_entries).groupBy("novel_id").agg(F.count(F.lit(1)).alias("entries_estimate"))
    total = counts.agg(F.sum("entries_estimate").alias("_t"))  # one row
    heavy = F.col("entries_estimate") >= F.lit(share) * F.col("_t")
    return counts.crossJoin(total).where(heavy).select("novel_id", "entries_estimate")
