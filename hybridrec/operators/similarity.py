"""Neighbours by tag sets, and hybrid scores from samples.

Neighbours: a novel's tag set is the set of tags with a tag weight on it. Novels with equal sets are
compared once, in blocks of sets that return only the closest ones.

Sampled scores: co-raters of a seed are kept with a per-seed probability
that brings a hot seed down to about ``target_raters`` raters, and tag votes
with a fixed probability, both by a hash of the member so a sample is
repeatable. Sums are divided by the sampling probability before the score
is formed, which keeps the estimates on the scale of the exact ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hybridrec.operators.pairs import salted_join
from hybridrec.operators.products import most_alike
from hybridrec.operators.scoring import restrict_to_seeds, top_n, vote_score_expr
from hybridrec.session import save

NEIGHBOURS = 10
TARGET_RATERS = 1000
TAG_VOTE_RATE = 0.5
HASH_SCALE = 1_000_000


def tag_neighbours(weights: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(novel_id, rank, neighbour_id, similarity): the ``k`` novels with the most similar tag set, equal ones by lower id.

    Similarity is the exact Jaccard similarity. Novels that share no tag with a novel are not its neighbours.
    """
    order = Window.partitionBy("tags").orderBy("novel_id")
    sets = save(weights.groupBy("novel_id").agg(F.array_sort(F.collect_set("tag_id")).alias("tags")), "tag-sets")
    first = sets.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    distinct = save(first.groupBy("tags").agg(F.min("novel_id").alias("set_id"), F.collect_list("novel_id").alias("novels")), "distinct-tag-sets")

    # A novel may find itself first, so one more is kept until then. A set ranks by its lowest novel.
    near = most_alike(distinct.where("set_id IS NOT NULL").select("set_id", F.explode("tags").alias("tag_id")), k + 1)
    near = near.join(distinct.select(F.col("set_id").alias("other_id"), F.explode("novels").alias("neighbour_id")), "other_id")
    near = top_n(near, k + 1, score="similarity", by="set_id", item="neighbour_id").drop("rank")
    own = sets.join(distinct, "tags").select("novel_id", "set_id").join(near, "set_id").where("novel_id != neighbour_id")
    return top_n(own, k, score="similarity", by="novel_id", item="neighbour_id").select("novel_id", "rank", "neighbour_id", "similarity")


def _keep(member: str, salt: str, rate) -> F.Column:
    h = F.pmod(F.xxhash64(F.col(member), F.col(salt) if salt else F.lit(0)), F.lit(HASH_SCALE))
    return h < rate * F.lit(HASH_SCALE)


def sampled_hybrid_scores(
    ratings: DataFrame,
    tag_votes: DataFrame,
    seeds: DataFrame,
    target_raters: int = TARGET_RATERS,
    tag_vote_rate: float = TAG_VOTE_RATE,
    vote_weight: float = 0.3,
    tag_weight: float = 0.7,
) -> DataFrame:
    """(seed_id, novel_id, strength, rater_rate): hybrid strengths from sampled evidence.

    With ``target_raters`` at least the largest seed's rater count and
    ``tag_vote_rate=1`` the result equals the exact hybrid strengths.
    """
    totals = ratings.groupBy("member_id", "novel_id").agg(
        F.sum("vote").cast("double").alias("total"), F.count(F.lit(1)).cast("double").alias("rows")
    )
    seed_rows = restrict_to_seeds(
        totals.select("member_id", F.col("novel_id").alias("seed_id"), F.col("total").alias("seed_total")),
        "seed_id",
        seeds,
    )
    raters = seed_rows.groupBy("seed_id").agg(F.count(F.lit(1)).alias("_raters"))
    rate = F.least(F.lit(1.0), F.lit(float(target_raters)) / F.col("_raters"))
    sampled = seed_rows.join(raters, "seed_id").withColumn("rater_rate", rate).where(_keep("member_id", "seed_id", F.col("rater_rate")))
    v = (
        salted_join(sampled, totals, "member_id", "seed_id")
        .where(F.col("novel_id") != F.col("seed_id"))
        .groupBy("seed_id", "novel_id")
        .agg(
            (F.sum(F.col("seed_total") * F.col("total")) / F.first("rater_rate")).alias("sxy"),
            (F.sum(F.col("seed_total") * F.col("rows")) / F.first("rater_rate")).alias("sx"),
            F.first("rater_rate").alias("rater_rate"),
        )
        .select("seed_id", "novel_id", vote_score_expr(F.col("sxy"), F.col("sx")).alias("vote_score"), "rater_rate")
    )
    tv = tag_votes.where(_keep("voter_id", "", F.lit(tag_vote_rate)))
    g = tv.groupBy("tag_id", "novel_id").agg(F.avg("vote").alias("_mean"), F.count(F.lit(1)).alias("_n"))
    weights = g.where(~F.isnan("_mean")).select(
        "tag_id", "novel_id", (F.col("_mean") * F.log(F.col("_n") / F.lit(tag_vote_rate))).alias("weight")
    )
    left = restrict_to_seeds(
        weights.select("tag_id", F.col("novel_id").alias("seed_id"), F.col("weight").alias("seed_weight")),
        "seed_id",
        seeds,
    )
    t = (
        salted_join(left, weights, "tag_id", "seed_id")
        .where(F.col("novel_id") != F.col("seed_id"))
        .groupBy("seed_id", "novel_id")
        .agg(F.sum(F.col("seed_weight") * F.col("weight")).alias("tag_score"))
    )
    by_seed = Window.partitionBy("seed_id")
    v = v.withColumn("_mv", F.max("vote_score").over(by_seed))
    t = t.withColumn("_mt", F.max("tag_score").over(by_seed))
    both = v.join(t, ["seed_id", "novel_id"])
    nv = F.when(F.col("_mv") != 0, F.col("vote_score") / F.col("_mv"))
    nt = F.when(F.col("_mt") != 0, F.col("tag_score") / F.col("_mt"))
    return both.select(
        "seed_id",
        "novel_id",
        (F.lit(vote_weight) * nv + F.lit(tag_weight) * nt).alias("strength"),
        "rater_rate",
    )
