"""Item-to-item scores from co-ratings and shared tags, and their 30/70 blend.

For a seed novel s and a candidate c:

* vote score: over members who rated both, with x the seed vote and y the
  candidate vote, ``sum(x*y) / (100 * sum(x)) * ln(sum(x) / 100)``;
* tag score: the dot product of the two weighted tag profiles;
* each is divided by the seed's signed maximum of its kind, over all of the
  seed's candidates of that kind;
* strength = 0.3 * normalized vote score + 0.7 * normalized tag score, for
  candidates that have both.

Every function takes a table of seeds (a ``seed_id`` column), or ``None`` for
every novel, so one job scores a whole batch. Repeated ratings are folded per
(member, novel) into a vote total and a row count before the self-join: the
products of the folded values equal the sums over all repeated pairs, and
integer-valued sums stay exact in doubles, whatever the summation order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hybridrec.functions.ordering import rank_key
from hybridrec.functions.parsing import java_int_sql
from hybridrec.operators.pairs import salted_join

VOTE_WEIGHT = 0.3
TAG_WEIGHT = 0.7
DEFAULT_N = 10


def seed_frame(spark: SparkSession, ids: Iterable[int]) -> DataFrame:
    """A one-column table of seeds from a list of novel ids."""
    return spark.createDataFrame([(int(i),) for i in ids], "seed_id bigint")


def restrict_to_seeds(df: DataFrame, col: str, seeds: DataFrame | None) -> DataFrame:
    """Rows of ``df`` whose ``col`` is a seed; all rows when ``seeds`` is None."""
    if seeds is None:
        return df
    s = seeds.select(F.col("seed_id").cast("bigint").alias(col)).distinct()
    return df.join(s, col, "left_semi")


# ---------------------------------------------------------------- vote side


def co_ratings(ratings: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """(seed_id, member_id, novel_id, seed_vote, vote): each seed rating paired
    with the same member's ratings of other novels. Repeats multiply."""
    left = restrict_to_seeds(
        ratings.select("member_id", F.col("novel_id").alias("seed_id"), F.col("vote").alias("seed_vote")),
        "seed_id",
        seeds,
    )
    pairs = salted_join(left, ratings, "member_id", "seed_id")
    return pairs.where(F.col("novel_id") != F.col("seed_id")).select(
        "seed_id", "member_id", "novel_id", "seed_vote", "vote"
    )


def rating_totals(ratings: DataFrame) -> DataFrame:
    """(member_id, novel_id, total, rows): repeated ratings folded per key."""
    keyed = ratings.where(F.col("member_id").isNotNull() & F.col("novel_id").isNotNull())
    return keyed.groupBy("member_id", "novel_id").agg(
        F.sum("vote").cast("double").alias("total"), F.count(F.lit(1)).cast("double").alias("rows")
    )


def vote_pairs(ratings: DataFrame, seeds: DataFrame | None, totals: DataFrame | None = None) -> DataFrame:
    """(seed_id, novel_id, xy, x): per co-rater, the summands of sum(x*y) and sum(x)."""
    t = totals if totals is not None else rating_totals(ratings)
    left = restrict_to_seeds(
        t.select("member_id", F.col("novel_id").alias("seed_id"), F.col("total").alias("seed_total")),
        "seed_id",
        seeds,
    )
    # For the whole catalogue, count key sizes on the raw ratings (one partial
    # aggregation) rather than on the folded totals.
    sizes = ratings.select("member_id") if seeds is None and ratings is not None else None
    pairs = salted_join(left, t, "member_id", "seed_id", sizes=sizes).where(F.col("novel_id") != F.col("seed_id"))
    return pairs.select(
        "seed_id",
        "novel_id",
        (F.col("seed_total") * F.col("total")).alias("xy"),
        (F.col("seed_total") * F.col("rows")).alias("x"),
    )


def vote_score_expr(sxy: Column, sx: Column) -> Column:
    """sum(x*y) / (100 * sum(x)) * ln(sum(x) / 100); NULL unless sum(x) > 0."""
    return F.when(sx > 0, sxy / (F.lit(100.0) * sx) * F.log(sx / F.lit(100.0)))


def vote_scores(ratings: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """(seed_id, novel_id, score); NULL when the seed votes sum to zero or less."""
    g = vote_pairs(ratings, seeds).groupBy("seed_id", "novel_id").agg(F.sum("xy").alias("sxy"), F.sum("x").alias("sx"))
    return g.select("seed_id", "novel_id", vote_score_expr(F.col("sxy"), F.col("sx")).alias("score"))


# ----------------------------------------------------------------- tag side


def shared_tags(weights: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """(seed_id, tag_id, novel_id, seed_weight, weight) for every tag the seed
    and another novel both carry; zero and negative weights included."""
    left = restrict_to_seeds(
        weights.select("tag_id", F.col("novel_id").alias("seed_id"), F.col("weight").alias("seed_weight")),
        "seed_id",
        seeds,
    )
    pairs = salted_join(left, weights.select("tag_id", "novel_id", "weight"), "tag_id", "seed_id")
    return pairs.where(F.col("novel_id") != F.col("seed_id")).select(
        "seed_id", "tag_id", "novel_id", "seed_weight", "weight"
    )


def tag_scores(weights: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """(seed_id, novel_id, score): dot product of the two tag profiles."""
    return (
        shared_tags(weights, seeds)
        .groupBy("seed_id", "novel_id")
        .agg(F.sum(F.col("seed_weight") * F.col("weight")).alias("score"))
    )


# ------------------------------------------------------------- both sides


def candidate_scores(ratings: DataFrame, weights: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """(seed_id, novel_id, vote_score, tag_score, has_vote, has_tag, co_raters, shared_tags).

    Both kinds of pair rows are aggregated in one shuffle. A ``*_score`` is
    NULL both when the pair has no such evidence and when the score has no
    finite value; ``has_*`` tells the two apart.
    """
    v = vote_pairs(ratings, seeds).select(
        "seed_id",
        "novel_id",
        "xy",
        "x",
        F.lit(None).cast("double").alias("prod"),
        F.lit(1).alias("v"),
        F.lit(0).alias("t"),
    )
    t = shared_tags(weights, seeds).select(
        "seed_id",
        "novel_id",
        F.lit(None).cast("double").alias("xy"),
        F.lit(None).cast("double").alias("x"),
        (F.col("seed_weight") * F.col("weight")).alias("prod"),
        F.lit(0).alias("v"),
        F.lit(1).alias("t"),
    )
    g = (
        v.unionByName(t)
        .groupBy("seed_id", "novel_id")
        .agg(
            F.sum("xy").alias("sxy"),
            F.sum("x").alias("sx"),
            F.sum("prod").alias("tag_score"),
            F.sum("v").alias("co_raters"),
            F.sum("t").alias("shared_tags"),
        )
    )
    return g.select(
        "seed_id",
        "novel_id",
        vote_score_expr(F.col("sxy"), F.col("sx")).alias("vote_score"),
        "tag_score",
        F.col("sx").isNotNull().alias("has_vote"),
        F.col("tag_score").isNotNull().alias("has_tag"),
        F.col("co_raters").cast("bigint").alias("co_raters"),
        F.col("shared_tags").cast("bigint").alias("shared_tags"),
    )


def _normalized(score: Column, maximum: Column) -> Column:
    return F.when(maximum != 0, score / maximum)


def normalize_scores(scores: DataFrame, col: str = "score", by: tuple[str, ...] = ("seed_id",)) -> DataFrame:
    """Add ``normalized`` = score / (signed maximum of the non-null scores of its group).

    NULL when the score is NULL, the group has no non-null score, or the
    maximum is 0. A negative maximum reverses the order. The maxima table has
    one row per group and is joined back; the planner broadcasts it when small.
    """
    m = scores.groupBy(*by).agg(F.max(col).alias("_max"))
    return scores.join(m, list(by)).withColumn("normalized", _normalized(F.col(col), F.col("_max"))).drop("_max")


def blended_scores(
    ratings: DataFrame,
    weights: DataFrame,
    seeds: DataFrame | None,
    vote_weight: float = VOTE_WEIGHT,
    tag_weight: float = TAG_WEIGHT,
) -> DataFrame:
    """Candidates with both kinds of evidence, with raw, normalized and blended scores.

    Maxima are taken over each kind's whole candidate set, before candidates
    with only one kind are dropped.
    """
    both = normalized_candidates(ratings, weights, seeds)
    strength = F.lit(vote_weight) * F.col("vote_part") + F.lit(tag_weight) * F.col("tag_part")
    return both.select("seed_id", "novel_id", strength.alias("strength"), "vote_score", "tag_score", "co_raters", "shared_tags")


def normalized_candidates(ratings: DataFrame, weights: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Candidates with both kinds of evidence, with raw scores and, as ``vote_part`` and ``tag_part``, normalized ones."""
    c = candidate_scores(ratings, weights, seeds)
    # Maxima over each seed's whole candidate set: one row per seed, from the same shuffled
    # sums as the scores, so that the scored pairs are not shuffled once more by seed.
    best = c.groupBy("seed_id").agg(F.max("vote_score").alias("_mv"), F.max("tag_score").alias("_mt"))
    both = c.where(F.col("has_vote") & F.col("has_tag")).join(best, "seed_id")
    return both.select(
        "seed_id",
        "novel_id",
        _normalized(F.col("vote_score"), F.col("_mv")).alias("vote_part"),
        _normalized(F.col("tag_score"), F.col("_mt")).alias("tag_part"),
        "vote_score",
        "tag_score",
        "co_raters",
        "shared_tags",
    )


def hybrid_scores(
    ratings: DataFrame,
    weights: DataFrame,
    seeds: DataFrame | None,
    vote_weight: float = VOTE_WEIGHT,
    tag_weight: float = TAG_WEIGHT,
) -> DataFrame:
    """(seed_id, novel_id, strength) for candidates with both scores."""
    return blended_scores(ratings, weights, seeds, vote_weight, tag_weight).select("seed_id", "novel_id", "strength")


def top_n(
    df: DataFrame,
    n: int = DEFAULT_N,
    score: str = "strength",
    by: str | list[str] = "seed_id",
    item: str = "novel_id",
) -> DataFrame:
    """The ``n`` best rows per group as ``rank`` 1..n.

    Order: score rounded to nine decimals descending, NULLs last, then the
    lower item id. A literal ``n`` lets the planner cut each group to n rows
    before the shuffle.
    """
    w = Window.partitionBy(by).orderBy(rank_key(score).desc_nulls_last(), F.col(item).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_recommendations(
    ratings: DataFrame,
    weights: DataFrame,
    seeds: DataFrame | None,
    n: int = DEFAULT_N,
) -> DataFrame:
    """(seed_id, rank, novel_id, strength): the n strongest hybrid candidates."""
    return top_n(hybrid_scores(ratings, weights, seeds), n).select("seed_id", "rank", "novel_id", "strength")


def single_kind_top(scores: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Top n of one kind of score, normalized by the seed's signed maximum."""
    norm = normalize_scores(scores)
    return top_n(norm.withColumnRenamed("normalized", "strength"), n).select("seed_id", "rank", "novel_id", "strength")


# Reference SQL (DuckDB dialect) over tables registered under their names,
# stating what the functions above return. ``{seeds}`` is a comma-separated
# list of seed ids; a brute-force self-join of the raw rows.

_RATINGS_SQL = f"""
SELECT member_id, novel_id, CAST({java_int_sql('vote')} AS BIGINT) AS vote FROM list_entries
WHERE {java_int_sql('vote')} IS NOT NULL
"""

_WEIGHTS_SQL = """
SELECT tag_id, novel_id, avg(vote) * ln(count(*)) AS weight
FROM tag_votes GROUP BY tag_id, novel_id HAVING NOT isnan(avg(vote))
"""

CO_RATINGS_SQL = f"""
WITH r AS ({_RATINGS_SQL})
SELECT s.novel_id AS seed_id, s.member_id, c.novel_id, CAST(s.vote AS INTEGER) AS seed_vote,
       CAST(c.vote AS INTEGER) AS vote
FROM r s JOIN r c ON s.member_id = c.member_id AND s.novel_id <> c.novel_id
WHERE s.novel_id IN ({{seeds}})
"""

SHARED_TAGS_SQL = f"""
WITH w AS ({_WEIGHTS_SQL})
SELECT s.novel_id AS seed_id, s.tag_id, c.novel_id, s.weight AS seed_weight, c.weight
FROM w s JOIN w c ON s.tag_id = c.tag_id AND s.novel_id <> c.novel_id
WHERE s.novel_id IN ({{seeds}})
"""

VOTE_SCORES_SQL = f"""
SELECT seed_id, novel_id,
       CASE WHEN sum(seed_vote) > 0 THEN CAST(sum(CAST(seed_vote AS HUGEINT) * vote) AS DOUBLE)
            / (100 * CAST(sum(seed_vote) AS DOUBLE)) * ln(CAST(sum(seed_vote) AS DOUBLE) / 100) END AS score
FROM ({CO_RATINGS_SQL}) GROUP BY seed_id, novel_id
"""

TAG_SCORES_SQL = f"""
SELECT seed_id, novel_id, sum(seed_weight * weight) AS score
FROM ({SHARED_TAGS_SQL}) GROUP BY seed_id, novel_id
"""

NORMALIZE_SCORES_SQL = f"""
WITH s AS (
  SELECT seed_id, novel_id, 'vote' AS source, score FROM ({VOTE_SCORES_SQL})
  UNION ALL SELECT seed_id, novel_id, 'tag', score FROM ({TAG_SCORES_SQL}))
SELECT seed_id, novel_id, source, score,
       score / nullif(max(score) OVER (PARTITION BY seed_id, source), 0) AS normalized
FROM s
"""

HYBRID_SCORES_SQL = f"""
WITH n AS ({NORMALIZE_SCORES_SQL})
SELECT v.seed_id, v.novel_id, 0.3 * v.normalized + 0.7 * t.normalized AS strength
FROM n v JOIN n t ON v.seed_id = t.seed_id AND v.novel_id = t.novel_id
WHERE v.source = 'vote' AND t.source = 'tag'
"""

TOP_RECOMMENDATIONS_SQL = f"""
SELECT seed_id, CAST(rank AS INTEGER) AS rank, novel_id, strength FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_id
                               ORDER BY round(strength, 9) DESC NULLS LAST, novel_id) AS rank
  FROM ({HYBRID_SCORES_SQL}))
WHERE rank <= 10
"""
