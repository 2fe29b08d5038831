"""Community tag votes turned into weighted, filterable tag profiles.

A tag's weight on a novel is the mean vote times the natural log of the
number of votes, so a tag needs both agreement and support. Its spoiler
rating is the mean spoiler level, with none counted as 1, minor 2, major 3.
Both come out of one aggregation per (tag, novel).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hybridrec.functions.ordering import rank_key

# Category code of adult tags, hidden by the ``safe`` filter.
ADULT_CATEGORY = "ero"
# Tags whose spoiler rating is at or above this are hidden by ``no_spoilers``.
SPOILER_THRESHOLD = 1.2


def _spoiler_level() -> Column:
    # 2 major, 1 minor, anything else (null included) none; plus one.
    s = F.col("spoiler")
    return F.when(s == 2, F.lit(3.0)).when(s == 1, F.lit(2.0)).otherwise(F.lit(1.0))


def _weight(mean: Column, count: Column) -> Column:
    return mean * F.log(count.cast("double"))


def tag_weights(tag_votes: DataFrame) -> DataFrame:
    """(tag_id, novel_id, weight): mean vote times ln(number of votes).

    Every row counts (repeats, several votes by one voter, moderator-ignored
    votes). A single vote weighs 0 and stays; a pair with a NaN vote is left out.
    """
    g = tag_votes.groupBy("tag_id", "novel_id").agg(
        F.avg("vote").alias("_mean"), F.count(F.lit(1)).alias("_n")
    )
    return g.where(~F.isnan("_mean")).select("tag_id", "novel_id", _weight(F.col("_mean"), F.col("_n")).alias("weight"))


def spoiler_ratings(tag_votes: DataFrame) -> DataFrame:
    """(tag_id, novel_id, spoiler_rating): mean of level + 1 over all votes."""
    return tag_votes.groupBy("tag_id", "novel_id").agg(F.avg(_spoiler_level()).alias("spoiler_rating"))


def tag_profile(tag_votes: DataFrame) -> DataFrame:
    """(tag_id, novel_id, weight, spoiler_rating) in one aggregation."""
    g = tag_votes.groupBy("tag_id", "novel_id").agg(
        F.avg("vote").alias("_mean"),
        F.count(F.lit(1)).alias("_n"),
        F.avg(_spoiler_level()).alias("spoiler_rating"),
    )
    return g.where(~F.isnan("_mean")).select(
        "tag_id", "novel_id", _weight(F.col("_mean"), F.col("_n")).alias("weight"), "spoiler_rating"
    )


def safe_tags(tag_defs: DataFrame, exclude: tuple[str, ...] = (ADULT_CATEGORY,)) -> DataFrame:
    """The dictionary without adult tags; the category test is exact.

    This hides names only: votes for hidden tags still count in every score.
    """
    return tag_defs.where(~F.col("category").isin(*exclude)).select("tag_id", "name", "category")


def visible_tags(
    tag_votes: DataFrame,
    tag_defs: DataFrame,
    safe: bool = False,
    no_spoilers: bool = False,
    threshold: float = SPOILER_THRESHOLD,
    profile: DataFrame | None = None,
) -> DataFrame:
    """(novel_id, tag_id, name, weight) of tags shown under the two filters.

    A tag is shown when it is in the dictionary, and, if ``safe``, not adult,
    and, if ``no_spoilers``, its spoiler rating is strictly below ``threshold``.
    The filters commute. Pass a precomputed :func:`tag_profile` as ``profile``
    to share it between several calls.
    """
    p = profile if profile is not None else tag_profile(tag_votes)
    d = tag_defs.select("tag_id", "name", "category")
    if safe:
        d = d.where(F.col("category") != F.lit(ADULT_CATEGORY))
    if no_spoilers:
        p = p.where(F.col("spoiler_rating") < F.lit(threshold))
    return p.join(d, "tag_id").select("novel_id", "tag_id", "name", "weight")


def visible_tags_all_filters(tag_votes: DataFrame, tag_defs: DataFrame, threshold: float = SPOILER_THRESHOLD) -> DataFrame:
    """:func:`visible_tags` for all four filter combinations, tagged by two columns."""
    p = tag_profile(tag_votes).join(tag_defs.select("tag_id", "name", "category"), "tag_id")
    combos = F.array(
        *[
            F.struct(F.lit(s).alias("safe"), F.lit(n).alias("no_spoilers"))
            for s in (False, True)
            for n in (False, True)
        ]
    )
    shown = (
        p.withColumn("_c", F.explode(combos))
        .where(~F.col("_c.safe") | (F.col("category") != F.lit(ADULT_CATEGORY)))
        .where(~F.col("_c.no_spoilers") | (F.col("spoiler_rating") < F.lit(threshold)))
    )
    return shown.select(
        F.col("_c.safe").alias("safe"),
        F.col("_c.no_spoilers").alias("no_spoilers"),
        "novel_id",
        "tag_id",
        "name",
        "weight",
    )


def item_tags(tag_votes: DataFrame, tag_defs: DataFrame, novel_ids: DataFrame | None = None) -> DataFrame:
    """Named tag weights of the novels in ``novel_ids`` (all when None), unordered."""
    w = tag_weights(tag_votes)
    if novel_ids is not None:
        w = w.join(novel_ids.select("novel_id").distinct(), "novel_id", "left_semi")
    return w.join(tag_defs.select("tag_id", "name"), "tag_id").select("novel_id", "tag_id", "name", "weight")


def spoiler_free_tags(
    tag_votes: DataFrame,
    tag_defs: DataFrame,
    novel_ids: DataFrame | None = None,
    threshold: float = SPOILER_THRESHOLD,
) -> DataFrame:
    """Named tags with spoiler rating strictly below ``threshold``, heaviest first.

    The adult filter does not apply. Sorted by novel, weight descending, then name.
    """
    tv = tag_votes
    if novel_ids is not None:
        tv = tv.join(novel_ids.select("novel_id").distinct(), "novel_id", "left_semi")
    shown = visible_tags(tv, tag_defs, safe=False, no_spoilers=True, threshold=threshold)
    return shown.orderBy("novel_id", rank_key("weight").desc(), "name")


def _sorted_tags() -> Column:
    """Tag list of a novel, heaviest first, ties by lower name.

    Weights are compared at nine decimals, so two weights that are equal in
    exact arithmetic but differ in the last bit of a double still tie.
    """
    key = (-rank_key("weight")).alias("k")
    collected = F.collect_list(F.struct(key, F.col("name"), F.col("weight")))
    return F.transform(
        F.sort_array(collected),
        lambda t: F.struct(t["name"].alias("name"), t["weight"].alias("weight")),
    )


def tag_lists(visible: DataFrame) -> DataFrame:
    """(novel_id, tags): every visible tag of a novel, heaviest first.

    A novel's list is bounded by the size of the tag dictionary.
    """
    return visible.groupBy("novel_id").agg(_sorted_tags().alias("tags"))


def attach_tags(df: DataFrame, visible: DataFrame, key: str = "novel_id") -> DataFrame:
    """Add ``tags`` (visible tags, heaviest first) to every row of a novel-keyed table.

    Rows whose novel has no visible tag disappear; rows sharing a novel are all
    kept. Filters never change any other column.
    """
    lists = tag_lists(visible).withColumnRenamed("novel_id", key)
    return df.join(lists, key)


def heaviest_ascending(tags: Column, k: int = 3) -> Column:
    """The ``k`` heaviest of a heaviest-first tag list, listed in ascending weight."""
    return F.reverse(F.slice(tags, 1, k))


def top_tags(visible: DataFrame, k: int = 3) -> DataFrame:
    """(novel_id, tags): the k heaviest visible tags, heaviest last."""
    return tag_lists(visible).select("novel_id", heaviest_ascending(F.col("tags"), k).alias("tags"))


# Reference SQL (DuckDB dialect) over tables registered under their names,
# stating what the functions above return.

TAG_WEIGHTS_SQL = """
SELECT tag_id, novel_id, avg(vote) * ln(count(*)) AS weight
FROM tag_votes GROUP BY tag_id, novel_id HAVING NOT isnan(avg(vote))
"""

SPOILER_RATINGS_SQL = """
SELECT tag_id, novel_id,
       avg(CASE WHEN spoiler = 2 THEN 3.0 WHEN spoiler = 1 THEN 2.0 ELSE 1.0 END) AS spoiler_rating
FROM tag_votes GROUP BY tag_id, novel_id
"""

SAFE_TAGS_SQL = "SELECT tag_id, name, category FROM tag_defs WHERE category <> 'ero'"

VISIBLE_TAGS_SQL = """
WITH p AS (
  SELECT tag_id, novel_id, avg(vote) * ln(count(*)) AS weight,
         avg(CASE WHEN spoiler = 2 THEN 3.0 WHEN spoiler = 1 THEN 2.0 ELSE 1.0 END) AS sr
  FROM tag_votes GROUP BY tag_id, novel_id HAVING NOT isnan(avg(vote))),
combos(safe, no_spoilers) AS (VALUES (false, false), (false, true), (true, false), (true, true))
SELECT c.safe, c.no_spoilers, p.novel_id, p.tag_id, d.name, p.weight
FROM p JOIN tag_defs d USING (tag_id) CROSS JOIN combos c
WHERE (NOT c.safe OR d.category <> 'ero') AND (NOT c.no_spoilers OR p.sr < 1.2)
"""
