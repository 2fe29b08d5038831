"""Catalogue statistics and validation reports over the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.functions.parsing import java_int_sql
from hybridrec.operators.pairs import salted_join
from hybridrec.operators.ratings import LATEST_LIST_ENTRIES_SQL, current_votes
from hybridrec.operators.tags import ADULT_CATEGORY, SPOILER_THRESHOLD, TAG_WEIGHTS_SQL, tag_profile


def novel_vote_stats(list_entries: DataFrame) -> DataFrame:
    """Per novel, from the current list state: entries, votes, mean/min/max and last vote time."""
    cur = current_votes(list_entries)
    voted = F.col("vote_int").isNotNull()
    return cur.groupBy("novel_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count("vote_int").alias("voted"),
        F.avg("vote_int").alias("mean_vote"),
        F.min("vote_int").alias("min_vote"),
        F.max("vote_int").alias("max_vote"),
        F.max(F.when(voted, F.col("vote_date"))).alias("last_vote_at"),
    )


def vote_histogram(list_entries: DataFrame) -> DataFrame:
    """(vote, entries, share) over current integer votes of the whole catalogue."""
    cur = current_votes(list_entries).where(F.col("vote_int").isNotNull())
    hist = cur.groupBy(F.col("vote_int").alias("vote")).agg(F.count(F.lit(1)).alias("entries"))
    # The total is a single row; joining on a constant key broadcasts it.
    total = hist.agg(F.sum("entries").alias("_total")).withColumn("_k", F.lit(0))
    return (
        hist.withColumn("_k", F.lit(0))
        .join(total, "_k")
        .select("vote", "entries", (F.col("entries") / F.col("_total")).alias("share"))
    )


def member_activity(list_entries: DataFrame, tag_votes: DataFrame) -> DataFrame:
    """Per member: current list size, votes, mean vote, first add, last change, tag votes."""
    cur = current_votes(list_entries)
    lists = cur.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count("vote_int").alias("voted"),
        F.avg("vote_int").alias("mean_vote"),
        F.min("added").alias("first_added"),
        F.max("lastmod").alias("last_modified"),
    )
    tv = tag_votes.groupBy(F.col("voter_id").alias("member_id")).agg(F.count(F.lit(1)).alias("tag_votes"))
    return lists.join(tv, "member_id", "full").select(
        "member_id",
        F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
        F.coalesce("voted", F.lit(0)).cast("bigint").alias("voted"),
        "mean_vote",
        "first_added",
        "last_modified",
        F.coalesce("tag_votes", F.lit(0)).cast("bigint").alias("tag_votes"),
    )


def tag_usage_stats(tag_votes: DataFrame, tag_defs: DataFrame) -> DataFrame:
    """Per tag: novels, votes, voters, mean non-NaN vote, share of spoiler votes."""
    vote = F.col("vote")
    g = tag_votes.groupBy("tag_id").agg(
        F.countDistinct("novel_id").alias("novels"),
        F.count(F.lit(1)).alias("votes"),
        F.countDistinct("voter_id").alias("voters"),
        F.avg(F.when(~F.isnan(vote), vote)).alias("mean_vote"),
        F.avg(F.coalesce(F.col("spoiler").isin(1, 2), F.lit(False)).cast("double")).alias("spoiler_share"),
    )
    return g.join(tag_defs.select("tag_id", "name", "category"), "tag_id", "left").select(
        "tag_id", "name", "category", "novels", "votes", "voters", "mean_vote", "spoiler_share"
    )


def tag_cooccurrence(weights: DataFrame) -> DataFrame:
    """(tag_a, tag_b, novels, weight_dot) for tag pairs weighted on the same novels."""
    a = weights.select("novel_id", F.col("tag_id").alias("tag_a"), F.col("weight").alias("wa"))
    b = weights.select("novel_id", F.col("tag_id").alias("tag_b"), F.col("weight").alias("wb"))
    pairs = salted_join(a, b, "novel_id", "tag_a").where(F.col("tag_a") < F.col("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(
        F.count(F.lit(1)).alias("novels"), F.sum(F.col("wa") * F.col("wb")).alias("weight_dot")
    )


def hidden_items_report(tag_votes: DataFrame, tag_defs: DataFrame, threshold: float = SPOILER_THRESHOLD) -> DataFrame:
    """Novels with tag weights that show no tag under at least one filter combination."""
    p = tag_profile(tag_votes).join(
        tag_defs.select("tag_id", "category").withColumn("_in", F.lit(True)), "tag_id", "left"
    )
    known = F.coalesce(F.col("_in"), F.lit(False))
    safe = known & (F.col("category") != F.lit(ADULT_CATEGORY))
    low = F.col("spoiler_rating") < F.lit(threshold)
    g = p.groupBy("novel_id").agg(
        F.max(known).alias("v_ff"),
        F.max(safe).alias("v_tf"),
        F.max(known & low).alias("v_ft"),
        F.max(safe & low).alias("v_tt"),
    )
    out = g.select(
        "novel_id",
        (~F.col("v_ff")).alias("no_tag_unfiltered"),
        (~F.col("v_tf")).alias("hidden_safe"),
        (~F.col("v_ft")).alias("hidden_no_spoilers"),
        (~F.col("v_tt")).alias("hidden_both"),
    )
    return out.where(
        F.col("no_tag_unfiltered") | F.col("hidden_safe") | F.col("hidden_no_spoilers") | F.col("hidden_both")
    )


def dangling_references(
    novels: DataFrame,
    titles: DataFrame,
    members: DataFrame,
    list_entries: DataFrame,
    tag_defs: DataFrame,
    tag_votes: DataFrame,
) -> DataFrame:
    """(ref, missing_id, rows): referenced ids missing from their parent table."""
    checks = [
        ("novel_titles.novel_id", titles, "novel_id", novels, "novel_id"),
        ("list_entries.novel_id", list_entries, "novel_id", novels, "novel_id"),
        ("tag_votes.novel_id", tag_votes, "novel_id", novels, "novel_id"),
        ("list_entries.member_id", list_entries, "member_id", members, "member_id"),
        ("tag_votes.voter_id", tag_votes, "voter_id", members, "member_id"),
        ("tag_votes.tag_id", tag_votes, "tag_id", tag_defs, "tag_id"),
    ]
    parts = []
    for ref, child, col, parent, pcol in checks:
        # Count per id first, so the anti-join sees one row per distinct id.
        counted = (
            child.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("missing_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        keys = parent.select(F.col(pcol).alias("missing_id"))
        parts.append(
            counted.join(keys, "missing_id", "left_anti").select(F.lit(ref).alias("ref"), "missing_id", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) over tables registered under their names,
# stating what the functions above return.

_CURRENT_SQL = f"""
SELECT *, {java_int_sql('vote')} AS vote_int FROM ({LATEST_LIST_ENTRIES_SQL})
"""

NOVEL_VOTE_STATS_SQL = f"""
SELECT novel_id, count(*) AS listed, count(vote_int) AS voted, avg(vote_int) AS mean_vote,
       min(vote_int) AS min_vote, max(vote_int) AS max_vote,
       max(vote_date) FILTER (WHERE vote_int IS NOT NULL) AS last_vote_at
FROM ({_CURRENT_SQL}) GROUP BY novel_id
"""

VOTE_HISTOGRAM_SQL = f"""
SELECT vote_int AS vote, count(*) AS entries, count(*) / sum(count(*)) OVER () AS share
FROM ({_CURRENT_SQL}) WHERE vote_int IS NOT NULL GROUP BY vote_int
"""

MEMBER_ACTIVITY_SQL = f"""
WITH l AS (
  SELECT member_id, count(*) AS listed, count(vote_int) AS voted, avg(vote_int) AS mean_vote,
         min(added) AS first_added, max(lastmod) AS last_modified
  FROM ({_CURRENT_SQL}) GROUP BY member_id),
t AS (SELECT voter_id AS member_id, count(*) AS tag_votes FROM tag_votes GROUP BY voter_id)
SELECT coalesce(l.member_id, t.member_id) AS member_id, coalesce(listed, 0) AS listed,
       coalesce(voted, 0) AS voted, mean_vote, first_added, last_modified,
       coalesce(tag_votes, 0) AS tag_votes
FROM l FULL JOIN t ON l.member_id = t.member_id
"""

TAG_USAGE_STATS_SQL = """
SELECT v.tag_id, d.name, d.category, count(DISTINCT v.novel_id) AS novels, count(*) AS votes,
       count(DISTINCT v.voter_id) AS voters, avg(v.vote) FILTER (WHERE NOT isnan(v.vote)) AS mean_vote,
       avg(CASE WHEN v.spoiler IN (1, 2) THEN 1.0 ELSE 0.0 END) AS spoiler_share
FROM tag_votes v LEFT JOIN tag_defs d USING (tag_id)
GROUP BY v.tag_id, d.name, d.category
"""

TAG_COOCCURRENCE_SQL = f"""
WITH w AS ({TAG_WEIGHTS_SQL})
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS novels, sum(a.weight * b.weight) AS weight_dot
FROM w a JOIN w b ON a.novel_id = b.novel_id AND a.tag_id < b.tag_id
GROUP BY a.tag_id, b.tag_id
"""

HIDDEN_ITEMS_REPORT_SQL = """
WITH p AS (
  SELECT tag_id, novel_id,
         avg(CASE WHEN spoiler = 2 THEN 3.0 WHEN spoiler = 1 THEN 2.0 ELSE 1.0 END) AS sr
  FROM tag_votes GROUP BY tag_id, novel_id HAVING NOT isnan(avg(vote))),
f AS (
  SELECT p.novel_id, d.tag_id IS NOT NULL AS known,
         d.tag_id IS NOT NULL AND d.category <> 'ero' AS safe, p.sr < 1.2 AS low
  FROM p LEFT JOIN tag_defs d USING (tag_id)),
g AS (
  SELECT novel_id, NOT bool_or(known) AS no_tag_unfiltered, NOT bool_or(safe) AS hidden_safe,
         NOT bool_or(known AND low) AS hidden_no_spoilers, NOT bool_or(safe AND low) AS hidden_both
  FROM f GROUP BY novel_id)
SELECT * FROM g WHERE no_tag_unfiltered OR hidden_safe OR hidden_no_spoilers OR hidden_both
"""

DANGLING_REFERENCES_SQL = """
SELECT 'novel_titles.novel_id' AS ref, novel_id AS missing_id, count(*) AS rows FROM novel_titles
  WHERE novel_id NOT IN (SELECT novel_id FROM novels) GROUP BY novel_id
UNION ALL SELECT 'list_entries.novel_id', novel_id, count(*) FROM list_entries
  WHERE novel_id NOT IN (SELECT novel_id FROM novels) GROUP BY novel_id
UNION ALL SELECT 'tag_votes.novel_id', novel_id, count(*) FROM tag_votes
  WHERE novel_id NOT IN (SELECT novel_id FROM novels) GROUP BY novel_id
UNION ALL SELECT 'list_entries.member_id', member_id, count(*) FROM list_entries
  WHERE member_id NOT IN (SELECT member_id FROM members) GROUP BY member_id
UNION ALL SELECT 'tag_votes.voter_id', voter_id, count(*) FROM tag_votes
  WHERE voter_id NOT IN (SELECT member_id FROM members) GROUP BY voter_id
UNION ALL SELECT 'tag_votes.tag_id', tag_id, count(*) FROM tag_votes
  WHERE tag_id NOT IN (SELECT tag_id FROM tag_defs) GROUP BY tag_id
"""
