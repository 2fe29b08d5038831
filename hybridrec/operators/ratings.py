"""Member list entries: the ratings every scorer sees, and the current list state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.functions.parsing import java_int, java_int_sql

LIST_COLUMNS = (
    "member_id",
    "novel_id",
    "added",
    "lastmod",
    "vote_date",
    "started",
    "finished",
    "vote",
    "notes",
)

# Rows of a partition whose groups are held in memory at once.
PARTITION_ROWS = 100_000

# The dump's marker for "no value".
NULL_MARKER = "\\N"


def valid_ratings(list_entries: DataFrame) -> DataFrame:
    """(member_id, novel_id, vote INT) for entries whose vote text is an integer.

    Nothing is de-duplicated and no range is checked: exact repeats, repeated
    (member, novel) keys, 0 and 101 all stay, as the scorers count them.
    """
    vote = java_int("vote")
    return list_entries.select("member_id", "novel_id", vote.alias("vote")).where(F.col("vote").isNotNull())


def latest_list_entries(list_entries: DataFrame) -> DataFrame:
    """One row per (member_id, novel_id): the most recently modified entry.

    Ties on ``lastmod`` go to the greatest ``added``, then ``vote_date``, vote
    text and notes text, with nulls lowest. One partial + final aggregation on
    the key: no sort of whole groups, and a key only ever has a few versions.
    """
    order = ["lastmod", "added", "vote_date", "vote", "notes", "started", "finished"]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return list_entries.groupBy("member_id", "novel_id").agg(best).select(
        "member_id",
        "novel_id",
        *[F.col(f"_best.{c}").alias(c) for c in LIST_COLUMNS[2:]],
    )


def current_votes(list_entries: DataFrame) -> DataFrame:
    """The vote of every current list entry, parsed as ``vote_int`` (NULL when not an integer).

    Notes only decide between entries with the same vote, so they are not read.
    """
    order = ["lastmod", "added", "vote_date", "vote"]
    best = list_entries.groupBy("member_id", "novel_id").agg(F.max(F.struct(*order)).alias("_best"))
    return best.select("member_id", "novel_id", "_best.*").withColumn("vote_int", java_int("vote"))


def duplicate_list_entries(list_entries: DataFrame) -> DataFrame:
    """Keys occurring more than once, with exact repeats told from changed versions.

    The table is shuffled once by (member_id, novel_id); the three nested
    aggregations reuse that partitioning. Its number of partitions grows with
    the table, so the groups that a task holds do not.
    """
    partitions = -(-list_entries.count() // PARTITION_ROWS) or 1
    by_key = list_entries.repartition(partitions, "member_id", "novel_id")
    rows = by_key.groupBy(*LIST_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    votes = rows.groupBy("member_id", "novel_id", "vote").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return (
        votes.groupBy("member_id", "novel_id")
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_distinct").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_votes"),
        )
        .where(F.col("row_count") > 1)
        .select(
            "member_id",
            "novel_id",
            F.col("row_count").cast("bigint"),
            F.col("distinct_rows").cast("bigint"),
            F.col("distinct_votes").cast("bigint"),
        )
    )


def bad_votes(list_entries: DataFrame) -> DataFrame:
    """Entries whose vote is null, or neither the no-vote marker nor an integer."""
    vote = F.col("vote")
    bad = vote.isNull() | ((vote != F.lit(NULL_MARKER)) & java_int(vote).isNull())
    return list_entries.where(bad).select("member_id", "novel_id", "lastmod", "vote")


def split_bad_votes(list_entries: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean entries and quarantined ones to two tables; returns the quarantine."""
    vote = F.col("vote")
    bad = vote.isNull() | ((vote != F.lit(NULL_MARKER)) & java_int(vote).isNull())
    spark = list_entries.sparkSession
    list_entries.where(~bad).write.mode("overwrite").parquet(clean_path)
    list_entries.where(bad).select("member_id", "novel_id", "lastmod", "vote").write.mode("overwrite").parquet(
        quarantine_path
    )
    return spark.read.parquet(quarantine_path)


# Reference SQL (DuckDB dialect) over tables registered under their names,
# stating what the jobs above return.

VALID_RATINGS_SQL = f"""
SELECT member_id, novel_id, {java_int_sql('vote')} AS vote
FROM list_entries WHERE {java_int_sql('vote')} IS NOT NULL
"""

LATEST_LIST_ENTRIES_SQL = """
SELECT member_id, novel_id, added, lastmod, vote_date, started, finished, vote, notes
FROM list_entries
QUALIFY row_number() OVER (
  PARTITION BY member_id, novel_id
  ORDER BY lastmod DESC NULLS LAST, added DESC NULLS LAST, vote_date DESC NULLS LAST,
           vote DESC NULLS LAST, notes DESC NULLS LAST, started DESC NULLS LAST, finished DESC NULLS LAST) = 1
"""

DUPLICATE_LIST_ENTRIES_SQL = """
SELECT member_id, novel_id, count(*) AS row_count,
       count(DISTINCT {'a': added, 'l': lastmod, 'd': vote_date, 's': started, 'f': finished,
                       'v': vote, 'n': notes}) AS distinct_rows,
       count(DISTINCT {'v': vote}) AS distinct_votes
FROM list_entries GROUP BY member_id, novel_id HAVING count(*) > 1
"""

BAD_VOTES_SQL = f"""
SELECT member_id, novel_id, lastmod, vote FROM list_entries
WHERE vote IS NULL OR (vote <> '\\N' AND {java_int_sql('vote')} IS NULL)
"""
