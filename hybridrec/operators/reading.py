"""What members read after finishing a novel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hybridrec.operators.ratings import LATEST_LIST_ENTRIES_SQL, latest_list_entries
from hybridrec.operators.scoring import top_n


def next_novels(entries: DataFrame) -> DataFrame:
    """(member_id, seed_id, novel_id): for each finished novel, what the member started first on that day or later.

    ``entries`` has one row per member and novel. Of several novels started on that day each counts, the finished one never.
    A member's days are walked through once, from the last to the first, instead of pairing all novels of a member.
    """
    started = entries.where("started IS NOT NULL").select("member_id", F.col("started").alias("day"), "novel_id")
    days = started.groupBy("member_id", "day").agg(F.count(F.lit(1)).alias("novels"), F.min("novel_id").alias("only"))
    order = Window.partitionBy("member_id").orderBy("day")
    # A day on which only the finished novel was started gives way to the next one.
    days = days.withColumn("following", F.lead("day").over(order)).select("member_id", "day", F.struct("day", "novels", "only", "following").alias("start"))
    finished = entries.where("finished IS NOT NULL").select("member_id", F.col("finished").alias("day"), F.col("novel_id").alias("seed_id"))
    back = Window.partitionBy("member_id").orderBy(F.desc("day"), F.col("seed_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    both = days.unionByName(finished, allowMissingColumns=True).withColumn("start", F.last("start", ignorenulls=True).over(back))
    alone = (F.col("start.novels") == 1) & (F.col("start.only") == F.col("seed_id"))
    day = F.when(alone, F.col("start.following")).otherwise(F.col("start.day"))
    wanted = both.where("seed_id IS NOT NULL").select("member_id", "seed_id", day.alias("day")).where("day IS NOT NULL")
    return wanted.join(started, ["member_id", "day"]).where("novel_id != seed_id").select("member_id", "seed_id", "novel_id")


def read_next(list_entries: DataFrame, n: int = 10) -> DataFrame:
    """(seed_id, rank, novel_id, readers, share): the ``n`` novels that most members began right after finishing each novel.

    ``share`` is their part of all members who finished it. Only the current list entry of a member and novel counts.
    """
    entries = latest_list_entries(list_entries).select("member_id", "novel_id", "started", "finished")
    readers = next_novels(entries).groupBy("seed_id", "novel_id").agg(F.count(F.lit(1)).alias("readers"))
    finishers = entries.where("finished IS NOT NULL").groupBy(F.col("novel_id").alias("seed_id")).agg(F.count(F.lit(1)).alias("finishers"))
    top = top_n(readers, n, score="readers").join(finishers, "seed_id")
    return top.select("seed_id", "rank", "novel_id", "readers", (F.col("readers") / F.col("finishers")).alias("share"))


# Reference SQL (DuckDB dialect) over tables registered under their names.

READ_NEXT_SQL = f"""
WITH e AS ({LATEST_LIST_ENTRIES_SQL}),
pairs AS (SELECT s.member_id, s.novel_id AS seed_id, c.novel_id,
                 rank() OVER (PARTITION BY s.member_id, s.novel_id ORDER BY c.started) AS place
          FROM e s JOIN e c ON c.member_id = s.member_id AND c.novel_id <> s.novel_id AND c.started >= s.finished),
r AS (SELECT seed_id, novel_id, count(*) AS readers FROM pairs WHERE place = 1 GROUP BY ALL),
f AS (SELECT novel_id AS seed_id, count(*) AS finishers FROM e WHERE finished IS NOT NULL GROUP BY ALL)
SELECT seed_id, CAST(row_number() OVER (PARTITION BY seed_id ORDER BY readers DESC, novel_id) AS INTEGER) AS rank,
       novel_id, readers, readers / finishers AS share
FROM r JOIN f USING (seed_id) QUALIFY rank <= 10
"""
