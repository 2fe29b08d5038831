"""Display titles and title search.

Each title row gets a priority from its language and official status; a
novel's display title is the text of its best-priority row. Search matches a
pattern literally and case-insensitively against titles and romanisations.

Searching a batch of patterns is an equi-join on short substrings ("grams"):
a pattern of length L is joined on its first min(L, 3) characters against
the grams of every title (the empty pattern on the empty
gram that every title row has), and the literal
containment test runs only on those candidate pairs. No pattern is ever
compared with every title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hybridrec.functions.parsing import text_id

# Longest gram used to join patterns with titles.
GRAM = 3
SEARCH_LIMIT = 10


def rank_titles(titles: DataFrame, primary: str = "en", secondary: str = "jp") -> DataFrame:
    """Add ``priority`` and ``display_title`` to every title row.

    Official rows: ``primary`` 0 (title); ``secondary`` -1 (latin) or -2
    (title when latin is null); any other language -3 (latin) or -4 (title).
    Unofficial rows: -5 (title). Language codes compare exactly.
    """
    lang, latin, official = F.col("lang"), F.col("latin"), F.col("official")
    priority = (
        F.when(~official | official.isNull(), F.lit(-5))
        .when(lang == F.lit(primary), F.lit(0))
        .when(lang == F.lit(secondary), F.when(latin.isNotNull(), F.lit(-1)).otherwise(F.lit(-2)))
        .otherwise(F.when(latin.isNotNull(), F.lit(-3)).otherwise(F.lit(-4)))
    )
    display = (
        F.when(~official | official.isNull(), F.col("title"))
        .when(lang == F.lit(primary), F.col("title"))
        .otherwise(F.coalesce(latin, F.col("title")))
    )
    return titles.withColumn("priority", priority.cast("int")).withColumn("display_title", display)


def best_titles(titles: DataFrame, primary: str = "en", secondary: str = "jp") -> DataFrame:
    """(novel_id, title): the best-priority display text; ties by smallest text."""
    r = rank_titles(titles, primary, secondary)
    best = F.min(F.struct((-F.col("priority")).alias("p"), F.col("display_title").alias("t")))
    return r.groupBy("novel_id").agg(best.alias("_b")).select("novel_id", F.col("_b.t").alias("title"))


def _grams(text: Column, size: int) -> Column:
    """Distinct substrings of ``size`` characters of a text (empty when shorter)."""
    n = F.length(text) - F.lit(size) + 1
    positions = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(positions, lambda i: F.substring(text, i, F.lit(size))))


def title_grams(titles: DataFrame) -> DataFrame:
    """(novel_id, gram, texts): the substrings of up to GRAM characters of a novel's lower-cased titles and romanisations.

    Each gram of a novel comes once, beside all its texts. Every titled novel also has
    the empty gram, which the empty pattern joins.
    """
    lowered = F.array(F.lower("title"), F.lower("latin"))
    texts = titles.where("novel_id IS NOT NULL").groupBy("novel_id").agg(F.array_distinct(F.flatten(F.collect_set(lowered))).alias("texts"))
    known = F.filter("texts", lambda text: text.isNotNull())
    sizes = F.array(*[F.lit(size) for size in range(1, GRAM + 1)])
    grams = F.flatten(F.flatten(F.transform(known, lambda text: F.transform(sizes, lambda size: _grams(text, size)))))
    return texts.select("novel_id", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), grams))).alias("gram"), known.alias("texts"))


def search_titles(titles: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, novel_id): distinct novels with a title or latin containing a pattern.

    Matching is literal after lower-casing both sides; ``%`` and ``_`` are
    ordinary characters; the empty pattern matches every titled novel; a null
    latin never matches. ``patterns`` has a ``pattern`` column. The distinct patterns
    are sent to every task; titles and their many grams stay where they are.
    """
    p = patterns.select("pattern").where(F.col("pattern").isNotNull()).distinct()
    lowered = p.withColumn("_lc", F.lower("pattern"))
    probe = lowered.withColumn("gram", F.substring("_lc", 1, GRAM))
    maybe = title_grams(titles).join(F.broadcast(probe), "gram")
    # A novel has each gram once and a pattern has one gram, so no pair comes twice.
    return maybe.where(F.exists("texts", lambda text: text.contains(F.col("_lc")))).select("pattern", "novel_id")


def search_top(titles: DataFrame, patterns: DataFrame, limit: int = SEARCH_LIMIT) -> DataFrame:
    """(pattern, novel_id): the ``limit`` lowest matching novel ids per pattern."""
    w = Window.partitionBy("pattern").orderBy("novel_id")
    return (
        search_titles(titles, patterns)
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= limit)
        .select("pattern", "novel_id")
    )


def search_report(titles: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, novel_id, text_id, title): every hit with its display title."""
    hits = search_titles(titles, patterns)
    return hits.join(best_titles(titles), "novel_id", "left").select(
        "pattern", "novel_id", text_id("novel_id").alias("text_id"), "title"
    )


def title_language_coverage(titles: DataFrame) -> DataFrame:
    """Per language: novels with a title, an official title, a romanisation; and rows."""
    per_novel = titles.groupBy("lang", "novel_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("official").cast("int")).alias("_off"),
        F.max(F.col("latin").isNotNull().cast("int")).alias("_lat"),
    )
    return per_novel.groupBy("lang").agg(
        F.count(F.lit(1)).alias("novels"),
        F.sum(F.coalesce(F.col("_off"), F.lit(0))).cast("bigint").alias("official_novels"),
        F.sum("_lat").cast("bigint").alias("latin_novels"),
        F.sum("_rows").cast("bigint").alias("rows"),
    )


# Reference SQL (DuckDB dialect) over tables registered under their names,
# stating what the functions above return.

RANK_TITLES_SQL = """
SELECT novel_id, lang, title, latin, official,
  CASE WHEN NOT official THEN -5 WHEN lang = 'en' THEN 0
       WHEN lang = 'jp' THEN (CASE WHEN latin IS NOT NULL THEN -1 ELSE -2 END)
       ELSE (CASE WHEN latin IS NOT NULL THEN -3 ELSE -4 END) END AS priority,
  CASE WHEN NOT official OR lang = 'en' THEN title ELSE coalesce(latin, title) END AS display_title
FROM novel_titles
"""

BEST_TITLES_SQL = f"""
SELECT novel_id, display_title AS title FROM ({RANK_TITLES_SQL})
QUALIFY row_number() OVER (PARTITION BY novel_id ORDER BY priority DESC, display_title) = 1
"""

TITLE_LANGUAGE_COVERAGE_SQL = """
SELECT lang, count(DISTINCT novel_id) AS novels,
       count(DISTINCT novel_id) FILTER (WHERE official) AS official_novels,
       count(DISTINCT novel_id) FILTER (WHERE latin IS NOT NULL) AS latin_novels,
       count(*) AS rows
FROM novel_titles GROUP BY lang
"""

# Matches of a table ``patterns(pattern)`` against the titles.
SEARCH_MATCHES_SQL = """
SELECT DISTINCT p.pattern, t.novel_id
FROM patterns p JOIN novel_titles t
  ON contains(lower(t.title), lower(p.pattern)) OR coalesce(contains(lower(t.latin), lower(p.pattern)), false)
"""
