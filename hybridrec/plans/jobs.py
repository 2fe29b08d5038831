"""Ready-to-run jobs: each takes a SparkSession and the folder of the catalogue tables.

A job reads ``<path>/<table>.parquet`` for the tables it needs and returns a
lazy DataFrame, except where it says it writes: those jobs write below the
cluster's shared checkpoint folder (``spark.checkpoint.dir``) and return the
written table. Parameters default to the values the service uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.operators import approx, graph, ids, ratings, reading, similarity, stats, suggest, tags, titles
from hybridrec.operators import factors as fm
from hybridrec.plans import audits, batch, reports, requests
from hybridrec.session import save, scratch_path
from hybridrec.sources import dump
from hybridrec.sources.catalog import Catalog, read_table


def _cat(spark: SparkSession, path: str) -> Catalog:
    return Catalog.from_parquet(spark, path)


# ------------------------------------------------------------------ ingest


def _raw(spark: SparkSession, path: str, file: str) -> DataFrame:
    return read_table(spark, path, "raw_dump").where(F.col("dump_file") == file)


def ingest_items(spark: SparkSession, path: str) -> DataFrame:
    """Novel lines of the raw dump, typed; bad lines dropped."""
    return dump.ingest_items(_raw(spark, path, "vn"), on_error="drop")


def ingest_titles(spark: SparkSession, path: str) -> DataFrame:
    """Title lines of the raw dump, typed; bad lines dropped."""
    return dump.ingest_titles(_raw(spark, path, "vn_titles"), on_error="drop")


def ingest_users(spark: SparkSession, path: str) -> DataFrame:
    """Member lines of the raw dump, typed; bad lines dropped."""
    return dump.ingest_users(_raw(spark, path, "users"), on_error="drop")


def ingest_ratings(spark: SparkSession, path: str) -> DataFrame:
    """List-entry lines of the raw dump with an integer vote, typed; bad lines dropped."""
    return dump.ingest_ratings(_raw(spark, path, "ulist_vns"), on_error="drop")


def ingest_tags(spark: SparkSession, path: str) -> DataFrame:
    """Tag dictionary lines of the raw dump, typed; bad lines dropped."""
    return dump.ingest_tags(_raw(spark, path, "tags"), on_error="drop")


def ingest_tag_votes(spark: SparkSession, path: str) -> DataFrame:
    """Tag-vote lines of the raw dump, typed; bad lines dropped."""
    return dump.ingest_tag_votes(_raw(spark, path, "tags_vn"), on_error="drop")


def load_dump(spark: SparkSession, path: str) -> DataFrame:
    """Per dump file: lines, loaded, dropped and skipped."""
    _, report = dump.load_dump(read_table(spark, path, "raw_dump"), on_error="drop")
    return report.select(
        "dump_file",
        F.col("lines").cast("bigint"),
        F.col("loaded").cast("bigint"),
        F.col("dropped").cast("bigint"),
        F.col("skipped").cast("bigint"),
    )


def build_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Writes six typed tables and the quarantine of rejected lines; returns the quarantine."""
    return dump.build_catalog(read_table(spark, path, "raw_dump"), scratch_path(spark, "catalog"))


# ------------------------------------------------------------- list state


def valid_ratings(spark: SparkSession, path: str) -> DataFrame:
    """(member_id, novel_id, vote) of entries with an integer vote."""
    return ratings.valid_ratings(read_table(spark, path, "list_entries"))


def latest_list_entries(spark: SparkSession, path: str) -> DataFrame:
    """Current list state: the latest entry per (member, novel)."""
    return ratings.latest_list_entries(read_table(spark, path, "list_entries"))


def duplicate_list_entries(spark: SparkSession, path: str) -> DataFrame:
    """Keys occurring more than once, exact repeats told from changed versions."""
    return ratings.duplicate_list_entries(read_table(spark, path, "list_entries"))


def quarantine_bad_votes(spark: SparkSession, path: str) -> DataFrame:
    """Writes clean and quarantined entries apart; returns the quarantine."""
    root = scratch_path(spark, "list-entries")
    return ratings.split_bad_votes(read_table(spark, path, "list_entries"), f"{root}/clean", f"{root}/quarantine")


def dangling_references(spark: SparkSession, path: str) -> DataFrame:
    """Referenced ids missing from their parent tables."""
    c = _cat(spark, path)
    return stats.dangling_references(c.novels, c.titles, c.members, c.list_entries, c.tag_defs, c.tag_votes)


# ------------------------------------------------------------------- tags


def tag_weights(spark: SparkSession, path: str) -> DataFrame:
    """Weighted tag profile of every novel."""
    return tags.tag_weights(read_table(spark, path, "tag_votes"))


def spoiler_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Spoiler rating of every (tag, novel)."""
    return tags.spoiler_ratings(read_table(spark, path, "tag_votes"))


def safe_tags(spark: SparkSession, path: str) -> DataFrame:
    """Tag dictionary without adult tags."""
    return tags.safe_tags(read_table(spark, path, "tag_defs"))


def visible_tags(spark: SparkSession, path: str) -> DataFrame:
    """Visible tag profiles under all four filter combinations."""
    return tags.visible_tags_all_filters(read_table(spark, path, "tag_votes"), read_table(spark, path, "tag_defs"))


def top_tags(spark: SparkSession, path: str) -> DataFrame:
    """Three heaviest tags of every tagged novel, heaviest last (no filters)."""
    vis = tags.visible_tags(read_table(spark, path, "tag_votes"), read_table(spark, path, "tag_defs"))
    return tags.top_tags(vis, 3)


def hidden_items_report(spark: SparkSession, path: str) -> DataFrame:
    """Novels that lose every tag under some filter combination."""
    return stats.hidden_items_report(read_table(spark, path, "tag_votes"), read_table(spark, path, "tag_defs"))


def tag_usage_stats(spark: SparkSession, path: str) -> DataFrame:
    """Per-tag usage statistics."""
    return stats.tag_usage_stats(read_table(spark, path, "tag_votes"), read_table(spark, path, "tag_defs"))


def tag_cooccurrence(spark: SparkSession, path: str) -> DataFrame:
    """Tag pairs weighted on the same novels."""
    return stats.tag_cooccurrence(tags.tag_weights(read_table(spark, path, "tag_votes")))


# ----------------------------------------------------------------- titles


def rank_titles(spark: SparkSession, path: str) -> DataFrame:
    """Priority and display text of every title row."""
    return titles.rank_titles(read_table(spark, path, "novel_titles"))


def best_titles(spark: SparkSession, path: str) -> DataFrame:
    """Display title of every titled novel."""
    return titles.best_titles(read_table(spark, path, "novel_titles"))


def title_language_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Per title language: novels, official novels, romanised novels, rows."""
    return titles.title_language_coverage(read_table(spark, path, "novel_titles"))


# --------------------------------------------------------------- requests


def search_top(spark: SparkSession, path: str) -> DataFrame:
    """At most ten matches for every pattern searched in the request log."""
    return requests.search_top_requests(read_table(spark, path, "novel_titles"), read_table(spark, path, "seed_requests"))


def search_hit_counts(spark: SparkSession, path: str) -> DataFrame:
    """Uncapped match counts of every searched pattern."""
    return requests.search_hit_counts(read_table(spark, path, "novel_titles"), read_table(spark, path, "seed_requests"))


def resolve_requests(spark: SparkSession, path: str) -> DataFrame:
    """Every logged request resolved to a seed or a failure status."""
    return requests.resolve_requests(read_table(spark, path, "novel_titles"), read_table(spark, path, "seed_requests"))


def request_status_summary(spark: SparkSession, path: str) -> DataFrame:
    """Daily request counts by status."""
    return requests.request_status_summary(
        read_table(spark, path, "novel_titles"), read_table(spark, path, "seed_requests")
    )


def answer_requests(spark: SparkSession, path: str) -> DataFrame:
    """Results page of every logged request."""
    return requests.answer_requests(_cat(spark, path))


def suggest_titles(spark: SparkSession, path: str) -> DataFrame:
    """Closest titles for every logged title search that found nothing."""
    return suggest.suggest_titles(read_table(spark, path, "novel_titles"), resolve_requests(spark, path))


def encode_ids(spark: SparkSession, path: str) -> DataFrame:
    """Packed keys of the text ids of id requests."""
    r = read_table(spark, path, "seed_requests").where(F.col("req_type") == "id")
    return ids.encode_ids(r, "query").select("request_id", "query", "kind", "number", "key")


# ------------------------------------------------------------- statistics


def novel_vote_stats(spark: SparkSession, path: str) -> DataFrame:
    """Per-novel vote statistics of the current list state."""
    return stats.novel_vote_stats(read_table(spark, path, "list_entries"))


def vote_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Distribution of current votes."""
    return stats.vote_histogram(read_table(spark, path, "list_entries"))


def member_activity(spark: SparkSession, path: str) -> DataFrame:
    """Per-member list and tag-vote activity."""
    return stats.member_activity(read_table(spark, path, "list_entries"), read_table(spark, path, "tag_votes"))


def read_next(spark: SparkSession, path: str) -> DataFrame:
    """What readers of each novel start next."""
    return reading.read_next(read_table(spark, path, "list_entries"))


def novel_profile(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue page of every novel."""
    return reports.novel_profile(_cat(spark, path))


def seed_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Which novels can be seeds and how many candidates each gets."""
    return reports.seed_coverage(_cat(spark, path))


def approx_distinct_raters(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct raters per novel."""
    return approx.approx_distinct_raters(ratings.valid_ratings(read_table(spark, path, "list_entries")))


def approx_vote_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median and 90th percentile of current votes per novel."""
    return approx.approx_vote_quantiles(read_table(spark, path, "list_entries"))


def approx_popular_novels(spark: SparkSession, path: str) -> DataFrame:
    """Novels holding at least 0.1% of current list entries."""
    return approx.popular_novels(read_table(spark, path, "list_entries"))


# ------------------------------------------------------ whole-catalogue jobs


def all_seed_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Writes the top ten of every novel as a table and returns it."""
    return batch.write_all_seed_recommendations(_cat(spark, path), scratch_path(spark, "recommendations"))


def recommendation_export(spark: SparkSession, path: str) -> DataFrame:
    """Writes the whole-catalogue recommendations with ids and titles for serving."""
    c = _cat(spark, path)
    out = scratch_path(spark, "export")
    batch.write_export(batch.export_recommendations(batch.all_seed_recommendations(c), c.titles), out)
    return batch.read_export(spark, out)


def mutual_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of novels in each other's top ten."""
    return batch.mutual_recommendations(batch.all_seed_recommendations(_cat(spark, path)))


def reader_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Personal top ten of every member with a valid vote."""
    return batch.reader_recommendations(_cat(spark, path))


def recommendation_pagerank(spark: SparkSession, path: str) -> DataFrame:
    """PageRank of novels in the graph of top-ten recommendations."""
    recs = batch.all_seed_recommendations(_cat(spark, path))
    return graph.pagerank(recs.select(F.col("seed_id").alias("src"), F.col("novel_id").alias("dst")))


def corating_components(spark: SparkSession, path: str) -> DataFrame:
    """Connected groups of novels linked by co-raters."""
    return graph.corating_components(ratings.valid_ratings(read_table(spark, path, "list_entries")))


# ------------------------------------------------------------------ audits


def ignored_votes_impact(spark: SparkSession, path: str) -> DataFrame:
    """How each novel's top ten changes when ignored members and votes are left out."""
    c = _cat(spark, path)
    return audits.ignored_votes_impact(c.list_entries, c.tag_votes, c.members)


def blend_backtest(spark: SparkSession, path: str) -> DataFrame:
    """Hits of eleven blends of ratings and tags among the novels that members rated later."""
    c = _cat(spark, path)
    return audits.blend_backtest(c.list_entries, c.tag_votes)


def compare_recommenders(spark: SparkSession, path: str) -> DataFrame:
    """Hits of the hybrid, the factor model and plain popularity among the novels that members rated later."""
    c = _cat(spark, path)
    return audits.compare_recommenders(c.list_entries, c.tag_votes)


# ---------------------------------------------------------- factor model


def vote_factor_model(spark: SparkSession, path: str) -> DataFrame:
    """Trains and saves the factor model; one row of train/test sizes and errors."""
    train, test = fm.vote_split(read_table(spark, path, "list_entries"))
    model = fm.fit_factor_model(train)
    model.save(scratch_path(spark, "factor-model"))
    ev = fm.evaluate_factor_model(model, test)
    n_train = train.count()
    return ev.select(
        F.lit(n_train).cast("bigint").alias("train_rows"),
        F.col("test_rows").cast("bigint"),
        "rmse",
        "baseline_rmse",
    )


def predicted_votes(spark: SparkSession, path: str) -> DataFrame:
    """Predicted vote of every held-out entry."""
    train, test = fm.vote_split(read_table(spark, path, "list_entries"))
    model = fm.fit_factor_model(train)
    return fm.predict_votes(model, test).select(
        "member_id", "novel_id", F.col("vote").alias("actual"), "predicted"
    )


def factor_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Ten unlisted novels with the highest predicted vote for every member, by a model of all current votes."""
    entries = read_table(spark, path, "list_entries")
    return fm.recommend_unlisted(fm.fit_factor_model(save(fm.training_votes(entries), "training-votes")), entries)


def tag_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """The ten novels with the most similar tag set for every novel."""
    return similarity.tag_neighbours(tags.tag_weights(read_table(spark, path, "tag_votes")))
