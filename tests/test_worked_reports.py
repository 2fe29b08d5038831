"""Scores, evidence and personal lists against values worked out by hand (all rows are made up)."""

import datetime as dt
from math import log

import pytest

from hybridrec.operators import approx
from hybridrec.operators import ratings as R
from hybridrec.operators import scoring as S
from hybridrec.operators import tags as T
from worked_example import LIST_SCHEMA, catalog

DAY = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def cat(spark):
    return catalog(spark)


def _entry(member, novel, vote, lastmod=DAY):
    return member, novel, DAY, lastmod, None, None, None, vote, ""


def test_co_ratings_pair_a_members_votes_and_repeats_multiply(spark, cat):
    ratings = R.valid_ratings(cat.list_entries)
    assert [tuple(r) for r in S.co_ratings(ratings, S.seed_frame(spark, [6])).collect()] == [(6, 4, 2, 90, 100)]
    twice = spark.createDataFrame([(1, 1, 10), (1, 1, 10), (1, 2, 20), (2, 2, 30)], "member_id bigint, novel_id bigint, vote int")
    assert [tuple(r) for r in S.co_ratings(twice, S.seed_frame(spark, [1])).collect()] == [(1, 1, 2, 10, 20)] * 2


def test_tag_scores_are_dot_products_of_profiles(spark, cat):
    got = {r.novel_id: r.score for r in S.tag_scores(T.tag_weights(cat.tag_votes), S.seed_frame(spark, [1])).collect()}
    assert set(got) == {2, 3, 4, 6, 7}
    assert got[3] == pytest.approx(8 / 3 * log(3) * -1.5 * log(2) + log(2) * 3 * log(2))
    assert got[4] == 0
    assert got[6] == pytest.approx(2 * log(5) * 3 * log(6))
    assert got[7] == pytest.approx(2 * log(2) * 2 * log(2))


def test_item_tags_name_what_the_dictionary_knows(spark, cat):
    ids = spark.createDataFrame([(1,), (1,)], "novel_id bigint")
    got = {r.name: r.weight for r in T.item_tags(cat.tag_votes, cat.tag_defs, ids).collect()}
    assert got == pytest.approx({"Alpha": 8 / 3 * log(3), "Beta": 2 * log(5), "Gamma": 2 * log(2), "Delta": 3 * log(2)})


def test_single_kind_lists_are_relative_to_the_best_candidate(spark, cat):
    seeds = S.seed_frame(spark, [1])
    by_tag = S.single_kind_top(S.tag_scores(T.tag_weights(cat.tag_votes), seeds), 2).orderBy("rank").collect()
    assert [(r.rank, r.novel_id) for r in by_tag] == [(1, 6), (2, 2)]
    assert [r.strength for r in by_tag] == pytest.approx([1.0, 14.75954 / (6 * log(5) * log(6))], abs=1e-6)
    by_vote = S.single_kind_top(S.vote_scores(R.valid_ratings(cat.list_entries), seeds), 3).orderBy("rank").collect()
    best = 17200 / 23000 * log(2.3)
    assert [(r.rank, r.novel_id) for r in by_vote] == [(1, 2), (2, 5), (3, 7)]
    assert [r.strength for r in by_vote] == pytest.approx([1.0, 13000 / 18000 * log(1.8) / best, 11800 / 18000 * log(1.8) / best])


def test_votes_that_are_no_numbers_are_set_apart(spark, scratch):
    votes = ["\\N", "90", None, "8/10", "0", "101", "", "+7"]
    df = spark.createDataFrame([_entry(i, 1, v) for i, v in enumerate(votes)], LIST_SCHEMA)
    bad = R.split_bad_votes(df, f"{scratch}/clean", f"{scratch}/quarantine").collect()
    assert {r.member_id: r.vote for r in bad} == {2: None, 3: "8/10", 6: ""}
    assert {r.member_id for r in spark.read.parquet(f"{scratch}/clean").collect()} == {0, 1, 4, 5, 7}


def test_popular_novels_hold_a_share_of_current_entries(spark):
    rows = [_entry(m, 1, "50") for m in (1, 1, 2, 3)] + [_entry(1, 2, "50"), _entry(1, 2, "60", DAY + dt.timedelta(1)), _entry(2, 3, "\\N")]
    df = spark.createDataFrame(rows, LIST_SCHEMA)
    assert [tuple(r) for r in approx.popular_novels(df, 0.5).collect()] == [(1, 3)]
    assert {tuple(r) for r in approx.popular_novels(df, 0.2).collect()} == {(1, 3), (2, 1), (3, 1)}
