import pytest

from hybridrec.operators import ratings as R
from hybridrec.operators import scoring as S
from hybridrec.operators import tags as T
from hybridrec.operators import titles as TI
from worked_example import catalog


@pytest.fixture(scope="module")
def cat(spark):
    return catalog(spark)


def _inputs(cat):
    return R.valid_ratings(cat.list_entries), T.tag_weights(cat.tag_votes)


def test_tag_weights_and_spoiler_ratings(spark, cat):
    w = {(r.tag_id, r.novel_id): r.weight for r in T.tag_weights(cat.tag_votes).collect()}
    assert w[(1, 1)] == pytest.approx(2.929633, abs=1e-6)
    assert w[(2, 1)] == pytest.approx(3.218876, abs=1e-6)
    assert w[(1, 3)] == pytest.approx(-1.039721, abs=1e-6)
    assert w[(1, 4)] == 0.0  # one vote weighs nothing but stays
    sr = {(r.tag_id, r.novel_id): r.spoiler_rating for r in T.spoiler_ratings(cat.tag_votes).collect()}
    assert sr[(2, 1)] == pytest.approx(1.2)
    assert sr[(4, 1)] == 3.0


def test_scores_for_seed_one(spark, cat):
    r, w = _inputs(cat)
    seeds = S.seed_frame(spark, [1])
    b = {x.novel_id: x for x in S.blended_scores(r, w, seeds).collect()}
    assert set(b) == {2, 3, 4, 7}  # 5 has no tags, 6 no co-rater
    assert b[2].vote_score == pytest.approx(0.622871, abs=1e-6)
    assert b[2].tag_score == pytest.approx(14.75954, abs=1e-5)
    assert b[2].strength == pytest.approx(0.897126, abs=1e-6)
    assert b[7].strength == pytest.approx(0.26334, abs=1e-5)
    assert b[3].strength == pytest.approx(0.078293, abs=1e-6)
    assert b[4].strength == pytest.approx(-0.075232, abs=1e-6)
    assert b[4].vote_score < 0  # total seed weight below 1 gives a negative score


def test_negative_maximum_and_zero_maximum(spark, cat):
    r, w = _inputs(cat)
    seeds = S.seed_frame(spark, [4])
    v = S.normalize_scores(S.vote_scores(r, seeds))
    got = {x.novel_id: x.normalized for x in v.collect()}
    assert got == pytest.approx({5: 1.0, 7: 1.2, 1: 1.6, 2: 1.8})
    h = {x.novel_id: x.strength for x in S.hybrid_scores(r, w, seeds).collect()}
    assert h == {1: None, 2: None}


def test_seed_without_tags_gets_nothing(spark, cat):
    r, w = _inputs(cat)
    assert S.hybrid_scores(r, w, S.seed_frame(spark, [5])).count() == 0


def test_batch_equals_single_seeds(spark, cat):
    r, w = _inputs(cat)
    batch = {(x.seed_id, x.novel_id): x.strength for x in S.hybrid_scores(r, w, S.seed_frame(spark, range(1, 8))).collect()}
    single = {}
    for s in range(1, 8):
        single.update({(x.seed_id, x.novel_id): x.strength for x in S.hybrid_scores(r, w, S.seed_frame(spark, [s])).collect()})
    assert batch.keys() == single.keys()
    for k in batch:
        assert batch[k] == pytest.approx(single[k], nan_ok=True) if batch[k] is not None else single[k] is None
    assert all(s != n for s, n in batch)
    every = {(x.seed_id, x.novel_id) for x in S.hybrid_scores(r, w, None).collect()}
    assert every == set(batch)


def test_spoiler_free_tags_boundary(spark, cat):
    ids = spark.createDataFrame([(1,)], "novel_id bigint")
    got = [x.name for x in T.spoiler_free_tags(cat.tag_votes, cat.tag_defs, ids).collect()]
    assert got == ["Alpha", "Gamma"]  # Beta sits exactly on 1.2 and is hidden


def test_best_titles_and_search(spark, cat):
    best = {x.novel_id: x.title for x in TI.best_titles(cat.titles).collect()}
    assert best == {1: "Moon Gate", 2: "Hoshi no Uta", 3: "Sora", 4: "海", 5: "Wald", 6: "川", 7: "Xue"}
    assert {x.novel_id: x.title for x in TI.best_titles(cat.titles, secondary="ja").collect()}[7] == "Yuki"
    pats = spark.createDataFrame([("STAR",), ("n",), ("",), ("zzz",)], "pattern string")
    hits = {}
    for x in TI.search_report(cat.titles, pats).collect():
        hits.setdefault(x.pattern, {})[x.novel_id] = x.title
    assert hits["STAR"] == {2: "Hoshi no Uta"}
    assert set(hits["n"]) == {1, 2}
    assert set(hits[""]) == set(range(1, 8))
    assert "zzz" not in hits


def test_top_tags_heaviest_last(spark, cat):
    vis = T.visible_tags(cat.tag_votes, cat.tag_defs)
    got = {x.novel_id: [t.name for t in x.tags] for x in T.top_tags(vis).collect()}
    assert got[2] == ["Delta", "Alpha", "Gamma"]
    assert 6 in got and len(got[6]) == 1


def test_repartitioning_changes_nothing(spark, cat):
    r, w = _inputs(cat)
    seeds = S.seed_frame(spark, [1, 2, 3])
    a = sorted((x.seed_id, x.novel_id, round(x.strength or 0, 9)) for x in S.hybrid_scores(r, w, seeds).collect())
    b = sorted(
        (x.seed_id, x.novel_id, round(x.strength or 0, 9))
        for x in S.hybrid_scores(r.repartition(7), w.repartition(3), seeds).collect()
    )
    assert a == b
