"""The hot-key split join returns exactly the rows of the plain join."""

import functools

import pytest

from hybridrec.operators import pairs
from hybridrec.operators import ratings as R
from hybridrec.operators import scoring as S
from hybridrec.operators import tags as T
from worked_example import catalog


def test_split_join_equals_plain_join(spark):
    left = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 100), (3, 200)], "k bigint, a bigint")
    right = spark.createDataFrame([(1, j) for j in range(30)] + [(2, 7), (2, 8), (4, 9)], "k bigint, b bigint")
    plain = sorted(tuple(r) for r in left.join(right, "k").collect())
    split = sorted(tuple(r) for r in pairs.salted_join(left, right, "k", "a", bucket_rows=4).select("k", "a", "b").collect())
    assert split == plain and len(plain) == 50 * 30 + 2
    sized = pairs.salted_join(left, right, "k", "a", bucket_rows=4, sizes=left.union(left))
    assert sorted(tuple(r) for r in sized.select("k", "a", "b").collect()) == plain


def test_scores_do_not_depend_on_bucket_size(spark, monkeypatch):
    cat = catalog(spark)
    r, w = R.valid_ratings(cat.list_entries), T.tag_weights(cat.tag_votes)
    before = {(x.seed_id, x.novel_id): x.strength for x in S.hybrid_scores(r, w, None).collect()}
    monkeypatch.setattr(S, "salted_join", functools.partial(pairs.salted_join, bucket_rows=1))
    after = {(x.seed_id, x.novel_id): x.strength for x in S.hybrid_scores(r, w, None).collect()}
    assert before.keys() == after.keys()
    for k, v in before.items():
        assert (v is None and after[k] is None) or after[k] == pytest.approx(v, rel=1e-12)
