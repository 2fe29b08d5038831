import pytest

from hybridrec.operators.similarity import tag_neighbours
from hybridrec.operators.tags import tag_weights


def plain_neighbours(sets, k):
    out = {}
    for v, own in sets.items():
        near = sorted((-round(len(own & s) / len(own | s), 9), u) for u, s in sets.items() if u != v and own & s)
        out |= {(v, rank): (u, -s) for rank, (s, u) in enumerate(near[:k], 1)}
    return out


def as_rows(found):
    return {(r.novel_id, r["rank"]): (r.neighbour_id, round(r.similarity, 9)) for r in found.collect()}


def test_neighbours_equal_exact_jaccard(spark, data_dir):
    weights = tag_weights(spark.read.parquet(f"{data_dir}/sf0.01/tag_votes.parquet"))
    sets = {}
    for r in weights.collect():
        sets.setdefault(r.novel_id, set()).add(r.tag_id)
    assert as_rows(tag_neighbours(weights)) == plain_neighbours(sets, 10)


@pytest.mark.parametrize("k", [1, 3])
def test_many_novels_with_equal_tags(spark, k):
    # Made up: most novels have the same two tags, some have one more, and one has a tag of its own.
    sets = {v: {1, 2} if v % 5 else {1, 2, 3 + v % 3} for v in range(40)} | {99: {77}}
    weights = spark.createDataFrame([(t, v, 0.5) for v, own in sets.items() for t in own], "tag_id long, novel_id long, weight double")
    assert as_rows(tag_neighbours(weights, k)) == plain_neighbours(sets, k)
    assert tag_neighbours(weights.where("false")).count() == 0
