"""Candidates summed in blocks equal those of the joins."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hybridrec.operators import products, scoring


@pytest.fixture(scope="module")
def inputs(spark):
    """Ratings and tag weights made up for the test: repeats, votes of zero and below, novels with one kind only."""
    pick = random.Random(5)
    votes = [(pick.randrange(80), pick.randrange(60), pick.choice([-5, 0, 10, 70, 70, 100])) for _ in range(900)]
    weights = {(pick.randrange(25), pick.randrange(8, 70)): pick.choice([-1.5, 0.0, 0.7, 2.0]) for _ in range(400)}
    return (
        spark.createDataFrame(votes, "member_id long, novel_id long, vote int"),
        spark.createDataFrame([(*key, w) for key, w in weights.items()], "tag_id long, novel_id long, weight double"),
    )


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(products, "BLOCK_ROWS", 300)


def _rows(df):
    return {(r.seed_id, r.rank): (r.novel_id, None if r.strength is None else round(r.strength, 8)) for r in df.collect()}


def test_blocks_rank_like_the_joins(inputs):
    expected = _rows(scoring.top_recommendations(*inputs, None))
    assert expected and _rows(products.strongest_candidates(*inputs, None)) == expected


def test_two_blocks_meet_once_for_both_orders(spark):
    rows = spark.range(1000).withColumnRenamed("id", "novel_id")
    schema = pa.schema({"seeds": pa.int64(), "others": pa.int64(), "rows": pa.int64()})
    size = spark.sparkContext.accumulator(0)

    def compare(one, two):
        size.add(1)
        return pa.table({"seeds": [one["novel_id"][0].as_py()], "others": [two["novel_id"][0].as_py()], "rows": [len(one) * len(two)]})

    met = products._among_blocks(rows, 5, compare, schema).collect()
    assert size.value == len(met) == len({(r.seeds, r.others) for r in met}) == 25
    assert sum(r.rows for r in met) == 1000 * 1000


def test_each_seed_can_have_its_own_number(spark, inputs):
    seeds = spark.createDataFrame([(17, 3), (20, 25), (20, 1), (999_999, 5)], "seed_id long, n int")
    expected = _rows(scoring.top_recommendations(*inputs, seeds, 25))
    found = _rows(products.strongest_candidates(*inputs, seeds))
    assert found and found == {k: v for k, v in expected.items() if k[0] == 20 or k[1] <= 3}


def test_only_shown_novels_are_ranked(spark, inputs):
    shown = spark.createDataFrame([(i,) for i in range(0, 70, 3)], "novel_id long")
    expected = _rows(scoring.top_n(scoring.hybrid_scores(*inputs, None).join(shown, "novel_id", "left_semi"), 4))
    assert expected and _rows(products.strongest_candidates(*inputs, None, 4, shown)) == expected


def test_candidates_are_counted_in_blocks(inputs):
    expected = scoring.hybrid_scores(*inputs, None).groupBy("seed_id").count()
    assert sorted(map(tuple, products.candidate_counts(*inputs).collect())) == sorted(map(tuple, expected.collect()))


@pytest.fixture(params=[(1 << 17, 1 << 18), (50, 2000), (50, 20)], ids=["all pairs", "pairs with products", "one seed"])
def steps(request, monkeypatch):
    """The ways in which a block is gone through."""
    for name, value in zip(("CELLS", "PRODUCTS"), request.param):
        monkeypatch.setattr(products, name, value)


def _table(rows, kind):
    novel, feature, total = zip(*rows)
    return pa.table({"novel_id": pa.array(novel, pa.int64()), "kind": pa.array([kind] * len(rows), pa.int32()), "feature": pa.array(feature, pa.int64()), "total": pa.array(total, pa.float64()), "rows": pa.array([1.0] * len(rows))})


def test_best_unlisted_of_a_block(steps):
    pick = random.Random(7)
    votes = {(pick.randrange(30), pick.randrange(40)): pick.choice([0.1, 0.5, 1.0]) for _ in range(200)}
    strengths = {(pick.randrange(90), pick.randrange(40)): pick.choice([-0.5, 0.25, 0.75]) for _ in range(900)}
    listed = {(pick.randrange(30), pick.randrange(100)) for _ in range(300)}
    sums = {}
    for (member, seed), w in votes.items():
        for (novel, other), strength in strengths.items():
            if seed == other and (member, novel) not in listed:
                sums[member, novel] = sums.get((member, novel), 0) + w * strength
    expected = set()
    for member in range(30):
        own = sorted((-round(score, 9), novel) for (m, novel), score in sums.items() if m == member)
        expected |= {(member, novel, -score) for score, novel in own[:4]}
    own = pa.concat_tables([_table([(*k, w) for k, w in votes.items()], products.RATING), _table([(*k, 0) for k in listed], products.LISTED)])
    found = products._best_unlisted(own, _table([(*k, s) for k, s in strengths.items()], products.RATING), 4)
    assert {(r["seed_id"], r["novel_id"], round(r["strength"], 9)) for r in found.to_pylist()} == expected


def test_most_alike_of_a_block(steps):
    pick = random.Random(8)
    sets = {v: {pick.randrange(60) for _ in range(pick.randrange(1, 9))} for v in range(120)}
    rows = _table([(v, t, 1.0) for v, own in sets.items() for t in own], products.TAG)
    expected = set()
    for v, own in sets.items():
        near = sorted((-round(len(own & s) / len(own | s), 9), u) for u, s in sets.items() if own & s)
        expected |= {(v, u, -s) for s, u in near[:3]}
    assert {(r["seed_id"], r["novel_id"], round(r["strength"], 9)) for r in products._most_alike(rows, rows, 3).to_pylist()} == expected


def test_maxima_of_a_block(steps):
    pick = random.Random(9)
    votes = {(pick.randrange(70), pick.randrange(50)): pick.choice([-10, 0, 60, 90]) for _ in range(500)}
    tags = {(pick.randrange(70), pick.randrange(50)): pick.choice([-1.0, 0.5, 2.0]) for _ in range(300)}
    rows = pa.concat_tables([_table([(*k, x) for k, x in votes.items()], products.RATING), _table([(*k, x) for k, x in tags.items()], products.TAG)])
    found = {r["seed_id"]: r for r in products._maxima(rows, rows).to_pylist()}
    for seed in found:
        best, both = None, 0
        for novel in set(range(70)) - {seed}:
            shared = [tags[seed, t] * tags[novel, t] for t in range(50) if (seed, t) in tags and (novel, t) in tags]
            best = max([sum(shared)] + ([] if best is None else [best])) if shared else best
            both += bool(shared) and any((seed, m) in votes and (novel, m) in votes for m in range(50))
        assert (found[seed]["best_tag"], found[seed]["candidates"]) == (best, both)


def test_pairs_without_products_cost_nothing():
    # Made up: each novel shares its only tag with one other.
    rows = _table([(v, v // 2, 1.0) for v in range(20_000)], products.TAG)
    kind = products._Kind(rows, rows, products.TAG, np.arange(20_000), np.arange(20_000))
    assert sum(len(cells) for _, _, cells, _ in products._steps([kind], 20_000, 20_000)) == 40_000
