"""Approximate figures against exact counts on rows built here (repeats included)."""

import math

from hybridrec.operators import approx


def test_distinct_raters_exact_for_small_novels(spark):
    rows = [(m, n, 50) for n in range(1, 6) for m in range(n * 7)] + [(1, 1, 60), (1, 1, 60)]
    df = spark.createDataFrame(rows, "member_id bigint, novel_id bigint, vote int")
    got = {r.novel_id: r.raters_estimate for r in approx.approx_distinct_raters(df).collect()}
    assert got == {n: float(n * 7) for n in range(1, 6)}


def test_quantiles_are_votes_near_the_target_rank(spark, data_dir):
    le = spark.read.parquet(f"{data_dir}/sf0.001/list_entries.parquet")
    from hybridrec.operators.ratings import current_votes

    votes = {}
    for r in current_votes(le).where("vote_int IS NOT NULL").select("novel_id", "vote_int").collect():
        votes.setdefault(r.novel_id, []).append(r.vote_int)
    for r in approx.approx_vote_quantiles(le).collect():
        vs = sorted(votes[r.novel_id])
        n = len(vs)
        assert r.votes == n
        for value, p in ((r.median, 0.5), (r.p90, 0.9)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert min(abs(k - math.ceil(p * n)) for k in ranks) <= max(1, 0.01 * n)
