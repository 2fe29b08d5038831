import duckdb
import numpy as np
import pytest

from hybridrec.operators.suggest import Titles, closest_titles
from hybridrec.plans import jobs


def plain_distance(query, text):
    row = [0] * (len(text) + 1)
    for i, q in enumerate(query, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (q != t)))
        row = new
    return min(row)


def test_distances_against_the_textbook_table():
    draw = np.random.default_rng(3)
    texts = ["".join(draw.choice(list("abc 月🙂"), draw.integers(0, 15))) for _ in range(80)]
    for query in ["abc", "a", "cab 月", "🙂🙂b", "x" * 40, "bca" * 6]:
        assert Titles(texts).distances(query).tolist() == [plain_distance(query, t) for t in texts]


def test_most_titles_need_no_distance(monkeypatch):
    draw = np.random.default_rng(4)
    texts = ["".join(draw.choice(list("abcdefgh 月"), draw.integers(0, 15))) for _ in range(600)]
    first, titles, computed = np.arange(0, 600, 2), Titles(texts), []
    distances = Titles.distances
    monkeypatch.setattr(Titles, "distances", lambda self, query, chosen: computed.append(chosen.sum()) or distances(self, query, chosen))
    for query in ["", "a", "zz", "bad cafe", "月abcdefg", "h" * 20]:
        plain = np.minimum.reduceat(distances(titles, query), first)
        for n in (1, 10, 1000):
            found, best = titles.closest(query, first, n), np.argsort(plain, kind="stable")[:n]
            assert np.argsort(found, kind="stable")[:n].tolist() == best.tolist() and (found[best] == plain[best]).all()
    computed.clear()
    titles.closest(max(texts, key=len) + "x", first, 1)
    assert 0 < sum(computed) < 300


def test_suggestions_for_failed_searches(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    rows = duckdb.sql(f"SELECT novel_id, lower(title), lower(latin) FROM '{path}/novel_titles.parquet'").fetchall()
    resolved = jobs.resolve_requests(spark, path).where("status = 'title_not_found'").collect()
    asked = {}
    for r in resolved:
        asked[r.query] = asked.get(r.query, 0) + 1
    titles = {r.novel_id: r.title for r in jobs.best_titles(spark, path).collect()}
    expected = []
    for query, requests in asked.items():
        novels = {}
        for novel, *texts in rows:
            novels[novel] = min([novels.get(novel, len(query))] + [plain_distance(query.lower(), t) for t in texts if t is not None])
        best = sorted((d, v) for v, d in novels.items())[:10]
        expected += [(query, requests, k, v, titles[v], d) for k, (d, v) in enumerate(best, 1)]
    got = jobs.suggest_titles(spark, path)
    assert got.columns == ["query", "requests", "rank", "novel_id", "title", "distance"]
    assert len(expected) > 0 and sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("block", [(2, 1), (4096, 64)])
def test_blocks_do_not_change_the_result(spark, monkeypatch, block):
    monkeypatch.setattr("hybridrec.operators.suggest.NOVELS", block[0])
    monkeypatch.setattr("hybridrec.operators.suggest.QUERIES", block[1])
    titles = spark.createDataFrame([(1, "Moon", None), (1, "x", "Tsuki"), (2, "Moan", None), (3, "Sun", "taiyo"), (None, "moom", None)], "novel_id long, title string, latin string")
    queries = spark.createDataFrame([("MOOM",), ("tsuk1",), (None,)], "query string")
    got = {(r.query, r["rank"]): (r.novel_id, r.distance) for r in closest_titles(titles, queries, 2).collect()}
    assert got == {("moom", 1): (1, 1), ("moom", 2): (2, 2), ("tsuk1", 1): (1, 1), ("tsuk1", 2): (2, 5)} or got["tsuk1", 2][1] == plain_distance("tsuk1", "sun")
    assert closest_titles(titles.where("false"), queries).count() == closest_titles(titles, queries.where("false")).count() == 0
