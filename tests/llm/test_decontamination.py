"""Benchmark windows in documents against a search in plain Python."""

import hashlib
import re

from hybridrec.llm import decontamination as d


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def slow_hits(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(13, len(item))
        windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if size else set()
        for k in range(len(own) - size + 1):
            if tuple(own[k : k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(str(name))
    return len(own), len(hit), sorted(found)


def test_hits_equal_a_plain_search(spark, small, texts):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    joined = {}
    for name, item in items:
        joined.setdefault(" ".join(words(item)), []).append(name)
    for r in d.benchmark_contamination(spark, small).collect():
        text = " ".join(words(texts[r.doc_id]))
        near = [(n, i) for n, i in items if any(" ".join(words(i)[k : k + 13]) in text for k in range(0, max(1, len(words(i)) - 12)))]
        n, hit, found = slow_hits(texts[r.doc_id], near)
        assert tuple(r)[1:4] == (n, hit, len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert r.contaminated == (hit > 0 and 20 * hit >= n)


def test_odd_rows_and_short_items(spark, odd_docs, no_docs):
    items = [("q1", "Short, words!"), ("q2", None), ("q3", "..."), ("q4", "so so so so so so so so so so so so so so"), ("q4", "café")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = d.contamination(odd_docs, benchmark)
    slow = [(r.doc_id, *slow_hits(r.text, items)) for r in odd_docs.collect()]
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=str) == sorted(slow, key=str)
    kept = d.drop_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 5, 6, 12, None}
    assert d.drop_contaminated(odd_docs, benchmark.where("false")).count() == odd_docs.count()
    assert d.drop_contaminated(no_docs, benchmark).count() == 0


def test_cutting_leaves_the_rest_of_the_text(spark):
    docs = spark.createDataFrame([(1, "Well: short -- WORDS, he said."), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", "short words")], "item_id string, text string")
    assert {r.doc_id: r.text for r in d.cut_passages(docs, benchmark).collect()} == {1: "Well:  -- , he said.", 2: None}


def test_rows_are_judged_by_their_own_text(spark):
    """Repeated and missing ids: only the row whose text holds the passage goes, at any size of the benchmark."""
    item = " ".join(f"term{k}" for k in range(30))
    long = " ".join(f"w{k}" for k in range(20_000))
    rows = [(1, "two words"), (1, item), (None, item), (None, "fine"), (None, None), (2, long), (3, f"{long} {item}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    found = {(r.doc_id, r.n_words): r.n_hit for r in d.contamination(docs, benchmark).collect()}
    assert found == {(1, 2): 0, (1, 30): 30, (None, 30): 30, (None, 1): 0, (None, 0): 0, (2, 20_000): 0, (3, 20_030): 30}
    kept = sorted(map(tuple, d.drop_contaminated(docs, benchmark).collect()), key=str)
    assert kept == sorted([rows[0], *rows[3:]], key=str)
    assert d.benchmark_hits(docs, benchmark, block=3).count() == 3


def test_a_large_benchmark_gives_the_same_hits(spark, small):
    docs, items = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "benchmark"))
    windows = d.benchmark_windows(items).count()
    once, often = (d.benchmark_hits(docs, items, block=n).collect() for n in (windows, windows // 3))
    assert sorted(map(str, once)) == sorted(map(str, often)) and once
