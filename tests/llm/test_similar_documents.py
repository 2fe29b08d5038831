"""Groups of similar documents against a comparison of all pairs."""

import random
import re

import numpy as np

from hybridrec.llm import similar_documents as sd
from hybridrec.llm.tables import among


def slow_groups(rows):
    sets = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i is not None and j is not None and i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


def test_groups_equal_a_comparison_of_all_pairs(spark, small, texts):
    assert {tuple(r) for r in sd.similar_document_groups(spark, small).collect()} == slow_groups(texts.items())


def test_groups_of_odd_rows(odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect() if r.doc_id is not None]
    found = sd.similar_documents(odd_docs)
    assert found.count() == odd_docs.count()
    assert {tuple(r) for r in found.where("doc_id IS NOT NULL").collect()} == slow_groups(rows)
    assert sd.similar_documents(no_docs).count() == 0


def test_near_copies_in_several_blocks(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for i in range(60):
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(120)] = f"edit{rng.randrange(40)}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(sd, "BLOCK", 7)
    got = sd.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in got.collect()} == slow_groups(rows)


def test_compare_connects_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 60, 50)).astype(np.uint64) for _ in range(80)]
    pairs = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and 5 * len(np.intersect1d(a, b)) >= 4 * len(np.union1d(a, b))}
    links = sd.compare(sets)
    assert all(p in pairs for p in links) and len(links) < len(sets)
    group = list(range(len(sets)))
    for i, j in links:
        group = [group[i] if g == group[j] else g for g in group]
    assert all(group[i] == group[j] for i, j in pairs)


def test_one_document_of_a_group_stays(odd_docs):
    kept = sorted((r.doc_id for r in sd.drop_similar(odd_docs).collect()), key=str)
    assert kept == sorted([1, 4, 5, 6, 7, 9, 10, 11, 12, None, None], key=str)
    assert sd.drop_similar(odd_docs).columns == odd_docs.columns


def test_dropping_documents_adds_no_python_step(spark, odd_docs):
    assert "EvalPython" not in sd.drop_similar(odd_docs)._jdf.queryExecution().toString()


def test_listed_ids_are_found_by_their_bits(spark):
    ids = spark.range(0, 3000, 7).withColumnRenamed("id", "doc_id")
    docs = spark.range(3000).selectExpr("nullif(id, 14) AS doc_id", "id AS bits")
    found = {r.bits: r.listed for r in among(docs, ids, "listed").collect()}
    assert len(found) == 3000 and not found[14]
    assert all(found[i] for i in range(0, 3000, 7) if i != 14) and sum(found.values()) < 435
