import random
from hashlib import sha256

import numpy as np
import pytest

from hybridrec.llm import periodic_runs as pr


def plain_runs(words):
    """All maximal runs as (start, length, period), by trying every period from the smallest."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - at >= q and end - at + q >= 12:
                found.setdefault((at, end + q - at), q)
            at = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def runs_of(texts):
    words = [w for t in texts for w in t]
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    hashes = np.array([hash(("salt", w)) & (1 << 64) - 1 for w in words], np.uint64)
    start, end, period = pr.find_runs(hashes, row)
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    out = [[] for _ in texts]
    for s, e, q in zip(start.tolist(), end.tolist(), period.tolist()):
        i = int(row[s])
        out[i].append((s - int(first[i]), e - s, q))
    return out


def periodic_text(draw):
    """Made-up words: loops within loops, with defects, between stretches of few different words."""
    words = []
    while len(words) < draw.randrange(1, 400):
        part = [draw.choice("ab") if draw.random() < 0.7 else draw.choice("abcdefgh") for _ in range(draw.randrange(1, 12))]
        for _ in range(draw.randrange(3)):
            part = part * draw.randrange(1, 6) + [draw.choice("abx")] * draw.randrange(2)
        words += part[: draw.randrange(1, 300)]
    return words


@pytest.mark.parametrize("seed", range(30))
def test_runs_against_every_period(seed):
    draw = random.Random(seed)
    texts = [periodic_text(draw) for _ in range(20)] + [[], ["a"], ["a"] * 11, ["a"] * 12, list("ab") * 40 + ["a"] + list("ab") * 40]
    assert runs_of(texts) == [plain_runs(t) for t in texts]


def test_neighbouring_texts_do_not_continue_each_other():
    assert runs_of([["a"] * 6, ["a"] * 6, ["a"] * 13]) == [[], [], [(0, 13, 1)]]


def test_one_repeated_word_is_not_compared_with_itself_all_over():
    assert runs_of([["so"] * 300_000]) == [[(0, 300_000, 1)]]


def test_summary_of_documents(spark, small, texts):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    got = {r.doc_id: r for r in pr.run_summary(docs).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words = text.split()
        runs = plain_runs(words[:3000]) if len(words) <= 3000 else None
        if runs is None:
            continue
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        kept = " ".join(x for k, x in enumerate(words) if k not in dropped)
        assert got[i].n_runs == len(runs)
        assert got[i].collapsed_sha256 == sha256(kept.encode()).hexdigest()
        assert got[i].runs_sha256 == sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (got[i].start, got[i].length, got[i].period) == best
        assert got[i].exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_odd_rows(spark, odd_docs, no_docs):
    got = {r.doc_id: r for r in pr.periodic_runs(odd_docs).collect()}
    assert [tuple(x) for x in got[9].runs] == [(0, 3000, 1)] and got[9].collapsed == "so"
    assert got[4].collapsed == got[5].collapsed == got[6].collapsed == "" and got[4].runs == []
    assert got[11].collapsed == "naïve café 漢字 🙂" and [tuple(x) for x in got[11].runs] == [(0, 120, 4)]
    assert pr.periodic_runs(odd_docs).count() == odd_docs.count()
    assert pr.run_summary(no_docs).count() == 0
