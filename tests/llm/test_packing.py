"""Packed sequences hold every token once, without gaps, in the mixture of the whole."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hybridrec.llm import packing as p


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(p.default_tokenizer())


def check(docs, pieces, tokenizer, size):
    """Documents come back from their pieces, and sequences are gapless and short enough."""
    own = sorted(np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [p.END], "<u4").tobytes() for r in docs)
    pieces = pieces.copy()
    assert all(len(x) == 4 * n for x, n in zip(pieces["ids"], pieces["length"]))
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert (s["offset"] == s["length"].cumsum() - s["length"]).all() and s["length"].sum() <= size
    assert sum(map(len, own)) == 4 * pieces["length"].sum()
    if pieces["doc_id"].notna().all() and not pieces.duplicated(["doc_id", "start"]).any():
        back = pieces.sort_values("start").groupby("doc_id")["ids"].apply(b"".join)
        assert sorted(back) == own


def test_round_trip(spark, small, tokenizer):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    pieces = p.pack(docs, p.default_tokenizer()).toPandas()
    check(docs.collect(), pieces, tokenizer, p.SEQUENCE)
    assert pieces["length"].sum() > 0.97 * p.SEQUENCE * (pieces["sequence_id"].max() + 1)
    source = {r.doc_id: r.source for r in docs.collect()}
    share = pieces.assign(source=pieces["doc_id"].map(source)).pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    assert (share.max() - share.min()).max() <= 1  # whole tokens: each sequence has the same mixture


def test_odd_rows(odd_docs, no_docs, tokenizer):
    check(odd_docs.collect(), p.pack(odd_docs, p.default_tokenizer(), 256).toPandas(), tokenizer, 256)
    assert p.pack(no_docs, p.default_tokenizer()).count() == 0


def test_ids_are_those_of_the_tokenizer(tokenizer):
    """Made-up texts in which letters, digits, signs, accents and names of special tokens meet at random."""
    parts = ["It's", "'s", "'S", "don't", "!'re", "ÀΣ", "Σ.a", "J\u030c", "e\u0301", "=\u0338", "<|endoftext|>", "<|STARTOFTEXT|>", "<|", "|>", "The", "the", "9", "42", "...", "漢字", "🙂", "_", " ", "\n", "\u3000", "\u00a0", "\x00"]
    draw = np.random.default_rng(8)
    texts = ["".join(draw.choice(parts, draw.integers(0, 12))) for _ in range(3000)]
    tokens = p.WordTokens(p.default_tokenizer())
    for slices in (texts[:1500], texts[1500:], texts[:10]):
        ids, size = tokens.encode(pa.array(slices))
        expected = [tokenizer.encode(t, add_special_tokens=False).ids + [p.END] for t in slices]
        assert size.tolist() == [len(x) for x in expected] and ids.tolist() == [i for x in expected for i in x]
        tokens._forget()


def test_given_mixture():
    stretches = p.plan([0, 8000, 2000], 1002, [0, 0.5, 0.5])
    assert [s.sequences for s in stretches] == [5, 7]
    first = stretches[0]
    assert [int(first.served(q, np.array(1))) for q in (1, 2)] == [400, 400]
    assert [s.total.tolist() for s in p.plan([300, 100, 50], 103, [0, 0, 1])] == [[0, 0, 50], [300, 100, 0]]
    with pytest.raises(ValueError):
        p.plan([1] * 10, 10)


def by_source(docs, pieces, tokenizer, size):
    """Tokens of each source in each sequence, after the usual checks."""
    check(docs.collect(), pieces, tokenizer, size)
    source = {r.doc_id: r.source for r in docs.collect()}
    return pieces.assign(source=pieces["doc_id"].map(source).fillna("none")).pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)


def test_sources_that_share_a_queue_last_to_the_end(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(p, "RUN_TOKENS", 500)
    rows = [(100 * s + i, "a b c d e f g", f"s{s}" if s else None) for s in range(9) for i in range(40)]  # one source after the other
    rows += [(1000 + i, "a b c", f"single{i}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(2)
    held = by_source(docs, p.pack(docs, p.default_tokenizer(), 256, 2).toPandas(), tokenizer, 256)
    quarters = held.groupby(np.arange(len(held)) * 4 // len(held)).sum()
    assert len(held) >= 12
    for name in ["none", *(f"s{s}" for s in range(1, 9))]:
        assert quarters[name].min() > 0.15 * quarters[name].sum()
    single = quarters.filter(like="single").sum(axis=1)
    assert single.min() > 0.1 * single.sum()


def test_queues_go_to_named_sources_and_to_those_with_most_tokens(spark, tokenizer):
    rows = [(i, "a", "many") for i in range(60)] + [(100 + i, "a " * 999, "long") for i in range(2)] + [(200 + i, "a " * 9, "named") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    held = by_source(docs, p.pack(docs, p.default_tokenizer(), 104, 1).toPandas(), tokenizer, 104)
    assert held["long"].max() - held["long"].min() <= 1
    held = by_source(docs, p.pack(docs, p.default_tokenizer(), 104, 1, {"named": 0.5, "long": 0.5}).toPandas(), tokenizer, 104)
    assert (held.loc[:2, ["named", "long"]] >= 49).all(axis=None) and held.loc[:2, "many"].sum() == 0


def test_a_missing_tokenizer_is_an_error(odd_docs):
    with pytest.raises(Exception):
        p.pack(odd_docs, os.path.join(os.path.dirname(__file__), "none.json")).count()
