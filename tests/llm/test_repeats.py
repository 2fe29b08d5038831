"""Repeated windows and passages against a search through every window."""

import re

from hybridrec.llm.repeats import remove_repeats, repeated_document_passages, repeated_passages, without_repeats


def slow_search(rows, size):
    """Per row: its words, and which of them lie in a window that a smaller id has too."""
    rows = [(i, re.findall("[^\x20\x09-\x0d]+", text or "")) for i, text in rows]
    first = {}
    for i, words in rows:
        for a in range(len(words) - size + 1):
            if i is not None:
                first[tuple(words[a : a + size])] = min(i, first.get(tuple(words[a : a + size]), i))
    out = []
    for i, words in rows:
        gone = [False] * len(words)
        for a in range(len(words) - size + 1):
            if i is not None and first[tuple(words[a : a + size])] < i:
                gone[a : a + size] = [True] * size
        out.append((i, words, gone))
    return out


def removed(frame):
    return sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in frame.collect()), key=str)


def expected(rows, size=13):
    return sorted(((i, len(ws), sum(gone), " ".join(x for x, g in zip(ws, gone) if not g)) for i, ws, gone in slow_search(rows, size)), key=str)


def test_removal_equals_a_search_through_all_windows(spark, small, texts):
    assert removed(remove_repeats(spark.read.parquet(f"{small}/documents.parquet"))) == expected(list(texts.items()))
    assert without_repeats(spark, small).count() == len(texts)


def test_removal_of_odd_rows(odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert removed(remove_repeats(odd_docs)) == expected(rows)
    assert remove_repeats(no_docs).count() == 0


def test_runs_of_different_length_share_their_windows(spark):
    rows = [(1, "la " * 20 + "end of song"), (2, "oh " + "la " * 14 + "stop"), (3, "la " * 12 + "end"), (4, "la " * 11 + "end of song")]
    assert removed(remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)


def covered_words(frame):
    found = {}
    for r in frame.collect():
        assert len(r.passage.split()) == r.n_words
        assert r.sources and max(r.sources) < r.doc_id
        found.setdefault(r.doc_id, set()).update(range(r.start, r.start + r.n_words))
    return found


def test_passages_equal_a_search_through_all_windows(spark, small, texts, odd_docs, no_docs):
    for frame, rows in (
        (repeated_document_passages(spark, small), list(texts.items())),
        (repeated_passages(odd_docs), [(r.doc_id, r.text) for r in odd_docs.collect()]),
        (repeated_passages(no_docs), []),
    ):
        slow = {i: {k for k, g in enumerate(gone) if g} for i, _, gone in slow_search(rows, 50) if any(gone)}
        assert covered_words(frame) == slow
