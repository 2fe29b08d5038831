"""Text statistics against plain Python, and learned rules on rows whose rule is known."""

import re
from collections import Counter

import numpy as np

from hybridrec.llm import quality_rules as q


def slow_stats(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    repeated = [False] * len(words)
    for k in range(len(words) - 7):
        if windows[tuple(words[k : k + 8])] > 1:
            repeated[k : k + 8] = [True] * 8
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), sum(repeated)


def test_statistics_equal_plain_python(spark, small, texts, odd_docs):
    for r in q.quality_verdicts(spark, small).collect():
        own = slow_stats(texts[r.doc_id])
        assert tuple(r)[1:6] == own
        assert r.base_failed == (own[0] < 20 or 100 * own[4] > 30 * own[0])
        assert r.kept == (not r.base_failed and r.rule is None)
    for r in odd_docs.select("text", q.text_stats("text").alias("s")).collect():
        assert tuple(r.s)[:5] == slow_stats(r.text)


def test_rules_find_a_known_boundary():
    rng = np.random.default_rng(1)
    x = {"a": rng.random(3000), "b": rng.random(3000)}
    bad = (x["a"] > 0.7) & (x["b"] <= 0.5)
    rules = q.learn_rules(x, bad)
    covered = np.zeros(3000, bool)
    for rule in rules:
        covered[q._covers(rule.tests, x, np.arange(3000))] = True
    assert (covered == bad).mean() > 0.98
    assert q.learn_rules(x, np.zeros(3000, bool)) == []
    assert q.learn_rules({"a": np.zeros(0)}, np.zeros(0, bool)) == []


def test_verdicts_agree_with_labels(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    got = q.quality_verdicts(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").toPandas()
    assert ((got["quality"] == 1) == got["kept"]).mean() > 0.9


def test_filter_keeps_columns_and_drops_empty_texts(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (5, 0), (None, 1), (2, None)], "doc_id long, quality int")
    kept = q.drop_low_quality(odd_docs, labels)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} <= {1, 2, 3, 10, 11, None}
    assert q.drop_low_quality(no_docs, labels.where("false")).count() == 0
