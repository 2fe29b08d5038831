"""Quality filter: text statistics and a decision list learned from labelled rows.

A decision list is a short, ordered list of readable rules such as
``symbols_per_word > 0.62 and upper_share <= 0.1``. Sequential covering finds
it: a rule is grown test by test on two thirds of the labelled statistics,
pruned on the last third, and the rows it covers are set aside before the next
one is grown. The list is applied as one chain of Spark conditions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hybridrec.sources.catalog import read_table

from . import words as w
from .tables import free_name, labelled_sample, pieces
from .words import SLICE_BYTES

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[list(range(65, 91))] = True
DIGIT = np.zeros(256, bool)
DIGIT[list(range(48, 58))] = True
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True

REPEAT_WINDOW = 8
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_punct"]

# What the rules may test, as expressions over the statistics.
FEATURES = {
    "words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "punct_per_word": "n_punct / greatest(n_words, 1)",
}


def _stats(column: pa.Array) -> pa.StructArray:
    t = w.Texts(column)
    h = t.hashes()
    n = len(h)
    salt = w.mix(np.arange(t.rows, dtype=np.uint64))

    whole = np.flatnonzero(w.inside(t.row, REPEAT_WINDOW))
    keys = w.window_hashes(h, REPEAT_WINDOW)[whole] + salt[t.row[whole]]
    starts = np.zeros(max(0, n - REPEAT_WINDOW + 1), bool)
    starts[whole] = w.repeated(keys)

    # Lines end at a line feed or with their text; only those with a word count.
    cut = np.union1d(np.flatnonzero(t.data == 10) + 1, t.offsets)
    if len(cut) < 2:
        cut = np.array([0, 0])
    begin, end = cut[:-1], cut[1:]
    has_word = np.diff(np.searchsorted(t.start, cut)) > 0
    begin, end = begin[has_word], end[has_word]
    row = np.searchsorted(t.offsets, begin, "right") - 1
    end = end - ((end > begin) & (t.data[end - 1] == 10)) if len(end) else end
    keys = w.range_hashes(t.data, begin, end) + salt[row]
    _, earliest = np.unique(keys, return_index=True)
    lines = np.bincount(row, minlength=t.rows)

    point = (t.data & 0xC0) != 0x80
    values = {
        "n_words": np.diff(t.first),
        "word_chars": t.count(point & ~w.SPACE[t.data]),
        "n_symbols": t.count(SYMBOLS[t.data]),
        "n_dup_lines": lines - np.bincount(row[earliest], minlength=t.rows),
        "n_repeat_words": w.per_row(w.covered(starts, REPEAT_WINDOW, n), t.first),
        "n_lines": lines,
        "n_upper": t.count(UPPER[t.data]),
        "n_digits": t.count(DIGIT[t.data]),
        "n_punct": t.count(PUNCTUATION[t.data]),
    }
    return pa.StructArray.from_arrays([pa.array(values[k], pa.int64()) for k in STATS], STATS)


@F.arrow_udf(StructType([StructField(k, LongType()) for k in STATS]))
def text_stats(text: pa.Array) -> pa.Array:
    """Statistics of each text; a null text has zeros.

    ``word_chars`` counts code points within words, ``n_dup_lines`` lines with
    a word that equal an earlier line, and ``n_repeat_words`` the words that lie
    in an eight-word window found twice or more in the text.
    """
    done = [_stats(x) for x in pieces(text, SLICE_BYTES // 2)]  # many arrays at once
    return pa.concat_arrays(done) if done else _stats(text)


@dataclass(frozen=True)
class Rule:
    """A conjunction of tests (feature, above, threshold) and its precision on held-back rows."""

    tests: tuple[tuple[str, bool, float], ...]
    precision: float

    def condition(self, stats: str) -> Column:
        parts = [f"({_feature(name, stats)}) {'>' if above else '<='} {at!r}D" for name, above, at in self.tests]
        return F.expr(" AND ".join(parts))

    def __str__(self) -> str:
        return " and ".join(f"{name} {'>' if above else '<='} {at:.4g}" for name, above, at in self.tests)


def _feature(name: str, stats: str) -> str:
    e = FEATURES[name]
    for k in STATS:
        e = e.replace(k, f"{stats}.{k}")
    return e


def _covers(tests, x: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for name, above, at in tests:
        rows = rows[(x[name][rows] > at) == above]
    return rows


def learn_rules(
    x: dict[str, np.ndarray],
    bad: np.ndarray,
    min_precision: float = 0.9,
    max_rules: int = 32,
    max_tests: int = 4,
    thresholds: int = 128,
) -> list[Rule]:
    """An ordered list of rules that cover bad rows and few others.

    ``x`` holds one array per feature and ``bad`` the labels. Growing adds the
    test with the highest information gain; pruning drops last tests while that
    does not lower the share of bad rows among those covered. Learning ends when the
    next rule would be right less often than ``min_precision``. Without bad
    rows the list is empty.
    """
    n = len(bad)
    held = np.arange(n) % 3 == 2
    grow, prune = np.flatnonzero(~held), np.flatnonzero(held)
    cuts = {k: np.unique(np.quantile(v, np.linspace(0, 1, thresholds + 1)[:-1])) if n else v for k, v in x.items()}
    rules: list[Rule] = []
    while len(rules) < max_rules and bad[grow].any():
        tests, rows = [], grow
        while len(tests) < max_tests and not bad[rows].all():
            p, total = bad[rows].sum(), len(rows)
            best, chosen = 0.0, None
            for name, v in x.items():
                code = np.searchsorted(cuts[name], v[rows], "left")  # tests v > cut are v's code > its index
                size = len(cuts[name]) + 1
                hits = np.cumsum(np.bincount(code[bad[rows]], minlength=size))[:-1]
                all_ = np.cumsum(np.bincount(code, minlength=size))[:-1]
                for above, h, a in ((False, hits, all_), (True, p - hits, total - all_)):
                    gain = h * (np.log2(np.maximum(h, 1e-9) / np.maximum(a, 1)) - np.log2(p / total))
                    k = int(np.argmax(gain)) if len(gain) else 0
                    if len(gain) and gain[k] > best:
                        best, chosen = gain[k], (name, above, float(cuts[name][k]))
            if chosen is None:
                break
            tests.append(chosen)
            rows = _covers([chosen], x, rows)

        def precision(k: int) -> float:
            rows = _covers(tests[:k], x, prune)
            return (bad[rows].sum() + 0.5) / (len(rows) + 1)

        if not tests:
            break
        keep = max(range(1, len(tests) + 1), key=lambda k: (precision(k), -k))
        if precision(keep) < min_precision:
            break
        rule = Rule(tuple(tests[:keep]), precision(keep))
        rules.append(rule)
        grow = np.setdiff1d(grow, _covers(rule.tests, x, grow))
        prune = np.setdiff1d(prune, _covers(rule.tests, x, prune))
    return rules


def rules_from_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, **options) -> list[Rule]:
    """Learn from ``labels`` (doc_id, quality: 0 bad, 1 good), from at most ``max_rows`` labelled documents.

    The rows are those with the smallest hashes of their doc_id. Rows without a
    label or an id are not used.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows).withColumn("s", text_stats("text"))
    rows = sample.select("doc_id", "label", *[F.expr(f"double({_feature(k, 's')})").alias(k) for k in FEATURES]).toPandas()
    rows = rows.sort_values(list(rows.columns))
    return learn_rules({k: rows[k].to_numpy() for k in FEATURES}, rows["label"].to_numpy() == 0, **options)


def with_verdict(docs: DataFrame, rules: list[Rule], stats: str, failed: str, rule: str) -> DataFrame:
    """Add the statistics, whether the fixed limits fail, and the number of the first rule that fires.

    The fixed limits: fewer than 20 words, or over 30 % of words in repeated
    windows. ``rule`` counts from 1 and is null where no rule fires.
    """
    out = docs.withColumn(stats, text_stats.asNondeterministic()("text"))
    s = f"`{stats}`"
    fires = F.lit(None).cast("int")
    for k, r in reversed(list(enumerate(rules, 1))):
        fires = F.when(r.condition(s), F.lit(k)).otherwise(fires)
    limits = F.expr(f"{s}.n_words < 20 OR 100 * {s}.n_repeat_words > 30 * {s}.n_words")
    return out.withColumn(failed, limits).withColumn(rule, fires)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the fixed limits and every learned rule, with their columns unchanged.

    A null or empty text has no words and fails. Repeated rows are judged alike.
    """
    names = [free_name(docs, x) for x in ("stats", "failed", "rule")]
    judged = with_verdict(docs, rules_from_labels(docs, labels), *names)
    return judged.where(~F.col(names[1]) & F.col(names[2]).isNull()).drop(*names)


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Statistics and verdict of every document, with the text of the rule that rejects it."""
    docs = read_table(spark, path, "documents").select("doc_id", "text")
    rules = rules_from_labels(docs, read_table(spark, path, "labels"))
    said = F.array(*[F.lit(str(r)) for r in rules]).cast("array<string>")
    return with_verdict(docs, rules, "s", "base_failed", "rule").select(
        "doc_id",
        *[f"s.{k}" for k in STATS[:5]],
        "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"),
        F.get(said, F.col("rule") - 1).alias("rule"),
    )
