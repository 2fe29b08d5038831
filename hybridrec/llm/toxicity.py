"""Toxicity score: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Spark counts in how many toxic and other training texts each n-gram occurs. The
n-grams that separate the classes best become features; a text's value for one is
the log ratio of its smoothed class frequencies if the text has it, else zero.
Logistic regression weighs the features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hybridrec.sources.catalog import read_table

from . import words as w
from .tables import labelled_sample, pieces, save

GRAM_SIZES = (4, 6)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER[w.SPACE] = 32


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all character n-grams of one size within texts, and the row of each; A-Z counts as a-z."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    size = int(offsets[-1] - offsets[0])
    if not size:
        return
    data = LOWER[np.frombuffer(data, np.uint8, size, int(offsets[0]))]
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    points = np.zeros(size + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    row = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(points[offsets - offsets[0]]))
    codes = w.mix(np.arange(0x3000, dtype=np.uint64) + np.uint64(1))
    chars = np.where(chars < len(codes), codes[np.minimum(chars, len(codes) - 1)], chars.astype(np.uint64))
    for n in GRAM_SIZES:
        inside = w.inside(row, n)
        yield w.window_hashes(chars, n)[inside] + np.uint64(n), row[: len(inside)][inside]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per n-gram: in how many texts of each class it occurs."""
    for batch in batches:
        label = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
        at = 0
        for piece in pieces(batch.column("text")):
            own = label[at : at + len(piece)]
            at += len(piece)
            for gram, row in _grams(piece):
                order = np.argsort(gram, kind="stable")
                gram, row = gram[order], row[order]
                first = np.ones(len(gram), bool)
                first[1:] = (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])
                gram, row = gram[first], row[first]
                start = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])) if len(gram) else np.zeros(0, int)
                if len(start):
                    toxic = np.add.reduceat(own[row], start)
                    total = np.diff(np.append(start, len(gram)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(gram[start].view(np.int64)), pa.array(toxic), pa.array(total - toxic)], ["gram", "toxic", "other"]
                    )


@dataclass
class Model:
    """Sorted n-gram hashes, the weight of each in the log odds, and the log odds of a text with none."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def hits(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The (row, feature) pairs of a slice of texts, each once."""
        sieve = np.zeros(1 << 20, bool)
        sieve[(self.grams >> np.uint64(44)).astype(np.int64)] = True
        found = [np.zeros(0, np.int64)]
        for gram, row in _grams(column) if len(self.grams) else ():
            maybe = np.flatnonzero(sieve[(gram >> np.uint64(44)).astype(np.int64)])
            gram, row = gram[maybe], row[maybe]
            at = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
            same = self.grams[at] == gram
            found.append(row[same].astype(np.int64) * len(self.grams) + at[same])
        pairs = np.unique(np.concatenate(found))
        return np.divmod(pairs, max(1, len(self.grams)))

    def score(self, column: pa.Array) -> np.ndarray:
        row, feature = self.hits(column)
        return 1 / (1 + np.exp(-self.bias - np.bincount(row, self.weights[feature], minlength=len(column))))


def _regress(row: np.ndarray, feature: np.ndarray, value: np.ndarray, label: np.ndarray, penalty: float, steps: int = 400):
    """Logistic regression over the features that each row has, by full-batch gradient steps (Adam)."""
    n, weights = len(label), np.zeros(len(value) + 1)
    weights[-1] = np.log((label.sum() + 0.5) / (n - label.sum() + 0.5))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    x = value[feature]
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-weights[-1] - np.bincount(row, weights[feature] * x, minlength=n))) - label
        g = np.append(np.bincount(feature, error[row] * x, minlength=len(value)) + penalty * weights[:-1], error.sum()) / n
        mean += 0.1 * (g - mean)
        square += 0.001 * (g * g - square)
        weights -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-10)
    return weights[:-1] * value, float(weights[-1])


def train(
    docs: DataFrame,
    labels: DataFrame,
    where: Column | None = None,
    max_rows: int = 20_000,
    max_features: int = 4096,
    min_texts: int = 3,
    penalty: float = 1.0,
) -> Model:
    """Learn from ``labels`` (doc_id, toxic 0/1), from at most ``max_rows`` of the labelled documents.

    ``where`` limits the labels that may be used. An n-gram needs ``min_texts``
    training texts to be a feature. With labels of one class or none, every text gets
    the same score.
    """
    sample = save(labelled_sample(docs, labels, "toxic", max_rows, where), "toxicity-sample")
    sizes = {int(r["label"]): r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log((toxic + 0.5) / (other + 0.5))))
    counts = sample.mapInArrow(_counts, "gram long, toxic long, other long").groupBy("gram")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") + F.col("other") >= min_texts)
    share = (F.col("toxic") + F.col("other")) / F.lit(toxic + other)
    apart = F.abs(F.col("toxic") / toxic - F.col("other") / other) / F.sqrt(share * (1 - share) + 1e-6)
    best = counts.orderBy(apart.desc(), "gram").limit(max_features).toPandas()
    best["gram"] = best["gram"].to_numpy().view(np.uint64)
    best = best.sort_values("gram")
    p, q = (best[k].to_numpy() + 1.0 for k in ("toxic", "other"))
    model = Model(best["gram"].to_numpy(), np.log((p / (toxic + 2)) / (q / (other + 2))), 0.0)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text")):
                row, feature = model.hits(piece)
                lists = np.split(feature.astype(np.int32), np.searchsorted(row, np.arange(1, len(piece))))
                own = batch.slice(at, len(piece))
                at += len(piece)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("label").cast(pa.int32()), pa.array([x.tobytes() for x in lists], pa.binary())],
                    ["doc_id", "label", "features"],
                )

    rows = sample.mapInArrow(present, "doc_id long, label int, features binary").toPandas().sort_values("doc_id")
    lists = [np.frombuffer(x, np.int32) for x in rows["features"]]
    row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    feature = np.concatenate(lists) if lists else np.zeros(0, np.int32)
    model.weights, model.bias = _regress(row, feature, model.weights, rows["label"].to_numpy(np.float64), penalty)
    return model


def scorer(model: Model) -> Callable[[str], Column]:
    """A column function: the probability that a text is toxic; null counts as empty."""

    @F.arrow_udf(DoubleType())
    def score(text: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(x) for x in pieces(text))]))

    return score.asNondeterministic()


def toxicity_scores(spark: SparkSession, path: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity score of every document; a quarter of them, by a hash of the id, is held out from training."""
    docs = read_table(spark, path, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs, read_table(spark, path, "labels"), ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), scorer(model)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
