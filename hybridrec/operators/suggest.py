"""Titles that come closest to a search text despite typing errors.

Every search text meets every title, in blocks of bounded size that are spread over all
tasks. Characters and pairs of characters that a title lacks tell how close it can be at best; the distance is only
computed for titles that can be among the closest ones. A block returns only its closest novels per text, so nothing of the size of the product is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.operators.scoring import top_n
from hybridrec.operators.titles import best_titles
from hybridrec.session import save

# Novels and search texts of a block.
NOVELS, QUERIES = 16_384, 64
# Entries of a working array.
CELLS = 1 << 19


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32)


def _pairs(text: np.ndarray) -> np.ndarray:
    """Each two neighbouring characters as one number."""
    return (text[:-1].astype(np.int64) << 32) | text[1:]


class Titles:
    """Texts as rows of character numbers, shortest first, in groups that are padded to a common length."""

    def __init__(self, texts: list[str]):
        self.order = np.argsort([len(t) for t in texts], kind="stable")
        self.texts = [_characters(texts[i]) for i in self.order]

        row, text = np.repeat(np.arange(len(texts)), np.array([len(t) for t in self.texts], int)), np.concatenate([np.empty(0, np.int32), *self.texts])
        inside = np.flatnonzero(row[1:] == row[:-1])
        self.held = [self._places(text, self.order[row]), self._places(_pairs(text)[inside], self.order[row[inside]])]

    @staticmethod
    def _places(piece: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each piece once for each text that has it, by piece."""
        order = np.lexsort((text, piece))
        piece, text = piece[order], text[order]
        new = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
        return piece[new], text[new]

    def least(self, query: str) -> np.ndarray:
        """A distance that each text has at least: an edit mends one lacking character, or two lacking pairs."""
        own, least = _characters(query), np.zeros(len(self.texts), np.int64)
        for (piece, text), wanted, mended in zip(self.held, (own, _pairs(own)), (1, 2)):
            lacking = np.full(len(least), len(wanted))
            values, times = np.unique(wanted, return_counts=True)
            for low, high, count in zip(np.searchsorted(piece, values), np.searchsorted(piece, values, "right"), times):
                lacking[text[low:high]] -= count
            least = np.maximum(least, -(-lacking // mended))
        return least

    def padded(self, places: np.ndarray) -> np.ndarray:
        out = np.full((len(places), len(self.texts[places[-1]])), -1, np.int32)
        for row, place in zip(out, places):
            row[: len(self.texts[place])] = self.texts[place]
        return out

    def distances(self, query: str, chosen: np.ndarray | None = None) -> np.ndarray:
        """For each text, or each one marked in ``chosen``, the fewest insertions, deletions and replacements that turn ``query`` into a piece of it.

        ``cost[i]`` is the least cost of the first ``i`` characters of the query against a piece that ends at the
        current character. It starts anywhere for free; padding equals no character and so never helps.
        """
        places = np.arange(len(self.texts)) if chosen is None else np.flatnonzero(chosen[self.order])
        own, found = _characters(query)[:, None], np.empty(len(self.texts), np.int64)
        kind = np.int8 if len(own) < 120 else np.int16 if len(own) < 32_000 else np.int32
        place, step = np.arange(len(own) + 1, dtype=kind)[:, None], max(1, CELLS // (len(own) + 1))
        for low in range(0, len(places), step):
            texts = np.ascontiguousarray(self.padded(places[low : low + step]).T)
            cost = np.repeat(place, texts.shape[1], axis=1)
            best = cost[-1].copy()
            for character in texts:
                replaced = cost[:-1] + (own != character)
                cost[1:] = np.minimum(cost[1:] + kind(1), replaced)
                cost = np.minimum.accumulate(cost - place) + place
                np.minimum(best, cost[-1], out=best)
            found[self.order[places[low : low + step]]] = best
        return found if chosen is None else found[chosen]

    def closest(self, query: str, first: np.ndarray, n: int) -> np.ndarray:
        """The distance of each novel, whose texts begin at ``first``, if it can be among the ``n`` closest; a higher number for others."""
        least, distance = self.least(query), np.full(len(self.texts), len(query) + 1)
        last = min(n, len(first)) - 1
        done, bound = -1, np.partition(np.minimum.reduceat(least, first), last)[last]
        while True:
            chosen = (least > done) & (least <= bound)
            if chosen.any():
                distance[chosen] = self.distances(query, chosen)
            novels = np.minimum.reduceat(distance, first)
            if bound >= min(np.partition(novels, last)[last], len(query)):
                return novels
            done, bound = bound, bound + 1


def closest_titles(titles: DataFrame, queries: DataFrame, n: int = 10) -> DataFrame:
    """(query, rank, novel_id, distance): the ``n`` novels whose titles come closest to each distinct ``query``.

    The distance of a text is the fewest single-character insertions, deletions and replacements that turn the query
    into some piece of it, upper and lower case being equal; a novel has that of its closest title or romanisation. Equally close
    novels come by lower id. Null texts are left out.
    """
    asked = queries.select(F.lower("query").alias("query")).where("query IS NOT NULL").distinct()
    texts = titles.select("novel_id", F.explode(F.array(F.lower("title"), F.lower("latin"))).alias("text"))
    texts = save(texts.where("text IS NOT NULL AND novel_id IS NOT NULL").distinct(), "title-texts")
    asked = save(asked, "search-texts")

    def blocks(rows: int, size: int) -> int:
        return -(-rows // size) or 1

    by_novel, by_query = blocks(texts.count(), NOVELS), blocks(asked.count(), QUERIES)

    def dealt(rows: DataFrame, key: str, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other table."""
        block = F.pmod(F.xxhash64(key), F.lit(count)).cast("int").alias(own)
        return rows.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def compare(own: pa.Table, asked: pa.Table) -> pa.Table:
        own, found = own.sort_by("novel_id"), []
        novels, first = np.unique(own["novel_id"].to_numpy(), return_index=True)
        lines = Titles(own["text"].to_pylist())
        for query in asked["query"].to_pylist() if len(own) else []:
            distance = lines.closest(query, first, n)
            best = np.lexsort((novels, distance))[:n]
            found += zip([query] * len(best), novels[best].tolist(), distance[best].tolist())
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*found) if found else [()] * 3, schema.types)], schema=schema)

    schema = pa.schema([("query", pa.string()), ("novel_id", pa.int64()), ("distance", pa.int32())])
    left = dealt(texts, "novel_id", "i", by_novel, "j", by_query).groupBy("i", "j")
    right = dealt(asked, "query", "j", by_query, "i", by_novel).groupBy("i", "j")
    near = left.cogroup(right).applyInArrow(compare, "query string, novel_id long, distance int")
    return top_n(near.withColumn("closeness", -F.col("distance")), n, score="closeness", by="query").select("query", "rank", "novel_id", "distance")


def suggest_titles(titles: DataFrame, resolved: DataFrame, n: int = 10) -> DataFrame:
    """For every title search without a match, how often it was asked and the ``n`` closest novels with their display titles.

    ``resolved`` has the query and status of each request. Searches that differ only in case have
    rows of their own with equal suggestions.
    """
    failed = save(resolved.where("status = 'title_not_found'").groupBy("query").agg(F.count(F.lit(1)).alias("requests")), "failed-searches")
    near = closest_titles(titles, failed, n).withColumnRenamed("query", "lowered")
    found = failed.withColumn("lowered", F.lower("query")).join(near, "lowered").join(best_titles(titles), "novel_id", "left")
    return found.select("query", "requests", "rank", "novel_id", "title", "distance")
