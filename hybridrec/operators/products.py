"""The strongest candidates of many seeds, without a shuffled row per pair of novels.

Seeds and candidates are dealt into blocks. A task gets the ratings and tag weights of one block of each, sums the products of
every pair in arrays, and returns only each seed's maxima or its best candidates. As strengths are shares of a
seed's maxima over all blocks, the pairs are summed twice: first for the maxima, then for the ranking.
The scores are those of :mod:`hybridrec.operators.scoring`.

Pairs that share nothing cost nothing: where they are the rule, only the products that exist are sorted and summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.operators.scoring import DEFAULT_N, TAG_WEIGHT, VOTE_WEIGHT, rating_totals, restrict_to_seeds, top_n
from hybridrec.session import save

RATING, TAG, LIMIT, SHOWN, LISTED = 0, 1, 2, 3, 4
# Blocks grow with the root of the table, and so does their number. Small tables get up to FEW blocks, for the sake of all cores.
BLOCK_ROWS, SMALL_ROWS, FEW = 1_500_000, 50_000, 4
# As many candidates as a seed has.
ALL = (1 << 31) - 1
# Pairs of novels, and products, that are held at once: few enough for a processor's cache.
CELLS, PRODUCTS = 1 << 17, 1 << 18
# Pairs that may be looked at together if most have no product.
SPARSE_CELLS = 1 << 24
MAXIMA = pa.schema({"seed_id": pa.int64(), "best_vote": pa.float64(), "best_tag": pa.float64(), "candidates": pa.int64()})
BEST = pa.schema({"seed_id": pa.int64(), "novel_id": pa.int64(), "strength": pa.float64()})
BLENDS = pa.schema([*BEST, ("vote_percent", pa.int64())])


def _profiles(ratings: DataFrame, weights: DataFrame) -> DataFrame:
    """(novel_id, kind, feature, total, rows): vote totals by member and weights by tag."""
    votes = rating_totals(ratings).select("novel_id", F.lit(RATING).alias("kind"), F.col("member_id").alias("feature"), "total", "rows")
    tags = weights.where("tag_id IS NOT NULL AND novel_id IS NOT NULL")
    return votes.unionByName(tags.select("novel_id", F.lit(TAG).alias("kind"), F.col("tag_id").alias("feature"), F.col("weight").alias("total"), F.lit(1.0).alias("rows")))


class _Kind:
    """One kind of rows of two blocks, ready to be multiplied."""

    def __init__(self, seeds: pa.Table, others: pa.Table, kind: int, seed_ids: np.ndarray, novels: np.ndarray):
        def columns(table: pa.Table) -> list[np.ndarray]:
            chosen = table["kind"].to_numpy() == kind
            return [table[c].to_numpy()[chosen] for c in ("novel_id", "feature", "total", "rows")]

        novel, feature, self.total, self.rows = columns(others)
        order = np.argsort(feature, kind="stable")
        self.total, self.rows, self.novel = self.total[order], self.rows[order], np.searchsorted(novels, novel[order])
        features, first, count = np.unique(feature[order], return_index=True, return_counts=True)
        seed, feature, own, _ = columns(seeds)
        place = np.searchsorted(features, feature)
        known = np.flatnonzero(place < len(features))
        known = known[features[place[known]] == feature[known]]
        known = known[np.argsort(seed[known], kind="stable")]
        self.seed, self.own = np.searchsorted(seed_ids, seed[known]), own[known]
        self.first, self.count = first[place[known]], count[place[known]]
        self.ends = np.cumsum(self.count)
        # Products of all seeds before each one.
        self.before = np.concatenate([[0], self.ends])[np.searchsorted(self.seed, np.arange(len(seed_ids) + 1))]

    def products(self, at: int, stop: int, low: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair, seed row and candidate row of every product of some seed rows; pairs are counted from seed ``low``."""
        count = self.count[at:stop]
        row = np.repeat(np.arange(at, stop), count)
        done = self.ends[at - 1] if at else 0
        item = np.arange(len(row)) + np.repeat(self.first[at:stop] - (self.ends[at:stop] - count - done), count)
        return (self.seed[row] - low) * width + self.novel[item], row, item

    def sums(self, low: int, high: int, width: int, cells: np.ndarray | None, place: np.ndarray, with_rows: bool) -> list[np.ndarray]:
        """Number of products, their sum and, for ratings, the seed's summed votes: for the pairs ``cells``, whose numbers are in ``place``, or for seeds ``low`` to ``high`` with every novel."""
        size = (high - low) * width if cells is None else len(cells)
        out = []
        at, end = np.searchsorted(self.seed, [low, high])
        while at < end or not out:
            done = self.ends[at - 1] if at else 0
            stop = min(end, max(at + 1, int(np.searchsorted(self.ends, done + PRODUCTS, "right"))))
            cell, row, item = self.products(at, stop, low, width)
            if cells is not None:
                cell = place[cell]
            own = self.own[row]
            part = [np.bincount(cell, minlength=size), np.bincount(cell, own * self.total[item], size)]
            if with_rows:
                part.append(np.bincount(cell, own * self.rows[item], size))
            out = [a + b for a, b in zip(out, part)] or part
            at = stop if at < end else end
        return out


def _steps(kinds: list[_Kind], seeds: int, width: int) -> Iterator[tuple[int, int, np.ndarray | None, np.ndarray]]:
    """(low, high, cells, place): some seeds at a time; if most pairs have no product, those that have one and a table of their numbers."""
    done, low, place = sum(kind.before for kind in kinds), 0, np.empty(SPARSE_CELLS, np.int32)
    while width and low < seeds:
        high = min(seeds, max(low + 1, low + CELLS // width))
        few, cells = min(int(np.searchsorted(done, done[low] + PRODUCTS, "right")) - 1, low + SPARSE_CELLS // width), None
        if few > high:
            high = few
            cells = np.sort(np.concatenate([k.products(*np.searchsorted(k.seed, [low, high]), low, width)[0] for k in kinds]))
            cells = cells[np.flatnonzero(np.diff(cells, prepend=-1))]
            place[cells] = np.arange(len(cells), dtype=np.int32)
        yield low, high, cells, place
        low = high


def _scored(seeds: pa.Table, others: pa.Table, seed_ids: np.ndarray, novels: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(seed, novel, has vote, vote score, has tag, tag score) of the pairs with either, some seeds at a time; NaN for no score."""
    votes, tags = (_Kind(seeds, others, kind, seed_ids, novels) for kind in (RATING, TAG))
    width = len(novels)
    for low, high, cells, place in _steps([votes, tags], len(seed_ids), width):
        raters, xy, x = votes.sums(low, high, width, cells, place, True)
        shared, tag = tags.sums(low, high, width, cells, place, False)
        cell = np.flatnonzero(raters + shared)
        pair = cell if cells is None else cells[cell]
        seed, novel = pair // width + low, pair % width
        other = seed_ids[seed] != novels[novel]
        cell, seed, novel = cell[other], seed[other], novel[other]
        x = np.where(x[cell] > 0, x[cell], np.nan)
        yield seed, novel, raters[cell] > 0, xy[cell] / (100.0 * x) * np.log(x / 100.0), shared[cell] > 0, np.where(shared[cell] > 0, tag[cell], np.nan)


def _highest(group: np.ndarray, value: np.ndarray, item: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of the ``wanted[group]`` highest values of each group: of equal ones those of lower items, and NaN last. ``group`` ascends."""
    value, place = -np.round(value, 9), np.arange(len(group))
    most = int(wanted[group].max(initial=1))
    start = np.flatnonzero(np.diff(group, prepend=-1))
    size = np.diff(start, append=len(group))
    if (size <= wanted[group[start]]).all():
        return place
    if (size > 4 * most).any():
        # A group is cut into as many parts as it has places. What comes after the best of every part has no place.
        parts = np.where(size > 4 * most, most, 1)
        end = np.cumsum(parts)
        part = np.arange(end[-1]) - np.repeat(end - parts, parts)
        bound = np.repeat(start, parts) + np.repeat(size, parts) * part // np.repeat(parts, parts)
        last = np.maximum.reduceat(np.minimum.reduceat(np.where(np.isnan(value), np.inf, value), bound), end - parts)
        place = np.flatnonzero(~(value > np.repeat(np.where(parts > 1, last, np.inf), size)))
    place = place[np.lexsort((item[place], value[place], group[place]))]
    own = group[place]
    return place[np.arange(len(own)) - np.searchsorted(own, own) < wanted[own]]


def _maxima(seeds: pa.Table, others: pa.Table) -> pa.Table:
    seed_ids, novels = (np.unique(t["novel_id"].to_numpy()) for t in (seeds, others))
    best = np.full((2, len(seed_ids)), -np.inf)
    both = np.zeros(len(seed_ids), np.int64)
    for seed, _, voted, vote, tagged, tag in _scored(seeds, others, seed_ids, novels):
        if len(seed):
            first = np.flatnonzero(np.diff(seed, prepend=-1))
            for kind, score in enumerate((vote, tag)):
                best[kind, seed[first]] = np.maximum.reduceat(np.where(np.isnan(score), -np.inf, score), first)
            both += np.bincount(seed[voted & tagged], minlength=len(both))
    vote, tag = (pa.array(b, mask=np.isneginf(b)) for b in best)
    return pa.table({"seed_id": seed_ids, "best_vote": vote, "best_tag": tag, "candidates": both})


def _best(seeds: pa.Table, others: pa.Table, only_shown: bool, vote_percents: tuple[int, ...] = ()) -> pa.Table:
    """The best candidates of each seed, for the usual blend or for each share of ratings in ``vote_percents``."""
    seed_ids, novels = (np.unique(t["novel_id"].to_numpy()) for t in (seeds, others))
    limit = seeds.filter(pa.array(seeds["kind"].to_numpy() == LIMIT))
    place = np.searchsorted(seed_ids, limit["novel_id"].to_numpy())
    wanted, parts = np.zeros(len(seed_ids), np.int64), np.full((2, len(seed_ids)), np.nan)
    wanted[place] = limit["feature"].to_numpy()
    parts[:, place] = [limit[c].to_numpy() for c in ("total", "rows")]
    parts[parts == 0] = np.nan
    marked = others["novel_id"].to_numpy()[others["kind"].to_numpy() == SHOWN]
    shown = np.isin(novels, marked) if only_shown else np.ones(len(novels), bool)
    weights = [(p / 100, 1 - p / 100) for p in vote_percents] or [(VOTE_WEIGHT, TAG_WEIGHT)]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
    for seed, novel, voted, vote, tagged, tag in _scored(seeds, others, seed_ids, novels):
        both = np.flatnonzero(voted & tagged & shown[novel])
        seed, novel = seed[both], novel[both]
        vote, tag = vote[both] / parts[0, seed], tag[both] / parts[1, seed]
        for k, (vote_weight, tag_weight) in enumerate(weights):
            strength = vote_weight * vote + tag_weight * tag
            best = _highest(seed, strength, novel, wanted)
            found.append((seed_ids[seed[best]], novels[novel[best]], strength[best], np.full(len(best), vote_percents[k] if vote_percents else 0)))
    seed, novel, strength, percent = (np.concatenate(c) for c in zip(*found))
    columns = {"seed_id": seed, "novel_id": novel, "strength": pa.array(strength, mask=np.isnan(strength))}
    return pa.table(columns | ({"vote_percent": percent} if vote_percents else {}))


def _best_unlisted(members: pa.Table, strengths: pa.Table, n: int) -> pa.Table:
    """The ``n`` novels with the highest summed strengths for each member (``novel_id`` of the first table) that they haven't listed."""
    member_ids, novels = (np.unique(t["novel_id"].to_numpy()) for t in (members, strengths))
    width = len(novels)
    listed = members.filter(pa.array(members["kind"].to_numpy() == LISTED))
    novel = np.searchsorted(novels, listed["feature"].to_numpy())
    known = np.flatnonzero(novel < width)
    known = known[novels[novel[known]] == listed["feature"].to_numpy()[known]]
    listed = np.unique(np.searchsorted(member_ids, listed["novel_id"].to_numpy()[known]) * width + novel[known])
    kind, wanted = _Kind(members, strengths, RATING, member_ids, novels), np.full(len(member_ids), n)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for low, high, cells, place in _steps([kind], len(member_ids), width):
        count, score = kind.sums(low, high, width, cells, place, False)
        own = listed[slice(*np.searchsorted(listed, [low * width, high * width]))] - low * width
        if cells is not None:
            own = np.flatnonzero(np.isin(cells, own, assume_unique=True))
        count[own] = 0
        cell = np.flatnonzero(count)
        pair, score = cell if cells is None else cells[cell], score[cell]
        member, novel = pair // width + low, pair % width
        best = _highest(member, score, novel, wanted)
        found.append((member_ids[member[best]], novels[novel[best]], score[best]))
    return pa.table(dict(zip(BEST.names, (np.concatenate(c) for c in zip(*found)))))


def _most_alike(sets: pa.Table, others: pa.Table, n: int) -> pa.Table:
    """The ``n`` sets of features with the highest Jaccard similarity to each set, itself included."""
    set_ids, other_ids = (np.unique(t["novel_id"].to_numpy()) for t in (sets, others))
    own, other = (np.bincount(np.searchsorted(ids, t["novel_id"].to_numpy())) for ids, t in ((set_ids, sets), (other_ids, others)))
    kind, wanted, width = _Kind(sets, others, TAG, set_ids, other_ids), np.full(len(set_ids), n), len(other_ids)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for low, high, cells, place in _steps([kind], len(set_ids), width):
        both = kind.sums(low, high, width, cells, place, False)[0]
        cell = np.flatnonzero(both)
        pair, both = cell if cells is None else cells[cell], both[cell]
        a, b = pair // width + low, pair % width
        similarity = both / (own[a] + other[b] - both)
        best = _highest(a, similarity, b, wanted)
        found.append((set_ids[a[best]], other_ids[b[best]], similarity[best]))
    return pa.table(dict(zip(BEST.names, (np.concatenate(c) for c in zip(*found)))))


def _block(key: str, count: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def _columns(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {'long' if field.type == pa.int64() else 'double'}" for field in schema)


def _among_blocks(rows: DataFrame, blocks: int, compare, schema: pa.Schema) -> DataFrame:
    """``compare`` applied to every pair of blocks of one table, in both orders.

    Two blocks meet once for both orders, which halves the rows that are shuffled.
    """

    def dealt(own: str, other: str, first: F.Column, last: F.Column) -> DataFrame:
        # Columns of their own for each side, as both come from one table.
        return rows.select(*[F.col(c).alias(c) for c in rows.columns], _block("novel_id", blocks).alias(own)).withColumn(other, F.explode(F.sequence(first, last)))

    def compared(key: tuple[pa.Scalar, ...], one: pa.Table, two: pa.Table) -> pa.Table:
        if not len(one) or not len(two):
            return schema.empty_table()
        i, j = (part.as_py() for part in key)
        return compare(one, two) if i == j else pa.concat_tables([compare(one, two).cast(schema), compare(two, one).cast(schema)])

    left, right = dealt("i", "j", F.col("i"), F.lit(blocks - 1)), dealt("j", "i", F.lit(0), F.col("j"))
    return left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(compared, _columns(schema))


def _by_blocks(seeds: DataFrame, others: DataFrame, seed_blocks: int, blocks: int, compare, schema: pa.Schema, listed: DataFrame | None = None) -> DataFrame:
    """``compare`` applied to every pair of a block of seeds and a block of candidates.

    Rows of ``listed`` belong to one seed and one candidate, their ``feature``, and go only where these two meet.
    """

    def dealt(rows: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        # Columns of their own for each side, as both can come from one table.
        return rows.select(*[F.col(c).alias(c) for c in rows.columns], _block("novel_id", count).alias(own), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def compared(own: pa.Table, other: pa.Table) -> pa.Table:
        return compare(own, other) if len(own) and len(other) else schema.empty_table()

    left = dealt(seeds, "i", seed_blocks, "j", blocks)
    if listed is not None:
        left = left.unionByName(listed.withColumns({"i": _block("novel_id", seed_blocks), "j": _block("feature", blocks)}))
    return left.groupBy("i", "j").cogroup(dealt(others, "j", blocks, "i", seed_blocks).groupBy("i", "j")).applyInArrow(compared, _columns(schema))


def _blocks(rows: int) -> int:
    return max(1, int(np.ceil(np.sqrt(rows / BLOCK_ROWS))), min(FEW, rows // SMALL_ROWS))


def _prepared(ratings: DataFrame, weights: DataFrame, seeds: DataFrame | None) -> tuple[DataFrame, DataFrame, int, int]:
    others = save(_profiles(ratings, weights), "profiles")
    own = others if seeds is None else save(restrict_to_seeds(others, "novel_id", seeds), "seed-profiles")
    return own, others, *(_blocks(rows.count()) for rows in (own, others))


def _seed_maxima(own: DataFrame, others: DataFrame, seed_blocks: int, blocks: int) -> DataFrame:
    found = _among_blocks(own, blocks, _maxima, MAXIMA) if own is others else _by_blocks(own, others, seed_blocks, blocks, _maxima, MAXIMA)
    return found.groupBy("seed_id").agg(F.max("best_vote").alias("best_vote"), F.max("best_tag").alias("best_tag"), F.sum("candidates").alias("candidates"))


def candidate_counts(ratings: DataFrame, weights: DataFrame) -> DataFrame:
    """(seed_id, candidates): for every novel, how many others have both a vote score and a tag score with it; none is left out."""
    return _seed_maxima(*_prepared(ratings, weights, None)).where("candidates > 0").select("seed_id", "candidates")


def _ranked_in_blocks(
    ratings: DataFrame, weights: DataFrame, seeds: DataFrame | None, n: int, shown: DataFrame | None = None, vote_percents: tuple[int, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """The best candidates of each seed from every block, and the rows with each seed's limit."""
    own, others, *blocks = _prepared(ratings, weights, seeds)
    every = own is others
    limits = _seed_maxima(own, others, *blocks).where("candidates > 0")
    wanted = F.lit(n)
    if seeds is not None and "n" in seeds.columns:
        limits, wanted = limits.join(seeds.groupBy("seed_id").agg(F.max("n").alias("n")), "seed_id"), F.col("n")
    limits = save(limits.select(F.col("seed_id").alias("novel_id"), F.lit(LIMIT).alias("kind"), wanted.cast("long").alias("feature"), F.col("best_vote").alias("total"), F.col("best_tag").alias("rows")), "seed-maxima")
    if shown is not None:
        marks = shown.where("novel_id IS NOT NULL").select("novel_id", F.lit(SHOWN).alias("kind")).distinct()
        others = others.unionByName(marks, allowMissingColumns=True)
    rank = partial(_best, only_shown=shown is not None, vote_percents=vote_percents)
    schema = BLENDS if vote_percents else BEST
    if every:
        return _among_blocks(others.unionByName(limits), blocks[1], rank, schema), limits
    return _by_blocks(own.unionByName(limits), others, *blocks, rank, schema), limits


def strongest_candidates(ratings: DataFrame, weights: DataFrame, seeds: DataFrame | None, n: int = DEFAULT_N, shown: DataFrame | None = None) -> DataFrame:
    """(seed_id, rank, novel_id, strength): what ``scoring.top_recommendations`` returns, for large sets of seeds.

    ``seeds`` may have a column ``n`` with a number of candidates for each seed. Only novels in ``shown`` (novel_id) are ranked,
    if given; the others still count for the maxima.
    """
    best, limits = _ranked_in_blocks(ratings, weights, seeds, n, shown)
    if seeds is None or "n" not in seeds.columns:
        return top_n(best, n).select("seed_id", "rank", "novel_id", "strength")
    ranked = top_n(best, ALL).join(limits.select(F.col("novel_id").alias("seed_id"), F.col("feature").alias("_n")), "seed_id")
    return ranked.where("rank <= _n").select("seed_id", "rank", "novel_id", "strength")


def blended_candidates(ratings: DataFrame, weights: DataFrame, seeds: DataFrame, vote_percents: tuple[int, ...], n: int = DEFAULT_N) -> DataFrame:
    """(seed_id, vote_percent, rank, novel_id, strength): the ``n`` strongest candidates for each share of ratings in the blend."""
    best, _ = _ranked_in_blocks(ratings, weights, seeds.select("seed_id"), n, vote_percents=vote_percents)
    return top_n(best, n, by=["seed_id", "vote_percent"]).select("seed_id", "vote_percent", "rank", "novel_id", "strength")


def strongest_for_members(ratings: DataFrame, weights: DataFrame, votes: DataFrame, listed: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """(member_id, rank, novel_id, score): the ``n`` novels with the highest sums of strengths from the novels a member voted on.

    ``votes`` (member_id, seed_id, w) weighs those novels; those in ``listed`` (member_id, novel_id) are left out. The strengths of all
    pairs are written once, and met by the votes in blocks, so that only each block's best are shuffled.
    """
    votes = save(votes.select(F.col("member_id").alias("novel_id"), F.lit(RATING).alias("kind"), F.col("seed_id").alias("feature"), F.col("w").alias("total"), F.lit(1.0).alias("rows")), "member-votes")
    asked = votes.select(F.col("feature").alias("seed_id")).distinct()
    pairs = _ranked_in_blocks(ratings, weights, asked, ALL)[0].where("strength IS NOT NULL")
    pairs = save(pairs.select("novel_id", F.lit(RATING).alias("kind"), F.col("seed_id").alias("feature"), F.col("strength").alias("total"), F.lit(1.0).alias("rows")), "strengths")
    own = listed.select(F.col("member_id").alias("novel_id"), F.lit(LISTED).alias("kind"), F.col("novel_id").alias("feature"), F.lit(0.0).alias("total"), F.lit(0.0).alias("rows"))
    # Strengths are many more than votes, so they are cut finer.
    member_blocks, blocks = (max(least, -(-rows.count() // (4 * BLOCK_ROWS))) for rows, least in ((votes, 1), (pairs, FEW * FEW)))
    best = _by_blocks(votes, pairs, member_blocks, blocks, partial(_best_unlisted, n=n), BEST, own)
    return top_n(best.withColumnsRenamed({"seed_id": "member_id", "strength": "score"}), n, score="score", by="member_id").select("member_id", "rank", "novel_id", "score")


def most_alike(sets: DataFrame, n: int) -> DataFrame:
    """(set_id, other_id, similarity): the ``n`` sets (set_id, tag_id) with the highest Jaccard similarity to each, itself included."""
    rows = save(sets.select(F.col("set_id").alias("novel_id"), F.lit(TAG).alias("kind"), F.col("tag_id").alias("feature"), F.lit(1.0).alias("total"), F.lit(1.0).alias("rows")), "sets")
    blocks = _blocks(rows.count())
    best = _among_blocks(rows, blocks, partial(_most_alike, n=n), BEST)
    best = best.withColumnsRenamed({"seed_id": "set_id", "novel_id": "other_id", "strength": "similarity"})
    return top_n(best, n, score="similarity", by="set_id", item="other_id").drop("rank")
