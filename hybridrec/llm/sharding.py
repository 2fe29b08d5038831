"""Order rows along a Hilbert curve through several metadata columns and cut the order into shards.

Rows that are close in all columns at once end up in the same shard, so a filter
on any of the columns skips most files.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from hybridrec.sources.catalog import read_table

from .tables import free_name, parts, save

# Rows ranked by one task at a time, about.
RUN_ROWS = 100_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with integer coordinates below ``2**bits``.

    ``cells`` has a row per point and a column per dimension. From the highest bit
    down, each coordinate's bit reflects or swaps the lower bits of the first
    coordinate's axis, which undoes the turns of the curve; a Gray code of what
    remains numbers the cells.
    """
    x = cells.astype(np.int64).T.copy()
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for axis in x:
            turned = (axis >> b) & 1 == 1
            swap = (x[0] ^ axis) & low
            x[0] ^= np.where(turned, low, swap)
            axis ^= np.where(turned, 0, swap)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | ((axis >> b) & 1)
    return index


def text_order(column: str) -> Column:
    """A dimension that orders rows by a column's whole texts."""
    return F.col(column).cast("string")


def text_cells(rows: DataFrame, text: Column, bits: int) -> list[tuple[str, int]]:
    """The first text of each cell and the cell's number, in order.

    A text's cell is where the middle of its rows lies among all rows in the order
    of texts, so a frequent text has a cell of its own. Distinct texts are counted
    and sorted in Spark; a count per range and a text per cell are collected.
    """
    counts = rows.select(text.alias("text")).where("text is not null").groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    counts = save(counts.repartitionByRange(parts(rows.sparkSession), "text").withColumn("range", F.spark_partition_id()), "texts")
    starts, total = [], 0
    for r in counts.groupBy("range").agg(F.sum("n").alias("n")).orderBy("range").collect():
        starts.append((r["range"], total))
        total += r["n"]
    base = F.broadcast(rows.sparkSession.createDataFrame(starts, "range int, base long"))
    upto = F.sum("n").over(Window.partitionBy("range").orderBy("text"))
    middle = F.col("base") + F.col("upto") - F.col("n") / 2
    cell = F.floor(middle * (1 << bits) / max(total, 1)).cast("int")
    found = counts.withColumn("upto", upto).join(base, "range").groupBy(cell.alias("cell")).agg(F.min("text").alias("text"))
    return [(r["text"], r["cell"]) for r in found.orderBy("cell").collect()]


def with_curve_index(rows: DataFrame, dimensions: dict[str, Column], name: str, bits: int = 4) -> DataFrame:
    """Add the Hilbert index of each row's cell; a dimension is cut at its quantiles, and null lies in the first cell."""
    cuts = np.linspace(0, 1, (1 << bits) + 1)[1:-1].tolist()
    kinds = [f.dataType for f in rows.select(*dimensions.values()).schema]
    numbers = [F.percentile_approx(c.cast("double"), cuts).alias(f"d{i}") for i, c in enumerate(dimensions.values()) if not isinstance(kinds[i], StringType)]
    found = rows.agg(*numbers).first() if numbers else None
    cells = []
    for i, c in enumerate(dimensions.values()):
        if isinstance(kinds[i], StringType):
            level = F.lit(0)
            for text, number in text_cells(rows, c, bits):
                level = F.when(c >= text, number).otherwise(level)
            cells.append(level.cast("long"))
            continue
        level, own = F.lit(0), sorted(set(found[f"d{i}"] or []))
        for at in own:
            level = level + F.coalesce((c.cast("double") > at).cast("int"), F.lit(0))
        # Few distinct values are spread over the whole axis, so that each dimension weighs the same.
        cells.append(F.floor(level * ((1 << bits) - 1) / max(1, len(own))))

    @F.arrow_udf(LongType())
    def index(*columns: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.stack([x.to_numpy() for x in columns], axis=1), bits))

    return rows.withColumn(name, index(*cells))


def shard(rows: DataFrame, dimensions: dict[str, Column], key: str, shards: int, bits: int = 4) -> DataFrame:
    """The rows with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    Row counts of shards differ by one at most. Rows of one cell are ordered by a
    hash of ``key``. Exact ranks come from counts of small runs of the order, so no task sorts
    a whole cell, however many rows share it. An existing ``shard`` or ``slot``
    column is replaced.
    """
    rows = rows.drop("shard", "slot")
    cell, run, rank = (free_name(rows, x) for x in ("cell", "run", "rank"))
    rows = save(with_curve_index(rows, dimensions, cell, bits), "curve")
    sizes = rows.groupBy(cell).count()
    wide = sizes.select(cell, F.ceil(F.col("count") / RUN_ROWS).cast("long").alias(run))
    # At most 2**(bits * dimensions) rows; adaptive execution decides how to join them.
    rows = rows.join(wide, cell).withColumn(run, F.pmod(F.xxhash64(key), F.col(run)))
    counts = rows.groupBy(cell, run).count().orderBy(cell, run).collect()
    total = sum(r["count"] for r in counts)
    starts, at = [], 0
    for r in counts:
        starts.append((r[cell], r[run], at))
        at += r["count"]
    base = rows.sparkSession.createDataFrame(starts, f"`{cell}` long, `{run}` long, `{rank}` long")
    others = [F.hash(F.col(f"`{c}`")) for c, kind in rows.dtypes if c not in (cell, run) and "map" not in kind and "variant" not in kind]
    within = F.row_number().over(Window.partitionBy(cell, run).orderBy(F.xxhash64(key), key, *others)) - 1
    ranked = rows.withColumn("slot", within).join(base, [cell, run]).withColumn(rank, F.col(rank) + F.col("slot"))
    number = F.expr(f"(`{rank}` * {shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", number.cast("int")).withColumn("slot", F.col(rank) - first).drop(cell, run, rank)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=<n>`` per shard, rows in slot order, files bounded to about a million rows."""
    n = sharded.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = sharded.repartitionByRange(int(n), "shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.option("maxRecordsPerFile", 1_000_000).partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, path: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, ordered by language, source and size; shards hold equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, path, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    dimensions = {"lang": text_order("lang"), "source": text_order("source"), "size": F.col("size")}
    return shard(docs, dimensions, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
