"""Shards of near-equal bytes by a histogram sort.

Rows are ordered by a hash of their text, then of their key, so equal texts are
neighbours.  Bytes and rows are counted exactly in coarse cells of that order; the cells
that hold a shard's boundary, or too much for one task, are counted again in finer cells
until every boundary is within the tolerance.  Then the rows are exchanged once, by cell, and
numbered within their shard from the counts.  Only cell counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from paddock.llm.shared import stored

SHARDS = 16
TOLERANCE = 0.01
CELL_BYTES = 128 << 20  # one task sorts a cell; a larger one is parted
DIGIT_BITS = 10
HASH_BITS = 60
DEPTHS = 2 * HASH_BITS // DIGIT_BITS


@dataclass
class Cells:
    """The final cells in order: where each starts, its shard and its first slot there."""
    starts: np.ndarray
    shard: np.ndarray
    slot: np.ndarray


def _digit(depth: int) -> Column:
    """Digit ``depth`` of a row's place: first the digits of the text's hash, then of the key's."""
    name, at = ("_text", depth) if depth < DEPTHS // 2 else ("_key", depth - DEPTHS // 2)
    return F.shiftright(F.col(name), HASH_BITS - DIGIT_BITS * (at + 1)).bitwiseAND((1 << DIGIT_BITS) - 1)


def _place(text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Places as 16 bytes that sort like (text hash, key hash)."""
    return np.stack([text, key], 1).astype(">u8").view("S16").ravel()


def measure(rows: DataFrame, shards: int, tolerance: float, cell_bytes: int = CELL_BYTES) -> Cells:
    """Refine the histogram of ``rows(_text, _key, size)`` until boundaries can be drawn."""
    digits = [F.col("parent"), _digit(0).alias("digit")]
    cells = {(0, 0, 0): None}  # (depth, text bits, key bits) -> (bytes, rows)
    active, done = [(0, 0, 0)], {}
    total = count = 0
    for depth in range(DEPTHS):
        spark, first = rows.sparkSession, depth == 0
        if first:
            near = rows.withColumn("parent", F.lit(0))
        else:
            half = min(depth, DEPTHS // 2) * DIGIT_BITS, max(0, depth - DEPTHS // 2) * DIGIT_BITS
            prefix = [F.shiftright(F.col(c), HASH_BITS - b) if b else F.lit(0).cast("long") for c, b in zip(("_text", "_key"), half)]
            listed = spark.createDataFrame([(a, b, i) for i, (_, a, b) in enumerate(active)], "a long, b long, parent int")
            near = rows.withColumns({"a": prefix[0], "b": prefix[1]}).join(F.broadcast(listed), ["a", "b"])
        counted = (near.groupBy("parent", _digit(depth).alias("digit"))
                   .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())
        for cell in active:
            cells.pop(cell)
        for r in counted:
            _, a, b = active[r["parent"]]
            a, b = (a << DIGIT_BITS | r["digit"], b) if depth < DEPTHS // 2 else (a, b << DIGIT_BITS | r["digit"])
            cells[depth + 1, a, b] = (r["size"], r["n"])
        if first:
            total, count = sum(s for s, _ in cells.values()), sum(n for _, n in cells.values())
        active, below = [], 0
        target = total / shards
        for cell in sorted(cells, key=_start):
            size, n = cells[cell]
            cut = int(below // target) != int((below + size) // target) if target else False
            heavy = size > cell_bytes or n > max(1000, 8 * count >> DIGIT_BITS)
            if cell[0] == depth + 1 and n > 1 and (heavy or cut and size > tolerance * target):
                active.append(cell)
            below += size
        if not active:
            break
    return _drawn(cells, total, shards)


def _start(cell: tuple[int, int, int]) -> tuple[int, int]:
    """The first place of a cell."""
    depth, a, b = cell
    used = min(depth, DEPTHS // 2) * DIGIT_BITS, max(0, depth - DEPTHS // 2) * DIGIT_BITS
    return a << HASH_BITS - used[0], b << HASH_BITS - used[1]


def _drawn(cells: dict, total: int, shards: int) -> Cells:
    """Give each cell the shard in which the middle of its bytes falls."""
    order = sorted(cells, key=_start)
    size, n = np.array([cells[c] for c in order], np.int64).reshape(-1, 2).T
    middle = np.cumsum(size) - size / 2
    shard = np.minimum((middle * shards // max(total, 1)).astype(np.int64), shards - 1)
    before = np.cumsum(n) - n
    first = np.searchsorted(shard, shard)  # the first cell of the same shard
    starts = np.array([_start(c) for c in order], np.int64).reshape(-1, 2)
    return Cells(_place(starts[:, 0], starts[:, 1]), shard, before - before[first] if len(order) else before)


def shard_by_bytes(rows: DataFrame, key: str, text: str = "text", shards: int = SHARDS,
                   tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``; sizes of shards differ by about ``tolerance`` or one row.

    A row's size is its text's UTF-8 bytes plus one; a null text has no bytes.  Slots number
    each shard's rows from 0 without gaps.  Equal texts stay together unless they hold more
    than the tolerance, or fall on a boundary that only a split can keep within it.  Rows
    that repeat in text and key are all kept.  Existing columns of the three names are replaced.  An empty table gives an empty result.
    """
    half = (1 << HASH_BITS) - 1
    rows = rows.drop("size", "shard", "slot").withColumns({
        "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1,
        "_text": F.xxhash64(text).bitwiseAND(half), "_key": F.xxhash64(key).bitwiseAND(half)})
    cells = measure(stored(rows.select("_text", "_key", "size")), shards, tolerance)

    @F.pandas_udf("int")
    def cell_of(text_hash: pd.Series, key_hash: pd.Series) -> pd.Series:
        place = _place(text_hash.to_numpy(), key_hash.to_numpy())
        return pd.Series(np.searchsorted(cells.starts, place, "right") - 1)

    spark = rows.sparkSession
    drawn = spark.createDataFrame(pd.DataFrame({"_cell": np.arange(len(cells.shard), dtype=np.int32),
                                                "shard": cells.shard.astype(np.int32), "_first": cells.slot}),
                                  "_cell int, shard int, _first long")
    order = Window.partitionBy("_cell").orderBy("_text", "_key", key)
    return (rows.withColumn("_cell", cell_of("_text", "_key")).join(F.broadcast(drawn), "_cell")
            .withColumn("slot", F.col("_first") + F.row_number().over(order) - 1)
            .drop("_cell", "_first", "_text", "_key"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder of Parquet files for each shard."""
    sharded.write.partitionBy("shard").parquet(path)


def run_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 16 shards of near-equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return shard_by_bytes(docs, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
