"""What the text operators share: intermediate tables, Arrow batches in small slices, 64-bit mixing."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from paddock.session import work_root

SLICE_BYTES = 1 << 20


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage, so a lost executor costs no recomputation of what came before,
    and lets several consumers read one result.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``, or one row if that is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
        for at, end in zip(cuts, cuts[1:]):
            yield batch.slice(at, end - at)


def utf8(column: pa.Array) -> list[bytes | None]:
    """A string column as UTF-8 bytes, without decoding."""
    return column.cast(pa.binary()).to_pylist()


def mixed(x: np.ndarray, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """Spread 64-bit values evenly; another odd ``factor`` gives another function."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(factor)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's long."""
    return x.view(np.int64)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``key`` in batches of about ``size`` bytes that never part equal keys."""
    held, held_size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        held_size += batch.nbytes
        if held_size < size:
            continue
        rows = pa.concat_batches(held)
        keys = rows.column(key).to_numpy()
        whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        held, held_size = [rows.slice(whole)], rows.slice(whole).nbytes
        if whole:
            yield rows.slice(0, whole)
    if held:
        yield pa.concat_batches(held)


def meeting_places(rows: DataFrame, key: str, item: str, weight: Column, limit: int) -> DataFrame:
    """Deal items that share a ``key`` so that every two of them meet in some ``place``.

    A key whose items weigh up to ``limit`` is one place.  A heavier one is split into
    blocks, and each two blocks are a place, so no task holds more than about twice the
    limit.  Items alone under their key are dropped.  Adds ``place``, the item's ``block``
    and ``same``, whether the place is a block with itself.
    """
    totals = (rows.groupBy(key).agg(F.count("*").alias("_items"), F.sum(weight).alias("_weight")).where("_items > 1")
              .select(key, F.ceil(F.col("_weight") / limit).cast("int").alias("_blocks")))
    rows = rows.join(totals, key).withColumn("block", F.pmod(F.xxhash64(item), "_blocks").cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    place = F.xxhash64(key, F.least("block", "_other"), F.greatest("block", "_other"))
    return rows.withColumns({"place": place, "same": F.col("block") == F.col("_other")}).drop("_blocks", "_other")
