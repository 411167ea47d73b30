"""Near-duplicate embeddings by Euclidean p-stable hashing.

Unit vectors are projected on random directions and the projections cut into steps;
vectors that agree in all steps of one table share a bucket and are compared exactly.
Steps and tables follow from the number of vectors, so that the compared pairs grow about as
the vectors do; for two vectors at the threshold all tables together miss about one pair in a
million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.llm.components import Forest, connected_components
from paddock.llm.shared import meeting_places, mixed, signed, stored, whole_groups

SIMILARITY = 0.98
MISSED = 1e-6  # share of pairs at the threshold that meet in no table
RARITY = 1.25  # n vectors at right angles share a bucket with chance n ** -RARITY; over 1, as some unrelated ones are closer
BLOCK = 2048
HASHED_ROWS = 512


class Tables(NamedTuple):
    count: int
    steps: int
    width: float


def agreement(distance: float, width: float) -> float:
    """The chance that two vectors ``distance`` apart fall into one step of a random direction."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * -math.expm1(-r * r / 2)


def plan_tables(vectors: int, similarity: float = SIMILARITY) -> Tables:
    """The fewest tables that keep buckets small and find pairs at ``similarity``."""
    near, plans = max(math.sqrt(2 - 2 * similarity), 1e-6), []
    for steps in range(1, 49):
        rare, low, high = max(vectors, 2) ** (-RARITY / steps), 1e-6, 1e3
        for _ in range(60):  # the width at which right-angled vectors agree in all steps that rarely
            width = math.sqrt(low * high)
            low, high = (width, high) if agreement(math.sqrt(2), width) < rare else (low, width)
        count = math.log(MISSED) / math.log1p(-min(agreement(near, low) ** steps, 1 - 1e-9))
        plans.append(Tables(math.ceil(count), steps, low))
    return min(plans)


def bucket_keys(units: np.ndarray, tables: Tables, seed: int = 11) -> np.ndarray:
    """One key for each vector and table."""
    rng = np.random.default_rng(seed)
    columns = tables.count * tables.steps
    lines = rng.standard_normal((units.shape[1], columns)) / tables.width
    steps = np.floor(units @ lines + rng.uniform(0, 1, columns)).astype(np.int64)
    steps = steps.view(np.uint64).reshape(len(units), tables.count, tables.steps)
    key = np.tile(np.arange(tables.count, dtype=np.uint64), (len(units), 1))
    for k in range(tables.steps):
        key = mixed(key ^ mixed(steps[:, :, k] + np.uint64(k + 1)))
    return key


def _units(tables: Tables):
    """Unit vectors and bucket keys of the vectors that can link with others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, HASHED_ROWS) for b in batches for at in range(0, b.num_rows, HASHED_ROWS)):
            rows = {}
            for i, vector in enumerate(batch.column("vector").to_pylist()):
                if vector and None not in vector:
                    vector = np.array(vector, np.float64)
                    top = np.abs(vector).max()
                    if np.isfinite(top) and top > 0:
                        vector /= top
                        rows.setdefault(len(vector), []).append((i, vector / np.sqrt(vector @ vector)))
            for group in rows.values():
                units, at = np.stack([u for _, u in group]), pa.array([i for i, _ in group])
                keys = signed(bucket_keys(units, tables))
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).take(at) for c in ("id", "copies", "label")), pa.array([u.tobytes() for u in units]),
                    pa.ListArray.from_arrays(np.arange(len(units) + 1, dtype=np.int32) * tables.count, keys.ravel())],
                    names=["id", "copies", "label", "unit", "keys"])
    return run


def _compared(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        for rows in whole_groups(batches, "place", 8 << 20):
            place, ids, copies, table, block = (rows.column(c).to_numpy() for c in ("place", "id", "copies", "table", "block"))
            same = rows.column("same").to_numpy(zero_copy_only=False)
            keys, units = np.array(rows.column("keys").to_pylist()), rows.column("unit").to_pylist()
            cuts = [0, *(np.flatnonzero(place[1:] != place[:-1]) + 1).tolist(), len(place)]
            links = np.zeros(len(place), np.int64)
            for a, b in zip(cuts, cuts[1:]):
                if b - a < 2:
                    continue
                x = np.frombuffer(b"".join(units[a:b])).reshape(b - a, -1)
                near = x @ x.T >= similarity
                np.fill_diagonal(near, False)
                if not same[a]:  # pairs within a block are compared where it meets itself
                    near &= block[a:b, None] != block[None, a:b]
                if not near.any():
                    continue
                for t in range(table[a]):  # a pair counts in the first table that has it
                    near &= keys[a:b, t, None] != keys[None, a:b, t]
                links[a:b] = near @ copies[a:b]
                for i in np.flatnonzero(near.any(1)).tolist():
                    for j in np.flatnonzero(near[i, :i]).tolist() if i else ():
                        forest.link(int(ids[a + i]), int(ids[a + j]))
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found]),
                                              pa.nulls(len(found), pa.int64())], names=["id", "links", "other"])
        child, root = forest.edges()
        yield pa.RecordBatch.from_arrays([pa.array(child, pa.int64()), pa.nulls(len(child), pa.int64()),
                                          pa.array(root, pa.int64())], names=["id", "links", "other"])
    return run


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    similarity: float = SIMILARITY) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every vector.

    Vectors link when their labels are equal and their cosine is at least ``similarity``.
    Without a label, and for vectors that are null, empty, zero, or hold a null, infinite or
    NaN component, there are no links.  Vectors of different length never link.  Equal
    vectors are compared once and count as often as they occur.  ``key`` is a unique long.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    linkable = rows.where("label IS NOT NULL AND size(vector) > 0")
    content = F.sha2(F.concat_ws(",", F.transform("vector", lambda x: F.coalesce(x.cast("string"), F.lit("null")))), 256)
    linkable = stored(linkable.withColumn("content", content))
    classes = linkable.groupBy("label", "content").agg(F.min("key").alias("id"), F.count("*").alias("copies"))
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    units = stored(linkable.join(classes.select(F.col("id").alias("key"), "copies"), "key")
                   .select(F.col("key").alias("id"), "copies", "label", "vector")
                   .mapInArrow(_units(plan_tables(largest, similarity)), f"id long, copies long, label {dict(rows.dtypes)['label']}, unit binary, keys array<long>"))
    entries = units.select("id", "label", F.posexplode("keys").alias("table", "bucket"))
    entries = entries.select("id", "table", F.xxhash64("bucket", "label", "table").alias("bucket"))
    places = meeting_places(entries, "bucket", "id", F.lit(1), BLOCK).select("id", "table", "place", "block", "same")
    found = stored(places.join(units.drop("label"), "id").repartition("place").sortWithinPartitions("place")
                   .mapInArrow(_compared(similarity), "id long, links long, other long"))
    links = found.where("links IS NOT NULL").groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = (classes.join(units.select("id", F.lit(True).alias("valid")), "id").join(links, "id", "left").join(groups, "id", "left"))
    members = linkable.select("key", "label", "content").join(classes, ["label", "content"]).select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return (rows.select("key").join(members, "key", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def run_similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link near-equal embeddings of one label and keep the first of each group."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
