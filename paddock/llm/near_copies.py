"""Near-copies of documents: an exact Jaccard join on word n-grams.

Texts with the same n-gram set are one item.  An item is a point: its n-grams hashed into
groups and counted.  Two sets share at most the sum of the smaller counts, so a tree of
boxes over the points (each with its largest counts) finds every partner that can reach
the threshold, and the sets of those are compared.

Random text lies too evenly for boxes to cut the whole corpus into small parts.  So items
meet first where one of ``BANDS`` triples of minimum hashes agrees; a pair at the
threshold agrees nowhere with a chance of about one in ten billion.  The tree then joins
points there into regions, and each region's sets are compared through a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.llm.components import Forest, connected_components
from paddock.llm.shared import meeting_places, mixed, signed, slices, stored, utf8, whole_groups

BANDS = 24
ROWS = 3
LEAF = 32
REGION_SHINGLES = 1 << 20
FACTORS = np.random.default_rng(5).integers(1, 1 << 63, (BANDS * ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; a shorter text is one n-gram.

    Words are what ASCII white space parts, with A-Z in lower case.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(size, len(words))
    total = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        total = mixed(total ^ h[k:len(h) - n + 1 + k])
    return np.unique(total)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the minimum n-grams under several orders, three by three."""
    low = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        low = np.minimum(low, (hashes[at:at + 4096] * FACTORS).min(1))
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = mixed(key ^ low[k::ROWS])
    return key


def group_counts(hashes: np.ndarray) -> np.ndarray:
    """How many n-grams fall into each group; there are about eight n-grams to a group."""
    bits = min(12, max(4, (len(hashes) // 8).bit_length()))
    return np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)


def alike_counts(counts: list[np.ndarray]) -> np.ndarray:
    """Points in one space: neighbouring groups are joined until all have as many."""
    least = min(map(len, counts))
    return np.stack([c.reshape(least, -1).sum(1) for c in counts])


class CountTree:
    """Points packed into boxes of up to ``LEAF`` points, and these into boxes again."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int) -> None:
        self.points, self.sizes, self.percent = points, sizes, percent
        leaves, parts = [], [np.arange(len(points))]
        while parts:
            part = parts.pop()
            if len(part) <= LEAF:
                leaves.append(part)
                continue
            wide = np.ptp(points[part], 0) / (points[part].mean(0) + 1)
            by = sizes[part] if np.ptp(sizes[part]) > 0.1 * sizes[part].mean() else points[part, wide.argmax()]
            part = part[np.argsort(by, kind="stable")]
            parts += [part[len(part) // 2:], part[:len(part) // 2]]
        self.levels, members = [], leaves
        top, low, high = (np.stack([f(a[m], 0) for m in members]) for f, a in ((np.max, points), (np.min, sizes), (np.max, sizes)))
        self.levels.append((top, low, high, members))
        while len(top) > LEAF:
            members = [np.arange(a, min(a + LEAF, len(top))) for a in range(0, len(top), LEAF)]
            top, low, high = (np.stack([f(a[m], 0) for m in members]) for f, a in ((np.max, top), (np.min, low), (np.max, high)))
            self.levels.append((top, low, high, members))

    def possible(self, shared: np.ndarray, size: int, other: np.ndarray) -> np.ndarray:
        """Whether sets of these sizes that share at most ``shared`` can be similar enough."""
        return (100 + self.percent) * shared >= self.percent * (size + other)

    def search(self, i: int, open_: np.ndarray) -> np.ndarray:
        """The points still open that may be linked with point ``i``."""
        point, size = self.points[i], int(self.sizes[i])
        boxes = np.arange(len(self.levels[-1][0]))
        for top, low, high, members in reversed(self.levels):
            near = np.minimum(top[boxes], point).sum(1)
            fits = self.possible(np.minimum(near, high[boxes]), size, low[boxes])
            boxes = np.concatenate([members[b] for b in boxes[fits]] or [boxes[:0]])
        found = boxes[open_[boxes]]
        return found[self.possible(np.minimum(self.points[found], point).sum(1), size, self.sizes[found])]


def link_similar(forest: Forest, ids: list[int], points: np.ndarray, sizes: np.ndarray, percent: int,
                 sets: list[np.ndarray] | None = None) -> None:
    """Link what is connected by similar pairs; each point is searched once, among those not yet reached.

    Without ``sets`` every pair that the counts allow is linked.
    """
    tree, waiting = CountTree(points, sizes, percent), np.ones(len(ids), bool)
    for seed in range(len(ids)):
        if not waiting[seed]:
            continue
        waiting[seed], stack = False, [seed]
        while stack:
            i = stack.pop()
            found = tree.search(i, waiting)
            if sets is not None and len(found):
                own, others = sets[i], np.concatenate([sets[j] for j in found])
                at = np.minimum(np.searchsorted(own, others), len(own) - 1)
                shared = np.add.reduceat((own[at] == others).astype(np.int64), np.cumsum(sizes[found]) - sizes[found])
                found = found[100 * shared >= percent * (sizes[i] + sizes[found] - shared)]
            waiting[found] = False
            for j in found.tolist():
                forest.link(ids[i], ids[j])
                stack.append(j)


def _linked(percent: int, exact: bool):
    """For rows sorted by place: a spanning forest of the links within each place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        for rows in whole_groups(batches, "place", 4 << 20):
            place, ids, sizes = rows.column("place").to_numpy(), rows.column("id").to_pylist(), rows.column("n").to_numpy()
            data = [x.as_buffer() for x in rows.column("data")]  # views, not copies
            cuts = [0, *(np.flatnonzero(place[1:] != place[:-1]) + 1).tolist(), len(place)]
            for a, b in zip(cuts, cuts[1:]):
                if b - a < 2 or len({forest.root(i) for i in ids[a:b]}) == 1:
                    continue
                sets = [np.frombuffer(x, np.uint64) for x in data[a:b]] if exact else None
                counts = list(map(group_counts, sets)) if exact else [np.frombuffer(x, np.uint16).astype(np.int64) for x in data[a:b]]
                link_similar(forest, ids[a:b], alike_counts(counts), sizes[a:b], percent, sets)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in forest.edges()], names=["a", "b"])
    return run


def near_copies(docs: DataFrame, doc: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc, n_shingles, component_id)``: the smallest key that a document is linked with.

    Documents link when their sets of ``size``-word n-grams share ``percent`` % of their
    union or more.  ``doc`` is a unique long.  Texts that are null or without words have no
    n-grams and no links.
    """
    rows = docs.select(F.col(doc).alias("id"), F.col(text).alias("text"))

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [shingles(t, size) for t in utf8(batch.column("text"))]
            keys = np.concatenate([band_keys(s) for s in sets])
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([mixed(s, 0xA24BAED4963EE407).sum(dtype=np.uint64).tobytes() + mixed(s).sum(dtype=np.uint64).tobytes() for s in sets]),
                pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, signed(keys)),
                pa.array([np.minimum(group_counts(s), 65535).astype(np.uint16).tobytes() for s in sets])],
                names=["id", "n", "content", "keys", "data"])

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [shingles(t, size) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("region"), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets])], names=["id", "region", "n", "data"])

    profile = stored(rows.mapInArrow(profiles, "id long, n long, content binary, keys array<long>, data binary"))
    first = profile.where("n > 0").groupBy("content", "n").agg(F.min("id").alias("id"))
    items = profile.join(first.select("id"), "id", "left_semi")
    entries = items.select("id", F.explode("keys").alias("key"))
    places = meeting_places(entries, "key", "id", F.lit(1), 1 << 14).select("id", "place")
    edges = (places.join(items.select("id", "n", "data"), "id").repartition("place").sortWithinPartitions("place")
             .mapInArrow(_linked(percent, False), "a long, b long"))
    regions = connected_components(edges).select("id", F.col("component").alias("region"))
    sets = stored(rows.join(regions, "id").mapInArrow(sets_of, "id long, region long, n long, data binary"))
    places = meeting_places(sets, "region", "id", F.col("n"), REGION_SHINGLES).select("place", "id", "n", "data")
    edges = places.repartition("place").sortWithinPartitions("place").mapInArrow(_linked(percent, True), "a long, b long")
    classes = first.join(connected_components(edges), "id", "left").select(
        "content", "n", F.coalesce("component", "id").alias("component_id"))
    return profile.select("id", "n", "content").join(classes, ["content", "n"], "left").select(
        F.col("id").alias(doc), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_near_copies(docs: DataFrame, doc: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The documents that come first in their group of near-copies, with all their columns."""
    later = near_copies(docs, doc, text, size, percent).where(F.col(doc) != F.col("component_id")).select(doc)
    return docs.join(later, doc, "left_anti").select(docs.columns)


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share 85 % of their 4-word n-grams, directly or through others."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), size=4, percent=85)
