"""Connected components of links between rows, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paddock.llm.shared import stored


class Forest:
    """Union-find over ids met in one task; it keeps a spanning forest instead of all links."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    def link(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def edges(self) -> tuple[list[int], list[int]]:
        """One link from every id to the smallest id it is connected with."""
        pairs = [(x, r) for x in list(self.parent) if (r := self.root(x)) != x]
        return [x for x, _ in pairs], [r for _, r in pairs]


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` of long ids -> ``(id, component)``: the smallest id reachable from each id.

    Alternates two steps until nothing changes: every node points its larger neighbours,
    then its smaller ones, at the smallest neighbour.  The number of steps grows with the
    logarithm of the longest chain; no component is ever gathered in one place.
    Null ids and links of an id with itself are ignored, repeated links count once.
    """
    edges = stored(edges.where("a <> b")
                   .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while (new := _state(edges)) != state:
        state = new
        if not state[0]:
            break
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))))
        edges = stored(small.distinct())
    members = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
