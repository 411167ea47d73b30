"""A Merkle manifest of a dataset: one digest for all, and a proof for every record.

The records of each group, in the order of their key, are the leaves of the group's tree;
the groups' roots, in the order of the groups, are the leaves of one tree above them.
Sixteen nodes side by side have one parent, whose digest is that of theirs put together.

A tree is worked on in aligned blocks of 4,096 nodes, three levels high.  First the blocks'
tops are found, then the tops' own blocks, and so on up to the root.  On the way back each
block gets the digests that stand beside its ancestors.  A record that was found changed
makes a new version of its block: only its ancestors are copied, all other nodes are
shared.  The version then goes on upwards beside the digests that its block was given.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from paddock.llm.shared import stored
from paddock.operators.relational import with_positions

FAN = 16
HEIGHT = 3  # of a block
BLOCK = FAN ** HEIGHT


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 in hex of a record: of each field its UTF-8 length, a colon and the value, or ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(texts: str) -> str:
    return sha256(texts.encode()).hexdigest()


class Node(NamedTuple):
    """A node that never changes; a leaf has no children."""
    digest: str
    children: tuple[Node, ...] = ()

    @staticmethod
    def over(children: tuple[Node, ...]) -> Node:
        return Node(digest("".join([c.digest for c in children])), children)

    def replaced(self, place: int, height: int, leaf: str) -> Node:
        """A version with another leaf: copies that leaf's ancestors and shares all other nodes."""
        if not height:
            return Node(leaf)
        below, kids = FAN ** (height - 1), self.children
        at = place // below
        return Node.over((*kids[:at], kids[at].replaced(place % below, height - 1, leaf), *kids[at + 1:]))

    def beside(self, place: int, height: int) -> list[tuple[str, str]]:
        """The digests to the left and right of a leaf and of each of its ancestors, from below."""
        found, node = [], self
        for level in range(height - 1, -1, -1):
            at, place = divmod(place, FAN ** level)
            digests = [c.digest for c in node.children]
            found.append(("".join(digests[:at]), "".join(digests[at + 1:])))
            node = node.children[at]
        return found[::-1]


def grown(leaves: list[str], nodes: int) -> tuple[Node, int]:
    """The top of one block and its height; its level holds ``nodes`` nodes in all blocks of the tree."""
    level, height = [Node(leaf) for leaf in leaves], 0
    while nodes > 1 and height < HEIGHT:
        level = [Node.over(tuple(level[i:i + FAN])) for i in range(0, len(level), FAN)]
        nodes, height = -(-nodes // FAN), height + 1
    return level[0], height


def _sorted(block: pa.Table) -> tuple[pa.Table, Node, int]:
    block = block.sort_by("position")
    return block, *grown(block["digest"].to_pylist(), block["nodes"][0].as_py())


def _top(block: pa.Table) -> pa.Table:
    block, top, _ = _sorted(block)
    nodes = -(-block["nodes"][0].as_py() // BLOCK)
    return pa.table({"tree": block["tree"][:1], "position": block["block"][:1], "nodes": [nodes], "digest": [top.digest]})


def _paths(block: pa.Table) -> pa.Table:
    block, top, height = _sorted(block)
    pairs = [top.beside(i, height) for i in range(len(block))]
    return pa.table({"tree": block["tree"], "position": block["position"], "block": block["block"],
                     "lefts": [[a for a, _ in p] for p in pairs], "rights": [[b for _, b in p] for p in pairs]},
                    schema=pa.schema([("tree", pa.int64()), ("position", pa.int64()), ("block", pa.int64()),
                                      ("lefts", pa.list_(pa.string())), ("rights", pa.list_(pa.string()))]))


def _above(nodes: DataFrame) -> DataFrame:
    """``nodes(tree, position, nodes, digest)`` -> ``(tree, position, lefts, rights, top)``, up to each tree's root."""
    blocks = nodes.withColumn("block", F.floor(F.col("position") / BLOCK)).groupBy("tree", "block")
    tops = stored(blocks.applyInArrow(_top, "tree long, position long, nodes long, digest string"))
    paths = blocks.applyInArrow(_paths, "tree long, position long, block long, lefts array<string>, rights array<string>")
    if tops.where("nodes > 1").isEmpty():
        return paths.join(tops.select("tree", F.col("digest").alias("top")), "tree").drop("block")
    up = _above(tops).select("tree", F.col("position").alias("block"), F.col("lefts").alias("_l"), F.col("rights").alias("_r"), "top")
    return paths.join(up, ["tree", "block"]).select(
        "tree", "position", F.concat("lefts", "_l").alias("lefts"), F.concat("rights", "_r").alias("rights"), "top")


def _proved(block: pa.Table, above: pa.Table) -> pa.Table:
    """The proof of each leaf of a block, and the root of the version with the leaf as it was found."""
    block, top, height = _sorted(block)
    above = above.to_pylist()[0]
    pairs = list(zip(above["lefts"], above["rights"]))
    rest, proofs, roots = "".join([a + b for a, b in pairs]), [], []
    for i, found in enumerate(block["found"].to_pylist()):
        proofs.append(digest("".join([a + b for a, b in top.beside(i, height)]) + rest))
        node = top.replaced(i, height, found).digest
        for left, right in pairs:
            node = digest(left + node + right)
        roots.append(node)
    n = len(block)
    return pa.table({"key": block["key"], "leaf": block["digest"], "subroot": [above["subroot"]] * n, "root": [above["root"]] * n,
                     "proof_sha256": proofs, "folded_root": roots, "verified": [r == above["root"] for r in roots]})


def manifest(records: DataFrame, key: str, group: str, leaf: str = "leaf", found: str | None = None) -> DataFrame:
    """``(key, leaf, subroot, root, proof_sha256, folded_root, verified)`` of every record.

    ``leaf`` is the column with each record's digest when the manifest was made, ``found``
    that of the record as it is now (else the same).  ``subroot`` is the root of the record's
    group.  ``proof_sha256`` is the digest of everything that must stand beside the record's
    ancestors; ``folded_root`` is what the root becomes with the record as found, and
    ``verified`` tells whether it is still the root.  Groups go in ascending order, null
    first; so do keys in a group, and equal keys by their digest.  Other columns are
    ignored; an empty table has an empty manifest.
    """
    rows = stored(records.select(F.col(key).alias("key"), F.col(group).alias("group"), F.col(leaf).alias("digest"),
                                 F.col(found or leaf).alias("found")))
    trees = with_positions(rows.groupBy("group").agg(F.count("*").alias("nodes")), ["group"])
    trees = stored(trees.select(F.col("group").alias("_group"), "nodes", F.col("position").alias("tree")))
    leaves = rows.join(trees, F.col("group").eqNullSafe(F.col("_group"))).drop("group", "_group")
    leaves = with_positions(leaves, ["key", "digest"], ["tree"]).withColumn("block", F.floor(F.col("position") / BLOCK))
    blocks = leaves.groupBy("tree", "block")
    tops = stored(blocks.applyInArrow(_top, "tree long, position long, nodes long, digest string"))
    groups = stored(_above(tops))
    roots = groups.select("tree", "top").distinct().select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(trees.count()).cast("long").alias("nodes"),
        F.col("top").alias("digest"))
    roots = _above(roots).select(F.col("position").alias("tree"), F.col("lefts").alias("_l"), F.col("rights").alias("_r"),
                                 F.col("top").alias("root"))
    above = groups.join(roots, "tree").select("tree", F.col("position").alias("block"), F.concat("lefts", "_l").alias("lefts"),
                                              F.concat("rights", "_r").alias("rights"), F.col("top").alias("subroot"), "root")
    kind = records.schema[key].dataType.simpleString()
    return blocks.cogroup(above.groupBy("tree", "block")).applyInArrow(
        _proved, f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
                 "verified boolean").withColumnRenamed("key", key)
