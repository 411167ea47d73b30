"""Merkle manifests against a tree built in memory, on records made up for the tests."""
from hashlib import sha256

from pyspark.sql import functions as F

from paddock.llm.manifest import manifest, record_digest


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def beside(tree, i):
    for level in tree[:-1]:
        start = i // 16 * 16
        yield level[start:i], level[i + 1:start + 16]
        i //= 16


def expected(rows):
    """``rows`` of (key, group, leaf, found) -> what the manifest has of each."""
    groups, out = {}, []
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([r[2] for r in groups[g]]) for g in names]
    top = levels([t[-1][0] for t in trees])
    for g, (name, tree) in enumerate(zip(names, trees)):
        for i, (key, _, leaf, node) in enumerate(groups[name]):
            path = [*beside(tree, i), *beside(top, g)]
            proof = digest(*[x for left, right in path for x in left + right])
            for left, right in path:
                node = digest(*left, node, *right)
            out.append((key, leaf, tree[-1][0], top[-1][0], proof, node, node == top[-1][0]))
    return out


def check(spark, rows):
    records = spark.createDataFrame(rows, "key LONG, place STRING, leaf STRING, found STRING").repartition(7)
    found = [tuple(r) for r in manifest(records.withColumn("digest", F.lit(1)), "key", "place", found="found").collect()]
    order = lambda r: (r[0] is not None, r)
    assert sorted(found, key=order) == sorted(expected(rows), key=order)


def test_trees_of_several_blocks(spark):
    """One group needs a second level of blocks; the last runs of the others hold 1, 2 or 16 nodes."""
    rows = []
    for place, n in (("hot", 4098), (None, 17), ("É", 16), ("Z", 1), ("a", 257), ("", 2)):
        for i in range(n):
            leaf = digest(f"{place}{i}")
            rows.append((len(rows) * 7 % 5003, place, leaf, digest("changed", leaf) if i % 50 == 0 else leaf))
    check(spark, rows)


def test_many_groups_and_odd_keys(spark):
    rows = [(None if i % 9 == 0 else i // 2, f"group {i % 40}", digest(str(i)), digest(str(i))) for i in range(120)]
    check(spark, rows + rows[:3])


def test_one_record_is_its_own_root(spark):
    check(spark, [(1, None, digest("a"), digest("b"))])


def test_no_records(spark):
    empty = spark.createDataFrame([], "key LONG, place STRING, leaf STRING")
    assert manifest(empty, "key", "place").collect() == []


def test_record_digest_tells_null_from_empty(spark):
    rows = spark.createDataFrame([(1, None), (1, ""), (None, "é:1")], "a INT, b STRING")
    assert [r[0] for r in rows.select(record_digest("a", "b")).collect()] == [digest("1:1-"), digest("1:10:"), digest("-4:é:1")]
