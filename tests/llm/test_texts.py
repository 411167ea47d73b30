"""The text operators on small rows made up for the tests, odd ones included, against brute force."""
import hashlib
import os
import random
import zlib

import duckdb
import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from helpers import data_dir
from paddock.llm import bpe, decontamination, embeddings, language, lines, near_copies, quality, repeats, shards, url_rules
from paddock.llm.components import connected_components

DOCS = "doc_id LONG, text STRING, hash STRING, place INT"


def made_up_texts(seed: int, n: int = 60) -> list[str | None]:
    """Short texts with copies, near-copies, a periodic one and odd ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(300)]
    texts: list[str | None] = [None, "", " \n\t", "A", "ab " * 200, "x" * 5000, "!!! ... ???"]
    for _ in range(n):
        text = " ".join(rng.choices(words, k=rng.randint(1, 120)))
        texts.append(text)
        if rng.random() < 0.5:
            parts = text.split(" ")
            parts[rng.randrange(len(parts))] = "edited"
            texts += [text, " ".join(parts), "In front.\n" + text]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(1)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "own", i) for i, t in enumerate(texts)], DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(200, 230)] + [(7, 7), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a LONG, b LONG")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 5 for i in [5, *range(200, 230)]}


def test_repeated_passages(docs, texts, empty):
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, spans in enumerate(repeats.removed_by_brute_force([(t or "").encode() for t in texts])):
        assert (found[i].n_removed, found[i].n_spans) == (sum(b - a for a, b in spans), len(spans))
    assert repeats.remove_repeats(empty).count() == 0


def linked(ids: list[int], similar) -> dict[int, int]:
    group = {i: i for i in ids}
    for b in ids:
        for a in ids:
            if a < b and group[a] != group[b] and similar(a, b):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_copies(docs, texts, empty, size, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    expected = linked(list(range(len(texts))), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    found = near_copies.near_copies(docs, size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    assert near_copies.drop_near_copies(docs).columns == docs.columns
    assert near_copies.near_copies(empty).count() == 0


def test_near_copies_in_blocks(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_copies.near_copies(docs).collect()}
    monkeypatch.setattr(near_copies, "REGION_SHINGLES", 100)
    assert {r.doc_id: r.component_id for r in near_copies.near_copies(docs).collect()} == whole


@pytest.mark.parametrize("block", [2048, 7])
def test_embeddings(spark, block, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(2)
    rows = [(0, None, 1), (1, [], 1), (2, [0.0] * 8, 1), (3, [float("nan")] + [1.0] * 7, 1), (4, [None] + [1.0] * 7, 1)]
    for _ in range(20):
        base = rng.standard_normal(8)
        for k in range(rng.integers(1, 8)):
            rows.append((len(rows), (base * (k + 1) + (k > 1) * rng.standard_normal(8) * 0.1).tolist(), int(rng.integers(2)) or None))
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[5:] if label}
    near = lambda a, b: a in units and b in units and a != b and units[a] @ units[b] >= 0.98
    groups = linked([r[0] for r in rows], near)
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>, label INT")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (sum(near(i, j) for j in units), groups[i]) for i, _, _ in rows}


def test_unrelated_embeddings_rarely_meet():
    """Compared pairs grow about as the vectors do, and pairs at the threshold still meet."""
    rng, compared = np.random.default_rng(3), []
    for n in (4000, 16000):
        tables = embeddings.plan_tables(n)
        units = rng.standard_normal((n, 32))
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        keys = np.concatenate([embeddings.bucket_keys(units[at:at + 1000], tables) for at in range(0, n, 1000)])
        sizes = [np.unique(column, return_counts=True)[1] for column in keys.T]
        compared.append(sum(int((c * (c - 1) // 2).sum()) for c in sizes))
        across = rng.standard_normal((1000, 32))
        across -= (across * units[:1000]).sum(1, keepdims=True) * units[:1000]
        across /= np.linalg.norm(across, axis=1, keepdims=True)
        near = 0.98 * units[:1000] + np.sqrt(1 - 0.98 ** 2) * across
        assert (embeddings.bucket_keys(near, tables) == keys[:1000]).any(1).all()
    assert compared[1] <= 5 * compared[0]


def test_tokens(docs, texts, empty):
    ranks = bpe.read_ranks(bpe.ranks_file())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.encode(docs, bpe.ranks_file(), decoded="back").collect():
        assert r.ids == other.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.back) == (texts[r.doc_id] or "").encode()
    assert bpe.decode(bpe.encode(docs, bpe.ranks_file()), bpe.ranks_file()).where("decoded <> coalesce(text, '')").count() == 0
    assert bpe.encode(empty, bpe.ranks_file()).count() == 0
    rng, encoder = random.Random(4), bpe.Encoder(ranks)
    strings = ["".join(rng.choices("aabbeinrst  \n\r'd12é文😀\x1c　%$", k=rng.randint(0, 60))) for _ in range(3000)]
    assert [x.tolist() for x in encoder.encode(strings)] == [other.encode_ordinary(s) for s in strings]


def test_benchmark_leaks(spark, docs, texts):
    items = [("a", texts[8]), ("b", "ab ab"), ("c", None), ("d", texts[8]), ("e", "!!")]
    benchmark = spark.createDataFrame(items, "item_id STRING, text STRING")
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text").toPandas())
    con.register("benchmark", benchmark.toPandas())
    expected = {r[0]: r[1:4] for r in con.execute(decontamination.LEAK_SQL).fetchall()}
    found = decontamination.scan(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, len(r["items"])) for r in found} == expected
    clean = decontamination.decontaminate(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, r in expected.items() if not r[1]}
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(texts)


def test_repeated_lines(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\n a\nb\n\nc \ny"), (3, "a\nb"), (4, None), (5, ""), (6, "q\nq\nq\nq\nq")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in found} == {
        1: (rows[0][1], 0), 2: ("x\n\ny", 3), 3: ("a\nb", 0), 4: (None, 0), 5: ("", 0), 6: ("q", 4)}


def test_repeated_passages_on_one_or_two_lines(spark):
    long, chinese = " ".join(f"word{k}" for k in range(49)), "\u8fd9\u662f\u4e00\u6bb5\u6ca1\u6709\u7a7a\u683c\u7684\u8bdd"
    rows = [(1, f"one\n{long}\nfirst"), (2, f"two\n\n {long}\nsecond"), (3, f"a b c d\ne f g h\n{chinese}"),
            (4, f"three\na b c d\ne f g h\nthird\n{chinese}"), (5, "a b c d\nfourth\ne f g h")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in found} == {
        1: (rows[0][1], 0), 2: ("two\n\nsecond", 1), 3: (rows[2][1], 0), 4: ("three\nthird", 3), 5: (rows[4][1], 0)}


def test_repeated_lines_match_reference_sql(spark):
    path = os.path.join(data_dir("sf0.001"), "documents.parquet")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
        wanted = dict(db.execute(lines.REPEATED_LINES_SQL).fetchall())
    found = lines.run_repeated_lines(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id: r.lines_removed for r in found} == wanted and any(wanted.values())


def test_shards(docs, texts, empty):
    found = shards.shard_by_bytes(docs, "doc_id", shards=4).collect()
    assert len(found) == len(texts)
    total = [sum(r.size for r in found if r.shard == k) for k in range(4)]
    assert sum(total) == sum(len((t or "").encode()) + 1 for t in texts)
    assert max(total) - min(total) <= 2 * max(r.size for r in found)
    for k in range(4):
        slots = sorted(r.slot for r in found if r.shard == k)
        assert slots == list(range(len(slots)))
    assert shards.shard_by_bytes(empty, "doc_id").count() == 0


def test_shard_cells_stay_small(spark):
    """A text that fills most of the table is parted by its keys."""
    rows = spark.range(3000).selectExpr("IF(id < 2000, 7, id) AS _text", "id * 384307168202282 AS _key", "10L AS size").cache()
    cells = shards.measure(rows, 4, 0.01, cell_bytes=500)
    places = np.sort(shards._place(*np.array([(r._text, r._key) for r in rows.collect()]).T))
    held = np.bincount(np.searchsorted(cells.starts, places, "right") - 1, minlength=len(cells.starts))
    assert held.sum() == 3000 and held.max() * 10 <= 500
    first = [np.flatnonzero(cells.shard == s)[0] for s in range(4)]
    assert [held[a:b].sum() for a, b in zip(first, [*first[1:], None])] == pytest.approx([750] * 4, abs=20)
    assert all(cells.slot[a] == 0 for a in first)


def test_repeated_rows_are_all_dealt_out(spark):
    rows = spark.createDataFrame([(1, "same", "x")] * 40 + [(k, f"text {k}", "x") for k in range(40)], "doc_id LONG, text STRING, shard STRING")
    found = shards.shard_by_bytes(rows, "doc_id", shards=2).collect()
    assert sorted((r.shard, r.slot) for r in found) == [(s, k) for s in range(2) for k in range(sum(r.shard == s for r in found))]
    assert len(found) == 80


def test_url_rules(spark):
    cases = {"http://A.net/x": ("a.net", "/x", "net/", "block"), "http://net": ("net", "", None, "allow"),
             "https://www.example.net/en/1?q": ("www.example.net", "/en/1", "example.net/en/", "allow"),
             "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
             "http://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
             "http://evil.com/x.net/": ("evil.com", "/x.net/", None, "allow"), "plain": ("", "", None, "allow"), None: ("", "", None, "allow")}
    rows = spark.createDataFrame([(u, "own") for u in cases], "url STRING, rule STRING")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.filter_urls(rows).collect()} == cases
    many = url_rules.GlobAutomaton([f"{'long' * 20}{k}*end" for k in range(5)])
    assert many.matches([b"long" * 20 + b"3-and-end", b"long" * 20 + b"3/end", b""]).tolist() == [[k == 3 for k in range(5)], [False] * 5, [False] * 5]


def test_languages_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.run_document_languages(spark, folder).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all((zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text STRING")
    model = language.train(spark.createDataFrame([("der und", "de"), ("the and", "en"), (None, "fr")], "text STRING, lang STRING"))
    assert {(r.lang_pred, r.score) for r in language.identify(odd, model).collect()} == {("und", 0.0)}


def test_documents_without_any_label_stay(spark):
    rows = [(1, "the and", None), (2, "12 !?", None), (3, "", None), (4, None, None), (5, "\u00fcber 3", None)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 5}


def test_quality_agrees_with_labels(spark):
    folder = data_dir("sf0.01")
    found = quality.run_text_quality(spark, folder).drop("quality").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    shares = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.95 and shares[0] < shares[1]


def test_empty_tables(spark, empty):
    assert lines.remove_repeated_lines(empty).count() == 0
    assert quality.score_quality(empty).count() == 0
    assert language.identify(empty, language.train(empty.withColumn("lang", F.lit("en")))).count() == 0
    vectors = spark.createDataFrame([], "vec_id LONG, embedding ARRAY<FLOAT>, label INT")
    assert embeddings.near_duplicates(vectors).count() == 0


def test_quality_of_odd_texts(docs, texts):
    found = {r.doc_id: r for r in quality.score_quality(docs).collect()}
    assert len(found) == len(texts) and all(0 <= r.quality <= 1 for r in found.values())
    assert [found[i].quality for i in range(3)] == [0, 0, 0]


def test_digests(spark):
    row = bpe.run_token_digests(spark, data_dir("sf0.001")).first()
    text = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).where(F.col("doc_id") == row.doc_id).first().text
    assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
