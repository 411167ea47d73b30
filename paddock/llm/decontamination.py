"""Benchmark decontamination: which documents contain passages of evaluation items.

The benchmark's word windows are hashed into a broadcast table.  Every window of every
document is looked up there within the scan, so only documents' head rows and real hits
are shuffled; hits are verified word by word.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.llm.shared import stored

WINDOW = 10
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The windows of one pass are broadcast; a larger benchmark takes several passes.
PASS_BYTES = 32 << 20


def words(text: str) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def item_windows(benchmark: DataFrame, item: str, text: str, window: int = WINDOW) -> DataFrame:
    """``(hash, gram, length, items)``: each distinct window and the items that hold it.

    An item with fewer words than a window is one window; without words it has none.
    """
    rows = benchmark.select(F.col(item).cast("string").alias("item"), words(text).alias("w")).where(F.size("w") > 0)
    at = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - window + 1)))
    grams = rows.select("item", "w", at.alias("at")).select("item", F.slice("w", F.col("at"), window).alias("gram"))
    return (grams.groupBy("gram").agg(F.array_sort(F.collect_set("item")).alias("items"))
            .select(F.xxhash64("gram").alias("hash"), "gram", F.size("gram").alias("length"), "items"))


def scan(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text", item: str = "item_id",
         item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a benchmark window), ``items`` found.

    Also returns ``text_hash``, which tells apart different texts under one key; repeated
    rows count once.  A null text has no words.  An empty benchmark hits nothing.
    """
    windows = stored(item_windows(benchmark, item, item_text, window))
    size, lengths = windows.agg(F.sum(F.length(F.concat_ws(" ", "gram")) + 64), F.collect_set("length")).first()
    passes, lengths = (size or 0) // PASS_BYTES + 1, sorted(lengths) or [window]
    doc_words = docs.select(F.col(doc).alias("_doc"), F.xxhash64(text).alias("text_hash"), words(text).alias("w"))
    # Place 0 stands for the document itself, so that it stays without any hit.
    places = doc_words.select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("w") - lengths[0] + 1))).alias("at"))
    if len(lengths) > 1:
        places = places.select("*", F.explode(F.array(*map(F.lit, lengths))).alias("n"))
    else:
        places = places.withColumn("n", F.lit(lengths[0]))
    fits = (F.col("at") > 0) & (F.col("at") + F.col("n") - 1 <= F.size("w"))
    probes = places.withColumn("probe", F.when(fits, F.xxhash64(F.slice("w", F.greatest("at", F.lit(1)), F.col("n")))))
    found = None
    for k in range(passes):
        part = windows.where(F.pmod("hash", F.lit(passes)) == k) if passes > 1 else windows
        hits = probes.join(F.broadcast(part), F.col("probe") == F.col("hash"), "left")
        head = (F.col("at") == 0) & (F.col("n") == lengths[0])
        same = F.col("hash").isNotNull() & (F.slice("w", F.greatest("at", F.lit(1)), F.col("n")) == F.col("gram"))
        hits = hits.where(head | same).select(
            "_doc", "text_hash", F.when(head, F.size("w")).alias("n_words"),
            F.when(same, F.struct("at", (F.col("at") + F.col("n")).alias("end"))).alias("span"), "items")
        found = hits if found is None else found.unionByName(hits)
    rows = found.groupBy("_doc", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["at"], a["end"]))).alias("n"),
        F.greatest(a["end"], s["end"]).alias("end")))
    return rows.select(F.col("_doc").alias(doc), "text_hash", "n_words", covered["n"].cast("long").alias("n_hit"), "items")


def decontaminate(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark window; all their columns and repeated rows stay."""
    found = scan(docs, benchmark, doc, text, item, item_text, window)
    leaks = found.where("n_hit > 0").select(F.col(doc).alias("_doc"), F.col("text_hash").alias("_hash"))
    return docs.join(leaks, docs[doc].eqNullSafe(leaks["_doc"]) & (F.xxhash64(docs[text]) == leaks["_hash"]), "left_anti")


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies inside benchmark windows, and which items they are from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = scan(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


LEAK_SQL = r"""
WITH d AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
  FROM documents),
b AS (
  SELECT CAST(item_id AS VARCHAR) AS item,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
  FROM benchmark),
windows AS (
  SELECT DISTINCT item, w[i:i + 9] AS gram, least(10, len(w)) AS n
  FROM (SELECT item, w, unnest(range(1, greatest(len(w) - 9, 1) + 1)) AS i FROM b WHERE len(w) > 0)),
places AS (
  SELECT doc_id, i, n, w[i:i + n - 1] AS gram
  FROM (SELECT doc_id, w, n, unnest(range(1, len(w) - n + 2)) AS i FROM d, (SELECT DISTINCT n FROM windows))),
hits AS (SELECT doc_id, i, p.n, item FROM places p JOIN windows USING (gram)),
covered AS (SELECT doc_id, count(DISTINCT place) AS n_hit
            FROM (SELECT doc_id, unnest(range(i, i + n)) AS place FROM hits) GROUP BY doc_id),
items AS (SELECT doc_id, count(*) AS n_items, string_agg(item, ',' ORDER BY item) AS items
          FROM (SELECT DISTINCT doc_id, item FROM hits) GROUP BY doc_id)
SELECT d.doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated
FROM d LEFT JOIN covered USING (doc_id) LEFT JOIN items USING (doc_id)
"""
