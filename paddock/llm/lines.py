"""Removing runs of lines that already occurred earlier in a corpus.

A run is long enough by its lines or by its words.  Every shortest run that is long enough
is hashed, and each hash that occurs in several places only looks up its first one; as
these runs overlap, repeats of any length are covered.  Only hashes are exchanged, and the
first places are stored, so that a very common line can be spread over many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.llm.shared import stored

RUN = 3
WORDS = 8
UNSPACED = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{9FFF}\x{20000}-\x{3FFFF}"
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]+"  # scripts without spaces between words count by character


def windows(docs: DataFrame, doc: str, text: str, run: int, words: int) -> DataFrame:
    """``(doc, at, n, gram)`` of the ``n`` lines from ``at`` on that are just long enough to count as a run.

    Blank lines are left out.  A window whose parts without its first and without its last
    line are both long enough is left out too, as those two cover it.
    """
    lines = F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")
    rows = docs.select(F.col(doc).alias("doc"), F.transform(lines, lambda line: F.struct(
        F.xxhash64(line).alias("h"), F.regexp_count(line, F.lit(WORD)).alias("w"))).alias("lines"))
    rows = rows.select("doc", F.col("lines.h").alias("h"), F.col("lines.w").alias("w"))
    rows = rows.where(F.size("h") > 0).select("doc", "h", "w", F.explode(F.sequence(F.lit(1), F.size("h"))).alias("at"))
    rows = rows.select("doc", "at", F.slice("h", F.col("at"), run).alias("h"), F.slice("w", F.col("at"), run).alias("w"))
    rows = rows.select("doc", "at", "h", "w", F.explode(F.sequence(F.lit(1), F.size("h"))).alias("n"))

    def enough(start: int, n: Column) -> Column:
        total = F.aggregate(F.slice("w", start, n), F.lit(0), lambda a, b: a + b)
        return (n >= run) | (n > 0) & (total >= words)

    n = F.col("n")
    rows = rows.where(enough(1, n) & ~(enough(1, n - 1) & enough(2, n - 1)))
    return rows.select("doc", "at", "n", F.xxhash64(F.slice("h", 1, n)).alias("gram"))


def remove_repeated_lines(docs: DataFrame, doc: str = "doc_id", text: str = "text", run: int = RUN,
                          words: int = WORDS) -> DataFrame:
    """``docs`` without later copies of successive lines; adds ``lines_removed``.

    Copies count from ``run`` lines on, or from ``words`` words on, be it on a single line.
    Lines are compared without the spaces around them; blank lines neither match nor part a
    run, and stay.  The first copy, by ``doc`` and then by place, is kept.  Null and empty
    texts and all other columns stay as they are; rows with the same ``doc`` count as one.
    """
    found = stored(windows(docs, doc, text, run, words))
    first = stored(found.groupBy("gram").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("times"))
                   .where("times > 1").select("gram", "first"))
    later = found.join(first, "gram").where(F.struct("doc", "at") > F.col("first"))
    later = later.select(F.col("doc").alias("_doc"), F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("line"))
    later = later.groupBy("_doc").agg(F.collect_set("line").alias("_gone"))

    @F.pandas_udf("text string, removed int")
    def shortened(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for value, places_gone in zip(texts, places):
            if value is None or places_gone is None:
                out.append((value, 0))
                continue
            gone, kept, n = set(places_gone), [], 0
            for line in value.split("\n"):
                n += bool(line.strip(" "))
                if not line.strip(" ") or n not in gone:
                    kept.append(line)
            out.append(("\n".join(kept), len(gone)))
        return pd.DataFrame(out, columns=["text", "removed"])

    rows = docs.drop("lines_removed").join(later.hint("shuffle_hash"), docs[doc] == later["_doc"], "left")
    cut = F.col("_gone").isNotNull()
    rows = rows.withColumn("_short", shortened(F.when(cut, F.col(text)), F.col("_gone")))  # other texts stay where they are
    return rows.withColumns({text: F.when(cut, F.col("_short.text")).otherwise(F.col(text)),
                             "lines_removed": F.col("_short.removed")}).drop("_short", "_doc", "_gone")


def run_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the runs of lines that came earlier."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)


REPEATED_LINES_SQL = rf"""
WITH l AS (SELECT doc_id, unnest(list_transform(list_filter(string_split(text, chr(10)), lambda x: trim(x) <> ''), lambda x: trim(x))) AS line,
                  generate_subscripts(list_filter(string_split(text, chr(10)), lambda x: trim(x) <> ''), 1) AS place FROM documents),
w AS (SELECT doc_id, place, unnest([[line], [line, lead(line) OVER d], [line, lead(line) OVER d, lead(line, 2) OVER d]]) AS gram
      FROM l WINDOW d AS (PARTITION BY doc_id ORDER BY place)),
long AS (SELECT * FROM w WHERE gram[-1] IS NOT NULL
         AND (len(gram) = {RUN} OR len(regexp_extract_all(array_to_string(gram, ' '), '{WORD}')) >= {WORDS})),
later AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gram ORDER BY doc_id, place) AS k FROM long) WHERE k > 1),
gone AS (SELECT doc_id, count(DISTINCT line) AS n FROM (SELECT doc_id, unnest(range(place, place + len(gram))) AS line FROM later) GROUP BY doc_id)
SELECT doc_id, coalesce(n, 0)::INTEGER AS lines_removed FROM documents LEFT JOIN gone USING (doc_id)
"""
