"""From raw documents to token ids: the corpus preparation as a chain of stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents its predecessor
kept; its result is written as Parquet and read again.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.llm import bpe, decontamination, language, lines, near_copies
from paddock.session import work_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, as they have no letter.

    If no document has a ``lang`` to learn from, all texts with a letter stay as well.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that came earlier; drop documents of which nothing is left."""
    found = lines.remove_repeated_lines(docs)
    found = found.where((F.col("lines_removed") == 0) | (F.trim("text", F.lit(" \n\t\r")) != ""))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-copies."""
    return near_copies.drop_near_copies(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it again."""
    rows = bpe.encode(docs, bpe.ranks_file(), decoded="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return rows.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("restored"))


STAGES = [
    ("language", known_language),
    ("repeated lines", unrepeated_lines),
    ("near-copies", distinct_documents),
    ("benchmark passages", unseen_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
