"""Catalog objects: views, managed and external tables, the two-step partition replacement."""

import os

from pyspark.sql import functions as F

from feeds_factory import write_feeds
from helpers import same_rows
from paddock.operators.tables import drop_partitions_then_append, replace_partitions
from paddock.plans import pipeline
from paddock.sources.layouts import FeedTables

THREE = [("2021-01-01", [1, 2], None), ("2021-01-08", [3], None), ("2021-01-15", [4], None)]


def _layers(spark, tmp_path):
    source = FeedTables(spark, write_feeds(spark, str(tmp_path / "feeds"), THREE))
    layers = pipeline.new_layers(spark, "catalog")
    pipeline.bootstrap(spark, source, layers)
    return layers


def test_drop_then_append_equals_partition_replacement(spark):
    layers = pipeline.new_layers(spark, "twostep")
    pipeline.create_layers(spark, layers)
    first = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (None, "n", 3)], "race_id bigint, v string, w int")
    second = spark.createDataFrame([(2, "b2", 20), (None, "n2", 30)], "race_id bigint, v string, w int")
    a, b = layers.processed("a"), layers.processed("b")
    replace_partitions(first, a, "race_id")
    replace_partitions(second, a, "race_id")
    drop_partitions_then_append(first, b, "race_id")
    drop_partitions_then_append(second, b, "race_id")
    same_rows(spark.table(b), spark.table(a).toPandas())
    assert sorted((r.race_id or 0, r.v) for r in spark.table(a).collect()) == [(0, "n2"), (1, "a"), (2, "b2")]


def test_creating_a_table_does_not_list_its_new_partitions(spark, scratch):
    """Listing many folders takes a Spark job with a task for each."""
    context = spark.sparkContext
    rows = spark.range(60).select(F.col("id").alias("race_id"), F.lit(1).alias("v"))
    context.setJobGroup("first write", "first write")
    try:
        replace_partitions(rows, "created_once", "race_id", f"{scratch}/created_once")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("first write") for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks < 60 for s in stages)
    assert spark.table("created_once").count() == 60
