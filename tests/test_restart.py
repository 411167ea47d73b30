"""Deliveries that stop midway, arrive late or come without keys; all rows are made up for the tests."""

import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from feeds_factory import write_feeds
from helpers import same_rows
from paddock.operators.tables import replace_partitions
from paddock.plans import pipeline, presentation, state
from paddock.sources.layouts import FeedTables

DELIVERIES = [("2021-01-01", [1, 2], None), ("2021-01-08", [2, 3], {(2, 3), (3, 1)}), ("2021-01-15", [2, 4], {(2, 2), (4, 2)})]

STOPPING = """
import os, sys
from pyspark.sql import SparkSession
from paddock.plans import pipeline
from paddock.sources.layouts import FeedTables
root, shared, scratch = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", shared).config("spark.sql.warehouse.dir", scratch).getOrCreate())
source, layers = FeedTables(spark, root), pipeline.lasting_layers(spark, root)
pipeline.resume(spark, source, layers, until="2021-01-08")
pipeline.load_feed(spark, source, layers, "drivers", "2021-01-15")
pipeline.load_feed(spark, source, layers, "results", "2021-01-15")
os._exit(3)
"""


def _equals_final_state(spark, source, layers):
    final = state.final_race_results(source)
    same_rows(pipeline._race_results(spark, layers), final.toPandas())
    same_rows(spark.table(layers.presentation("driver_standings")), presentation.driver_standings(final).toPandas())
    for feed in ("results", "lap_times", "pit_stops", "qualifying", "drivers", "races"):
        same_rows(spark.table(layers.processed(feed)), state.processed(source, feed).toPandas())


def test_a_new_application_goes_on_where_one_stopped(spark, tmp_path):
    root = write_feeds(spark, str(tmp_path / "feeds"), DELIVERIES)
    shared = spark.conf.get("spark.checkpoint.dir")
    stopped = subprocess.run([sys.executable, "-c", STOPPING, root, shared, str(tmp_path / "warehouse")],
                             cwd=Path(__file__).resolve().parents[1], timeout=300)
    assert stopped.returncode == 3
    source, layers = FeedTables(spark, root), pipeline.lasting_layers(spark, root)
    assert pipeline.resume(spark, source, layers) == ["2021-01-15"]
    _equals_final_state(spark, source, layers)
    counts = sorted(pipeline.run_resume_after_stop(spark, root).collect())
    assert counts == sorted(pipeline.table_counts(spark, layers).collect()) and len(counts) == 12


def test_a_late_delivery_rolls_nothing_back(spark, tmp_path):
    source = FeedTables(spark, write_feeds(spark, str(tmp_path / "feeds"), DELIVERIES))
    layers = pipeline.new_layers(spark, "late")
    for file_date in ("2021-01-01", "2021-01-15", "2021-01-08"):
        pipeline.process_delivery(spark, source, layers, file_date)
    _equals_final_state(spark, source, layers)


def test_rows_without_a_race_are_written_by_several_tasks(spark):
    layers = pipeline.new_layers(spark, "spread")
    pipeline.create_layers(spark, layers)
    rows = spark.range(0, 4000, 1, 8).select("id", F.when(F.col("id") < 0, 1).cast("bigint").alias("race_id"))
    replace_partitions(rows, layers.processed("spread"), "race_id")
    stored = spark.table(layers.processed("spread"))
    assert stored.count() == 4000 and len(stored.inputFiles()) > 1
