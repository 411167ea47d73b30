"""Streaming ingestion: restart from the checkpoint, retraction of re-sent races."""

import pytest
from pyspark.sql import functions as F
from helpers import duck, same_rows
from paddock.plans import pipeline, presentation
from paddock.plans.reference_sql import load_reference_sql
from paddock.sources.layouts import FeedTables
from paddock.streaming import timing


def _land(tables, feed, landing, dates):
    """Land each delivery as one file of the landing folder."""
    for d in dates:
        tables.read_delivery(feed, d).coalesce(1).write.mode("append").parquet(landing)


def test_running_order_of_laps_in_any_order(spark, small, tmp_path):
    """The laps of every race are split over two runs, later deliveries first."""
    laps, landing = FeedTables(spark, small).read("lap_times"), str(tmp_path / "laps")
    layers = pipeline.new_layers(spark, "timing")
    for part in (1, 0):
        rows = laps.where((F.coalesce("lap", F.lit(0)) % 2 == part))
        rows.coalesce(1).write.mode("append").parquet(landing)
        board = timing.live_race_order(spark, landing, layers, str(tmp_path / "checkpoint"))
    same_rows(board, duck(small, load_reference_sql()["live_race_order"]))
