"""A live timing board: the running order of every race while its laps stream in.

The laps seen so far are kept in a table in which many races share a partition.  A micro-batch
merges its laps into those of the same races, then renews these races' part of the board.  Laps may come in any order and more than once: they are merged
as a set, so a micro-batch that runs again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.relational import latest_per_key
from paddock.operators.tables import block_of, replace_in_blocks, table_exists
from paddock.plans import pipeline
from paddock.session import ensure_checkpoint_dir
from paddock.sources.layouts import FeedTables
from paddock.streaming.deliveries import feed_stream, table_files


def running_order(laps: DataFrame) -> DataFrame:
    """``laps(race_id, driver_id, lap, ms)``, each lap once -> each driver's place and gap to the leader.

    More laps are ahead of fewer, then less time of more; equal ones share a place.  A driver
    who is laps down has no gap.  Laps without a driver, a number from 1 on or a time don't count.
    """
    totals = (laps.where("driver_id IS NOT NULL AND lap >= 1 AND ms IS NOT NULL").groupBy("race_id", "driver_id")
              .agg(F.count("*").alias("laps"), F.sum("ms").alias("elapsed_ms")))
    order = Window.partitionBy("race_id").orderBy(F.col("laps").desc(), "elapsed_ms")
    down = F.first("laps").over(order) - F.col("laps")
    gap = F.when(down == 0, F.col("elapsed_ms") - F.first("elapsed_ms").over(order))
    return totals.select("race_id", "driver_id", F.rank().over(order).alias("running_order"), "laps", "elapsed_ms",
                         down.alias("laps_down"), gap.alias("gap_ms"))


def renew_board(batch: DataFrame, laps_table: str, board: str, layers: pipeline.Layers) -> None:
    """Merge raw laps into the stored ones and renew the board of their races.

    A later delivery of a race replaces all its earlier laps; an older one changes nothing.
    """
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    new = batch.where("raceId IS NOT NULL").select(F.col("driverId").alias("driver_id"), "lap", F.col("milliseconds").cast("bigint").alias("ms"),
                                                  "file_date", F.col("raceId").alias("race_id"))
    races = new.select("race_id").distinct()
    if table_exists(spark, laps_table):
        spark.catalog.refreshTable(laps_table)
        new = new.unionByName(spark.table(laps_table).join(races.withColumn("block", block_of("race_id")), ["race_id", "block"], "left_semi").drop("block"))
    laps = latest_per_key(new, "race_id").groupBy("race_id", "driver_id", "lap", "file_date").agg(F.min("ms").alias("ms"))
    laps = laps.checkpoint()  # it reads partitions that it replaces
    replace_in_blocks(laps, laps_table, "race_id", layers.folder(laps_table))
    # Races that have only null or unnumbered laps leave the board.
    replace_in_blocks(running_order(laps), board, "race_id", layers.folder(board), keys=laps)


def live_race_order(spark: SparkSession, folder: str, layers: pipeline.Layers, checkpoint: str, pattern: str = "*") -> DataFrame:
    """Keep the board current with all laps that have arrived in ``folder``, then return it.

    With the same layers and checkpoint a later call goes on where this one ended or stopped.
    """
    pipeline.create_layers(spark, layers)
    laps_table, board = layers.processed("live_laps"), layers.presentation("race_order")
    query = (feed_stream(spark, "lap_times", folder, pattern).writeStream
             .foreachBatch(lambda batch, _: renew_board(batch, laps_table, board, layers))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    spark.catalog.refreshTable(board)
    return spark.table(board).select("race_id", "driver_id", "running_order", "laps", "elapsed_ms", "laps_down", "gap_ms")


def run_live_race_order(spark: SparkSession, root: str) -> DataFrame:
    layers = pipeline.new_layers(spark, "timing")
    return live_race_order(spark, table_files(FeedTables(spark, root), "lap_times"), layers, f"{layers.root}/_stream_checkpoint")
