"""How a race went, lap by lap: phases of even pace, passes on the track, lasting summaries of the laps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.relational import gather
from paddock.operators.tables import replace_in_blocks
from paddock.plans import pipeline, state
from paddock.sources.layouts import FeedTables

PHASE_COST = 0.1  # what a further phase must save in squared differences of log times
# Sizes of the sketches: errors of about 0.8% of the drivers and 0.3% of a lap's place.
DRIVER_SKETCH_BITS = 14
TIME_SKETCH_ITEMS = 1024


def phase_starts(times: np.ndarray, cost: float = PHASE_COST) -> list[int]:
    """Where the phases begin that give the least sum of squared differences of log times plus costs."""
    x = np.log(times)
    x -= x.mean()
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    least, start = np.zeros(len(x) + 1), np.zeros(len(x) + 1, int)
    for end in range(1, len(x) + 1):
        # The last phase may begin at any lap before ``end``.
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / np.arange(end, 0, -1)
        totals = least[:end] + spread + cost
        start[end] = totals.argmin()
        least[end] = totals[start[end]]
    found, end = [], len(x)
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def _phases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["race_id", "driver_id", "first_lap", "last_lap", "laps", "mean_ms"]
    for batch in batches:
        rows = []
        for race, driver, laps, times in zip(*batch.columns):
            laps, times = laps.values.to_numpy(), times.values.to_numpy().astype(float)
            starts = phase_starts(times)
            for a, b in zip(starts, [*starts[1:], len(laps)]):
                rows.append((race.as_py(), driver.as_py(), int(laps[a]), int(laps[b - 1]), b - a, times[a:b].mean()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.float64()))], names=names)


def pace_phases(lap_times: DataFrame) -> DataFrame:
    """Each driver's race as runs of laps of even pace: one row per phase.

    A lap's time is its least milliseconds; laps without a positive time are left out.  A
    group holds one driver's laps of one race.
    """
    laps = lap_times.where("race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL AND milliseconds > 0")
    laps = gather(laps.select("race_id", "driver_id", "lap", "milliseconds"), "race_id", "driver_id")
    laps = laps.groupBy("race_id", "driver_id", "lap").agg(F.min("milliseconds").alias("ms"))
    runs = laps.groupBy("race_id", "driver_id").agg(F.sort_array(F.collect_list(F.struct("lap", "ms"))).alias("run"))
    return runs.select("race_id", "driver_id", F.col("run.lap").alias("laps"), F.col("run.ms").alias("times")).mapInArrow(
        _phases, "race_id LONG, driver_id LONG, first_lap INT, last_lap INT, laps LONG, mean_ms DOUBLE")


def on_track_passes(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Who passed whom between two laps, unless one of them stopped on either lap.

    Two cars meet only within one lap of one race, and only if neither stopped.
    """
    key = ["race_id", "driver_id", "lap"]
    places = gather(lap_times.dropna(subset=[*key, "position"]).select(*key, "position"), "race_id", "driver_id")
    places = places.groupBy(*key).agg(F.min("position").alias("new"))
    order = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    moves = places.withColumns({"old": F.lag("new").over(order), "before": F.lag("lap").over(order)}).where("before = lap - 1")
    stops = pit_stops.select("race_id", "driver_id", F.explode(F.array(F.col("lap"), F.col("lap") + 1)).alias("lap"))
    moves = moves.join(stops, key, "left_anti").drop("before")
    passed = moves.select("race_id", "lap", F.col("driver_id").alias("passed_driver_id"), F.col("old").alias("_old"), F.col("new").alias("_new"))
    return moves.join(passed, ["race_id", "lap"]).where("old > _old AND new < _new").select(
        "race_id", "lap", "driver_id", "passed_driver_id", F.col("old").alias("old_place"), F.col("new").alias("new_place"))


def lap_sketches(lap_times: DataFrame) -> DataFrame:
    """One summary per race: its number of laps, a sketch of its drivers and one of its lap times."""
    laps = lap_times.dropna(subset=["race_id", "milliseconds"]).select("race_id", "driver_id", "lap", "milliseconds").distinct()
    return laps.groupBy("race_id").agg(
        F.count("*").alias("laps"), F.hll_sketch_agg("driver_id", DRIVER_SKETCH_BITS).alias("drivers"),
        F.kll_sketch_agg_bigint(F.col("milliseconds").cast("bigint"), TIME_SKETCH_ITEMS).alias("times"))


def store_lap_sketches(lap_times: DataFrame, table: str, path: str | None = None) -> None:
    """Store the summaries of the races in ``lap_times``; those of other races stay as they are."""
    replace_in_blocks(lap_sketches(lap_times), table, "race_id", path)


def figures_from_sketches(sketches: DataFrame, race_years: DataFrame, race_circuits: DataFrame) -> DataFrame:
    """``(kind, id, races, laps_counted, drivers, median_ms, p90_ms)`` per season and circuit, from the summaries alone."""
    groups = (race_years.select("race_id", F.lit("season").alias("kind"), F.col("race_year").cast("bigint").alias("id"))
              .unionByName(race_circuits.select("race_id", F.lit("circuit").alias("kind"), F.col("circuit_id").alias("id"))))
    merged = sketches.join(groups, "race_id").groupBy("kind", "id").agg(
        F.count("*").alias("races"), F.sum("laps").alias("laps_counted"),
        F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("drivers"), F.kll_merge_agg_bigint("times").alias("times"))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("times", F.lit(q)).cast("int")
    return merged.select("kind", "id", "races", "laps_counted", "drivers", quantile(0.5).alias("median_ms"), quantile(0.9).alias("p90_ms"))


# ---------------------------------------------------------------------------
# Jobs over feed tables


def run_pace_phases(spark: SparkSession, root: str) -> DataFrame:
    return pace_phases(state.processed(FeedTables(spark, root), "lap_times"))


def run_on_track_passes(spark: SparkSession, root: str) -> DataFrame:
    source = FeedTables(spark, root)
    return on_track_passes(state.processed(source, "lap_times"), state.processed(source, "pit_stops"))


def run_lap_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of every race's laps, then take season and circuit figures from the stored ones."""
    source, layers = FeedTables(spark, root), pipeline.new_layers(spark, "sketches")
    pipeline.create_layers(spark, layers)
    table = layers.processed("lap_sketches")
    store_lap_sketches(state.processed(source, "lap_times"), table, layers.folder(table))
    return figures_from_sketches(spark.table(table), state.latest_race_years(source), state.latest_race_circuits(source))
