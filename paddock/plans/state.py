"""The processed and presentation layers after every delivery, stated declaratively.

Loading deliveries one by one, each replacing the race partitions it carries, ends in
a state that has a closed form: per race, the rows of the latest delivery carrying it.
Likewise each dimension ends as its newest snapshot, and each race's wide results come
from the latest delivery whose rows survive the joins with that delivery's own
snapshots.  Analyses read these frames, so they cost one pass over the feeds instead
of a replay; tests check that a replay through the incremental loaders gives the same
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import audit_timestamp
from paddock.operators.relational import (
    latest_per_key,
    latest_per_key_window,
    latest_snapshot,
)
from paddock.sources.feeds import FEEDS, to_processed

RACE_RESULTS_COLUMNS = [
    "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
    "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position",
    "file_date", "created_date", "race_id",
]


def processed(source, feed: str, data_source: str = "", ingested_at=None) -> DataFrame:
    """A processed table as it stands after every delivery has been loaded in order."""
    spec = FEEDS[feed]
    raw = source.read(spec)
    raw = latest_per_key(raw, spec.key) if spec.kind == "fact" else latest_snapshot(raw)
    return to_processed(raw, spec, data_source, ingested_at)


def all_deliveries(source, feed: str, data_source: str = "", ingested_at=None) -> DataFrame:
    """Every delivery of a feed in processed form (each row keeps its ``file_date``)."""
    spec = FEEDS[feed]
    return to_processed(source.read(spec), spec, data_source, ingested_at)


def join_wide(results: DataFrame, races: DataFrame, constructors: DataFrame, drivers: DataFrame,
              circuits: DataFrame, same_delivery: bool, created_at=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Processed results joined to races, circuits, constructors and drivers (inner joins).

    ``keep`` names ids (``driver_id``, ``constructor_id``) to return as well.

    With ``same_delivery`` each row only meets dimension rows of its own ``file_date``;
    that is how one delivery's refresh sees the snapshots loaded with it.  Whether a
    dimension is broadcast is left to the planner's size threshold and to adaptive
    execution, which know its bytes.
    """
    extra = ["file_date"] if same_delivery else []
    r = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position", "file_date")
    ra = races.select(F.col("race_id"), "race_year", F.col("name").alias("race_name"),
                      F.col("race_timestamp").alias("race_date"), "circuit_id", *extra)
    ci = circuits.select("circuit_id", F.col("location").alias("circuit_location"), *extra)
    co = constructors.select("constructor_id", F.col("name").alias("team"), *extra)
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"),
                        F.col("number").alias("driver_number"),
                        F.col("nationality").alias("driver_nationality"), *extra)
    race_circuit = ra.join(ci, ["circuit_id", *extra], "inner")
    joined = (r.join(race_circuit, ["race_id", *extra], "inner")
               .join(co, ["constructor_id", *extra], "inner")
               .join(dr, ["driver_id", *extra], "inner"))
    return joined.select(*[c for c in RACE_RESULTS_COLUMNS if c != "created_date"],
                         audit_timestamp(created_at).alias("created_date"), *keep).select(*RACE_RESULTS_COLUMNS, *keep)


def delivered_race_results(source, created_at=None) -> DataFrame:
    """The wide results rows that each delivery writes, those replaced later included."""
    return join_wide(*[all_deliveries(source, f) for f in ("results", "races", "constructors", "drivers", "circuits")],
                     same_delivery=True, created_at=created_at)


def final_race_results(source, created_at=None, seasons: list[int] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The wide results table after every delivery (see ``plans.presentation``).

    With ``seasons`` only their rows are returned, and only races that some snapshot lists
    in one of them are joined.  All deliveries of those races count, so a race that moved
    to another season is found there and not in its old one.
    """
    results = all_deliveries(source, "results")
    if seasons is not None:
        listed = source.read("races").where(F.col("year").isin(list(seasons)))
        results = results.join(listed.select(F.col("raceId").alias("race_id")).distinct(), "race_id", "left_semi")
    joined = join_wide(results, all_deliveries(source, "races"),
                       all_deliveries(source, "constructors"), all_deliveries(source, "drivers"),
                       all_deliveries(source, "circuits"), same_delivery=True, created_at=created_at, keep=keep)
    final = latest_per_key_window(joined, "race_id")
    return final if seasons is None else final.where(F.col("race_year").isin(list(seasons)))


def latest_race_years(source) -> DataFrame:
    """Distinct (race_id, race_year) pairs of the newest races snapshot, both non-null."""
    races = latest_snapshot(source.read("races"))
    return (races.where(F.col("raceId").isNotNull() & F.col("year").isNotNull())
                 .select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"))
                 .distinct())


def latest_race_rounds(source) -> DataFrame:
    """``(race_id, race_year, round)`` of the newest races snapshot: the least round listed with each year."""
    races = latest_snapshot(source.read("races")).dropna(subset=["raceId", "year", "round"])
    return races.groupBy(F.col("raceId").alias("race_id"), F.col("year").alias("race_year")).agg(F.min("round").alias("round"))


def latest_race_circuits(source) -> DataFrame:
    """Distinct (race_id, circuit_id) pairs of the newest races snapshot, both non-null."""
    races = latest_snapshot(source.read("races"))
    return (races.where(F.col("raceId").isNotNull() & F.col("circuitId").isNotNull())
                 .select(F.col("raceId").alias("race_id"), F.col("circuitId").alias("circuit_id"))
                 .distinct())
