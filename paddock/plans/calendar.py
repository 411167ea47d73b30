"""Circuits and race calendars from the newest races and circuits snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import PLACEHOLDER, is_clock_time
from paddock.operators.relational import latest_snapshot
from paddock.plans import state
from paddock.sources.layouts import FeedTables

CIRCUIT_COLUMNS = ["circuit_id", "circuit_ref", "name", "location", "country", "latitude",
                   "longitude", "altitude"]
RACE_COLUMNS = ["race_id", "race_year", "round", "circuit_id", "name", "race_timestamp"]


def circuit_races_in_year(circuits: DataFrame, races: DataFrame, race_year: int) -> DataFrame:
    """Every (circuit, race of the season) pair with equal circuit ids; repeats multiply."""
    season = races.where(F.col("race_year") == race_year).select(
        "circuit_id", F.col("name").alias("race_name"), "round")
    c = circuits.select("circuit_id", F.col("name").alias("circuit_name"), "location", "country")
    return (c.join(season, "circuit_id", "inner")
             .select("circuit_name", "location", "country", "race_name", "round"))


def circuits_without_races(circuits: DataFrame, races: DataFrame, race_year: int) -> DataFrame:
    """Circuits no race of the season points at; a NULL circuit id matches nothing and stays."""
    season = races.where(F.col("race_year") == race_year).select("circuit_id")
    return circuits.join(season, "circuit_id", "left_anti").select(*CIRCUIT_COLUMNS)


def early_rounds(races: DataFrame, race_year: int, max_round: int) -> DataFrame:
    """Races of one season up to a round: both conditions required."""
    return races.where((F.col("race_year") == race_year) & (F.col("round") <= max_round)).select(*RACE_COLUMNS)


def season_calendar(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Every race with its circuit's name and country, in calendar order (NULLs last)."""
    c = circuits.select("circuit_id", F.col("name").alias("circuit_name"), "country")
    joined = races.join(c, "circuit_id", "left")
    return (joined.select("race_year", "round", "race_id", F.col("name").alias("race_name"),
                          "race_timestamp", "circuit_name", "country")
                  .orderBy(F.col("race_year").asc_nulls_last(), F.col("round").asc_nulls_last(),
                           F.col("race_id").asc_nulls_last()))


def unparsable_race_times(raw_races: DataFrame) -> DataFrame:
    """Raw race rows whose time is present, not the placeholder, and not a valid clock time."""
    t = F.col("time")
    bad = t.isNotNull() & (t != F.lit(PLACEHOLDER)) & ~is_clock_time(t)
    return raw_races.where(bad).select(F.col("raceId").alias("race_id"),
                                       F.col("year").alias("race_year"), "date", "time")


def _latest(spark: SparkSession, root: str):
    source = FeedTables(spark, root)
    return state.processed(source, "circuits"), state.processed(source, "races")


def run_circuit_races_in_year(spark: SparkSession, root: str, race_year: int = 2019) -> DataFrame:
    circuits, races = _latest(spark, root)
    return circuit_races_in_year(circuits, races, race_year)


def run_circuits_without_races(spark: SparkSession, root: str, race_year: int = 2019) -> DataFrame:
    circuits, races = _latest(spark, root)
    return circuits_without_races(circuits, races, race_year)


def run_early_rounds(spark: SparkSession, root: str, race_year: int = 2021,
                     max_round: int = 5) -> DataFrame:
    return early_rounds(state.processed(FeedTables(spark, root), "races"), race_year, max_round)


def run_season_calendar(spark: SparkSession, root: str) -> DataFrame:
    circuits, races = _latest(spark, root)
    return season_calendar(races, circuits)


def run_unparsable_race_times(spark: SparkSession, root: str) -> DataFrame:
    return unparsable_race_times(latest_snapshot(FeedTables(spark, root).read("races")))
