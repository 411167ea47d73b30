"""Presentation tables: wide results, season standings and the top-ten score table.

Each builder is a pure ``DataFrame -> DataFrame`` function; the incremental refresh in
``plans.pipeline`` and the declarative final state in ``plans.state`` both use them.
Standings aggregate first and rank afterwards, so the window only sees one row per
driver (or team) and season, never the raw results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import position_score
from paddock.operators.relational import latest_snapshot, rank_within
from paddock.plans import state
from paddock.sources.feeds import FEEDS, to_processed
from paddock.sources.layouts import FeedTables

DRIVER_KEYS = ["race_year", "driver_name", "driver_nationality", "team"]
TEAM_KEYS = ["race_year", "team"]


def standings(race_results: DataFrame, keys: list[str], order: tuple[str, ...]) -> DataFrame:
    """Season totals per ``keys`` with ``total_points``, ``wins`` and a within-season ``rank``.

    ``order`` names the ranking measures, most important first, each descending;
    equal measures share a rank and the next rank skips.
    """
    totals = race_results.groupBy(*keys).agg(
        F.sum("points").alias("total_points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"))
    ranked = totals.withColumn(
        "rank", rank_within(["race_year"], [F.col(c).desc_nulls_last() for c in order]))
    data_keys = [k for k in keys if k != "race_year"]
    return ranked.select(*data_keys, "total_points", "wins", "rank", "race_year")


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Drivers ranked within each season by wins, then points (per driver and team)."""
    return standings(race_results, DRIVER_KEYS, ("wins", "total_points"))


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Teams ranked within each season by points, then wins."""
    return standings(race_results, TEAM_KEYS, ("total_points", "wins"))


def scores(results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame,
           cutoff: int = 10) -> DataFrame:
    """Top-``cutoff`` finishes with ``normalized_point = cutoff + 1 - position``.

    A score independent of each era's points scale.  Inner joins by id; repeated
    dimension ids multiply rows.
    """
    r = results.where(F.col("position") <= cutoff).select(
        "race_id", "driver_id", "constructor_id", "position", "points")
    d = drivers.select("driver_id", F.col("name").alias("driver_name"))
    c = constructors.select("constructor_id", F.col("name").alias("team_name"))
    ra = races.select("race_id", "race_year")
    joined = (r.join(ra, "race_id")
               .join(c, "constructor_id")
               .join(d, "driver_id"))
    return joined.select("race_year", "team_name", "driver_name", "position", "points",
                         position_score("position", cutoff).alias("normalized_point"))


def race_report(race_results: DataFrame, race_year: int, circuit_location: str) -> DataFrame:
    """One season's results at one location (exact text match), most points first."""
    return (race_results
            .where((F.col("race_year") == race_year) & (F.col("circuit_location") == circuit_location))
            .orderBy(F.col("points").desc_nulls_last()))


# ---------------------------------------------------------------------------
# Final-state frames read from feed tables


def final_race_results(spark: SparkSession, root: str, created_at=None,
                       seasons: list[int] | None = None) -> DataFrame:
    return state.final_race_results(FeedTables(spark, root), created_at, seasons)


def final_scores(spark: SparkSession, root: str) -> DataFrame:
    """The score table over the final processed results and the newest snapshots."""
    source = FeedTables(spark, root)
    results = state.processed(source, "results")
    dims = {name: to_processed(latest_snapshot(source.read(name)), FEEDS[name])
            for name in ("drivers", "constructors", "races")}
    return scores(results, dims["drivers"], dims["constructors"], dims["races"])


def run_race_report(spark: SparkSession, root: str, race_year: int = 2020,
                    circuit_location: str | None = None) -> DataFrame:
    """Race report; without a location, the season's first location in code-point order."""
    rr = final_race_results(spark, root, seasons=[race_year])
    if circuit_location is None:
        circuit_location = rr.agg(F.min("circuit_location")).first()[0]
    return race_report(rr, race_year, circuit_location)


def run_final_driver_standings(spark: SparkSession, root: str) -> DataFrame:
    """Driver standings of every season, computed from the final wide results in one pass."""
    return driver_standings(final_race_results(spark, root))
