"""Who dominated: driver and team rankings over the top-ten score table, plus season views.

The score table has one row per top-ten finish; every measure here is an aggregate of
it.  Means are rounded half up in exact integer arithmetic, while rankings use the
unrounded mean, so two entities with equal rounded means can still rank apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import exact_mean, mean_half_up
from paddock.operators.relational import latest_snapshot, rank_over_ranges, rank_within
from paddock.plans import presentation
from paddock.sources.feeds import FEEDS, to_processed
from paddock.sources.layouts import FeedTables


def _measures(scores: DataFrame, keys: list[str]) -> DataFrame:
    return scores.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_races"),
                                     F.sum("normalized_point").alias("total_points"))


def dominance(scores: DataFrame, entity: str, first_year: int | None = None,
              last_year: int | None = None, more_than: int = 50) -> DataFrame:
    """Finishes, score total and rounded mean per ``entity`` with more than ``more_than`` finishes."""
    if first_year is not None and last_year is not None:
        scores = scores.where(F.col("race_year").between(first_year, last_year))
    grouped = _measures(scores, [entity]).where(F.col("total_races") > more_than)
    return (grouped.select(entity, "total_races", "total_points",
                           mean_half_up("total_points", "total_races").alias("avg_point"))
                   .orderBy(F.col("avg_point").desc()))


def ranked(scores: DataFrame, entity: str, rank_name: str, more_than: int) -> DataFrame:
    """All-time measures per ``entity`` plus a rank by the unrounded mean, ties sharing a rank."""
    grouped = _measures(scores, [entity]).where(F.col("total_races") > more_than)
    grouped = rank_over_ranges(grouped.withColumn("mean", exact_mean("total_points", "total_races")), "mean", rank_name)
    out = grouped.select(entity, "total_races", "total_points",
                         mean_half_up("total_points", "total_races").alias("avg_point"), rank_name)
    return out.orderBy(F.col("avg_point").desc())


def leaders(scores: DataFrame, entity: str, k: int, more_than: int) -> DataFrame:
    """The ``k`` entities with the best all-time rounded mean; ties at the cut go to the lower name."""
    grouped = _measures(scores, [entity]).where(F.col("total_races") > more_than)
    return (grouped.select(entity, mean_half_up("total_points", "total_races").alias("avg_point"))
                   .orderBy(F.col("avg_point").desc(), F.col(entity).asc_nulls_last())
                   .limit(k)
                   .select(entity))


def top_by_year(scores: DataFrame, entity: str, k: int = 5, more_than: int = 50) -> DataFrame:
    """Season-by-season measures of the all-time top ``k``, for a trend chart.

    The leader list has at most ``k`` rows, so it is broadcast into a semi-join; a
    NULL leader name matches nothing.
    """
    top = F.broadcast(leaders(scores, entity, k, more_than))
    per_year = _measures(scores.join(top, entity, "left_semi"), ["race_year", entity])
    return (per_year.select("race_year", entity, "total_races", "total_points",
                            mean_half_up("total_points", "total_races").alias("avg_point"))
                    .orderBy(F.col("race_year").asc(), F.col("avg_point").desc()))


# ---------------------------------------------------------------------------
# Season views over the wide results


def season_summary(race_results: DataFrame, race_year: int) -> DataFrame:
    """Exactly one row: result rows, distinct race names and points of one season."""
    return (race_results.where(F.col("race_year") == race_year)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("race_name").alias("race_names"),
                 F.sum("points").alias("total_points"))
            .select(F.lit(race_year).cast("int").alias("race_year"), "row_count", "race_names",
                    "total_points"))


def driver_season_totals(race_results: DataFrame, race_year: int, driver_name: str) -> DataFrame:
    """Exactly one row: one driver's points and distinct race names in one season."""
    return (race_results.where((F.col("race_year") == race_year) & (F.col("driver_name") == driver_name))
            .agg(F.sum("points").alias("points"),
                 F.count_distinct("race_name").alias("number_of_races")))


def points_races_by_driver(race_results: DataFrame, race_year: int) -> DataFrame:
    return (race_results.where(F.col("race_year") == race_year).groupBy("driver_name")
            .agg(F.sum("points").alias("points"),
                 F.count_distinct("race_name").alias("number_of_races")))


def points_races_by_year_driver(race_results: DataFrame, race_years: list[int]) -> DataFrame:
    return (race_results.where(F.col("race_year").isin(list(race_years)))
            .groupBy("race_year", "driver_name")
            .agg(F.sum("points").alias("points"),
                 F.count_distinct("race_name").alias("number_of_races")))


def season_points_rank(race_results: DataFrame, race_years: list[int]) -> DataFrame:
    """Drivers ranked within each season by points (ties share a rank; NULL points last)."""
    totals = points_races_by_year_driver(race_results, race_years)
    return totals.withColumn("rank", rank_within(["race_year"], [F.col("points").desc_nulls_last()]))


def drivers_per_nationality(race_results: DataFrame, race_year: int) -> DataFrame:
    """Distinct (nationality, name) pairs per nationality; a NULL name counts once."""
    pairs = (race_results.where(F.col("race_year") == race_year)
             .select("driver_nationality", "driver_name").distinct())
    return pairs.groupBy("driver_nationality").agg(F.count(F.lit(1)).alias("drivers"))


def points_by_nationality(race_results: DataFrame) -> DataFrame:
    return (race_results.groupBy("race_year", "driver_nationality")
            .agg(F.sum("points").alias("points"),
                 F.count_distinct("driver_name").alias("drivers")))


def season_cube(race_results: DataFrame) -> DataFrame:
    """Totals at all levels of season, nationality and team, in one aggregation.

    ``by_year``, ``by_nationality`` and ``by_team`` tell a group of missing values (true)
    from a total over all values (false), as the column is null for both.
    """
    levels = {"by_year": "race_year", "by_nationality": "driver_nationality", "by_team": "team"}
    totals = race_results.cube(*levels.values()).agg(
        *[(F.grouping(c) == 0).alias(flag) for flag, c in levels.items()],
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_distinct("race_id").alias("races"), F.count_distinct("driver_name").alias("drivers"))
    return totals.select(*levels, *levels.values(), "points", "wins", "races", "drivers")


# ---------------------------------------------------------------------------
# Jobs over feed tables


def run_dominant_drivers(spark: SparkSession, root: str, first_year: int = 2011,
                         last_year: int = 2020, more_than: int = 50) -> DataFrame:
    return dominance(presentation.final_scores(spark, root), "driver_name", first_year, last_year,
                     more_than)


def run_dominant_teams(spark: SparkSession, root: str, first_year: int = 2011,
                       last_year: int = 2020, more_than: int = 100) -> DataFrame:
    return dominance(presentation.final_scores(spark, root), "team_name", first_year, last_year,
                     more_than)


def run_ranked_drivers(spark: SparkSession, root: str, more_than: int = 50) -> DataFrame:
    return ranked(presentation.final_scores(spark, root), "driver_name", "driver_rank", more_than)


def run_ranked_teams(spark: SparkSession, root: str, more_than: int = 100) -> DataFrame:
    return ranked(presentation.final_scores(spark, root), "team_name", "team_rank", more_than)


def run_top_drivers_by_year(spark: SparkSession, root: str, k: int = 5,
                            more_than: int = 50) -> DataFrame:
    return top_by_year(presentation.final_scores(spark, root), "driver_name", k, more_than)


def run_top_teams_by_year(spark: SparkSession, root: str, k: int = 5,
                          more_than: int = 100) -> DataFrame:
    return top_by_year(presentation.final_scores(spark, root), "team_name", k, more_than)


def run_season_summary(spark: SparkSession, root: str, race_year: int = 2020) -> DataFrame:
    return season_summary(presentation.final_race_results(spark, root, seasons=[race_year]), race_year)


def run_driver_season_totals(spark: SparkSession, root: str, race_year: int = 2020,
                             driver_name: str | None = None) -> DataFrame:
    """Without a name, the driver listed under id 1 in the newest drivers snapshot."""
    if driver_name is None:
        drivers = to_processed(latest_snapshot(FeedTables(spark, root).read("drivers")), FEEDS["drivers"])
        driver_name = (drivers.where(F.col("driver_id") == 1).agg(F.min("name")).first()[0])
    return driver_season_totals(presentation.final_race_results(spark, root, seasons=[race_year]), race_year, driver_name)


def run_points_races_by_driver(spark: SparkSession, root: str, race_year: int = 2020) -> DataFrame:
    return points_races_by_driver(presentation.final_race_results(spark, root, seasons=[race_year]), race_year)


def run_points_races_by_year_driver(spark: SparkSession, root: str,
                                    race_years=(2019, 2020)) -> DataFrame:
    return points_races_by_year_driver(presentation.final_race_results(spark, root, seasons=list(race_years)),
                                       list(race_years))


def run_season_points_rank(spark: SparkSession, root: str, race_years=(2019, 2020)) -> DataFrame:
    return season_points_rank(presentation.final_race_results(spark, root, seasons=list(race_years)), list(race_years))


def run_drivers_per_nationality(spark: SparkSession, root: str, race_year: int = 2020) -> DataFrame:
    return drivers_per_nationality(presentation.final_race_results(spark, root, seasons=[race_year]), race_year)


def run_points_by_nationality(spark: SparkSession, root: str) -> DataFrame:
    return points_by_nationality(presentation.final_race_results(spark, root))


def run_season_cube(spark: SparkSession, root: str) -> DataFrame:
    return season_cube(presentation.final_race_results(spark, root))


def run_race_report(spark: SparkSession, root: str, race_year: int = 2020,
                    circuit_location: str | None = None) -> DataFrame:
    return presentation.run_race_report(spark, root, race_year, circuit_location)


def run_season_results(spark: SparkSession, root: str, race_year: int = 2020) -> DataFrame:
    """One season's wide results, the season bound as a query parameter (never spliced in)."""
    return spark.sql("SELECT * FROM {rr} WHERE race_year = :race_year",
                     args={"race_year": race_year},
                     rr=presentation.final_race_results(spark, root, seasons=[race_year]))

