"""Standings and rankings on a hand-made season (all rows are made up for the test)."""

import pytest

from paddock.plans import analysis, presentation

# race_id, race_year, driver, team, position, points; each driver has one nationality.
ROWS = [
    (1, 2020, "A", "Red", 1, 25.0), (1, 2020, "B", "Blue", 2, 18.0), (1, 2020, "C", "Blue", 10, 1.0),
    (1, 2020, "D", "Red", 11, 0.0), (2, 2020, "C", "Red", 1, 25.0), (2, 2020, "B", "Blue", 2, 18.0),
    (2, 2020, "E", "Blue", 3, 15.0), (2, 2020, "A", "Red", None, 0.0), (3, 2021, "A", "Red", 1, 25.0),
    (3, 2021, "B", "Blue", 2, 18.0), (4, 2021, "B", "Blue", 1, 12.5), (4, 2021, "A", "Red", None, 0.0),
]


@pytest.fixture(scope="module")
def race_results(spark):
    df = spark.createDataFrame(ROWS, "race_id bigint, race_year int, driver_name string, team string, "
                                     "position int, points float")
    return df.selectExpr("*", "concat('N', driver_name) AS driver_nationality")


def _standings(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_driver_standings_rank_wins_before_points(race_results):
    got = _standings(presentation.driver_standings(race_results),
                     "race_year", "driver_name", "team", "total_points", "wins", "rank")
    assert got == {
        (2020, "A", "Red", 25.0, 1, 1), (2020, "C", "Red", 25.0, 1, 1), (2020, "B", "Blue", 36.0, 0, 3),
        (2020, "E", "Blue", 15.0, 0, 4), (2020, "C", "Blue", 1.0, 0, 5), (2020, "D", "Red", 0.0, 0, 6),
        (2021, "B", "Blue", 30.5, 1, 1), (2021, "A", "Red", 25.0, 1, 2),
    }


def test_constructor_standings_rank_points_before_wins(race_results):
    got = _standings(presentation.constructor_standings(race_results),
                     "race_year", "team", "total_points", "wins", "rank")
    assert got == {(2020, "Blue", 52.0, 0, 1), (2020, "Red", 50.0, 2, 2),
                   (2021, "Blue", 30.5, 1, 1), (2021, "Red", 25.0, 1, 2)}


@pytest.fixture(scope="module")
def scores(race_results):
    top = race_results.where("position <= 10")
    return top.selectExpr("race_year", "team AS team_name", "driver_name", "position", "points",
                          "11 - position AS normalized_point")


def test_score_table_keeps_tenth_and_drops_eleventh_and_unclassified(scores):
    assert scores.count() == 9


def test_ranked_drivers(scores):
    got = _standings(analysis.ranked(scores, "driver_name", "driver_rank", 1),
                     "driver_name", "total_races", "total_points", "avg_point", "driver_rank")
    assert got == {("A", 2, 20, 10.0, 1), ("B", 4, 37, 9.25, 2), ("C", 2, 11, 5.5, 3)}


def test_ranked_teams_count_cars_and_round(scores):
    got = _standings(analysis.ranked(scores, "team_name", "team_rank", 1),
                     "team_name", "total_races", "total_points", "avg_point", "team_rank")
    assert got == {("Red", 3, 30, 10.0, 1), ("Blue", 6, 46, 7.67, 2)}


def test_rank_uses_unrounded_mean(spark):
    # 7.125 and 7.13 round to the same value but must rank apart.
    df = spark.createDataFrame([("X", 57, 8), ("Y", 713, 100)], "driver_name string, s bigint, n bigint")
    scores = df.selectExpr("driver_name", "explode(sequence(1, n)) AS i", "s", "n").selectExpr(
        "driver_name", "CASE WHEN i <= s % n THEN CAST(s DIV n AS INT) + 1 ELSE CAST(s DIV n AS INT) END AS normalized_point")
    got = _standings(analysis.ranked(scores, "driver_name", "driver_rank", 0),
                     "driver_name", "avg_point", "driver_rank")
    assert got == {("X", 7.13, 2), ("Y", 7.13, 1)}


def test_top_k_ties_at_the_cut_go_to_the_lower_name(spark):
    rows = [(2020, n, p) for n, p in (("b", 9), ("a", 9), ("c", 9), ("d", 10))]
    scores = spark.createDataFrame(rows, "race_year int, driver_name string, normalized_point int")
    got = {r.driver_name for r in analysis.top_by_year(scores, "driver_name", k=2, more_than=0).collect()}
    assert got == {"d", "a"}


def test_season_summary_has_one_row_for_an_empty_season(race_results):
    row = analysis.season_summary(race_results.withColumn("race_name", race_results.team), 1999).collect()
    assert [(r.race_year, r.row_count, r.race_names, r.total_points) for r in row] == [(1999, 0, 0, None)]


def test_team_rows_come_in_order(scores):
    dominant = analysis.dominance(scores, "team_name", 2020, 2021, more_than=2)
    assert [tuple(r) for r in dominant.collect()] == [("Red", 3, 30, 10.0), ("Blue", 6, 46, 7.67)]
    by_year = analysis.top_by_year(scores, "team_name", k=2, more_than=2)
    assert [tuple(r) for r in by_year.collect()] == [
        (2020, "Red", 2, 20, 10.0), (2020, "Blue", 4, 27, 6.75), (2021, "Red", 1, 10, 10.0), (2021, "Blue", 2, 19, 9.5)]


def test_race_report_lists_one_place_with_most_points_first(spark):
    rows = [(2020, "Town", 18.0), (2020, "Town", None), (2020, "town", 30.0), (2021, "Town", 26.0), (2020, "Town", 25.0)]
    df = spark.createDataFrame(rows, "race_year int, circuit_location string, points float")
    assert [r.points for r in presentation.race_report(df, 2020, "Town").collect()] == [25.0, 18.0, None]
