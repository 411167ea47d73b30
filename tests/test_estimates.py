"""Season reports over stored tables, and approximate figures held against exact ones."""

import pytest

from helpers import data_dir, same_rows
from paddock.plans import analysis, presentation

LAPS = """
WITH kept AS (SELECT * FROM lap_times QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId)),
timed AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM kept WHERE raceId IS NOT NULL AND milliseconds IS NOT NULL)
SELECT raceId, list(milliseconds) AS times FROM timed GROUP BY raceId
"""
DRIVERS = """
WITH kept AS (SELECT * FROM lap_times QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId)),
years AS (SELECT DISTINCT raceId, year FROM races WHERE year IS NOT NULL AND file_date = (SELECT max(file_date) FROM races))
SELECT year, count(DISTINCT driverId) AS drivers FROM kept JOIN years USING (raceId) GROUP BY year
"""


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_season_results_hold_the_whole_season(spark, root):
    season = presentation.final_race_results(spark, root).where("race_year = 2020").toPandas()
    assert len(season)
    same_rows(analysis.run_season_results(spark, root, 2020), season)
