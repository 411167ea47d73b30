"""Plans that stay small over very many laps, and the rows that they must still give."""

import re

import pytest

from feeds_factory import write_feeds
from paddock.operators import relational
from paddock.plans import audits, pace
from paddock.sources import FeedTables

LAPS = [(1, 1, 3, 90000), (1, 1, 2, 90000), (1, 2, 5, 90000), (1, 2, None, 90000), (1, 3, 1, 90001),
        (2, 1, None, 80000), (2, 1, 7, 80001)]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def grouped_before_shuffle(plan: str, column: str) -> list[str]:
    """Aggregates by ``column`` that take rows straight from a scan."""
    lines = plan.splitlines()
    found = [i for i, line in enumerate(lines) if re.search(rf"Aggregate\(keys=\[[^\]]*\b{column}#", line)]
    below = {i: next(x for x in lines[i + 1:] if "Exchange" in x or "Scan" in x) for i in found}
    assert found
    return [lines[i] for i, line in below.items() if "Scan" in line]


@pytest.fixture(scope="module")
def lap_times(spark):
    return spark.createDataFrame([(*row[:3], 1, row[3]) for row in LAPS],
                                 "race_id long, driver_id long, lap int, position int, milliseconds int")


@pytest.fixture(scope="module")
def pit_stops(spark):
    return spark.createDataFrame([(1, 1, 1, 2)], "race_id long, driver_id long, stop int, lap int")


@pytest.fixture(scope="module")
def feeds(spark, scratch):
    return FeedTables(spark, write_feeds(spark, f"{scratch}/large", [("2021-01-01", [1, 2], None)]))


@pytest.fixture
def many_laps(spark, monkeypatch):
    """5,000 laps of 500 races, each there twice, where a task may group 100."""
    monkeypatch.setattr(relational, "ROWS_GROUPED", 100)
    laps_once = spark.range(5000).selectExpr("id DIV 10 AS race_id", "id % 3 AS driver_id", "CAST(id % 10 AS INT) AS lap",
                                             "CAST(90000 + id % 10 AS INT) AS milliseconds")
    return laps_once.union(laps_once)


def test_passes_group_laps_after_the_shuffle(lap_times, pit_stops):
    assert not grouped_before_shuffle(plan_of(pace.on_track_passes(lap_times, pit_stops)), "lap")


def test_phases_group_laps_after_the_shuffle(lap_times):
    assert not grouped_before_shuffle(plan_of(pace.pace_phases(lap_times)), "lap")


def test_orphans_are_found_without_broadcasting_races_or_drivers(feeds):
    tables = [feeds.read(name) for name in ("results", "races", "drivers", "constructors", "circuits")]
    plan = plan_of(audits.join_orphans_audit(*tables))
    assert all(re.search(rf"SortMergeJoin \[{key}#", plan) for key in ("raceId", "driverId"))


def test_repeated_rows_are_counted_after_the_shuffle(feeds):
    assert not grouped_before_shuffle(plan_of(audits.duplicate_rows_report(feeds)), "milliseconds")
