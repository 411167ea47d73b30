"""Corrections, moved races, histories and race-by-race totals on hand-made rows (all made up for the test)."""

import pytest

from feeds_factory import write_feeds
from paddock.plans import  pipeline, presentation, revisions, state
from paddock.sources import FeedTables


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns or df.columns) for r in df.collect()), key=str)


def test_corrections_name_who_came_went_and_changed(spark):
    sent = [(1, 1, 1, 25.0, "a"), (1, 2, 2, 18.0, "a"), (1, 3, None, None, "a"),
            (1, 1, 2, 18.0, "b"), (1, 1, 2, 18.0, "b"), (1, 3, None, None, "b"), (1, 4, 1, 25.0, "b"), (2, 1, 1, 25.0, "a")]
    df = spark.createDataFrame(sent, "raceId bigint, driverId bigint, position int, points float, file_date string")
    assert rows(revisions.result_corrections(df)) == [
        (1, "b", 1, "changed", 1, 2, 25.0, 18.0), (1, "b", 2, "removed", 2, None, 18.0, None), (1, "b", 4, "added", None, 1, None, 25.0)]


def test_a_moved_race_touches_the_season_it_leaves(spark):
    written = [(1, 2020, "a"), (1, 2020, "a"), (2, 2020, "a"), (1, 2021, "b"), (2, None, "c")]
    df = spark.createDataFrame(written, "race_id bigint, race_year int, file_date string")
    assert rows(revisions.seasons_to_rerank(df)) == sorted([
        ("a", 2020, 2, 0, 3), ("b", 2020, 0, 1, 1), ("b", 2021, 1, 0, 1), ("c", 2020, 0, 1, 0), ("c", None, 1, 0, 1)], key=str)


def test_a_delivery_processed_again_adds_no_change(spark, scratch):
    source = FeedTables(spark, write_feeds(spark, f"{scratch}/changes", [
        ("2021-01-01", [1, 2], None), ("2021-01-08", [2, 3], None), ("2021-01-15", [1], {(1, 2)})]))
    layers, copy = pipeline.new_layers(spark, "changes"), {}
    for date in ["2021-01-01", "2021-01-08", "2021-01-15", "2021-01-08", "2021-01-15"]:
        stored = revisions.store_standings_changes(spark, source, layers, date)
    keys, measures = presentation.DRIVER_KEYS, ("total_points", "wins", "rank")
    assert rows(stored) == rows(revisions.standings_changes(state.delivered_race_results(source)))
    for r in sorted(stored.collect(), key=lambda r: r.file_date):
        key = tuple(r[k] for k in keys)
        assert (key in copy) == (r.change != "insert")
        copy[key] = tuple(r[m] for m in measures)
        if r.change == "delete":
            del copy[key]
    final = presentation.driver_standings(state.final_race_results(source))
    assert sorted(k + v for k, v in copy.items()) == rows(final, *keys, *measures)


def test_history_parts_at_changes_and_gaps_but_not_at_accent_encoding(spark):
    listed = [(1, "José", "a"), (1, "José", "b"), (1, "Jose", "c"), (1, "José", "d"),
              (2, "X", "a"), (2, "X", "c"), (2, "X", "c"), (None, "X", "a"), (3, None, "d")]
    df = spark.createDataFrame(listed, "id bigint, name string, file_date string")
    assert rows(revisions.dimension_history(df, "id"), "id", "valid_from", "valid_to") == [
        (1, "a", "c"), (1, "c", "d"), (1, "d", None), (2, "a", "b"), (2, "c", "d"), (3, "d", None)]


LAPS = "race_id bigint, driver_id bigint, lap int, milliseconds int"
