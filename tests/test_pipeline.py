"""Incremental loads: partition replacement, season re-ranking, idempotence and resume."""

import os

import pytest
from pyspark.sql import functions as F

from feeds_factory import write_feeds
from helpers import same_rows
from paddock.plans import pipeline, presentation, state
from paddock.sources.layouts import FeedTables

THREE = [("2021-01-01", [1, 2], None), ("2021-01-08", [3], None), ("2021-01-15", [4], None)]


def _files(folder):
    out = {}
    for dirpath, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(dirpath, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


def _path(location):
    return location.replace("file:", "")


@pytest.fixture
def feeds(spark, tmp_path):
    return write_feeds(spark, str(tmp_path / "feeds"), THREE)


def test_last_delivery_reranks_only_its_season(spark, feeds):
    source, layers = FeedTables(spark, feeds), pipeline.new_layers(spark, "test")
    pipeline.process_delivery(spark, source, layers, "2021-01-01")
    pipeline.process_delivery(spark, source, layers, "2021-01-08")
    standings_dir = _path(layers.location("presentation")) + "/driver_standings"
    before_2020 = {p: t for p, t in _files(standings_dir).items() if "race_year=2020" in p}
    touched = pipeline.process_delivery(spark, source, layers, "2021-01-15")
    after_2020 = {p: t for p, t in _files(standings_dir).items() if "race_year=2020" in p}
    assert before_2020 and before_2020 == after_2020
    got = {(r.driver_name, r.total_points, r.wins, r.rank) for r in touched.collect()}
    assert got == {("B Bravo", 30.5, 1, 1), ("A Alpha", 25.0, 1, 2)}
    all_2020 = spark.table(layers.presentation("driver_standings")).where("race_year = 2020")
    assert all_2020.count() == 6


def test_loading_a_delivery_twice_equals_once(spark, feeds):
    source, layers = FeedTables(spark, feeds), pipeline.new_layers(spark, "test")
    for d in ("2021-01-01", "2021-01-08"):
        pipeline.process_delivery(spark, source, layers, d)
    once = {t: spark.table(t).drop("ingestion_date", "created_date").toPandas()
            for t in (layers.processed("results"), layers.presentation("race_results"),
                      layers.presentation("driver_standings"))}
    pipeline.process_delivery(spark, source, layers, "2021-01-08")
    for t, df in once.items():
        same_rows(spark.table(t).drop("ingestion_date", "created_date"), df)


def test_empty_delivery_changes_no_fact_partition(spark, feeds, tmp_path):
    source, layers = FeedTables(spark, feeds), pipeline.new_layers(spark, "test")
    pipeline.process_delivery(spark, source, layers, "2021-01-01")
    results_dir = _path(layers.location("processed")) + "/results"
    before = _files(results_dir)
    pipeline.load_feed(spark, source, layers, "results", "1999-01-01")
    assert _files(results_dir) == before


def test_partial_resend_replaces_the_whole_race(spark, tmp_path):
    root = write_feeds(spark, str(tmp_path / "feeds"),
                       [("2021-01-01", [1, 2], None), ("2021-01-08", [2], {(2, 3)})])
    source, layers = FeedTables(spark, root), pipeline.new_layers(spark, "test")
    pipeline.resume(spark, source, layers)
    race2 = spark.table(layers.processed("results")).where("race_id = 2").collect()
    assert [(r.driver_id, r.file_date) for r in race2] == [(3, "2021-01-08")]
    same_rows(spark.table(layers.processed("results")), state.processed(source, "results").toPandas())


def test_replay_equals_the_declarative_final_state(spark, feeds):
    source, layers = FeedTables(spark, feeds), pipeline.new_layers(spark, "test")
    report = pipeline.replay_all_deliveries(spark, source, layers)
    assert sorted((r.file_date, r.results_rows, r.races_written, r.seasons_reranked) for r in report.collect()) == [
        ("2021-01-01", 8, 2, 1), ("2021-01-08", 2, 1, 1), ("2021-01-15", 2, 1, 1)]
    final = state.final_race_results(source)
    same_rows(pipeline._race_results(spark, layers), final.toPandas())
    same_rows(spark.table(layers.presentation("driver_standings")),
              presentation.driver_standings(final).toPandas())
    for feed in ("results", "lap_times", "pit_stops", "qualifying", "drivers"):
        same_rows(spark.table(layers.processed(feed)), state.processed(source, feed).toPandas())


def test_resume_after_an_interrupted_delivery(spark, feeds):
    source = FeedTables(spark, feeds)
    clean = pipeline.new_layers(spark, "clean")
    pipeline.resume(spark, source, clean)

    stopped = pipeline.new_layers(spark, "stopped")
    pipeline.resume(spark, source, stopped, until="2021-01-08")
    # The next delivery stops after all of its writes, just before its completion record.
    pipeline.ingest_delivery(spark, source, stopped, "2021-01-15")
    pipeline.refresh_presentation(spark, stopped, "2021-01-15")
    assert "2021-01-15" not in pipeline.completed_deliveries(spark, stopped)
    assert pipeline.resume(spark, source, stopped) == ["2021-01-15"]
    assert pipeline.resume(spark, source, stopped) == []
    for name in pipeline.PRESENTATION_TABLES:
        same_rows(spark.table(stopped.presentation(name)), spark.table(clean.presentation(name)).toPandas())
    counts = {r.table_name: r.row_count for r in pipeline.table_counts(spark, stopped).collect()}
    assert counts["race_results"] == 12 and counts["results"] == 12 and len(counts) == 12


def test_rebuild_refuses_layers_around_the_raw_feeds(spark, feeds):
    source = FeedTables(spark, feeds)
    around = pipeline.Layers(root=os.path.dirname(feeds), prefix="pd_guard")
    with pytest.raises(ValueError):
        pipeline.rebuild_layers(spark, source, around)


def test_rebuild_twice_gives_the_same_counts(spark, feeds):
    source, layers = FeedTables(spark, feeds), pipeline.new_layers(spark, "test")
    first = sorted(pipeline.rebuild_layers(spark, source, layers).collect())
    second = sorted(pipeline.rebuild_layers(spark, source, layers).collect())
    assert first == second and len(first) == 12


def test_replace_partitions_aligns_columns_by_name(spark, tmp_path):
    from paddock.operators.tables import replace_partitions
    layers = pipeline.new_layers(spark, "align")
    pipeline.create_layers(spark, layers)
    t = layers.processed("swap")
    replace_partitions(spark.createDataFrame([(1, 10, 20)], "race_id bigint, a int, b int"), t, "race_id")
    replace_partitions(spark.createDataFrame([(30, 40, 2)], "b int, a int, race_id bigint"), t, "race_id")
    got = sorted((r.race_id, r.a, r.b) for r in spark.table(t).collect())
    assert got == [(1, 10, 20), (2, 40, 30)]


def test_bootstrap_equals_replay(spark, tmp_path):
    root = write_feeds(spark, str(tmp_path / "feeds"),
                       THREE + [("2021-01-22", [2], {(2, 3)}), ("2021-01-29", [], None)])
    source = FeedTables(spark, root)
    replayed, booted = pipeline.new_layers(spark, "replayed"), pipeline.new_layers(spark, "booted")
    pipeline.resume(spark, source, replayed)
    assert pipeline.bootstrap(spark, source, booted) == source.deliveries()
    assert pipeline.resume(spark, source, booted) == []
    for feed in ("circuits", "races", "constructors", "drivers", "results", "lap_times", "pit_stops", "qualifying"):
        same_rows(spark.table(booted.processed(feed)), spark.table(replayed.processed(feed)).toPandas())
    for name in pipeline.PRESENTATION_TABLES:
        same_rows(spark.table(booted.presentation(name)), spark.table(replayed.presentation(name)).toPandas())
    same_rows(pipeline.delivery_log(spark, booted), pipeline.delivery_log(spark, replayed).toPandas())


def test_a_race_that_changes_season_leaves_its_old_season(spark):
    from paddock.operators.tables import replace_partitions
    layers = pipeline.new_layers(spark, "moved")
    pipeline.create_layers(spark, layers)
    table = layers.presentation("moved_results")
    rows = spark.createDataFrame([(2020, 1, "a"), (2020, 2, "b")], "race_year int, race_id bigint, v string")
    replace_partitions(rows, table, pipeline.RACE_RESULTS_KEYS)
    later = spark.createDataFrame([(2021, 2, "b2")], "race_year int, race_id bigint, v string")
    assert pipeline._drop_moved_races(spark, table, later) == {2020}
    replace_partitions(later, table, pipeline.RACE_RESULTS_KEYS)
    spark.catalog.refreshTable(table)
    assert sorted((r.race_year, r.race_id, r.v) for r in spark.table(table).collect()) == [
        (2020, 1, "a"), (2021, 2, "b2")]
