"""Layers that keep many races in one partition hold the same rows as those with a folder for each race."""

import pytest

from feeds_factory import write_feeds
from helpers import same_rows
from paddock.operators.tables import replace_in_blocks
from paddock.plans import pipeline
from paddock.sources import FEEDS, FeedTables

SENT = [("2021-01-01", [1, 2], None), ("2021-01-08", [3], None), ("2021-01-15", [2, 4], {(2, 3), (2, 5), (4, 1), (4, 2)})]


@pytest.fixture(scope="module")
def feeds(spark, scratch):
    return write_feeds(spark, f"{scratch}/blocks", SENT)


def _same_tables(spark, layers, expected):
    for table in [*map(layers.processed, FEEDS), *map(layers.presentation, pipeline.PRESENTATION_TABLES)]:
        other = spark.table(table.replace(layers.prefix, expected.prefix)).drop("block")
        same_rows(spark.table(table).select(*other.columns), other.toPandas())


def test_same_rows_after_deliveries_and_a_withdrawal(spark, feeds):
    source = FeedTables(spark, feeds)
    blocks, folders = (pipeline.new_layers(spark, "kept", race_folders=apart) for apart in (False, True))
    for layers in (blocks, folders):
        pipeline.resume(spark, source, layers)
    _same_tables(spark, blocks, folders)
    for layers in (blocks, folders):
        pipeline.withdraw_delivery(spark, source, layers, "2021-01-15")
    _same_tables(spark, blocks, folders)


def test_only_race_results_has_a_folder_for_each_race(spark, feeds):
    layers = pipeline.standing(spark, feeds)
    for table in (layers.processed("results"), layers.presentation("race_results")):
        assert all(r.partition.startswith("block=") for r in spark.sql(f"SHOW PARTITIONS {table}").collect())
    pipeline.run_race_results(spark, feeds)
    apart = pipeline.standing_layers(spark, feeds, race_folders=True).presentation("race_results")
    assert {r.partition for r in spark.sql(f"SHOW PARTITIONS {apart}").collect()} >= {"race_year=2020/race_id=1"}


def test_a_null_key_is_replaced_like_any_other(spark):
    layers = pipeline.new_layers(spark, "nulls")
    pipeline.create_layers(spark, layers)
    table = layers.processed("keyed")
    for rows in ([(None, "a"), (None, "b"), (1, "c"), (2, "d")], [(None, "e"), (2, "f")]):
        replace_in_blocks(spark.createDataFrame(rows, "race_id bigint, v string"), table, "race_id")
    spark.catalog.refreshTable(table)
    assert sorted(r.v for r in spark.table(table).collect()) == ["c", "e", "f"]


@pytest.fixture(scope="module")
def five_feeds(spark, scratch, feeds):
    """The feeds that presentation tables come from, without laps, pit stops and qualifying."""
    for name in pipeline.PRESENTATION_FEEDS:
        spark.read.parquet(f"{feeds}/{name}.parquet").write.parquet(f"{scratch}/five/{name}.parquet")
    return f"{scratch}/five"


def test_scores_read_only_the_feeds_they_come_from(spark, five_feeds):
    assert pipeline.run_calculated_race_results(spark, five_feeds).count() == 8


def test_a_refresh_reads_only_the_feeds_it_needs(spark, five_feeds, feeds):
    rows = pipeline.run_refresh_presentation(spark, five_feeds, "2021-01-15")
    assert sorted((r.race_id, r.driver_name) for r in rows.collect()) == [
        (2, "C Charlie"), (2, "E Echo"), (4, "A Alpha"), (4, "B Bravo")]
