"""Taking a delivery back leaves what a replay without it leaves."""
import pytest

from feeds_factory import write_feeds
from helpers import same_rows
from paddock.plans import pipeline
from paddock.sources import FEEDS, FeedTables

# The second delivery brings season 2021; the third sends a part of race 2 again; the last is empty but for dimensions.
SENT = [("2021-01-01", [1, 2], None), ("2021-01-08", [3], None), ("2021-01-15", [2, 4], {(2, 3), (2, 5), (4, 1), (4, 2)}),
        ("2021-01-22", [], None)]


@pytest.fixture(scope="module")
def feeds(spark, scratch):
    return write_feeds(spark, f"{scratch}/withdrawal", SENT)


@pytest.mark.parametrize("file_date", ["2021-01-15", "2021-01-22", "2021-01-01"])
def test_as_if_never_sent(spark, feeds, file_date):
    source = FeedTables(spark, feeds)

    class Others(FeedTables):
        def read(self, feed):
            return super().read(feed).where(f"file_date <> '{file_date}'")

    layers, expected = pipeline.new_layers(spark, "taken"), pipeline.new_layers(spark, "never")
    pipeline.bootstrap(spark, source, layers)
    pipeline.bootstrap(spark, Others(spark, feeds), expected)
    report = {r.table_name: (r.rows_before, r.rows_after) for r in pipeline.withdraw_delivery(spark, source, layers, file_date).collect()}
    for table in [*map(layers.processed, FEEDS), *map(layers.presentation, pipeline.PRESENTATION_TABLES)]:
        never = spark.table(table.replace(layers.prefix, expected.prefix))
        same_rows(spark.table(table).select(*never.columns), never.toPandas())
        assert report[table.split(".")[1]][1] == never.count()
    assert pipeline.resume(spark, source, layers) == []
    again = pipeline.withdraw_delivery(spark, source, layers, file_date).collect()
    assert all(r.rows_before == r.rows_after == report[r.table_name][1] for r in again) and len(again) == 12


def test_a_withdrawn_delivery_can_be_sent_again(spark, feeds):
    source, layers = FeedTables(spark, feeds), pipeline.new_layers(spark, "again")
    pipeline.bootstrap(spark, source, layers)
    before = {r.table_name: r.rows_before for r in pipeline.withdraw_delivery(spark, source, layers, "2021-01-15").collect()}
    pipeline.process_delivery(spark, source, layers, "2021-01-15")
    assert {r.table_name: r.row_count for r in pipeline.table_counts(spark, layers).collect()} == before
    assert pipeline.withdrawn_deliveries(spark, layers) == set()
