"""Deliveries that don't follow the usual pattern, on rows made up for the tests."""
from pyspark.sql import functions as F

from paddock.functions.columns import is_clock_time, lap_time_ms
from paddock.operators.relational import latest_per_key
from paddock.operators.tables import declare_external_table
from paddock.plans import pipeline
from paddock.sources import DatedFolders


def test_latest_delivery_whatever_it_is_called(spark):
    rows = [(1, "2021-03-28"), (1, "2021-03-28b"), (2, "20210328"), (None, "x"), (None, "y")]
    df = spark.createDataFrame(rows, "k INT, file_date STRING")
    assert {tuple(r) for r in latest_per_key(df, "k").collect()} == {(1, "2021-03-28b"), (2, "20210328"), (None, "y")}


def test_time_texts(spark):
    df = spark.createDataFrame([("1:02.003",), ("99999999999999999:02.003",), ("1:02.003\n",), (None,)], "t STRING")
    assert [r[0] for r in df.select(lap_time_ms("t")).collect()] == [62003, None, None, None]
    df = spark.createDataFrame([("10:20:30",), ("10:20:30\n",)], "t STRING")
    assert [r[0] for r in df.select(is_clock_time("t")).collect()] == [True, False]


def test_external_table_moves_to_its_new_location(spark, scratch):
    for place in ("one", "two"):
        declare_external_table(spark, "moved_table", "a INT", f"{scratch}/{place}")
    assert spark.sql("DESCRIBE EXTENDED moved_table").where("col_name = 'Location'").first().data_type.endswith("/two")


def test_folder_without_a_feed_has_no_rows(spark, scratch):
    source = DatedFolders(spark, f"{scratch}/nothing-delivered")
    assert source.read_delivery("results", "2021-03-28").count() == 0
    assert source.deliveries() == []


def test_season_that_a_race_leaves(spark):
    layers = pipeline.new_layers(spark, "moves")
    pipeline.create_layers(spark, layers)

    class Source:
        """One race of two cars; the second delivery moves it to another season."""

        def read_delivery(self, feed, file_date):
            name, year = feed if isinstance(feed, str) else feed.name, 2020 if file_date == "a" else 2021
            rows = {"races": f"1L raceId, {year} year, 1 round, 1L circuitId, 'R' name",
                    "circuits": "1L circuitId, 'C' name, 'L' location",
                    "constructors": "1L constructorId, 'T' name",
                    "drivers": "1L driverId, named_struct('forename', 'A', 'surname', 'B') name",
                    "results": "1L resultId, 1L raceId, 1L driverId, 1L constructorId, 1 position, 25F points"}.get(name)
            schema = spark.createDataFrame([], f"{pipeline.FEEDS[name].schema}, file_date STRING")
            if rows is None:
                return schema
            row = spark.sql(f"SELECT {rows}, '{file_date}' file_date")
            return schema.unionByName(row, allowMissingColumns=True)

    for file_date in ("a", "b"):
        pipeline.process_delivery(spark, Source(), layers, file_date)
        year = 2020 if file_date == "a" else 2021
        for table in ("driver_standings", "constructor_standings"):
            seasons = spark.table(layers.presentation(table)).select(F.col("race_year")).collect()
            assert [r.race_year for r in seasons] == [year]


def test_the_folder_below_the_root_names_the_delivery(spark, scratch):
    """Neither a date in the root's own path nor an unusual folder name misleads."""
    root = f"{scratch}/copied/2020-01-01/feeds"
    for name in ("2021-03-28", "week 1+2"):
        spark.sql("SELECT 1L raceId").write.json(f"{root}/{name}/results.json")
        spark.sql("SELECT 1L, 2L, 3").write.csv(f"{root}/{name}/lap_times/lap_times_split1.csv")
    source = DatedFolders(spark, root)
    assert source.deliveries(["results"]) == source.deliveries(["lap_times"]) == ["2021-03-28", "week 1+2"]
    assert source.read_delivery("results", "week 1+2").count() == 1
