"""Raw delivery folders (CSV and JSON, as a provider sends them) read back exactly."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import same_rows
from paddock.plans import pipeline
from paddock.sources import FEEDS, DatedFolders, FeedTables, register_raw_tables

DATES = ["2021-03-21", "2021-03-28", "2021-04-18"]


def _write_delivery(spark, tables, root, file_date):
    """Write one delivery of every feed in the provider's formats."""
    base = f"{root}/{file_date}"
    for name, feed in FEEDS.items():
        df = tables.read_delivery(feed, file_date).drop("file_date")
        if feed.raw_format == "csv":
            parts = 3 if "*" in feed.raw_path else 1
            folder = f"{base}/_tmp_{name}"
            (df.repartition(parts).write.option("header", feed.raw_options.get("header", "false")).option("escape", '"')
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv(folder))
            _move_parts(spark, folder, f"{base}/{feed.raw_path}", "csv")
        elif feed.raw_options.get("multiLine") == "true":
            # One JSON array per file, spanning many lines.
            parts = 2 if "*" in feed.raw_path else 1
            tagged = df.withColumn("__part", F.abs(F.hash(*df.columns)) % parts)
            for i in range(parts):
                array = (tagged.where(F.col("__part") == i).drop("__part")
                         .agg(F.to_json(F.collect_list(F.struct(*df.columns))).alias("value"))
                         .select(F.regexp_replace("value", "\\},\\{", "},\n{").alias("value")))
                folder = f"{base}/_tmp_{name}_{i}"
                array.coalesce(1).write.text(folder)
                target = feed.raw_path.replace("*", f"{i + 1}")
                _move_parts(spark, folder, f"{base}/{target}", "json")
        else:
            folder = f"{base}/_tmp_{name}"
            df.coalesce(1).write.json(folder)
            _move_parts(spark, folder, f"{base}/{feed.raw_path}", "json")


def _move_parts(spark, folder, target, ext):
    import glob
    import os
    import shutil
    parts = sorted(glob.glob(f"{folder.replace('file:', '')}/part-*"))
    os.makedirs(os.path.dirname(target), exist_ok=True)
    if "*" in target:
        for i, p in enumerate(parts):
            shutil.move(p, target.replace("*", f"_{i + 1}").replace("split_", "split"))
    else:
        with open(target, "w") as out:
            for p in parts:
                out.write(open(p).read())
    shutil.rmtree(folder)


@pytest.fixture(scope="module")
def raw_root(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("raw"))
    tables = FeedTables(spark, small)
    for d in DATES:
        _write_delivery(spark, tables, root, d)
    return root


@pytest.mark.parametrize("feed", sorted(FEEDS))
def test_dated_folders_read_back_each_delivery(spark, small, raw_root, feed):
    tables, folders = FeedTables(spark, small), DatedFolders(spark, raw_root)
    for d in DATES:
        same_rows(folders.read_delivery(feed, d), tables.read_delivery(feed, d).toPandas())


def test_dated_folders_list_deliveries_and_read_all(spark, small, raw_root):
    folders = DatedFolders(spark, raw_root)
    assert folders.deliveries() == DATES
    expected = FeedTables(spark, small).read("results").where(F.col("file_date").isin(DATES))
    same_rows(folders.read("results"), expected.toPandas())


def test_raw_tables_register_in_place(spark, raw_root, small):
    counts = {r.feed: r.row_count for r in register_raw_tables(spark, DatedFolders(spark, raw_root), "pd_test_raw").collect()}
    tables = FeedTables(spark, small)
    for name in FEEDS:
        assert counts[name] == tables.read(name).where(F.col("file_date").isin(DATES)).count()
    again = {r.feed: r.row_count for r in register_raw_tables(spark, DatedFolders(spark, raw_root), "pd_test_raw").collect()}
    assert again == counts


def test_pipeline_runs_on_dated_folders(spark, raw_root, small):
    folders = DatedFolders(spark, raw_root)
    layers = pipeline.new_layers(spark, "folders")
    pipeline.resume(spark, folders, layers)
    tables_layers = pipeline.new_layers(spark, "tables")

    class FirstThree(FeedTables):
        def deliveries(self, feeds=None):
            return DATES

    pipeline.resume(spark, FirstThree(spark, small), tables_layers)
    for name in ("results", "lap_times", "qualifying"):
        same_rows(spark.table(layers.processed(name)), spark.table(tables_layers.processed(name)).toPandas())


def test_folders_that_lack_feeds_and_odd_values(spark, scratch):
    """Made-up files: quotes, line breaks, placeholders, empty and missing values; most feeds are missing."""
    root = f"{scratch}/odd-folders"
    place = ['"a ""quoted"", name"', '"two\nlines"', '""', "", "\\N", '" padded "']
    files = {"2021-01-01/circuits.csv": "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
                                        + "".join(f"{i},r,{p},l,c,1.5,2.5,,u\n" for i, p in enumerate(place)),
             "2021-01-08/drivers.json": '{"driverId":1,"name":{"forename":"A"}}\n{}\n',
             "2021-01-08/lap_times/lap_times_split1.csv": "1,2,3,,1:30.000,90000\n,,,,,\n",
             "2021-01-08/lap_times/lap_times_split2.csv": "2,2,3,1,,\n",
             "2021-01-08/results.json": "\n"}
    for name, text in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    source, layers = DatedFolders(spark, root), pipeline.new_layers(spark, "odd")
    names = {r.circuitId: r.name for r in source.read("circuits").collect()}
    assert list(names.values()) == ['a "quoted", name', "two\nlines", "", None, "\\N", " padded "]
    found = {(r.file_date, r.feed): tuple(r)[2:] for r in pipeline.ingest_folders(spark, source, layers).collect()}
    expected = {("2021-01-01", "circuits"): (True, 6, 47), ("2021-01-08", "drivers"): (True, 2, 2),
                ("2021-01-08", "lap_times"): (True, 3, 9), ("2021-01-08", "results"): (True, 0, 0)}
    assert found == {(date, feed): (False, 0, 0) for date in ("2021-01-01", "2021-01-08") for feed in FEEDS} | expected
    assert spark.table(layers.processed("lap_times")).count() == 3
