"""Where raw feeds come from.

Two layouts are supported, both returning raw rows with the feed's declared schema
plus a ``file_date`` column naming the delivery:

* ``FeedTables`` - one Parquet table per feed holding every delivery, with a
  ``file_date`` column.  A delivery is a filter on ``file_date``, which Spark pushes
  into the Parquet scan (and turns into partition pruning when the landing table is
  partitioned by it).
* ``DatedFolders`` - the provider's own layout, ``<root>/<file_date>/<pattern>``,
  CSV and JSON (flat, nested, multi-line, split into many part files).  The delivery
  date is read from the folder name.

Raw tables over either layout can be registered in the catalog without copying data.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.feeds import FEEDS, Feed


def delivery_folder(feed: Feed) -> Column:
    """The name of the delivery folder a row's file lies in, however the folders above are called.

    What the provider sends as one file may also be a folder of part files.
    """
    file = re.escape(feed.raw_path).replace(r"\*", "[^/]*")
    folder = F.regexp_extract("_metadata.file_path", f"/([^/]+)/{file}(?:/[^/]*)?$", 1)
    return F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))


class FeedTables:
    """Feeds stored as ``<root>/<feed>.parquet``, every delivery in one table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, feed: Feed) -> str:
        return f"{self.root}/{feed.name}.parquet"

    def read(self, feed: Feed | str) -> DataFrame:
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        return self.spark.read.schema(f"{feed.schema}, file_date STRING").parquet(self.path(feed))

    def read_delivery(self, feed: Feed | str, file_date: str) -> DataFrame:
        return self.read(feed).filter(F.col("file_date") == F.lit(file_date))

    def deliveries(self, feeds=None) -> list[str]:
        """Every delivery date of the given feeds, ascending (a short control list)."""
        feeds = [FEEDS[f] if isinstance(f, str) else f for f in (feeds or FEEDS.values())]
        dates = reduce(DataFrame.union, [self.read(f).select("file_date") for f in feeds]).distinct()
        return sorted(r.file_date for r in dates.collect())

    def raw_table_ddl(self, feed: Feed) -> tuple[str, str, dict]:
        return f"{feed.schema}, file_date STRING", "parquet", {"path": self.path(feed)}


class DatedFolders:
    """Feeds delivered as CSV and JSON files under ``<root>/<file_date>/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _reader(self, feed: Feed):
        reader = self.spark.read.schema(feed.schema)
        for key, value in feed.raw_options.items():
            reader = reader.option(key, value)
        return reader

    def _load(self, feed: Feed, folder: str, file_date: Column) -> DataFrame:
        """The feed's files in ``folder``; no rows where the provider sent none."""
        reader, path = self._reader(feed), f"{self.root}/{folder}/{feed.raw_path}"
        try:
            rows = reader.csv(path) if feed.raw_format == "csv" else reader.json(path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], f"{feed.schema}, file_date STRING")
        return rows.withColumn("file_date", file_date)

    def read_delivery(self, feed: Feed | str, file_date: str) -> DataFrame:
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        return self._load(feed, file_date, F.lit(file_date))

    def read(self, feed: Feed | str) -> DataFrame:
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        return self._load(feed, "*", delivery_folder(feed))

    def delivered(self, feed: Feed | str) -> DataFrame:
        """``(file_date)`` of the folders that hold the feed, even without rows, but not as an empty file; no file is read."""
        feed = FEEDS[feed] if isinstance(feed, str) else feed
        try:
            files = self.spark.read.format("binaryFile").load(f"{self.root}/*/{feed.raw_path}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], "file_date STRING")
        return files.select(delivery_folder(feed).alias("file_date")).distinct()

    def deliveries(self, feeds=None) -> list[str]:
        dates = reduce(DataFrame.union, [self.delivered(f) for f in (feeds or FEEDS.values())]).distinct()
        return sorted(r.file_date for r in dates.collect())

    def raw_table_ddl(self, feed: Feed) -> tuple[str, str, dict]:
        options = {"path": f"{self.root}/*/{feed.raw_path}", **feed.raw_options}
        return feed.schema, feed.raw_format, options


def register_raw_tables(spark: SparkSession, source, database: str) -> DataFrame:
    """Register one external table per feed over its files, with the declared schema.

    Nothing is copied or cast.  Registering again replaces the earlier definitions;
    dropping an external table leaves its files in place.  Returns (feed, row_count)
    as read back through the registered tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts = []
    for feed in FEEDS.values():
        schema, fmt, options = source.raw_table_ddl(feed)
        opts = ", ".join(f"'{k}' = '{v}'" for k, v in options.items())
        spark.sql(f"DROP TABLE IF EXISTS {database}.{feed.name}")
        spark.sql(f"CREATE TABLE {database}.{feed.name} ({schema}) USING {fmt} OPTIONS ({opts})")
        counts.append(spark.table(f"{database}.{feed.name}")
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(feed.name).alias("feed"), "row_count"))
    return reduce(DataFrame.union, counts)
