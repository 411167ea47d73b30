"""What deliveries change: corrected results, seasons to rank again, standings, histories of dimension rows.

A race sent again replaces its earlier rows.  Every job here sets a delivery's rows beside
those they replace: a row counts as new in its own delivery and as old in the next one that
carries the same race, so one aggregate answers for all deliveries at once.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.relational import latest_per_key, latest_snapshot, rank_within
from paddock.operators.tables import overwrite_table, replace_partitions
from paddock.plans import pipeline, presentation, state
from paddock.sources.feeds import DIMENSIONS, FEEDS, to_processed
from paddock.sources.layouts import FeedTables


def beside_replaced(rows: DataFrame, key: str, date_col: str = "file_date") -> DataFrame:
    """Each row once as new in its delivery, and once as old where ``key`` is next delivered.

    Adds ``at`` (the delivery), ``is_new`` and ``first`` (``key`` was never delivered before
    ``at``).  Only the distinct pairs of key and delivery are put in order.
    """
    order = Window.partitionBy(key).orderBy(date_col)
    chain = rows.select(key, date_col).distinct().select(
        key, date_col, F.lag(date_col).over(order).isNull().alias("opens"), F.lead(date_col).over(order).alias("next"))
    new = F.struct(F.col(date_col).alias("at"), F.lit(True).alias("is_new"), F.col("opens").alias("first"))
    old = F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("at"), F.lit(False).alias("is_new"),
                                                     F.lit(False).alias("first")))
    sides = chain.select(key, date_col, F.explode(F.array_compact(F.array(new, old))).alias("side"))
    return rows.join(sides, [key, date_col]).select(*rows.columns, "side.*")


def result_corrections(results: DataFrame) -> DataFrame:
    """Drivers whose position or points differ from the previous delivery of the same race.

    Takes the raw results feed with all deliveries.  Repeated rows change nothing: a driver
    has the best position and the most points listed.
    """
    known = results.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull()).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "position", "points", "file_date")
    sides = beside_replaced(known, "race_id").where(~F.col("first"))
    old, new = ~F.col("is_new"), F.col("is_new")
    both = sides.groupBy("race_id", F.col("at").alias("file_date"), "driver_id").agg(
        F.bool_or(old).alias("was"), F.bool_or(new).alias("now"),
        F.min(F.when(old, F.col("position"))).alias("old_position"), F.min(F.when(new, F.col("position"))).alias("new_position"),
        F.max(F.when(old, F.col("points"))).alias("old_points"), F.max(F.when(new, F.col("points"))).alias("new_points"))
    same = F.col("old_position").eqNullSafe(F.col("new_position")) & F.col("old_points").eqNullSafe(F.col("new_points"))
    change = F.when(~F.col("was"), "added").when(~F.col("now"), "removed").when(~same, "changed")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "race_id", "file_date", "driver_id", "change", "old_position", "new_position", "old_points", "new_points")


def seasons_to_rerank(written: DataFrame) -> DataFrame:
    """Per delivery, the seasons whose standings it changes, also those a moved race leaves.

    ``written`` holds the wide results rows every delivery writes (``race_id``, ``race_year``,
    ``file_date``).  ``season_rows`` is what the season holds after the delivery.
    """
    counts = written.groupBy("race_id", "race_year", "file_date").agg(F.count(F.lit(1)).alias("n"))
    per_race = beside_replaced(counts, "race_id").groupBy("race_id", "race_year", "at").agg(
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("n"))), F.lit(0)).alias("after"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("n"))), F.lit(0)).alias("before"))
    per_season = per_race.groupBy(F.col("at").alias("file_date"), "race_year").agg(
        F.count_if(F.col("after") > 0).alias("races_written"), F.count_if(F.col("after") == 0).alias("races_lost"),
        F.sum(F.col("after") - F.col("before")).alias("grown"))
    so_far = Window.partitionBy("race_year").orderBy("file_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_season.select("file_date", "race_year", "races_written", "races_lost",
                             F.sum("grown").over(so_far).alias("season_rows"))


def standings_changes(written: DataFrame, file_date: str | None = None) -> DataFrame:
    """Rows of the season driver standings that each delivery inserts, updates or deletes.

    ``written`` holds the wide results rows every delivery writes; with ``file_date`` only that
    delivery's changes are returned.  A season's standings are computed once for each delivery
    that writes races into it or takes a race from it, and set beside those after the delivery
    before.  Applied in order, the changes build the standings; deletes have no measures.
    """
    keys = presentation.DRIVER_KEYS
    per_race = written.groupBy("race_id", "file_date", *keys).agg(
        F.sum("points").alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
    versions = written.select("race_id", "file_date").distinct().withColumn(
        "until", F.lead("file_date").over(Window.partitionBy("race_id").orderBy("file_date")))
    per_race = per_race.join(versions, ["race_id", "file_date"]).withColumnRenamed("file_date", "since")
    dates = F.explode(F.array_compact(F.array("since", "until")))
    touched = per_race.select(F.col("race_year").alias("season"), dates.alias("at")).distinct().withColumn(
        "next", F.lead("at").over(Window.partitionBy("season").orderBy("at")))
    if file_date is not None:
        touched = touched.where((F.col("at") == file_date) | (F.col("next") == file_date))
    held = per_race.join(touched, F.col("race_year").eqNullSafe(F.col("season")) & (F.col("since") <= F.col("at"))
                         & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
    totals = held.groupBy("at", "next", *keys).agg(F.sum("points").alias("total_points"), F.sum("wins").alias("wins"))
    order = [F.col("wins").desc_nulls_last(), F.col("total_points").desc_nulls_last()]
    ranked = totals.withColumn("rank", rank_within(["at", "race_year"], order))
    row = F.struct("total_points", "wins", "rank")
    sides = ranked.select(*keys, row.alias("row"), F.explode(F.array(
        F.struct(F.col("at").alias("file_date"), F.lit(True).alias("is_new")),
        F.struct(F.col("next").alias("file_date"), F.lit(False).alias("is_new")))).alias("side")).select(*keys, "row", "side.*")
    sides = sides.where(F.col("file_date").isNotNull() if file_date is None else F.col("file_date") == file_date)
    both = sides.groupBy("file_date", *keys).agg(F.max(F.when(F.col("is_new"), F.col("row"))).alias("new"),
                                                 F.max(F.when(~F.col("is_new"), F.col("row"))).alias("old"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select("file_date", *keys, change.alias("change"), "new.*")


def store_standings_changes(spark: SparkSession, source, layers: pipeline.Layers, file_date: str | None = None) -> DataFrame:
    """Keep the changes of one delivery, or of all, in a table with a folder for each delivery.

    A delivery's changes replace those stored for it before, so running it again adds nothing.
    """
    pipeline.create_layers(spark, layers)
    table = layers.presentation("driver_standings_changes")
    changes = standings_changes(state.delivered_race_results(source), file_date)
    replace_partitions(changes, table, "file_date")
    return spark.table(table).select(*changes.columns)


def composed(text: str | Column) -> Column:
    """Text in composed Unicode form, in which equal-looking accents are equal."""
    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")
    return run(text)


def dimension_history(raw: DataFrame, key: str) -> DataFrame:
    """From which delivery to which each version of an id held: ``id, valid_from, valid_to, version``.

    An id's version is its set of distinct rows in a delivery; texts that differ only in how
    accents are encoded are equal.  A gap or another version ends a span; ``valid_to`` is the
    first delivery after it, null if it still holds.
    """
    order = Window.orderBy("file_date")  # a short list: one row per delivery
    chain = raw.select("file_date").distinct().select(
        "file_date", F.lag("file_date").over(order).alias("before"), F.lead("file_date").over(order).alias("after"))
    # Snapshots repeat almost every row, so texts are compared after rows are counted once.
    once = raw.where(F.col(key).isNotNull()).groupBy(*[c for c in raw.columns if c != "file_date"]).agg(
        F.collect_set("file_date").alias("dates"))
    fields = []
    for field in raw.drop("file_date").schema:
        if field.dataType.typeName() == "struct":
            parts = [composed(F.col(f"{field.name}.{p.name}")).alias(p.name) for p in field.dataType]
            fields.append(F.when(F.col(field.name).isNotNull(), F.struct(*parts)).alias(field.name))
        else:
            fields.append((composed(field.name) if field.dataType.typeName() == "string" else F.col(field.name)).alias(field.name))
    versions = (once.select("dates", *fields).select(F.col(key).alias("id"), F.struct(*raw.drop("file_date").columns).alias("row"),
                                                     F.explode("dates").alias("file_date"))
                .groupBy("id", "file_date").agg(F.array_sort(F.collect_set("row")).alias("version")))
    of_id = Window.partitionBy("id").orderBy("file_date")
    goes_on = (F.lag("file_date").over(of_id).eqNullSafe(F.col("before")) & F.col("before").isNotNull()
               & F.lag("version").over(of_id).eqNullSafe(F.col("version")))
    marked = versions.join(chain, "file_date").withColumn("starts", (~goes_on).cast("int"))
    spans = marked.withColumn("span", F.sum("starts").over(of_id))
    return spans.groupBy("id", "span").agg(
        F.min("file_date").alias("valid_from"), F.max_by("after", "file_date").alias("valid_to"),
        F.min_by("version", "file_date").alias("version")).drop("span")


def store_histories(spark: SparkSession, source, layers: pipeline.Layers) -> DataFrame:
    """Write one history table per dimension feed; returns all spans without the attributes."""
    pipeline.create_layers(spark, layers)
    spans = None
    for feed in DIMENSIONS:
        table = layers.processed(f"{feed.name}_history")
        overwrite_table(dimension_history(source.read(feed), feed.key), table)
        part = spark.table(table).select(F.lit(feed.name).alias("feed"), "id", "valid_from", "valid_to")
        spans = part if spans is None else spans.unionByName(part)
    return spans


def results_as_of(source, as_of: str) -> DataFrame:
    """All wide results as the delivery ``as_of`` knew them; later deliveries count for nothing.

    Each race has the rows of its latest delivery until then, under the names, teams and
    circuits of the newest snapshots until then, also where those came after the race.
    """
    until = lambda name: source.read(name).where(F.col("file_date") <= as_of)
    results = to_processed(latest_per_key(until("results"), FEEDS["results"].key), FEEDS["results"])
    dimensions = [to_processed(latest_snapshot(until(name)), FEEDS[name]) for name in ("races", "constructors", "drivers", "circuits")]
    return state.join_wide(results, *dimensions, same_delivery=False).drop("created_date")


# ---------------------------------------------------------------------------
# Jobs over feed tables


def run_results_as_of(spark: SparkSession, root: str, as_of: str = "2021-04-18") -> DataFrame:
    return results_as_of(FeedTables(spark, root), as_of)


def run_result_corrections(spark: SparkSession, root: str) -> DataFrame:
    return result_corrections(FeedTables(spark, root).read("results"))


def run_seasons_to_rerank(spark: SparkSession, root: str) -> DataFrame:
    return seasons_to_rerank(state.delivered_race_results(FeedTables(spark, root)))


def run_standings_changes(spark: SparkSession, root: str) -> DataFrame:
    return store_standings_changes(spark, FeedTables(spark, root), pipeline.new_layers(spark, "changes"))


def run_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    return store_histories(spark, FeedTables(spark, root), pipeline.new_layers(spark, "history"))
