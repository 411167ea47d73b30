"""Data-quality audits over the raw feeds and the processed tables.

Every audit is an aggregation of the whole feed.  Row-equality checks (repeats,
versions) group by every column once and then count; per-delivery key checks join
the fact rows against small distinct key sets, which are broadcast after a size check
so the fact side is never shuffled for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import all_null
from paddock.operators.relational import repeat_counts
from paddock.plans import state
from paddock.sources.feeds import DIMENSIONS, FEEDS, RESULTS
from paddock.sources.layouts import FeedTables


def join_orphans_audit(results: DataFrame, races: DataFrame, drivers: DataFrame,
                       constructors: DataFrame, circuits: DataFrame) -> DataFrame:
    """Per delivery and reason, the results rows the wide join would drop.

    Each row is checked against the snapshots of its own delivery.  A row failing
    several checks counts under each reason.  Races and drivers are listed anew in every
    delivery; though their files are small, in memory they may be too large to broadcast.
    """
    circuit_ids = circuits.where(F.col("circuitId").isNotNull()) \
        .select("circuitId", "file_date").distinct().withColumn("circuit_ok", F.lit(1))
    race_keys = (races.where(F.col("raceId").isNotNull())
                 .select("raceId", "circuitId", "file_date")
                 .join(circuit_ids, ["circuitId", "file_date"], "left")
                 .groupBy("raceId", "file_date")
                 .agg(F.max(F.coalesce("circuit_ok", F.lit(0))).alias("circuit_ok"))
                 .withColumn("race_ok", F.lit(1)))
    driver_keys = drivers.where(F.col("driverId").isNotNull()).select("driverId", "file_date") \
        .distinct().withColumn("driver_ok", F.lit(1))
    team_keys = constructors.where(F.col("constructorId").isNotNull()) \
        .select("constructorId", "file_date").distinct().withColumn("constructor_ok", F.lit(1))
    checked = (results.select("raceId", "driverId", "constructorId", "file_date")
               .join(race_keys.hint("merge"), ["raceId", "file_date"], "left")
               .join(driver_keys.hint("merge"), ["driverId", "file_date"], "left")
               .join(team_keys, ["constructorId", "file_date"], "left"))
    race_missing = F.col("race_ok").isNull()
    flags = checked.select(
        "file_date",
        F.array(
            F.when(race_missing, F.lit("race")),
            F.when(F.col("driver_ok").isNull(), F.lit("driver")),
            F.when(F.col("constructor_ok").isNull(), F.lit("constructor")),
            F.when(~race_missing & (F.col("circuit_ok") == 0), F.lit("circuit")),
        ).alias("reasons"))
    failing = flags.select("file_date", F.explode("reasons").alias("reason")).where(F.col("reason").isNotNull())
    return failing.groupBy("file_date", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def results_quality_report(results: DataFrame) -> DataFrame:
    """Per delivery: total, malformed, keyless, repeated and unclassified results rows.

    Rows are grouped by every column once; each distinct row carries its number of
    copies, and all flags are functions of the row, so one small second aggregation
    gives every count.
    """
    data_cols = [c for c in results.columns if c != "file_date"]
    copies = results.groupBy(*results.columns).agg(F.count(F.lit(1)).alias("n"))

    def weighted(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    return copies.groupBy("file_date").agg(
        F.sum("n").alias("total_rows"),
        weighted(all_null(data_cols)).alias("malformed_rows"),
        weighted(F.col("raceId").isNull()).alias("null_race_rows"),
        weighted(F.col("resultId").isNull()).alias("null_result_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        weighted(F.col("position").isNull()).alias("unclassified_rows"),
    ).select("file_date", *[F.col(c).cast("bigint") for c in
                            ("total_rows", "malformed_rows", "null_race_rows", "null_result_rows",
                             "repeated_rows", "unclassified_rows")])


QUARANTINE_CHECKS = [("resultId", "null result id"), ("raceId", "null race id"),
                     ("driverId", "null driver id"), ("constructorId", "null constructor id")]


def quarantine_reason():
    """The first failing id check of a results row, or NULL for a good row."""
    expr = None
    for column, reason in QUARANTINE_CHECKS:
        cond = F.col(column).isNull()
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def split_results(raw_results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good raw rows, quarantined rows with processed names, ``status_id`` and ``reason``)."""
    tagged = raw_results.withColumn("reason", quarantine_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    names = dict((src, dst) for dst, src in RESULTS.columns if isinstance(src, str))
    names["statusId"] = "status_id"
    order = ["resultId", "raceId", "driverId", "constructorId", "number", "grid", "position",
             "positionText", "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap",
             "rank", "fastestLapTime", "fastestLapSpeed", "statusId"]
    bad = tagged.where(F.col("reason").isNotNull()).select(
        *[F.col(c).alias(names[c]) for c in order], "file_date", "reason")
    return good, bad


def duplicate_rows_report(source) -> DataFrame:
    """Per feed and delivery: total, distinct and repeated rows (whole rows, exact text)."""
    parts = []
    for feed in FEEDS.values():
        near = [feed.key, *(["driverId"] if feed.kind == "fact" else []), "file_date"]
        counts = repeat_counts(source.read(feed), ["file_date"], near)
        parts.append(counts.select(F.lit(feed.name).alias("feed"), "file_date", "total_rows",
                                   "distinct_rows",
                                   (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows")))
    return reduce(DataFrame.unionByName, parts)


def redelivered_races(results: DataFrame) -> DataFrame:
    """Races whose results came in two or more deliveries, per delivery, latest flagged."""
    per = (results.where(F.col("raceId").isNotNull())
           .groupBy("raceId", "file_date")
           .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("driverId").alias("drivers")))
    w = Window.partitionBy("raceId")
    flagged = per.select("*", F.count(F.lit(1)).over(w).alias("deliveries"),
                         F.max("file_date").over(w).alias("latest"))
    return flagged.where(F.col("deliveries") >= 2).select(
        F.col("raceId").alias("race_id"), "file_date", "row_count", "drivers",
        (F.col("file_date") == F.col("latest")).alias("is_latest"))


def dimension_changes(raw: DataFrame, key: str, feed_name: str) -> DataFrame:
    """Ids added, removed and changed between each delivery and the one before it.

    An id's version is its set of distinct rows.  Every row counts as present in its own
    delivery and as earlier in the next one; a row that is only one of the two makes its id
    differ there.  So one aggregate by whole row, one by id and one by delivery answer all.
    """
    data_cols = [c for c in raw.columns if c != "file_date"]
    # One row per delivery with its neighbours: a short list, ordered in one partition.
    order = Window.orderBy("file_date")
    chain = F.broadcast(raw.select("file_date").distinct().select(
        "file_date", F.lag("file_date").over(order).alias("prev"), F.lead("file_date").over(order).alias("next")))
    now = F.when(F.col("prev").isNotNull(), F.struct(F.col("file_date").alias("at"), F.lit(True).alias("now")))
    earlier = F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("at"), F.lit(False).alias("now")))
    seen = (raw.join(chain, "file_date").select(*data_cols, F.explode(F.array_compact(F.array(now, earlier))).alias("seen"))
            .groupBy(*data_cols, F.col("seen.at").alias("file_date"))
            .agg(F.bool_or("seen.now").alias("now"), F.bool_or(~F.col("seen.now")).alias("earlier")))
    ids = seen.groupBy("file_date", key).agg(
        F.bool_or("now").alias("now"), F.bool_or("earlier").alias("earlier"),
        F.bool_or(F.col("now") != F.col("earlier")).alias("differs"))
    return ids.groupBy("file_date").agg(
        F.count_if(~F.col("earlier")).alias("added"), F.count_if(~F.col("now")).alias("removed"),
        F.count_if(F.col("now") & F.col("earlier") & F.col("differs")).alias("changed"),
    ).select(F.lit(feed_name).alias("feed"), "file_date", "added", "removed", "changed")


def dimension_key_conflicts(raw: DataFrame, key: str, feed_name: str) -> DataFrame:
    """Ids listed more than once in one snapshot, with how many distinct versions they have."""
    copies = raw.where(F.col(key).isNotNull()).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = copies.groupBy("file_date", key).agg(F.sum("n").alias("listings"),
                                                  F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("listings") >= 2).select(
        F.lit(feed_name).alias("feed"), "file_date", F.col(key).alias("id"),
        F.col("listings").cast("bigint"), F.col("versions").cast("bigint"))


PROFILE_NUMERIC = ["driver_id", "lap", "position", "milliseconds", "race_id"]
PROFILE_TEXT = ["time", "data_source", "file_date"]
PROFILE_ORDER = ["driver_id", "lap", "position", "time", "milliseconds", "data_source", "file_date", "race_id"]


def feed_profile(table: DataFrame, numeric=PROFILE_NUMERIC, text=PROFILE_TEXT,
                 order=PROFILE_ORDER) -> DataFrame:
    """count, mean, sample stddev, min and max of every column, in one aggregation pass.

    The single wide aggregate is then turned into one row per column with ``stack``.
    """
    aggs = []
    for c in order:
        if c in numeric:
            aggs += [F.count(c), F.avg(c).cast("double"), F.stddev_samp(c).cast("double"),
                     F.min(c).cast("string"), F.max(c).cast("string")]
        else:
            aggs += [F.count(c), F.lit(None).cast("double"), F.lit(None).cast("double"),
                     F.min(c).cast("string"), F.max(c).cast("string")]
    names = []
    for i, c in enumerate(order):
        names += [f"c{i}_count", f"c{i}_mean", f"c{i}_stddev", f"c{i}_min", f"c{i}_max"]
    wide = table.agg(*[a.alias(n) for a, n in zip(aggs, names)])
    stack_args = ", ".join(
        f"'{c}', c{i}_count, c{i}_mean, c{i}_stddev, c{i}_min, c{i}_max" for i, c in enumerate(order))
    return wide.selectExpr(
        f"stack({len(order)}, {stack_args}) AS (column_name, count, mean, stddev, min, max)")


def partition_row_counts(table: DataFrame, key: str = "race_id") -> DataFrame:
    """Rows per partition value (NULL is one value), highest first, NULL last."""
    return (table.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
                 .orderBy(F.col(key).desc_nulls_last()))


def driver_identity_audit(race_results: DataFrame) -> DataFrame:
    """Per driver id, how far a search by name is from the driver's own results.

    ``race_results`` has the ``driver_id`` of each row.  ``merged_with`` counts the other ids
    under the driver's names.  For the many drivers with one name that follows from the
    name's number of ids; only ids with several names need theirs told apart.
    """
    points = F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0)))
    own = race_results.groupBy("driver_id", "driver_name").agg(points.alias("own"))
    under = own.groupBy(F.col("driver_name").alias("name")).agg(F.count("*").alias("ids"), F.sum("own").alias("all"))
    named = own.join(under, F.col("driver_name").eqNullSafe(F.col("name")))
    drivers = named.groupBy("driver_id").agg(F.count("*").alias("names"), F.max("ids").alias("ids"), F.sum("own").alias("own_points"),
                                             F.max("all").alias("credited_points"))
    several = own.join(drivers.where("names > 1").select("driver_id"), "driver_id").select("driver_id", F.col("driver_name").alias("name"))
    others = own.select(F.col("driver_id").alias("other"), "driver_name").join(several, F.col("driver_name").eqNullSafe(F.col("name")))
    others = others.groupBy("driver_id").agg(F.count_distinct("other").alias("found"))
    return drivers.join(others, "driver_id", "left").select(
        "driver_id", "names", (F.coalesce("found", "ids") - 1).alias("merged_with"), "own_points", "credited_points")


def run_driver_identity_audit(spark: SparkSession, root: str) -> DataFrame:
    return driver_identity_audit(state.final_race_results(FeedTables(spark, root), keep=("driver_id",)))


# ---------------------------------------------------------------------------
# Jobs over feed tables


def run_join_orphans_audit(spark: SparkSession, root: str) -> DataFrame:
    source = FeedTables(spark, root)
    return join_orphans_audit(*[source.read(f) for f in ("results", "races", "drivers", "constructors",
                                                          "circuits")])


def run_results_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return results_quality_report(FeedTables(spark, root).read("results"))


def run_quarantine_bad_results(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows of every delivery; ``pipeline.load_results_with_quarantine`` also stores them."""
    _, bad = split_results(FeedTables(spark, root).read("results"))
    return bad


def run_duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows_report(FeedTables(spark, root))


def run_redelivered_races(spark: SparkSession, root: str) -> DataFrame:
    return redelivered_races(FeedTables(spark, root).read("results"))


def run_dimension_changes(spark: SparkSession, root: str) -> DataFrame:
    source = FeedTables(spark, root)
    return reduce(DataFrame.unionByName,
                  [dimension_changes(source.read(f), f.key, f.name) for f in DIMENSIONS])


def run_dimension_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    source = FeedTables(spark, root)
    return reduce(DataFrame.unionByName,
                  [dimension_key_conflicts(source.read(f), f.key, f.name) for f in DIMENSIONS])


def run_feed_profile(spark: SparkSession, root: str) -> DataFrame:
    return feed_profile(state.processed(FeedTables(spark, root), "lap_times"))


def run_partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return partition_row_counts(state.processed(FeedTables(spark, root), "results"))
