"""Delivery processing: load a delivery's feeds, refresh presentation, record completion.

Layers live in catalog databases with explicit locations under one folder:

* ``processed`` - the eight feed tables.  Dimensions are replaced whole by each
  delivery's snapshot; facts are partitioned by ``race_id`` and a delivery replaces
  exactly the races it carries (a partial re-send therefore removes the rest of that
  race, as the provider intends).
* ``presentation`` - ``race_results`` (by ``race_id``), both standings (by
  ``race_year``, re-ranked only for seasons the delivery touched) and
  ``calculated_race_results`` (rebuilt).
* ``control`` - one row per completed delivery, written as the delivery's last step.

A folder for each race costs more than the race's rows once there are very many races.
Layers without ``race_folders`` therefore keep many races in one partition, in the fact
tables and in ``race_results``; those without ``fact_folders`` do so in the fact tables
alone.  A delivery still replaces exactly its races.

Every step of a delivery is a pure function of that delivery's rows and of partitions
it does not touch, so re-running an interrupted delivery from its start converges to
the state of an uninterrupted run; completed deliveries are skipped on restart.

The loop over deliveries runs on the driver because deliveries must apply in date
order; each step is a distributed Spark job, and the list of delivery dates is a short
control list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.functions.columns import count_distinct_with_null
from paddock.operators.tables import (
    create_table_as_select,
    overwrite_table,
    register_stored_table,
    remove_partitions,
    replace_in_blocks,
    replace_partitions,
    table_exists,
    without_outdated,
)
from paddock.operators.relational import latest_per_key, latest_per_key_window
from paddock.plans import presentation, state
from paddock.plans.state import RACE_RESULTS_COLUMNS, join_wide
from paddock.session import ensure_checkpoint_dir, new_run_id, stable_id, work_root
from paddock.sources.feeds import FEEDS, Feed, to_processed
from paddock.sources.layouts import DatedFolders, FeedTables

PRESENTATION_TABLES = ["race_results", "driver_standings", "constructor_standings",
                       "calculated_race_results"]
PRESENTATION_FEEDS = ("circuits", "races", "constructors", "drivers", "results")  # what those tables come from
CONTROL_TABLE = "completed_deliveries"
TABLES_AT_ONCE = 8
RACE_RESULTS_KEYS = ["race_year", "race_id"]


@dataclass(frozen=True)
class Layers:
    """Folder and database names of one set of processed, presentation and control layers."""
    root: str
    prefix: str
    race_folders: bool = True  # a partition for each race, or for many of them
    fact_folders: bool = True  # the same for the fact tables alone

    def db(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def location(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def processed(self, feed: str) -> str:
        return f"{self.db('processed')}.{feed}"

    def presentation(self, name: str) -> str:
        return f"{self.db('presentation')}.{name}"

    @property
    def control(self) -> str:
        return f"{self.db('control')}.{CONTROL_TABLE}"

    @property
    def withdrawn(self) -> str:
        return f"{self.db('control')}.withdrawn_deliveries"

    @property
    def scores_state(self) -> str:
        return f"{self.db('control')}.scores_state"

    def parts_races(self, table: str) -> bool:
        """Whether a fact table or race_results has a partition for each race."""
        return self.race_folders and (self.fact_folders or table == self.presentation("race_results"))

    def folder(self, table: str) -> str:
        """Where a table's files lie, whether or not the catalog knows it."""
        database, name = table.split(".")
        return f"{self.location(database.removeprefix(f'{self.prefix}_'))}/{name}"


LAYER_NAMES = ("processed", "presentation", "control")


def new_layers(spark: SparkSession, label: str = "run", race_folders: bool = True, fact_folders: bool = True) -> Layers:
    """Layers in a fresh folder of the work root, with database names of their own."""
    run = new_run_id()
    return Layers(f"{work_root(spark)}/paddock/{label}-{run}", f"pd_{label}_{run}", race_folders, fact_folders)


def standing_layers(spark: SparkSession, feeds_root: str, race_folders: bool = False) -> Layers:
    """The layers this application keeps for one feed location; later calls find them again."""
    key = stable_id(spark.sparkContext.applicationId, feeds_root, "races" if race_folders else "blocks")
    return Layers(f"{work_root(spark)}/paddock/standing-{key}", f"pd_standing_{key}", race_folders)


def lasting_layers(spark: SparkSession, feeds_root: str) -> Layers:
    """The layers kept for one feed location across applications, so that a new one can go on."""
    key = stable_id(feeds_root)
    return Layers(root=f"{work_root(spark)}/paddock/lasting-{key}", prefix=f"pd_lasting_{key}")


def create_layers(spark: SparkSession, layers: Layers) -> None:
    """Create the databases; tables that an earlier application left in their folders are entered again."""
    new = {layer for layer in LAYER_NAMES if not spark.catalog.databaseExists(layers.db(layer))}
    for layer in LAYER_NAMES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layers.db(layer)} LOCATION '{layers.location(layer)}'")
    season = {"race_year": "int"}
    race, block = {"race_id": "bigint"}, {"block": "int"}
    facts, wide = race if layers.race_folders and layers.fact_folders else block, season | race if layers.race_folders else block
    tables = {layers.processed(f.name): facts if f.kind == "fact" else {} for f in FEEDS.values()} | {
        layers.presentation("race_results"): wide,
        layers.presentation("driver_standings"): season,
        layers.presentation("constructor_standings"): season,
        layers.presentation("calculated_race_results"): {},
        layers.control: {"file_date": "string"},
        layers.withdrawn: {"file_date": "string"},
        layers.scores_state: {}}
    for table, keys in tables.items():
        if table.split(".")[0] in map(layers.db, new):
            register_stored_table(spark, table, layers.folder(table), keys)


def drop_layers(spark: SparkSession, layers: Layers) -> None:
    """Drop the three databases with their tables; their folders go with them."""
    for layer in LAYER_NAMES:
        spark.sql(f"DROP DATABASE IF EXISTS {layers.db(layer)} CASCADE")


def at_once(step: Callable, items: Iterable) -> None:
    """Run ``step`` for several tables at the same time; raises what any of them raises."""
    with ThreadPoolExecutor(TABLES_AT_ONCE) as threads:
        for done in [threads.submit(step, item) for item in items]:
            done.result()


# ---------------------------------------------------------------------------
# Loads


def replace_races(layers: Layers, table: str, rows: DataFrame) -> None:
    """Replace the races in ``rows`` of a processed fact table or of race_results, creating it on first use."""
    if layers.parts_races(table):
        keys = RACE_RESULTS_KEYS if table == layers.presentation("race_results") else "race_id"
        replace_partitions(rows, table, keys, layers.folder(table))
    else:
        replace_in_blocks(rows, table, "race_id", layers.folder(table))


def load_feed(spark: SparkSession, source, layers: Layers, feed: Feed | str, file_date: str,
              data_source: str = "", ingested_at=None, late: bool = False) -> None:
    """Load one feed of one delivery: replace a dimension, or replace a fact's delivered races.

    A ``late`` delivery is older than one already loaded: it changes no dimension, and no
    race that came again since.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    rows = to_processed(source.read_delivery(feed, file_date), feed, data_source, ingested_at)
    table = layers.processed(feed.name)
    if feed.kind == "dimension":
        if not late:
            overwrite_table(rows, table, layers.folder(table))
    else:
        # A delivery without rows of this feed replaces nothing; the first load still
        # creates the (possibly empty) partitioned table.
        rows = without_outdated(rows, table, feed.partition_key) if late else rows
        replace_races(layers, table, rows)
    # Rows may come from another session (a stream's micro-batch); make this session
    # list the table's files again.
    spark.catalog.refreshTable(table)


def delivery_report(source, file_date: str, feeds=None) -> DataFrame:
    """(feed, rows_loaded, races_replaced) of one delivery, computed from its raw rows."""
    parts = []
    for feed in (feeds or FEEDS.values()):
        raw = source.read_delivery(feed, file_date)
        races = (count_distinct_with_null(feed.key) if feed.kind == "fact"
                 else F.lit(None)).cast("bigint")
        parts.append(raw.agg(F.count(F.lit(1)).alias("rows_loaded"), races.alias("races_replaced"))
                        .select(F.lit(feed.name).alias("feed"), "rows_loaded", "races_replaced"))
    return reduce(DataFrame.union, parts)


def ingest_delivery(spark: SparkSession, source, layers: Layers, file_date: str,
                    data_source: str = "", ingested_at=None, late: bool = False, feeds: Iterable[str] = tuple(FEEDS)) -> DataFrame:
    """Load one delivery's feeds, by default all eight; returns the delivery report."""
    at_once(lambda feed: load_feed(spark, source, layers, feed, file_date, data_source, ingested_at, late), feeds)
    return delivery_report(source, file_date, [FEEDS[f] for f in feeds])


def load_feed_history(spark: SparkSession, source, layers: Layers, feed: str,
                      data_source: str = "") -> DataFrame:
    """Load every delivery of one feed in date order; returns the processed table."""
    for file_date in source.deliveries([feed]):
        load_feed(spark, source, layers, feed, file_date, data_source)
    return spark.table(layers.processed(feed))


def ingest_folders(spark: SparkSession, source: DatedFolders, layers: Layers, data_source: str = "") -> DataFrame:
    """Load every folder of raw files into the processed tables, each feed in the order of its deliveries.

    Returns ``(file_date, feed, delivered, row_count, filled_values)`` for every folder and
    feed: whether the folder has the feed, its rows, and their values that are not null,
    those inside a nested column counted one by one.  A folder that lacks a feed leaves its
    table as it is.
    """
    create_layers(spark, layers)

    def load(feed: str) -> None:
        for file_date in source.deliveries([feed]):
            load_feed(spark, source, layers, feed, file_date, data_source)
    at_once(load, FEEDS)
    folders = reduce(DataFrame.union, [source.delivered(f) for f in FEEDS.values()]).distinct().withColumnRenamed("file_date", "folder")
    parts = []
    for feed in FEEDS.values():
        rows = source.read(feed)
        columns = [f"{f.name}.{inner}" for f in rows.drop("file_date").schema
                   for inner in (f.dataType.names if isinstance(f.dataType, StructType) else [""])]
        filled = reduce(Column.__add__, [F.col(c.rstrip(".")).isNotNull().cast("long") for c in columns])
        found = rows.groupBy("file_date").agg(F.count("*").alias("n"), F.sum(filled).alias("filled"))
        found = source.delivered(feed).withColumn("here", F.lit(True)).join(found, "file_date", "left")
        parts.append(folders.join(found, F.col("folder") == F.col("file_date"), "left").select(
            F.col("folder").alias("file_date"), F.lit(feed.name).alias("feed"), F.coalesce("here", F.lit(False)).alias("delivered"),
            F.coalesce("n", F.lit(0)).alias("row_count"), F.coalesce("filled", F.lit(0)).alias("filled_values")))
    return reduce(DataFrame.union, parts)


# ---------------------------------------------------------------------------
# Presentation


def refresh_presentation(spark: SparkSession, layers: Layers, file_date: str,
                         created_at=None, source=None, with_scores: bool = True, late: bool = False) -> DataFrame:
    """Refresh presentation for one loaded delivery; returns the race_results rows it wrote.

    1. The delivery's results rows, joined to the processed dimensions (which hold this
       delivery's snapshots), replace their races in race_results.
    2. Seasons with rows from this delivery are recomputed from all their races and
       replace their partitions in both standings tables.
    3. calculated_race_results is rebuilt from the processed tables, if ``with_scores``.

    race_results is stored in (race_year, race_id) partitions: a delivery still replaces
    exactly its races, and re-ranking a season reads only that season's folders.  With
    ``source`` the delivery's results are read from the delivery itself (the same rows
    its load just wrote) instead of scanning every race partition for them.  A ``late``
    delivery, older than one already loaded, needs it for its own snapshots.
    """
    _refresh(spark, layers, file_date, created_at, source, with_scores, late)
    return _race_results(spark, layers).where(F.col("file_date") == F.lit(file_date))


def _race_results(spark: SparkSession, layers: Layers) -> DataFrame:
    return spark.table(layers.presentation("race_results")).select(*RACE_RESULTS_COLUMNS)


def _delivered_results(spark: SparkSession, layers: Layers, file_date: str, source=None) -> DataFrame:
    if source is not None:
        return to_processed(source.read_delivery("results", file_date), FEEDS["results"])
    return spark.table(layers.processed("results")).where(F.col("file_date") == F.lit(file_date))


def _drop_moved_races(spark: SparkSession, table: str, rows: DataFrame, races: DataFrame | None = None) -> set:
    """Remove partitions that ``rows`` do not write, of their races or of all ``races``; returns their seasons.

    A race whose season changed in a later delivery would otherwise keep its old
    partition.  Partition names come from the catalog; only moved races reach the driver.
    """
    if not table_exists(spark, table):
        return set()
    value = {k: F.regexp_extract("partition", f"{k}=([^/]*)", 1) for k in RACE_RESULTS_KEYS}
    held = spark.sql(f"SHOW PARTITIONS {table}").select(
        *[F.when(v != "__HIVE_DEFAULT_PARTITION__", v).cast("bigint").alias(f"held_{k}") for k, v in value.items()])
    written = rows.select(*RACE_RESULTS_KEYS).distinct()
    race = F.col("held_race_id").eqNullSafe(F.col("race_id"))
    season = F.col("held_race_year").eqNullSafe(F.col("race_year"))
    moved = held.join(written if races is None else races, race, "left_semi").join(written, race & season, "left_anti").collect()
    remove_partitions(spark, table, [{"race_year": r.held_race_year, "race_id": r.held_race_id} for r in moved])
    return {r.held_race_year for r in moved}


def _held_seasons(spark: SparkSession, table: str, races: DataFrame) -> set:
    """The seasons in which ``table`` has rows of the ``races``."""
    if not table_exists(spark, table):
        return set()
    held = spark.table(table).join(races.select("race_id").distinct(), "race_id", "left_semi")
    return {r.race_year for r in held.select("race_year").distinct().collect()}


def rebuild_scores(spark: SparkSession, layers: Layers) -> None:
    """Rebuild calculated_race_results from the processed tables (overwrites on a rerun)."""
    p = layers.processed
    scores = presentation.scores(spark.table(p("results")), spark.table(p("drivers")),
                                 spark.table(p("constructors")), spark.table(p("races")))
    table = layers.presentation("calculated_race_results")
    create_table_as_select(spark, table, scores, layers.folder(table))


def _refresh(spark: SparkSession, layers: Layers, file_date: str, created_at=None,
             source=None, with_scores: bool = True, late: bool = False) -> tuple[int, int]:
    """The refresh steps; returns (races written, seasons re-ranked).

    A ``late`` delivery meets its own snapshots, read from ``source``, as the processed
    dimensions are newer; races that came again since stay as they are.
    """
    results, rr_table = _delivered_results(spark, layers, file_date, source), layers.presentation("race_results")
    dimensions = [to_processed(source.read_delivery(name, file_date), FEEDS[name]) if late
                  else spark.table(layers.processed(name)) for name in ("races", "constructors", "drivers", "circuits")]
    wide = join_wide(results, *dimensions, same_delivery=False, created_at=created_at)
    wide = (without_outdated(wide, rr_table, "race_id") if late else wide).persist()
    try:
        # The seasons of a delivery are a short list, read to the driver so that the later
        # scans prune partitions by literal values; its races stay on the executors.
        races, years, unknown = wide.agg(count_distinct_with_null("race_id"), F.collect_set("race_year"),
                                         F.count_if(F.col("race_year").isNull())).first()
        written, left = set(years) | ({None} if unknown else set()), set()
        if written or not table_exists(spark, rr_table):
            left = _drop_moved_races(spark, rr_table, wide) if layers.race_folders else _held_seasons(spark, rr_table, wide)
            replace_races(layers, rr_table, wide)
            # The delivery's rows may belong to another session (a stream's micro-batch).
            spark.catalog.refreshTable(rr_table)
        seasons = sorted(written | left, key=lambda y: (y is None, y))
        _rerank_seasons(spark, layers, seasons)
        if with_scores:
            rebuild_scores(spark, layers)
    finally:
        wide.unpersist()
    return races, len(seasons)


def _season_filter(seasons: list) -> F.Column:
    known = [s for s in seasons if s is not None]
    cond = F.col("race_year").isin(known) if known else F.lit(False)
    if any(s is None for s in seasons):
        cond = cond | F.col("race_year").isNull()
    return cond


def _standings(layers: Layers, rows: DataFrame) -> list[tuple[str, DataFrame]]:
    return [(layers.presentation("driver_standings"), presentation.driver_standings(rows)),
            (layers.presentation("constructor_standings"), presentation.constructor_standings(rows))]


def _rerank_seasons(spark: SparkSession, layers: Layers, seasons: list) -> None:
    names = ("driver_standings", "constructor_standings")
    if not seasons and all(table_exists(spark, layers.presentation(n)) for n in names):
        return
    rows = _race_results(spark, layers).where(_season_filter(seasons)).persist()
    try:
        emptied = set(seasons) - {r.race_year for r in rows.select("race_year").distinct().collect()}

        def rank(standing: tuple[str, DataFrame]) -> None:
            table, ranked = standing
            replace_partitions(ranked, table, "race_year", layers.folder(table))
            remove_partitions(spark, table, [{"race_year": season} for season in emptied])
        at_once(rank, _standings(layers, rows))
    finally:
        rows.unpersist()


def _record_completion(spark: SparkSession, source, layers: Layers, file_date: str,
                       races_written: int, seasons_reranked: int) -> None:
    """Append the delivery's completion row; written last, so it exists only for finished deliveries."""
    results_rows = source.read_delivery("results", file_date).count()
    row = [(int(results_rows), races_written, seasons_reranked, file_date)]
    log = spark.createDataFrame(
        row, "results_rows BIGINT, races_written BIGINT, seasons_reranked BIGINT, file_date STRING")
    log = log.withColumn("completed_at", F.current_timestamp()).select(
        "results_rows", "races_written", "seasons_reranked", "completed_at", "file_date")
    replace_partitions(log, layers.control, "file_date", layers.folder(layers.control), cluster=False)


def process_delivery(spark: SparkSession, source, layers: Layers, file_date: str,
                     data_source: str = "", created_at=None, with_scores: bool = True,
                     feeds: Iterable[str] = tuple(FEEDS)) -> DataFrame:
    """Load a delivery, refresh presentation, record it; returns the touched seasons' driver standings.

    Fails with the underlying exception if any step fails; nothing is recorded then.
    ``with_scores=False`` leaves the score table to the caller (see ``resume``).  A delivery
    may arrive after newer ones: what those brought stays.
    """
    create_layers(spark, layers)
    withdrawn = withdrawn_deliveries(spark, layers)
    late = any(done > file_date for done in completed_deliveries(spark, layers) - withdrawn)
    ingest_delivery(spark, source, layers, file_date, data_source, late=late, feeds=feeds)
    races, seasons = _refresh(spark, layers, file_date, created_at, source, with_scores, late)
    _record_completion(spark, source, layers, file_date, races, seasons)
    if file_date in withdrawn:  # sent again
        remove_partitions(spark, layers.withdrawn, [{"file_date": file_date}])
    if with_scores:
        _record_scores(spark, layers, file_date)
    return touched_standings(spark, layers, file_date)


def _record_scores(spark: SparkSession, layers: Layers, file_date: str) -> None:
    state = spark.createDataFrame([(file_date,)], "scores_through STRING")
    overwrite_table(state, layers.scores_state, layers.folder(layers.scores_state))


def _scores_through(spark: SparkSession, layers: Layers) -> str | None:
    if not table_exists(spark, layers.scores_state):
        return None
    row = spark.table(layers.scores_state).first()
    return row.scores_through if row else None


def touched_standings(spark: SparkSession, layers: Layers, file_date: str) -> DataFrame:
    """Driver standings of the seasons that have race_results rows from ``file_date``."""
    written = _race_results(spark, layers).where(F.col("file_date") == F.lit(file_date))
    seasons = F.broadcast(written.select(F.col("race_year").alias("__season")).distinct())
    standings = spark.table(layers.presentation("driver_standings"))
    return standings.join(seasons, standings["race_year"].eqNullSafe(seasons["__season"]), "left_semi")


def completed_deliveries(spark: SparkSession, layers: Layers) -> set[str]:
    if not table_exists(spark, layers.control):
        return set()
    return {r.file_date for r in spark.table(layers.control).select("file_date").collect()}


def withdrawn_deliveries(spark: SparkSession, layers: Layers) -> set[str]:
    if not table_exists(spark, layers.withdrawn):
        return set()
    return {r.file_date for r in spark.table(layers.withdrawn).select("file_date").collect()}


def delivery_log(spark: SparkSession, layers: Layers) -> DataFrame:
    return spark.table(layers.control).select("file_date", "results_rows", "races_written",
                                              "seasons_reranked")


# ---------------------------------------------------------------------------
# Taking a delivery back


def withdraw_delivery(spark: SparkSession, source, layers: Layers, file_date: str, data_source: str = "") -> DataFrame:
    """Undo one processed delivery; returns ``(table_name, rows_before, rows_after)`` of the twelve tables.

    Every table ends as if the delivery had never been sent.  Its races get back the rows
    of the latest other delivery that carries them, read from the feeds, or disappear; if
    it was the newest, the dimensions return to the snapshot before.  A delivery that never
    came, or is already withdrawn, changes nothing.  ``resume`` leaves a withdrawn delivery
    alone; ``process_delivery`` takes it in again.

    All steps follow from the feeds alone and the withdrawal is recorded last, so an
    interrupted one can be run again.
    """
    before = spark.createDataFrame([tuple(r) for r in table_counts(spark, layers).collect()], "table_name STRING, rows_before LONG")
    kept = completed_deliveries(spark, layers) - withdrawn_deliveries(spark, layers)
    if file_date in kept:
        _withdraw(spark, source, layers, file_date, kept - {file_date}, data_source)
        mark = spark.createDataFrame([(file_date,)], "file_date STRING").withColumn("withdrawn_at", F.current_timestamp())
        replace_partitions(mark, layers.withdrawn, "file_date", layers.folder(layers.withdrawn), cluster=False)
    return before.join(table_counts(spark, layers).withColumnRenamed("row_count", "rows_after"), "table_name")


def _withdraw(spark: SparkSession, source, layers: Layers, file_date: str, others: set[str], data_source: str) -> None:
    ensure_checkpoint_dir(spark)
    newest = max(others, default=None)
    still = F.col("file_date").isin(sorted(others))

    def of_its_races(rows: DataFrame, key: str, feed: str = "results") -> tuple[DataFrame, DataFrame]:
        """The delivery's races in ``feed``, and their rows in ``rows`` from all other deliveries."""
        races = source.read_delivery(feed, file_date).select(F.col(FEEDS[feed].key).alias("race_id")).distinct().checkpoint()
        return races, rows.where(still).join(races.withColumnRenamed("race_id", "_race"), F.col(key).eqNullSafe(F.col("_race")), "left_semi")

    def restore(feed: Feed) -> None:
        table = layers.processed(feed.name)
        if feed.kind == "dimension":
            if newest is None or newest < file_date:
                rows = source.read_delivery(feed, newest) if newest else source.read_delivery(feed, file_date).limit(0)
                overwrite_table(to_processed(rows, feed, data_source), table, layers.folder(table))
            return
        races, rows = of_its_races(source.read(feed), feed.key, feed.name)
        rows = to_processed(latest_per_key(rows, feed.key), feed, data_source)
        if not layers.parts_races(table):
            replace_in_blocks(rows, table, feed.partition_key, layers.folder(table), keys=races)
            return
        rows = rows.persist()
        replace_races(layers, table, rows)
        key = F.col("race_id")
        gone = races.join(rows.select(key.alias("_race")).distinct(), key.eqNullSafe(F.col("_race")), "left_anti").collect()
        remove_partitions(spark, table, [{"race_id": r.race_id} for r in gone])
        rows.unpersist()

    at_once(restore, FEEDS.values())

    joined = join_wide(*[state.all_deliveries(source, f, data_source) for f in
                         ("results", "races", "constructors", "drivers", "circuits")], same_delivery=True)
    races, rows = of_its_races(joined, "race_id")
    rows, table = latest_per_key_window(rows, "race_id").persist(), layers.presentation("race_results")
    mine = joined.where(F.col("file_date") == file_date).select("race_year")
    seasons = {r.race_year for r in rows.select("race_year").union(mine).distinct().collect()}
    if layers.race_folders:
        seasons |= _drop_moved_races(spark, table, rows, races)
        replace_races(layers, table, rows)
    else:
        seasons |= _held_seasons(spark, table, races)
        replace_in_blocks(rows, table, "race_id", layers.folder(table), keys=races)
    rows.unpersist()
    _rerank_seasons(spark, layers, sorted(seasons, key=lambda y: (y is None, y)))
    rebuild_scores(spark, layers)


def resume(spark: SparkSession, source, layers: Layers, data_source: str = "",
           until: str | None = None, feeds: Iterable[str] = tuple(FEEDS)) -> list[str]:
    """Process, in date order, every delivery (up to ``until``) not yet recorded as complete.

    An interrupted delivery has no completion record, so it is processed again from
    its start; its partition replacements overwrite whatever a partial run left.

    The score table is rebuilt from all processed results and feeds no later step, so
    within one run it is rebuilt once, after the last delivery, instead of once per
    delivery; a run stopped before that rebuild leaves no score record, and the next
    call rebuilds it.  Returns the deliveries processed by this call.
    """
    create_layers(spark, layers)
    done = completed_deliveries(spark, layers)
    todo = [d for d in source.deliveries(feeds) if d not in done and (until is None or d <= until)]
    for file_date in todo:
        process_delivery(spark, source, layers, file_date, data_source, with_scores=False, feeds=feeds)
    last = max(completed_deliveries(spark, layers), default=None)
    if last is not None and (todo or _scores_through(spark, layers) != last):
        rebuild_scores(spark, layers)
        _record_scores(spark, layers, last)
    return todo


def bootstrap(spark: SparkSession, source, layers: Layers, data_source: str = "",
              created_at=None, feeds: Iterable[str] = tuple(FEEDS)) -> list[str]:
    """Bring empty layers up to the last delivery in one pass per table.

    Replaying N deliveries costs N rounds of loads and refreshes; the state they end in
    has a closed form (see ``plans.state``): each race holds its latest delivery's rows,
    each dimension the last snapshot, each race's wide rows come from the latest
    delivery whose rows join that delivery's own snapshots, and standings and scores
    follow from those.  The completion log, including each delivery's counts, is
    derived the same way, so later deliveries continue incrementally with ``resume``.
    Returns the deliveries covered.
    """
    create_layers(spark, layers)
    deliveries = source.deliveries(feeds)
    if not deliveries:
        return []
    last = deliveries[-1]
    # Kept in memory for the score table below instead of re-listing every race folder.
    results = to_processed(latest_per_key(source.read("results"), FEEDS["results"].key), FEEDS["results"], data_source).persist()

    def load(feed: Feed) -> None:
        raw, table = source.read(feed), layers.processed(feed.name)
        if feed.kind == "dimension":
            overwrite_table(to_processed(raw.where(F.col("file_date") == F.lit(last)), feed, data_source), table, layers.folder(table))
        else:
            rows = results if feed.name == "results" else to_processed(latest_per_key(raw, feed.key), feed, data_source)
            replace_races(layers, table, rows)
        spark.catalog.refreshTable(table)

    at_once(load, [FEEDS[f] for f in feeds])

    joined = join_wide(*[state.all_deliveries(source, f, data_source) for f in
                         ("results", "races", "constructors", "drivers", "circuits")],
                       same_delivery=True, created_at=created_at).persist()
    try:
        final = latest_per_key_window(joined, "race_id")
        wide = (layers.presentation("race_results"), final)
        at_once(lambda t: replace_races(layers, *t) if t is wide else replace_partitions(t[1], t[0], "race_year", layers.folder(t[0])),
                [wide, *_standings(layers, final)])
        scores = presentation.scores(results, spark.table(layers.processed("drivers")),
                                     spark.table(layers.processed("constructors")),
                                     spark.table(layers.processed("races")))
        table = layers.presentation("calculated_race_results")
        create_table_as_select(spark, table, scores, layers.folder(table))

        written = joined.groupBy("file_date").agg(
            F.count_distinct("race_id").alias("races_written"),
            count_distinct_with_null("race_year").alias("seasons_reranked"))
        counts = source.read("results").groupBy("file_date").agg(F.count(F.lit(1)).alias("results_rows"))
        dates = spark.createDataFrame([(d,) for d in deliveries], "file_date STRING")
        log = (dates.join(counts, "file_date", "left").join(written, "file_date", "left")
               .select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                         for c in ("results_rows", "races_written", "seasons_reranked")],
                       F.current_timestamp().alias("completed_at"), "file_date"))
        replace_partitions(log, layers.control, "file_date", layers.folder(layers.control), cluster=False)
        _record_scores(spark, layers, last)
    finally:
        joined.unpersist()
        results.unpersist()
    for name in PRESENTATION_TABLES:
        spark.catalog.refreshTable(layers.presentation(name))
    return deliveries


def replay_all_deliveries(spark: SparkSession, source, layers: Layers,
                          data_source: str = "") -> DataFrame:
    """Process every delivery in date order on fresh layers; one report row per delivery."""
    resume(spark, source, layers, data_source)
    return delivery_log(spark, layers)


def table_counts(spark: SparkSession, layers: Layers) -> DataFrame:
    """(table_name, row_count) of the eight processed and four presentation tables."""
    names = [(f, layers.processed(f)) for f in FEEDS] + \
            [(t, layers.presentation(t)) for t in PRESENTATION_TABLES]
    parts = [spark.table(t).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(n).alias("table_name"), "row_count") for n, t in names]
    return reduce(DataFrame.union, parts)


def _plain_path(path: str) -> str:
    return path.replace("file://", "").replace("file:", "").rstrip("/")


def _contains(outer: str, inner: str) -> bool:
    outer, inner = _plain_path(outer), _plain_path(inner)
    return inner == outer or inner.startswith(outer + "/")


def rebuild_layers(spark: SparkSession, source, layers: Layers, data_source: str = "") -> DataFrame:
    """Drop and recreate the layers, then replay every delivery: the full refresh.

    Refuses layers whose folder contains the raw feeds, since dropping a database
    deletes its whole folder.  Raw feeds are only read.
    """
    raw_root = getattr(source, "root", None)
    if raw_root and _contains(layers.root, raw_root):
        raise ValueError(f"layers at {layers.root} would contain the raw feeds at {raw_root}")
    drop_layers(spark, layers)
    create_layers(spark, layers)
    resume(spark, source, layers, data_source)
    return table_counts(spark, layers)


# ---------------------------------------------------------------------------
# Jobs over feed tables


def _fresh(spark: SparkSession, root: str, label: str, race_folders: bool = True, fact_folders: bool = True):
    layers = new_layers(spark, label, race_folders, fact_folders)
    create_layers(spark, layers)
    return FeedTables(spark, root), layers


def standing(spark: SparkSession, root: str, layers: Layers | None = None, feeds: Iterable[str] = PRESENTATION_FEEDS) -> Layers:
    """Layers for ``root``, this application's own unless given, brought up to date.

    Empty layers are bootstrapped in one pass; deliveries that arrive later are
    processed one by one.  The presentation tables need five of the ``feeds``; the same
    layers must always be given the same ones.
    """
    layers = layers or standing_layers(spark, root)
    source = FeedTables(spark, root)
    create_layers(spark, layers)
    if not completed_deliveries(spark, layers):
        bootstrap(spark, source, layers, feeds=feeds)
    resume(spark, source, layers, feeds=feeds)
    return layers


def run_ingest_dimension(spark: SparkSession, root: str, feed: str, file_date: str = "2021-03-21",
                         data_source: str = "") -> DataFrame:
    source, layers = _fresh(spark, root, f"ingest_{feed}")
    load_feed(spark, source, layers, feed, file_date, data_source)
    return spark.table(layers.processed(feed))


def run_ingest_circuits(spark: SparkSession, root: str, file_date: str = "2021-03-21",
                        data_source: str = "") -> DataFrame:
    return run_ingest_dimension(spark, root, "circuits", file_date, data_source)


def run_ingest_races(spark: SparkSession, root: str, file_date: str = "2021-03-21",
                     data_source: str = "") -> DataFrame:
    return run_ingest_dimension(spark, root, "races", file_date, data_source)


def run_ingest_constructors(spark: SparkSession, root: str, file_date: str = "2021-03-21",
                            data_source: str = "") -> DataFrame:
    return run_ingest_dimension(spark, root, "constructors", file_date, data_source)


def run_ingest_drivers(spark: SparkSession, root: str, file_date: str = "2021-03-21",
                       data_source: str = "") -> DataFrame:
    return run_ingest_dimension(spark, root, "drivers", file_date, data_source)


def run_ingest_fact(spark: SparkSession, root: str, feed: str, data_source: str = "") -> DataFrame:
    source, layers = _fresh(spark, root, f"ingest_{feed}")
    return load_feed_history(spark, source, layers, feed, data_source)


def run_ingest_results(spark: SparkSession, root: str) -> DataFrame:
    return run_ingest_fact(spark, root, "results")


def run_ingest_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    return run_ingest_fact(spark, root, "pit_stops")


def run_ingest_lap_times(spark: SparkSession, root: str) -> DataFrame:
    return run_ingest_fact(spark, root, "lap_times")


def run_ingest_qualifying(spark: SparkSession, root: str) -> DataFrame:
    return run_ingest_fact(spark, root, "qualifying")


def run_ingest_delivery(spark: SparkSession, root: str, file_date: str = "2021-04-18",
                        data_source: str = "") -> DataFrame:
    source, layers = _fresh(spark, root, "delivery")
    return ingest_delivery(spark, source, layers, file_date, data_source)


def run_refresh_presentation(spark: SparkSession, root: str, file_date: str = "2021-04-18") -> DataFrame:
    """Load and refresh every earlier delivery in order, then load and refresh this one.

    Only the feeds of the presentation tables are loaded.  The score table follows from the
    processed tables alone, so it is built once, by the last refresh.
    """
    source, layers = _fresh(spark, root, "refresh", fact_folders=False)
    for earlier in source.deliveries(PRESENTATION_FEEDS):
        if earlier < file_date:
            process_delivery(spark, source, layers, earlier, with_scores=False, feeds=PRESENTATION_FEEDS)
    ingest_delivery(spark, source, layers, file_date, feeds=PRESENTATION_FEEDS)
    return refresh_presentation(spark, layers, file_date, source=source)


def run_process_delivery(spark: SparkSession, root: str, file_date: str = "2021-04-18") -> DataFrame:
    source, layers = _fresh(spark, root, "process", race_folders=False)
    resume(spark, source, layers, until=file_date)
    return touched_standings(spark, layers, file_date)


def run_replay_all_deliveries(spark: SparkSession, root: str) -> DataFrame:
    source, layers = _fresh(spark, root, "replay", race_folders=False)
    return replay_all_deliveries(spark, source, layers)


def run_withdraw_delivery(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Bring new layers up to the last delivery, then take back one, by default the last."""
    source, layers = _fresh(spark, root, "withdraw", race_folders=False)
    deliveries = bootstrap(spark, source, layers)
    return withdraw_delivery(spark, source, layers, file_date or deliveries[-1])


def run_rebuild_layers(spark: SparkSession, root: str) -> DataFrame:
    source, layers = _fresh(spark, root, "rebuild", race_folders=False)
    return rebuild_layers(spark, source, layers)


def run_resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Go on where any earlier application stopped with these feeds."""
    return table_counts(spark, standing(spark, root, lasting_layers(spark, root), tuple(FEEDS)))


def run_race_results(spark: SparkSession, root: str) -> DataFrame:
    return _race_results(spark, standing(spark, root, standing_layers(spark, root, race_folders=True)))


def run_driver_standings(spark: SparkSession, root: str) -> DataFrame:
    return spark.table(standing(spark, root).presentation("driver_standings"))


def run_constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    return spark.table(standing(spark, root).presentation("constructor_standings"))


def run_calculated_race_results(spark: SparkSession, root: str) -> DataFrame:
    return spark.table(standing(spark, root).presentation("calculated_race_results"))
