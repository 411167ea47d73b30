"""Relational building blocks shared by the jobs.

* ``latest_per_key`` is the closed form of replaying partition replacements: per key,
  only the rows of the latest delivery carrying that key survive.  The pairs of key and
  delivery that a later one replaced are few, so they are broadcast to the rows.
* ``latest_snapshot`` keeps a dimension's newest delivery; the newest date is one
  scalar, so the filter is a literal that reaches the Parquet scan.
* ``with_positions`` and ``rank_over_ranges`` number and rank any number of rows without
  bringing them into one task: rows are exchanged by ranges of the order, and only the
  ranges' counts are carried from one to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import ensure_checkpoint_dir

MOST_BROADCAST = 1_000_000  # rows of two short columns, under 100 MB in each executor
ROWS_GROUPED = 500_000  # that one task groups one by one, some hundred MB in its hash tables
MOST_PARTS = 200  # for more, a shuffle holds and sorts the rows before it writes them


def gather(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in parts that a task can group row by row in memory.

    The planner merges parts by their compressed bytes.  Sorted numbers such as laps compress so
    well that a task would then hold many millions of rows, so the number of parts follows from
    the rows, which are counted first.
    """
    parts = max(df.count() // ROWS_GROUPED + 1, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(min(parts, MOST_PARTS), *keys)


def without_repeats(df: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """``df`` without repeated rows, found as neighbours in the ``order`` of each group ``within``.

    ``order`` must name all other columns.  For rows of which few are alike: one sort takes less
    memory than the hash tables of ``distinct``, and none if the rows are already sorted so.
    """
    before = Window.partitionBy(*within).orderBy(*order)
    same = F.lag(F.struct(*order)).over(before).eqNullSafe(F.struct(*order))
    return df.withColumn("__same", same).where("NOT __same").drop("__same")


def latest_per_key(df: DataFrame, key: str, date_col: str = "file_date") -> DataFrame:
    """Rows whose ``date_col`` is the greatest for their ``key``; NULL keys form one group.

    Deliveries are compared as text, whatever they are called.  The distinct pairs of key
    and delivery are found first, by a hash aggregate with map-side combining, and only the
    pairs that came again later are taken out of the rows.  They are counted, as the planner
    can't tell that they are few: it would shuffle and sort all rows of a large table.
    """
    pairs = df.select(F.col(key).alias("__key"), F.col(date_col).alias("__date")).distinct()
    newest = F.max("__date").over(Window.partitionBy("__key"))
    outdated = pairs.withColumn("__newest", newest).where("__date < __newest").drop("__newest")
    if outdated.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        outdated = F.broadcast(outdated)
    cond = df[key].eqNullSafe(outdated["__key"]) & (df[date_col] == outdated["__date"])
    return df.where(df[date_col].isNotNull()).join(outdated, cond, "left_anti")


def latest_per_key_window(df: DataFrame, key: str, date_col: str = "file_date") -> DataFrame:
    """``latest_per_key`` as a window over ``key``: one exchange and one evaluation of ``df``.

    For frames that are costly to compute twice (joins) and whose key groups are
    bounded, such as one race's results.
    """
    latest = F.max(date_col).over(Window.partitionBy(key))
    return df.withColumn("__latest", latest).where(F.col(date_col) == F.col("__latest")).drop("__latest")


def latest_date(df: DataFrame, date_col: str = "file_date") -> str | None:
    """The newest delivery date of a feed (one scalar)."""
    return df.agg(F.max(date_col)).first()[0]


def latest_snapshot(df: DataFrame, date_col: str = "file_date") -> DataFrame:
    """Rows of the newest delivery of a dimension feed."""
    newest = latest_date(df, date_col)
    return df.filter(F.col(date_col) == F.lit(newest))


def rank_within(partition: list[str] | None, order: list[Column]) -> Column:
    """``rank()`` (ties share a rank, the next rank skips) over an optional partition."""
    window = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    return F.rank().over(window)


def with_positions(df: DataFrame, order: list[str], within: list[str] | None = None, descending: bool = False) -> DataFrame:
    """Add ``position``: each row's place from 0 in ``order``, over all rows or those equal in ``within``.

    ``within`` columns must not be NULL.  Rows are sorted in ranges that follow one another;
    their positions are counted from the range's first row, plus the rows of earlier ranges.
    The sorted rows are checkpointed, so that both uses below see the same ranges.
    """
    within = within or []
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c) for c in within] + [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    # The id holds the number of the range above its 33 lower bits, and below the row's place in it.
    rows = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .withColumn("__at", F.monotonically_increasing_id()).checkpoint())
    rows = rows.withColumn("__range", F.shiftright("__at", 33))
    ranges = rows.groupBy(*within, "__range").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    if within:
        earlier = Window.partitionBy(*within).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = ranges.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    else:
        counted, before = [], 0
        for r in ranges.orderBy("__range").collect():  # one row for each range, not for each row
            counted.append((r["__range"], r["__first"], before))
            before += r["__rows"]
        ranges = df.sparkSession.createDataFrame(counted, "__range LONG, __first LONG, __before LONG")
    return (rows.join(ranges.drop("__rows"), [*within, "__range"])
            .withColumn("position", F.col("__at") - F.col("__first") + F.col("__before"))
            .drop("__at", "__range", "__first", "__before"))


def rank_over_ranges(df: DataFrame, by: str, name: str) -> DataFrame:
    """Add ``name``: ``rank()`` over all rows by descending ``by``, ties sharing the first one's place."""
    rows = with_positions(df, [by], descending=True)
    first = F.min("position").over(Window.partitionBy(by))
    return rows.withColumn(name, (first + 1).cast("int")).drop("position")


def repeat_counts(df: DataFrame, group: list[str], near: list[str] | None = None) -> DataFrame:
    """Per ``group``: total rows and distinct rows (all columns compared, NULL equal to NULL).

    One aggregation over every column counts each distinct row's copies; a second small
    aggregation sums them per group.  Where repeats are rare, counting before the shuffle
    only fills memory: with ``near``, columns that few rows share, rows are first brought
    together by those, and neighbours in the table stay together and compress well.
    """
    if near:
        df = gather(df, *near)
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return copies.groupBy(*group).agg(F.sum("__copies").alias("total_rows"),
                                      F.count(F.lit(1)).alias("distinct_rows"))
