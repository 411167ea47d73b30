"""Table writes and views: snapshot replacement, partition replacement, CTAS, external tables.

Partition replacement is the unit of incremental load.  Spark's dynamic partition
overwrite only keeps the other partitions when it is stored with the table or set on
the session, and ``insertInto`` binds columns by position; both traps are handled
here, so callers can pass frames in any column order.  No setting of the session is
changed, so tables can be written at the same time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import ensure_checkpoint_dir

BLOCKS = 256  # partitions of a table that keeps many keys in each

def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def columns_of(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def align_to(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` by name, failing loudly if the sets differ."""
    missing = [c for c in columns if c not in df.columns]
    extra = [c for c in df.columns if c not in columns]
    if missing or extra:
        raise ValueError(f"column mismatch: missing {missing}, unexpected {extra}")
    return df.select(*columns)


def move_column_last(df: DataFrame, name: str) -> DataFrame:
    """Keep the other columns in order and put ``name`` last (partition columns go last)."""
    if name not in df.columns:
        raise ValueError(f"no column {name!r}")
    return df.select(*[c for c in df.columns if c != name], name)


def overwrite_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Replace a whole Parquet table (dimension snapshots).  With ``path`` the table is external."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def _writer_tasks(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if str(value).isdigit() else spark.sparkContext.defaultParallelism


def replace_partitions(df: DataFrame, table: str, key: str | list[str],
                       path: str | None = None, cluster: bool = True) -> None:
    """Replace exactly the partitions present in ``df``; create the table on first use.

    * The table is created partitioned by ``key`` with dynamic overwrite stored as a
      table option, so every later ``insertInto`` keeps the untouched partitions.
    * Columns are matched by name and put in the table's order before the positional
      ``insertInto``.
    * An empty frame replaces nothing.
    * ``cluster`` hash-partitions the rows by the partition key into the session's
      shuffle-partition count first: each partition is written by exactly one task as
      one file, and many partitions are written in parallel.  (An adaptive rebalance
      would merge a small delivery into a single writer task.)  A race or a season is
      bounded in size; rows without a key are not, so they stay spread as they came.
    """
    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    if cluster:
        df = df.repartition(_writer_tasks(spark), *keys, F.when(F.col(keys[-1]).isNull(), F.spark_partition_id()))
    if not table_exists(spark, table):
        # Created empty: a write that also creates its table lists all new partition folders once more.
        empty = df.limit(0)
        for k in keys:
            empty = move_column_last(empty, k)
        writer = (empty.write.format("parquet").partitionBy(*keys)
                  .option("partitionOverwriteMode", "dynamic"))
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(table)
    target = columns_of(spark, table)
    align_to(df, target).write.insertInto(table, overwrite=True)


def block_of(key: str) -> Column:
    """The partition of ``replace_in_blocks`` that holds a key's rows."""
    return F.pmod(F.hash(key), F.lit(BLOCKS))


def replace_in_blocks(df: DataFrame, table: str, key: str, path: str | None = None, keys: DataFrame | None = None) -> None:
    """Replace the rows of exactly the ``keys`` (by default those in ``df``), many of which share a partition.

    For tables of very many keys with few rows each, where opening a file for every key would
    take longer than writing its rows.  Column ``block``, a hash of the key, parts the table;
    blocks with a replaced key are written anew, their other keys as they are.  NULL is a key
    like any other, but its rows are written by many tasks.
    """
    spark, rows = df.sparkSession, df.withColumn("block", block_of(key))
    emptied = set()
    if table_exists(spark, table):
        ensure_checkpoint_dir(spark)
        spark.catalog.refreshTable(table)
        replaced = (df if keys is None else keys).select(F.col(key).alias("__key")).distinct().withColumn("__block", block_of("__key")).checkpoint()
        touched = {r[0] for r in replaced.select("__block").distinct().collect()}
        held = spark.table(table).where(F.col("block").isin(sorted(touched)))
        same = (F.col("block") == F.col("__block")) & F.col(key).eqNullSafe(F.col("__key"))
        # A block is exchanged only after all tasks have read what they need of it.
        rows = rows.unionByName(held.join(replaced, same, "left_anti"))
        if keys is not None:  # some may be left without rows
            rows = rows.checkpoint()
            emptied = touched - {r.block for r in rows.select("block").distinct().collect()}
    spread = F.when(F.col(key).isNull(), F.spark_partition_id())
    replace_partitions(rows.repartition(_writer_tasks(spark), "block", spread), table, "block", path, cluster=False)
    remove_partitions(spark, table, [{"block": block} for block in sorted(emptied)])


def without_outdated(df: DataFrame, table: str, key: str, date_col: str = "file_date") -> DataFrame:
    """``df`` without rows whose ``key`` the table already holds from a later delivery.

    Only the outdated keys are checkpointed; the result no longer reads ``table``, so its
    partitions can be replaced with it.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        return df
    ensure_checkpoint_dir(spark)
    incoming = df.groupBy(F.col(key).alias("__key")).agg(F.max(date_col).alias("__date"))
    held = spark.table(table).select(F.col(key).alias("__held"), F.col(date_col).alias("__held_date"))
    outdated = incoming.join(held, F.col("__key").eqNullSafe(F.col("__held")) & (F.col("__date") < F.col("__held_date")),
                             "left_semi").select("__key").checkpoint()
    return df.join(outdated, df[key].eqNullSafe(outdated["__key"]), "left_anti")


def remove_partitions(spark: SparkSession, table: str, partitions: list[dict]) -> None:
    """Remove partitions with their files, also from an external table, by overwriting them with no rows."""
    for values in partitions:
        spec = ", ".join(f"{k} = {'NULL' if v is None else repr(v)}" for k, v in values.items())
        fields = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(table).schema
                           if f.name not in values)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {fields} WHERE false")


def register_stored_table(spark: SparkSession, table: str, path: str, keys: dict[str, str]) -> bool:
    """Enter a Parquet table that already lies at ``path`` in the catalog; False if there is none.

    ``keys`` are its partition columns with their types, which the folder names don't tell.
    """
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    columns = {f.name: f.dataType.simpleString() for f in stored.schema if f.name not in keys} | keys
    fields = ", ".join(f"`{name}` {kind}" for name, kind in columns.items())
    split = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(keys)})" if keys else ""
    spark.sql(f"CREATE TABLE {table} ({fields}) USING parquet {split} LOCATION '{path}'")
    if keys:
        spark.catalog.recoverPartitions(table)
    return True


def drop_partitions_then_append(df: DataFrame, table: str, key: str) -> None:
    """The two-step spelling of ``replace_partitions``: drop the incoming keys' partitions, append.

    The incoming keys are a partition list (metadata), so they are read to the driver
    to build one ``ALTER TABLE ... DROP`` statement.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        replace_partitions(df, table, key)
        return
    values = [r[0] for r in df.select(key).distinct().collect()]
    if values:
        specs = ", ".join(
            f"PARTITION ({key} = {'NULL' if v is None else repr(v)})" for v in values)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    align_to(df, columns_of(spark, table)).write.mode("append").insertInto(table)


def create_table_as_select(spark: SparkSession, table: str, query: DataFrame | str,
                           path: str | None = None) -> DataFrame:
    """Materialise a query as a Parquet table, replacing it on a rerun instead of failing."""
    df = spark.sql(query) if isinstance(query, str) else query
    overwrite_table(df, table, path)
    return spark.table(table)


def declare_external_table(spark: SparkSession, table: str, schema_ddl: str, location: str) -> None:
    """An external Parquet table with a declared schema, stored at ``location``.

    An earlier declaration of the same name is replaced; its files stay where they are.
    """
    drop_table(spark, table)
    spark.sql(f"CREATE TABLE {table} ({schema_ddl}) USING parquet LOCATION '{location}'")


def insert_by_name(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append (or overwrite) matching columns by name; columns the table lacks are not carried."""
    spark = df.sparkSession
    target = columns_of(spark, table)
    missing = [c for c in target if c not in df.columns]
    if missing:
        raise ValueError(f"{table} needs columns the query lacks: {missing}")
    df.select(*target).write.insertInto(table, overwrite=overwrite)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table.  A managed table's files go with it; an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def temp_view(df: DataFrame, name: str, replace: bool = True) -> None:
    """Session-scoped view; without ``replace`` an existing name is an error."""
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)


def global_temp_view(df: DataFrame, name: str) -> str:
    """View shared by all sessions of the application, read as ``global_temp.<name>``."""
    df.createOrReplaceGlobalTempView(name)
    return f"global_temp.{name}"


def permanent_view(spark: SparkSession, name: str, select_sql: str) -> None:
    """Catalog view over stored tables, visible to new sessions; replaced if it exists."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
