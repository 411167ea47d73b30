"""Raw JSON feeds whose fields have changed since they were declared.

A provider may add fields, or send numbers as text, without notice.  Objects are read as
VARIANT values, so every field arrives as it was sent: declared columns are cast from it, and
whatever is unknown or has another type is kept beside its row and reported.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from paddock.operators.relational import latest_per_key
from paddock.operators.tables import overwrite_table, replace_in_blocks
from paddock.sources.feeds import FEEDS, Feed, to_processed
from paddock.sources.layouts import delivery_folder

WHOLE_LINE = "_line"


def json_type(value: Column) -> Column:
    """text, number, boolean, object or array; NULL for a JSON null."""
    name = F.schema_of_variant(value)
    return (F.when(name == "VOID", None).when(name == "STRING", "text").when(name == "BOOLEAN", "boolean")
            .when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array").otherwise("number"))


def read_drifting(lines: DataFrame, feed: Feed) -> DataFrame:
    """One row for each JSON object in ``lines`` (``value``, ``file_date``), whatever its fields are.

    Returns the feed's declared columns, ``file_date`` and ``drift``: an array of ``(field,
    json_type, known, value)`` for fields that are not declared or have another type than
    declared, with the value as JSON.  Numbers sent as text are read as numbers.  JSON nulls count
    as absent.  A line that is no JSON object has only nulls, and is kept whole as field ``_line``.
    """
    declared = StructType.fromDDL(feed.schema)
    expected = F.create_map(*[F.lit(x) for f in declared
                              for x in (f.name, "text" if isinstance(f.dataType, StringType) else "number")])
    fields = F.from_json("value", "map<string, variant>")
    whole = F.create_map(F.lit(WHOLE_LINE), F.col("value").cast("variant"))
    rows = lines.where(F.trim("value") != "").select("file_date", F.coalesce(fields, whole).alias("fields"))
    columns = [F.try_variant_get(F.try_element_at("fields", F.lit(f.name)), "$", f.dataType.simpleString()).alias(f.name)
               for f in declared]
    found = F.transform(F.map_entries("fields"), lambda e: F.struct(
        e["key"].alias("field"), json_type(e["value"]).alias("json_type"),
        F.try_element_at(expected, e["key"]).isNotNull().alias("known"), F.to_json(e["value"]).alias("value")))
    drift = F.filter(found, lambda e: e["json_type"].isNotNull() & ~e["json_type"].eqNullSafe(F.try_element_at(expected, e["field"])))
    return rows.select(*columns, drift.alias("drift"), "file_date")


def feed_drift(rows: DataFrame) -> DataFrame:
    """How many objects of each delivery hold a field that is unknown or of another type than declared."""
    found = rows.select("file_date", F.explode("drift").alias("d")).select("file_date", "d.field", "d.json_type", "d.known")
    return found.groupBy(*found.columns).agg(F.count(F.lit(1)).alias("row_count"))


def load_drifting(spark: SparkSession, root: str, feed: Feed | str, delivered: str, processed: str) -> DataFrame:
    """Load a fact feed from ``<root>/<file_date>/`` and report its drift.

    The files are parsed once, into table ``delivered``, which keeps all deliveries.  Table
    ``processed`` gets every race as its latest delivery has it, with ``drift`` beside each row.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    lines = spark.read.text(f"{root}/*/{feed.raw_path}").select("value", delivery_folder(feed).alias("file_date"))
    overwrite_table(read_drifting(lines, feed), delivered)
    rows = spark.table(delivered)
    kept = replace(feed, columns=(("drift", "drift"), *feed.columns))
    replace_in_blocks(to_processed(latest_per_key(rows, feed.key), kept), processed, feed.partition_key)
    return feed_drift(rows)
