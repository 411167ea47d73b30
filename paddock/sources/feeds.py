"""One declarative spec per raw feed.

A spec says how the feed is delivered (file pattern and format inside a delivery
folder), its declared schema, and how a raw row becomes a processed row: which columns
are kept, under which names, and which are derived.  Both sources (feed tables and
dated folders) and all load jobs are driven by these specs, so a feed's rules live in
one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, lineage, race_start

Derived = Callable[[], Column]

# Quotes inside a quoted value are doubled, and it may hold line breaks.  Only nothing at all is
# null: the quoted empty text would be too if it were the same as ``nullValue``.
CSV = {"escape": '"', "multiLine": "true", "nullValue": "\0"}


@dataclass(frozen=True)
class Feed:
    name: str
    kind: str                    # "dimension" (full snapshot) or "fact" (rows of the delivered races)
    schema: str                  # declared raw schema, in feed column order
    raw_path: str                # file or glob inside one delivery folder
    raw_format: str              # "csv" or "json"
    raw_options: dict = field(default_factory=dict)
    key: str = ""                # raw id column: the dimension id, or the race id of a fact
    columns: tuple = ()          # (processed name, raw column name or expression builder)
    partition_key: str | None = None

    @property
    def raw_columns(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in _split_ddl(self.schema)]

    @property
    def processed_columns(self) -> list[str]:
        cols = [name for name, _ in self.columns if name != self.partition_key]
        cols += ["data_source", "file_date", "ingestion_date"]
        if self.partition_key:
            cols.append(self.partition_key)
        return cols


def _split_ddl(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    return [p for p in (x.strip() for x in parts) if p]


CIRCUITS = Feed(
    name="circuits", kind="dimension",
    schema=("circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
            "lat DOUBLE, lng DOUBLE, alt INT, url STRING"),
    raw_path="circuits.csv", raw_format="csv", raw_options={"header": "true"} | CSV,
    key="circuitId",
    columns=(("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"), ("name", "name"),
             ("location", "location"), ("country", "country"), ("latitude", "lat"),
             ("longitude", "lng"), ("altitude", "alt")),
)

RACES = Feed(
    name="races", kind="dimension",
    schema=("raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
            "time STRING, url STRING"),
    raw_path="races.csv", raw_format="csv", raw_options={"header": "true"} | CSV,
    key="raceId",
    columns=(("race_id", "raceId"), ("race_year", "year"), ("round", "round"),
             ("circuit_id", "circuitId"), ("name", "name"),
             ("race_timestamp", lambda: race_start("date", "time"))),
)

CONSTRUCTORS = Feed(
    name="constructors", kind="dimension",
    schema="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    raw_path="constructors.json", raw_format="json",
    key="constructorId",
    columns=(("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"),
             ("name", "name"), ("nationality", "nationality")),
)

DRIVERS = Feed(
    name="drivers", kind="dimension",
    schema=("driverId BIGINT, driverRef STRING, number INT, code STRING, "
            "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"),
    raw_path="drivers.json", raw_format="json",
    key="driverId",
    columns=(("code", "code"), ("dob", "dob"), ("driver_id", "driverId"), ("driver_ref", "driverRef"),
             ("name", lambda: full_name("name.forename", "name.surname")),
             ("nationality", "nationality"), ("number", "number")),
)

RESULTS = Feed(
    name="results", kind="fact",
    schema=("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
            "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
            "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
            "fastestLapSpeed STRING, statusId INT"),
    raw_path="results.json", raw_format="json",
    key="raceId", partition_key="race_id",
    columns=(("constructor_id", "constructorId"), ("driver_id", "driverId"),
             ("fastest_lap", "fastestLap"), ("fastest_lap_speed", "fastestLapSpeed"),
             ("fastest_lap_time", "fastestLapTime"), ("grid", "grid"), ("laps", "laps"),
             ("milliseconds", "milliseconds"), ("number", "number"), ("points", "points"),
             ("position", "position"), ("position_order", "positionOrder"),
             ("position_text", "positionText"), ("rank", "rank"), ("result_id", "resultId"),
             ("time", "time"), ("race_id", "raceId")),
)

PIT_STOPS = Feed(
    name="pit_stops", kind="fact",
    schema=("raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
            "milliseconds INT"),
    raw_path="pit_stops.json", raw_format="json", raw_options={"multiLine": "true"},
    key="raceId", partition_key="race_id",
    columns=(("driver_id", "driverId"), ("duration", "duration"), ("lap", "lap"),
             ("milliseconds", "milliseconds"), ("stop", "stop"), ("time", "time"),
             ("race_id", "raceId")),
)

LAP_TIMES = Feed(
    name="lap_times", kind="fact",
    schema="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    raw_path="lap_times/lap_times_split*.csv", raw_format="csv", raw_options={"header": "false"} | CSV,
    key="raceId", partition_key="race_id",
    columns=(("driver_id", "driverId"), ("lap", "lap"), ("position", "position"), ("time", "time"),
             ("milliseconds", "milliseconds"), ("race_id", "raceId")),
)

QUALIFYING = Feed(
    name="qualifying", kind="fact",
    schema=("qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
            "position INT, q1 STRING, q2 STRING, q3 STRING"),
    raw_path="qualifying/qualifying_split_*.json", raw_format="json", raw_options={"multiLine": "true"},
    key="raceId", partition_key="race_id",
    columns=(("qualify_id", "qualifyId"), ("driver_id", "driverId"),
             ("constructor_id", "constructorId"), ("number", "number"), ("position", "position"),
             ("q1", "q1"), ("q2", "q2"), ("q3", "q3"), ("race_id", "raceId")),
)

# Load order of one delivery: dimensions first, then facts.
FEEDS: dict[str, Feed] = {f.name: f for f in
                          (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)}
DIMENSIONS = [f for f in FEEDS.values() if f.kind == "dimension"]
FACTS = [f for f in FEEDS.values() if f.kind == "fact"]


def to_processed(raw: DataFrame, feed: Feed, data_source: str = "", ingested_at=None) -> DataFrame:
    """Raw rows (with their ``file_date``) to processed rows: renames, derived columns, lineage.

    One projection, so Catalyst prunes every raw column the feed does not keep.
    """
    data_cols, key_col = [], None
    for name, source in feed.columns:
        expr = F.col(source) if isinstance(source, str) else source()
        if name == feed.partition_key:
            key_col = expr.alias(name)
        else:
            data_cols.append(expr.alias(name))
    source_col, stamp_col = lineage(data_source, ingested_at)
    out = data_cols + [source_col, F.col("file_date"), stamp_col]
    if key_col is not None:
        out.append(key_col)
    return raw.select(*out)
