"""Shared test helpers: order-insensitive frame comparison and DuckDB reference runs."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

FEED_TABLES = ["circuits", "races", "constructors", "drivers", "results", "lap_times",
               "pit_stops", "qualifying"]


def data_dir(name: str) -> str:
    """A folder of feed tables under $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return f"{root.rstrip('/')}/{name}"


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, (list, tuple, dict)):
        return str(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns=None) -> list[tuple]:
    columns = list(columns or df.columns)
    out = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def same_rows(spark_df, other: pd.DataFrame, skip=("created_date", "ingestion_date", "completed_at")):
    left = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    assert list(left.columns) == list(other.columns)
    cols = [c for c in left.columns if c not in skip]
    a, b = rows(left, cols), rows(other, cols)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
