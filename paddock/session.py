"""Session settings and the shared folder where jobs keep their tables.

Jobs that write tables (loads, presentation refreshes, streams) keep them under one
*work root*: the folder the cluster names in ``spark.checkpoint.dir``.  When that is
unset the session's warehouse folder is used, which a cluster must have set to shared
storage.  Every run gets its own sub-folder and its own database names, so two runs
never see each other's catalog entries.
"""

from __future__ import annotations

import hashlib
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and skewed partitions
# from runtime sizes, and race start times are read as UTC clock times.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "paddock", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables written by jobs: ``spark.checkpoint.dir``, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        unset = root.removeprefix("file:").rstrip("/") == str(Path.cwd() / "spark-warehouse")
        if unset and not spark.sparkContext.master.startswith("local"):
            raise ValueError("name a folder that all executors share in spark.checkpoint.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the work root if the context has no folder yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{work_root(spark)}/paddock-checkpoints")


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def stable_id(*parts: str) -> str:
    """A short name derived from text, for folders that later calls must find again."""
    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12]
