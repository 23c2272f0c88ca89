"""Spark session defaults for sync jobs and the shared scratch location."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every sync job wants, whatever the cluster size.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key's partition even when the join's output then needs a new shuffle:
    # the merge's marked-source join feeds a second join on the same key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

HOT_FROM = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"


def split_hot_keys(spark: SparkSession) -> None:
    """Let ``spark`` split a hot key's partition in every join, whoever built the session.

    One link can hold a tenth of all equipment, and its join feeds another one. Its rows
    compress well, so they count as too many from 64 MB on, unless the session says otherwise.
    """
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    if spark.conf.get(HOT_FROM, None) is None:
        spark.conf.set(HOT_FROM, "64MB")


INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# With more partitions than this, Spark sorts rows in memory before it shuffles them.
LEAST_PARTITIONS = 200


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Within the block, ``spark`` deals large tables to more tasks instead of larger ones.

    Rows of the sync tables take about ten times their stored size in memory, and a join or
    merge sorts those of a whole task. So shuffles start with many partitions, which Spark
    joins up to 16 MB, and a task reads 32 MB of files. What the session sets itself stays.
    """
    settings = {
        INITIAL_PARTITIONS: str(max(LEAST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
        "spark.sql.files.maxPartitionBytes": "32MB",
    }
    added = [key for key in settings if spark.conf.get(key, None) is None]
    for key in added:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def build_session(app_name: str = "tablesync", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the sync defaults; ``conf`` entries win over them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job state.

    It is the checkpoint directory the session names (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``). Every executor can reach it, unlike a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location all executors can reach")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the shared root for one job run."""
    return f"{shared_root(spark)}/tablesync/{name}-{uuid.uuid4().hex[:12]}"
