"""Session-level helpers: where jobs write, and safe broadcasting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key, None)
    if not value:
        value = spark.conf.get(key, None)
    return value or None


def shared_root(spark: SparkSession) -> str:
    """Shared folder for materialised results and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session may leave
    that unset; its warehouse folder is used then.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tessera"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable; returns the shared folder."""
    root = shared_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/checkpoints")
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root for one named output of a job."""
    return "/".join([shared_root(spark), "tessera", *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared root, unique to this call."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared folder (survives executor loss).

    The rows are cached while the checkpoint is written, so they are
    computed once rather than once for the write and once for the check.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast-hint ``df`` only after checking its row count.

    Dimension tables (sensor lookups, airports, samples) are small by nature,
    but nothing forces them to be; above ``max_rows`` the join is left to the
    planner (sort-merge, or a runtime broadcast under adaptive execution).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def right_size(df: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
    """Cache ``df`` in as many partitions as its row count calls for.

    Model tuning runs many small jobs over the same rows; a few well-filled
    partitions make each of them cheap, while a large table keeps one
    partition per ``rows_per_partition`` rows and so its parallelism.
    """
    n = df.count()
    parts = max(1, -(-n // rows_per_partition))
    return df.repartition(parts).cache()
