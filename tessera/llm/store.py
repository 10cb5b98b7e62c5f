"""Intermediate tables and archive files in the cluster's shared folder."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    It cuts the lineage like a checkpoint: what was written stays readable when
    executors are lost, and later steps don't compute it again.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def write_bytes(rows: DataFrame, path: str) -> None:
    """Write one binary column as plain files holding exactly those bytes, in row order.

    Every value must end in a zero byte. It is left to the text writer, which puts its
    separator after each row; so Spark's own commit protocol covers binary files too, and
    a task that is lost or run twice leaves no partial file.
    """
    column = F.col(rows.columns[0])
    (rows.select(F.substring(column, F.lit(1), F.length(column) - 1).cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 0).text(path))


def files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``length`` of each file in a folder; no content is read."""
    return spark.read.format("binaryFile").load(path).select("path", "length").filter("length > 0")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file of shared storage for reading by position; local mounts are memory-mapped."""
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return pa.memory_map(parts.path)
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
