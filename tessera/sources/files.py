"""Readers and writers for files and catalog tables.

Every reader returns a lazy DataFrame; filters and projections applied later
are pushed into the scan by the optimizer. Writers never delete a path they
were given: ``mode`` decides between overwrite, append and skip-if-present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named Parquet table of an input folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | str | None = None,
    names: Sequence[str] | None = None,
    sep: str = ",",
    header: bool = False,
    trim: bool = False,
) -> DataFrame:
    """Comma- or pipe-delimited text with a declared schema (or inferred types).

    ``names`` renames columns by position; ``trim`` strips white space around
    every value, for extracts that pad their fields.
    """
    reader = spark.read.option("sep", sep).option("header", header).option("mode", "PERMISSIVE")
    if trim:
        reader = reader.option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path if isinstance(path, str) else list(path))
    if names:
        df = df.toDF(*names)
    return df


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per text line, in a column ``value``."""
    return spark.read.text(path if isinstance(path, str) else list(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Newline-delimited JSON, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def tag_from_file_name(pattern: str = r"(\d{4})", cast: str = "int") -> Column:
    """Column holding the part of each row's source file name matched by ``pattern``.

    One scan over many files replaces a job per file: the tag (a season year,
    a date) comes from the hidden ``_metadata.file_name`` column.
    """
    return F.regexp_extract(F.col("_metadata.file_name"), pattern, 1).try_cast(cast)


def tag_from_column(col: str, pattern: str = r"(\d{4})", cast: str = "int") -> Column:
    """Same tag, when the file name was already kept as a column."""
    return F.regexp_extract(F.col(col), pattern, 1).try_cast(cast)


def read_source(spark: SparkSession, fmt: str, path: str | None = None, **options) -> DataFrame:
    """Scan through any registered connector (``parquet``, ``json``, ``kafka``...)."""
    reader = spark.read.format(fmt).options(**options)
    return reader.load(path) if path is not None else reader.load()


def save_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = (),
               fmt: str = "parquet", compression: str = "snappy") -> str:
    """Materialise a result as a columnar folder.

    ``mode`` is ``overwrite``, ``append``, ``error`` or ``ignore`` (create
    only if absent). Returns the path, for re-reading.
    """
    writer = df.write.mode(mode).format(fmt).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def convert_to_parquet(spark: SparkSession, source: DataFrame, target: str, compression: str = "snappy",
                       partition_by: Sequence[str] = ()) -> DataFrame:
    """Rewrite a (text) table as compressed Parquet and return the re-read table."""
    save_table(source, target, "overwrite", partition_by, "parquet", compression)
    return spark.read.parquet(target)


def write_lines(df: DataFrame, path: str, skip_if_exists: bool = True) -> bool:
    """Text sink of a single string column; returns False when it was skipped."""
    spark = df.sparkSession
    if skip_if_exists and _path_exists(spark, path):
        return False
    df.write.mode("errorifexists").text(path)
    return True


def export_flat(df: DataFrame, path: str, sep: str = "\t", header: bool = True) -> str:
    """Flatten struct columns into plain ones and write delimited text."""
    flat = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StructType):
            flat.extend(F.col(f"`{field.name}`.`{sub.name}`").alias(f"{field.name}_{sub.name}")
                        for sub in field.dataType.fields)
        elif isinstance(field.dataType, (T.ArrayType, T.MapType)):
            flat.append(F.to_json(F.col(f"`{field.name}`")).alias(field.name))
        else:
            flat.append(F.col(f"`{field.name}`"))
    df.select(flat).write.mode("overwrite").option("sep", sep).option("header", header).csv(path)
    return path


def upsert_latest(current: DataFrame | None, updates: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Latest row per primary key wins (an upsert without a MERGE-capable format).

    The newest version of a key is chosen with ``max_by`` in a hash aggregate,
    so each key's candidates are combined partially before the shuffle; a key
    with many versions never forms one sorted group. Exact repeats collapse.
    Ties in ``version`` are broken by the full row so the result is stable.
    """
    rows = updates if current is None else current.unionByName(updates)
    others = [c for c in rows.columns if c not in keys]
    order = F.struct(F.col(version), *[F.col(c) for c in others if c != version])
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster's file system."""
    return _path_exists(spark, path)
