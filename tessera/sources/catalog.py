"""Publishing results in the session catalog: a database, its tables and views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish(spark: SparkSession, database: str, tables: Mapping[str, DataFrame],
            views: Mapping[str, DataFrame] = {}, location: str | None = None) -> DataFrame:
    """Create ``database`` if absent, save ``tables`` in it, register ``views``.

    Tables are written as managed Parquet tables (overwritten), views are
    session-scoped temporary views. Returns the listing of the database.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{loc}")
    for name, df in tables.items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{_quote(database)}.{_quote(name)}")
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list_results(spark, database)


def list_results(spark: SparkSession, database: str) -> DataFrame:
    """Tables of ``database`` plus the session's temporary views."""
    return spark.sql(f"SHOW TABLES IN {_quote(database)}").selectExpr(
        "namespace AS database", "tableName AS name", "isTemporary AS is_temporary")


def unpublish(spark: SparkSession, database: str, views: tuple[str, ...] = ()) -> None:
    """Drop the database with everything in it, and the named temporary views."""
    for name in views:
        spark.catalog.dropTempView(name)
    spark.sql(f"DROP DATABASE IF EXISTS {_quote(database)} CASCADE")


def register_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                      schema: T.StructType | str | None = None, options: Mapping[str, str] = {},
                      comments: Mapping[str, str] = {}) -> DataFrame:
    """A catalog table over files that already exist (delimited text, JSON lines, Parquet...).

    ``schema`` declares the columns, and ``comments`` attaches a comment to some of them.
    The data stay where they are: dropping the table leaves the files. A table that exists
    already is returned as it is.
    """
    if not spark.catalog.tableExists(name):
        if isinstance(schema, str):
            schema = spark.createDataFrame([], schema).schema
        if schema is not None:
            schema = T.StructType([T.StructField(f.name, f.dataType, f.nullable, f.metadata | ({"comment": comments[f.name]} if f.name in comments else {}))
                                   for f in schema])
        spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **options)
    return spark.table(name)
