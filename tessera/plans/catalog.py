"""Publishing results: a results database with tables and views, its listing, and clean-up."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import flights
from tessera.session import work_dir
from tessera.sources import catalog


def publish_flight_results(spark: SparkSession, data_dir: str, database: str, location: str) -> DataFrame:
    """Save flight count tables in ``database`` and register the route table as a view."""
    tables = {"flights_by_year": flights.flights_by_year(spark, data_dir),
              "flights_by_carrier_year": flights.flights_by_carrier_year(spark, data_dir)}
    views = {f"{database}_route_counts": flights.route_counts(spark, data_dir)}
    return catalog.publish(spark, database, tables, views, location=location)


def results_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a results database, register tables and a view, list them with row counts, drop them.

    The listing is materialised (it is a handful of rows) before clean-up,
    so the returned frame survives the drop.
    """
    database = f"results_{uuid.uuid4().hex[:8]}"
    location = work_dir(spark, "catalog", database)
    view = f"{database}_route_counts"
    try:
        listing = publish_flight_results(spark, data_dir, database, location)
        rows = []
        for r in listing.collect():
            name = r["name"]
            qualified = name if r["is_temporary"] else f"`{database}`.`{name}`"
            rows.append((database if not r["is_temporary"] else None, name, bool(r["is_temporary"]),
                         spark.table(qualified).count()))
        if view not in {r[1] for r in rows}:
            rows.append((None, view, True, spark.table(view).count()))
    finally:
        catalog.unpublish(spark, database, views=(view,))
    return spark.createDataFrame(rows, "database string, name string, is_temporary boolean, n_rows long").orderBy(
        F.col("is_temporary"), F.col("name"))
