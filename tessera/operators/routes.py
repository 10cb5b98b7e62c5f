"""Route operators: endpoint lookup, relative weights and great-circle points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.panel import with_group_stats


def first_per_code(places: DataFrame, code: str, prefer: str, lat: str = "latitude",
                   lon: str = "longitude") -> DataFrame:
    """One coordinate row per code: the row with the smallest ``prefer`` value.

    Codes whose chosen row lacks a coordinate are dropped.
    """
    best = places.groupBy(code).agg(F.min_by(F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon")),
                                             F.struct(F.col(prefer), F.col(lat), F.col(lon))).alias("_p"))
    return best.select(F.col(code).alias("code"), "_p.lat", "_p.lon").filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())


def attach_endpoints(routes: DataFrame, coords: DataFrame, origin: str = "origin", dest: str = "dest") -> DataFrame:
    """Inner-join coordinates for both ends of each route (two lookups on one dimension)."""
    o = coords.select(F.col("code").alias(origin), F.col("lat").alias("origin_lat"), F.col("lon").alias("origin_lon"))
    d = coords.select(F.col("code").alias(dest), F.col("lat").alias("dest_lat"), F.col("lon").alias("dest_lon"))
    return routes.join(o, origin).join(d, dest)


def scale_to_max(df: DataFrame, value: str, by: list[str], levels: int = 100, out: str = "weight") -> DataFrame:
    """``round_half_even(value / max(value within group) * levels)`` as an int."""
    joined = with_group_stats(df, by, {"_max": F.max(value)})
    return joined.withColumn(out, F.bround(F.col(value) / F.col("_max") * levels, 0).cast("int")).drop("_max")


def _unit(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def route_points(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, n: int = 100,
                 index: str = "i") -> DataFrame:
    """``n + 2`` points along the shorter great circle, both ends included.

    Spherical linear interpolation of the endpoint unit vectors at fraction
    ``i / (n + 1)``; longitudes are returned in (-180, 180].
    """
    x1, y1, z1 = _unit(F.col(lat1), F.col(lon1))
    x2, y2, z2 = _unit(F.col(lat2), F.col(lon2))
    cx, cy, cz = y1 * z2 - z1 * y2, z1 * x2 - x1 * z2, x1 * y2 - y1 * x2
    omega = F.atan2(F.sqrt(cx * cx + cy * cy + cz * cz), x1 * x2 + y1 * y2 + z1 * z2)
    staged = df.withColumns({"_omega": omega, index: F.explode(F.sequence(F.lit(0), F.lit(n + 1)))})
    f = F.col(index) / F.lit(float(n + 1))
    w = F.col("_omega")
    a = F.when(w == 0, 1 - f).otherwise(F.sin((1 - f) * w) / F.sin(w))
    b = F.when(w == 0, f).otherwise(F.sin(f * w) / F.sin(w))
    px, py, pz = a * x1 + b * x2, a * y1 + b * y2, a * z1 + b * z2
    lat = F.degrees(F.atan2(pz, F.sqrt(px * px + py * py)))
    lon = F.degrees(F.atan2(py, px))
    lon = F.when(lon <= -180.0, lon + 360.0).otherwise(lon)
    return staged.withColumns({"lat": lat, "lon": lon}).drop("_omega")

