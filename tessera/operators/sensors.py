"""Sensor readings: validation, latest-version reduction, daily means, event alignment, costs.

Readings are a long table ``(well_id, tag_id, record_time, value, loaded_at)``.
One well can hold a large share of all rows, so no step groups by well
alone: reductions key on (well, tag, time) or (well, tag, day), which spread
a busy well over many groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import month_key, parse_datetime

READING_KEYS = ["well_id", "tag_id", "record_time"]


def validate_readings(readings: DataFrame, tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw readings into good rows (typed time, known tag) and a quarantine.

    ``tags`` is the sensor lookup; it is small and is broadcast by the caller
    after a size check. The quarantine keeps the original columns.
    """
    known = tags.select(F.col("tag_id").cast("long").alias("_tag"), F.lit(True).alias("_known"))
    staged = readings.withColumn("_t", parse_datetime(F.col("record_time")))
    staged = staged.join(known, staged["tag_id"].cast("long") == known["_tag"], "left").drop("_tag")
    good_cond = F.col("_t").isNotNull() & F.col("_known").isNotNull()
    good = staged.filter(good_cond).withColumn("record_time", F.col("_t")).drop("_t", "_known")
    bad = staged.filter(~good_cond).drop("_t", "_known")
    return good, bad


def latest_readings(good: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per (well, tag, time): the greatest ``loaded_at`` wins, even with a NULL value.

    Passing the previously cleaned table as ``current`` makes the load an
    upsert: re-running over old plus new rows equals one run over all.
    Rows equal in key and ``loaded_at`` are copies, so ``max_by`` over the
    primitive value can run as a hash aggregate with partial aggregation.
    """
    cols = [*READING_KEYS, "value", "loaded_at"]
    rows = good.select(*cols) if current is None else current.select(*cols).unionByName(good.select(*cols))
    out = rows.groupBy(*READING_KEYS).agg(F.max_by("value", "loaded_at").alias("value"),
                                          F.max("loaded_at").alias("loaded_at"))
    return out.select(*cols)


def daily_means(readings: DataFrame, tags: DataFrame) -> DataFrame:
    """Mean of each sensor per well and calendar day, with the sensor name.

    ``value`` skips NULLs (zeros included); ``n_readings`` counts readings,
    ``n_zero`` those equal to 0.
    """
    named = readings.withColumn("tag_id", F.col("tag_id").cast("long")).join(
        tags.select(F.col("tag_id").cast("long").alias("tag_id"), "sensor_name"), "tag_id")
    return named.groupBy("well_id", "tag_id", "sensor_name", F.to_date("record_time").alias("day")).agg(
        F.avg("value").alias("value"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("value") == 0).alias("n_zero"))


def aligned_events(events: DataFrame, lag_days: Mapping[str, int], type_col: str = "maintenance_type",
                   date_col: str = "maint_date") -> DataFrame:
    """Events with the ``day`` whose readings belong to them."""
    lag = F.lit(0)
    for t, d in lag_days.items():
        lag = F.when(F.col(type_col) == t, F.lit(d)).otherwise(lag)
    return events.withColumn("day", F.date_sub(F.col(date_col), lag))


def readings_of_days(readings: DataFrame, days: DataFrame) -> DataFrame:
    """Readings of the listed ``(well_id, day)`` pairs.

    Versions of a reading share its day, so this may come before ``latest_readings``, which
    then moves only readings that are needed.
    """
    day = F.to_date("record_time")
    return readings.withColumn("day", day).join(days.select("well_id", "day"), ["well_id", "day"], "left_semi").drop("day")


def align_events(events: DataFrame, daily: DataFrame, lag_days: Mapping[str, int], type_col: str = "maintenance_type",
                 date_col: str = "maint_date") -> DataFrame:
    """Pair events with the day of readings before them: ``date - lag`` for listed types, else the same day.

    One equi-join on (well, aligned day); events without readings drop out.
    """
    return aligned_events(events, lag_days, type_col, date_col).join(daily, ["well_id", "day"])


def wide_event_table(events: DataFrame, readings: DataFrame, tags: DataFrame, names: Sequence[str],
                     lag_days: Mapping[str, int], keys: Sequence[str]) -> DataFrame:
    """One row per event, one column per sensor: mean of rounded readings on the aligned day.

    Values are rounded half away from zero before averaging. Readings are
    reduced to one rounded mean per (well, day, sensor) before they meet the
    events, and the pivot values are given, so the pivot needs no discovery job.
    """
    ev = aligned_events(events, lag_days)
    named = readings.withColumn("tag_id", F.col("tag_id").cast("long")).join(
        tags.select(F.col("tag_id").cast("long").alias("tag_id"), "sensor_name"), "tag_id").withColumn(
        "day", F.to_date("record_time"))
    rounded = named.groupBy("well_id", "day", "sensor_name").agg(F.avg(F.round("value")).alias("_v"))
    joined = ev.join(rounded, ["well_id", "day"])
    wide = joined.groupBy(*keys).pivot("sensor_name", list(names)).agg(F.first("_v"))
    return wide.select(*keys, *[F.col(f"`{n}`").cast("double").alias(n) for n in names])


def policy_cost(actual: str, predicted: str, cost: str, correct_costs: Mapping[str, int | None]) -> F.Column:
    """Cost under a policy: a correct prediction of a listed class costs its fixed amount
    (``None`` keeps the real cost); a wrong prediction keeps the real cost."""
    fixed = F.col(cost)
    for cls, amount in correct_costs.items():
        value = F.col(cost) if amount is None else F.lit(amount)
        fixed = F.when(F.col(actual) == cls, value).otherwise(fixed)
    return F.when(F.col(actual) == F.col(predicted), fixed).otherwise(F.col(cost))


def monthly_savings(rows: DataFrame, date_col: str, cost: str, predicted_cost: str) -> DataFrame:
    """Per month: actual, predicted and saved cost."""
    return rows.groupBy(month_key(F.col(date_col)).alias("month")).agg(
        F.sum(cost).cast("long").alias("actual_cost"),
        F.sum(predicted_cost).cast("long").alias("predicted_cost"),
        F.sum(F.col(cost) - F.col(predicted_cost)).cast("long").alias("predicted_savings"))
