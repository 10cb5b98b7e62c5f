"""Panel operators: tables keyed by (entity, period).

Cohort statistics (a season's mean, deviation and largest magnitude) are
window aggregates over ``Window.partitionBy(cohort)``: the rows are shuffled
once by cohort and every statistic, including the ones that depend on
earlier ones, is computed in that one pass. A cohort here is one season of
one league, whose size is bounded by the league, not by the data; the data
grows in number of cohorts, which is the parallelism. ``with_group_stats``
(a partial aggregate joined back) is the alternative for cohorts that are
themselves huge. Per-entity sequences (one player's seasons) are windows
too, bounded by the length of a career.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_group_stats(df: DataFrame, by: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Attach per-group aggregates to every row (a decorrelated join)."""
    stats = df.groupBy(*by).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return df.join(stats, list(by), "left")


def zscore(df: DataFrame, by: Sequence[str], cols: Mapping[str, str], negate: Sequence[str] = ()) -> DataFrame:
    """``out = (x - mean) / stddev_pop`` within each cohort of ``by``.

    ``cols`` maps output names to input columns. The deviation is the
    population one; a constant cohort gives NULL rather than NaN. Outputs in
    ``negate`` are sign-flipped (a statistic where less is better).
    """
    w = Window.partitionBy(*by)
    exprs = {}
    for out, src in cols.items():
        s = F.stddev_pop(src).over(w)
        varies = F.min(src).over(w) < F.max(src).over(w)  # rounding can give equal values a deviation
        z = F.when(varies & (s != 0), (F.col(src) - F.avg(src).over(w)) / s)
        exprs[out] = -z if out in negate else z
    return df.withColumns(exprs)


def weighted_rate_zscore(df: DataFrame, by: Sequence[str], out: str, rate: str, volume: str) -> DataFrame:
    """z-score of ``(rate - cohort mean of rate) * volume``; the mean is unweighted."""
    tmp = f"_v_{out}"
    w = Window.partitionBy(*by)
    equal = F.min(rate).over(w) == F.max(rate).over(w)
    centred = F.when(equal, F.col(rate) - F.col(rate)).otherwise(F.col(rate) - F.avg(rate).over(w))
    staged = df.withColumn(tmp, centred * F.col(volume))
    return zscore(staged, by, {out: tmp}).drop(tmp)


def composite_score(df: DataFrame, by: Sequence[str], z_cols: Mapping[str, str],
                    z_total: str = "ztot", n_total: str = "ntot") -> DataFrame:
    """Scaled scores ``n = z / max |z|`` per cohort, and totals of z and n.

    ``z_cols`` maps each scaled output name to its z column. Totals skip
    NULL scores (a NULL counts as 0).
    """
    w = Window.partitionBy(*by)
    scaled = {}
    for n, z in z_cols.items():
        top = F.max(F.abs(F.col(z))).over(w)
        scaled[n] = F.when(top != 0, F.col(z) / top)
    joined = df.withColumns(scaled)
    return joined.withColumns({
        z_total: _null_skipping_sum([F.col(z) for z in z_cols.values()]),
        n_total: _null_skipping_sum([F.col(n) for n in z_cols]),
    })


def _null_skipping_sum(cols: Sequence[Column]) -> Column:
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(c, F.lit(0.0))
    return total


def tenure(df: DataFrame, entity: str, value: str, out: str = "tenure") -> DataFrame:
    """``value - min(value)`` over each entity's rows (experience from age)."""
    return df.withColumn(out, F.col(value) - F.min(value).over(Window.partitionBy(entity)))


def deltas(df: DataFrame, entity: str, order: str, cols: Mapping[str, str],
           gap: str | None = None) -> DataFrame:
    """Change from the entity's previous row, even across gaps; NULL on the first row."""
    w = Window.partitionBy(entity).orderBy(order)
    exprs = {out: F.col(src) - F.lag(src).over(w) for out, src in cols.items()}
    if gap:
        exprs[gap] = F.col(order) - F.lag(order).over(w)
    return df.withColumns(exprs)


def previous_period_features(df: DataFrame, entity: str, period: str, cols: Sequence[str],
                             prev_suffix: str = "_prev", diff_suffix: str = "_diff") -> DataFrame:
    """Value at ``period - 1`` (NULL as 0) and the change; rows without that period drop out."""
    prev = df.select(
        F.col(entity), (F.col(period) + 1).alias(period),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c + prev_suffix) for c in cols])
    joined = df.join(prev, [entity, period], "inner")
    return joined.withColumns({c + diff_suffix: F.col(c) - F.col(c + prev_suffix) for c in cols})


def history_vectors(df: DataFrame, entity: str, order: str, cols: Sequence[str],
                    step: str = "step", out: str = "history") -> DataFrame:
    """0-based step number and every value so far, concatenated in step order.

    NULL values become 0. The running frame is per entity, so its size is
    bounded by the entity's number of periods.
    """
    w = Window.partitionBy(entity).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vec = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])
    return df.withColumns({
        step: (F.row_number().over(w) - 1).cast("int"),
        out: F.flatten(F.collect_list(vec).over(running)),
    })


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of each group by ``order``; planned as a group limit.

    ``row_number() <= k`` lets the planner keep only ``k`` rows per group
    on each partition before the shuffle, so a huge group costs no more
    than a small one.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global leaderboard: a bounded top-k sort, then a 1-based rank."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
