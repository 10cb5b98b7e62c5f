"""Profiling operators: moments, quantiles, histograms, correlations.

Everything is one ``agg`` (or one ``groupBy().agg``) over the table: many
statistics of many columns share a single scan, are combined partially on
each partition, and only the small result is reshaped to long form.
Quantiles are exact (linear interpolation at p*(n-1)) and found without
gathering any group in one task (``exact_quantiles``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _clean(col: str) -> Column:
    """NaN counts as missing, like NULL."""
    c = F.col(col).cast("double")
    return F.when(~F.isnan(c), c)


def _long(wide: DataFrame, keys: Sequence[str], cols: Sequence[str], stats: Sequence[str],
          name_col: str) -> DataFrame:
    """Reshape ``<stat>__<i>`` columns of a small aggregate into one row per column."""
    entries = F.array(*[
        F.struct(F.lit(c).alias(name_col), *[F.col(f"{s}__{i}").alias(s) for s in stats])
        for i, c in enumerate(cols)])
    return wide.select(*keys, F.inline(entries))


# Distinct values that one task sorts, and the most ranges that a group's values are cut into.
BUCKET_VALUES, MAX_BUCKETS = 500_000, 256
# Groups whose range edges (up to 2 kB each) are sent to every task.
BROADCAST_GROUPS = 50_000


def value_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Distinct non-NULL values per group with their multiplicity ``_c`` (a partial aggregate), cached."""
    return df.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_x")).agg(
        F.count(F.lit(1)).alias("_c")).cache()


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                    buckets: int | None = None) -> DataFrame:
    """Exact quantiles (linear interpolation at position p*(n-1)) per group, one column ``q<i>`` per prob.

    NULL values are ignored; a group without values gets no row. See
    ``quantiles_from_counts`` for how no group is gathered in one task.
    """
    keys = list(by) or ["_all"]
    if not by:
        df = df.withColumn("_all", F.lit(0))
    out = quantiles_from_counts(value_counts(df, keys, value), keys, probs, buckets)
    return out if by else out.drop("_all")


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], n_groups: int) -> DataFrame:
    """Attach per-group values without moving ``rows``, so that a large group stays spread out.

    With more than ``BROADCAST_GROUPS`` groups the planner chooses the join.
    """
    return rows.join(F.broadcast(groups) if n_groups <= BROADCAST_GROUPS else groups, list(keys))


def _n_groups(counts: DataFrame, keys: Sequence[str]) -> int:
    return counts.select(*keys).distinct().count()


def quantiles_from_counts(counts: DataFrame, keys: Sequence[str], probs: Sequence[float],
                          buckets: int | None = None) -> DataFrame:
    """Exact quantiles from a ``value_counts`` table.

    Each group's distinct values are cut into ranges at approximate quantiles;
    the number of ranges grows with the table. Range totals tell which ranges
    hold a wanted order statistic, and only those are sorted, each on its own.
    """
    keys = list(keys)
    buckets = buckets or min(MAX_BUCKETS, 2 + counts.count() // BUCKET_VALUES)
    groups = _n_groups(counts, keys)
    edges = counts.groupBy(*keys).agg(
        F.percentile_approx("_x", [i / buckets for i in range(1, buckets)], 10 * buckets).alias("_edges"))
    staged = join_groups(counts, edges, keys, groups).withColumn(
        "_b", F.size(F.filter("_edges", lambda e: e < F.col("_x")))).drop("_edges")

    def ranks(p: float) -> tuple[Column, Column, Column]:
        h = F.lit(float(p)) * (F.col("_n") - 1)
        return h, F.floor(h), F.least(F.floor(h) + 1, F.col("_n") - 1)

    def holds(rank: Column) -> Column:
        return (F.col("_lo") <= rank) & (rank < F.col("_hi"))

    of_group = Window.partitionBy(*keys)
    totals = staged.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc")).withColumns({
        "_hi": F.sum("_bc").over(of_group.orderBy("_b")), "_n": F.sum("_bc").over(of_group)})
    totals = totals.withColumn("_lo", F.col("_hi") - F.col("_bc"))
    wanted = totals.filter(F.exists(F.array(*[holds(r) for p in probs for r in ranks(p)[1:]]), lambda x: x))
    hot = join_groups(staged, wanted.select(*keys, "_b", F.col("_lo").alias("_start"), "_n"), [*keys, "_b"], groups * buckets)
    upto = F.sum("_c").over(Window.partitionBy(*keys, "_b").orderBy("_x"))
    ranked = hot.withColumn("_hi", F.col("_start") + upto).withColumn("_lo", F.col("_hi") - F.col("_c"))
    aggs, outs = [F.first("_n").alias("_n")], []
    for i, p in enumerate(probs):
        h, low, high = ranks(p)
        aggs += [F.max(F.when(holds(low), F.col("_x"))).alias(f"_a{i}"), F.max(F.when(holds(high), F.col("_x"))).alias(f"_b{i}")]
        outs.append((F.col(f"_a{i}") + (h - low) * (F.col(f"_b{i}") - F.col(f"_a{i}"))).alias(f"q{i}"))
    return ranked.groupBy(*keys).agg(*aggs).select(*keys, *outs)


def _quartiles(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    q = quantiles_from_counts(value_counts(long, keys, "value"), keys, [0.25, 0.5, 0.75])
    return q.select(*keys, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))


def group_stats(df: DataFrame, by: Sequence[str], cols: Sequence[str], name_col: str = "stat") -> DataFrame:
    """Per group and column: n, n_missing (NULL or NaN), mean, population stdev, max, min.

    Statistics skip NULL and NaN; a group with no value gives NULLs.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = _clean(c)
        aggs += [
            F.count(v).alias(f"n__{i}"),
            F.count_if(v.isNull()).alias(f"n_missing__{i}"),
            F.avg(v).alias(f"mean__{i}"),
            F.stddev_pop(v).alias(f"stdev__{i}"),
            F.max(v).alias(f"max__{i}"),
            F.min(v).alias(f"min__{i}"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    return _long(wide, by, cols, ["n", "n_missing", "mean", "stdev", "max", "min"], name_col)


def describe(df: DataFrame, cols: Sequence[str], name_col: str = "measure",
             by: Sequence[str] = ()) -> DataFrame:
    """n, mean, sample stdev, min, quartiles (exact, interpolated) and max per column."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n__{i}"),
            F.avg(v).alias(f"mean__{i}"),
            F.stddev_samp(v).alias(f"stddev__{i}"),
            F.min(v).alias(f"min__{i}"),
            F.max(v).alias(f"max__{i}"),
        ]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    moments = _long(wide, by, cols, ["n", "mean", "stddev", "min", "max"], name_col)
    quart = _quartiles(_stack(df, cols, by, name_col), [*by, name_col])
    out = moments.join(quart, [*by, name_col], "left")
    return out.select(*by, name_col, "n", "mean", "stddev", "min", "q1", "median", "q3", "max")


def box_stats(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), whisker: float | None = 1.5,
              name_col: str = "column") -> DataFrame:
    """Box-plot numbers per column (and group): quartiles, whisker ends, outliers.

    Everything comes from one cached table of distinct values with their
    counts: exact quartiles, the fences, the extreme values inside them and
    the number of values outside. With ``whisker=None`` the whiskers are
    unlimited (the minimum and maximum).
    """
    keys = [*by, name_col]
    counts = value_counts(_stack(df, cols, by, name_col), keys, "value")
    moments = counts.groupBy(*keys).agg(F.sum("_c").alias("n"), F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    q = quantiles_from_counts(counts, keys, [0.25, 0.5, 0.75])
    quart = moments.join(q.select(*keys, F.col("q0").alias("q1"), F.col("q1").alias("median"),
                                  F.col("q2").alias("q3")), keys)
    if whisker is None:
        return quart.withColumnsRenamed({"_min": "lower_whisker", "_max": "upper_whisker"}).withColumn(
            "n_outliers", F.lit(0).cast("long"))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(*keys, (F.col("q1") - whisker * iqr).alias("_lo"), (F.col("q3") + whisker * iqr).alias("_hi"))
    inside = (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))
    ends = join_groups(counts, fences, keys, _n_groups(counts, keys)).groupBy(*keys).agg(
        F.min(F.when(inside, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_x"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("_c")).otherwise(0)).cast("long").alias("n_outliers"))
    return quart.drop("_min", "_max").join(ends, keys, "left")


def _stack(df: DataFrame, cols: Sequence[str], by: Sequence[str], name_col: str) -> DataFrame:
    """Long form ``(by..., name_col, value)`` of non-NULL values of ``cols``."""
    entries = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(*by, F.inline(entries)).filter(F.col("value").isNotNull())


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10, by: Sequence[str] = (),
              name_col: str = "column", lo: float | None = None) -> DataFrame:
    """Equal-width histograms between each column's min (or ``lo``) and max.

    Bin i (1-based) is [lo, hi); the last bin also holds the maximum; a
    constant column puts everything in bin 1. Empty bins are included. The
    range is computed over all groups of ``by`` together, so groups share bins.
    """
    stacked = _stack(df, cols, by, name_col)
    rng = stacked.groupBy(name_col).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    if lo is not None:
        rng = rng.withColumn("_lo", F.lit(float(lo)))
    width = (F.col("_hi") - F.col("_lo")) / bins
    rng = F.broadcast(rng)  # one row per column
    binned = stacked.join(rng, name_col).withColumn(
        "bin", bin_index(F.col("value"), F.col("_lo"), F.col("_hi"), bins))
    counts = binned.groupBy(*by, name_col, "bin").count()
    # Every group gets all bins of every column, empty ones included.
    groups = df.select(*by).distinct() if by else df.sparkSession.range(1)
    names = F.explode(F.array(*[F.lit(c) for c in cols])).alias(name_col)
    grid = groups.select(*by, names).join(rng, name_col).select(
        *by, name_col, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*by, name_col, "bin"], "left").select(
        name_col, *by, F.col("bin").cast("int"),
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
        (F.col("_lo") + F.col("bin") * width).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n"))
    return out


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The aggregate has exactly one row, so broadcasting it is bounded.
    """
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def bin_index(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``value`` in [lo, hi]; the maximum goes to the last bin."""
    raw = F.floor((value - lo) / (hi - lo) * bins) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins))).cast("int")


_MOMENTS = ["n", "mx", "my", "xx", "yy", "xy", "lo_x", "hi_x", "lo_y", "hi_y"]


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of columns, count, means, centred sums and ranges over rows that have both."""
    total = None
    for batch in batches:
        x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
        there = ~np.isnan(x)
        seen = there.astype(float)
        n = seen.T @ seen
        some = np.maximum(n, 1)
        centre = np.where(there, x, 0).sum(axis=0) / np.maximum(seen.sum(axis=0), 1)
        d = np.where(there, x - centre, 0)
        sums = d.T @ seen
        xx = (d * d).T @ seen - sums * sums / some
        xy = d.T @ d - sums * sums.T / some
        lo, hi = (np.column_stack([edge(np.where(there & there[:, [j]], x, empty), axis=0) for j in range(x.shape[1])])
                  for edge, empty in ((np.min, np.inf), (np.max, -np.inf)))
        new = n, centre[:, None] + sums / some, xx, xy, lo, hi
        if total is None:
            total = new
            continue
        n, mean, xx, xy, lo, hi = total
        both = np.maximum(n + new[0], 1)
        off, weight = new[1] - mean, n * new[0] / both
        total = (n + new[0], mean + off * new[0] / both, xx + new[2] + off * off * weight, xy + new[3] + off * off.T * weight,
                 np.minimum(lo, new[4]), np.maximum(hi, new[5]))
    if total is not None:
        n, mean, xx, xy, lo, hi = total
        i, j = np.triu_indices(len(n), 1)
        columns = [i, j, n[i, j], mean[i, j], mean[j, i], xx[i, j], xx[j, i], xy[i, j], lo[i, j], hi[i, j], lo[j, i], hi[j, i]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "j", *_MOMENTS])


def correlation_pairs(df: DataFrame, cols: Sequence[str], a_col: str = "column_a", b_col: str = "column_b") -> DataFrame:
    """Pairwise-complete Pearson r for every unordered pair of ``cols``, in their order.

    Each partition is a matrix with gaps, and the sums of all pairs are products of such
    matrices; one row per pair and partition leaves it. ``r`` is NULL when fewer than two
    complete rows exist or either side is constant over them. NaN counts as missing.
    """
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    parts = values.mapInArrow(_pair_moments, "i long, j long, " + ", ".join(f"{c} double" for c in _MOMENTS)).filter("n > 0")
    # One row per pair and partition: the parts are joined around the mean of the whole pair.
    pair = Window.partitionBy("i", "j")
    mean = lambda m: F.sum(F.col("n") * F.col(m)).over(pair) / F.sum("n").over(pair)
    parts = parts.withColumns({"dx": F.col("mx") - mean("mx"), "dy": F.col("my") - mean("my")})
    joined = lambda s, u, v: F.sum(F.col(s) + F.col("n") * F.col(u) * F.col(v)).alias(s)
    found = parts.groupBy("i", "j").agg(
        F.sum("n").alias("n"), joined("xx", "dx", "dx"), joined("yy", "dy", "dy"), joined("xy", "dx", "dy"),
        ((F.max("hi_x") > F.min("lo_x")) & (F.max("hi_y") > F.min("lo_y"))).alias("varies"))
    r = F.when(F.col("varies"), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(F.col("xy"), F.sqrt(F.col("xx") * F.col("yy"))))))
    # Pairs never complete on any row still get a row, with n = 0.
    pairs = [(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j]
    every = df.sparkSession.createDataFrame(pairs, f"i long, j long, `{a_col}` string, `{b_col}` string")
    return every.join(found, ["i", "j"], "left").select(a_col, b_col, F.coalesce("n", F.lit(0)).cast("long").alias("n"), r.alias("r"))


def prune_correlated(corr: DataFrame, cols: Sequence[str], threshold: float = 0.95,
                     a_col: str = "column_a", b_col: str = "column_b") -> list[tuple[str, bool, str | None]]:
    """Walk ``cols`` in order, dropping a column with |r| >= threshold to an earlier kept one.

    ``corr`` holds one row per pair (as from ``correlation_pairs``); it has
    at most len(cols)^2 rows, so it is collected.
    """
    strong = {}
    for row in corr.filter(F.abs(F.col("r")) >= threshold).select(a_col, b_col).collect():
        strong.setdefault(row[0], set()).add(row[1])
        strong.setdefault(row[1], set()).add(row[0])
    kept: list[str] = []
    out = []
    for c in cols:
        partner = next((k for k in kept if k in strong.get(c, ())), None)
        if partner is None:
            kept.append(c)
        out.append((c, partner is None, partner))
    return out


def joint_distribution(df: DataFrame, cols: Sequence[str], bins: int = 10, by: Sequence[str] = (),
                       lo: float | None = None) -> DataFrame:
    """Binned joint counts for each ordered pair (a before b) of ``cols``; occupied cells only."""
    rng = df.agg(*[F.min(c).alias(f"lo__{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"hi__{i}") for i, c in enumerate(cols)])
    withb = with_scalars(df.select(*by, *cols), rng)
    binned = withb.select(*by, *[
        F.when(F.col(c).isNotNull(), bin_index(F.col(c).cast("double"), F.col(f"lo__{i}").cast("double"),
                                               F.col(f"hi__{i}").cast("double"), bins)).alias(f"b__{i}")
        for i, c in enumerate(cols)])
    pairs = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                      F.col(f"b__{i}").alias("bin_a"), F.col(f"b__{j}").alias("bin_b"))
             for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j]
    cells = binned.select(*by, F.inline(F.array(*pairs)))
    cells = cells.filter(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return cells.groupBy("column_a", "column_b", *by, "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n"))


def kernel_density(df: DataFrame, value: str, grid: Sequence[float], adjust: float = 1.0) -> DataFrame:
    """Gaussian kernel density at each grid point, Silverman's bandwidth times ``adjust``.

    Distinct values are counted first, so the work is distinct values times
    grid points; the grid is a small literal table.
    """
    x = df.select(F.col(value).cast("double").alias("x")).filter(F.col("x").isNotNull())
    moments = x.agg(F.count(F.lit(1)).alias("total"), F.stddev_samp("x").alias("sd"))
    iqr = exact_quantiles(x, [], "x", [0.25, 0.75])
    bw = with_scalars(moments, iqr).select(
        "total", (F.lit(0.9 * adjust) * F.least(F.col("sd"), (F.col("q1") - F.col("q0")) / 1.34)
                  * F.pow(F.col("total"), -0.2)).alias("bw"))
    counts = x.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    points = with_scalars(counts, bw).withColumn("at", F.explode(F.array(*[F.lit(float(g)) for g in grid])))
    z = (F.col("at") - F.col("x")) / F.col("bw")
    return points.groupBy("at").agg(
        (F.sum(F.col("c") * F.exp(-0.5 * z * z)) / (F.first("total") * F.first("bw") * (2 * 3.141592653589793) ** 0.5))
        .alias("density")).withColumnRenamed("at", value)
