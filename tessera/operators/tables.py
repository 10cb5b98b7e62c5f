"""General table operators: sampling, splitting, bucketing, dedupe, joins by key.

Sampling and splitting here are functions of a row's content and a seed,
not of its partition, so the same input gives the same rows on any cluster
layout, after a retry, or in another engine that computes the same hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

_TWO_53 = float(2 ** 53)


def unit_hash(cols: Sequence[str | Column], seed: int) -> Column:
    """Uniform [0, 1) number from a 64-bit hash of ``cols`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def sample_rows(df: DataFrame, fraction: float = 0.5, seed: int = 83, key: Sequence[str] | None = None) -> DataFrame:
    """Bernoulli sample without replacement, decided per row from its content and ``seed``."""
    return df.filter(unit_hash(key or df.columns, seed) < fraction)


def split_column(df: DataFrame, weights: Sequence[float], seed: int, key: Sequence[str] | None = None,
                 names: Sequence[str] | None = None, out: str = "split") -> DataFrame:
    """Label each row with the part of a weighted split it falls in (hash ranges)."""
    total = float(sum(weights))
    names = list(names or [str(i) for i in range(len(weights))])
    u = unit_hash(key or df.columns, seed)
    expr = None
    acc = 0.0
    for w, n in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, F.lit(n)) if expr is None else expr.when(u < acc, F.lit(n))
    last = F.lit(names[-1])
    return df.withColumn(out, last if expr is None else expr.otherwise(last))


def split(df: DataFrame, weights: Sequence[float], seed: int, key: Sequence[str] | None = None) -> list[DataFrame]:
    """Train/test split by hash ranges: each part is one filter over the same scan."""
    labelled = split_column(df, weights, seed, key, out="_part")
    return [labelled.filter(F.col("_part") == str(i)).drop("_part") for i in range(len(weights))]


def split_first(df: DataFrame, order_by: Sequence[str], n: int) -> tuple[DataFrame, DataFrame]:
    """The first ``n`` rows by ``order_by``, then all other columns, and the rest.

    NULL comes first and text goes by code point. Equal rows are counted before anything
    is sorted; then the rows are dealt into ranges, and only the range that holds row
    number ``n`` is put in order by one task. The counts say how many copies of that row
    belong to each part, so repeats are kept and no row is sorted or moved twice.
    """
    order = [*order_by, *(c for c in df.columns if c not in order_by)]
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    ranged = cut_lineage(copies.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = sorted(ranged.groupBy("_range").agg(F.sum("_copies")).collect())
    before, cut = 0, -1
    for part, size in sizes:
        if before + size > n:
            cut = part
            break
        before += size
    else:
        cut = float("inf")
    # What the range that is cut still gives to the first part, row by row.
    earlier = F.sum("_copies").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    inside = F.least("_copies", F.greatest(F.lit(0), F.lit(n - before) - F.coalesce(earlier, F.lit(0))))
    split = ranged.filter(F.col("_range") == F.lit(cut)).withColumn("_first", inside).unionByName(
        ranged.filter(F.col("_range") != F.lit(cut)).withColumn("_first", F.when(F.col("_range") < F.lit(cut), F.col("_copies")).otherwise(0)))

    def part(times: Column) -> DataFrame:
        rows = split.withColumn("_times", times).filter("_times > 0")
        return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_times"))).select(*df.columns)

    return part(F.col("_first")), part(F.col("_copies") - F.col("_first"))


def bucket_label(value: Column, edges: Sequence[float], fmt: str = "{lo} to {hi}") -> tuple[Column, Column]:
    """Labelled buckets [e_i, e_{i+1}), the last closed at both ends; outside is NULL.

    Returns (label, lower edge).
    """
    label = None
    lo = None
    last = len(edges) - 2
    for i in range(len(edges) - 1):
        a, b = edges[i], edges[i + 1]
        cond = (value >= a) & ((value <= b) if i == last else (value < b))
        text = F.lit(fmt.format(lo=_num(a), hi=_num(b)))
        label = F.when(cond, text) if label is None else label.when(cond, text)
        lo = F.when(cond, F.lit(a)) if lo is None else lo.when(cond, F.lit(a))
    return label, lo


def _num(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def dedupe_prefer(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column]) -> DataFrame:
    """One row per key: the one that sorts first by ``prefer`` (then by the whole row)."""
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*prefer, *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in others]), order).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def collapse_one_hot(cols: Sequence[str]) -> Column:
    """0-based index of the first indicator equal to 1, or -1 when none is."""
    return (F.array_position(F.array(*[F.col(c).cast("int") for c in cols]), 1) - 1).cast("int")


def count_where(df: DataFrame, conditions: dict[str, Column], total: str | None = "n") -> DataFrame:
    """Total and conditional counts in a single aggregate."""
    aggs = [F.count(F.lit(1)).alias(total)] if total else []
    aggs += [F.count_if(cond).alias(name) for name, cond in conditions.items()]
    return df.agg(*aggs)


def filter_intervals(df: DataFrame, intervals: DataFrame, key: str, pos: str, start: str = "start",
                     end: str = "end", bin_size: int = 1_000_000) -> DataFrame:
    """Range semi-join: rows whose ``pos`` lies in some interval of the same ``key`` (ends included).

    Each interval is exploded over the fixed-size position bins it touches,
    so the join is an equi-join on ``(key, bin)`` with a range residual and
    no row is compared with intervals far from it.
    """
    ivs = intervals.select(
        F.col(key).alias("_k"), F.col(start).alias("_s"), F.col(end).alias("_e"),
        F.explode(F.sequence(F.floor(F.col(start) / bin_size), F.floor(F.col(end) / bin_size))).alias("_b"))
    probe = df.withColumn("_b", F.floor(F.col(pos) / bin_size))
    cond = ((probe[key] == ivs["_k"]) & (probe["_b"] == ivs["_b"]) &
            (probe[pos] >= ivs["_s"]) & (probe[pos] <= ivs["_e"]))
    return probe.join(ivs, cond, "left_semi").drop("_b")


def distinct_values(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """The sorted set of a column's values (per group when ``by`` is given)."""
    if by:
        return df.groupBy(*by).agg(F.sort_array(F.collect_set(col)).alias(f"{col}_values"))
    return df.select(col).distinct()


def annotate(df: DataFrame, other: DataFrame, on: Sequence[str], root: str) -> DataFrame:
    """Attach the other table's remaining columns as one struct ``root``; unmatched rows keep NULL."""
    rest = [c for c in other.columns if c not in on]
    packed = other.select(*on, F.struct(*rest).alias(root))
    return df.join(packed, list(on), "left")
