import random

import numpy as np

from tessera.operators import evaluation, panel, profile, tables


def test_exact_quantiles_match_numpy(spark):
    # Made-up values: a big group with many repeats, a spread group, one-row and two-row groups, NULLs.
    rnd = random.Random(1)
    rows = [("a", float(rnd.randint(0, 50))) for _ in range(3000)] + [("b", rnd.gauss(0, 1)) for _ in range(500)]
    rows += [("c", 7.0), ("d", 1.0), ("d", 2.0), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0, 0.1]
    got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in
           profile.exact_quantiles(df, ["g"], "v", probs, buckets=8).collect()}
    assert "e" not in got
    for g in "abcd":
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert np.allclose(got[g], np.quantile(vals, probs), atol=1e-12)


def test_exact_quantiles_of_many_values(spark):
    # Made-up values, cut into several ranges per group.
    rnd = random.Random(2)
    rows = [("a", rnd.gauss(0, 1)) for _ in range(2000)] + [("b", float(rnd.randint(0, 9))) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.25, 0.5, 0.75, 0.99]
    got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in
           profile.exact_quantiles(df, ["g"], "v", probs, buckets=8).collect()}
    for g in "ab":
        vals = np.array([v for gg, v in rows if gg == g])
        assert np.allclose(got[g], np.quantile(vals, probs), atol=1e-12)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]] + [(None,)], "x double")
    h = {r.bin: r.n for r in profile.histogram(df, ["x"], 10).collect()}
    assert h[10] == 2 and sum(h.values()) == 11 and len(h) == 10


def test_quantile_joins_do_not_move_rows_by_group(spark):
    # With size-based broadcasts off, only the explicit ones keep a large group from one task.
    df = spark.range(5000).selectExpr("id % 2 AS g", "cast(id as double) AS v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for out in (profile.exact_quantiles(df, ["g"], "v", [0.5]), profile.box_stats(df, ["v"], ["g"]).select("n_outliers"),
                    profile.histogram(df, ["v"], 5)):
            plan = out._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in profile.exact_quantiles(df, ["g"], "v", [0.5])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_histogram_has_bins_of_groups_without_values(spark):
    # Made-up rows: group b has no value at all.
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "g string, x double")
    got = {(r.g, r.bin): r.n for r in profile.histogram(df, ["x"], 2, by=["g"]).collect()}
    assert got == {("a", 1): 1, ("a", 2): 1, ("b", 1): 0, ("b", 2): 0}


def test_hash_sample_independent_of_partitioning(spark):
    df = spark.range(2000).selectExpr("id", "id % 7 AS k")
    a = sorted(r.id for r in tables.sample_rows(df, 0.3, 5).collect())
    b = sorted(r.id for r in tables.sample_rows(df.repartition(7), 0.3, 5).collect())
    assert a == b and 450 < len(a) < 750


def test_split_first_keeps_repeats(spark):
    # Made-up rows with exact repeats on the boundary.
    df = spark.createDataFrame([(1,), (2,), (2,), (2,), (3,)], "x int")
    first, rest = tables.split_first(df, ["x"], 3)
    assert sorted(r.x for r in first.collect()) == [1, 2, 2]
    assert sorted(r.x for r in rest.collect()) == [2, 3]


def test_interval_semi_join(spark):
    pts = spark.createDataFrame([("1", 5), ("1", 1500000), ("1", 1500001), ("2", 999999), ("X", 3)], "contig string, pos long")
    ivs = spark.createDataFrame([("1", 1, 1500000), ("X", 1, 10)], "contig string, start long, end long")
    kept = sorted((r.contig, r.pos) for r in tables.filter_intervals(pts, ivs, "contig", "pos").collect())
    assert kept == [("1", 5), ("1", 1500000), ("X", 3)]


def test_scores_of_equal_values_are_null(spark):
    # Made-up rates whose mean isn't exactly 0.1 in floating point.
    df = spark.createDataFrame([(1, 0.1, 1.0), (1, 0.1, 2.0), (1, 0.1, 3.0)], "year int, rate double, volume double")
    assert [r.z for r in panel.weighted_rate_zscore(df, ["year"], "z", "rate", "volume").collect()] == [None] * 3
    assert [r.z for r in panel.zscore(df, ["year"], {"z": "rate"}).collect()] == [None] * 3


def test_full_confusion(spark):
    # Made-up predictions; class c never occurs.
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b")], "label string, prediction string")
    got = {(r.actual, r.predicted): (r.n, r.share) for r in evaluation.full_confusion(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9 and got["a", "b"] == (1, 0.5) and got["b", "a"] == (0, 0.0) and got["c", "c"] == (0, None)


def test_split_first_cuts_at_any_rank(spark):
    # Made-up rows with NULLs, repeats and text that sorts by code point.
    import random
    pick = random.Random(9)
    rows = [(pick.choice([None, "a", "B", "é", "z"]), pick.choice([None, 1, 2]), pick.choice([None, 0.5, -1.0])) for _ in range(300)]
    df = spark.createDataFrame(rows, "a string, b int, c double").repartition(4)
    ordered = sorted(rows, key=lambda r: [(r[i] is not None, r[i] if r[i] is not None else 0) for i in (1, 0, 2)])
    for n in (0, 1, 150, 211, 299, 300, 400):
        first, rest = tables.split_first(df, ["b"], n)
        assert sorted(map(tuple, first.collect()), key=str) == sorted(ordered[:n], key=str)
        assert sorted(map(tuple, rest.collect()), key=str) == sorted(ordered[n:], key=str)


def test_auroc_needs_both_labels(spark):
    # Made-up scores.
    df = spark.createDataFrame([(1.0, 0.2), (1.0, 0.9)], "label double, score double")
    assert evaluation.auroc(df) is None and evaluation.auroc(df.limit(0)) is None
    assert evaluation.auroc(df.union(spark.createDataFrame([(0.0, 0.5)], df.schema))) == 0.5


def test_permuted_column_keeps_its_values(spark):
    df = spark.range(1000).selectExpr("id", "id AS x")
    out = evaluation.permute_column(df, "x", 3, ["id"], 1000, block=300).collect()
    assert sorted(r.x for r in out) == list(range(1000)) and sum(r.x == r.id for r in out) < 20


def test_correlations_with_gaps_and_constants(spark):
    # Made-up columns far from zero: one constant where another is present, one never beside another.
    import numpy as np
    pick = np.random.default_rng(4)
    x = pick.normal(1e6, 1, (500, 5))
    x[:, 1] += x[:, 0]
    x[pick.random(x.shape) < 0.3] = np.nan
    x[:, 3] = np.where(np.isnan(x[:, 2]), x[:, 3], 0.1)
    x[:250, 4], x[250:, 0] = np.nan, np.nan
    names = list("abcde")
    rows = [[None if np.isnan(v) else float(v) for v in r] for r in x]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names)).repartition(7)
    found = {(r.column_a, r.column_b): (r.n, r.r) for r in profile.correlation_pairs(df, names).collect()}
    assert len(found) == 10
    for i, a in enumerate(names):
        for j in range(i + 1, 5):
            both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
            n, r = found[a, names[j]]
            constant = both.sum() < 2 or np.ptp(x[both, i]) == 0 or np.ptp(x[both, j]) == 0
            assert n == both.sum() and (r is None if constant else abs(r - np.corrcoef(x[both, i], x[both, j])[0, 1]) < 1e-7)
    assert found["c", "d"][1] is None and found["a", "e"] == (0, None)
