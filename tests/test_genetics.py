import numpy as np
import pytest

from tessera.functions import stats
from tessera.operators import genotypes as gx
from tessera.plans import genetics as gen
from tessera.plans.reports import reported
from tests.helpers import assert_same_rows

CASES = [
    (gen.vcf_import, gen.VCF_IMPORT_SQL),
    (gen.split_multiallelic, gen.SPLIT_MULTIALLELIC_SQL),
    (gen.allele_balance_filter, gen.ALLELE_BALANCE_FILTER_SQL),
    (gen.genotype_counts, gen.GENOTYPE_COUNTS_SQL),
    (gen.variant_call_rate_filter, gen.VARIANT_CALL_RATE_FILTER_SQL),
    (gen.sample_qc, gen.SAMPLE_QC_SQL),
    (gen.interval_variants, gen.INTERVAL_VARIANTS_SQL),
    (gen.population_summary, gen.POPULATION_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf0001, query, sql):
    assert_same_rows(query(spark, sf0001), sf0001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def _hwe_brute(n, het, alt):
    from math import factorial
    a = min(alt, 2 * n - alt)
    b = 2 * n - a
    probs = {}
    for h in range(a % 2, a + 1, 2):
        probs[h] = (2 ** h * factorial(n) * factorial(a) * factorial(b)) / (
            factorial((a - h) // 2) * factorial(h) * factorial((b - h) // 2) * factorial(2 * n))
    obs = probs.get(het, 0.0)
    return sum(p for p in probs.values() if p <= obs * (1 + 1e-7))


@pytest.mark.parametrize("n,het,alt", [(10, 2, 6), (24, 0, 12), (24, 12, 12), (5, 1, 1), (30, 3, 30), (1, 1, 1)])
def test_hwe_matches_exact_fractions(n, het, alt):
    assert abs(stats.hwe_exact_p(n, het, alt) - _hwe_brute(n, het, alt)) < 1e-9


def test_fisher_matches_enumeration():
    from math import comb
    a, b, c, d = 3, 10, 7, 2
    r1, c1, n = a + b, a + c, a + b + c + d
    probs = {x: comb(r1, x) * comb(n - r1, c1 - x) / comb(n, c1) for x in range(max(0, c1 - (n - r1)), min(r1, c1) + 1)}
    want = sum(p for p in probs.values() if p <= probs[a] * (1 + 1e-7))
    assert abs(stats.fisher_exact_p(a, b, c, d) - want) < 1e-12


def test_variant_qc_hwe_against_numpy(spark, sf0001):
    rows = gen.variant_qc(spark, sf0001).collect()
    assert rows
    for r in rows[:50]:
        assert r.n_called == r.n_hom_ref + r.n_het + r.n_hom_var
        if r.n_called:
            assert abs(r.hwe_p - _hwe_brute(r.n_called, r.n_het, r.ac)) < 1e-9


def test_linear_association_matches_numpy(spark, sf001):
    study = gen.store_study(spark, sf001)
    design = gen.design_table(study, gen.pca_scores(study)[0], "caffeine_consumption")
    res = {(r.contig, r.pos, r.ref, r.alt): r for r in gen.linear_association(spark, sf001).collect()}
    pdf = design.set_index("place")
    gt = study.genotypes.selectExpr("contig", "pos", "ref", "alt", "inline(calls)").toPandas()
    gt = gt[[tuple(k) in res for k in gt[["contig", "pos", "ref", "alt"]].to_numpy()]]
    checked = 0
    for key, grp in gt.groupby(["contig", "pos", "ref", "alt"]):
        grp = grp.set_index("place").reindex(pdf.index)
        x = grp["gt"].astype(float)
        x = x.fillna(x.mean()).to_numpy()
        if np.ptp(x) == 0:
            continue
        X = np.column_stack([np.ones(len(x)), x, pdf[["pc1", "pc2", "pc3", "female"]].to_numpy(float)])
        y = pdf["caffeine_consumption"].to_numpy(float)
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        resid = y - X @ beta
        s2 = resid @ resid / (len(y) - X.shape[1])
        se = np.sqrt(s2 * np.linalg.inv(X.T @ X)[1, 1])
        r = res[key]
        assert abs(r.beta - beta[1]) < 1e-6 * max(1, abs(beta[1]))
        assert abs(r.se - se) < 1e-6 * max(1, se)
        checked += 1
        if checked >= 20:
            break
    assert checked > 0


def test_pca_scores_uncorrelated(spark, sf001):
    scores = gen.genotype_pca(spark, sf001).toPandas()
    m = scores[[f"pc{i}" for i in range(1, 6)]].to_numpy()
    gram = m.T @ m
    off = gram - np.diag(np.diag(gram))
    assert np.max(np.abs(off)) < 1e-6 * np.max(np.abs(np.diag(gram)))


def test_global_rank_is_a_total_order(spark):
    import random
    rnd = random.Random(4)
    # Made-up p-values with ties, ordered by value then key.
    rows = [(rnd.choice([0.5, 0.25, rnd.random()]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "p double, k long")
    got = {r.k: r.rank for r in gen.global_rank(df, ["p", "k"], 3000, rows=200).collect()}
    want = {k: i + 1 for i, (_, k) in enumerate(sorted(rows))}
    assert got == want


def test_qq_points(spark, sf001):
    q = gen.qq_points(spark, sf001).orderBy("rank").toPandas()
    n = len(q)
    assert list(q["rank"]) == list(range(1, n + 1))
    assert np.allclose(q["expected"], -np.log10(np.arange(1, n + 1) / n))
    assert (q["observed"].diff().dropna() <= 1e-12).all()


def test_population_without_females_keeps_its_x_rows(spark):
    # Made-up calls of two samples, one population each.
    calls = [(c, 5, "A", "T", s, g) for c in ("1", "X") for s, g in (("f", 1), ("m", 2))]
    g = spark.createDataFrame(calls, "contig string, pos long, ref string, alt string, sample string, gt int")
    samples = spark.createDataFrame([("f", "P", True), ("m", "Q", False)], "sample string, pop string, is_female boolean")
    got = {(r.contig, r.pop): r.n_called for r in gx.hwe_by_group(g, samples, "pop").collect()}
    assert got == {("1", "P"): 1, ("1", "Q"): 1, ("X", "P"): 1, ("X", "Q"): 0}


VARIANT = ["contig", "pos", "ref", "alt"]


@pytest.fixture(scope="module")
def study(spark, sf001):
    return gen.store_study(spark, sf001)


def test_study_keeps_what_every_check_passes(spark, sf001, study):
    """The stored set, recomputed in pandas from the masked calls."""
    g = gen.allele_balance_filter(spark, sf001).toPandas()
    samples = spark.read.parquet(f"{sf001}/samples.parquet").toPandas().set_index("sample")
    sequenced = samples[samples.col_index.notna()]
    g["name"] = list(map(tuple, g[VARIANT].to_numpy()))
    rate = g.groupby("name").gt.count() / len(sequenced)
    g = g[g.name.map(rate) > 0.95]
    gt, gq = (g.pivot(index="name", columns="sample", values=c).astype(float) for c in ("gt", "gq"))
    on_x = gt[[n[0] == "X" for n in gt.index]]
    af = on_x.mean(axis=1) / 2
    on_x, af = on_x[(af > 0.05) & (af < 0.95)], af[(af > 0.05) & (af < 0.95)]
    called = on_x.notna()
    expected = called.mul(1 - 2 * af * (1 - af), axis=0).sum()
    f = (on_x.isin([0, 2]).sum() - expected) / (called.sum() - expected)
    female = samples.is_female.reindex(f.index)
    wrong = ((f < 0.2) & (female == False)) | ((f > 0.8) & (female == True))
    good = (gt.notna().mean() >= 0.97) & (gq.where(gt.notna()).mean() >= 20) & ~wrong
    kept = gt.loc[:, good[good].index]
    fails = set()
    for _, group in sequenced.loc[kept.columns].groupby("super_population"):
        for name, row in kept[group.index].iterrows():
            row = row[group.is_female == True] if name[0] == "X" else row
            row = row.dropna()
            if len(row) and stats.hwe_exact_p(len(row), int((row == 1).sum()), int(row.sum())) <= 1e-6:
                fails.add(name)
    kept = kept.drop(index=list(fails))
    found = {tuple(r[c] for c in VARIANT): (r.n_called, r.ac, r.af) for r in study.variants.collect()}
    assert found.keys() == set(kept.index)
    assert [r.sample for r in study.samples.orderBy("place").collect()] == list(sequenced.loc[kept.columns].sort_values("col_index").index)
    for name, row in kept.iterrows():
        assert found[name] == (row.count(), row.sum(), pytest.approx(row.mean() / 2) if row.count() else None)


def test_association_study_reads_back_whole(spark, sf001):
    rows = gen.association_study(spark, sf001).collect()
    folder = reported("association_study")["folder"]
    stored = {t: spark.read.parquet(f"{folder}/{t}").toPandas() for t in ("variants", "linear", "logistic", "fisher", "qq_linear", "qq_logistic", "qq_fisher", "results")}
    assert len(rows) == len({tuple(r[c] for c in VARIANT) for r in rows}) == len(stored["variants"]) == len(stored["results"])
    p = {t: {tuple(r[:4]): r[4] for r in stored[t][[*VARIANT, "p_value"]].itertuples(index=False)} for t in ("linear", "logistic", "fisher")}
    value = lambda x: None if x is None or np.isnan(x) else x
    for r in rows:
        key, common = tuple(r[c] for c in VARIANT), 0.05 < r.af < 0.95
        assert (r.caffeine_p, r.hair_test) == ((value(p["linear"][key]), "wald") if common else (None, "fisher"))
        assert r.hair_p == value(p["logistic" if common else "fisher"][key])
    for test in p:
        assert sorted(stored[f"qq_{test}"]["rank"]) == list(range(1, stored[test].p_value.notna().sum() + 1))


def test_logistic_and_fisher_against_plain_formulas(spark, study):
    """Every variant's fit is a maximum of the likelihood, and its table counts the alleles."""
    scores = gen.pca_scores(study)[0]
    design = gen.design_table(study, scores, "purple_hair")
    hair = {r.place: r.purple_hair for r in study.samples.collect()}
    calls = {tuple(r[c] for c in VARIANT): {c.place: c.gt for c in r.calls} for r in study.genotypes.collect()}
    others = np.column_stack([np.ones(len(design)), design[["pc1", "pc2", "pc3", "female"]].to_numpy(float)])
    y = design.purple_hair.to_numpy(float)
    checked = 0
    for r in gen._logistic(study, scores).collect():
        mine = [calls[tuple(r[c] for c in VARIANT)].get(i, np.nan) for i in design.place]
        x = np.where(np.isnan(mine), np.nanmean(mine), mine)
        if r.converged:
            # At the maximum, the offset beta * x leaves nothing to gain along x or any covariate.
            rest = np.zeros(others.shape[1])
            for _ in range(50):
                q = 1 / (1 + np.exp(-(r.beta * x + others @ rest)))
                rest += np.linalg.solve(others.T @ (others * (q * (1 - q))[:, None]), others.T @ (y - q))
            assert abs(x @ (y - q)) < 1e-6
            full = np.column_stack([x, others])
            assert r.se == pytest.approx(np.sqrt(np.linalg.inv(full.T @ (full * (q * (1 - q))[:, None]))[0, 0]), rel=1e-6)
            checked += 1
    assert checked
    for r in gen._fisher(study).collect():
        mine = calls[tuple(r[c] for c in VARIANT)]
        table = [sum(g if alt else 2 - g for i, g in mine.items() if hair[i] is case) for case in (True, False) for alt in (True, False)]
        assert [r.case_alt, r.case_ref, r.ctrl_alt, r.ctrl_ref] == table
        assert r.p_value == pytest.approx(stats.fisher_exact_p(*table))


@pytest.mark.parametrize("tile", [4, 1000])
def test_kinship_equals_brute_force(spark, monkeypatch, tile):
    """Made-up genotypes of ten samples: two copies, one never called, one without heterozygotes."""
    monkeypatch.setattr(gx, "TILE", tile)
    pick = np.random.default_rng(8)
    table = pick.integers(0, 3, (60, 10)).astype(float)
    table[pick.random(table.shape) < 0.2] = np.nan
    table[:, 3], table[:, 5], table[:, 6] = table[:, 1], np.nan, np.where(table[:, 6] == 1, 0, table[:, 6])
    names = ["s2", "s10", "é", "Z", "a", "b", "c", "d", "B", "_"]
    samples = spark.createDataFrame(list(enumerate(names)), "place int, sample string")
    long = [("1", v, "A", "T", names[i], None if np.isnan(x) else int(x)) for v, row in enumerate(table) for i, x in enumerate(row)]
    g = spark.createDataFrame(long, "contig string, pos long, ref string, alt string, sample string, gt int")
    packed = gx.pack_genotypes(g, samples).selectExpr("*", "0.5D AS af")
    expected = {}
    for i in range(10):
        for j in range(i):
            both = ~np.isnan(table[:, i]) & ~np.isnan(table[:, j])
            a, b = table[both, i], table[both, j]
            het = min((a == 1).sum(), (b == 1).sum())
            expected[tuple(sorted((names[i], names[j])))] = (both.sum(), pytest.approx(0.5 - ((a - b) ** 2).sum() / (4 * het)) if het else None)
    found = {(r.sample_a, r.sample_b): (r.n_shared, r.kinship) for r in gx.kinship(packed, samples, 10).collect()}
    assert found == expected and found["Z", "s10"][1] == 0.5
    assert len(gx.kinship(packed.limit(0), samples, 10).collect()) == 45

    scores, eigenvalues = gx.principal_components(packed, samples, 3)
    z = np.nan_to_num((table - 1) / np.sqrt(0.5))
    u, s, _ = np.linalg.svd(z.T, full_matrices=False)
    assert eigenvalues == pytest.approx(s[:3] ** 2)
    assert np.abs([r[1:] for r in scores.collect()]) == pytest.approx(np.abs(u[:, :3] * s[:3]), abs=1e-8)


def test_import_keeps_contigs_as_text(spark, odd):
    genotypes = gen.vcf_import(spark, odd)
    folder = reported("vcf_import")["folder"]
    assert {r.contig for r in genotypes.select("contig").distinct().collect()} >= {"1", "2"}
    sequenced = spark.read.parquet(f"{folder}/samples").filter("col_index IS NOT NULL").count()
    assert spark.read.parquet(f"{folder}/variants").count() * sequenced == genotypes.count()


def test_sample_qc_is_exported(spark, odd):
    rows = gen.sample_qc(spark, odd)
    text = spark.read.option("sep", "\t").option("header", True).schema(rows.schema).csv(reported("sample_qc")["export"])
    assert sorted(text.collect()) == sorted(rows.collect())
