"""Genotype tables: import of variant-call records, allele splitting, masking, QC,
Hardy-Weinberg, sex imputation, PCA and association tests.

Quality control works on a long ``genotypes`` table keyed by variant (contig, pos, ref,
alt) and sample, with ``gt`` as the alternate-allele count (0, 1, 2, NULL for a no-call),
``ad``, ``dp``, ``gq``. Per-variant statistics are ``groupBy(variant)`` aggregates;
per-sample ones ``groupBy(sample)``.

Tests and comparisons of samples read the packed form that ``pack_genotypes`` makes: a row
per variant with its called genotypes, each under the sample's ``place``. Blocks of such
rows are matrices of variants by samples, so sums over samples or over variants are
matrix products inside the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import stats

VARIANT = ["contig", "pos", "ref", "alt"]
GENOTYPE_COLUMNS = [*VARIANT, "sample", "gt", "ad", "dp", "gq"]
NO_CALLS = ["./.", ".|.", "."]
AUTOSOME_EXCLUDED = ["X"]


def _field(parts: Column, i: int) -> Column:
    v = F.try_element_at(parts, F.lit(i + 1))
    return F.when((v != ".") & (v != ""), v)


def read_vcf_text(spark, path: str) -> DataFrame:
    """Variant-call text (plain or ``.gz``) to one record per row with its list of calls.

    Header lines (``#``) are skipped; the body is tab-separated with the
    calls from the tenth field on. Block-gzip files named ``.bgz`` are not
    decodable by the text reader and must be renamed ``.gz`` first.
    """
    if path.endswith(".bgz"):
        raise ValueError("rename block-gzip input to .gz so the text reader can decode it")
    lines = spark.read.text(path).filter(~F.col("value").startswith("#"))
    f = F.split(F.col("value"), "\t")
    return lines.select(
        f[0].alias("contig"), f[1].cast("long").alias("pos"), f[2].alias("id"), f[3].alias("ref"), f[4].alias("alt"),
        F.when(f[5] != ".", f[5]).try_cast("double").alias("qual"), f[6].alias("filter"), f[7].alias("info"),
        f[8].alias("format"), F.slice(f, 10, F.size(f)).alias("calls"))


def import_calls(records: DataFrame, samples: DataFrame) -> DataFrame:
    """Long genotype table from variant-call records, one row per record and sequenced sample.

    Entry i of ``calls`` belongs to the sample whose ``col_index`` is i.
    Each entry splits on ':' into GT, AD, DP, GQ; absent or '.' fields are
    NULL; a no-call GT is NULL. Exact repeated records count once.
    """
    recs = records.dropDuplicates(VARIANT)
    entries = recs.select(*VARIANT, F.posexplode("calls").alias("col_index", "entry"))
    idx = samples.filter(F.col("col_index").isNotNull()).select("sample", F.col("col_index").cast("int"))
    joined = entries.join(idx, "col_index")
    parts = F.split(F.col("entry"), ":")
    gt = _field(parts, 0)
    ad = _field(parts, 1)
    return joined.select(
        *VARIANT, "sample",
        F.when(~gt.isin(*NO_CALLS), gt).alias("gt"),
        F.when(ad.isNotNull(), F.transform(F.split(ad, ","), lambda x: F.when(x != ".", x).try_cast("int"))).alias("ad"),
        _field(parts, 2).try_cast("int").alias("dp"),
        _field(parts, 3).try_cast("int").alias("gq"))


def split_alleles(calls: DataFrame) -> DataFrame:
    """One variant per alternate allele; ``gt`` counts that allele, others count as reference."""
    alts = calls.select("*", F.posexplode(F.split("alt", ",")).alias("_j", "_alt"))
    j = F.col("_j") + 1
    alleles = F.split(F.col("gt"), "[/|]")
    gt = F.when(F.col("gt").isNotNull(), F.size(F.filter(alleles, lambda a: a == j.cast("string"))))
    ad_j = F.try_element_at(F.col("ad"), j + 1)
    total = F.aggregate(F.col("ad"), F.lit(0), lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    ad = F.when(F.col("ad").isNotNull(), F.array(total - ad_j, ad_j))
    return alts.select("contig", "pos", "ref", F.col("_alt").alias("alt"), "sample", gt.cast("int").alias("gt"),
                       ad.alias("ad"), "dp", "gq")


def mask_allele_balance(g: DataFrame) -> DataFrame:
    """Calls with implausible allele balance become no-calls (gt, dp, gq NULL); rows stay."""
    a0, a1 = F.col("ad")[0], F.col("ad")[1]
    ab = F.when(F.col("ad").isNotNull() & ((a0 + a1) != 0), a1 / (a0 + a1))
    ok = (((F.col("gt") == 0) & (ab <= 0.1)) | ((F.col("gt") == 1) & (ab >= 0.25) & (ab <= 0.75))
          | ((F.col("gt") == 2) & (ab >= 0.9)))
    ok = F.coalesce(ok, F.lit(False))
    return g.withColumns({c: F.when(ok, F.col(c)) for c in ["gt", "dp", "gq"]})


def variant_call_rates(g: DataFrame, n_samples: Column | int) -> DataFrame:
    """Called genotypes and call rate per variant."""
    return g.groupBy(*VARIANT).agg(F.count("gt").alias("n_called")).withColumn(
        "call_rate", F.col("n_called") / F.lit(n_samples))


def keep_variants(g: DataFrame, variants: DataFrame) -> DataFrame:
    """Genotypes of the listed variants only."""
    return g.join(variants.select(*VARIANT), VARIANT, "left_semi")


def keep_samples(g: DataFrame, samples: DataFrame) -> DataFrame:
    return g.join(F.broadcast(samples.select("sample")), "sample", "left_semi")


def sample_qc(g: DataFrame, sequenced: DataFrame, n_variants: Column | int) -> DataFrame:
    """Per sample: calls, call rate, genotype classes, mean quality and depth."""
    per = g.groupBy("sample").agg(
        F.count("gt").alias("n_called"),
        F.count_if(F.col("gt") == 0).alias("n_hom_ref"),
        F.count_if(F.col("gt") == 1).alias("n_het"),
        F.count_if(F.col("gt") == 2).alias("n_hom_var"),
        F.avg(F.when(F.col("gt").isNotNull(), F.col("gq"))).alias("mean_gq"),
        F.avg(F.when(F.col("gt").isNotNull(), F.col("dp"))).alias("mean_dp"))
    out = sequenced.select("sample").join(per, "sample", "left").na.fill(0, ["n_called", "n_hom_ref", "n_het", "n_hom_var"])
    return out.select("sample", "n_called", (F.col("n_called") / F.lit(n_variants)).alias("call_rate"),
                      "n_hom_ref", "n_het", "n_hom_var", "mean_gq", "mean_dp")


def with_hwe_p(counts: DataFrame, n: str = "n_called", het: str = "n_het", alt: str = "ac",
               out: str = "hwe_p") -> DataFrame:
    """Attach the exact HWE p-value, computed once per distinct (n, het, alt) triple."""
    triples = counts.select(F.col(n).alias("_n"), F.col(het).alias("_h"), F.col(alt).alias("_a")).distinct()
    triples = triples.withColumn(out, F.when(F.col("_n") > 0, stats.hwe_p_udf("_n", "_h", "_a")))
    cond = ((counts[n] == triples["_n"]) & (counts[het] == triples["_h"]) & (counts[alt] == triples["_a"]))
    return counts.join(triples, cond, "left").drop("_n", "_h", "_a")


def variant_qc(g: DataFrame, n_samples: Column | int) -> DataFrame:
    """Per variant: calls, call rate, allele count and frequency, classes, quality, HWE."""
    per = g.groupBy(*VARIANT).agg(
        F.count("gt").alias("n_called"),
        F.sum("gt").cast("long").alias("ac"),
        F.count_if(F.col("gt") == 0).alias("n_hom_ref"),
        F.count_if(F.col("gt") == 1).alias("n_het"),
        F.count_if(F.col("gt") == 2).alias("n_hom_var"),
        F.avg(F.when(F.col("gt").isNotNull(), F.col("gq"))).alias("mean_gq"))
    af = F.when(F.col("n_called") > 0, F.col("ac") / (2 * F.col("n_called")))
    per = per.withColumns({"call_rate": F.col("n_called") / F.lit(n_samples), "af": af})
    per = per.withColumn("het_expected", 2 * F.col("af") * (1 - F.col("af")))
    per = with_hwe_p(per.withColumn("ac", F.coalesce("ac", F.lit(0))))
    return per.select(*VARIANT, "n_called", "call_rate", "ac", "af", "n_hom_ref", "n_het", "n_hom_var",
                      "mean_gq", "het_expected", "hwe_p")


def hwe_by_group(g: DataFrame, samples: DataFrame, group: str, female: str = "is_female") -> DataFrame:
    """HWE per variant and sample group; off the autosomes only females count.

    A group without females has a row with no calls there.
    """
    s = samples.select("sample", group, female)
    joined = g.join(F.broadcast(s), "sample")
    counts = ~F.col("contig").isin(*AUTOSOME_EXCLUDED) | F.coalesce(F.col(female), F.lit(False))
    per = joined.withColumn("gt", F.when(counts, F.col("gt"))).groupBy(*VARIANT, group).agg(
        F.count("gt").alias("n_called"), F.count_if(F.col("gt") == 1).alias("n_het"),
        F.coalesce(F.sum("gt"), F.lit(0)).cast("long").alias("ac"))
    af = F.when(F.col("n_called") > 0, F.col("ac") / (2 * F.col("n_called")))
    per = per.withColumn("het_expected", 2 * af * (1 - af))
    return with_hwe_p(per).select(*VARIANT, group, "n_called", "n_het", "het_expected", "hwe_p")


def impute_sex(g: DataFrame, freqs: DataFrame, sequenced: DataFrame, female_below: float = 0.2,
               male_above: float = 0.8) -> DataFrame:
    """Inbreeding F of X-chromosome calls per sample, imputed sex and its check against the reported one."""
    gx = g.filter(F.col("gt").isNotNull()).join(freqs.select(*VARIANT, F.col("af").alias("p")), VARIANT)
    per = gx.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("gt").isin(0, 2)).alias("_o"),
        F.sum(1 - 2 * F.col("p") * (1 - F.col("p"))).alias("_e"))
    out = sequenced.select("sample", "is_female").join(per, "sample", "left").na.fill(0, ["n_calls", "_o"]).na.fill(
        0.0, ["_e"])
    f = F.when(F.col("n_calls") != F.col("_e"), (F.col("_o") - F.col("_e")) / (F.col("n_calls") - F.col("_e")))
    out = out.withColumn("f_stat", f)
    imputed = F.when(F.col("f_stat") < female_below, True).when(F.col("f_stat") > male_above, False)
    out = out.withColumn("imputed_female", imputed)
    out = out.withColumn("sex_match", F.col("is_female") == F.col("imputed_female"))
    return out.select("sample", F.col("n_calls").cast("long"), "f_stat", "imputed_female", "is_female", "sex_match",
                      F.coalesce(F.col("sex_match"), F.lit(True)).alias("keep"))


#: Samples along one side of a tile of the samples-by-samples sums, and genotypes in one matrix.
TILE, CELLS = 1000, 2_000_000
#: Most samples whose principal components are computed; their matrix fills 8 bytes times the square.
PCA_SAMPLES = 5000


def pack_genotypes(g: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per variant with its called genotypes, an array of ``place`` and ``gt``.

    ``samples`` gives each ``sample`` its ``place``, from 0; genotypes of others are left out.
    """
    calls = F.array_sort(F.collect_list(F.when(F.col("gt").isNotNull(), F.struct("place", F.col("gt").cast("tinyint").alias("gt")))))
    return g.join(samples.select("sample", "place"), "sample").groupBy(*VARIANT).agg(calls.alias("calls"))


def _matrices(batch: pa.RecordBatch, n: int, first: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of a batch, each with its genotypes of places ``first`` to ``first + n``; NaN is a no-call."""
    step = max(1, CELLS // max(n, 1))
    for start in range(0, batch.num_rows, step):
        part = batch.slice(start, step)
        calls = part.column("calls")
        place, gt = (calls.flatten().field(i).to_numpy() for i in (0, 1))
        row = np.repeat(np.arange(part.num_rows), np.diff(calls.offsets.to_numpy()))
        inside = (place >= first) & (place < first + n)
        dense = np.full((part.num_rows, n), np.nan)
        dense[row[inside], place[inside] - first] = gt[inside]
        yield part, dense


def _pair_sums(packed: DataFrame, n: int, names: Sequence[str], products: Callable) -> DataFrame:
    """Sums over all variants for each pair of places ``i <= j``.

    ``products`` turns the genotypes of two groups of samples into one matrix per name. Pairs
    are cut into tiles of ``TILE`` by ``TILE``, and the variants of a tile into parts, so a
    task holds the sums of one tile, however many samples or variants there are.
    """
    spark = packed.sparkSession
    tiles = -(-n // TILE)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // (tiles * (tiles + 1) // 2))
    # A variant without calls gives pairs that share none their zeros.
    empty = packed.sparkSession.createDataFrame([([], 0.5)], packed.select("calls", "af").schema)
    rows = packed.select("calls", "af").union(empty).withColumn("part", F.pmod(F.xxhash64("calls"), F.lit(parts)).cast("int"))
    rows = rows.withColumn("a", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).withColumn("b", F.explode(F.sequence("a", F.lit(tiles - 1))))
    if tiles > 1:
        rows = rows.withColumn("calls", F.filter("calls", lambda c: F.floor(c.place / TILE).isin(F.col("a"), F.col("b"))))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, sums = None, None

        def result() -> pa.RecordBatch:
            i, j = np.indices(sums[0].shape).reshape(2, -1) + TILE * np.array(tile)[:, None]
            upper = i <= j
            return pa.RecordBatch.from_arrays([pa.array(x[upper]) for x in (i, j, *(s.ravel() for s in sums))], ["i", "j", *names])

        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in "ab"])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                here = tuple(keys[start].tolist())
                if sums is not None and here != tile:
                    yield result()
                    sums = None
                tile = here
                sizes = [min(TILE, n - t * TILE) for t in tile]
                same = batch.slice(start, stop - start)
                for (part, left), (_, right) in zip(*(_matrices(same, TILE, t * TILE) for t in tile)):
                    new = products(left[:, : sizes[0]], right[:, : sizes[1]], part.column("af").to_numpy(False)[:, None])
                    sums = new if sums is None else [s + x for s, x in zip(sums, new)]
        if sums is not None:
            yield result()

    summed = rows.repartition("a", "b", "part").sortWithinPartitions("a", "b").mapInArrow(add_up, "i long, j long, " + ", ".join(f"{c} double" for c in names))
    return summed.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in names])


def _comparisons(left: np.ndarray, right: np.ndarray, af: np.ndarray) -> list[np.ndarray]:
    called = [~np.isnan(x) for x in (left, right)]
    a, b = (np.nan_to_num(x) for x in (left, right))
    seen = [x.astype(float) for x in called]
    return [seen[0].T @ seen[1], (a * a).T @ seen[1] + seen[0].T @ (b * b) - 2 * a.T @ b, (a == 1).T @ seen[1], seen[0].T @ (b == 1)]


def kinship(packed: DataFrame, samples: DataFrame, n: int) -> DataFrame:
    """Shared variants and kinship of every pair of samples, names in code point order.

    Over the variants called in both, with D the sum of squared differences of ``gt`` and H
    the smaller number of heterozygous calls, kinship is 1/2 - D / (4 H): 0.5 for copies of a
    sample, a quarter for parent and child, and NULL if H is 0.
    """
    sums = _pair_sums(packed, n, ["shared", "apart", "het_i", "het_j"], _comparisons).filter("i < j")
    name = lambda place, column: samples.select(F.col("place").alias(place), F.col("sample").alias(column))
    pairs = sums.join(name("i", "x"), "i").join(name("j", "y"), "j")
    het = F.least("het_i", "het_j")
    return pairs.select(F.least("x", "y").alias("sample_a"), F.greatest("x", "y").alias("sample_b"), F.col("shared").cast("long").alias("n_shared"),
                        F.when(het > 0, 0.5 - F.col("apart") / (4 * het)).alias("kinship"))


def _standardized_products(left: np.ndarray, right: np.ndarray, af: np.ndarray) -> list[np.ndarray]:
    """Products of the entries (gt - 2 af) / sqrt(2 af (1 - af)); a no-call is 0."""
    a, b = (np.nan_to_num((x - 2 * af) / np.sqrt(2 * af * (1 - af))) for x in (left, right))
    return [a.T @ b]


def principal_components(packed: DataFrame, samples: DataFrame, k: int = 10) -> tuple[DataFrame, list[float]]:
    """Sample scores on the top ``k`` components of the standardised genotype matrix M.

    The samples-by-samples matrix M M' is a sum over all variants, of which the driver gets
    the total. Its eigenvectors u_k give the scores sqrt(lambda_k) u_k = M v_k. Signs make the
    first sample (``place`` 0) non-negative. More than ``PCA_SAMPLES`` samples are an error.
    """
    names = [r.sample for r in samples.select("place", "sample").orderBy("place").limit(PCA_SAMPLES + 1).collect()]
    n = len(names)
    if n > PCA_SAMPLES:
        raise ValueError(f"principal components are computed for at most {PCA_SAMPLES} samples")
    gram = np.zeros((n, n))
    if n:
        sums = _pair_sums(packed, n, ["product"], _standardized_products).toArrow()
        i, j, product = (sums.column(c).to_numpy() for c in ("i", "j", "product"))
        gram[i, j] = gram[j, i] = product
    vals, vecs = np.linalg.eigh(gram)
    top = np.argsort(vals)[::-1][:k]
    lam = np.clip(vals[top], 0.0, None)
    scores = np.zeros((n, k))
    scores[:, : len(top)] = vecs[:, top] * np.sqrt(lam)
    scores *= np.where(scores[:1] < 0, -1, 1)
    columns = [f"pc{i + 1}" for i in range(k)]
    rows = [(name, *row) for name, row in zip(names, scores.tolist())]
    return packed.sparkSession.createDataFrame(rows, "sample string, " + ", ".join(f"{c} double" for c in columns)), [float(v) for v in lam]


_KEYS = "contig string, pos long, ref string, alt string"


def _per_variant(packed: DataFrame, n: int, columns: str, test: Callable[[np.ndarray], Sequence]) -> DataFrame:
    """Columns that ``test`` computes from a matrix of variants by samples."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, dense in _matrices(batch, n):
                results = [pa.array(c, from_pandas=True) for c in test(dense)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in VARIANT), *results], [*VARIANT, *(c.split()[0] for c in columns.split(", "))])

    return packed.select(*VARIANT, "calls").mapInArrow(run, f"{_KEYS}, {columns}")


def _filled(dense: np.ndarray) -> np.ndarray:
    """No-calls take the variant's mean called genotype; a variant without calls is all 0."""
    called = ~np.isnan(dense)
    mean = np.nansum(dense, axis=1) / np.maximum(called.sum(axis=1), 1)
    return np.where(called, dense, mean[:, None])


def linear_association(packed: DataFrame, design: pd.DataFrame, n: int, y: str, covariates: Sequence[str]) -> DataFrame:
    """Per-variant least squares of y on genotype, an intercept and ``covariates``.

    ``design`` has a row for each sample that takes part, with its ``place`` among ``n``.
    Covariates are projected out once (Frisch-Waugh): with Q an orthonormal basis of the
    covariates and r the residual of y, each variant needs only g'g, Q'g and g'r.
    """
    place, yy = design["place"].to_numpy(), design[y].to_numpy(float)
    basis, _ = np.linalg.qr(np.column_stack([np.ones(len(design)), *(design[c].to_numpy(float) for c in covariates)]))
    residual = yy - basis @ (basis.T @ yy)
    rows, total, free = len(design), float(residual @ residual), len(design) - basis.shape[1] - 1

    def test(dense: np.ndarray) -> list[np.ndarray]:
        g = _filled(dense[:, place])
        own = (g * g).sum(axis=1)
        rest = own - ((g @ basis) ** 2).sum(axis=1)
        rest[rest <= 1e-9 * np.maximum(own, 1)] = np.nan
        beta = g @ residual / rest
        error = np.sqrt(np.maximum(total - beta * beta * rest, 0) / (free * rest)) if free > 0 else np.full(len(g), np.nan)
        return [np.full(len(g), rows), beta, error]

    out = _per_variant(packed, n, "n long, beta double, se double", test).withColumn("t_stat", F.try_divide("beta", "se"))
    return out.withColumn("p_value", stats.student_t_two_sided_p(F.col("t_stat"), F.lit(free)))


def logistic_association(packed: DataFrame, design: pd.DataFrame, n: int, y: str, covariates: Sequence[str]) -> DataFrame:
    """Per-variant logistic Wald test of y on genotype, an intercept and ``covariates``."""
    place, yy = design["place"].to_numpy(), design[y].to_numpy(float)
    others = np.column_stack([np.ones(len(design)), *(design[c].to_numpy(float) for c in covariates)])

    def test(dense: np.ndarray) -> list:
        fits = [stats.logistic_wald(yy, np.column_stack([others, g]), others.shape[1]) if np.ptp(g) > 0 else (None, None, False)
                for g in _filled(dense[:, place])] if len(place) else [(None, None, False)] * len(dense)
        return [[len(place)] * len(fits), *([None if f[i] is None else f[i] for f in fits] for i in (0, 1)), [f[2] for f in fits]]

    out = _per_variant(packed, n, "n long, beta double, se double, converged boolean", test).withColumn("z_stat", F.try_divide("beta", "se"))
    return out.select(*VARIANT, "n", "beta", "se", "z_stat", stats.normal_two_sided_p(F.col("z_stat")).alias("p_value"), "converged")


def fisher_association(packed: DataFrame, cases: Sequence[int], controls: Sequence[int], n: int) -> DataFrame:
    """Allele counts of cases and controls (places) per variant, and Fisher's exact test.

    The p-value is computed once per distinct table.
    """
    def test(dense: np.ndarray) -> list[np.ndarray]:
        groups = [dense[:, np.array(x, int)] for x in (cases, controls)]
        return [np.nansum(x, axis=1).astype(int) for g in groups for x in (g, 2 - g)]

    keys = ["case_alt", "case_ref", "ctrl_alt", "ctrl_ref"]
    tables = _per_variant(packed, n, ", ".join(f"{k} long" for k in keys), test)
    distinct = tables.select(*keys).distinct().withColumn("p_value", stats.fisher_p_udf(*keys))
    return tables.join(distinct, keys, "left").select(*VARIANT, *keys, "p_value")
