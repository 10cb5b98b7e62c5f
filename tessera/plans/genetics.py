"""Genotype quality control and association: import, split, mask, QC, HWE, sex check,
PCA, linear, logistic and Fisher association, Q-Q points and interval filters.

Quality control starts from the raw variant-call records and the sample table. Its result
is stored once (``store_study``): kept samples, kept variants and packed genotypes, which
all tests and comparisons of samples read.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import genotypes as gx
from tessera.operators.profile import with_scalars
from tessera.operators.tables import filter_intervals
from tessera.plans.reports import report
from tessera.session import bounded_broadcast, cut_lineage, run_dir
from tessera.sources.files import export_flat, read_table, save_table

VARIANT = gx.VARIANT
SAMPLES_MAX_ROWS = 1_000_000
CALL_RATE_MIN = 0.95
SAMPLE_CALL_RATE_MIN = 0.97
SAMPLE_GQ_MIN = 20
HWE_P_MIN = 1e-6
COMMON_AF = (0.05, 0.95)
PCS = 10
COVARIATES = ["pc1", "pc2", "pc3", "female"]
# Genomic intervals kept by the interval filter (contig, start, end; both ends included).
INTERVALS = [("1", 1, 1500000), ("2", 1000000, 150000000), ("X", 1, 1000000000)]


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounded_broadcast(read_table(spark, data_dir, "samples"), SAMPLES_MAX_ROWS)


def _sequenced(spark: SparkSession, data_dir: str) -> DataFrame:
    return _samples(spark, data_dir).filter(F.col("col_index").isNotNull())


def _n_sequenced(spark: SparkSession, data_dir: str) -> int:
    return _sequenced(spark, data_dir).count()


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long genotype table, one row per distinct record and sequenced sample."""
    return gx.import_calls(read_table(spark, data_dir, "vcf_records"), _samples(spark, data_dir))


def vcf_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long genotype table, read back from a stored data set."""
    return write_dataset(spark, data_dir, run_dir(spark, "genotypes"))["genotypes"]


def write_dataset(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Store variants, samples and genotypes (partitioned by contig) and re-read them."""
    calls = _calls(spark, data_dir)
    recs = read_table(spark, data_dir, "vcf_records").dropDuplicates(VARIANT).drop("calls")
    save_table(recs, f"{out_dir}/variants")
    save_table(read_table(spark, data_dir, "samples"), f"{out_dir}/samples")
    save_table(calls, f"{out_dir}/genotypes", partition_by=["contig"])
    report("vcf_import", folder=out_dir)
    # With its schema declared, a contig named 1 stays text.
    stored = {name: spark.read.parquet(f"{out_dir}/{name}") for name in ["variants", "samples"]}
    return stored | {"genotypes": spark.read.schema(calls.schema).parquet(f"{out_dir}/genotypes").select(calls.columns)}


def split_multiallelic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One variant per alternate allele."""
    return gx.split_alleles(_calls(spark, data_dir))


def genotype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples, split variants, called genotypes and overall call rate."""
    g = split_multiallelic(spark, data_dir)
    n_s = _sequenced(spark, data_dir).agg(F.count(F.lit(1)).alias("n_samples"))
    per = g.agg(F.count_distinct(*[F.col(c) for c in VARIANT]).alias("n_variants"), F.count("gt").alias("n_called"))
    out = with_scalars(per, n_s)
    return out.select(F.col("n_samples").cast("long"), F.col("n_variants").cast("long"), "n_called",
                      (F.col("n_called") / (F.col("n_samples") * F.col("n_variants"))).alias("call_rate"))


def allele_balance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split genotypes with implausible allele balance turned into no-calls."""
    return gx.mask_allele_balance(split_multiallelic(spark, data_dir)).select(*gx.GENOTYPE_COLUMNS)


def variant_call_rate_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants called in more than 95% of sequenced samples after masking."""
    rates = gx.variant_call_rates(allele_balance_filter(spark, data_dir), _n_sequenced(spark, data_dir))
    return rates.filter(F.col("call_rate") > CALL_RATE_MIN)


def _kept_genotypes(spark: SparkSession, data_dir: str, masked: DataFrame | None = None) -> DataFrame:
    """Masked genotypes of call-rate-kept variants, materialised once in the shared folder.

    Every QC step reads this table several times; checkpointing it keeps the
    import, split and mask from being recomputed for each read.
    """
    masked = masked or cut_lineage(allele_balance_filter(spark, data_dir))
    rates = gx.variant_call_rates(masked, _n_sequenced(spark, data_dir)).filter(F.col("call_rate") > CALL_RATE_MIN)
    return cut_lineage(gx.keep_variants(masked, rates))


def sample_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample call rate, genotype classes, mean quality and depth over kept variants.

    The table is also exported as tab-separated text with a header.
    """
    kept = _kept_genotypes(spark, data_dir)
    out = cut_lineage(gx.sample_qc(kept, _sequenced(spark, data_dir), kept.select(*VARIANT).distinct().count()))
    report("sample_qc", export=export_flat(out, run_dir(spark, "sample_qc")))
    return out


def variant_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-variant call rate, frequency, genotype classes, quality and HWE p-value."""
    return gx.variant_qc(_kept_genotypes(spark, data_dir), _n_sequenced(spark, data_dir))


def hwe_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact HWE test per variant and super-population; females only on X."""
    return gx.hwe_by_group(_kept_genotypes(spark, data_dir), _sequenced(spark, data_dir), "super_population")


def sex_imputation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed sex from X homozygosity, compared with the reported sex."""
    lo, hi = COMMON_AF
    freqs = variant_qc(spark, data_dir).filter((F.col("contig") == "X") & (F.col("af") > lo) & (F.col("af") < hi))
    g = _kept_genotypes(spark, data_dir).filter(F.col("contig") == "X")
    return gx.impute_sex(g, freqs, _sequenced(spark, data_dir))


class Study(NamedTuple):
    """A stored set of cleaned genotypes.

    ``samples`` are the kept ones in order of their ``place``; ``variants`` the kept ones with
    ``n_called``, ``ac`` and ``af`` over kept samples; ``genotypes`` has the variants with
    their calls packed (``tessera.operators.genotypes.pack_genotypes``).
    """

    folder: str
    samples: DataFrame
    variants: DataFrame
    genotypes: DataFrame


def store_study(spark: SparkSession, data_dir: str, folder: str | None = None) -> Study:
    """Clean the raw records once and store what is kept; reports what each step removed.

    Without ``folder``, a new one in the shared folder is taken.
    """
    folder = folder or run_dir(spark, "study")
    masked = cut_lineage(allele_balance_filter(spark, data_dir))
    kept_g = _kept_genotypes(spark, data_dir, masked)
    sequenced = _sequenced(spark, data_dir)
    n_seq, n_split, n_var = sequenced.count(), masked.select(*VARIANT).distinct().count(), kept_g.select(*VARIANT).distinct().count()
    sq = gx.sample_qc(kept_g, sequenced, n_var)
    lo, hi = COMMON_AF
    on_x = kept_g.filter(F.col("contig") == "X")
    freqs = gx.variant_qc(on_x, n_seq).filter((F.col("af") > lo) & (F.col("af") < hi))
    sex = gx.impute_sex(on_x, freqs, sequenced)
    good = sq.filter((F.col("call_rate") >= SAMPLE_CALL_RATE_MIN) & (F.col("mean_gq") >= SAMPLE_GQ_MIN)).join(
        sex.filter("keep").select("sample"), "sample").select("sample")
    # One row per sample: a dimension, so numbering it in one task is fine.
    order = (F.row_number().over(Window.orderBy("col_index", "sample")) - 1).alias("place")
    save_table(sequenced.join(good, "sample", "left_semi").select("*", order), f"{folder}/samples")
    samples = spark.read.parquet(f"{folder}/samples")
    near = bounded_broadcast(samples, SAMPLES_MAX_ROWS)

    g = kept_g.join(near.select("sample"), "sample", "left_semi")
    hwe = gx.hwe_by_group(g, near, "super_population")
    failing = hwe.filter((F.col("n_called") > 0) & (F.col("hwe_p") <= HWE_P_MIN)).select(*VARIANT).distinct()
    packed = gx.pack_genotypes(g.join(failing, VARIANT, "left_anti"), near)
    ac = F.aggregate("calls", F.lit(0).cast("long"), lambda total, c: total + c.gt)
    packed = packed.select(*VARIANT, F.size("calls").cast("long").alias("n_called"), ac.alias("ac"), "calls")
    packed = packed.withColumn("af", F.when(F.col("n_called") > 0, F.col("ac") / (2 * F.col("n_called"))))
    save_table(packed, f"{folder}/genotypes")
    genotypes = spark.read.parquet(f"{folder}/genotypes")
    save_table(genotypes.drop("calls"), f"{folder}/variants")
    study = Study(folder, samples, spark.read.parquet(f"{folder}/variants"), genotypes)
    report("genotype_qc_recap", folder=folder, samples_sequenced=n_seq, samples_kept=samples.count(), variants_split=n_split,
           variants_removed_call_rate=n_split - n_var, variants_removed_hwe=n_var - study.variants.count())
    return study


def genotype_qc_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants surviving the full QC, with calls and frequency over kept samples, from the stored set."""
    return store_study(spark, data_dir).variants.select(*VARIANT, "n_called", "ac", "af")


def pca_scores(study: Study) -> tuple[DataFrame, list[float]]:
    scores, eig = gx.principal_components(study.genotypes.filter((F.col("af") > 0) & (F.col("af") < 1)), study.samples, PCS)
    report("genotype_pca", eigenvalues=eig)
    return scores, eig


def genotype_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten principal-component scores per kept sample."""
    return pca_scores(store_study(spark, data_dir))[0]


def sample_relatedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinship of every pair of kept samples, from variants off the X chromosome."""
    study = store_study(spark, data_dir)
    return gx.kinship(study.genotypes.filter(F.col("contig") != "X"), study.samples, study.samples.count())


def _common(df: DataFrame) -> DataFrame:
    return df.filter((F.col("af") > COMMON_AF[0]) & (F.col("af") < COMMON_AF[1]))


def design_table(study: Study, scores: DataFrame, response: str):
    """Response and covariates of the samples that have them: one row per sample, on the driver."""
    rows = study.samples.join(scores, "sample").filter(F.col(response).isNotNull() & F.col("is_female").isNotNull())
    return rows.select("place", F.col(response).cast("double").alias(response), "pc1", "pc2", "pc3",
                       F.col("is_female").cast("double").alias("female")).orderBy("place").toPandas()


def _linear(study: Study, scores: DataFrame) -> DataFrame:
    design = design_table(study, scores, "caffeine_consumption")
    return gx.linear_association(_common(study.genotypes), design, study.samples.count(), "caffeine_consumption", COVARIATES)


def _logistic(study: Study, scores: DataFrame) -> DataFrame:
    design = design_table(study, scores, "purple_hair")
    return gx.logistic_association(_common(study.genotypes), design, study.samples.count(), "purple_hair", COVARIATES)


def _fisher(study: Study) -> DataFrame:
    rare = study.genotypes.filter((F.col("af") <= COMMON_AF[0]) | (F.col("af") >= COMMON_AF[1]))
    status = study.samples.select("place", "purple_hair").collect()
    return gx.fisher_association(rare, *([r.place for r in status if r.purple_hair is case] for case in (True, False)), len(status))


def linear_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-variant OLS of caffeine consumption on genotype, three PCs and sex."""
    study = store_study(spark, data_dir)
    return _linear(study, pca_scores(study)[0])


def logistic_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-variant logistic Wald test of purple hair on genotype, three PCs and sex."""
    study = store_study(spark, data_dir)
    return _logistic(study, pca_scores(study)[0])


def fisher_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fisher's exact test of case and control allele counts for rare and near-fixed variants."""
    return _fisher(store_study(spark, data_dir))


def association_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw calls to results: a row per kept variant with the p-values of both traits.

    Common variants have a linear test of caffeine consumption and a logistic one of purple
    hair, others Fisher's exact test of purple hair. All read one stored data set; beside
    it lie ``results`` and a table of Q-Q points per test (``qq_linear``, ``qq_logistic``,
    ``qq_fisher``).
    """
    study = store_study(spark, data_dir)
    scores = pca_scores(study)[0]
    tests = {"linear": _linear(study, scores), "logistic": _logistic(study, scores), "fisher": _fisher(study)}
    p = {}
    for name, result in tests.items():
        save_table(result, f"{study.folder}/{name}")
        p[name] = spark.read.parquet(f"{study.folder}/{name}").select(*VARIANT, F.nanvl("p_value", F.lit(None).cast("double")).alias(name))
        save_table(_qq(p[name], name), f"{study.folder}/qq_{name}")
    common = (F.col("af") > COMMON_AF[0]) & (F.col("af") < COMMON_AF[1])
    results = study.variants
    for one in p.values():
        results = results.join(one, VARIANT, "left")
    results = results.select(*VARIANT, "af", F.col("linear").alias("caffeine_p"), F.when(common, "wald").when(~common, "fisher").alias("hair_test"),
                             F.when(common, F.col("logistic")).when(~common, F.col("fisher")).alias("hair_p"))
    save_table(results, f"{study.folder}/results")
    report("association_study", folder=study.folder)
    return spark.read.parquet(f"{study.folder}/results")


def _qq(p: DataFrame, column: str = "p_value") -> DataFrame:
    """Each variant's p-value against the one expected at its rank, both as -log10."""
    p = p.select(*VARIANT, column).filter(F.col(column).isNotNull() & ~F.isnan(column))
    n = p.count()
    return global_rank(p, [column, *VARIANT], n).select(
        *VARIANT, F.col("rank").cast("long"), (-F.log10(F.col("rank") / F.lit(n))).alias("expected"), (-F.log10(column)).alias("observed"))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected against observed -log10 p of the linear scan, ranked by p."""
    return _qq(cut_lineage(linear_association(spark, data_dir)))


def global_rank(df: DataFrame, order: list[str], n: int, out: str = "rank", rows: int = 100_000) -> DataFrame:
    """1-based position in a total order of ``n`` rows, without a single-partition window.

    Rows are cut into ranges of about ``rows`` rows of the first ordering column at
    approximate quantiles (equal values share a range), each range is numbered on its own,
    and the sizes of the earlier ranges are added as offsets.
    """
    buckets = n // rows + 1
    first = order[0]
    cuts = df.agg(F.percentile_approx(first, [i / buckets for i in range(1, buckets)] or [0.5], 10 * buckets).alias("_e"))
    staged = with_scalars(df, cuts).withColumn("_b", F.size(F.filter("_e", lambda e: e < F.col(first)))).drop("_e")
    sizes = staged.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_b", (F.sum("_size").over(Window.orderBy("_b")) - F.col("_size")).alias("_off"))
    within = Window.partitionBy("_b").orderBy(*order)
    ranked = staged.join(F.broadcast(offsets), "_b").withColumn(out, F.row_number().over(within) + F.col("_off"))
    return ranked.drop("_b", "_off")


def interval_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split variants inside any of the listed genomic intervals."""
    variants = split_multiallelic(spark, data_dir).select(*VARIANT).distinct()
    ivs = spark.createDataFrame(INTERVALS, "contig string, start long, end long")
    return filter_intervals(variants, ivs, "contig", "pos")


def population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample counts, sex and phenotype summary per population."""
    s = read_table(spark, data_dir, "samples")
    return s.groupBy("super_population", "population").agg(
        F.count(F.lit(1)).alias("n_samples"), F.count("col_index").alias("n_sequenced"),
        F.count_if(F.col("is_female")).alias("n_female"), F.count_if(~F.col("is_female")).alias("n_male"),
        F.count_if(F.col("is_female").isNull()).alias("n_sex_unknown"), F.count_if(F.col("purple_hair")).alias("n_purple"),
        F.avg("caffeine_consumption").alias("mean_caffeine"))


_IMPORT = """
recs AS (SELECT DISTINCT ON (contig, pos, ref, alt) * FROM vcf_records),
e AS (SELECT contig, pos, ref, alt, unnest(calls) AS entry, unnest(range(0, len(calls))) AS idx FROM recs),
p AS (SELECT e.contig, e.pos, e.ref, e.alt, s.sample, string_split(e.entry, ':') AS f
      FROM e JOIN samples s ON s.col_index = e.idx),
calls AS (SELECT contig, pos, ref, alt, sample,
  CASE WHEN f[1] IN ('./.', '.|.', '.', '') THEN NULL ELSE f[1] END AS gt,
  CASE WHEN len(f) < 2 OR f[2] IN ('.', '') THEN NULL
       ELSE list_transform(string_split(f[2], ','), lambda x: TRY_CAST(CASE WHEN x = '.' THEN NULL ELSE x END AS INTEGER)) END AS ad,
  CASE WHEN len(f) < 3 OR f[3] IN ('.', '') THEN NULL ELSE TRY_CAST(f[3] AS INTEGER) END AS dp,
  CASE WHEN len(f) < 4 OR f[4] IN ('.', '') THEN NULL ELSE TRY_CAST(f[4] AS INTEGER) END AS gq
  FROM p)"""

# Long genotype table.
VCF_IMPORT_SQL = f"WITH {_IMPORT} SELECT * FROM calls"

_SPLIT = f"""{_IMPORT},
sp AS (SELECT contig, pos, ref, unnest(string_split(alt, ',')) AS a, unnest(range(1, len(string_split(alt, ',')) + 1)) AS j,
              sample, gt, ad, dp, gq FROM calls),
split AS (SELECT contig, pos, ref, a AS alt, sample,
  CASE WHEN gt IS NULL THEN NULL ELSE CAST(len(list_filter(regexp_split_to_array(gt, '[/|]'), lambda x: x = CAST(j AS VARCHAR))) AS INTEGER) END AS gt,
  CASE WHEN ad IS NULL THEN NULL ELSE [CAST(list_sum(list_transform(ad, lambda x: coalesce(x, 0))) - ad[j + 1] AS INTEGER), ad[j + 1]] END AS ad,
  dp, gq FROM sp)"""

# One variant per alternate allele.
SPLIT_MULTIALLELIC_SQL = f"WITH {_SPLIT} SELECT * FROM split"

_MASK = f"""{_SPLIT},
ab AS (SELECT *, CASE WHEN ad IS NOT NULL AND ad[1] + ad[2] <> 0 THEN ad[2] / (ad[1] + ad[2]) END AS ab FROM split),
masked AS (SELECT contig, pos, ref, alt, sample,
  CASE WHEN ok THEN gt END AS gt, ad, CASE WHEN ok THEN dp END AS dp, CASE WHEN ok THEN gq END AS gq
  FROM (SELECT *, coalesce((gt = 0 AND ab <= 0.1) OR (gt = 1 AND ab >= 0.25 AND ab <= 0.75) OR (gt = 2 AND ab >= 0.9), false) AS ok FROM ab))"""

# Allele-balance masking.
ALLELE_BALANCE_FILTER_SQL = f"WITH {_MASK} SELECT * FROM masked"

# Size and call rate.
GENOTYPE_COUNTS_SQL = f"""WITH {_SPLIT},
n AS (SELECT count(*) AS n_samples FROM samples WHERE col_index IS NOT NULL),
v AS (SELECT count(DISTINCT (contig, pos, ref, alt)) AS n_variants, count(gt) AS n_called FROM split)
SELECT n_samples, n_variants, n_called, n_called / (n_samples * n_variants) AS call_rate FROM n, v"""

_RATE = f"""{_MASK},
rate AS (SELECT contig, pos, ref, alt, count(gt) AS n_called,
                count(gt) / (SELECT count(*) FROM samples WHERE col_index IS NOT NULL) AS call_rate
         FROM masked GROUP BY ALL HAVING call_rate > 0.95)"""

# Variants passing the call-rate filter.
VARIANT_CALL_RATE_FILTER_SQL = f"WITH {_RATE} SELECT * FROM rate"

# Per-sample QC.
SAMPLE_QC_SQL = f"""WITH {_RATE},
g AS (SELECT m.* FROM masked m SEMI JOIN rate r USING (contig, pos, ref, alt))
SELECT s.sample, count(g.gt) AS n_called, count(g.gt) / (SELECT count(*) FROM rate) AS call_rate,
  count(*) FILTER (WHERE g.gt = 0) AS n_hom_ref, count(*) FILTER (WHERE g.gt = 1) AS n_het,
  count(*) FILTER (WHERE g.gt = 2) AS n_hom_var,
  avg(CASE WHEN g.gt IS NOT NULL THEN g.gq END) AS mean_gq, avg(CASE WHEN g.gt IS NOT NULL THEN g.dp END) AS mean_dp
FROM samples s LEFT JOIN g ON g.sample = s.sample WHERE s.col_index IS NOT NULL GROUP BY s.sample"""

# Variants inside the listed intervals.
INTERVAL_VARIANTS_SQL = f"""WITH {_SPLIT},
iv(contig, s, e) AS (VALUES {", ".join(f"('{c}', {a}, {b})" for c, a, b in INTERVALS)})
SELECT DISTINCT v.contig, v.pos, v.ref, v.alt FROM split v JOIN iv ON v.contig = iv.contig AND v.pos BETWEEN iv.s AND iv.e"""

# Per-population sample summary.
POPULATION_SUMMARY_SQL = """
SELECT super_population, population, count(*) AS n_samples, count(col_index) AS n_sequenced,
  count(*) FILTER (WHERE is_female) AS n_female, count(*) FILTER (WHERE NOT is_female) AS n_male,
  count(*) FILTER (WHERE is_female IS NULL) AS n_sex_unknown, count(*) FILTER (WHERE purple_hair) AS n_purple,
  avg(caffeine_consumption) AS mean_caffeine
FROM samples GROUP BY ALL"""
