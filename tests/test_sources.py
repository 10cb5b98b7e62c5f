import gzip
import os

from tessera.operators import genotypes, profile, tables
from tessera.sources import catalog, files


def test_delimited_round_trip_to_parquet(spark, scratch):
    # Made-up delimited rows with padded values and a bad number.
    path = os.path.join(scratch, "in.csv")
    with open(path, "w") as fh:
        fh.write("a|b\n x |1\n y |oops\n")
    df = files.read_delimited(spark, path, schema="a string, b int", sep="|", header=True, trim=True)
    out = files.convert_to_parquet(spark, df, os.path.join(scratch, "out"), compression="zstd")
    assert sorted((r.a, r.b) for r in out.collect()) == [("x", 1), ("y", None)]


def test_tag_from_file_name(spark, scratch):
    for year in (1990, 1991):
        with open(os.path.join(scratch, f"league_{year}_per_game.csv"), "w") as fh:
            fh.write("p\nA\n")
    df = spark.read.option("header", True).csv(scratch).withColumn("year", files.tag_from_file_name())
    assert sorted(r.year for r in df.collect()) == [1990, 1991]


def test_write_lines_and_upsert(spark, scratch):
    lines = spark.createDataFrame([("a",), ("b",)], "value string")
    path = os.path.join(scratch, "lines")
    assert files.write_lines(lines, path) and not files.write_lines(lines, path)
    old = spark.createDataFrame([(1, "x", 1), (2, "y", 1)], "k int, v string, ver int")
    new = spark.createDataFrame([(1, None, 2), (3, "z", 1)], "k int, v string, ver int")
    got = sorted(tuple(r) for r in files.upsert_latest(old, new, ["k"], "ver").collect())
    assert got == [(1, None, 2), (2, "y", 1), (3, "z", 1)]


def test_register_external_and_annotate(spark, scratch):
    src = spark.createDataFrame([("s1", 1.5), ("s2", 2.5)], "sample string, x double")
    src.write.parquet(os.path.join(scratch, "ext"))
    t = catalog.register_external(spark, "ext_samples", os.path.join(scratch, "ext"), schema="sample string, x double, y decimal(10,2)",
                                  comments={"x": "a well's measure, or 'none'"})
    assert [r["comment"] for r in spark.sql("DESCRIBE ext_samples").collect()][1] == "a well's measure, or 'none'"
    assert t.count() == 2
    base = spark.createDataFrame([("s1",), ("s3",)], "sample string")
    ann = {r.sample: r.info for r in tables.annotate(base, t, ["sample"], "info").collect()}
    assert ann["s1"].x == 1.5 and ann["s3"] is None
    spark.sql("DROP TABLE ext_samples")
    assert os.path.isdir(os.path.join(scratch, "ext"))


def test_vcf_text_reader(spark, scratch):
    # Made-up variant-call text with a header and two samples.
    body = "##fileformat=VCFv4.2\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1\tS2\n" \
           "1\t100\t.\tA\tC,G\t50\tPASS\tDP=10\tGT:AD:DP:GQ\t0/1:5,5,0:10:99\t./.:.:.:.\n"
    path = os.path.join(scratch, "calls.vcf.gz")
    with gzip.open(path, "wt") as fh:
        fh.write(body)
    recs = genotypes.read_vcf_text(spark, path)
    r = recs.first()
    assert (r.contig, r.pos, r.alt, r.qual, r.calls) == ("1", 100, "C,G", 50.0, ["0/1:5,5,0:10:99", "./.:.:.:."])
    samples = spark.createDataFrame([("S1", 0), ("S2", 1)], "sample string, col_index int")
    calls = {x.sample: x for x in genotypes.import_calls(recs, samples).collect()}
    assert calls["S1"].gt == "0/1" and calls["S1"].ad == [5, 5, 0] and calls["S2"].gt is None
    split = {(x.alt, x.sample): x.gt for x in genotypes.split_alleles(genotypes.import_calls(recs, samples)).collect()}
    assert split[("C", "S1")] == 1 and split[("G", "S1")] == 0


def test_kernel_density_integrates_to_one(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 2, 3, 3, 3, 4, 4, 5, 9]], "v double")
    grid = [i / 10 for i in range(-100, 201)]
    dens = sorted((r.v, r.density) for r in profile.kernel_density(df, "v", grid).collect())
    total = sum(d for _, d in dens) * 0.1
    assert abs(total - 1) < 1e-3


def test_distinct_values(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), ("a", 2), ("b", 5)], "g string, x int")
    got = {r.g: r.x_values for r in tables.distinct_values(df, "x", ["g"]).collect()}
    assert got == {"a": [1, 2], "b": [5]}
    assert df.transform(lambda d: tables.distinct_values(d, "x")).count() == 3
