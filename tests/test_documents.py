import os

from pyspark.sql import functions as F

from tessera.plans import catalog, documents
from tests.helpers import assert_same_rows


def test_word_frequencies_match_sql(spark, sf001):
    assert_same_rows(documents.word_frequencies(spark, sf001), sf001, documents.WORD_FREQUENCIES_SQL)


def test_word_frequencies_odd(spark, odd):
    assert_same_rows(documents.word_frequencies(spark, odd), odd, documents.WORD_FREQUENCIES_SQL)


def test_word_rules(spark):
    # Made-up text with punctuation, case and stop words.
    docs = spark.createDataFrame([(1, "The cat, the CAT! (cat) -- dog's  dog's\tcat")], "doc_id long, text string")
    out = {r.word: r.n for r in documents.count_words(docs, "text", min_count=1).collect()}
    assert out == {"cat": 4, "dog's": 2}


def test_write_lines_skips_existing(spark, sf0001, scratch):
    path = os.path.join(scratch, "words")
    assert documents.write_word_counts(documents.word_frequencies(spark, sf0001), path) is True
    assert documents.write_word_counts(documents.word_frequencies(spark, sf0001), path) is False
    first = spark.read.text(path).first()[0]
    assert "\t" in first


def test_token_tags(spark):
    # Made-up lines.
    docs = spark.createDataFrame([(1, "The dogs were running quickly.\nIt costs 3.50 dollars!")], "doc_id long, text string")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "line_text"))
    from tessera.operators import text
    toks = text.token_rows(lines.withColumn("_k", F.struct("doc_id", "line")), "_k", "line_text")
    tagged = documents.tag_tokens(toks.withColumn("_position", F.col("position")))
    tags = [(r.token, r.tag) for r in tagged.orderBy(F.col("_k.line"), "position").collect()]
    assert tags[:6] == [("The", "DT"), ("dogs", "NNS"), ("were", "VBD"), ("running", "VBG"), ("quickly", "RB"), (".", ".")]
    assert ("3.50", "CD") in tags and ("!", ".") in tags


def test_library_apply_one_to_many(spark, sf0001):
    out = documents.python_library_apply(spark, sf0001)
    docs = spark.read.parquet(sf0001 + "/documents.parquet")
    assert out.select("doc_id").distinct().count() == docs.filter(F.length(F.trim("text")) > 0).count()
    assert out.filter(F.col("n_words") < 0).count() == 0


def test_white_space_of_any_script_separates_words(spark):
    # Made-up words between an ideographic, a no-break and a plain space.
    from tessera.operators import text
    row = spark.createDataFrame([("one　two three  four",)], "t string").select(text.corpus_words(F.col("t")), text.tokenize(F.col("t"))).first()
    assert list(row) == [["one", "two", "three", "four"]] * 2
