"""Web pages, archives, token files, mixtures and languages on small made-up rows."""

import hashlib
import io
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import warc
from tessera.llm.language import UNKNOWN, identify_language
from tessera.llm.main_text import extract_main_text, main_text
from tessera.llm.mixing import mix_sources, share_budget
from tessera.llm.token_files import read_token_files, token_checksums, write_token_files

# A page made up for these tests.
PAGE = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><div class="cookie-notice">We use cookies, yes, really, we do.</div><nav><a href=/>Home</a></nav>
<div class="post"><h2>Title &amp; more</h2><p>First, long paragraph, with <a href=x>a link</a>
and text that goes on.<br>And on.<p>Second &lt;one&gt;, too.<ul><li>one<li>two</ul></div>
<section id="comments"><p>Nice, very nice, really nice, so nice.</p></section><form><p>Mail, name</p></form><footer>f</footer><p"""


def test_main_text():
    assert main_text(PAGE) == "Title & more First, long paragraph, with a link and text that goes on. And on. Second <one>, too. one two"
    assert [main_text(x) for x in (None, "", "plain", "<nav>menu</nav>", "<div><b>x</div>", "<!-- open")] == ["", "", "plain", "", "x", ""]
    for odd in ("<div>x" * 20000, '<a "' * 20000, "<div>" * 20000 + "</p>" * 20000):
        main_text(odd)


def test_wrapped_articles_count():
    # Markup made up for this test.
    text = "First, long paragraph, with text, and more text, that goes on."
    assert main_text(f"<form><article><p>{text}</article></form>") == text
    assert main_text(f'<div class="content-sidebar-wrap"><main><p>{text}</main></div><div class=sidebar><p>Aside, no</div>') == text
    comments = '<div id="comments"><article><p>Nice, very nice, really nice, so nice, and, and, and.</article></div>'
    assert main_text(f'<article><p>{text}<section id="related-work"><p>Kept.</section><div class="related-posts">no</div>{comments}</article>{comments}') == f"{text} Kept."
    assert main_text(f'<p>{text} One <span class="ad">no <span>no</span></span>line <math><mi>x</mi></math>') == f"{text} One line x"


def test_main_text_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None)], "page_id long, url string, html string, text string")
    assert sorted(r.n_chars for r in extract_main_text(pages).collect()) == [0, len(main_text(PAGE)), len(main_text(PAGE))]


@pytest.mark.parametrize("size", [700, 16 << 20])
def test_archives_round_trip(spark, scratch, monkeypatch, size):
    monkeypatch.setattr(warc, "RANGE_BYTES", size)
    noise = "".join(chr(random.Random(5).randrange(32, 1000)) for _ in range(3000))
    html = {1: "same" * 400, 2: "same" * 400, 3: "short", 4: "short", 5: None, 6: noise, 7: "same" * 400, 8: "\r\n\r\nWARC/1.1\r\n"}
    pages = spark.createDataFrame([(k, f"http://x/{k} a\n", v) for k, v in html.items()], "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, scratch + "/a")
    got = {int(r.record_id): r for r in warc.read_archives(spark, scratch + "/a").collect()}
    assert got.keys() == html.keys()
    for key, text in html.items():
        payload = (text or "").encode()
        assert got[key].payload_digest == hashlib.sha1(payload).hexdigest() and got[key].payload_bytes == len(payload)
        assert got[key].refers_to == ("7" if key in (1, 2) else None)
        assert got[key].payload == (None if key in (1, 2) else payload)


def test_gzip_head_by_chance():
    page = {"id": 1, "url": None, "payload": b"\x1f\x8b\x08" * 3, "size": 9, "digest": "00" * 20, "refers_to": None}
    archive = b"\x1f\x8b\x08 no member" + warc._record(page) + b"\x1f\x8b\x08"
    assert [r["payload"] for r in warc.records_in(io.BytesIO(archive), 0, len(archive))] == [page["payload"]]


def test_token_files(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {3: "a  b\n c", 1: None, 7: " x", 5: "it's  ok\n\n<|endoftext|>", 9: "plain words, and more. 中文, x", 11: "a\nb #c", 12: "tab\tx é, y,", 2: "word " * 3000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(path)
    write_token_files(docs, scratch + "/t", path, 2)
    start = 0
    for row, key in zip(read_token_files(spark, scratch + "/t").orderBy("start").collect(), sorted(texts)):
        ids = tokenizer.encode(texts[key] or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.ids) == (key, start, ids)
        start += len(ids)
    sums = {r.doc_id: r.ids_crc32 for r in token_checksums(docs, path).collect()}
    assert sums[1] == zlib.crc32(np.array([2], "<u4").tobytes())


def test_budget_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 100, 1.0), ("a", "y", 1000, 1.0), ("b", "z", 5000, 2.0), ("b", None, 9000, 0.0), ("c", "v", 10, 4.0)],
                                   "domain string, source string, tokens long, weight double")
    got = {(r.domain, r.source): round(r.budget, 6) for r in share_budget(leaves, ["domain", "source"], 810, epochs=1).collect()}
    assert got == {("a", "x"): 100, ("a", "y"): 300, ("b", "z"): 400, ("b", None): 0, ("c", "v"): 10}


def test_mixture_reaches_its_budgets(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "small").otherwise("large").alias("source"),
                                    F.repeat(F.lit("w "), 10).alias("text"), F.lit(1).alias("copies"))
    mixed = mix_sources(docs, {"source": F.col("source")}, F.lit(1.0), total=40000)
    sums = {r["source"]: r.n for r in mixed.groupBy("leaf.source").agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("n")).collect()}
    assert sums == {"small": 20000, "large": 20000}
    assert mix_sources(docs.limit(0), {"source": F.col("source")}, F.lit(1.0)).count() == 0
    dotted = docs.limit(5).withColumn("a.b", F.lit(1))
    assert mix_sources(dotted, {"source": F.col("source")}, F.lit(1.0)).select("doc.*").columns == dotted.columns
    with pytest.raises(ValueError):
        mix_sources(docs, {"tokens": F.col("source")}, F.lit(1.0))


def test_language_of_rows_outside_the_sample(spark):
    words = {"en": "the house and of with this there water thing".split(), "de": "das haus und mit nicht wasser ding schon über".split()}
    draw = random.Random(1)
    rows = [(i, k, " ".join(draw.choices(words[k], k=30)), None if i % 4 == 0 else k if i % 9 else "en", f"h{i % 5}") for i in range(400) for k in words]
    rows += [(1000, None, None, "de", None), (1001, None, "12 %% 7", "en", "h1")]
    docs = spark.createDataFrame(rows, "doc_id long, truth string, text string, lang string, host string")
    found = identify_language(docs, F.col("lang"), F.col("host"), F.lit("org"), sample=50).select("doc.*", "language").collect()
    assert sum(r.language == r.truth for r in found if r.truth) >= 0.98 * 800
    assert [r.language for r in found if r.truth is None] == [UNKNOWN] * 2
    assert identify_language(docs.limit(0), F.col("lang"), F.col("host"), F.lit("org")).count() == 0
    dotted = identify_language(docs.withColumn("a.b", F.lit(1)), F.col("lang"), F.col("host"), F.lit("org"), sample=50)
    assert dotted.select("doc.*").columns[-1] == "a.b"
