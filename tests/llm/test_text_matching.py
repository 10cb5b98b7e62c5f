"""Operators that match words across documents, against brute force over small rows."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.copies import exact_copies
from tessera.llm.licenses import LEAST_SHARE, scan_licenses
from tessera.llm.near_copies import _turns, band_keys, band_shape, drop_near_copies, near_copies
from tessera.llm.overlap import benchmark_matches, decontaminate, words_covered
from tessera.llm.repeats import remove_repeats

LOWER = {65 + i: 97 + i for i in range(26)}
# Rows made up for these tests.
LONG = " ".join(f"w{i * i % 97}x{i}" for i in range(400))
ROWS = [
    (1, LONG), (2, LONG.replace(" ", "  \n")), (3, LONG.replace("w9x3 ", "other ")), (4, None), (5, ""), (6, "One two"),
    (7, "one TWO"), (8, "la " * 200), (9, "la " * 90 + "end"), (10, "intro " + LONG[500:1500] + " outro é ü 中文"), (10, "a repeated id"),
    (11, "a repeated row"), (11, "a repeated row"), (None, "no id, All Rights Reserved."), (12, " \t\n "), (13, LONG * 20),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns with the names of results.
    return spark.createDataFrame([(*r, 5, True, "z") for r in ROWS], "doc_id long, text string, n_words int, kept boolean, id string")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_exact_copies(docs):
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in ROWS]
    groups = collections.defaultdict(list)
    for (i, _), t in zip(ROWS, norm):
        groups[t].append(i)
    keep = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = [(i, keep[t], len(groups[t]), i == keep[t], hashlib.sha256(t.encode()).hexdigest()) for (i, _), t in zip(ROWS, norm)]
    assert rows_of(exact_copies(docs, all_digests=True)) == sorted(expected, key=str)
    partly = exact_copies(docs).collect()
    assert all((r.text_sha256 is not None) or r.group_size == 1 for r in partly)


@pytest.mark.parametrize("shingle,percent", [(3, 85), (5, 80)])
def test_near_copies(docs, shingle, percent):
    sets = []
    for _, text in ROWS:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[j : j + shingle]) for j in range(max(1, len(w) - shingle + 1))} if w else set())
    group = list(range(len(ROWS)))
    for a in range(len(ROWS)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    first = {g: min((ROWS[a][0] for a in range(len(ROWS)) if group[a] == g and ROWS[a][0] is not None), default=None) for g in group}
    expected = [(ROWS[a][0], len(sets[a]), first[group[a]], ROWS[a][0] == first[group[a]]) for a in range(len(ROWS))]
    assert rows_of(near_copies(docs, shingle=shingle, percent=percent)) == sorted(expected, key=str)


@pytest.mark.parametrize("union,percent", [(5, 80), (7, 85)])
def test_short_texts_share_a_band(union, percent):
    shape = band_shape(percent)
    turns, random = _turns(shape[0] * shape[1]), np.random.default_rng(1)
    sets = random.integers(0, 2**63, (5000, union)).astype(np.uint64)
    assert all((band_keys(s, *shape, turns) == band_keys(s[1:], *shape, turns)).any() for s in sets)


def test_links_within_a_large_group(spark):
    """Sixty pairs right at the threshold, whose words all occur in many other texts."""
    random, texts = np.random.default_rng(1), []
    for _ in range(60):
        changed = random.permutation(40)[:14]
        texts += [{f"{'b' if i in own else 'a'}{i}" for i in range(100)} for own in (changed[:10], np.r_[changed[:6], changed[10:]])]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(texts[a] & texts[b]) >= 85 * len(texts[a] | texts[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(sorted(t))) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.component_id for r in near_copies(docs, shingle=1, percent=85).orderBy("doc_id").collect()] == group


def test_one_near_copy_stays(docs):
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert 1 in ids and not {2, 3, 7} & set(ids)
    assert ids.count(11) == 1 and ids.count(10) == 2


def test_near_copies_without_own_id(spark):
    # Texts made up for this test; ids are missing or repeated.
    rows = [(1, LONG), (None, LONG + " end"), (None, "a clean text without an id"), (2, LONG + " stop"), (2, "another clean text")]
    left = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert rows_of(left) == sorted([rows[0], rows[2], rows[4]], key=str)


@pytest.mark.parametrize("window", [35, 5])
def test_remove_repeats(docs, window):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in ROWS]
    seen = collections.Counter(tuple(w[j : j + window]) for w in texts for j in range(len(w) - window + 1))
    expected = []
    for (i, _), w in zip(ROWS, texts):
        gone = {k for j in range(len(w) - window + 1) if seen[tuple(w[j : j + window])] > 1 for k in range(j, j + window)}
        expected.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    assert rows_of(remove_repeats(docs, window)) == sorted(expected, key=str)


def test_benchmark_matches(spark, docs):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, " ".join(LONG.split()[100:130]).upper()), (2, "ONE, two!"), (3, None), (4, "..."), (5, "la"), (5, "la"), (6, "never seen anywhere " * 5)]
    windows = collections.defaultdict(set)
    for i, text in items:
        w = words.findall((text or "").translate(LOWER))
        n = min(10, len(w))
        for j in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[j : j + n])].add(i)
    expected = []
    for i, text in ROWS:
        w = words.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for n in {len(x) for x in windows}:
            for j in range(len(w) - n + 1):
                if own := windows.get(tuple(w[j : j + n])):
                    hit.update(range(j, j + n))
                    found |= own
        expected.append((i, len(w), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_matches(docs, benchmark)
    items_of = lambda r: sorted({m["item"] for m in r.matches})
    covered = got.select("doc_id", "n_words", "matches", words_covered(got.matches).alias("n")).collect()
    assert sorted([(r.doc_id, r.n_words, r.n, items_of(r)) for r in covered], key=str) == sorted(expected, key=str)
    clean = decontaminate(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {4, 5, 10, 11, None, 12}  # one row of 10 is clean
    assert benchmark_matches(docs.limit(0), benchmark.limit(0)).count() == 0


def test_licenses(spark):
    texts = ["Released under the MIT License.", "licensed under CC BY-NC 4.0", "x All rights\nreserved. y all rights reserved", "rights reserved all", None, ""]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    labels = {r.doc_id: sorted((p.label, p.word) for p in r.places) for r in found}
    assert labels == {0: [("mit", 3)], 1: [("cc-by", 2), ("cc-by-nc", 2)], 2: [("reserved", 1), ("reserved", 5)], 3: [], 4: [], 5: []}


def test_base_notices_equal_brute_force(spark, docs):
    # Texts made up for this test: every phrase at edges, in runs, cut short and across rows.
    parts = ["cc by", "CC-BY-NC", "general public license", "lesser General Public License", "all rights reserved", "all rights", "license", "x", "é", "by cc"]
    draw = random.Random(3)
    texts = [" ".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(300)] + [t for _, t in ROWS]
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    expected = []
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        expected.append((i, len(w), sorted((at, label) for label, p in phrases.items() for at in range(len(w)) if w[at : at + len(p)] == p)))
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, sorted((p.word, p.label) for p in r.places if p.base)) for r in found) == expected


def test_edited_notices(spark):
    """Words added, left out or changed around the phrase lower the share, but the notice is found."""
    texts = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction",
        "Permission is hereby granted, free of charge, to every person or firm obtaining one copy of this software and all associated files, to deal in it without any restriction",
        "Permission is hereby granted, free of charge, for visitors to park here",
        "Permission is granted, free of charge, to any person obtaining a copy of this software",
    ]
    found = {r.doc_id: r.places for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    shares = [[p.share for p in found[i]] for i in range(4)]
    assert shares[3] == [] and shares[0][0] > shares[1][0] >= LEAST_SHARE > shares[2][0]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for operator in (exact_copies, near_copies, remove_repeats, scan_licenses):
        assert operator(none).count() == 0


def test_columns_may_be_called_like_the_stages_own(spark):
    # Rows made up for this test.
    docs = spark.createDataFrame([(1, LONG, 1, 2), (2, LONG + " x", 1, 2), (3, "a b c d e f g h i j k", 1, 2)], "doc_id long, text string, row int, hit int")
    assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == [1, 3]
    items = spark.createDataFrame([("q", "b c d e f g h i j k")], "item_id string, text string")
    assert sorted(r.doc_id for r in decontaminate(docs, items).collect()) == [1, 2]


def test_benchmark_in_a_text_of_one_word(spark):
    """Every pair of a place in the text and one in the item matches; they aren't listed."""
    docs = spark.createDataFrame([(1, "la " * 200_000), (2, "x " + "la " * 12 + "y")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "la " * 400), ("b", "x " + "la " * 9 + "z"), ("c", "x " + "la " * 9 + "la")], "item_id string, text string")
    found = benchmark_matches(docs, items).select("doc_id", words_covered(F.col("matches")).alias("n"), F.array_sort(F.array_distinct("matches.item")).alias("items"))
    assert sorted(map(tuple, found.collect())) == [(1, 200_000, ["a", "c"]), (2, 13, ["a", "b", "c"])]
