"""Hard negatives, against scores of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import negatives
from tessera.llm.negatives import mine_negatives


def expected(rows, anchors):
    kept = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            kept[i] = min(kept.get(i, (label, vector)), (label, vector))
    whole = {i: [math.floor(256 * x) for x in v] for i, (_, v) in kept.items()}
    out = []
    for a in filter(anchors, kept):
        score = lambda i: sum(x * y for x, y in zip(whole[a], whole[i]))
        order = sorted((-score(i), i) for i in kept if i != a)
        own = [(i, -s) for s, i in order if kept[i][0] == kept[a][0]][:5]
        for positive, p in own:
            near = [(i, -s) for s, i in order if kept[i][0] != kept[a][0] and 80 * p <= -100 * s <= 100 * p][:5]
            out += [(a, positive, rank, i, p, s) for rank, (i, s) in enumerate(near, 1)]
    return sorted(out)


def test_negatives_equal_scores_of_all_pairs(spark, monkeypatch):
    # Vectors made up for this test: a hot label, equal vectors, ties and odd rows.
    pick = np.random.default_rng(2)
    rows = [(int(i), (pick.integers(-3, 6, 4) / 8).tolist(), "hot" if pick.random() < 0.4 else f"l{pick.integers(4)}") for i in range(-200, 400)]
    rows += [(1000 + i, [0.5, 0.25, 0.5, 0.5], "hot" if i % 2 else "l1") for i in range(40)]
    rows += [(5, [9.0] * 4, "a"), (None, [9.0] * 4, "a"), (2001, None, "a"), (2002, [9.0, None], "a"), (2003, [float("nan")], "a"), (2004, [float("inf")], "a"),
             (2005, [1.0], None), (2000, [], "hot"), (2010, [0.9], "l1"), (2020, [0.9] * 6, "hot"), (2030, [0.9] * 6, "alone")]
    df = spark.createDataFrame([(*r, 7, "x") for r in rows], "vec_id long, embedding array<double>, label string, id int, part string")
    monkeypatch.setattr(negatives, "SCORES", 1000)
    result = mine_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, result.collect())) == expected(rows, lambda i: i % 10 == 0)
    assert mine_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
