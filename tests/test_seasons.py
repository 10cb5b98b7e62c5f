import pytest


def test_nearest_neighbours_with_large_tie_group(spark):
    # Made-up vectors: eight identical ones and a spread of distinct ones.
    from tessera.operators import similarity
    import random
    rnd = random.Random(3)
    rows = [("g", f"same{i}", [1.0, 1.0]) for i in range(8)]
    rows += [("g", f"p{i:02d}", [rnd.uniform(-5, 5), rnd.uniform(-5, 5)]) for i in range(40)]
    df = spark.createDataFrame(rows, "grp string, id string, v array<double>")
    got = {(r.id, r.rank): (r.other, round(r.sq_distance, 9)) for r in
           similarity.nearest_neighbours(df, "grp", "id", "v", 5).collect()}
    for _, pid, v in rows:
        others = sorted(((sum((a - b) ** 2 for a, b in zip(v, w)), oid) for _, oid, w in rows if oid != pid))
        for rank, (d, oid) in enumerate(others[:5], start=1):
            assert got[(pid, rank)] == (oid, round(d, 9))


def test_one_large_group_needs_few_comparisons(spark):
    """20,000 made-up vectors around 200 centres: exact neighbours from a small part of all pairs."""
    import numpy as np
    from pyspark.sql import functions as F
    from tessera.operators import similarity
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(200, 12))[draw.integers(0, 200, 20_000)] * 10 + draw.normal(size=(20_000, 12))
    df = spark.createDataFrame([("g", i, v) for i, v in enumerate(vectors.tolist())], "grp string, id long, v array<double>").cache()
    found = {}
    for r in similarity.nearest_neighbours(df, "grp", "id", "v", 5).filter("id % 200 = 0").collect():
        found.setdefault(r.id, {})[r.rank] = r.other
    for i in range(0, 20_000, 200):
        distance = ((vectors - vectors[i]) ** 2).sum(1)
        distance[i] = np.inf
        assert [found[i][rank] for rank in range(1, 6)] == np.argsort(distance)[:5].tolist()
    blocks = similarity.index_blocks(df.select(F.col("grp").alias("g"), "id", "v", F.lit(True).alias("asks")), 5)
    assert similarity.near_blocks(blocks).count() < 0.7 * blocks.count() ** 2
    rows, compared = blocks.collect(), 0
    for a in rows:
        to_pivots, reach = np.frombuffer(a.to_pivots).reshape(len(a.ids), -1), np.frombuffer(a.reaches)
        compared += sum(len(similarity.asking_rows(to_pivots, reach, np.array(b.low), np.array(b.high))) * len(b.ids) for b in rows)
    assert compared < 0.1 * len(vectors) ** 2
    df.unpersist()


def test_vectors_move_once_per_stretch(spark):
    """Made-up vectors: four times the rows get as many stretches, so what is moved grows with the rows only."""
    import numpy as np
    from tessera.operators import similarity
    vectors = np.random.default_rng(6).normal(size=(16_000, 3)).tolist()
    counts = []
    for n in (4000, 16_000):
        df = spark.createDataFrame([("g", i, v, True) for i, v in enumerate(vectors[:n])] + [("small", 1, [0.0], True)], "g string, id long, v array<double>, asks boolean")
        blocks = similarity.index_blocks(df, 5)
        dealt = similarity.stretches(blocks, 10)
        assert dealt.select("block").distinct().count() == dealt.count() == blocks.count()
        counts.append(dealt.select("g", "stretch").distinct().count())
    assert counts == [11, 11]
