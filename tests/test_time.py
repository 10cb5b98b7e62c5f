import datetime

from tessera.functions.time import parse_datetime


def test_seconds_beyond_59_are_no_time(spark):
    rows = spark.createDataFrame([(1, "2024-01-02 10:00:59"), (2, "2024-01-02 10:00:60"), (3, "2024-02-30 10:00:00")], "k int, t string")
    got = {r.k: r.t for r in rows.select("k", parse_datetime(rows.t).alias("t")).collect()}
    assert got == {1: datetime.datetime(2024, 1, 2, 10, 0, 59), 2: None, 3: None}


def test_other_forms_are_no_time(spark):
    # Made-up texts, most of which a plain cast would take.
    texts = ["2024-1-02 10:00:00", "2024-01-02T10:00:00", "2024-01-02 10:00:00.5", "2024-01-02 10:00:00Z", " 2024-01-02 10:00:00",
             "2024-01-02 10:00:5 ", "2024-01-02", "2024/01/02 10:00", "2024-01-02 24:00:00", "2023-02-29 10:00:00", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.t for r in rows.select(parse_datetime(rows.t).alias("t")).collect()] == [None] * len(texts)
