import os

import pytest
from pyspark.sql import functions as F

from tessera.streaming import telemetry as tm


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def split_log(spark, tmp_path_factory):
    """The sf0.01 message log cut into four files by arrival, to drive several micro-batches."""
    from tests.conftest import data_root
    src = os.path.join(data_root(), "sf0.01", "sensor_messages.parquet")
    msgs = spark.read.parquet(src)
    folder = str(tmp_path_factory.mktemp("log"))
    ranked = msgs.withColumn("_q", F.ntile(4).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("kafka_ts", "kafka_partition", "kafka_offset")))
    for q in range(1, 5):
        ranked.filter(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(os.path.join(folder, f"part{q}"))
    return msgs, folder


def test_parse_rules(spark):
    # Made-up message payloads: valid, null and NaN values, reordered keys, cut-off and missing fields.
    rows = [
        (0, 1, '{"record_time": "2026-12-31 06:00:00", "tag_id": 101, "value": 1.5, "well_id": 7}'),
        (0, 2, '{"well_id": 7, "value": null, "tag_id": 102, "record_time": "2026-12-31 06:00:01", "unit": "x"}'),
        (0, 3, '{"record_time": "2026-12-31 06:00:02", "tag_id": 103, "value": "NaN", "well_id": 7}'),
        (0, 4, '{"record_time": "2026-12-31 06:00:0'),
        (0, 5, '{"tag_id": 103, "value": 1.0, "well_id": 7}'),
        (0, 6, '{"record_time": "2026/12/31 06:00", "tag_id": 103, "value": 1.0, "well_id": 7}'),
        (0, 7, '{"record_time": "2026-12-31 06:00:00", "tag_id": 101, "value": 1.5, "well_id": 7} junk'),
        (0, 8, '{"record_time": "2026-12-31 06:00:00", "tag_id": 101, "value": 1.5, "well_id": 7}}'),
    ]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value string")
    out = {r.kafka_offset: r for r in tm.parse_messages(df).collect()}
    assert [out[i].bad for i in range(1, 9)] == [False, False, False, True, True, True, True, True]
    assert out[1].p_value == 1.5 and out[2].p_value is None and out[3].p_value is None


def test_payloads_are_decoded_once(spark, capsys):
    df = spark.createDataFrame([(0, 1, "{}")], "kafka_partition int, kafka_offset long, value string")
    tm.parse_messages(df).explain()
    assert capsys.readouterr().out.count("from_json(") == 1


def test_bucket_rounding(spark):
    df = spark.createDataFrame([(s,) for s in ["2026-12-31 06:00:14", "2026-12-31 06:00:15", "2026-12-31 06:00:44",
                                               "2026-12-31 06:00:45", "2026-12-31 23:59:50"]], "t string")
    df = df.select(F.col("t").cast("timestamp_ntz").alias("record_time"))
    got = [str(r[0]) for r in df.select(tm.bucket_time()).collect()]
    assert got == ["2026-12-31 06:00:00", "2026-12-31 06:00:30", "2026-12-31 06:00:30", "2026-12-31 06:01:00",
                   "2027-01-01 00:00:00"]


@pytest.mark.parametrize("merged", [False, True])
def test_stream_equals_batch_across_batches_and_restart(spark, split_log, scratch, merged):
    msgs, folder = split_log
    tags = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "tag_map.parquet"))
    names = [r[0] for r in tags.orderBy("tag_id").select("sensor_name").collect()]
    stores = tm.Stores(os.path.join(scratch, f"stream_{merged}"))
    # First run sees two files, one per micro-batch, then stops.
    first = tm.TelemetryJob(spark, tags, names, stores, wide=True)
    q = first.start(os.path.join(folder, "part[12]", "*.parquet"), available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    if merged:
        tm.merge_stores(spark, stores)
    # The restart resumes from the checkpoint and sees the rest of the log.
    second = tm.TelemetryJob(spark, tags, names, stores, wide=True)
    q = second.start(os.path.join(folder, "part[1234]", "*.parquet"), available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    if merged:
        tm.merge_stores(spark, stores)
        tm.merge_stores(spark, stores)  # Nothing is left to merge.
        read = tm.read_store(spark, stores.readings)
        assert spark.read.parquet(stores.readings + "_manifest").count() == 2
        files = [df.select(F.input_file_name()).distinct().count() for df in (read, spark.read.parquet(stores.readings))]
        assert files[0] < files[1]
    cols = ["well_id", "tag_id", "sensor_name", "record_time", "value"]
    assert _rows(tm.read_enriched(spark, stores), cols) == _rows(tm.batch_enriched(msgs, tags), cols)
    wcols = ["well_id", "record_time", *names]
    assert _rows(tm.read_wide(spark, stores, names), wcols) == _rows(tm.batch_wide(msgs, tags, names), wcols)
    quarantined = spark.read.parquet(stores.quarantine).count()
    assert quarantined == tm.parse_messages(msgs).filter("bad").count()
