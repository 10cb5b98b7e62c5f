"""Telemetry stream: parse sensor messages, quarantine bad ones, drop re-deliveries, attach
sensor names, pivot into 30-second buckets per well and score each bucket row.

The stream is stateless: every micro-batch is reduced and written to keyed
stores partitioned by event hour and batch id, and the current value of a
key is resolved on read (the earliest delivery of a reading wins; the
latest computation of a bucket wins). A replayed batch overwrites its own
partitions, so a restart from the checkpoint neither loses nor repeats
messages, and buckets split across micro-batches or restarts are recomputed
from every reading stored for them. Results therefore equal the same job
run as one batch over all messages.

Each micro-batch adds small files to every hour it touches. ``merge_stores``
rewrites finished batches into few large files; a manifest tells readers which
merges count and from which batch on the small files do.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.time import parse_datetime
from tessera.session import bounded_broadcast, run_dir
from tessera.sources.files import path_exists, read_table

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])
PAYLOAD_SCHEMA = "array<struct<record_time: string, tag_id: bigint, value: string, well_id: bigint>>"
KEYS = ["well_id", "tag_id", "record_time"]
# The same keys with the bucket of the time: rows dealt out by well and bucket stay where they are.
BUCKET_KEYS = ["well_id", "bucket", "tag_id", "record_time"]
BUCKET_SECONDS = 30
TRIGGER = "30 seconds"
# Old files in the message folder still count: the stream must see the whole log.
MAX_FILE_AGE = "36500d"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode each JSON payload; ``bad`` marks messages that cannot be used.

    A message is bad if it is not valid JSON, lacks a time, tag or well, or
    its time does not parse. A null or "NaN" value is kept as NULL.
    """
    # As the only element of a list, an object with more text behind it is not valid.
    listed = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), PAYLOAD_SCHEMA)
    # The list is a column of its own, so that each payload is decoded once.
    parsed = messages.withColumn("_list", listed).withColumn("_j", F.when(F.size("_list") == 1, F.col("_list")[0]))
    t = parse_datetime(F.col("_j.record_time"))
    v = F.col("_j.value").try_cast("double")
    parsed = parsed.withColumns({
        "p_well_id": F.col("_j.well_id"), "p_tag_id": F.col("_j.tag_id"), "p_record_time": t,
        "p_value": F.when(~F.isnan(v), v),
    })
    bad = F.col("p_well_id").isNull() | F.col("p_tag_id").isNull() | F.col("p_record_time").isNull()
    return parsed.withColumn("bad", bad).drop("_list", "_j")


def earliest_delivery(good: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per reading key: the delivery with the smallest (partition, offset)."""
    order = F.struct("kafka_partition", "kafka_offset")
    best = good.groupBy(*keys).agg(F.min_by(F.struct("value", "kafka_partition", "kafka_offset"), order).alias("_b"))
    return best.select(*keys, "_b.value", "_b.kafka_partition", "_b.kafka_offset")


def bucket_time(ts: str = "record_time", seconds: int = BUCKET_SECONDS) -> F.Column:
    """Nearest multiple of ``seconds`` of the day (halves go up): seconds 15..44 of a minute map to :30.

    Computed on the wall-clock fields of the zone-less time, so the session
    time zone plays no part.
    """
    t = F.col(ts)
    of_day = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    snapped = F.floor((of_day + seconds / 2) / seconds) * seconds
    midnight = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.lit(0), F.lit(0), F.lit(0))
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), snapped.cast("decimal(18,6)"))


def _hour(col: str) -> F.Column:
    return F.date_format(F.col(col), "yyyy-MM-dd-HH")


def enrich(readings: DataFrame, tags: DataFrame) -> DataFrame:
    """Attach sensor names; readings of unknown tags drop out."""
    names = tags.select(F.col("tag_id").cast("long").alias("tag_id"), "sensor_name")
    return readings.join(F.broadcast(names), "tag_id")


def resolve_readings(store: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Current content of the reading store: earliest delivery per key across batches."""
    order = F.struct("kafka_partition", "kafka_offset")
    best = store.groupBy(*keys).agg(F.min_by(F.struct("value", "sensor_name"), order).alias("_b"))
    return best.select("well_id", "tag_id", "_b.sensor_name", "record_time", "_b.value", *[k for k in keys if k not in KEYS])


def wide_buckets(readings: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per (well, bucket time), one mean per sensor (NULL if none)."""
    staged = readings if "bucket" in readings.columns else readings.withColumn("bucket", bucket_time())
    wide = staged.groupBy("well_id", "bucket").pivot("sensor_name", list(names)).agg(F.avg("value"))
    return wide.select("well_id", F.col("bucket").alias("record_time"),
                       *[F.col(f"`{n}`").cast("double").alias(n) for n in names])


def resolve_latest(store: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Latest computation per key across batches (largest batch id wins)."""
    best = store.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.`{c}`").alias(c) for c in cols])


def score_rows(model: PipelineModel, wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """Predicted maintenance type and its probability; missing sensors count as 0, as in training."""
    scored = model.transform(wide.na.fill(0.0, list(names)))
    return scored.select("well_id", "record_time", "predicted_type",
                         F.array_max(vector_to_array("probability")).alias("probability"))


@dataclass
class Stores:
    """Folders of one stream's keyed outputs and its checkpoint."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"

    @property
    def wide(self) -> str:
        return f"{self.root}/wide"

    @property
    def scored(self) -> str:
        return f"{self.root}/scored"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite this batch's partitions only, so a replayed batch replaces itself."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch_id").parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def _merges(spark: SparkSession, path: str) -> tuple[list[str], int]:
    """Names of a store's finished merges, and the last batch that they hold (-1: none)."""
    manifest = f"{path}_manifest"
    if not path_exists(spark, manifest):
        return [], -1
    rows = spark.read.schema("merge string, last_batch int").parquet(manifest).collect()
    return [r.merge for r in rows], max((r.last_batch for r in rows), default=-1)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a keyed store: merged files, and the small files of later batches."""
    merges, last = _merges(spark, path)
    small = spark.read.parquet(path).filter(F.col("batch_id") > last)
    if not merges:
        return small
    folders = [f"{path}_merged/merge={m}" for m in merges]
    return small.unionByName(spark.read.option("basePath", f"{path}_merged").parquet(*folders).drop("merge"))


def _merge(spark: SparkSession, path: str, keys: Sequence[str], best: F.Column) -> None:
    """Merge the batches since the last merge, keeping the row with the largest ``best`` of each key.

    The newest batch stays out, since a restart may write it again. The manifest gets its
    line after all files are written, so a merge that was cut short is never read.
    """
    if not path_exists(spark, path):
        return
    _, done = _merges(spark, path)
    small = spark.read.parquet(path).filter(F.col("batch_id") > done)
    newest = small.agg(F.max("batch_id")).first()[0]
    rows = small.filter(F.col("batch_id") < newest) if newest is not None else small
    last = rows.agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    rest = [c for c in rows.columns if c not in keys]
    kept = rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in rest]), best).alias("_b"))
    kept = kept.select(*keys, *[F.col(f"_b.`{c}`").alias(c) for c in rest])
    name = f"m{uuid.uuid4().hex}"
    # Rebalancing gives each hour few files, yet splits an hour that is too large for one.
    kept.hint("rebalance", "hour").write.partitionBy("hour").parquet(f"{path}_merged/merge={name}")
    line = spark.createDataFrame([(name, last)], "merge string, last_batch int").coalesce(1)
    line.write.mode("append").parquet(f"{path}_manifest")


def merge_stores(spark: SparkSession, stores: Stores) -> None:
    """Merge the small files of all keyed stores; run it from one place, beside the stream or between runs.

    The small files stay where they are: a reader may still hold them. They can be removed
    once no reader is older than the merge.
    """
    _merge(spark, stores.readings, KEYS, F.struct(-F.col("kafka_partition"), -F.col("kafka_offset")))
    for path in (stores.wide, stores.scored):
        _merge(spark, path, ["well_id", "record_time"], F.col("batch_id"))


class TelemetryJob:
    """The streaming job: messages -> quarantine + reading store [-> bucket store [-> scores]]."""

    def __init__(self, spark: SparkSession, tags: DataFrame, names: Sequence[str], stores: Stores,
                 wide: bool = False, model: PipelineModel | None = None):
        self.spark = spark
        self.tags = tags.select(F.col("tag_id").cast("long").alias("tag_id"), "sensor_name").cache()
        self.names = list(names)
        self.stores = stores
        self.wide = wide or model is not None
        self.model = model

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # Only the quarantine needs the text of a message.
        parsed = parse_messages(batch).withColumn("value", F.when(F.col("bad"), F.col("value"))).cache()
        try:
            bad = parsed.filter("bad").select(*MESSAGE_SCHEMA.fieldNames()).withColumn(
                "hour", F.date_format("kafka_ts", "yyyy-MM-dd-HH"))
            _write_batch(bad, self.stores.quarantine, batch_id)
            good = parsed.filter(~F.col("bad")).select(
                F.col("p_well_id").alias("well_id"), F.col("p_tag_id").alias("tag_id"),
                F.col("p_record_time").alias("record_time"), F.col("p_value").alias("value"),
                "kafka_partition", "kafka_offset")
            # One shuffle serves the re-deliveries here and the buckets below.
            dealt = good.withColumn("bucket", bucket_time()).repartition("well_id", "bucket")
            reduced = enrich(earliest_delivery(dealt, BUCKET_KEYS), self.tags)
            reduced = reduced.withColumn("hour", _hour("record_time")).cache()
            _write_batch(reduced.drop("bucket"), self.stores.readings, batch_id)
            if self.wide:
                self._update_buckets(reduced, batch_id)
            reduced.unpersist()
        finally:
            parsed.unpersist()

    def _update_buckets(self, reduced: DataFrame, batch_id: int) -> None:
        touched = reduced.select("well_id", "bucket").distinct()
        # A bucket holds readings from half a bucket before to half a bucket after its time,
        # which may lie in the neighbouring hour's partition of the store.
        half = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(BUCKET_SECONDS / 2).cast("decimal(18,6)"))
        edges = touched.select(F.explode(F.array(
            F.date_format(F.col("bucket") - half, "yyyy-MM-dd-HH"),
            F.date_format(F.col("bucket") + half, "yyyy-MM-dd-HH"))).alias("h")).distinct()
        hours = sorted(r[0] for r in edges.collect())
        store = read_store(self.spark, self.stores.readings).filter(F.col("hour").isin(*hours))
        others = store.filter(F.col("batch_id") != batch_id).withColumn("bucket", bucket_time())
        # Of this batch the readings are at hand; only those of other batches come from the store.
        current = reduced
        if not others.isEmpty():
            others = others.join(bounded_broadcast(touched), ["well_id", "bucket"], "left_semi")
            current = reduced.unionByName(others.select(*reduced.columns)).repartition("well_id", "bucket")
        rows = wide_buckets(resolve_readings(current, BUCKET_KEYS), self.names).withColumn("hour", _hour("record_time")).cache()
        _write_batch(rows, self.stores.wide, batch_id)
        if self.model is not None:
            scored = score_rows(self.model, rows.drop("hour"), self.names).withColumn("hour", _hour("record_time"))
            _write_batch(scored, self.stores.scored, batch_id)
        rows.unpersist()

    def start(self, source_glob: str, available_now: bool = False, max_files_per_trigger: int | None = None):
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(source_glob)
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.stores.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=TRIGGER)
        return writer.start()


def read_enriched(spark: SparkSession, stores: Stores) -> DataFrame:
    if not _exists(spark, stores.readings):
        return spark.createDataFrame([], "well_id long, tag_id long, sensor_name string, record_time timestamp_ntz, value double")
    return resolve_readings(read_store(spark, stores.readings))


def read_wide(spark: SparkSession, stores: Stores, names: Sequence[str]) -> DataFrame:
    return resolve_latest(read_store(spark, stores.wide), ["well_id", "record_time"], list(names))


def read_scored(spark: SparkSession, stores: Stores) -> DataFrame:
    return resolve_latest(read_store(spark, stores.scored), ["well_id", "record_time"],
                          ["predicted_type", "probability"])


def batch_wide(messages: DataFrame, tags: DataFrame, names: Sequence[str]) -> DataFrame:
    """Bucket rows computed as one batch over a message table."""
    return wide_buckets(batch_enriched(messages, tags), names)


def batch_enriched(messages: DataFrame, tags: DataFrame) -> DataFrame:
    """The same result computed as one batch over a message table."""
    parsed = parse_messages(messages)
    good = parsed.filter(~F.col("bad")).select(
        F.col("p_well_id").alias("well_id"), F.col("p_tag_id").alias("tag_id"),
        F.col("p_record_time").alias("record_time"), F.col("p_value").alias("value"), "kafka_partition", "kafka_offset")
    e = enrich(earliest_delivery(good), tags)
    return e.select("well_id", "tag_id", "sensor_name", "record_time", "value")


def _source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/sensor_messages*.parquet"


def _run(job: TelemetryJob, source: str) -> None:
    query = job.start(source, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tag_map")


def _names(spark: SparkSession, data_dir: str) -> list[str]:
    return [r[0] for r in _tags(spark, data_dir).orderBy("tag_id").select("sensor_name").collect()]


def telemetry_stream_enrich(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the message log once through the enrich job and return the resolved readings."""
    stores = Stores(root or run_dir(spark, "telemetry"))
    _run(TelemetryJob(spark, _tags(spark, data_dir), _names(spark, data_dir), stores), _source(data_dir))
    return read_enriched(spark, stores)


def telemetry_stream_wide(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the message log into 30-second bucket rows per well and return the keyed table."""
    stores = Stores(root or run_dir(spark, "telemetry"))
    names = _names(spark, data_dir)
    _run(TelemetryJob(spark, _tags(spark, data_dir), names, stores, wide=True), _source(data_dir))
    return read_wide(spark, stores, names)


def telemetry_stream_scoring(spark: SparkSession, data_dir: str, root: str | None = None,
                             model_path: str | None = None) -> DataFrame:
    """Score every streamed bucket row with the saved maintenance classifier (loaded once)."""
    stores = Stores(root or run_dir(spark, "telemetry"))
    if model_path is None:
        from tessera.plans import maintenance
        model_dir = f"{stores.root}/models"
        maintenance.train_type_classifier(spark, data_dir, model_dir)
        model_path = f"{model_dir}/type_classifier"
    model = PipelineModel.load(model_path)
    names = _names(spark, data_dir)
    _run(TelemetryJob(spark, _tags(spark, data_dir), names, stores, model=model), _source(data_dir))
    return read_scored(spark, stores)
