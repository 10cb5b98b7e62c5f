"""Alerts on network connections: a detector learnt from past records scores new ones as they arrive.

New records come as comma-separated text lines. A record is scored by itself, and alerts go
to Spark's file sink, which records each finished batch; so the alerts are the same however
the lines are cut into files and batches, and a restart neither loses nor repeats any.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans import connections as cn
from tessera.sources.files import save_table

#: Rows whose distances to all centres are computed at once.
BLOCK = 2000
_SCORED = "conn_id long, cluster int, sq_distance double, label string, unreadable string"


class Detector(NamedTuple):
    """What normal records look like, learnt from history alone.

    ``categories`` has the values with an indicator of their own for each text column,
    ``deviations`` what each feature is divided by, and ``threshold`` the squared distance
    to the nearest of ``centres`` from which on a record raises an alert.
    """

    categories: dict[str, list[str]]
    deviations: list[float]
    centres: list[list[float]]
    threshold: float | None


def _features(batch: pa.RecordBatch, detector: Detector) -> np.ndarray:
    columns = [batch.column(c).to_numpy(False).astype(float) for c in cn.NUMERIC]
    for name, values in detector.categories.items():
        columns += [pc.fill_null(pc.equal(batch.column(name), value), False).to_numpy(False).astype(float) for value in values]
    spread = np.array(detector.deviations)
    return np.column_stack(columns) * np.divide(1, spread, out=np.zeros_like(spread), where=spread > 0)


def score(records: DataFrame, detector: Detector) -> DataFrame:
    """Nearest centre of each record, ties to the lower number, and squared distance to it.

    A category unknown to the detector has no indicator. Lines that hold no record
    (``unreadable`` is set) keep their text and have no score. ``records`` may be a stream.
    """
    centres = np.array(detector.centres)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                x = _features(part, detector)
                best, distance = np.zeros(len(x), np.int32), np.full(len(x), np.inf)
                for i, centre in enumerate(centres):
                    d = ((x - centre) ** 2).sum(axis=1)
                    closer = d < distance
                    best[closer], distance[closer] = i, d[closer]
                bad = part.column("unreadable").is_valid().to_numpy(False)
                yield pa.RecordBatch.from_arrays([part.column("conn_id"), pa.array(best, mask=bad), pa.array(distance, mask=bad), part.column(cn.LABEL), part.column("unreadable")],
                                                 ["conn_id", "cluster", "sq_distance", "label", "unreadable"])

    if "unreadable" not in records.columns:
        records = records.withColumn("unreadable", F.lit(None).cast("string"))
    return records.select("conn_id", *cn.NUMERIC, *cn.CATEGORICAL, cn.LABEL, "unreadable").mapInArrow(nearest, _SCORED)


def learn_detector(history: DataFrame, folder: str) -> Detector:
    """Fit features and centres to past records and save the detector in ``folder``.

    The threshold is the ``ANOMALY_RANK``-th largest distance among them, or the smallest if
    there are fewer.
    """
    features = cn.feature_pipeline().fit(history)
    indexers = features.stages[: len(cn.CATEGORICAL)]
    scaled = features.transform(history).select("features").cache()
    centres = cn.fit_kmeans(scaled, cn.CHOSEN_K).clusterCenters()
    scaled.unpersist()
    detector = Detector({c: list(x.labels[:-1]) for c, x in zip(cn.CATEGORICAL, indexers)}, features.stages[-1].std.tolist(), [c.tolist() for c in centres], None)
    farthest = score(history, detector).orderBy(F.desc("sq_distance")).limit(cn.ANOMALY_RANK)
    detector = detector._replace(threshold=farthest.agg(F.min("sq_distance")).first()[0])
    schema = "categories map<string, array<string>>, deviations array<double>, centres array<array<double>>, threshold double"
    save_table(history.sparkSession.createDataFrame([tuple(detector)], schema), folder, mode="errorifexists")
    return detector


def load_detector(spark: SparkSession, folder: str) -> Detector:
    saved = spark.read.parquet(folder).first()
    return Detector({c: saved.categories[c] for c in cn.CATEGORICAL}, saved.deviations, saved.centres, saved.threshold)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Connection records from comma-separated lines in table order.

    A line with a missing or unreadable number, or with more or fewer fields, stays as
    ``unreadable`` text.
    """
    schema = cn.CONNECTION_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ").replace(",", ", ")
    parsed = lines.select("value", F.from_csv("value", f"{schema}, bad string", {"columnNameOfCorruptRecord": "bad"}).alias("r"))
    whole = F.col("r.bad").isNull()
    for c in ["conn_id", *cn.NUMERIC]:
        whole &= F.col(f"r.{c}").isNotNull()
    return parsed.select(*[F.when(whole, F.col(f"r.{f.name}")).alias(f.name) for f in cn.CONNECTION_SCHEMA], F.when(~whole, F.col("value")).alias("unreadable"))


def watch(spark: SparkSession, lines: str, detector: str, out: str, available_now: bool = False, files_at_once: int | None = None) -> StreamingQuery:
    """Start scoring the text files that arrive in the folder ``lines`` with a saved detector.

    Alerts and unreadable lines go to ``out``/alerts. Started again with the same ``out``, it
    goes on where it stopped.
    """
    model = load_detector(spark, detector)
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    scored = score(parse_lines(reader.text(lines)), model)
    far = scored.filter((F.col("sq_distance") >= F.lit(model.threshold)) | F.col("unreadable").isNotNull())
    writer = far.writeStream.format("parquet").option("path", f"{out}/alerts").option("checkpointLocation", f"{out}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The records that raised an alert so far."""
    return spark.read.schema(_SCORED).parquet(f"{out}/alerts").filter("unreadable IS NULL").drop("unreadable")


def read_unreadable(spark: SparkSession, out: str) -> DataFrame:
    """The lines that held no record."""
    return spark.read.schema(_SCORED).parquet(f"{out}/alerts").filter("unreadable IS NOT NULL").select("unreadable")
