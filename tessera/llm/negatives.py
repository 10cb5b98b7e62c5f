"""Hard negatives for training embedding models: rows of other labels that score almost as high."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.llm.store import stored

#: Positives of an anchor, and negatives for each of them.
POSITIVES, NEGATIVES = 5, 5
#: A negative has at least this share of the positive's score, in hundredths.
CLOSE = 80
#: Vectors that a task holds, and scores that it computes at once.
HELD, SCORES = 100_000, 2_000_000
_KEY = struct.Struct(">QQBQ")
_FOUND = "anchor_id long, id long, score long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """A row of whole numbers for each vector; shorter vectors end in zeros."""
    values, sizes = np.asarray(vectors.flatten(), np.float64), np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.clip(np.floor(256 * values), -(2.0**52), 2.0**52)
    return out


def _positives(scores: np.ndarray, same: np.ndarray, windows: None) -> np.ndarray:
    """The best rows of the anchor's label; rows are in order of their ids."""
    found = np.flatnonzero(same)
    if len(found) > POSITIVES:
        found = found[scores[found] >= np.partition(scores[found], -POSITIVES)[-POSITIVES]]
    return found[np.argsort(-scores[found], kind="stable")][:POSITIVES]


def _negatives(scores: np.ndarray, same: np.ndarray, windows: list[int]) -> np.ndarray:
    """The best rows of other labels within reach of each positive score."""
    lowest = [-(-CLOSE * p // 100) for p in windows]
    found = np.flatnonzero((scores >= min(lowest)) & (scores <= max(windows)) & ~same)
    found = found[np.argsort(-scores[found], kind="stable")]
    falling = -scores[found]
    picked = [found[a : min(b, a + NEGATIVES)] for a, b in ((np.searchsorted(falling, -p), np.searchsorted(falling, -low, "right")) for p, low in zip(windows, lowest))]
    return np.unique(np.concatenate(picked))


def _search(pick: Callable) -> Callable:
    """Score a part of all vectors, which come first, against a stream of anchors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], None
        for batch in batches:
            rows = batch.num_rows - batch.column("anchor").true_count
            if rows:
                part = batch.slice(0, rows)
                parts.append((_matrix(part.column("vector")), part.column("id").to_numpy(), part.column("label").to_numpy()))
            anchors = batch.slice(rows)
            if not anchors.num_rows or not parts:
                continue
            if held is None:
                width = max(p[0].shape[1] for p in parts)
                held = np.vstack([np.pad(p[0], ((0, 0), (0, width - p[0].shape[1]))) for p in parts])
                ids, labels = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
            queries, step = _matrix(anchors.column("vector")), max(1, SCORES // len(held))
            names, kinds, windows = (anchors.column(c).to_pylist() for c in ("id", "label", "windows"))
            width, out = min(held.shape[1], queries.shape[1]), []
            for first in range(0, len(queries), step):
                scores = np.clip(queries[first : first + step, :width] @ held[:, :width].T, -(2.0**62), 2.0**62)
                for at, row in enumerate(scores, first):
                    same = labels == kinds[at]
                    if pick is _positives:
                        same &= ids != names[at]
                    chosen = pick(row, same, windows[at])
                    out.append((np.full(len(chosen), names[at]), ids[chosen], row[chosen].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["anchor_id", "id", "score"])

    return search


def _scored(rows: DataFrame, anchors: DataFrame, parts: int, pick: Callable) -> DataFrame:
    """What ``pick`` takes for each anchor from each part of the rows."""
    everywhere = anchors.withColumn("anchor", F.lit(True)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = rows.withColumn("anchor", F.lit(False)).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    columns = ["part", "anchor", "id", "label", "vector", "windows"]
    both = dealt.withColumn("windows", F.lit(None).cast("array<bigint>")).select(columns).union(everywhere.select(columns))
    return both.repartitionById(parts, "part").sortWithinPartitions("anchor", "id").mapInArrow(_search(pick), _FOUND)


def _key(row: tuple) -> tuple[bytes, None]:
    """A key that sorts by anchor, falling score, positives before negatives, and id."""
    anchor, name, score, negative = row
    return _KEY.pack(anchor + 2**63, 2**63 - score, negative, name + 2**63), None


def _windows(keys: Iterator[tuple[bytes, None]]) -> Iterator[tuple]:
    """Negatives of each positive, from keys in order; only the open windows of one anchor are held."""
    current, opened = None, []
    for key, _ in keys:
        anchor, score, negative, name = _KEY.unpack(key)
        anchor, score, name = anchor - 2**63, 2**63 - score, name - 2**63
        if anchor != current:
            current, opened = anchor, []
        if not negative:
            opened.append([name, score, 0])
            continue
        for window in opened:
            if window[2] < NEGATIVES and 100 * score >= CLOSE * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], name, window[1], score


def mine_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Rows of other labels that score just below the best rows of an anchor's own label.

    A score is the inner product of two vectors whose components x became floor(256 * x).
    Higher scores come first, then smaller ids. Each row where ``anchors`` holds gets its
    first ``POSITIVES`` other rows of the same label, and each of those the first
    ``NEGATIVES`` rows of other labels with at least ``CLOSE`` hundredths of its score, but
    no higher score. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an integer id, a label or a vector, or with a component that is null or
    not finite, take no part. Of rows that share an id, that with the smallest label and
    vector stays. A shorter vector counts as if it ended in zeros. Scores are exact up to
    2**53. Other columns are ignored.

    Vectors are dealt into parts by id, whatever their labels, and every anchor passes by
    every part. Only what may be among the first of a window leaves a part, so one shuffle,
    sorted by (anchor, falling score, id), is enough to read off the negatives of all windows
    while the keys stream by.
    """
    sound = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.filter(sound & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("chosen"))
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"), F.max("chosen").alias("chosen"))
                  .select("id", F.xxhash64("row.label").alias("label"), "row.vector", "chosen"), "vectors")
    session = vectors.sparkSession
    shuffles = int(session.conf.get("spark.sql.shuffle.partitions"))
    parts = max(shuffles, -(-rows.count() // HELD))
    queries, rows = rows.filter("chosen").drop("chosen"), rows.drop("chosen")

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = _scored(rows, queries.withColumn("windows", F.lit(None).cast("array<bigint>")), parts, _positives)
    positives = stored(near.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= POSITIVES).drop("place"), "positives")
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("windows"))
    negatives = _scored(rows, queries.join(windows, "id"), parts, _negatives)

    keys = positives.withColumn("negative", F.lit(0)).union(negatives.withColumn("negative", F.lit(1))).rdd.map(_key)
    ordered = keys.repartitionAndSortWithinPartitions(shuffles, lambda key: zlib.crc32(key[:8]))
    return session.createDataFrame(ordered.mapPartitions(_windows), _RESULT, verifySchema=False)
