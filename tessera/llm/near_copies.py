"""Near-duplicate detection: one-permutation MinHash, banded buckets, star-shaped candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.graph import connected_components
from tessera.llm.store import free_name, stored
from tessera.llm.words import NOT_SPACE, grams, mix, small_batches, spans, words

#: Bins of a signature, and the share of pairs right at the threshold that may share no band.
BINS, MISSED = 256, 1e-5
#: Sets with one rare shingle that a task compares with others at once.
BLOCK = 1000
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words (A-Z lower-cased).

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    for block in words(texts, NOT_SPACE, fold_case=True):
        runs = grams(block.hashes, size)
        for start, end in zip(block.bounds[:-1], block.bounds[1:]):
            if end - start >= size:
                yield np.unique(runs[start : end - size + 1])
            elif end > start:
                yield spans(block.hashes[start:end], np.array([0]), np.array([end - start]))
            else:
                yield np.empty(0, np.uint64)


def _turns(bins: int) -> np.ndarray:
    """When each bin (row) has its turn on the path of an empty bin (column) over all others."""
    seeds = np.arange(1, bins * bins + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return mix(seeds).reshape(bins, bins)


def band_keys(shingles: np.ndarray, bands: int, band_rows: int, turns: np.ndarray) -> np.ndarray:
    """Keys of the bands of one set's signature.

    One hash per shingle deals the set over all bins, each keeping its minimum. An empty
    bin takes the value of the first filled bin on a path that depends on the bin alone
    (optimal densification), so equal sets agree everywhere and similar ones as often as
    they overlap.
    """
    bins = bands * band_rows
    values = mix(shingles ^ np.uint64(0xA0761D6478BD642F))
    order = np.sort(values)
    where = (order >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, where[1:] != where[:-1]])
    signature = np.full(bins, _EMPTY)
    signature[where[first].astype(np.int64)] = order[first]
    filled, empty = np.flatnonzero(signature != _EMPTY), np.flatnonzero(signature == _EMPTY)
    signature[empty] = signature[filled[turns[np.ix_(filled, empty)].argmin(axis=0)]]
    at = np.arange(bands) * band_rows
    return spans(signature, at, at + band_rows) ^ mix(at.astype(np.uint64) + np.uint64(1))


def _fingerprint(shingles: np.ndarray) -> int:
    return int(spans(shingles, np.array([0]), np.array([len(shingles)]))[0].astype(np.int64))


def _signer(size: int, bands: int, band_rows: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = _turns(bands * band_rows)
        for batch in small_batches(batches):
            counts, prints, keys = [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                counts.append(len(shingles))
                prints.append(_fingerprint(shingles) if len(shingles) else None)
                keys.append(band_keys(shingles, bands, band_rows, turns).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(prints, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n", "set", "bands"])

    return sign


def _set_builder(size: int) -> Callable:
    """Only texts that have the set they stand for: rows may repeat an id with another text."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            wanted = batch.column("set").to_pylist()
            sets = [(k, s.tobytes()) for k, s in zip(wanted, shingle_sets(batch.column("text"), size)) if len(s) and _fingerprint(s) == k]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in sets], pa.int64()), pa.array([s for _, s in sets], pa.binary())], ["set", "shingles"])

    return build


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        shared = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                  for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), batch.column("total"), pa.array(shared, pa.int64())],
                                         ["a", "b", "total", "shared"])
    pa.default_memory_pool().release_unused()


def band_shape(percent: int) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that still find the pairs asked for."""
    shapes = [(BINS // rows, rows) for rows in range(1, 33)]
    return next((b, r) for b, r in reversed(shapes) if r == 1 or (1 - (percent / 100) ** r) ** b <= MISSED)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of sets that are similar enough, judged on the full sets."""
    left = sets.select(F.col("set").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set").alias("b"), F.col("shingles").alias("y"))
    total = ((F.length("x") + F.length("y")) / 8).cast("long").alias("total")
    return (pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y", total)
            .mapInArrow(_overlaps, "a long, b long, total long, shared long")
            .filter(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b"))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = [np.frombuffer(x, np.int64) for x in batch.column("shingles").to_pylist()]
        if sets:
            row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            yield pa.RecordBatch.from_arrays(
                [batch.column("set").take(pa.array(row)), batch.column("root").take(pa.array(row)),
                 pa.array(np.array([len(x) for x in sets])[row]), pa.array(np.concatenate(sets))], ["set", "root", "n", "shingle"])


def _open_pairs(members: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components of one bucket that may still link.

    Two components that are to be joined need a pair whose common shingles occur in both of
    them, so only shingles found in several components count. A set of n needs
    ``ceil(n * percent / 100)`` of these, and one of the rarest of them must be common to
    the pair. Sets that differ from all others in too many words need no comparison.

    All sets with a rare shingle are compared, in blocks. At the first shingle that a pair
    has in common, in order of rarity, both sets must have enough shingles left (``rest``)
    for the overlap asked for; this rules out most pairs before their sets are read.
    """
    labelled = members.join(roots, F.col("set") == F.col("node"), "left").select("key", "set", F.coalesce("root", "set").alias("root"))
    mixed = labelled.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo != hi")
    still = labelled.join(mixed, "key", "left_semi").select("set", "root").distinct()
    rows = stored(sets.join(still, "set").mapInArrow(_unpack, "set long, root long, n long, shingle long"), "open_sets")
    common = (rows.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("root").alias("lo"), F.max("root").alias("hi"))
              .filter("lo != hi").select("shingle", "sets"))
    least = F.ceil(F.col("n") * percent / 100)
    of_set = Window.partitionBy("set")
    rare = (rows.join(common, "shingle")
            .withColumn("rest", F.count("*").over(of_set) - F.row_number().over(of_set.orderBy("sets", "shingle")) + 1)
            .filter(F.col("rest") >= least).select("shingle", "set", "root", "n", "rest"))
    rare = stored(rare, "rare_shingles")
    spread = (rare.groupBy("shingle", "root").agg(F.count("*").alias("sets")).groupBy("shingle")
              .agg(F.ceil(F.sum("sets") / BLOCK).alias("blocks"), F.max(F.struct("sets", "root")).alias("main"), F.count("*").alias("roots"))
              .filter("roots > 1"))
    dealt = rare.join(spread, "shingle")
    every = dealt.select("shingle", F.pmod(F.xxhash64("set"), "blocks").alias("block"), "set", "root", "n", "rest")
    # One set of each pair is outside the component that has most sets with the shingle.
    outside = dealt.filter("root != main.root").select(
        "shingle", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.col("set").alias("set_2"), F.col("root").alias("root_2"), F.col("n").alias("n_2"), F.col("rest").alias("rest_2"))
    enough = F.least("rest", "rest_2") * (100 + percent) >= (F.col("n") + F.col("n_2")) * percent
    same = (every["shingle"] == outside["shingle"]) & (every["block"] == outside["block"])
    return (every.join(outside, same & (F.col("root") != F.col("root_2")) & enough)
            .select(F.greatest("set", "set_2").alias("a"), F.least("set", "set_2").alias("b")).distinct())


def _near_sizes(x: str, y: str, percent: int) -> Column:
    return F.least(x, y) * 100 >= F.greatest(x, y) * percent


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of word shingles overlap by ``percent`` or more.

    Overlap is intersection over union; documents are in one group when a chain of such
    pairs connects them. Returns per row of ``docs`` its id, ``n_shingles``,
    ``component_id`` (the smallest id of its group) and ``kept`` (it is that id).

    1. Each distinct set gets a signature of about 256 bins, cut into bands; sets with an equal
       band share a bucket. A pair right at the threshold shares none once in 100,000.
    2. A bucket of m sets gives m - 1 candidates, not m * m: each set with the bucket's
       hub, the one found in the fullest buckets (usually the original of many edits).
       They are verified on the full sets, and the links give components.
    3. In buckets that still hold several components, sets are compared with all sets of
       other components that have the same rare shingles, which finds every link that hubs missed.

    Null and empty texts have no shingles and no links. Equal sets are merged before
    anything is compared, so exact copies cost nothing. Null ids are never a group's
    smallest, unless it has no other. Rows that repeat an id are judged by their own text.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    signed = stored(docs.mapInArrow(_signer(shingle, *band_shape(percent)), f"id {kind}, n long, set long, bands array<long>"), "signatures")
    distinct = signed.filter("set IS NOT NULL").groupBy("set").agg(F.first("n").alias("n"), F.first("bands").alias("bands"))
    buckets = distinct.select("set", "n", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    members = stored(buckets.join(shared, "key"), "buckets")

    one_of = signed.join(members.select("set").distinct(), "set", "left_semi").groupBy("set").agg(F.min("id").alias("id"))
    texts = docs.join(one_of.withColumnRenamed("id", "of"), F.col("id").eqNullSafe(F.col("of"))).select("set", "text")
    sets = stored(texts.mapInArrow(_set_builder(shingle), "set long, shingles binary").dropDuplicates(["set"]), "sets")

    weight = members.groupBy("set").agg(F.sum("size").alias("weight"))
    hubs = (members.join(weight, "set").groupBy("key").agg(F.max(F.struct("weight", "set", "n")).alias("hub"))
            .select("key", F.col("hub.set").alias("a"), F.col("hub.n").alias("hub_n")))
    pairs = (members.join(hubs, "key").filter("a != set").filter(_near_sizes("n", "hub_n", percent))
             .select("a", F.col("set").alias("b")).distinct())
    links = stored(_links(pairs, sets, percent), "similar")
    roots = connected_components(links)
    more = stored(_links(_open_pairs(members, sets, roots, percent), sets, percent), "similar")
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    grouped = signed.join(roots, F.col("set") == F.col("node"), "left").select("id", "n", F.coalesce("root", "set").alias("group"))
    first = grouped.filter("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("first"))
    component = F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("first"))
    return (grouped.join(first, "group", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked when their sets of three-word shingles overlap by 85% or more."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=3, percent=85)


def drop_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``, ...) with one document of each group of near copies.

    Rows that repeat an id, or have none, are judged by their own text.
    """
    # Null ids come last, so that a document with an id is the one that stays.
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    found = stored(near_copies(docs.select(row.alias("row"), "text"), "row", shingle=shingle, percent=percent), "near_copies")
    name = free_name(docs, "row")
    gone = found.filter("NOT kept").select(F.col("row").alias(name)).distinct()
    left = docs.join(gone, row == F.col(name), "left_anti")
    repeated = stored(found.groupBy(F.col("row").alias(name)).count().filter("count > 1").select(name), "repeated_rows")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, row == F.col(name), "left_anti")
    return once.union(left.join(repeated, row == F.col(name), "left_semi").dropDuplicates())
