"""Exact k nearest neighbours among vectors of the same group, without comparing all pairs.

A metric index: each group has a few pivots, and each vector keeps its distance to all of
them. Vectors with the same nearest pivots lie close together, so the vectors are sorted by
these, and each stretch of the order is halved along its widest spread until compact blocks
of limited size are left, however large a group or a cell is. The neighbours that a vector
finds close by bound the distance of its k-th neighbour. By the triangle inequality, two
vectors are at least as far apart as their distances to any pivot differ. That rules out many
pairs of blocks, and most vectors of the pairs that remain; what is left is compared as matrix
products. Blocks search in stretches, each of which meets a block once and keeps only the k
nearest of each row.

Equal vectors need no pairs: a group of more than k equal vectors answers its own members,
and only its first k + 1 members (by id) are candidates for others, which is all that any
vector can select.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

PIVOTS = 16
#: Nearest pivots that vectors are sorted by.
NEAREST = 3
BLOCK = 256
#: Vectors of a part of the order among which each looks for its first bound.
CLOSE_BY = 2048
ROWS_PER_TASK = 10_000
#: Rows that are compared with a block in one matrix product.
AT_ONCE = 4096
#: Stretches of blocks that search together, and the most bytes of vectors in one.
STRETCHES_PER_CORE = 4
STRETCH_BYTES = 64 << 20
#: Allowance for rounding in matrix products, relative to the squared lengths of the vectors.
ROUNDING = 1e-10


def _distance(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x))


def _squared_distances(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of all rows of a and b, and by how much each row's may be off."""
    of_a, of_b = (a * a).sum(1), (b * b).sum(1)
    return of_a[:, None] + of_b - 2 * (a @ b.T), ROUNDING * (of_a + of_b.max(initial=0.0))


def _block_maker(k: int, schema: pa.Schema) -> Callable:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column("g")
            changes = np.flatnonzero(pc.not_equal(groups[1:], groups[:-1]).to_numpy(zero_copy_only=False)) + 1
            rows = []
            for start, end in zip([0, *changes], [*changes, batch.num_rows]):
                rows += _blocks_of(batch.slice(start, end - start), k)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return make


def _halves(values: np.ndarray, rows: np.ndarray, size: int) -> list[np.ndarray]:
    """The rows in parts of at most ``size``, each halved along the column that differs most."""
    if len(rows) <= size:
        return [rows]
    widest = values[rows, np.argmax(np.var(values[rows], axis=0))]
    order = rows[np.argsort(widest, kind="stable")]
    return _halves(values, order[: len(rows) // 2], size) + _halves(values, order[len(rows) // 2 :], size)


def _blocks_of(part: pa.RecordBatch, k: int) -> list[dict]:
    """Blocks of neighbouring rows of one group, with a bound on each row's k-th distance."""
    n = part.num_rows
    vectors = part.column("v").flatten().to_numpy().reshape(n, -1)
    to_pivots = part.column("to_pivots").flatten().to_numpy().reshape(n, -1)
    asks = part.column("asks").to_numpy(zero_copy_only=False)
    blocks = []
    for near in _halves(to_pivots, np.arange(n), CLOSE_BY):
        reach = np.full(n, np.inf)
        if len(near) > k:
            squared, off = _squared_distances(vectors[near], vectors[near])
            np.fill_diagonal(squared, np.inf)
            reach[near] = np.sqrt(np.maximum(np.partition(squared, k - 1, axis=1)[:, k - 1], 0.0) + off)
        reach[~asks] = -1.0
        # Rows that must search far get blocks of their own, so that they don't widen the search of others.
        far = reach[near] > 2 * np.median(reach[near])
        parts = [rows for part in (near[~far], near[far]) if len(part) for rows in _halves(to_pivots, part, BLOCK)]
        for rows in parts:
            blocks.append({
                "g": part.column("g")[0].as_py(), "ids": part.column("id").take(pa.array(rows)).to_pylist(), "vectors": vectors[rows].tobytes(),
                "to_pivots": to_pivots[rows].tobytes(), "reaches": reach[rows].tobytes(), "reach": float(reach[rows].max()),
                "low": to_pivots[rows].min(0).tolist(), "high": to_pivots[rows].max(0).tolist()})
    return blocks


def index_blocks(members: DataFrame, k: int) -> DataFrame:
    """The index over ``(g, id, v, asks)``: one row per block. Rows that don't ask are only candidates."""
    first = Window.partitionBy("g").orderBy(F.xxhash64("id"), "id")
    pivots = (members.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= PIVOTS)
              .groupBy("g").agg(F.collect_list("v").alias("pivots")))
    placed = members.join(pivots, "g").withColumn("to_pivots", F.transform("pivots", lambda p: _distance(F.col("v"), p))).drop("pivots")
    ranked = F.array_sort(F.transform("to_pivots", lambda d, i: F.struct(d.alias("d"), i.alias("i"))))
    placed = placed.withColumns({"near": F.transform(F.slice(ranked, 1, NEAREST), lambda s: s["i"]), "d": F.array_min("to_pivots")})
    order = ["g", "near", "d", "id"]
    tasks = -(-members.count() // ROWS_PER_TASK) or 1
    group, name = (members.schema[c].dataType.simpleString() for c in ("g", "id"))
    empty = members.sparkSession.createDataFrame([], f"g {group}, ids array<{name}>, vectors binary, to_pivots binary, reaches binary, "
                                                     "reach double, low array<double>, high array<double>")
    blocks = placed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("g", "id", "v", "asks", "to_pivots").mapInArrow(
        _block_maker(k, empty.toArrow().schema), empty.schema)
    return cut_lineage(blocks.withColumn("block", F.monotonically_increasing_id()))


def near_blocks(blocks: DataFrame) -> DataFrame:
    """Pairs of blocks ``(block, other_block)`` of a group that the triangle inequality leaves open."""
    a = blocks.filter("reach >= 0").select("g", "block", "reach", "low", "high")
    b = blocks.select("g", F.col("block").alias("other_block"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    gap = lambda low, high: F.array_max(F.zip_with(low, high, lambda x, y: x - y))
    return a.join(b, "g").filter(F.greatest(gap("low", "other_high"), gap("other_low", "high")) <= F.col("reach")).select("block", "other_block")


def asking_rows(to_pivots: np.ndarray, reach: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Rows that may have a near neighbour in a block whose distances to the pivots lie between low and high."""
    return np.flatnonzero(np.maximum(low - to_pivots, to_pivots - high).max(1) <= reach)


class _Search:
    """The asking rows of one stretch and the nearest others found so far."""

    def __init__(self, blocks: list[dict], k: int):
        self.k = k
        self.ids = pa.chunked_array([b["ids"] for b in blocks]).combine_chunks()
        self.vectors, self.to_pivots, self.reach = (np.concatenate([b[name] for b in blocks]) for name in ("vectors", "to_pivots", "reaches"))
        self.reach = self.reach[:, 0]
        self.limit = np.where(self.reach < 0, -np.inf, self.reach ** 2)
        self.block = np.repeat([b["block"] for b in blocks], [len(b["ids"]) for b in blocks])
        self.place = np.concatenate([np.arange(len(b["ids"])) for b in blocks])
        self.found, self.n_found = [], 0

    def compare(self, block: int, ids: pa.Array, candidates: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        asking = asking_rows(self.to_pivots, self.reach, low, high)
        for start in range(0, len(asking), AT_ONCE):
            rows = asking[start : start + AT_ONCE]
            squared, off = _squared_distances(self.vectors[rows], candidates)
            i, j = np.divmod(np.flatnonzero(squared <= (self.limit[rows] + 2 * off)[:, None]), len(candidates))
            i = rows[i]
            others = (self.block[i] != block) | (self.place[i] != j)
            i, j = i[others], j[others]
            exact = np.zeros(len(i))
            for x, y in zip(self.vectors.T, candidates.T):
                exact += (x[i] - y[j]) ** 2
            self.found.append(pa.table({"row": i, "sq_distance": exact, "other": ids.take(pa.array(j))}))
            self.n_found += len(i)
            if self.n_found > 3 * self.k * len(self.ids) + AT_ONCE:
                self.nearest()

    def nearest(self) -> pa.Table:
        """Keeps the first k of each row, by distance and id, and narrows the search to them."""
        found = pa.concat_tables(self.found)
        found = found.take(pc.sort_indices(found, [(c, "ascending") for c in found.column_names]))
        row = found["row"].to_numpy()
        rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
        found = found.append_column("rank", pa.array(rank, pa.int32())).filter(pa.array(rank <= self.k))
        last = found.filter(pc.equal(found["rank"], self.k))
        row, limit = last["row"].to_numpy(), last["sq_distance"].to_numpy()
        self.limit[row] = np.minimum(self.limit[row], limit)
        # Distances to pivots are rounded too.
        self.reach[row] = np.minimum(self.reach[row], np.sqrt(limit) * (1 + 1e-9) + 1e-12 * self.to_pivots[row].max(1))
        self.found = [found.drop_columns("rank")]
        self.n_found = len(found)
        return found


def _searcher(k: int, schema: pa.Schema) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each stretch comes as its own blocks, then the blocks that they are compared with."""
        stretch, own, searching = None, [], None

        def results() -> Iterator[pa.RecordBatch]:
            if searching and searching.found:
                found = searching.nearest()
                group = pa.array([stretch[0].as_py()], schema.field("g").type).take(pa.array(np.zeros(len(found), int)))
                yield from pa.table([group, searching.ids.take(found["row"]), found["rank"], found["other"], found["sq_distance"]], schema=schema).to_batches()

        for batch in batches:
            for row in range(batch.num_rows):
                part = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = part["ids"].values
                read = lambda name: np.frombuffer(part[name].as_buffer(), np.float64).reshape(len(ids), -1)
                if (part["g"], part["stretch"]) != stretch:
                    yield from results()
                    stretch, own, searching = (part["g"], part["stretch"]), [], None
                if not part["compared"].as_py():
                    own.append({"block": part["block"].as_py(), "ids": ids} | {name: read(name).copy() for name in ("vectors", "to_pivots", "reaches")})
                    continue
                searching = searching or _Search(own, k)
                searching.compare(part["block"].as_py(), ids, read("vectors"), *(part[name].values.to_numpy() for name in ("low", "high")))
        yield from results()

    return search


def stretches(blocks: DataFrame, number: int) -> DataFrame:
    """``(g, block, stretch)``: blocks in stretches of their order, about ``number`` in all.

    A group gets stretches by its share of the work, which grows with the square of its rows,
    so the largest ones don't hold up the rest; one stretch has at most ``STRETCH_BYTES`` of vectors.
    """
    sizes = blocks.select("g", "block", F.size("ids").alias("n"), F.length("vectors").alias("bytes"))
    groups = sizes.groupBy("g").agg(F.sum("n").alias("rows"), F.sum("bytes").alias("all_bytes"))
    work = F.col("rows").cast("double") * (F.col("all_bytes") + 8 * PIVOTS * F.col("rows"))
    total = groups.agg(F.sum(work)).first()[0] or 1.0
    groups = groups.select("g", "rows", F.ceil(F.greatest(work / total * number, F.col("all_bytes") / STRETCH_BYTES)).alias("parts"))
    before = F.sum("n").over(Window.partitionBy("g").orderBy("block")) - F.col("n")
    return sizes.withColumn("before", before).join(groups, "g").select("g", "block", F.floor(F.col("before") * F.col("parts") / F.col("rows")).alias("stretch"))


def nearest_neighbours(points: DataFrame, group: str, id_col: str, vec: str, k: int = 5) -> DataFrame:
    """For each (group, id): the ``k`` other ids of the group with the smallest Euclidean
    distance, ties by id. Returns ``(group, id, rank, other, sq_distance)``.

    Ids are unique within a group, whose vectors are finite and equally long.
    """
    pts = points.select(F.col(group).alias("g"), F.col(id_col).alias("id"), F.col(vec).alias("v"))

    # The number of equal vectors comes from a partial aggregate and their first k + 1 ids from a
    # group-limited window, so vectors shared by a large part of all rows never sit in one task.
    sizes = pts.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n_equal"))
    pts = cut_lineage(pts.join(sizes, ["g", "v"]))
    equal = Window.partitionBy("g", "v").orderBy("id")
    heads = pts.filter(F.col("n_equal") > k).withColumn("n", F.row_number().over(equal)).filter(F.col("n") <= k + 1)
    tied = pts.filter(F.col("n_equal") > k).join(heads.select("g", "v", F.col("id").alias("other")), ["g", "v"]).filter(F.col("id") != F.col("other"))

    members = pts.filter(F.col("n_equal") <= k).select("g", "id", "v", F.lit(True).alias("asks")).unionByName(
        heads.select("g", "id", "v", F.lit(False).alias("asks")))
    blocks = index_blocks(members, k)
    # Vectors travel once per stretch that may need them, not once per pair of blocks. The number
    # of stretches follows the cores, so what is moved grows with the rows and not with their square.
    number = STRETCHES_PER_CORE * points.sparkSession.sparkContext.defaultParallelism
    placed = cut_lineage(stretches(blocks, number))
    needed = near_blocks(blocks).join(placed.select("block", "stretch"), "block").select("stretch", F.col("other_block").alias("block")).distinct()
    columns = ["g", "stretch", "compared", "block", "ids", "vectors"]
    own = blocks.filter("reach >= 0").join(placed.drop("g"), "block").withColumn("compared", F.lit(False)).select(*columns, "to_pivots", "reaches")
    others = blocks.join(needed, "block").withColumn("compared", F.lit(True)).select(*columns, "low", "high")
    # More partitions than stretches, so that few of them share a task.
    parts = own.unionByName(others, allowMissingColumns=True).repartition(4 * number, "g", "stretch").sortWithinPartitions("g", "stretch", "compared", "block")
    ranked = _top_k(tied.select("g", "id", "other", F.lit(0.0).alias("sq_distance")), k).select("g", "id", "rank", "other", "sq_distance")
    found = parts.mapInArrow(_searcher(k, ranked.limit(0).toArrow().schema), ranked.schema).unionByName(ranked)
    return found.select(F.col("g").alias(group), F.col("id").alias(id_col), "rank", "other", "sq_distance")


def _top_k(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("g", "id").orderBy("sq_distance", "other")
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
