"""Benchmark decontamination with suffix arrays over the training text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import free_name
from tessera.llm.words import ALPHANUMERIC, grams, places, small_batches, words

#: Characters of benchmark text that go to every executor at once; more are searched in turns.
BLOCK_CHARS = 50_000_000
#: Bytes of training text under one suffix array.
SHARD_BYTES = 1 << 20
MATCHES = "array<struct<item:{0},item_start:long,start:long,end:long>>"


class Items(NamedTuple):
    """Benchmark items as one sequence of word numbers, a -1 before each item."""

    ids: pa.Array
    vocabulary: np.ndarray
    pairs: np.ndarray
    singles: np.ndarray
    sequence: np.ndarray
    item: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


def _items(table: pa.Table, window: int) -> Items:
    parts, pairs, item, starts, windows = [], [np.empty(0, np.uint64)], [], [], []
    singles, size = [np.empty(0, np.uint64)], 0
    for block in words(table.column("text"), ALPHANUMERIC, fold_case=True):
        for row in range(len(block.bounds) - 1):
            own = block.hashes[block.bounds[row] : block.bounds[row + 1]]
            if not len(own):
                continue
            width = min(window, len(own))
            first = size + 1 + np.arange(len(own) - width + 1)
            item.append(np.full(len(first), block.first_row + row))
            starts.append(first)
            windows.append(np.full(len(first), width))
            pairs.append(grams(own, 2))
            singles += [own] if len(own) == 1 else []
            parts.append(own)
            size += len(own) + 1
    vocabulary = np.unique(np.concatenate(parts)) if parts else np.empty(0, np.uint64)
    sequence = np.concatenate([np.r_[-1, np.searchsorted(vocabulary, p) + 1] for p in parts] + [np.array([-1])])
    join = lambda x: np.concatenate(x) if x else np.empty(0, np.int64)
    return Items(table.column("item").combine_chunks(), vocabulary, np.unique(np.concatenate(pairs)),
                 np.unique(np.concatenate(singles)), sequence, join(item), join(starts), join(windows))


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted table; a bit map of the low bits answers most."""
    if not len(table):
        return np.zeros(len(values), bool)
    low = np.zeros(1 << 20, bool)
    low[table & np.uint64(0xFFFFF)] = True
    found = low[values & np.uint64(0xFFFFF)]
    at = np.flatnonzero(found)
    found[at] = table[np.minimum(np.searchsorted(table, values[at]), len(table) - 1)] == values[at]
    return found


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the non-zero symbols of ``text``, ordered by what follows them.

    Doubles the number of symbols compared until ``depth`` of them are; a zero ends a
    suffix. ``text`` ends in a zero.
    """
    at = np.flatnonzero(text)
    rank, width = text.astype(np.int64), 1
    order = np.argsort(rank[at], kind="stable")
    while width < depth and len(at):
        follow = rank[np.minimum(at + width, len(text) - 1)]
        key = rank[at] * (int(rank.max()) + 1) + follow
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        new = np.r_[True, sorted_key[1:] != sorted_key[:-1]]
        rank = np.zeros(len(text), np.int64)
        rank[at[order]] = np.cumsum(new)
        if new.all():
            break
        width *= 2
    return at[order]


def _bound(text: np.ndarray, order: np.ndarray, depth: int, lo: np.ndarray, hi: np.ndarray, symbol: np.ndarray, after: bool) -> np.ndarray:
    """Binary search within ranges whose suffixes agree up to ``depth``."""
    lo, hi = lo.copy(), hi.copy()
    while (open_ := lo < hi).any():
        middle = (lo + hi) // 2
        here = text[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(text) - 1)]
        right = open_ & ((here <= symbol) if after else (here < symbol))
        lo = np.where(right, middle + 1, lo)
        hi = np.where(open_ & ~right, middle, hi)
    return lo


def longest_matches(text: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Verbatim matches of at least a window that can't be extended to either side.

    Returns each match's place among the items' suffixes, its position in ``text`` and its
    length in words.
    """
    none = np.empty(0, np.int64)
    if not len(items.starts) or not text.any():
        return none, none, none
    order = suffix_array(text, int(items.windows.max()))
    suffix = np.arange(len(items.starts))
    lo, hi = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order))
    found = []
    depth = 0
    while len(suffix):
        symbol = items.sequence[items.starts[suffix] + depth]
        lo, hi = _bound(text, order, depth, lo, hi, symbol, False), _bound(text, order, depth, lo, hi, symbol, True)
        depth += 1
        done = (lo < hi) & (items.windows[suffix] == depth)
        found.append((suffix[done], lo[done], hi[done]))
        go_on = (lo < hi) & ~done
        suffix, lo, hi = suffix[go_on], lo[go_on], hi[go_on]
    suffix, lo, hi = (np.concatenate(x) for x in zip(*found))
    # A match that begins one word earlier in both texts is part of a longer one. Neighbours in
    # the suffix array often follow the same word, so whole runs of them are skipped at once.
    before = np.where(order > 0, text[order - 1], 0)
    edges = np.flatnonzero(np.r_[True, before[1:] != before[:-1], True])
    first, last = np.searchsorted(edges, lo, "right") - 1, np.searchsorted(edges, hi)
    match, run = np.repeat(np.arange(len(suffix)), last - first), places(first, last)
    new = before[edges[run]] != items.sequence[items.starts[suffix[match]] - 1]
    match, run = match[new], run[new]
    begin, end = np.maximum(lo[match], edges[run]), np.minimum(hi[match], edges[run + 1])
    which, at = np.repeat(suffix[match], end - begin), order[places(begin, end)]
    start = items.starts[which]
    length = items.windows[which].copy()
    growing = np.arange(len(which))
    while len(growing):
        same = text[at[growing] + length[growing]] == items.sequence[start[growing] + length[growing]]
        growing = growing[same]
        length[growing] += 1
    return which, at, length


def _searcher(broadcast, id_type: pa.DataType) -> Callable:
    match = pa.list_(pa.struct([("item", id_type), ("item_start", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = broadcast.value
        begins = np.flatnonzero(items.sequence == -1) + 1
        for batch in small_batches(batches):
            counts, found = [], []
            for block in words(batch.column("text"), ALPHANUMERIC, fold_case=True, block_bytes=SHARD_BYTES):
                n = len(block.hashes)
                paired = np.zeros(n + 1, bool)
                paired[1:n] = _among(grams(block.hashes, 2), items.pairs)
                alive = np.flatnonzero(paired[:-1] | paired[1:] | _among(block.hashes, items.singles))
                # One zero between rows keeps matches inside a document.
                row_of = np.searchsorted(block.bounds, alive, "right") - 1
                text = np.zeros(n + len(block.bounds) + 1, np.int64)
                place = np.searchsorted(items.vocabulary, block.hashes[alive])
                known = place < len(items.vocabulary)
                known[known] = items.vocabulary[place[known]] == block.hashes[alive][known]
                text[alive + row_of] = np.where(known, place + 1, 0)
                which, at, length = longest_matches(text, items)
                first = block.bounds[:-1] + np.arange(len(block.bounds) - 1)
                row = np.searchsorted(first, at, "right") - 1
                item_start = items.starts[which]
                found.append((block.first_row + row, items.item[which], item_start - begins[np.searchsorted(begins, item_start, "right") - 1], at - first[row], at - first[row] + length))
                counts.append(np.diff(block.bounds))
            row, item, item_start, start, end = (np.concatenate(x) if found else np.empty(0, np.int64) for x in (zip(*found) if found else [()] * 5))
            order = np.argsort(row, kind="stable")
            offsets = np.searchsorted(row[order], np.arange(batch.num_rows + 1))
            matches = pa.StructArray.from_arrays(
                [items.ids.take(pa.array(item[order])), pa.array(item_start[order]), pa.array(start[order]), pa.array(end[order])], fields=list(match.value_type))
            new = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matches)
            n_words = np.concatenate(counts) if counts else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n_words, pa.int64()), new], [*batch.schema.names, "n_words", "new"])

    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where documents repeat benchmark items word for word.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. A
    match has at least ``window`` words, or is a whole shorter item. Returns per row of
    ``docs`` its id, ``n_words`` and ``matches``: every longest match with its item, its
    place in the item and the words ``start`` to ``end`` (exclusive) of the document.

    Tasks build suffix arrays over blocks of their documents and binary-search every suffix
    of the benchmark in them; the documents are not shuffled. The benchmark goes to the
    executors in blocks of at most ``BLOCK_CHARS`` characters, each searched in a pass of
    its own. Texts that are null or have no words match nothing; a repeated item matches as
    often as it is given. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).filter("text IS NOT NULL")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // BLOCK_CHARS
    kinds = {c: docs.schema[n].dataType.simpleString() for c, n in (("id", id_col), ("text", text_col))}
    matches = MATCHES.format(items.schema["item"].dataType.simpleString())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    result = rows.withColumns({"n_words": F.lit(0).cast("long"), "matches": F.array().cast(matches)})
    for number in range(blocks):
        table = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).toArrow()
        shared = spark.sparkContext.broadcast(_items(table, window))
        searched = result.select("id", "text", "matches").mapInArrow(
            _searcher(shared, table.schema.field("item").type),
            f"id {kinds['id']}, text {kinds['text']}, matches {matches}, n_words long, new {matches}")
        result = searched.select("id", "text", "n_words", F.concat("matches", "new").alias("matches"))
    return result.select(F.col("id").alias(id_col), "n_words", "matches")


def words_covered(matches: Column) -> Column:
    """Number of words in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, zero, lambda done, m: F.struct(
        F.greatest(done["end"], m["end"]).alias("end"),
        (done["n"] + F.greatest(F.lit(0).cast("long"), m["end"] - F.greatest(done["end"], m["start"]))).alias("n")), lambda done: done["n"])


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``, ...) that repeat no benchmark item, all columns kept.

    Rows that repeat an id are judged by their own text.
    """
    row = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    found = benchmark_matches(docs.select(row.alias("row"), "text"), benchmark, window, id_col="row")
    name = free_name(docs, "hit")
    hit = found.filter(F.size("matches") > 0).select(F.col("row").alias(name)).distinct()
    return docs.join(hit, row == F.col(name), "left_anti")


def document_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats runs of ten words of benchmark items, and of which."""
    found = benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"].cast("string"))))
    return found.select("doc_id", "n_words", words_covered(F.col("matches")).alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
