"""Removal of passages that occur more than once in a corpus, by recompression.

The words of every text are compressed in rounds: runs of one symbol, then neighbouring
pairs, are replaced by a symbol named after their content. Names are hashes, so all tasks
name alike, and a passage gets the same symbols wherever it stands, but for a few at its
ends that depend on its surroundings. A passage can only be repeated if each of its inner
symbols is, and there are far fewer symbols than words. Passages that pass this test are
confirmed by their whole word sequence.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.llm.words import NOT_SPACE, Words, mix, rows_of, spans, text_column, words

#: Rounds of pairing, and the words that a symbol may span.
ROUNDS, LONGEST = 4, 12
#: Bytes of text in one group of documents, and names in one bucket that is compared.
CHUNK_BYTES, BUCKET_NAMES = 8 << 20, 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def symbols(text: np.ndarray, rounds: int = ROUNDS, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols that ``text`` is compressed to, with ``low`` and ``high``: the
    symbol depends on the words from ``low`` to ``high`` and is the same wherever they stand.

    ``text`` holds word hashes, with a zero before and after each document.
    """
    edge = np.flatnonzero(np.r_[True, text[1:] != text[:-1], True])
    first, last = edge[:-1], edge[1:]
    length = last - first
    whole = (length <= longest) & (text[first] != 0)
    run = np.repeat(np.arange(len(first)), np.where(whole, 1, length))
    name, low, high = text[first[run]], first[run] - 1, last[run] + 1
    start = first[run] + np.arange(len(run)) - np.searchsorted(run, run)
    end = np.where(whole[run], last[run], start + 1)
    several = np.flatnonzero(whole[run] & (length[run] > 1))
    name[several] = mix(name[several] + length[run][several].astype(np.uint64) * _STEP)
    for number in range(1, rounds + 1):
        # One half of all symbols joins a follower of the other half; each looks at that side only.
        left = mix(name + np.uint64(number * int(_STEP) % 2**64)) >> np.uint64(63) == 0
        joined = left[:-1] & ~left[1:] & (name[:-1] != 0) & (name[1:] != 0) & (end[1:] - start[:-1] <= longest)
        below, above = np.minimum(low[:-1], low[1:]), np.maximum(high[:-1], high[1:])
        ahead, behind = np.flatnonzero(left[:-1]), np.flatnonzero(~left[1:])
        low[ahead], high[ahead] = below[ahead], above[ahead]
        low[behind + 1], high[behind + 1] = below[behind], above[behind]
        pair = np.flatnonzero(joined)
        name[pair] = mix(name[pair] * np.uint64(3) + mix(name[pair + 1] + _STEP))
        end[pair] = end[pair + 1]
        keep = np.ones(len(name), bool)
        keep[pair + 1] = False
        name, start, end, low, high = name[keep], start[keep], end[keep], low[keep], high[keep]
    return name, low, high


class _Block:
    """Some documents of a group, compressed."""

    def __init__(self, block: Words, window: int):
        self.words, self.window = block, window
        row = rows_of(block.bounds)
        self.place = np.arange(len(row)) + row + 1
        self.text = np.zeros(len(row) + len(block.bounds), np.uint64)
        self.text[self.place] = block.hashes
        name, low, high = symbols(self.text)
        gaps = np.r_[0, np.cumsum(self.text == 0)]
        inner = (low >= 0) & (high <= len(self.text)) & (high - low <= window)
        inner[inner] = gaps[high[inner]] == gaps[low[inner]]
        self.names, self.low, self.high = name[inner], low[inner], high[inner]

    def candidates(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows without a symbol that stands nowhere else."""
        n = len(self.text)
        if n < self.window:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        change = np.bincount(np.maximum(self.high[~shared] - self.window, 0), minlength=n + 2)
        change -= np.bincount(self.low[~shared] + 1, minlength=n + 2)
        gaps = np.r_[0, np.cumsum(self.text == 0)]
        starts = np.flatnonzero((np.cumsum(change)[: n - self.window + 1] == 0) & (gaps[self.window :] == gaps[: -self.window]))
        return starts, spans(self.text, starts, starts + self.window)

    def covered(self, starts: np.ndarray) -> np.ndarray:
        """Which words stand in a window at one of ``starts``."""
        change = np.bincount(starts, minlength=len(self.text) + 1) - np.bincount(starts + self.window, minlength=len(self.text) + 1)
        return np.cumsum(change)[self.place] > 0


class _Names:
    """The distinct names of a group of documents and which of them occur elsewhere."""

    def __init__(self, names: list[np.ndarray], answers: list[dict]):
        self.names, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *names]), return_counts=True)
        self.again = counts > 1
        if answers:
            bits = [np.unpackbits(np.frombuffer(x["bits"], np.uint8), count=x["n"]) for x in sorted(answers, key=lambda x: x["bucket"])]
            self.again |= np.concatenate(bits).astype(bool)

    def shared(self, names: np.ndarray) -> np.ndarray:
        return self.again[np.searchsorted(self.names, names)]

    def dealt(self, chunk: int, buckets: int) -> pa.Table:
        """The names cut into buckets by their first bits."""
        bucket = (self.names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        numbers, first = np.unique(bucket, return_index=True)
        parts = np.split(self.names, first[1:]) if len(first) else []
        return pa.table({"bucket": pa.array(numbers.astype(np.int64)), "chunk": pa.array([chunk] * len(parts), pa.int64()),
                         "names": pa.array([x.tobytes() for x in parts], pa.binary())})


def _compressed(docs: pa.Table, window: int) -> list[_Block]:
    return [_Block(block, window) for block in words(docs.column("text"), NOT_SPACE)]


def _name_symbols(window: int, buckets: int) -> Callable:
    def name(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        return _Names([b.names for b in _compressed(docs, window)], []).dealt(key[0].as_py(), buckets)

    return name


def _find_shared(table: pa.Table) -> pa.Table:
    """For each group's names in a bucket, one bit that tells whether another group has it."""
    parts = [np.frombuffer(x, np.uint64) for x in table.column("names").to_pylist()]
    names = np.concatenate(parts)
    order = np.argsort(names)
    same = names[order[1:]] == names[order[:-1]]
    shared = np.zeros(len(names), bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    cut = np.cumsum([len(x) for x in parts])[:-1]
    return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"), "n": pa.array([len(x) for x in parts], pa.int64()),
                     "bits": pa.array([np.packbits(x).tobytes() for x in np.split(shared, cut)], pa.binary())})


def _name_windows(window: int, buckets: int) -> Callable:
    def name(key: tuple[pa.Scalar, ...], docs: pa.Table, answers: pa.Table) -> pa.Table:
        blocks = _compressed(docs, window)
        symbols_ = _Names([b.names for b in blocks], answers.to_pylist())
        return _Names([b.candidates(symbols_.shared(b.names))[1] for b in blocks], []).dealt(key[0].as_py(), buckets)

    return name


def _remover(window: int) -> Callable:
    def remove(key: tuple[pa.Scalar, ...], docs: pa.Table, answers: pa.Table) -> pa.Table:
        # With a space behind every text, each word is followed by one of its own.
        text = pc.binary_join_element_wise(text_column(docs.column("text")), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
        blocks = _compressed(pa.table({"text": text}), window)
        answers = answers.to_pylist()
        symbols_ = _Names([b.names for b in blocks], [x for x in answers if not x["windows"]])
        found = [b.candidates(symbols_.shared(b.names)) for b in blocks]
        windows = _Names([hashes for _, hashes in found], [x for x in answers if x["windows"]])
        texts, totals, removed = [], [], []
        for block, (starts, hashes) in zip(blocks, found):
            gone = block.covered(starts[windows.shared(hashes)])
            own = block.words
            data = own.data.copy()
            data[own.ends] = 32
            change = np.zeros(len(data) + 2, np.int8)
            change[own.starts[~gone]] += 1
            change[own.ends[~gone] + 1] -= 1
            stay = np.cumsum(change, dtype=np.int8)[: len(data)] > 0
            lengths = np.diff(own.bounds)
            totals.append(lengths)
            sums = np.r_[0, np.cumsum(gone)]
            removed.append(sums[own.bounds[1:]] - sums[own.bounds[:-1]])
            for a, b in zip(own.rows[:-1], own.rows[1:]):
                texts.append(data[a:b][stay[a:b]][:-1].tobytes().decode())
        return pa.table({"id": docs.column("id"), "text": pa.array(texts, pa.string()),
                         "n_words": pa.array(np.concatenate(totals), pa.int64()), "n_removed": pa.array(np.concatenate(removed), pa.int64())})

    return remove


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the passages that stand anywhere else as well.

    Every word inside ``window`` consecutive words that also begin at another place, of the
    same document or another, is removed at all of its places. Returns per row of ``docs``
    its id, the remaining ``text`` (words joined by one space), ``n_words`` and ``n_removed``.

    Null texts have no words, and texts shorter than the window stay whole. Rows repeated
    with their id are repeats of each other. Other columns are ignored. Groups of documents
    send each distinct name once, so a passage that fills a third of the corpus is no more
    work for its bucket than others.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = 1 + size // (4 * BUCKET_NAMES)
    grouped = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(1 + size // CHUNK_BYTES)))
    names, bits = "bucket long, chunk long, names binary", "chunk long, bucket long, n long, bits binary"
    chunks = grouped.groupBy("chunk")
    shared_symbols = chunks.applyInArrow(_name_symbols(window, buckets), names).groupBy("bucket").applyInArrow(_find_shared, bits)
    shared_symbols = stored(shared_symbols, "shared_symbols")
    shared_windows = (chunks.cogroup(shared_symbols.groupBy("chunk")).applyInArrow(_name_windows(window, buckets), names)
                      .groupBy("bucket").applyInArrow(_find_shared, bits))
    answers = (shared_symbols.withColumn("windows", F.lit(False)).union(stored(shared_windows, "shared_windows").withColumn("windows", F.lit(True))))
    kind = docs.schema[id_col].dataType.simpleString()
    left = chunks.cogroup(answers.groupBy("chunk")).applyInArrow(_remover(window), f"id {kind}, text string, n_words long, n_removed long")
    return left.withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside runs of 35 words found elsewhere, and a digest of the rest."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
