"""Token ids as flat unsigned integer files with 64-bit document offsets.

A shard file holds the ids of its documents one after the other, then an index with one
pair of 64-bit integers per document (its id, and where its tokens start in the shard) and
a footer of three 64-bit integers: bytes per token, documents, tokens. All are
little-endian, so a shard can be memory-mapped and any document read by its offsets. The
names of the shards sort in the order of the documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import files, open_file, write_bytes
from tessera.llm.words import places, text_column
from tessera.session import run_dir

#: Stands for a null document id in the index.
NO_ID = -(2**63)
#: Pieces of text whose ids a worker remembers, and bytes of texts that are encoded at once.
REMEMBERED, SLICE = 1_000_000, 8 << 20
#: White space next to white space or at an end, and any beyond space and line feed.
_UNEVEN = r"\s\s|^\s|\s$|[\t\r\f\v\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_SPACE = "\u0120"
_encoders: dict = {}


class Encoder:
    """Encodes whole texts with a byte-level BPE tokenizer, each distinct piece once.

    Such a tokenizer starts a new word at a single space, so a text has the ids of its
    pieces, cut before the spaces. Texts with other white space than single spaces and line
    feeds are encoded in one piece. Known pieces are kept as one Arrow array with their ids
    behind each other, some 25 bytes for each.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for word, i in vocabulary.items() if word.startswith(_SPACE)]] = True
        self.comma, self.stop = (self._whole([mark])[0][0] for mark in ",.")
        self._forget()

    def _forget(self) -> None:
        self.known, self.sizes, self.bank = pa.array([], pa.large_string()), np.empty(0, np.int32), np.empty(0, self.dtype)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: pa.Array) -> None:
        """Remember the ids of ``" " + piece`` for each piece, encoded in long texts."""
        names = pieces.to_numpy(zero_copy_only=False).tolist()
        banks, sizes = [self.bank], [self.sizes]
        for first in range(0, len(names), 2000):
            ids = self._whole([" " + " ".join(names[first : first + 2000])])[0]
            banks.append(ids)
            sizes.append(np.diff(np.flatnonzero(self.opens_word[ids]), append=len(ids)).astype(np.int32))
        self.known, self.bank, self.sizes = pa.concat_arrays([self.known, pieces]), np.concatenate(banks), np.concatenate(sizes)

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has.

        A comma or full stop behind a letter is a token of its own, so only what stands
        before it is looked up.
        """
        marked = pc.match_substring_regex(pieces, r"\p{L}[,.]$")
        words = pc.if_else(marked, pc.utf8_slice_codeunits(pieces, 0, -1), pieces)
        at = pc.index_in(words, self.known)
        if at.null_count:
            missing = words.filter(at.is_null())
            fresh, before = missing.unique(), len(self.known)
            self._learn(fresh)
            unknown = at.is_null().to_numpy(False)
            at = at.fill_null(0).to_numpy().astype(np.int64)
            at[unknown] = before + pc.index_in(missing, fresh).to_numpy()
        else:
            at = at.to_numpy()
        starts, marked = np.cumsum(self.sizes, dtype=np.int64) - self.sizes, marked.to_numpy(False)
        sizes = self.sizes[at] + marked
        # One id too many is taken for each mark, and then replaced by it.
        ids = np.append(self.bank, self.comma)[places(starts[at], starts[at] + sizes)]
        last = np.cumsum(sizes)[marked] - 1
        ids[last] = np.where(pc.ends_with(pieces, ",").to_numpy(False)[marked], self.comma, self.stop)
        return ids, sizes

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, ``end_id`` behind each, and how many each has."""
        whole = pc.match_substring_regex(texts, _UNEVEN)
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        pieces = pc.split_pattern(pc.if_else(whole, pa.scalar("", texts.type), texts), " ")
        first = pieces.offsets.to_numpy()[:-1]
        coded = pieces.values.dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        ids, sizes = self._pieces(coded.dictionary)
        # The first piece has no space before it.
        heads = pc.if_else(whole, texts, pc.list_element(pieces, 0)).to_pylist()
        codes[first] = len(sizes) + np.arange(len(heads))
        heads = self._whole(heads)
        bank = np.concatenate([ids, *heads])
        sizes = np.append(sizes, [len(h) for h in heads]).astype(np.int64)
        lengths = sizes[codes]
        starts = (np.cumsum(sizes) - sizes)[codes]
        ids = bank[places(starts, starts + lengths)]
        last = np.cumsum(lengths)[np.r_[first[1:], len(codes)] - 1]
        if len(self.known) > REMEMBERED:
            self._forget()
        return np.insert(ids, last, end_id), np.diff(last, prepend=0) + 1


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and texts of a batch in parts of about ``SLICE`` bytes; a longer text is one part."""
    texts = text_column(batch.column("text"))
    ends, first = np.cumsum(pc.binary_length(texts).to_numpy()), 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE, "right")))
        yield batch.column("id").slice(first, last - first), texts.slice(first, last - first)
        first = last


def _writer(definition, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoders.get(definition.value) or _encoders.setdefault(definition.value, Encoder(definition.value))
        index, tokens = [np.empty((0, 2), "<i8")], 0
        for batch in batches:
            for names, texts in _slices(batch):
                ids, counts = encode(texts, end_id)
                names = names.fill_null(NO_ID).to_numpy()
                index.append(np.column_stack([names, tokens + np.cumsum(counts) - counts]))
                tokens += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()], pa.binary())], ["data"])
                pa.default_memory_pool().release_unused()
        index = np.concatenate(index)
        if len(index):
            footer = np.r_[index.ravel(), encode.dtype.itemsize, len(index), tokens].astype("<i8")
            yield pa.RecordBatch.from_arrays([pa.array([footer.tobytes()], pa.binary())], ["data"])

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write shards in ascending order of the integer document id.

    Each document ends with ``end_id``, which must be below 256 so that shards can be
    written as they are. Special tokens written out in a text get their own ids, as the
    tokenizer does it. Null texts count as empty; null ids come first. Rows repeated with
    their id are all written. Other columns are ignored. The number of shards follows
    ``spark.sql.shuffle.partitions``, and no shard is gathered in memory; a very long text
    is encoded in one piece.
    """
    if not 0 <= end_id < 256:
        raise ValueError("end_id must be below 256")
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    write_bytes(ordered.mapInArrow(_writer(definition, end_id), "data binary"), path)


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path, length in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
            with open_file(path) as f:
                f.seek(length - 24)
                rows.append(np.frombuffer(f.read(24), "<i8"))
        width, docs, tokens = np.array(rows, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(width), pa.array(docs), pa.array(tokens)], ["path", "width", "docs", "tokens"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            with open_file(shard["path"]) as f:
                size = shard["tokens"] * shard["width"]
                f.seek(size)
                index = np.frombuffer(f.read_buffer(16 * shard["docs"]), "<i8").reshape(-1, 2)
                offsets = np.r_[index[:, 1], shard["tokens"]]
                for first in range(0, shard["docs"], 1000):
                    last = min(first + 1000, shard["docs"])
                    f.seek(int(offsets[first]) * shard["width"])
                    ids = np.frombuffer(f.read_buffer(int(offsets[last] - offsets[first]) * shard["width"]), f"<u{shard['width']}").astype("<u4")
                    cut = offsets[first : last + 1] - offsets[first]
                    names = pa.array(index[first:last, 0], mask=index[first:last, 0] == NO_ID)
                    tokens = pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(ids.astype(np.int64)))
                    yield pa.RecordBatch.from_arrays([names, pa.array(shard["base"] + offsets[first:last]), tokens], ["doc_id", "start", "ids"])


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, cut = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(cut[:-1], cut[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(cut), pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def shards(spark: SparkSession, path: str) -> DataFrame:
    """Each shard's ``path``, ``width``, ``docs``, ``tokens`` and ``base``: the tokens before it."""
    counts = files(spark, path).mapInArrow(_footers, "path string, width long, docs long, tokens long")
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, path: str, summarise: Callable = None, schema: str = "doc_id long, start long, ids array<long>") -> DataFrame:
    """The documents of a folder of shards: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the tokens of all documents before, across shards. ``summarise`` may
    turn the record batches into others, of ``schema``, where they are read.
    """
    whole = shards(spark, path)
    read = _documents if summarise is None else lambda batches: summarise(_documents(batches))
    return whole.repartition(max(1, files(spark, path).count()), "path").mapInArrow(read, schema)


def token_checksums(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and describe what they hold."""
    path = run_dir(docs.sparkSession, "token_files")
    write_token_files(docs, path, tokenizer_file, end_id)
    return read_token_files(docs.sparkSession, path, _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of the token ids of every document, read from token files."""
    return token_checksums(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
