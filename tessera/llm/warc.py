"""WARC archives: writing web pages, and reading archives in parallel byte ranges."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import files, open_file, write_bytes
from tessera.session import run_dir

#: Smallest payload that is stored once for all records that share it.
REVISIT_BYTES = 1000
#: Bytes of an archive that one task owns.
RANGE_BYTES = 16 << 20
_MAGIC = b"\x1f\x8b\x08"
_ID = "urn:page:"
_EMPTY = zlib.compressobj(1, zlib.DEFLATED, 31).flush()
RECORD = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _line(value) -> str:
    """A header value on one line, other characters percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", str(value))


def _record(page: dict) -> bytes:
    """One record as a gzip member that ends in a zero byte."""
    revisit = page["refers_to"] is not None
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n".encode() + (page["payload"] or b"")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_ID}{page['id']}>",
            "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}"]
    if page["url"] is not None:
        head.append(f"WARC-Target-URI: {_line(page['url'])}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{_ID}{page['refers_to']}>"]
    head.append(f"Content-Length: {len(body)}")
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    member = packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()
    # Only records of 16 MB and more end otherwise; an empty member is no record.
    return member if member[-1] == 0 else member + _EMPTY


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 200):
            yield pa.RecordBatch.from_arrays([pa.array(map(_record, batch.slice(first, 200).to_pylist()), pa.binary())], ["data"])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record per page, compressed one by one, into one archive file per partition.

    Of pages with the same payload of at least ``REVISIT_BYTES`` bytes, the one with the
    largest id holds it; the others are revisit records that refer to it. A null html is an
    empty payload, and a record without an address has no target. Pages repeated with their
    id all hold their payload. Ids are written as text.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    largest = rows.filter(F.length("payload") >= REVISIT_BYTES).groupBy("digest").agg(F.max("id").alias("holder"), F.count("*").alias("n")).filter("n > 1")
    refers = F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder"))
    linked = rows.join(largest, "digest", "left").withColumn("refers_to", refers)
    content = F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload")
    records = linked.select("id", "url", content, F.length("payload").alias("size"), "digest", "refers_to")
    write_bytes(records.mapInArrow(_pack, "data binary"), path)


def _next_member(file: BinaryIO, at: int, end: int) -> int:
    """The first place from ``at`` on, before ``end``, that looks like the head of a gzip member."""
    while at < end:
        file.seek(at)
        piece = file.read(1 << 16)
        found = piece.find(_MAGIC)
        if found >= 0:
            return min(end, at + found)
        if len(piece) < len(_MAGIC):
            return end
        at += len(piece) - len(_MAGIC) + 1
    return end


def _member(file: BinaryIO, at: int) -> tuple[bytes, int] | None:
    """The content of the member at ``at`` and where it ends, or None if it holds no record."""
    file.seek(at)
    unpack, parts, taken = zlib.decompressobj(31), [], 0
    while not unpack.eof:
        piece = file.read(1 << 14)
        try:
            parts.append(unpack.decompress(piece))
        except zlib.error:
            return None
        if not piece or not b"WARC/".startswith(parts[0][:5]):
            return None
        taken += len(piece)
    return b"".join(parts), at + taken - len(unpack.unused_data)


def _parse(record: bytes) -> dict:
    head, _, body = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    body = body[: int(fields.get("content-length", len(body)))]
    answer, payload = b"", body
    if fields.get("content-type", "").startswith("application/http"):
        answer, _, payload = body.partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    size = re.search(rb"(?im)^content-length:\s*(\d+)", answer) if revisit else None
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
    name = lambda key: fields[key].strip("<>").removeprefix(_ID) if key in fields else None
    return {"record_id": name("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields.get("warc-type"),
            "refers_to": name("warc-refers-to"),
            "payload_digest": (base64.b32decode(digest).hex() if len(digest) == 32 else digest) if revisit else hashlib.sha1(payload).hexdigest(),
            "payload_bytes": int(size[1]) if size else len(payload), "payload": None if revisit else payload}


def records_in(file: BinaryIO, start: int, end: int) -> Iterator[dict]:
    """The records whose gzip members start from ``start`` up to, not including, ``end``.

    Compressed data can hold the bytes of a gzip head by chance, so each candidate must
    decompress to the head of a record. The last record may reach beyond ``end``.
    """
    at = _next_member(file, start, end)
    while at < end:
        member = _member(file, at)
        if member and member[0]:
            yield _parse(member[0])
        at = _next_member(file, member[1] if member else at + 1, end)


def _reader(payloads: bool) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows, held = [], 0
                with open_file(part["path"]) as source:
                    file = io.BufferedReader(source, 1 << 20)
                    for record in records_in(file, part["start"], min(part["length"], part["start"] + RANGE_BYTES)):
                        rows.append(record if payloads else record | {"payload": None})
                        held += record["payload_bytes"]
                        if held > 8 << 20 or len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, RECORD)

    return read


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder, whatever the size of the files.

    Files are read in ranges of ``RANGE_BYTES``. Each task looks for the first gzip member in
    its range and reads all records that start there. Returns ``record_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload_digest`` (SHA-1 in hexadecimal),
    ``payload_bytes`` and ``payload``, which is null for revisit records and unless
    ``payloads`` is set. For revisits, digest and size are those of the full payload. An
    archive stored inside a record without compression could be taken for records.
    """
    ranges = files(spark, path).select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(RANGE_BYTES).cast("long"))).alias("start"))
    dealt = ranges.repartition(max(1, ranges.count()), "path", "start")
    return dealt.mapInArrow(_reader(payloads), "record_id string, url string, record_type string, refers_to string, "
                                               "payload_digest string, payload_bytes long, payload binary")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives in the shared folder and describe the records read back."""
    path = run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    number = lambda name: F.expr(f"try_cast({name} AS bigint)")
    return read_archives(spark, path, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "url")
