"""Words of many texts at once, as 64-bit hashes in flat NumPy arrays.

Texts are read straight from Arrow's string buffers. A word is a maximal run of bytes of
one class; every byte of a multi-byte UTF-8 character belongs to words, so working on
bytes gives the same words as a pattern on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
#: Powers that a worker keeps for later texts; those for longer ones are computed anew.
KEPT_POWERS = 1 << 21
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

_bytes = np.arange(256)
_lower = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)

#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~np.isin(_bytes, [9, 10, 11, 12, 13, 32])
#: Digits, ASCII letters and every character beyond ASCII.
ALPHANUMERIC = ((_lower >= 97) & (_lower <= 122)) | ((_bytes >= 48) & (_bytes <= 57)) | (_bytes >= 128)


class Words(NamedTuple):
    """The words of consecutive rows: ``hashes[bounds[i]:bounds[i + 1]]`` are those of row i,
    whose bytes are ``data[rows[i]:rows[i + 1]]``."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    rows: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (in place)."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the base, or of its inverse, modulo 2**64."""
    if len(_powers[kind]) < n:
        step = np.full(n, _BASE if kind == "up" else pow(_BASE, -1, 2**64), np.uint64)
        step[0] = 1
        powers = np.multiply.accumulate(step)
        if n > KEPT_POWERS:
            return powers
        _powers[kind] = powers
    return _powers[kind][:n]


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span ``values[start:end]`` that depends on its content alone."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power("down", len(values) + 1)[starts])


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n neighbouring words, those across rows included."""
    at = np.arange(max(0, len(hashes) - n + 1))
    return spans(hashes, at, at + n)


def text_column(column) -> pa.Array:
    """Texts as one Arrow array without nulls; a null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    return column.cast(pa.large_string()).fill_null("")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that less of them is converted at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def words(texts, kind: np.ndarray, fold_case: bool = False, block_bytes: int = 1 << 20) -> Iterator[Words]:
    """Words of each row, for blocks of rows of about ``block_bytes`` bytes.

    A longer text is a block of its own; texts are never cut. ``fold_case`` lower-cases
    A-Z in the hashes, not in ``data``.
    """
    texts = text_column(texts)
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    value = _value[_lower] if fold_case else _value
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        part = data[offsets[row] : offsets[last]]
        rows = offsets[row : last + 1] - offsets[row]
        inside = np.zeros(len(part) + 1, bool)
        inside[:-1] = kind[part]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[rows] = inside[rows]
        stops[:-1] &= ~inside[1:]
        edge = rows[rows > 0] - 1
        stops[edge] = inside[edge]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        yield Words(row, spans(value[part], starts, ends), np.searchsorted(starts, rows), starts, ends, part, rows)
        row = last
    pa.default_memory_pool().release_unused()


def places(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places of the ranges ``start .. end``, one range after the other."""
    lengths = ends - starts
    upto = np.cumsum(lengths)
    total = int(upto[-1]) if len(upto) else 0
    kind = np.int32 if max(total, ends.max(initial=0)) < 2**31 else np.int64
    out = np.repeat((ends - upto).astype(kind), lengths)
    out += np.arange(total, dtype=kind)
    return out


def rows_of(bounds: np.ndarray) -> np.ndarray:
    """The row of each word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
