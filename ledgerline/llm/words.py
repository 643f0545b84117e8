"""Words and word hashes of whole text columns, computed on Arrow buffers.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``. These bytes
never occur inside a longer UTF-8 character, so words are found on the raw
buffer of a column, many documents at a time, without making Python strings.
Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_PLACE = 0xD1342543DE82EF95
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_BYTE_VALUE = np.random.default_rng(20240611).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE_LOWER = _BYTE_VALUE.copy()
_BYTE_VALUE_LOWER[65:91] = _BYTE_VALUE[97:123]
_powers: dict[int, np.ndarray] = {}

#: Large tables that a worker process keeps from task to task of one operator. Others clear it.
worker_tables: dict = {}


@dataclass
class WordSlice:
    """Words of consecutive rows: byte ranges, hashes, and each row's word range."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray | None

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    v = values ^ (values >> np.uint64(30))
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n; tables of one slice are kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.empty(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_slices(column: pa.Array, lower: bool = False, hashed: bool = True,
                slice_bytes: int = SLICE_BYTES) -> Iterator[WordSlice]:
    """Cut a column into runs of whole rows of about ``slice_bytes`` and find their words.

    A row longer than that is a run of its own. ``lower`` hashes A-Z as a-z.
    """
    data, offsets = text_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), rows)
        part = data[offsets[row]:offsets[stop]]
        yield _slice(row, part, offsets[row:stop + 1] - offsets[row], lower, hashed)
        row = stop


def _slice(first_row: int, data: np.ndarray, offsets: np.ndarray, lower: bool,
           hashed: bool) -> WordSlice:
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    begins = inside[1:-1] & ~inside[:-2]
    begins[cuts] = inside[1:-1][cuts]
    finishes = inside[1:-1] & ~inside[2:]
    finishes[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = range_hashes(data, starts, ends, lower) if hashed else None
    return WordSlice(first_row, data, offsets, starts, ends,
                     np.searchsorted(starts, offsets), hashes)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each byte range; equal bytes have equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.multiply((_BYTE_VALUE_LOWER if lower else _BYTE_VALUE)[data], _powers_of(_STEP, len(data)), out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * _powers_of(_STEP_INVERSE, len(data) + 1)[starts])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values; entry i covers i to i + size - 1."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * np.uint64(pow(_PLACE, k + 1, 1 << 64))
    return mix(total)
