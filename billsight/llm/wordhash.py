"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Words are runs of bytes other than space and the ASCII controls tab to
carriage return; A to Z count as a to z. The functions work on the UTF-8
buffer of a column, about a megabyte at a time, so no Python object is made
for a word. A hash is a polynomial over the word's bytes modulo 2**64,
mixed afterwards; two different words or shingles agree with a chance of
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Every ASCII byte that is no letter or digit, for words without their punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = values + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(_LOWER.astype(np.uint64))
# Byte values for words that keep their case.
CASED = mix(np.arange(256, dtype=np.uint64))


def _power_table(name: str, factor: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), factor, dtype=np.uint64)
        steps[0] = 1
        table = _powers[name] = np.multiply.accumulate(steps)
    return table


@dataclass
class TextSlice:
    """Some rows of a text column: their bytes, and where each row begins and ends in them."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice in order; row r holds the words from first[r] up to first[r + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The rows of a string column in slices of about ``limit`` bytes; NULL reads as ''. No row is split."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1] if places else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield TextSlice(row, raw[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def words_of(part: TextSlice, breaks: np.ndarray = _IS_SPACE, values: np.ndarray = _BYTE_VALUE) -> Words:
    """The words between the bytes that ``breaks`` marks; their hashes are built from ``values``."""
    size = len(part.data)
    if size == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(part) + 1, np.int64))
    inside = ~breaks[part.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = part.offsets[:-1][part.offsets[:-1] < part.offsets[1:]]
    begins[rows] = inside[rows]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[rows[1:] - 1] = inside[rows[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(values[part.data] * _power_table("up", _BASE, size)[:size], out=total[1:])
    hashes = (total[end] - total[start]) * _power_table("down", _INVERSE, size)[start]
    return Words(start, end, mix(hashes + (end - start).astype(np.uint64)), np.searchsorted(start, part.offsets))


def shingles_of(words: Words, first: int, last: int, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words among words first..last-1, repeats included.

    Fewer words make one shingle of all of them; no words make none.
    """
    count = last - first
    if count <= 0:
        return np.zeros(0, np.uint64)
    length = min(size, count)
    total = np.full(count - length + 1, length, dtype=np.uint64)
    for i in range(length):
        total = mix(total) + words.hash[first + i : last - length + 1 + i] * np.uint64(2 * i + 1)
    return mix(total)


def run_hashes(words: Words, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One hash for each run of words first..last-1, whatever its length."""
    size = len(words.hash)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(words.hash * _power_table("up", _BASE, size)[:size], out=total[1:])
    return mix((total[last] - total[first]) * _power_table("down", _INVERSE, size + 1)[first] + (last - first).astype(np.uint64))


def signed(values: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed bigint."""
    return values.view(np.int64)


def lists(values: np.ndarray, counts: np.ndarray | list[int]) -> pa.Array:
    """A list column from the rows' values end to end and the number of values in each row."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
