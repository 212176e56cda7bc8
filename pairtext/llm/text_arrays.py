"""NumPy views of Arrow text columns: bytes, words and word hashes of many texts at once.

Words are maximal runs of bytes other than the space and the control characters 9 to 13,
after lower-casing A to Z. A word's 64-bit hash is polynomial in its bytes, so the hashes of
all words of a batch come from one running sum instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21  # texts are handled together up to this size; a longer text goes alone
CHUNK_ROWS = 4096

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each row in them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if len(offsets) == 0:
        offsets = np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of bounded size: first row, row after the last, bytes, row offsets."""
    data, offsets = text_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + CHUNK_ROWS, rows)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for at, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[at] = np.cumprod(table, dtype=np.uint64)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end)."""
    powers, inverse = _power_tables(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers[: len(data)], dtype=np.uint64, out=running[1:])
    return mix((running[ends] - running[starts]) * inverse[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each row (one more entry)."""
    inside = np.concatenate(([False], _IN_WORD[data], [False]))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def lowered(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all rows, and where each row's words begin."""
    starts, ends, firsts = word_spans(data, offsets)
    return span_hashes(lowered(data), starts, ends), firsts


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each row as sorted 52-bit hashes, and where each row's begin.

    A row with fewer words than `width` has its whole word sequence as its one shingle.
    """
    hashes, firsts = words(data, offsets)
    rows, counts = len(offsets) - 1, np.diff(firsts)
    row_of = np.repeat(np.arange(rows), counts)
    left = np.repeat(firsts[1:], counts) - np.arange(len(hashes))  # words from here to the row's end
    value = np.zeros(len(hashes), np.uint64)
    for step in range(width):
        there = np.zeros(len(hashes), np.uint64)
        there[: max(len(hashes) - step, 0)] = hashes[step:]
        value = (value + np.where(left > step, there, np.uint64(0))) * _BASE
    keep = (left >= width) | (np.arange(len(hashes)) == np.repeat(firsts[:-1], counts))
    value = mix(value + np.minimum(left, width).astype(np.uint64))[keep]
    coded = np.sort((row_of[keep].astype(np.uint64) << np.uint64(52)) | (value >> np.uint64(12)))
    if len(coded):
        coded = coded[np.concatenate(([True], coded[1:] != coded[:-1]))]
    begins = np.searchsorted(coded, np.arange(rows + 1, dtype=np.uint64) << np.uint64(52))
    if rows == CHUNK_ROWS:
        begins[-1] = len(coded)
    return coded & np.uint64((1 << 52) - 1), begins
