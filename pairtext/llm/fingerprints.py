"""Document fingerprints that tell how much of a text changed between two versions.

A fingerprint is an invertible Bloom lookup table of the digests of a text's pieces. The table
of one version minus that of another holds only the digests in which they differ, and these
can be read back by peeling cells that hold a single digest. Where too many differ for the
size of the tables, larger ones are tried.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pairtext.llm.text_arrays import chunks, mix, span_hashes, text_bytes, word_spans

CELLS = 12  # of a fingerprint; a multiple of HASHES
GROWTH = 4  # of the tables, where peeling fails
HASHES = 3  # cells that each digest is in, one in each part of the table
PIECE_WORDS = 4  # mean length of a piece


def piece_digests(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct digests of each row's pieces, with their row, in row order.

    Pieces are paragraphs, cut after words that a hash picks, so an edit changes only the pieces
    around it.
    """
    starts, ends, firsts = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    paragraph = np.cumsum(data == 10)[starts]
    new = np.ones(len(starts), bool)
    picked = span_hashes(data, starts, ends) % np.uint64(PIECE_WORDS) == 0
    new[1:] = (rows[1:] != rows[:-1]) | (paragraph[1:] != paragraph[:-1]) | picked[:-1]
    begin = np.flatnonzero(new)
    digests = span_hashes(data, starts[begin], ends[np.append(begin[1:], len(starts)) - 1])
    return _distinct(rows[begin], digests)


def _distinct(rows: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((digests, rows))
    rows, digests = rows[order], digests[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (digests[1:] != digests[:-1])
    return rows[new], digests[new]


class LookupTables:
    """One table per row, all of the same size."""

    def __init__(self, rows: int, cells: int):
        self.cells = cells
        self.counts = np.zeros(rows * cells, np.int64)
        self.digests = np.zeros(rows * cells, np.uint64)
        self.checks = np.zeros(rows * cells, np.uint64)

    def add(self, rows: np.ndarray, digests: np.ndarray, counts: int | np.ndarray = 1) -> np.ndarray:
        """Add digests to the tables of their rows, or take them out with count -1; gives the cells changed."""
        part = self.cells // HASHES
        places = [rows * self.cells + at * part + (mix(digests + np.uint64(at + 1)) % np.uint64(part)).astype(np.int64) for at in range(HASHES)]
        for place in places:
            np.add.at(self.counts, place, counts)
            np.bitwise_xor.at(self.digests, place, digests)
            np.bitwise_xor.at(self.checks, place, _check(digests))
        return np.concatenate(places)

    def subtract(self, other: LookupTables) -> None:
        self.counts -= other.counts
        self.digests ^= other.digests
        self.checks ^= other.checks

    def peel(self, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Number of digests read back from each row's table, and whether that was all of them."""
        found, changed = np.zeros(rows, np.int64), np.arange(len(self.counts))
        while len(changed):
            single = changed[(np.abs(self.counts[changed]) == 1) & (self.checks[changed] == _check(self.digests[changed]))]
            owner, digests = single // self.cells, self.digests[single]
            order = np.lexsort((digests, owner))
            new = np.ones(len(order), bool)
            new[1:] = (owner[order][1:] != owner[order][:-1]) | (digests[order][1:] != digests[order][:-1])
            single = single[order[new]]
            found += np.bincount(single // self.cells, minlength=rows)
            changed = np.unique(self.add(single // self.cells, self.digests[single], -self.counts[single]))
        left = (self.counts != 0) | (self.digests != 0)
        return found, ~left.reshape(rows, self.cells).any(axis=1)


def _check(digests: np.ndarray) -> np.ndarray:
    return mix(digests ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)


def count_differences(rows: int, one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Number of digests that each row has in only one of two versions."""
    found, open_, cells = np.zeros(rows, np.int64), np.arange(rows), CELLS
    while len(open_):
        tables = []
        for owners, digests in (one, other):
            at = np.minimum(np.searchsorted(open_, owners), len(open_) - 1)
            own = open_[at] == owners
            tables.append(LookupTables(len(open_), cells))
            tables[-1].add(at[own], digests[own])
        tables[0].subtract(tables[1])
        counts, complete = tables[0].peel(len(open_))
        found[open_[complete]] = counts[complete]
        open_, cells = open_[~complete], cells * GROWTH
    return found


def fingerprint(text: Column) -> Column:
    """Fingerprint of each text in base64. Null and empty texts have that of an empty table."""

    @F.arrow_udf("string")
    def make(texts: pa.Array) -> pa.Array:
        found = []
        for first, last, data, offsets in chunks(texts):
            tables = LookupTables(last - first, CELLS)
            tables.add(*piece_digests(data, offsets))
            parts = [tables.counts.astype("<u2"), tables.digests.astype("<u8"), tables.checks.astype("<u4")]
            parts = [p.reshape(last - first, CELLS).view(np.uint8) for p in parts]
            found += [base64.b64encode(row.tobytes()).decode() for row in np.concatenate(parts, axis=1)]
        return pa.array(found, pa.string())

    return make(text)


def likeness(one: Column, other: Column) -> Column:
    """How alike two texts are by their fingerprints, from 0, no piece in common, to 1, all.

    This is one minus the share of differing pieces among the pieces of both. Null counts as
    empty, and two texts without words are alike.
    """

    @F.arrow_udf("double")
    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for first, last, data, offsets in chunks(ones):
            rows = last - first
            pieces = piece_digests(data, offsets), piece_digests(*text_bytes(others.slice(first, rows)))
            total = sum(np.bincount(p[0], minlength=rows) for p in pieces)
            found.append(1 - count_differences(rows, *pieces) / np.maximum(total, 1))
        return pa.array(np.concatenate(found), pa.float64())

    return compare(one, other)
