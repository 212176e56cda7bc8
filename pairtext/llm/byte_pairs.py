"""Byte-level BPE: encode texts to token ids and decode ids to bytes, a batch at a time.

Pieces of a batch that have not been seen yet are encoded together. They are bucketed by length
and padded into matrices of token ids, one piece a row. In each round every row merges its
leftmost pair of lowest rank, which a hash table of pairs gives, and closes the gap.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairtext.llm.pretokens import piece_starts
from pairtext.llm.text_arrays import chunks, span_hashes

NO_PAIR = np.int32(2**31 - 1)
LONGEST_ROW = 256  # a longer piece is merged on its own, with a heap
CACHED_PIECES = 1_000_000
MATRIX_CELLS = 1 << 22


class BytePairs:
    """A vocabulary of ranked byte strings. Ranks are the token ids and must be below 65,536."""

    def __init__(self, ranks_file: bytes):
        """`ranks_file`: lines of a base64-coded byte string, a space and its rank."""
        self.ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks_file.splitlines())}
        self.words = [b""] * (max(self.ranks.values()) + 1)
        for word, rank in self.ranks.items():
            self.words[rank] = word
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            (self.ranks[word[:at]] << 16) | self.ranks[word[at:]]: rank
            for word, rank in self.ranks.items()
            for at in range(1, len(word))
            if word[:at] in self.ranks and word[at:] in self.ranks
        }
        self._fill(np.array([*pairs], np.uint64), np.array([*pairs.values()], np.int32))
        self.pieces = np.zeros(0, np.uint64)  # hashes of the pieces seen so far, ascending
        self.piece_at = np.zeros((2, 0), np.int64)  # where their ids begin in `ids`, and how many
        self.ids = np.zeros(0, np.uint32)

    def _fill(self, pairs: np.ndarray, ranks: np.ndarray) -> None:
        """Hash table with linear probing, at most a quarter full."""
        self.bits = int(4 * len(pairs)).bit_length()
        self.slots = np.full(1 << self.bits, 1 << 40, np.uint64)
        self.slot_ranks = np.full(1 << self.bits, NO_PAIR)
        at, left = self._slot(pairs), np.arange(len(pairs))
        while len(left):
            free = self.slots[at[left]] == 1 << 40
            chosen, first = np.unique(at[left[free]], return_index=True)
            placed = left[free][first]
            self.slots[chosen], self.slot_ranks[chosen] = pairs[placed], ranks[placed]
            left = np.setdiff1d(left, placed)
            at[left] = (at[left] + (self.slots[at[left]] != 1 << 40)) & (len(self.slots) - 1)

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens merges to; padding, -1, never merges."""
        pairs = (left.astype(np.uint64) << np.uint64(16)) | right.astype(np.uint64)
        pairs[(left < 0) | (right < 0)] = (1 << 40) - 1
        at = self._slot(pairs)
        ranks = self.slot_ranks[at].copy()
        ranks[self.slots[at] != pairs] = NO_PAIR
        open_ = np.flatnonzero((self.slots[at] != pairs) & (self.slots[at] != 1 << 40))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.slots) - 1)
            held = self.slots[at[open_]]
            hit = open_[held == pairs[open_]]
            ranks[hit] = self.slot_ranks[at[hit]]
            open_ = open_[(held != pairs[open_]) & (held != 1 << 40)]
        return ranks

    def merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Merge every row of a matrix of byte tokens, padded with -1, as far as it goes."""
        done, live = rows, np.arange(len(rows))
        ranks = self.pair_ranks(rows[:, :-1].ravel(), rows[:, 1:].ravel()).reshape(len(rows), -1)
        columns = np.arange(rows.shape[1] - 1)
        rows = rows.copy()
        while len(live):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(live)), at]
            going = best != NO_PAIR
            if not going.all():
                done[live[~going], : rows.shape[1]] = rows[~going]
                done[live[~going], rows.shape[1] :] = -1
                live, rows, ranks, at, best = live[going], rows[going], ranks[going], at[going], best[going]
                if not len(live):
                    break
            each = np.arange(len(live))
            shift = columns[: rows.shape[1] - 1] > at[:, None]
            rows[each, at] = best
            rows = np.where(shift, rows[:, 1:], rows[:, :-1]) if rows.shape[1] > 1 else rows
            last = rows.shape[1] - 1
            if last:
                ranks = np.where(shift[:, :-1], ranks[:, 1:], ranks[:, :-1])
                before = np.flatnonzero(at > 0)
                ranks[before, at[before] - 1] = self.pair_ranks(rows[before, at[before] - 1], rows[before, at[before]])
                after = np.flatnonzero(at < last)
                ranks[after, at[after]] = self.pair_ranks(rows[after, at[after]], rows[after, at[after] + 1])
            else:
                done[live, :1], done[live, 1:] = rows, -1
                break
        return done

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, in time that grows little more than its length."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        first = self.pair_ranks(ids[:-1], ids[1:])
        heap = [(int(first[i]), i, i + 1) for i in np.flatnonzero(first != NO_PAIR)]
        heapq.heapify(heap)
        ids, n = ids.tolist(), len(ids)
        before, after = [*range(-1, n - 1)], [*range(1, n + 1)]
        joined = {i: (int(first[i]), i + 1) for i in range(n - 1)}
        while heap:
            rank, left, right = heapq.heappop(heap)
            if joined.get(left) != (rank, right):
                continue
            ids[left], ids[right] = rank, -1
            after[left] = after[right]
            joined.pop(left), joined.pop(right, None)
            if after[left] < n:
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < n:
                    new = self.ranks.get(self.words[ids[a]] + self.words[ids[b]])
                    joined.pop(a, None)
                    if new is not None:
                        joined[a] = (new, b)
                        heapq.heappush(heap, (new, a, b))
        return [i for i in ids if i >= 0]

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece. A piece that is itself a token stays whole."""
        found: list = [None] * len(pieces)
        lengths = np.array([len(p) for p in pieces], np.int64)
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                found[i] = np.array([rank], np.uint32)
                lengths[i] = 0
            elif len(piece) > LONGEST_ROW:
                found[i] = np.array(self.merge_long(piece), np.uint32)
                lengths[i] = 0
        width = 4
        while width < 2 * LONGEST_ROW:
            bucket = np.flatnonzero((lengths > width // 2 if width > 4 else lengths > 0) & (lengths <= width))
            for part in np.split(bucket, range(MATRIX_CELLS // width, len(bucket), MATRIX_CELLS // width)):
                if not len(part):
                    continue
                padded = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in part), np.uint8)
                rows = self.byte_ids[padded].reshape(len(part), width)
                rows[np.arange(width) >= lengths[part][:, None]] = -1
                rows = self.merge_rows(rows)
                counts = (rows >= 0).sum(axis=1)
                flat = rows[rows >= 0].astype(np.uint32)
                for i, ids in zip(part, np.split(flat, np.cumsum(counts)[:-1]), strict=True):
                    found[i] = ids
            width *= 2
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows of a chunk in a row, and where each row's ids begin."""
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.pieces, hashes), max(len(self.pieces) - 1, 0))
        new = self.pieces[at] != hashes if len(self.pieces) else np.ones(len(hashes), bool)
        if new.any():
            if len(self.pieces) > CACHED_PIECES:
                self.pieces, self.piece_at, self.ids = np.zeros(0, np.uint64), np.zeros((2, 0), np.int64), np.zeros(0, np.uint32)
                new[:] = True
            raw = data.tobytes()
            ids = self.encode_pieces([raw[starts[i] : ends[i]] for i in first[new]])
            counts = np.array([len(i) for i in ids], np.int64)
            places = np.stack([len(self.ids) + np.cumsum(counts) - counts, counts])
            self.ids = np.concatenate([self.ids, *ids])
            spot = np.searchsorted(self.pieces, hashes[new])
            self.pieces = np.insert(self.pieces, spot, hashes[new])
            self.piece_at = np.insert(self.piece_at, spot, places, axis=1)
            at = np.searchsorted(self.pieces, hashes)
        begin, count = self.piece_at[0, at][which], self.piece_at[1, at][which]
        total = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.words.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def vocabulary(ranks_file: bytes) -> BytePairs:
    """The vocabulary of a file's content, kept for later tasks of the same worker."""
    return BytePairs(ranks_file)


def encode_documents(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = True) -> DataFrame:
    """Encode every text, decode the ids again, and give both with their digests.

    Returns one row per input row: the id column, `n_tokens`, `token_ids` (left out unless
    `keep_ids`), `ids_sha256` over the ids as little-endian unsigned 32-bit integers and
    `decoded_sha256` over the decoded bytes. A null text counts as empty and has no tokens.
    `ranks_path` is read once, where this is called, and sent to the tasks.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["n_tokens", *["token_ids"] * keep_ids, "ids_sha256", "decoded_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(ranks.value)
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column(1)):
                ids, begins = pairs.encode(data, offsets)
                parts = [ids[a:b] for a, b in zip(begins[:-1], begins[1:], strict=True)]
                columns = [pa.array(np.diff(begins), pa.int64())]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids.astype(np.int32))))
                columns.append(pa.array([hashlib.sha256(p.astype("<u4").tobytes()).hexdigest() for p in parts]))
                columns.append(pa.array([hashlib.sha256(pairs.decode(p)).hexdigest() for p in parts]))
                yield pa.record_batch([batch.column(0).slice(first, last - first), *columns], names=["id", *names])

    kinds = {"n_tokens": "long", "token_ids": "array<int>"}
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, " + ", ".join(f"{n} {kinds.get(n, 'string')}" for n in names)
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_column)
