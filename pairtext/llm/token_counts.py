"""Token counts of texts without encoding them: lengths of frequent pieces are looked up.

Texts are split into the pieces that the tokenizer encodes one by one. How many tokens the
frequent pieces have is sent to all tasks as a small table; other pieces are encoded once per
worker and kept in its cache. Pieces of texts are never shuffled.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairtext.llm.pretokens import piece_starts
from pairtext.llm.text_arrays import chunks, span_hashes

FREQUENT_PIECES = 65_536  # entries of the table that all tasks get: about 1 MB
REPORTED_PIECES = 4_096  # most frequent pieces that each task reports for the table
CACHED_PIECES = 1_000_000


def _byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class PieceLengths:
    """Number of tokens of pieces, from a table of known ones or else from the tokenizer."""

    def __init__(self, tokenizer: str):
        setup = json.loads(tokenizer)
        split = setup["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or setup["normalizer"]:
            raise ValueError("only byte-level tokenizers with the usual split pattern can be counted by pieces")
        added = setup["added_tokens"]
        if len(added) > 1 or any(a["single_word"] or a["lstrip"] or a["rstrip"] for a in added):
            raise ValueError("only tokenizers with at most one plain added token can be counted by pieces")
        self.special = added[0]["content"].encode() if added else b""
        self.model = Tokenizer.from_str(tokenizer).model
        self.letters = _byte_letters()
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def encoded(self, piece: bytes) -> int:
        if piece == self.special:
            return 1
        return len(self.model.tokenize("".join(map(self.letters.__getitem__, piece))))

    def of(self, hashes: np.ndarray, piece, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Lengths of distinct pieces given by hash; `piece(i)` gives the bytes of the i-th."""
        found = np.zeros(len(hashes), np.int64)
        left = np.arange(len(hashes))
        if len(self.hashes) > CACHED_PIECES:
            self.hashes, self.counts = self.hashes[:0], self.counts[:0]
        for known, counts in (frequent, (self.hashes, self.counts)):
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes[left]), len(known) - 1)
                hit = known[at] == hashes[left]
                found[left[hit]] = counts[at[hit]]
                left = left[~hit]
        found[left] = [self.encoded(piece(i)) for i in left.tolist()]
        spot = np.searchsorted(self.hashes, hashes[left])
        self.hashes, self.counts = np.insert(self.hashes, spot, hashes[left]), np.insert(self.counts, spot, found[left])
        return found


@functools.lru_cache(maxsize=2)
def piece_lengths(tokenizer: str) -> PieceLengths:
    """Kept, with its cache, for later tasks of the same worker."""
    return PieceLengths(tokenizer)


def _distinct(data: np.ndarray, offsets: np.ndarray, special: bytes):
    """Pieces of a chunk: starts, distinct hashes, which of them each piece is, and their bytes."""
    starts = piece_starts(data, offsets, special)
    ends = np.append(starts[1:], len(data))
    hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    return starts, hashes, which, lambda i: data[starts[first[i]] : ends[first[i]]].tobytes()


def frequent_pieces(texts: DataFrame, special: bytes) -> list[tuple[int, bytes]]:
    """Hashes and bytes of the pieces that occur most often in all of the texts.

    Every task counts the pieces of its texts and reports the most frequent ones, so what is
    added up across tasks and what reaches the Spark driver is bounded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[int, list] = {}
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                _, hashes, which, piece = _distinct(data, offsets, special)
                counts = np.bincount(which, minlength=len(hashes))
                for i in np.argsort(-counts, kind="stable")[:REPORTED_PIECES].tolist():
                    pieces.setdefault(int(hashes[i]), [0, piece(i)])[0] += int(counts[i])
                if len(pieces) > 8 * REPORTED_PIECES:
                    pieces = dict(sorted(pieces.items(), key=lambda kv: -kv[1][0])[: 4 * REPORTED_PIECES])
        top = sorted(pieces.items(), key=lambda kv: -kv[1][0])[:REPORTED_PIECES]
        yield pa.record_batch([
            pa.array(np.array([h for h, _ in top], np.uint64).view(np.int64)),
            pa.array([p for _, (_, p) in top], pa.binary()), pa.array([n for _, (n, _) in top], pa.int64()),
        ], names=["hash", "piece", "n"])

    counted = texts.mapInArrow(run, "hash long, piece binary, n long")
    top = counted.groupBy("hash").agg(F.sum("n").alias("n"), F.min("piece").alias("piece"))
    rows = top.orderBy(F.desc("n"), "hash").limit(FREQUENT_PIECES).select("hash", "piece").collect()
    return [(row.hash & (2**64 - 1), bytes(row.piece)) for row in rows]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Number of tokens of every text, as the tokenizer of a `tokenizer.json` file gives them.

    No tokens are added around a text. An added token's string inside a text is that token.
    Returns one row per input row: the id column, `n_bytes` in UTF-8, `n_tokens` and
    `over_limit`, whether there are more than `limit` tokens. A null text counts as empty.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        setup = file.read()
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lengths = PieceLengths(setup)
    known = sorted((h, lengths.encoded(piece)) for h, piece in frequent_pieces(texts.select("text"), lengths.special))
    table = np.array([h for h, _ in known], np.uint64), np.array([n for _, n in known], np.int64)
    sent = context.broadcast((setup, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        setup, frequent = sent.value
        lengths = piece_lengths(setup)
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column(1)):
                tokens = np.zeros(last - first, np.int64)
                if len(data):
                    starts, hashes, which, piece = _distinct(data, offsets, lengths.special)
                    total = np.concatenate(([0], np.cumsum(lengths.of(hashes, piece, frequent)[which])))
                    tokens = np.diff(total[np.searchsorted(starts, offsets)])
                yield pa.record_batch(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(offsets)), pa.array(tokens), pa.array(tokens > limit)],
                    names=["id", "n_bytes", "n_tokens", "over_limit"])

    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_column)
