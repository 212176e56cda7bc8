"""Which tokens of two tokenizers cover the same bytes of a text.

Both token lists of a text end at the same byte. Where tokens of both end at one byte, the lists
are cut into groups; within a group every end of either side closes one more overlapping pair.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pairtext.llm.byte_pairs import BytePairs
from pairtext.llm.text_arrays import chunks
from pairtext.llm.token_counts import _byte_letters
from pairtext.session import run_dir

FREQUENT_PAIRS = 1 << 19  # pairs whose counts all tasks get: about 9 MB; counts of others are joined

_TEXT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


class Tokenizers:
    """A byte-level BPE vocabulary (A) and a SentencePiece model (B), and the bytes of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        setup = json.loads(byte_level)
        split = setup["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or setup["normalizer"]:
            raise ValueError("the first tokenizer must be a byte-level one with the usual split pattern")
        byte_of = {letter: byte for byte, letter in enumerate(_byte_letters())}
        added = {a["content"] for a in setup["added_tokens"]}
        words = {bytes(map(byte_of.__getitem__, word)): rank for word, rank in setup["model"]["vocab"].items() if word not in added}
        merged = [words[bytes(map(byte_of.__getitem__, "".join(m if isinstance(m, list) else m.split(" "))))] for m in setup["model"]["merges"]]
        if any(after <= before for before, after in zip(merged, merged[1:], strict=False)):
            raise ValueError("the ids of the first tokenizer must follow the order of its merges")
        self.byte_level = BytePairs(b"\n".join(base64.b64encode(word) + b" %d" % rank for word, rank in words.items()))
        self.pieces = SentencePieceProcessor(model_proto=pieces)
        ids = range(self.pieces.get_piece_size())
        self.piece_bytes = [
            bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self.pieces.id_to_piece, ids), strict=True)]
        self.lengths = [np.array([*map(len, held)], np.int64) for held in (self.byte_level.words, self.piece_bytes)]
        self.decimals = [f"{i}{end}" for end in ",|;" for i in range(max(map(len, self.lengths)))]

    def encode(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids and where each text's begin, for both; texts that B does not give back have none. `data` holds each text behind a space."""
        ids, begins = self.byte_level.encode(data, offsets)
        found = self.pieces.encode(texts.to_pylist(), num_threads=1)
        counts, raw = np.array([*map(len, found)], np.int64), data.tobytes()
        same = [b"".join(map(self.piece_bytes.__getitem__, f)) == raw[a:b] for f, a, b in zip(found, offsets[:-1], offsets[1:], strict=True)]
        if not all(same):
            ids, begins = ids[np.repeat(same, np.diff(begins))], np.append(0, np.cumsum(np.diff(begins) * same))
            found, counts = [f for f, s in zip(found, same, strict=True) if s], counts * same
        return ids.astype(np.int64), begins, np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum())), np.append(0, np.cumsum(counts))


@functools.lru_cache(maxsize=2)
def tokenizers(byte_level: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def common_ends(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """Number of tokens of each list up to every byte where tokens of both end."""
    index_a, index_b = (dict(zip(ends, range(1, len(ends) + 1), strict=True)) for ends in (ends_a, ends_b))
    shared = sorted(index_a.keys() & index_b.keys())
    return [*map(index_a.__getitem__, shared)], [*map(index_b.__getitem__, shared)]


def align_tokenizers(
    docs: DataFrame, byte_level_path: str, pieces_path: str, id_column: str = "doc_id", text_column: str = "text",
    frequent: int = FREQUENT_PAIRS,
) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a SentencePiece model (B) on every text.

    A encodes the text behind a space, which B adds by itself; special tokens are plain text.
    Tokens are linked where their bytes overlap. The count of a pair of ids is the number of
    documents of the whole table in which it is linked.

    Returns one row per input row: the id column, `n_a` and `n_b` tokens, `n_groups` between
    common ends, `n_links`, `n_best` links with the highest count that their A id has,
    `count_sum` over all links, and `groups_sha256` of the ids as `a1,a2|b1;a3|b2,b3`. Texts that
    are null or empty, or that B does not give back byte by byte, have no tokens: zeros and ''.
    Repeated rows count as documents of their own; texts of any length are aligned whole; other
    columns are not read. `frequent` bounds the counts that tasks hold, not the result.
    """
    spark = docs.sparkSession
    files = []
    for path in (byte_level_path, pieces_path):
        with open(path, "rb") as file:
            files.append(spark.sparkContext.broadcast(file.read()))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    target = f"{run_dir(spark, 'alignment')}/links"
    linked = texts.mapInArrow(_align(*files), f"""row long, id {kind}, n_a long, n_b long, n_groups long, n_links long,
        groups_sha256 string, pairs array<long>, times array<int>""")
    linked.write.option("compression", "zstd").parquet(target)
    linked = spark.read.parquet(target)

    counts = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("docs").alias("most"))
    counts = counts.join(highest, F.shiftright("pair", 32) == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    counts.write.parquet(f"{target}-counts")
    counts = spark.read.parquet(f"{target}-counts")
    table = counts.orderBy(F.desc("docs"), "pair").limit(frequent).toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "docs", "best")])

    summed = linked.select("row", "id", *_TEXT_COLUMNS, "pairs", "times").mapInArrow(_sum_counts(table), f"""row long, id {kind},
        n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long, pairs array<long>, times array<int>""")
    rare = summed.where(F.size("pairs") > 0).select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    rare = rare.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(counts, "pair")
    rare = rare.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("docs")).alias("rare_sum"))
    return summed.join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def _align(byte_level, pieces):
    """Groups and distinct linked pairs of every text. A pair is the A id times 2^32 plus the B id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = tokenizers(byte_level.value, pieces.value)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
            for first, last, data, offsets in chunks(spaced):
                columns = _aligned_chunk(held, *held.encode(texts.slice(first, last - first), data, offsets))
                rows = pa.array(np.arange(row, row + last - first))
                row += last - first
                yield pa.record_batch([rows, batch.column("id").slice(first, last - first), *columns], names=["row", "id", *_TEXT_COLUMNS, "pairs", "times"])

    return run


def _aligned_chunk(held: Tokenizers, ids_a: np.ndarray, begins_a: np.ndarray, ids_b: np.ndarray, begins_b: np.ndarray) -> list[pa.Array]:
    # Ends count on from text to text, so that each text's last end is a common one.
    ends_a, ends_b = np.cumsum(held.lengths[0][ids_a]), np.cumsum(held.lengths[1][ids_b])
    cuts_a, cuts_b, groups = [0], [0], []
    for a, next_a, b, next_b in zip(begins_a[:-1].tolist(), begins_a[1:].tolist(), begins_b[:-1].tolist(), begins_b[1:].tolist(), strict=True):
        shared_a, shared_b = common_ends(ends_a[a:next_a].tolist(), ends_b[b:next_b].tolist())
        cuts_a += [a + at for at in shared_a]
        cuts_b += [b + at for at in shared_b]
        groups.append(len(shared_a))
    cuts_a, cuts_b = np.array(cuts_a), np.array(cuts_b)
    sizes_a, sizes_b = np.diff(cuts_a), np.diff(cuts_b)

    # The ids of each group in a row, A's first, as decimals with the sign that follows each.
    written = np.empty(len(ids_a) + len(ids_b), np.int64)
    kinds = len(held.decimals) // 3
    ids = ids_a.copy()
    ids[cuts_a[1:] - 1] += kinds
    written[np.arange(len(ids_a)) + np.repeat(cuts_b[:-1], sizes_a)] = ids
    ids = ids_b.copy()
    ids[cuts_b[1:] - 1] += 2 * kinds
    written[np.arange(len(ids_b)) + np.repeat(cuts_a[1:], sizes_b)] = ids
    begins = (begins_a + begins_b).tolist()
    digests = [
        hashlib.sha256("".join(map(held.decimals.__getitem__, written[a:b].tolist()))[:-1].encode()).hexdigest() if a < b else ""
        for a, b in zip(begins[:-1], begins[1:], strict=True)]

    ends = np.union1d(ends_a, ends_b)
    at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
    rows = np.searchsorted(begins_a, at_a, side="right") - 1
    pairs = (ids_a[at_a] << 32) | ids_b[at_b]
    order = np.lexsort((pairs, rows))
    rows, pairs = rows[order], pairs[order]
    new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (rows[1:] != rows[:-1]))[: len(pairs)])
    texts = len(begins_a) - 1
    held_by = pa.array(np.searchsorted(rows[new], np.arange(texts + 1)).astype(np.int32))
    return [
        pa.array(np.diff(begins_a)), pa.array(np.diff(begins_b)), pa.array(groups, pa.int64()), pa.array(np.bincount(rows, minlength=texts)), pa.array(digests, pa.string()),
        pa.ListArray.from_arrays(held_by, pa.array(pairs[new])), pa.ListArray.from_arrays(held_by, pa.array(np.diff(np.append(new, len(pairs))).astype(np.int32)))]


def _sum_counts(table):
    """Sums over the links whose pair is in the table; the other pairs stay in the row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = table.value
        for batch in batches:
            begins = np.append(0, np.cumsum(np.asarray(pc.list_value_length(batch.column("pairs")))))
            pairs, times = np.asarray(batch.column("pairs").flatten()), np.asarray(batch.column("times").flatten())
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = []
            for each in ((best[at] & found) * times, docs[at] * found * times) if len(known) else (np.zeros(len(pairs), np.int64),) * 2:
                sums.append(pa.array(np.diff(np.append(0, np.cumsum(each, dtype=np.int64))[begins])))
            left = pa.array(np.append(0, np.cumsum(~found))[begins].astype(np.int32))
            rest = [pa.ListArray.from_arrays(left, pa.array(c[~found])) for c in (pairs, times)]
            yield pa.record_batch([*batch.columns[:-2], *sums, *rest], names=["row", "id", *_TEXT_COLUMNS, "n_best", "count_sum", "pairs", "times"])

    return run
