"""Phrases whose words stand together more often than apart, counted in tiles of word ranks.

Phrases grow from pairs: two frequent words that stand side by side, then two frequent pairs
that overlap in a word, and so on. Each time the frequent items of the round before are ranked
by their counts. A pair of ranks is a cell of a large square; its busy tiles are counted by
direct address, the others by sorting. Frequent items without a rank, of which there may be any
number, are counted by their hashes instead, so no phrase depends on the number of ranks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairtext.llm.membership import SLOTS, bitmap
from pairtext.llm.text_arrays import chunks, lowered, mix, span_hashes
from pairtext.session import stage

RANKS = 1 << 18  # items that get a rank; all tasks hold them and the bitmap, about 12 MB
TILE_BITS = 10
TILE_CELLS = 1 << 2 * TILE_BITS
BUSY = TILE_CELLS // 16  # a tile with so many pairs is counted by direct address
BUFFERED_PAIRS = 1 << 22

_BREAKS = np.zeros(256, bool)  # characters that end a piece of text: no phrase spans them
_BREAKS[[*b".,;:!?\n\v\f\r"]] = True
_IN_WORD = ~_BREAKS
_IN_WORD[[*b" \t"]] = False


def collocations(
    docs: DataFrame, lang_column: str = "lang", text_column: str = "text", least: int = 30,
    longest: int = 4, covered: tuple[int, int] = (80, 100), top: int = 2000, ranks: int = RANKS,
) -> DataFrame:
    """The phrases of each language whose parts rarely occur without each other.

    A text is lower-cased (A to Z), split into pieces at `.,;:!?` and line breaks, and these into
    words at spaces and tabs. Phrases of 2 to `longest` words that occur `least` times within
    pieces are candidates. A phrase cut in two that occurs a times, its parts l and r times, has
    the score 2,000,000 * a / (l + r), rounded down; its lowest-scoring cut counts, the first one on
    ties. A candidate is left out if a longer one contains it and has the share `covered` of its
    occurrences.

    Returns the `top` phrases of each language by score, occurrences and phrase: `lang`, `rank`,
    `phrase`, `a`, `l`, `r`, `n` (all words of the language) and `score`. A null language is `und`;
    a null text has no words; repeated rows count as often as they occur; texts of any length are
    read whole; other columns are not read. Items are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, phrase string, item long, a long").groupBy("lang", "phrase")
    counted = counted.agg(F.min("item").alias("item"), F.sum("a").alias("a"))
    counted = stage(counted.where((F.col("a") >= least) | F.col("phrase").isNull()), "collocations")
    none = F.array().cast("array<long>")
    levels = [counted.where("phrase is not null").withColumns({"lefts": none, "rights": none, "first": F.lit(None).cast("long"), "second": F.lit(None).cast("long")})]
    for size in range(2, longest + 1):
        frequent = texts.sparkSession.sparkContext.broadcast(Frequent.of(levels[-1], ranks))
        pairs = texts.mapInArrow(_count_pairs(size, frequent), "first long, second long, a long").groupBy("first", "second")
        pairs = pairs.agg(F.sum("a").alias("a")).where(F.col("a") >= least).mapInArrow(_name_pairs, "first long, second long, a long, item long")
        levels.append(stage(_joined(pairs, levels[-1]), "collocations"))

    kept = [_uncovered(level, longer, covered) for level, longer in zip(levels[1:], [*levels[2:], None], strict=True)]
    scored = kept[0] if kept else levels[0].limit(0)
    for level in kept[1:]:
        scored = scored.unionByName(level)
    cut = F.expr("""array_min(transform(lefts, (l, k) -> struct(
        cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + rights[k]) as score, k, l, rights[k] as r)))""")
    scored = scored.select("lang", "phrase", "a", cut.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    words = counted.where("phrase is null").select("lang", F.col("a").alias("n"))
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _joined(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Phrases of one word more, with the counts of the left and the right part of each cut."""
    one = parts.select(F.col("item").alias("first"), "lang", F.struct("phrase", "a", "lefts").alias("one"))
    other = parts.select(F.col("item").alias("second"), F.struct("phrase", "a", "rights").alias("other"))
    return pairs.join(one, "first").join(other, "second").select(
        "lang", F.concat_ws(" ", "one.phrase", F.substring_index("other.phrase", " ", -1)).alias("phrase"), "item", "a",
        F.concat("one.lefts", F.array("one.a")).alias("lefts"), F.concat(F.array("other.a"), "other.rights").alias("rights"), "first", "second")


def _uncovered(level: DataFrame, longer: DataFrame | None, covered: tuple[int, int]) -> DataFrame:
    """Phrases that are not mostly part of a longer one.

    Phrases of one word more suffice: whatever is longer still occurs in no more places.
    """
    if longer is None:
        return level
    around = longer.select(F.explode(F.array("first", "second")).alias("item"), F.col("a").alias("within"))
    around = around.groupBy("item").agg(F.max("within").alias("within"))
    part, whole = covered
    return level.join(around, "item", "left").where(f"within is null or within * {whole} < a * {part}").drop("within")


def pair_items(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The 64-bit hash of two items, in this order."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + mix(second))


def _name_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, second = (np.asarray(batch.column(c)).view(np.uint64) for c in ("first", "second"))
        yield batch.append_column("item", pa.array(pair_items(first, second).view(np.int64)))


@dataclass
class Frequent:
    """The frequent items of a round: ranks of the most frequent ones, and a bitmap of all."""

    by_rank: np.ndarray
    ordered: np.ndarray  # the same hashes, ascending, and the rank of each
    ranks: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, level: DataFrame, ranks: int) -> Frequent:
        top = level.orderBy(F.desc("a"), "item").limit(min(ranks, RANKS)).select("item").toArrow()["item"]
        by_rank = top.to_numpy().astype(np.int64).view(np.uint64)
        order = np.argsort(by_rank)
        held, bits = bitmap(level, F.col("item").bitwiseAND(F.lit(SLOTS - 1))).toArrow(), np.zeros(SLOTS // 64, np.uint64)
        bits[held["word"].to_numpy().astype(np.int64)] = held["bits"].to_numpy().astype(np.int64).view(np.uint64)
        return cls(by_rank, by_rank[order], order.astype(np.int32), bits)

    def rank(self, items: np.ndarray) -> np.ndarray:
        """Rank of each item; -1 for frequent ones without a rank, and a few others; -2 for the rest."""
        slot = items & np.uint64(SLOTS - 1)
        found = np.full(len(items), -2, np.int32)
        may = np.flatnonzero((self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
        if len(may):
            at = np.minimum(np.searchsorted(self.ordered, items[may]), len(self.ordered) - 1)
            found[may] = np.where(self.ordered[at] == items[may], self.ranks[at], -1)
        return found


def _words(langs: list[str], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, row, number of its piece and hash of every word of lower-cased rows."""
    inside = np.concatenate(([False], _IN_WORD[data], [False]))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    pieces = np.searchsorted(np.flatnonzero(_BREAKS[data]), starts) + rows
    keys = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    keys = np.array([keys[lang] for lang in langs], np.uint64)
    return starts, ends, rows, pieces, mix(span_hashes(data, starts, ends) ^ keys[rows])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, and of all words of each language in rows without a phrase."""
    names = ["lang", "phrase", "item", "a"]
    for batch in batches:
        for first, last, data, offsets in chunks(batch.column("text")):
            data, langs = lowered(data), batch.column("lang").slice(first, last - first)
            starts, ends, rows, _, items = _words(langs.to_pylist(), data, offsets)
            items, seen, counts = np.unique(items, return_index=True, return_counts=True)
            lengths = ends[seen] - starts[seen]
            begins = np.concatenate(([0], np.cumsum(lengths)))
            letters = data[np.repeat(starts[seen] - begins[:-1], lengths) + np.arange(begins[-1])]
            phrases = pa.StringArray.from_buffers(len(seen), pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(letters))
            yield pa.record_batch([langs.take(pa.array(rows[seen])), phrases, pa.array(items.view(np.int64)), pa.array(counts)], names=names)
            words = np.bincount(rows, minlength=last - first)
            yield pa.record_batch([langs, pa.nulls(len(words), pa.string()), pa.nulls(len(words), pa.int64()), pa.array(words)], names=names)


def count_tiles(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct pairs of ranks and how often each occurs."""
    per_side = RANKS >> TILE_BITS
    tiles = (first >> TILE_BITS) * per_side + (second >> TILE_BITS)
    sparse = np.ones(len(tiles), bool)
    for tile in np.flatnonzero(np.bincount(tiles, minlength=1) >= BUSY):
        here = tiles == tile
        sparse &= ~here
        inside = (1 << TILE_BITS) - 1
        counts = np.bincount(((first[here] & inside) << TILE_BITS) | (second[here] & inside), minlength=TILE_CELLS)
        cells = np.flatnonzero(counts)
        yield (cells >> TILE_BITS) + (tile // per_side << TILE_BITS), (cells & inside) + (tile % per_side << TILE_BITS), counts[cells]
    codes, counts = np.unique((first[sparse].astype(np.int64) << 32) | second[sparse], return_counts=True)
    yield codes >> 32, codes & 0xFFFFFFFF, counts


def _count_pairs(size: int, frequent):
    """Occurrences of phrases of `size` words whose first and last `size` - 1 words are frequent."""

    def counted(pairs: list[tuple], held: Frequent) -> Iterator[pa.RecordBatch]:
        first, second = (np.concatenate(c) for c in zip(*pairs, strict=True))
        for one, other, counts in count_tiles(first, second):
            yield batch_of(held.by_rank[one], held.by_rank[other], counts)

    def batch_of(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([first.view(np.int64), second.view(np.int64), counts], names=["first", "second", "a"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pairs, waiting = frequent.value, [], 0
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column("text")):
                _, _, _, pieces, items = _words(batch.column("lang").slice(first, last - first).to_pylist(), lowered(data), offsets)
                for _ in range(size - 2):
                    items = pair_items(items[:-1], items[1:])
                ranks = held.rank(items)
                together = pieces[size - 1 :] == pieces[: max(len(pieces) - size + 1, 0)]
                one, other = ranks[:-1], ranks[1:]
                ranked = np.flatnonzero(together & (one >= 0) & (other >= 0))
                pairs.append((one[ranked], other[ranked]))
                waiting += len(ranked)
                if waiting > BUFFERED_PAIRS:
                    yield from counted(pairs, held)
                    pairs, waiting = [], 0
                rest = np.flatnonzero(together & (np.minimum(one, other) == -1))
                if len(rest):
                    codes, seen, counts = np.unique(pair_items(items[rest], items[rest + 1]), return_index=True, return_counts=True)
                    yield batch_of(items[rest[seen]], items[rest[seen] + 1], counts)
        if waiting:
            yield from counted(pairs, held)

    return run
