"""Near-duplicate articles by word 3-gram shingles, MinHash and banded LSH.

Plan: reduce every article to its normalized token sequence and collapse identical
sequences to one document (identical texts are exact matches and are paired directly);
hash each document's MinHash signature into one key per band; documents that share a key are
candidates, and only their texts are exchanged, to verify each pair with the exact Jaccard of
the two shingle sets; map document pairs back to pair ids. With 10 bands of 5 hashes, a pair
with Jaccard 0.9 shares a band with probability above 0.999 and one with 0.8 about 0.98,
while pairs under 0.5 rarely become candidates. Only verified pairs are returned, so every
reported Jaccard is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairtext.functions import text
from pairtext.plans.common import pairs_with
from pairtext.session import stage

SHINGLE = 3
BANDS = 10
ROWS_PER_BAND = 5
THRESHOLD = 0.8
BLOCK_TEXTS = 32


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Another 64-bit hash of every hash, for each seed."""
    values = (values ^ np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ values >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)


def band_keys(hashes: Column, bands: int, rows_per_band: int) -> Column:
    """One key per band from the MinHash values of a text's shingles; ``hashes`` are those of its tokens, at least SHINGLE."""

    def of_block(texts: pa.Array) -> np.ndarray:
        offsets = texts.offsets.to_numpy() - texts.offsets[0].as_py()
        tokens = texts.flatten().to_numpy().view(np.uint64)
        grams = np.zeros(len(tokens), np.uint64)
        for place in range(SHINGLE):
            grams += mixed(np.roll(tokens, -place), place)
        across = offsets[1:, None] - np.arange(1, SHINGLE)  # shingles that would go on in the next text
        found = np.zeros((len(texts), bands), np.uint64)
        for slot in range(bands * rows_per_band):
            values = mixed(grams, slot)
            values[across] = np.iinfo(np.uint64).max
            band = slot // rows_per_band
            found[:, band] = mixed(found[:, band] ^ np.minimum.reduceat(values, offsets[:-1]), slot)
        return found

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def keys(texts: pa.Array) -> pa.Array:
        # Blocks small enough for the processor's cache take a fraction of the time.
        found = [of_block(texts.slice(at, BLOCK_TEXTS)).ravel().view(np.int64) for at in range(0, len(texts), BLOCK_TEXTS)]
        return pa.ListArray.from_arrays(np.arange(0, len(texts) * bands + 1, bands, np.int32), np.concatenate(found or [np.zeros(0, np.int64)]))

    return keys(hashes)


@F.arrow_udf(T.DoubleType())
def jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard similarity of the shingle sets of two texts, given as tokens joined by spaces."""

    def shingles(words: str) -> set:
        tokens = words.split(" ")
        return set(zip(*(tokens[place:] for place in range(SHINGLE))))

    pairs = ((shingles(x), shingles(y)) for x, y in zip(a.to_pylist(), b.to_pylist()))
    return pa.array([len(x & y) / len(x | y) for x, y in pairs], pa.float64())


def near_duplicate_pairs(rows: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS,
                         rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """``(left_pair_id, right_pair_id, jaccard)`` for pair ids with near-copy articles."""
    # Exploding an array of one text makes Spark clean it once, not again in each expression that uses it.
    docs = rows.select("pair_id", F.explode(F.array(text.normalized("article"))).alias("words"))
    tokens = F.split("words", " ")
    keys = band_keys(F.transform(tokens, lambda t: F.xxhash64(t)), bands, rows_per_band)
    docs = stage(docs.where(F.size(tokens) >= SHINGLE).select("pair_id", F.sha2("words", 256).alias("d"), "words", keys.alias("keys")),
                 "near_duplicates")
    ids = docs.select("d", "pair_id").distinct()

    banded = docs.select("d", "keys").dropDuplicates(["d"]).select("d", F.posexplode("keys").alias("band", "key"))
    left, right = banded.alias("l"), banded.alias("r")
    candidates = stage(left.join(right, ["band", "key"])
                           .where(F.col("l.d") < F.col("r.d"))
                           .select(F.col("l.d").alias("d1"), F.col("r.d").alias("d2")).distinct(), "near_duplicates", "candidates")
    compared = candidates.select(F.explode(F.array("d1", "d2")).alias("d")).distinct()
    texts = docs.select("d", "words").join(compared, "d", "left_semi").dropDuplicates(["d"])
    verified = (candidates.join(texts.select(F.col("d").alias("d1"), F.col("words").alias("w1")), "d1")
                          .join(texts.select(F.col("d").alias("d2"), F.col("words").alias("w2")), "d2")
                          .select("d1", "d2", jaccard("w1", "w2").alias("j"))
                          .where(F.col("j") >= threshold))
    i1 = ids.withColumnRenamed("d", "d1").withColumnRenamed("pair_id", "p1")
    i2 = ids.withColumnRenamed("d", "d2").withColumnRenamed("pair_id", "p2")
    across = verified.join(i1, "d1").join(i2, "d2").select("p1", "p2", "j")
    # Identical token sequences have identical shingle sets: every pair of their ids matches.
    same = (ids.alias("a").join(ids.alias("b"), "d")
               .where(F.col("a.pair_id") < F.col("b.pair_id"))
               .select(F.col("a.pair_id").alias("p1"), F.col("b.pair_id").alias("p2"),
                       F.lit(1.0).alias("j")))
    both = across.unionByName(same).where(F.col("p1") != F.col("p2"))
    ordered = both.select(F.least("p1", "p2").alias("left_pair_id"),
                          F.greatest("p1", "p2").alias("right_pair_id"), "j")
    return ordered.groupBy("left_pair_id", "right_pair_id").agg(F.max("j").alias("jaccard"))


def near_duplicate_articles(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_pairs(pairs_with(spark, root, "article"))
