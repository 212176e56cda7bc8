"""A quality filter: perplexity under a character n-gram model of trusted text.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing. Its counts come
from all trusted texts. The smoothed weights are split into shards of bounded size; each shard
scores the characters whose context it holds, so a model of any size can score a corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairtext.llm.membership import members_only
from pairtext.llm.text_arrays import chunks

ORDER = 5
BITS = 12  # a character's code point modulo 4,096; an n-gram of five fits in a long
SHARD_ROWS = 3_000_000  # weights in a shard: about 50 MB
SHARDS_AT_ONCE = 4  # in one pass over the texts
COUNTED_GRAMS = 2_000_000  # distinct n-grams that a counting task holds before it sends them on
CALIBRATION_SHARE = 5  # one in so many trusted documents sets thresholds instead of counts
LEAST_TEXTS = 30  # that a language needs to have a limit of its own
EVEN_LENGTH = 1_000  # characters at which chance and real differences between texts spread log perplexity alike


def _mask(length: int) -> int:
    return (1 << BITS * length) - 1


def character_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character of the rows, and where each row's begin.

    A text's first characters follow on newlines.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.int64) & _mask(1)
    begins = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), offsets)
    place = np.arange(len(points)) + (ORDER - 1) * np.repeat(np.arange(1, len(offsets)), np.diff(begins))
    padded = np.full(len(points) + (ORDER - 1) * len(offsets), 10, np.int64)
    padded[place] = points
    grams = np.zeros(len(points), np.int64)
    for back in range(ORDER):
        grams |= padded[place - back] << BITS * back
    return grams, begins


def _count(batches):
    """Counts of the n-grams of each task's texts."""
    kept, size = [], 0

    def counts():
        grams, n = (np.concatenate(c) for c in zip(*kept, strict=True))
        grams, which = np.unique(grams, return_inverse=True)
        return grams, np.bincount(which, weights=n, minlength=len(grams)).astype(np.int64)

    for batch in batches:
        for _, _, data, offsets in chunks(batch.column(0)):
            kept.append(np.unique(character_grams(data, offsets)[0], return_counts=True))
            size += len(kept[-1][0])
            if size > COUNTED_GRAMS:
                kept = [counts()]
                size = len(kept[0][0])
                if 2 * size > COUNTED_GRAMS:
                    yield pa.record_batch([pa.array(c) for c in kept[0]], names=["gram", "n"])
                    kept, size = [], 0
    if kept:
        yield pa.record_batch([pa.array(c) for c in counts()], names=["gram", "n"])


def _discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """What modified Kneser-Ney takes from counts of one, two, and three or more.

    Where the texts are too few or too regular to estimate it, fixed discounts are taken, so
    every character keeps a probability in every context.
    """
    n = [counts_of_counts.get(i, 0) for i in range(5)]
    if all(n[1:]):
        share = n[1] / (n[1] + 2 * n[2])
        found = [i - (i + 1) * share * n[i + 1] / n[i] for i in (1, 2, 3)]
        if all(0 < cut < i for i, cut in enumerate(found, 1)):
            return found
    return [0.5, 1.0, 1.5]


@dataclass
class _Shard:
    """Weights of n-grams and of contexts, sorted by a key that holds the length in its top bits."""

    number: int
    shards: int
    symbols: int
    grams: np.ndarray
    weights: np.ndarray
    contexts: np.ndarray
    back_off: np.ndarray

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """log p(last character | the characters before it); 0 for n-grams of other shards."""
        own = (grams >> BITS & _mask(2)) % self.shards == self.number
        p = np.full(len(grams), 1 / self.symbols)
        for length in range(1, ORDER + 1):
            gram = grams & _mask(length)
            weight, _ = _look_up(self.grams, self.weights, gram | length << 60)
            back, known = _look_up(self.contexts, self.back_off, gram >> BITS | length << 60)
            p = np.where(known, weight + back * p, p)
        return np.where(own, np.log(p), 0.0)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return np.where(found, values[at], 0.0), found


class CharacterModel:
    """Interpolated modified Kneser-Ney model of the characters of some texts."""

    def __init__(self, texts: DataFrame, text_column: str = "text", shard_rows: int = SHARD_ROWS):
        """Count the n-grams of all `texts`. Without any text every character is as likely."""
        spark = texts.sparkSession
        longest = texts.select(text_column).mapInArrow(_count, "gram long, n long")
        levels = [longest.groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()]
        for length in range(ORDER - 1, 0, -1):  # shorter ones count in how many contexts they occur
            shorter = F.col("gram").bitwiseAND(F.lit(_mask(length)))
            levels.append(levels[-1].groupBy(shorter.alias("gram")).agg(F.count("*").alias("n")))
        counts = levels[0].withColumn("length", F.lit(ORDER))
        for at, level in enumerate(levels[1:], 1):
            counts = counts.unionByName(level.withColumn("length", F.lit(ORDER - at)))
        counts = counts.withColumn("context", F.shiftright("gram", BITS)).checkpoint()

        seen: dict[int, dict[int, int]] = {length: {} for length in range(1, ORDER + 1)}
        for row in counts.where("n <= 4").groupBy("length", "n").count().collect():
            seen[row.length][row.n] = row["count"]
        cut = F.array(*[F.array(*map(F.lit, _discounts(seen[length]))) for length in range(1, ORDER + 1)])
        cut = F.element_at(F.element_at(cut, F.col("length")), F.least("n", F.lit(3)).cast("int"))
        cut_counts = counts.withColumn("cut", cut)
        contexts = cut_counts.groupBy("length", "context").agg(
            F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("back_off"))
        weights = cut_counts.join(contexts, ["length", "context"]).select(
            "length", "gram", "context", ((F.col("n") - F.col("cut")) / F.col("total")).alias("weight"))

        rows = counts.count()
        self.shards = max(1, math.ceil(rows / shard_rows))
        symbols = counts.where("length = 1").count() + 1
        self.parts = []
        for number in range(self.shards):
            # Every shard has the short n-grams; longer ones lie with the last two characters of their context.
            held = f"length < 3 or (context & {_mask(2)}) % {self.shards} = {number}"
            grams = self._sorted(weights.where(held), "gram", "weight")
            back = self._sorted(contexts.where(held), "context", "back_off")
            self.parts.append(spark.sparkContext.broadcast(_Shard(number, self.shards, symbols, *grams, *back)))

    @staticmethod
    def _sorted(rows: DataFrame, key: str, value: str) -> tuple[np.ndarray, np.ndarray]:
        table = rows.select(F.col(key).bitwiseOR(F.shiftleft(F.col("length").cast("long"), 60)).alias("key"), F.col(value).cast("float")).toArrow()
        keys, values = table.column(0).to_numpy(), table.column(1).to_numpy()
        order = np.argsort(keys)
        return keys[order], values[order]

    def log_probability(self, text: Column, parts: list) -> Column:
        """Sum of the log probabilities of a text's characters that the given shards hold."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            sums = []
            for _, _, data, offsets in chunks(texts):
                grams, begins = character_grams(data, offsets)
                grams, which = np.unique(grams, return_inverse=True)
                total = np.concatenate(([0.0], np.cumsum(sum(p.value.log_probability(grams) for p in parts)[which])))
                sums.append(np.diff(total[begins]))
            return pa.array(np.concatenate(sums) if sums else [], pa.float64())

        return score(text)

    def with_perplexity(self, docs: DataFrame, text_column: str = "text", name: str = "perplexity") -> DataFrame:
        """Add the perplexity per character of each text; null for a null or empty text."""
        total = f"{name}_sum"
        docs = docs.withColumn(total, F.lit(0.0))
        for at in range(0, self.shards, SHARDS_AT_ONCE):
            docs = docs.checkpoint() if at else docs
            docs = docs.withColumn(total, F.col(total) + self.log_probability(F.col(text_column), self.parts[at : at + SHARDS_AT_ONCE]))
        length = F.char_length(text_column)
        return docs.withColumn(name, F.when(length > 0, F.exp(-F.col(total) / length))).drop(total)


def score_quality(
    docs: DataFrame, trusted: DataFrame, quantile: float = 0.995,
    id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
) -> DataFrame:
    """Perplexity of every document and whether it is within what trusted text of its language has.

    `trusted` has the ids of trusted documents in a column named as in `docs`. The model counts
    four fifths of them; the rest set the limits. A limit is a language's median, widened by the
    given quantile of how far trusted texts of all such languages lie from theirs. Short texts
    vary more by chance, so their limits are wider. Below a quantile of 1, the farthest text
    never sets a limit alone. Languages with few trusted texts have the limit of all languages
    together, and so do documents without a language. Returns one row per input row: id, language, `perplexity`,
    `limit` and `keep`. Null and empty texts have a null perplexity and are not kept. If no
    trusted text is left to set a limit, all other documents are kept.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    ids = trusted.select(F.col(id_column).alias("id")).where("id is not null").distinct()
    fold = F.pmod(F.crc32(F.concat(F.lit("limit"), F.col("id").cast("string"))), F.lit(CALIBRATION_SHARE))
    model = CharacterModel(members_only(texts, ids.where(fold != 0), "id"))
    scored = model.with_perplexity(texts).withColumn("length", F.char_length("text")).drop("text").checkpoint()

    spread = F.sqrt(1 + EVEN_LENGTH / F.greatest("length", F.lit(1)))
    held_out = scored.join(ids.where(fold == 0), "id", "left_semi").where("perplexity is not null")
    held_out = held_out.select("language", F.ln("perplexity").alias("surprise"), spread.alias("spread")).checkpoint()
    middle = F.percentile_approx("surprise", 0.5, 10_000)
    n, centre = held_out.agg(F.count("*"), middle).first()
    centres = held_out.groupBy("language").agg(middle.alias("own"), F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS).drop("n")
    share = quantile if quantile == 1 or not n else min(quantile, max(1 - 1.5 / n, 0.0))

    def farthest(middle: Column) -> Column:
        return F.percentile_approx((F.col("surprise") - middle) / F.col("spread"), share, 10_000)

    own, overall = held_out.join(centres, "language", "left").agg(farthest(F.col("own")), farthest(F.lit(centre).cast("double"))).first()
    limit = F.coalesce(F.col("own") + F.lit(own).cast("double") * spread, F.lit(centre).cast("double") + F.lit(overall).cast("double") * spread)
    limit = F.coalesce(F.exp(limit + 1e-9), F.lit(math.inf))  # a text at the limit is within it
    found = scored.join(centres, "language", "left").withColumn("limit", limit)
    keep = F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False))
    return found.select(F.col("id").alias(id_column), F.col("language").alias(language_column), "perplexity", "limit", keep.alias("keep"))
