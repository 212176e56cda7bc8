"""Hashed term frequencies and document frequencies.

Term counts come from MLlib's ``HashingTF`` (MurmurHash3 x86 32, seed 42, non-negative
modulo the width), which counts inside each row without a shuffle. Document frequencies
for any number of scopes (split, field, ...) come from one aggregation over the stored
bucket indices, combined map-side, so a single pass covers every scope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairtext.functions import text
from pairtext.functions.vectors import DEFAULT_WIDTH, cells, opened


def hash_counts(df: DataFrame, tokens_col: str, out_col: str,
                width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out_col``: sparse bucket counts of ``tokens_col``; null tokens give null.

    HashingTF itself fails on a null array. Callers filter null texts, but the optimizer may
    evaluate a pushed-down predicate on the counts before that filter, so the hashing input
    is made null-safe and the result nulled again where the tokens are null.
    """
    terms = f"_{out_col}_terms"
    safe = df.withColumn(terms, F.coalesce(F.col(tokens_col), F.array().cast("array<string>")))
    hashed = HashingTF(inputCol=terms, outputCol=out_col, numFeatures=width).transform(safe)
    return hashed.withColumn(out_col, F.when(F.col(tokens_col).isNotNull(), F.col(out_col))).drop(terms)


def featurize_tokens(df: DataFrame, fields: Sequence[str], width: int = DEFAULT_WIDTH,
                     tokens_prefix: str = "tokens_", raw_prefix: str = "raw_features_") -> DataFrame:
    """Hash ``tokens_<f>`` into ``raw_features_<f>`` for every field ``f``."""
    for f in fields:
        df = hash_counts(df, f"{tokens_prefix}{f}", f"{raw_prefix}{f}", width)
    return df


def field_vectors(df: DataFrame, keep: Sequence[str], fields: Sequence[str],
                  raw_prefix: str = "raw_features_") -> DataFrame:
    """Stack the per-field raw vectors into rows ``(keep..., field, vec)``.

    One row per input row and field, so a single aggregation can fit all fields at once.
    """
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{raw_prefix}{f}").alias("vec")) for f in fields
    ]))
    return df.select(*keep, stacked.alias("_fv")).select(*keep, "_fv.field", "_fv.vec")


def long_counts(df: DataFrame, keep: Sequence[str], vec_col: str = "vec") -> DataFrame:
    """One row per stored vector entry: ``(keep..., bucket, tf)`` with tf as a long."""
    return (df.select(*keep, F.inline(cells(vec_col)))
              .withColumn("tf", F.col("value").cast("long")).drop("value"))


def idf(m: Column, df_count: Column) -> Column:
    """``ln((m + 1) / (df + 1))``, MLlib's smoothed inverse document frequency."""
    return F.log((m.cast("double") + 1.0) / (df_count.cast("double") + 1.0))


def scope_sizes(rows: DataFrame, scope: Sequence[str]) -> DataFrame:
    """``(scope..., m)``: rows per scope."""
    if scope:
        return rows.groupBy(*scope).agg(F.count(F.lit(1)).alias("m"))
    return rows.agg(F.count(F.lit(1)).alias("m"))


def idf_table(vectors: DataFrame, scope: Sequence[str], vec_col: str = "vec") -> DataFrame:
    """``(scope..., bucket, m, df, idf)`` for every bucket hit in its scope.

    ``vectors`` holds one row per document and scope with a sparse count vector, whose
    indices are distinct, so counting index occurrences counts documents. The aggregation
    is partial per task (at most width keys per scope) before the shuffle; ``m`` is the
    number of rows of the scope, joined from a table with one row per scope.
    """
    scope = list(scope)
    key = scope or ["_scope_key"]
    if not scope:
        vectors = vectors.withColumn("_scope_key", F.lit(0))
    dfs = (vectors.select(*key, F.explode(opened(vec_col)["indices"]).alias("bucket"))
                  .groupBy(*key, "bucket").agg(F.count(F.lit(1)).alias("df")))
    out = dfs.join(scope_sizes(vectors, key), key, "inner")
    return out.select(*scope, "bucket", "m", "df", idf(F.col("m"), F.col("df")).alias("idf"))


def normalize_and_hash(df: DataFrame, fields: Sequence[str], width: int = DEFAULT_WIDTH,
                       pattern: str = text.STRIP_PATTERN) -> DataFrame:
    """Add ``clean_<f>``, ``tokens_<f>`` and ``raw_features_<f>`` for each field."""
    cols = {}
    for f in fields:
        cols[f"clean_{f}"] = text.clean(f, pattern)
        cols[f"tokens_{f}"] = text.tokenize(text.clean(f, pattern))
    return featurize_tokens(df.withColumns(cols), fields, width)
