"""Approximate statistics that size the models: distinct terms, length quantiles, top terms.

Each is one aggregation whose per-group state is a fixed-size sketch, merged map-side:
HyperLogLog++ for distinct counts and Greenwald-Khanna summaries for quantiles. Top terms
count exactly (a partial hash aggregation whose memory is bounded by the vocabulary and
spills), then keep the best ``k`` per split with a window whose group limit Spark applies
before the shuffle, so each task sends at most ``k`` rows per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairtext.functions import text
from pairtext.plans.common import complete_pairs, pairs_with
from pairtext.plans.profile import field_tokens

# Relative standard deviation of the distinct-count sketch (well inside a 5% error budget).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most rows / 10000.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)
TOP_TERMS = 100


def approx_distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-empty terms and exact row count per split and field."""
    ft = field_tokens(complete_pairs(spark, root), ["split"])
    per_row = ft.select("split", "field", text.non_empty("toks").alias("toks"))
    rows = per_row.groupBy("split", "field").agg(F.count(F.lit(1)).alias("rows"))
    terms = (per_row.select("split", "field", F.explode("toks").alias("term"))
                    .groupBy("split", "field")
                    .agg(F.approx_count_distinct("term", DISTINCT_RSD).alias("distinct_terms")))
    return rows.join(terms, ["split", "field"], "left").select(
        "split", "field", "rows", F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_terms"))


def approx_token_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per split and field: rows and the 50th, 90th and 99th percentile of non-empty token counts."""
    ft = field_tokens(complete_pairs(spark, root), ["split"])
    n = F.size(text.non_empty("toks")).cast("long").alias("n")
    q = F.percentile_approx("n", list(QUANTILES), QUANTILE_ACCURACY)
    return (ft.select("split", "field", n).groupBy("split", "field")
              .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
              .select("split", "field", "rows", *[F.col("_q")[i].cast("long").alias(name)
                                                  for i, name in enumerate(("p50", "p90", "p99"))]))


def approx_top_terms(spark: SparkSession, root: str, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` most frequent non-empty article terms per split, with their occurrences."""
    rows = pairs_with(spark, root, "article").select("split", "article")
    terms = rows.select("split", F.explode(text.non_empty(text.tokens("article"))).alias("term"))
    counts = terms.groupBy("split", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    rank = F.row_number().over(Window.partitionBy("split").orderBy(F.desc("occurrences"), "term"))
    return (counts.select("split", rank.alias("rank"), "term", "occurrences")
                  .where(F.col("rank") <= k))
