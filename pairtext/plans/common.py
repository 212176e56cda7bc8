"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairtext.session import spread
from pairtext.sources.tables import news_pairs

# The two text fields of a pair, in the order the feature job processes them.
FIELDS = ("article", "highlights")
# Dataset splits; evaluation runs on the held-out two.
TRAIN = "train"
HELD_OUT = ("validation", "test")


def complete_pairs(spark: SparkSession, root: str) -> DataFrame:
    """news_pairs rows whose article and highlights are both present, spread over cores."""
    rows = news_pairs(spark, root).where(F.col("article").isNotNull() & F.col("highlights").isNotNull())
    return spread(rows)


def pairs_with(spark: SparkSession, root: str, *required: str) -> DataFrame:
    """news_pairs rows where every column in ``required`` is non-null."""
    rows = news_pairs(spark, root)
    for c in required:
        rows = rows.where(F.col(c).isNotNull())
    return spread(rows)
