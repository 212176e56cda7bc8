"""Reading the project's Parquet tables by name from a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def news_pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "news_pairs")
