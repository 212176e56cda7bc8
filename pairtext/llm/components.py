"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns `node` and `component`.

    `edges` has two columns of the same type, whose rows connect two nodes; rows with a null
    are ignored. Each round links every neighbour of a node, and the node itself, to the
    smallest node around it, first among larger neighbours and then among smaller ones. The
    number of edges never grows, and long chains shrink by about half per round. Rounds end
    when the edges no longer change; each is checkpointed, so a lost executor costs one round.
    """
    left, right = edges.columns
    pairs = edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
    pairs = pairs.where("node > low").distinct().checkpoint()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), "node").alias("to"))
        larger = both.where("low > node").join(lowest, "node").select(F.col("low").alias("node"), F.col("to").alias("low"))
        pairs = larger.where("node > low").distinct()
        lowest = pairs.groupBy("node").agg(F.min("low").alias("to"))
        joined = pairs.join(lowest, "node")
        pairs = joined.select(F.col("low").alias("node"), F.col("to").alias("low")).unionByName(
            joined.select("node", F.col("to").alias("low"))
        ).where("node > low").distinct().checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return pairs.select("node", F.col("low").alias("component")).unionByName(roots)
