"""Mix sources to target weights with a tree of budgets.

A token budget is split among the children of each node of a tree, say domain, language and
source, by their weights. A child that has too little text leaves its share to its siblings;
only what a whole branch cannot use goes back to the level above. A leaf reads its documents
in whole epochs, and the last epoch up to its budget, in an order that a seed sets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_BITS = 12  # a leaf's last epoch is cut in one of so many (as a power of two) ranges of its order
BROADCAST_LEAVES = 100_000  # leaves, under 10 MB, that are sent to every task; more are joined by a shuffle


def word_count(text: Column) -> Column:
    """Number of words of each text; a cheap stand-in for its number of tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str | None, float]], budget: Column) -> DataFrame:
    """Split a budget over a tree whose leaves have a `capacity`; adds `budget` to each leaf.

    `weights` has, for each level, the weights of its names; each other name has the weight
    given for None, or else 1. The
    budgets add up to the whole budget or, if that is less, to the capacity of all leaves with
    a positive weight.
    """
    above = leaves.agg(budget.cast("double").alias("budget"))
    for depth, level in enumerate(levels):
        nodes = leaves.groupBy(*levels[: depth + 1]).agg(F.sum("capacity").cast("double").alias("capacity"))
        nodes = nodes.join(above, levels[:depth]) if depth else nodes.crossJoin(F.broadcast(above))  # one row
        weight = F.lit(float(weights[depth].get(None, 1.0)))
        if named := [F.lit(x) for pair in weights[depth].items() if pair[0] is not None for x in pair]:
            weight = F.coalesce(F.create_map(*named)[F.col(level)].cast("double"), weight)
        nodes = nodes.withColumn("weight", weight).where("weight > 0")
        # Children that fill up first come first; the rest share what those leave. The share per
        # weight is largest after the last child that fills up.
        siblings = Window.partitionBy(*levels[:depth]) if depth else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.col("capacity") / F.col("weight"), level)
        filled = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        waiting = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("share", (F.col("budget") - filled) / waiting)
        share = F.greatest(F.max("share").over(siblings), F.lit(0.0))
        above = nodes.select(*levels[: depth + 1], F.least("capacity", F.col("weight") * share).alias("budget"))
    return leaves.join(above, list(levels))


def mix(
    docs: DataFrame, levels: Mapping[str, Column], weights: Sequence[Mapping[str | None, float]], tokens: Column,
    budget_share: float = 1.0, most_epochs: int = 2, seed: int = 0, id_column: str = "doc_id",
) -> DataFrame:
    """Choose documents so that their tokens follow the weights of a tree of sources.

    `levels` names the levels of the tree from the top, each with the expression that places a
    document; a null place is a name of its own, `unknown`. `tokens` is a document's size. The
    budget is `budget_share` of all tokens. No document is read more than `most_epochs` times.
    Returns the columns of `docs` and `epoch`, from 1, with one row per reading of a document;
    an `epoch` of the input is replaced. Documents without tokens are read in every whole epoch
    of their leaf. The same rows and seed give the same choice; rows with equal ids are chosen
    together within an epoch.
    """
    keys = [f"_level_{at}" for at in range(len(levels))]
    places = [F.coalesce(place.cast("string"), F.lit("unknown")) for place in levels.values()]
    sizes = docs.select(*[p.alias(k) for p, k in zip(places, keys, strict=True)], F.col(id_column).alias("id"), tokens.alias("tokens")).checkpoint()

    leaves = sizes.groupBy(*keys).agg(F.sum("tokens").alias("tokens")).withColumn("capacity", F.col("tokens") * most_epochs)
    leaves = leaf_budgets(leaves, keys, weights, F.sum("tokens") * budget_share)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(0))
    leaves = leaves.select(*keys, whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest")).checkpoint()
    leaves = F.broadcast(leaves) if leaves.count() <= BROADCAST_LEAVES else leaves

    def place_in_order(epoch: Column, identity: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, identity)

    # Token sums of ranges of the order show in which range a leaf's last epoch ends; only the
    # documents of that range are sorted.
    ordered = sizes.join(leaves, keys).withColumn("place", place_in_order(F.col("whole"), F.col("id")))
    ordered = ordered.withColumn("range", F.shiftright("place", 64 - ORDER_BITS))
    ranges = ordered.groupBy(*keys, "range", "rest").agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy(*keys).orderBy("range"))
    ends = ranges.withColumn("before", upto - F.col("tokens")).where("before <= rest")
    ends = ends.groupBy(*keys).agg(F.max_by(F.struct("range", "before"), "range").alias("end"))
    within = ordered.join(ends, keys).where("range = end.range")
    read = F.col("end.before") + F.sum("tokens").over(Window.partitionBy(*keys).orderBy("place"))
    last = within.withColumn("read", read).groupBy(*keys).agg(
        F.max(F.when(F.col("read") <= F.col("rest") + 1e-6, F.col("place"))).alias("last"),
        F.min(F.shiftleft("range", 64 - ORDER_BITS)).alias("start"))
    cuts = leaves.join(last, keys, "left").select(*keys, "whole", F.col("last"), "start").checkpoint()
    cuts = F.broadcast(cuts) if cuts.count() <= BROADCAST_LEAVES else cuts

    # A document travels as one column, so that no name of its own can clash.
    whole_row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "epoch"]).alias("document")
    placed = docs.select(whole_row, F.col(id_column).alias("id"), *[p.alias(k) for p, k in zip(places, keys, strict=True)]).join(cuts, keys)
    place = place_in_order(F.col("whole"), F.col("id"))
    partly = F.coalesce(F.when(F.col("last").isNotNull(), place <= F.col("last")).otherwise(place < F.col("start")), F.lit(False))
    readings = F.col("whole") + partly.cast("long")
    chosen = placed.withColumn("epoch", F.when(readings > 0, F.sequence(F.lit(1), readings.cast("int"))))
    return chosen.select("document.*", F.explode("epoch").alias("epoch"))
