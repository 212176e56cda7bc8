"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a sample of vectors is cut into partitions of equal size that keep
neighbours together. A small classifier learns which partitions the neighbours of a vector lie
in. It places every vector in its likeliest partition and sends each query to several; there
the query is compared with all vectors exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 12_000  # that partitions and classifier are fitted on
PARTITIONS = 16
PARTITION_SAMPLES = 256  # a partition has at least so many vectors of the sample; small tables have fewer partitions
GRAPH_NEIGHBOURS = 10
REFINEMENTS = 30
HIDDEN = 64
STEPS = 1_200
BATCH = 256
PROBES = 12  # partitions that a query is sent to; vectors in clear clusters need far fewer
BLOCK_ROWS = 20_000  # vectors of a partition, and queries, that meet in one task


@dataclass
class Router:
    """Network with one hidden layer that gives the probability of each partition."""

    layers: list[np.ndarray]  # weights and biases in turn

    def probabilities(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(unit @ self.layers[0] + self.layers[1], 0)
        margins = hidden @ self.layers[2] + self.layers[3]
        margins = np.exp(margins - margins.max(axis=1, keepdims=True))
        return hidden, margins / margins.sum(axis=1, keepdims=True)


def neighbour_graph(unit: np.ndarray, count: int) -> np.ndarray:
    """Indexes of the `count` nearest other rows of each row."""
    found = []
    for at in range(0, len(unit), 512):
        near = unit[at : at + 512] @ unit.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(-near, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def balanced_partitions(unit: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Partition of each row, all of about equal size, with few neighbours in different ones.

    Rows start with the nearest of some random rows and then move, round by round, to where most
    of their neighbours are. Partitions over their size give up the rows that want to leave least.
    """
    random = np.random.default_rng(7)
    centres = unit[random.choice(len(unit), parts, replace=False)]
    room = -(-len(unit) * 21 // (20 * parts))
    votes = unit @ centres.T
    for step in range(REFINEMENTS):
        own = np.full(len(unit), -1)
        sizes = np.zeros(parts, np.int64)
        ranked = np.argsort(-votes, axis=1)
        for choice in range(parts):  # rows in order of how much they want a partition, while it has room
            waiting = np.flatnonzero(own < 0)
            wish = ranked[waiting, choice]
            order = waiting[np.lexsort((-votes[waiting, wish], wish))]
            wish = ranked[order, choice]
            place = np.arange(len(order)) - np.searchsorted(wish, wish)
            taken = place < room - sizes[wish]
            own[order[taken]] = wish[taken]
            sizes = np.bincount(own[own >= 0], minlength=parts)
        around = np.zeros((len(unit), parts))
        for column in graph.T:
            np.add.at(around, (np.arange(len(unit)), own[column]), 1)
            np.add.at(around, (column, own), 1)
        centres = np.stack([unit[own == p].mean(axis=0) for p in range(parts)])
        votes = around + 0.5 * (np.arange(parts) == own[:, None]) + unit @ centres.T
    return own


def fit(vectors: np.ndarray, parts: int) -> Router:
    """Learn to route from a sample of vectors."""
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    random = np.random.default_rng(5)
    graph = neighbour_graph(unit, min(GRAPH_NEIGHBOURS, len(unit) - 1))
    own = balanced_partitions(unit, graph, parts)
    wanted = np.zeros((len(unit), parts), np.float32)
    for column in np.concatenate([graph, np.arange(len(unit))[:, None]], axis=1).T:
        wanted[np.arange(len(unit)), own[column]] += 1
    wanted /= wanted.sum(axis=1, keepdims=True)
    width = unit.shape[1]
    router = Router([random.normal(0, (2 / width) ** 0.5, (width, HIDDEN)).astype(np.float32) * 3, np.zeros(HIDDEN, np.float32),
                     random.normal(0, 0.1, (HIDDEN, parts)).astype(np.float32), np.zeros(parts, np.float32)])
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in router.layers]
    for step in range(1, STEPS + 1):
        chosen = random.integers(0, len(unit), BATCH)
        hidden, p = router.probabilities(unit[chosen])
        error = (p - wanted[chosen]) / BATCH
        back = (error @ router.layers[2].T) * (hidden > 0)
        slopes = [unit[chosen].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
        for value, slope, (mean, square) in zip(router.layers, slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= (0.01 * (1 - step / (STEPS + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return router


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column, all of one length, as doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _nearest(count: int):
    """Exact search of one block of vectors for each query of the block."""

    def run(table: pa.Table) -> pa.Table:
        asks = np.asarray(table.column("ask").to_numpy())
        order = np.argsort(table.column("id").to_numpy(), kind="stable")
        ids, asks = table.column("id").to_numpy()[order], asks[order]
        vectors = _matrix(table.column("vector"))[order]
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        queries, query_ids, query_lengths = vectors[asks], ids[asks], lengths[asks]
        vectors, ids, lengths = vectors[~asks], ids[~asks], lengths[~asks]
        unit = vectors / lengths[:, None]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for at in range(0, len(queries) if len(ids) else 0, 128):
            near = (queries[at : at + 128] / query_lengths[at : at + 128, None]) @ unit.T
            for row, scores in enumerate(near, at):
                scores[ids == query_ids[row]] = -np.inf
                last = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
                close = np.flatnonzero((scores >= last - 1e-9) & (scores > -np.inf))
                # The same sum for equal vectors, wherever they stand, so that they tie.
                exact = (vectors[close] * queries[row]).sum(axis=1) / (lengths[close] * query_lengths[row])
                best = np.lexsort((ids[close], -exact))[:count]
                found.append((np.full(len(best), query_ids[row]), ids[close][best], exact[best]))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], names=["query_id", "found_id", "score"])

    return run


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, count: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
    sample_rows: int = SAMPLE_ROWS, partitions: int = PARTITIONS, probes: int = PROBES,
) -> DataFrame:
    """The `count` nearest vectors by cosine of every row for which `is_query` holds.

    All rows but the query's own are searched. Vectors that are null, zero or hold a null or a
    non-finite component take no part, nor do those of another length than most, or without an
    id. Returns `query_id`, `rank` from 1, the id column and `score`, the cosine in double
    precision; ties go to the smaller id. Rows that share an id are never each other's
    neighbours. Partitions are fitted on at most `sample_rows` vectors, drawn by hash; a table
    with few vectors is one partition and its result exact.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("ask"))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("vector") == (common.width if common else 0))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = [_matrix(batch.column(0)) for batch in batches if batch.num_rows]
        parts = min(partitions, sum(map(len, drawn)) // PARTITION_SAMPLES)
        layers = fit(np.concatenate(drawn), parts).layers if parts > 1 else []
        yield pa.record_batch([
            pa.array([*range(len(layers))], pa.int32()), pa.array([x.shape[-1] for x in layers], pa.int32()),
            pa.array([x.ravel() for x in layers], pa.list_(pa.float32()))], names=["layer", "width", "weights"])

    # The bounded sample is fitted in one task, so the Spark driver only gets the weights.
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").repartition(1)
    layers = sorted(drawn.mapInArrow(train, "layer int, width int, weights array<float>").collect())
    layers = [np.array(x.weights, np.float32).reshape((-1, x.width) if x.layer % 2 == 0 else -1) for x in layers]
    router = Router(layers) if layers else None
    sent = vectors.sparkSession.sparkContext.broadcast(router)

    @F.arrow_udf("array<int>")
    def likeliest(column: pa.Array) -> pa.Array:
        if sent.value is None:
            ranked = np.zeros((len(column), 1), np.int32)
        else:
            unit = _matrix(column)
            unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
            ranked = np.argsort(-sent.value.probabilities(unit.astype(np.float32))[1], axis=1)[:, :probes].astype(np.int32)
        return pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * ranked.shape[1], ranked.ravel())

    placed = rows.withColumn("parts", likeliest("vector")).checkpoint()
    held = placed.select(F.lit(False).alias("ask"), "id", "vector", F.col("parts")[0].alias("part"))
    asked = placed.where("ask").select("ask", "id", "vector", F.explode("parts").alias("part"))

    # A large partition is cut into blocks of vectors and of queries, and every two blocks meet.
    sizes = held.select("part", "ask").unionByName(asked.select("part", "ask")).groupBy("part").agg(
        F.ceil(F.count_if(~F.col("ask")) / BLOCK_ROWS).alias("held"), F.ceil(F.count_if("ask") / BLOCK_ROWS).alias("asked"))

    def in_blocks(side: DataFrame, own: str, other: str) -> DataFrame:
        side = side.join(F.broadcast(sizes), "part").where("held > 0 and asked > 0")  # one row a partition
        side = side.withColumn(own, F.pmod(F.xxhash64("id"), own))
        side = side.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return side.select("part", "held", "asked", "ask", "id", "vector")

    met = in_blocks(held, "held", "asked").unionByName(in_blocks(asked, "asked", "held"))
    found = met.groupBy("part", "held", "asked").applyInArrow(_nearest(count), "query_id long, found_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return found.select("query_id", "rank", F.col("found_id").alias(id_column), "score")
