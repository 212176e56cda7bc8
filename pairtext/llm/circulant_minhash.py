"""Near-duplicate documents by MinHash with two permutations instead of hundreds.

The first permutation scatters the shingles of a document over the positions of a ring. The
second gives each position a value; shifted around the ring by one more position each time, it
yields all coordinates of the signature. Documents whose signatures agree in a whole band are
candidates, and candidates are linked only after their full shingle sets have been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairtext.llm.components import components
from pairtext.llm.membership import possible_members
from pairtext.llm.text_arrays import chunks, mix, shingles
from pairtext.session import stage

Threshold = tuple[int, int]  # similarity as a fraction: (8, 10) is 0.8

COORDINATES = 252  # length of a signature at most
LEAST_MISSED = 1e-6  # chance that two documents just at the threshold agree in no band
BLOCK_SHINGLES = 1_000_000  # a task compares two blocks of about this many shingles at most


def bands(threshold: Threshold) -> tuple[int, int]:
    """Number of bands and coordinates per band: the most selective ones that miss hardly any link."""
    likely = threshold[0] / threshold[1]
    for rows in range(COORDINATES, 0, -1):
        if (1 - likely**rows) ** (COORDINATES // rows) <= LEAST_MISSED:
            return COORDINATES // rows, rows
    return COORDINATES, 1


def _scatter(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    """The second permutation, on 32-bit positions."""
    np.right_shift(values, np.uint32(16), out=out)
    np.bitwise_xor(out, values, out=out)
    np.multiply(out, np.uint32(0x7FEB352D), out=out)
    values = out >> np.uint32(15)
    np.bitwise_xor(out, values, out=out)
    np.multiply(out, np.uint32(0x846CA68B), out=out)
    return out


def signatures(hashes: np.ndarray, begins: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of coordinates for each set that is not empty; set i is begins[i] to begins[i + 1]."""
    starts = begins[:-1][np.diff(begins) > 0]
    ring = (mix(hashes) >> np.uint64(32)).astype(np.uint32)
    shifted, values = np.empty_like(ring), np.empty_like(ring)
    found = np.empty((coordinates, len(starts)), np.uint32)
    for shift in range(coordinates if len(starts) else 0):
        np.add(ring, np.uint32(shift), out=shifted)
        found[shift] = np.minimum.reduceat(_scatter(shifted, values), starts)
    return found.T


def band_keys(signature: np.ndarray, count: int, rows: int) -> np.ndarray:
    """A 64-bit key per document and band."""
    keys = np.empty((len(signature), count), np.uint64)
    for band in range(count):
        key = np.full(len(signature), band, np.uint64)
        for at in range(band * rows, (band + 1) * rows):
            key = mix(key ^ signature[:, at].astype(np.uint64)) + np.uint64(at)
        keys[:, band] = key
    return keys


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    width: int = 5, threshold: Threshold = (8, 10), block: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents that are linked by similar word shingles.

    Two documents are linked if the Jaccard similarity of their sets of `width`-word shingles is
    at least `threshold`. A text of fewer words is one shingle; one without words, or null, is
    linked with nothing. A link just at the threshold is missed with a chance of LEAST_MISSED,
    closer ones far less often; every link is confirmed on the full sets. Texts of any length are
    read whole.

    Returns one row per input row: the id column, `n_shingles`, `component_id`, the smallest id in
    reach, and `kept`, true where that is the row's own id. Repeated rows are copies of each other,
    and rows that share an id but not the text count as two documents. A row with a null id is
    linked with nothing; its `component_id` is null and it is kept. Other columns are not read,
    whatever their names. `block` bounds the shingles that a task holds; the result is the same.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    signed = stage(texts.mapInArrow(_sign(width, threshold), "doc long, n_shingles long, node long, keys array<long>"), "near-duplicates")

    # Equal sets are one node of the graph, so copies cost nothing beyond this aggregate.
    nodes = signed.where("keys is not null").groupBy("node").agg(F.min(F.struct("doc", "n_shingles", "keys")).alias("first"))
    nodes = stage(nodes.select("node", "first.*"), "near-duplicates")
    met = stage(nodes.select("node", "keys").mapInArrow(_meet, "node long, other long, key long"), "near-duplicates")
    across = met.where("key is not null").select("node", F.min("node").over(Window.partitionBy("key")).alias("other"))
    met = met.where("key is null").select("node", "other").unionByName(across.where("node != other"))
    links = components(_similar(texts, nodes, components(met), width, threshold, block))

    named = nodes.join(links, "node", "left").select("node", "doc", F.coalesce("component", "node").alias("component"))
    named = named.select("node", F.min("doc").over(Window.partitionBy("component")).alias("component_id"))
    found = signed.join(stage(named, "near-duplicates"), "node", "left")
    return found.select(
        F.col("doc").alias(id_column), "n_shingles", F.coalesce("component_id", "doc").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc"), F.lit(True)).alias("kept"))


def _set_digests(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)))
    return mix(np.diff(total[begins]) + np.diff(begins).astype(np.uint64)).view(np.int64)


def _sign(width: int, threshold: Threshold):
    """Digest of every document's set, and band keys for the first document of a batch with that set."""
    count, rows = bands(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column("text")):
                docs = batch.column("doc").slice(first, last - first)
                hashes, begins = shingles(data, offsets, width)
                sizes, nodes = np.diff(begins), _set_digests(hashes, begins)
                linked = np.asarray(docs.is_valid()) & (sizes > 0)
                order = np.lexsort((np.asarray(docs.fill_null(0)), nodes, ~linked))[: linked.sum()]
                lead = np.sort(order[np.append(True, np.diff(nodes[order]) != 0)[: len(order)]])
                counts = sizes[lead]
                starts = np.append(0, np.cumsum(counts))
                elements = hashes[np.repeat(begins[lead] - starts[:-1], counts) + np.arange(starts[-1])]
                keys = band_keys(signatures(elements, starts, count * rows), count, rows).view(np.int64)
                held = np.zeros(last - first + 1, np.int32)
                held[lead + 1] = count
                begin = pa.array(np.cumsum(held, dtype=np.int32), mask=np.append(held[1:] == 0, False))
                yield pa.record_batch(
                    [docs, pa.array(sizes), pa.array(nodes, mask=~linked), pa.ListArray.from_arrays(begin, pa.array(keys.ravel()))],
                    names=["doc", "n_shingles", "node", "keys"])

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the nodes of a batch that share a key, the first takes it to the exchange; the others are linked to it.

    So a key that a large share of all documents has is sent once per batch.
    """
    for batch in batches:
        keys = batch.column("keys").flatten()
        owners = np.repeat(np.asarray(batch.column("node")), len(keys) // max(batch.num_rows, 1))
        order = np.lexsort((owners, keys))
        keys, owners = np.asarray(keys)[order], owners[order]
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        first = owners[new][np.cumsum(new) - 1]
        links = np.unique(np.stack([owners, first])[:, ~new], axis=1)
        sent = int(new.sum())
        yield pa.record_batch([
            pa.array(np.append(links[0], owners[new])),
            pa.concat_arrays([pa.array(links[1]), pa.nulls(sent, pa.int64())]),
            pa.concat_arrays([pa.nulls(links.shape[1], pa.int64()), pa.array(keys[new])]),
        ], names=["node", "other", "key"])


def _similar(texts: DataFrame, nodes: DataFrame, groups: DataFrame, width: int, threshold: Threshold, block: int) -> DataFrame:
    """Links between the similar nodes of each group of connected candidates.

    A group that fits into one block is compared in one task. The nodes of a larger one are dealt
    to blocks twice, in different ways, which connects nearly all of its true copies at a cost in
    proportion to its size. What is then still apart from the largest part of its group meets
    every block, so every two candidates that are not connected have been compared.
    """
    members = groups.join(nodes, "node")
    sized = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block).alias("blocks"))
    members = stage(members.join(sized, "component").withColumn("label", F.col("node")), "near-duplicates")

    def dealt(turn: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(turn)), "blocks")

    def compared(placed: DataFrame, *task: str) -> DataFrame:
        placed = placed.select("doc", "node", "label", "keys", F.xxhash64("component", *task).alias("task")).distinct()
        met = possible_members(texts, "doc", members, "doc").join(placed, "doc")
        return met.repartition("task").sortWithinPartitions("task").mapInArrow(_compare(width, threshold), "node long, other long")

    turns = members.withColumn("turn", F.explode(F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    turns = turns.withColumn("at", F.when(F.col("turn") == 0, dealt(0)).otherwise(dealt(1)))
    links = stage(compared(turns, "turn", "at"), "near-duplicates")

    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    parts = components(links).withColumnRenamed("component", "part")
    large = large.join(parts, "node", "left").withColumn("label", F.coalesce("part", "node")).drop("part")
    shares = large.groupBy("component", "label").agg(F.sum("n_shingles").alias("shingles"))
    shares = shares.groupBy("component").agg(F.max(F.struct("shingles", "label")).alias("main"), F.sum("shingles").alias("shingles"))
    shares = shares.select("component", "main.label", F.ceil((F.col("shingles") - F.col("main.shingles")) / block).alias("apart"))
    large = large.join(shares.withColumnRenamed("label", "main"), "component")
    large = large.where("apart > 0")
    rest = large.where("label != main").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("row"), F.pmod(F.xxhash64("node", F.lit(2)), "apart").alias("column"))
    every = large.select("*", dealt(0).alias("row"), F.explode(F.sequence(F.lit(0), F.col("apart") - 1)).alias("column"))
    return links.unionByName(compared(rest.unionByName(every), "row", "column"))


def _compare(width: int, threshold: Threshold):
    """Link the similar sets of each task; rows arrive sorted by `task`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = None, []
        for batch in batches:
            tasks, nodes = batch.column("task").to_pylist(), np.asarray(batch.column("node"))
            labels = np.asarray(batch.column("label"))
            keys = np.asarray(batch.column("keys").flatten()).reshape(len(nodes), -1)
            for first, last, data, offsets in chunks(batch.column("text")):
                hashes, begins = shingles(data, offsets, width)
                same = _set_digests(hashes, begins) == nodes[first:last]  # else another text of that id
                for row in np.flatnonzero(same) + first:
                    if tasks[row] != task:
                        yield _links(held, threshold)
                        task, held = tasks[row], []
                    held.append((nodes[row], labels[row], keys[row].copy(), hashes[begins[row - first] : begins[row - first + 1]].copy()))
        yield _links(held, threshold)

    return run


def _links(held: list[tuple], threshold: Threshold) -> pa.RecordBatch:
    """Links that connect the nodes as far as similar sets with a common band key do."""
    nodes = np.array([h[0] for h in held], np.int64)
    found = [(np.zeros(0, np.int64),) * 2]
    if len(held) > 1:
        labels = np.unique([h[1] for h in held], return_inverse=True)[1]
        keys, sets = np.stack([h[2] for h in held]), [h[3] for h in held]
        owners = np.repeat(np.arange(len(held)), keys.shape[1])
        order = np.lexsort((owners, keys.ravel()))
        keys, owners = keys.ravel()[order], owners[order]
        ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)) + 1
        starts = np.append(0, ends[:-1])
        done = set()
        for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True):
            if (group := owners[start:end]).tobytes() not in done:
                done.add(group.tobytes())
                found += [(nodes[linked], np.full(len(linked), nodes[one])) for one, linked in _connect(group, sets, labels, threshold)]
    return pa.record_batch([np.concatenate(c) for c in zip(*found, strict=True)], names=["node", "other"])


def _connect(group: np.ndarray, sets: list[np.ndarray], labels: np.ndarray, threshold: Threshold) -> Iterator[tuple[int, np.ndarray]]:
    """Compare every two sets of a group that are not connected yet; `labels` keeps what is connected."""
    part, whole = threshold
    while len(group) > 1 and (labels[group] != labels[group[0]]).any():
        one, group = group[0], group[1:]
        others = group[labels[group] != labels[one]]
        sizes = np.array([len(sets[i]) for i in others])
        near = (sizes * whole >= part * len(sets[one])) & (len(sets[one]) * whole >= part * sizes)
        others, sizes = others[near], sizes[near]
        if not len(others):
            continue
        elements = np.concatenate([sets[i] for i in others])
        at = np.minimum(np.searchsorted(sets[one], elements), len(sets[one]) - 1)
        common = np.add.reduceat((sets[one][at] == elements).astype(np.int64), np.cumsum(sizes) - sizes)
        linked = others[common * whole >= part * (len(sets[one]) + sizes - common)]
        if len(linked):
            labels[np.isin(labels, labels[linked])] = labels[one]
            yield one, linked
