"""Groups of documents whose word shingles are similar: an exact similarity join at any size.

Parity-sketch parts of every document (see `parity_sketch`) are the join keys. Documents that
share a key are candidates; their texts meet in one task per group of connected candidates
and are compared in full there. Only groups are returned, never all pairs of a group, and
copies count once: equal shingle sets are linked by their digest without a comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairtext.llm.components import components
from pairtext.llm.parity_sketch import Threshold, part_keys, similar_groups
from pairtext.llm.text_arrays import chunks, mix, shingles

BLOCK_SHINGLES = 2_000_000  # a task compares two blocks of about this many shingles at most

_KEYED = "key long, doc long, other long, size long"


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    width: int = 5, threshold: Threshold = (8, 10),
) -> DataFrame:
    """Group documents that are linked by similar word shingles.

    Two documents are linked if the Jaccard similarity of their sets of `width`-word shingles
    is at least `threshold`, a fraction. A text of fewer words is one shingle; one without
    words, or null, is linked with nothing. Returns one row per input row: the id column,
    `n_shingles` and `component_id`, the smallest id in reach. Rows that share an id are one
    document with several texts. A row with a null id is never linked and has a null
    `component_id`. Other columns are not read, whatever their names.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    keyed = texts.mapInArrow(_keyed_parts(width, threshold), _KEYED)
    met = keyed.repartition("key").sortWithinPartitions("key", "doc").mapInArrow(_first_of_key, _KEYED).checkpoint()

    sizes = met.where("size is not null").select("doc", F.col("size").alias("n_shingles"), F.col("key").alias("first"))
    links = met.where("other is not null").groupBy("doc", "other").agg(F.max("key").alias("same"), F.min("key").alias("equal_only"))
    # Copies in different batches each have candidates of their own, so candidate links between
    # copies count here; of each set, only the first document is compared.
    groups = components(links.where("equal_only = 0").select("doc", "other"))

    # A large group is cut into blocks, and every two blocks meet in a task of their own.
    weighed = groups.withColumnRenamed("node", "doc").join(
        sizes.groupBy("doc").agg(F.sum("n_shingles").alias("weight"), F.max("first").alias("first")).where("first = 1"), "doc")
    blocks = weighed.groupBy("component").agg(
        F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks"), F.count("*").alias("docs")).where("docs > 1")
    places = weighed.join(blocks, "component").select(
        "doc", "component", "blocks", F.pmod(F.xxhash64("doc"), "blocks").alias("block"))
    places = places.select("doc", "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met"))
    places = places.select("doc", F.xxhash64("component", F.least("block", "met"), F.greatest("block", "met")).alias("task"))
    compared = texts.join(places, "doc").repartition("task").sortWithinPartitions("task").mapInArrow(
        _compare(width, threshold), "doc long, other long")

    linked = components(compared.unionByName(links.where("same = 1").select("doc", "other")))
    found = sizes.join(linked.withColumnRenamed("node", "doc"), "doc", "left")
    return found.select(
        F.col("doc").alias(id_column), "n_shingles", F.coalesce("component", "doc").alias("component_id"))


def _table(keys, docs, others=None, sizes=None) -> pa.RecordBatch:
    none = pa.nulls(len(docs), pa.int64())
    columns = [keys, docs, none if others is None else others, none if sizes is None else sizes]
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["key", "doc", "other", "size"])


def _keyed_parts(width: int, threshold: Threshold):
    """Rows for the exchange by key, combined within a batch of documents.

    Every document gives a row with its size, keyed by the digest of its set, and a row per
    sketch part. Where several documents of a batch share a key, only the first sends it; the
    others become finished links, `other`, keyed by themselves. So a key that a large share of
    all documents holds is sent once per batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            docs = np.asarray(ids.fill_null(0), np.int64)
            known = ~np.asarray(ids.is_null())
            keys, owners, sizes, digests = [], [], [], []
            for first, last, data, offsets in chunks(batch.column(1)):
                hashes, begins = shingles(data, offsets, width)
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)))
                sizes.append(np.diff(begins))
                digests.append(mix(np.diff(total[begins]) + sizes[-1].astype(np.uint64)))
                found, owner = part_keys(hashes, begins, threshold)
                keys.append(found)
                owners.append(owner + first)
            if not sizes:
                continue
            sizes, digests = np.concatenate(sizes), np.concatenate(digests)
            keys, owners = np.concatenate(keys), np.concatenate(owners)
            yield _table(mix(np.flatnonzero(~known).astype(np.uint64)).view(np.int64), ids.filter(pa.array(~known)), None, sizes[~known])

            linked = known & (sizes > 0)
            order = np.lexsort((docs, ~linked, np.where(linked, digests, mix(docs.view(np.uint64)))))
            order = order[known[order]]
            digests = np.where(linked, digests, mix(docs.view(np.uint64)))
            new = np.ones(len(order), bool)
            new[1:] = (digests[order][1:] != digests[order][:-1]) | ~linked[order][1:]
            lead = order[new][np.cumsum(new) - 1]
            yield _table(digests[order[new]].view(np.int64), docs[order[new]], None, sizes[order[new]])
            copies, lead = order[~new], lead[~new]
            yield _table(mix(docs[copies].view(np.uint64)).view(np.int64), docs[copies], docs[lead], sizes[copies])

            keep = np.zeros(len(docs), bool)
            keep[order[new]] = True
            keys, owners = keys[keep[owners]], docs[owners[keep[owners]]]
            order = np.lexsort((owners, keys))
            keys, owners = keys[order], owners[order]
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            yield _table(keys[new].view(np.int64), owners[new])
            lead = owners[new][np.cumsum(new) - 1]
            pairs = np.unique(np.stack([owners, lead])[:, owners != lead], axis=1)
            yield _table(mix(pairs[0].view(np.uint64)).view(np.int64), pairs[0], pairs[1])

    return run


def _first_of_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every document to the first one with its key; rows arrive sorted by key.

    Gives rows with a size for the documents, whose `key` is 1 for the first document with its
    set and else 0, and rows with `other` for the links, whose `key` is 1 if both sets are equal
    and else 0.
    """
    last_key, last_doc = None, 0
    for batch in batches:
        sized = np.asarray(batch.column(3).is_valid())
        done = np.asarray(batch.column(2).is_valid())
        known = np.asarray(batch.column(1).is_valid())
        if (sized & (done | ~known)).any():
            rows = batch.filter(pa.array(sized & (done | ~known)))
            yield _table(np.zeros(rows.num_rows, np.int64), rows.column(1), None, rows.column(3))
        if done.any():
            rows = batch.filter(pa.array(done))
            yield _table(np.asarray(rows.column(3).is_valid()).astype(np.int64), rows.column(1), rows.column(2))
        rows = batch.filter(pa.array(~done & known))
        if not rows.num_rows:
            continue
        keys, docs = np.asarray(rows.column(0)), np.asarray(rows.column(1))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        first = docs[new]
        if keys[0] == last_key:
            first[0] = last_doc
        first = first[np.cumsum(new) - 1]
        last_key, last_doc = keys[-1], first[-1]
        sized = np.asarray(rows.column(3).is_valid())
        same = sized.astype(np.int64)
        yield _table((docs == first)[sized].astype(np.int64), docs[sized], None, rows.column(3).drop_null())
        links = np.unique(np.stack([same, docs, first])[:, docs != first], axis=1)
        yield _table(links[0], links[1], links[2])


def _compare(width: int, threshold: Threshold):
    """Link the similar documents of each task's group; rows arrive sorted by `task`."""

    def links(docs: list[int], sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        labels = similar_groups(sets, threshold)
        docs = np.array(docs, np.int64)
        linked = docs != docs[labels]
        return docs[linked], docs[labels][linked]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, docs, sets = None, [], []
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 2]
            ids, tasks = batch.column("doc").to_pylist(), batch.column("task").to_pylist()
            for first, last, data, offsets in chunks(batch.column("text")):
                hashes, begins = shingles(data, offsets, width)
                for row in range(first, last):
                    if tasks[row] != task:
                        if len(docs) > 1:
                            found.append(links(docs, sets))
                        task, docs, sets = tasks[row], [], []
                    docs.append(ids[row])
                    sets.append(hashes[begins[row - first] : begins[row - first + 1]].copy())
            yield pa.record_batch([np.concatenate(c) for c in zip(*found, strict=True)], names=["doc", "other"])
        if len(docs) > 1:
            yield pa.record_batch(list(links(docs, sets)), names=["doc", "other"])

    return run
