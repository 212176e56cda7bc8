"""Splitting many objects at once. All contents are made up for the test."""

import tracemalloc

import pyarrow as pa

from pairtext.sources import json_values as jv


def test_values_of_one_object_at_a_time_are_held():
    content = b'{"a": "%s"}\n' % (b"x" * 1000) * 1000
    objects = pa.record_batch([pa.array([f"part-{n}" for n in range(40)]), pa.array(range(40)), pa.array([content] * 40)],
                              names=["object_name", "generation", "content"])
    tracemalloc.start()
    try:
        assert sum(batch.num_rows for batch in jv._split_partition(iter([objects]))) == 40_000
        assert tracemalloc.get_traced_memory()[1] < 10 * len(content)
    finally:
        tracemalloc.stop()
