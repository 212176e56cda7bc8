"""Withdrawn pairs leave every stored file. All file contents are made up or compared with a plain rewrite."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pairtext.plans import withdrawals
from pairtext.sinks import releases

LISTING = "object_name string, generation bigint, updated_at timestamp, size_bytes bigint, content binary"


def purge(spark, contents, known=("a", "é")):
    files = [(f"f{at}", 1, dt.datetime(2024, 1, 1), len(c), c) for at, c in enumerate(contents)]
    pairs = spark.createDataFrame([(k,) for k in known], "pair_id string")
    found = withdrawals.remove_withdrawn(spark.createDataFrame([*files, *files[:1]], LISTING), pairs).collect()
    return [(bytes(r.content), r.kept, r.removed, r.size_bytes) for r in sorted(found, key=lambda r: int(r.object_name[1:]))]


def test_objects_that_stay_keep_their_text(spark):
    digits = b"9" * 5000
    contents = [
        b'{"pair_id": "a",\n "x": 1}{"pair_id":"gone"} {"pair_id":"a"}\r\n{"pair_id":"a"}',
        b'{"pair_id":"a"\n{"pair_id":"\\u00e9"}\nnot json {"pair_id":"a"}\n{"pair_id":7}\n{"other":[{"pair_id":"gone"}]}',
        b'[{"pair_id":"a"}] 5 "text" null', b"", b'{"pair_id":"a"}\n\xff',
        b'{"pair_id":"\\ud800"}{"pair_id":"A"}{"pair_id":"a "}', b'{"pair_id":"a","n":' + digits + b"}"]
    found = purge(spark, contents)
    assert [row[:3] for row in found] == [
        (b'{"pair_id": "a",\n "x": 1}\n{"pair_id":"a"}\n{"pair_id":"a"}\n', 3, 1),
        (b'{"pair_id":"\\u00e9"}\n{"pair_id":7}\n{"other":[{"pair_id":"gone"}]}\n', 3, 0),
        (b"", 0, 0), (b"", 0, 0), (b"", 0, 0), (b"", 0, 3), (contents[6] + b"\n", 1, 0)]
    assert all(len(content) == size for content, _, _, size in found)
    assert [(r[0], r[2]) for r in purge(spark, [r[0] for r in found])] == [(r[0], 0) for r in found]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_stored_file_holds_a_withdrawn_pair(spark, data_root, scratch, folder):
    root = f"{data_root}/{folder}"
    report = withdrawals.purge_withdrawn_pairs(spark, root, scratch).collect()
    known = {r.pair_id for r in spark.read.parquet(f"{root}/news_pairs.parquet").select("pair_id").collect()}
    files = {(r.object_name, r.generation): r.content for r in spark.read.parquet(f"{root}/pair_shards.parquet").collect()}
    assert {(r.object_name, r.generation) for r in report} == set(files) and len(report) == len(files)
    assert sum(r.removed for r in report) > 0

    stored = spark.read.parquet(releases.releases(spark, scratch)["purged"]).collect()
    for row in stored:
        lines = bytes(row.content).decode().split("\n")[:-1]
        assert all(json.loads(line)["pair_id"] in known for line in lines) and len(lines) == row.kept
        assert all(line.encode() in files[row.object_name, row.generation] for line in lines)


def test_a_stopped_run_leaves_the_set_before_it(spark, sf, scratch, monkeypatch):
    withdrawals.purge_withdrawn_pairs(spark, sf, scratch)
    before = releases.releases(spark, scratch)

    real = withdrawals.publish_release

    def stopped(session, root, name, write):
        def interrupted(folder):
            write(folder)
            raise KeyboardInterrupt

        return real(session, root, name, interrupted)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(withdrawals, "publish_release", stopped)
        withdrawals.purge_withdrawn_pairs(spark, sf, scratch)
    assert releases.releases(spark, scratch) == before
    withdrawals.purge_withdrawn_pairs(spark, sf, scratch)
    assert releases.releases(spark, scratch) != before
