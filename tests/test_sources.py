"""Object listings, JSON value splitting and CSV export parsing."""

from __future__ import annotations

import csv
import io
import json

import pyarrow.parquet as pq
from pyspark.sql import types as T

from pairtext.plans import exports, shards
from pairtext.sources import csv_files as cf
from pairtext.sources import json_values as jv
from pairtext.sources import objects as ob

LISTING_SCHEMA = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("generation", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def _listing(spark, rows):
    import datetime as dt

    ts = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(n, g, ts, len(c), c) for n, g, c in rows], LISTING_SCHEMA)


def test_split_values_handles_glued_pretty_and_junk():
    text = '{"a":1}{"b":"}{"}\r\n\n  {\n "c": [1,\n 2]\n}\njunk line\n[1]\n"x\\"y"'
    got = list(jv.split_values(text))
    assert got == [
        ('{"a":1}', None), ('{"b":"}{"}', None), ('{\n "c": [1,\n 2]\n}', None),
        (None, "junk line"), ("[1]", None), ('"x\\"y"', None),
    ]


def test_split_values_keeps_line_separator_inside_string_and_rejects_nan():
    text = '{"t":"a\u2028b"} NaN\n{"u":2}'
    got = list(jv.split_values(text))
    assert got == [('{"t":"a\u2028b"}', None), (None, "NaN"), ('{"u":2}', None)]


def test_current_objects_rules(spark):
    rows = [
        ("train_data_preprocessed/part-1", 1, b'{"id":"old"}'),
        ("train_data_preprocessed/part-1", 2, b'{"id":"new"}'),
        ("train_data_preprocessed/part-1", 2, b'{"id":"new"}'),  # a copy of a version
        ("train_data_preprocessed/_SUCCESS", 1, b""),
        ("train_data_preprocessed/.part-1.crc", 1, b"x"),
        ("train_data_preprocessed/_temporary/0/part-9", 1, b'{"id":"tmp"}'),
        ("train_data_preprocessed/retry/part-3", 1, b'{"id":"r"}'),
        ("train_data_preprocessed_old/part-1", 1, b'{"id":"stale"}'),
        ("preprocessed_test/part-000.json", 5, b'{"id":"t"}'),
    ]
    got = ob.visible_listing(_listing(spark, rows)).collect()
    assert sorted((r.object_name, r.generation, r.directory) for r in got) == [
        ("preprocessed_test/part-000.json", 5, "preprocessed_test"),
        ("train_data_preprocessed/part-1", 2, "train_data_preprocessed"),
        ("train_data_preprocessed/retry/part-3", 1, "train_data_preprocessed"),
    ]
    siblings = ob.prefix_siblings(_listing(spark, rows)).collect()
    assert [(r.object_name, r.shadows) for r in siblings] == [
        ("train_data_preprocessed_old/part-1", True)]


def test_superseded_prefix_flag(spark):
    rows = [
        ("train_data_preprocessed/p", 1, b'{"id":"a"}\n{"i'),
        ("train_data_preprocessed/p", 2, b'{"id":"a"}\n{"id":"b"}'),
        ("train_data_preprocessed/q", 1, b"other"),
        ("train_data_preprocessed/q", 3, b"something else"),
    ]
    got = sorted(ob.superseded_versions(_listing(spark, rows)).collect())
    assert [(r.object_name, r.generation, r.latest_generation, r.prefix_of_latest) for r in got] == [
        ("train_data_preprocessed/p", 1, 2, True), ("train_data_preprocessed/q", 1, 3, False)]


def test_records_and_rejects(spark):
    vec = {"type": 0, "size": 8, "indices": [1, 5], "values": [0.0, 2.5]}
    dense = {"type": 1, "values": [1.0, 2.0]}
    good = json.dumps({"id": "a", "highlights": "x\ny", "features_article": vec,
                       "features_highlights": dense})
    content = (good + good + "\n[1,2]\n{broken\n" + '{"id":"b"}').encode()
    objects = _listing(spark, [("train_data_preprocessed/p", 1, content),
                               ("train_data_preprocessed/bad", 1, b"\xff\xfe{}")])
    scanned = jv.scan_values(objects)
    recs = jv.records(scanned).collect()
    assert [r.id for r in recs] == ["a", "a", "b"]
    first = recs[0]
    assert first.highlights == "x\ny" and first.section is None
    assert first.features_article.size == 8
    assert list(first.features_article.indices) == [1, 5]
    assert list(first.features_article.values) == [0.0, 2.5]
    assert list(first.features_highlights) == [1.0, 2.0]
    rejects = sorted((r.object_name, r.reason, r.excerpt) for r in jv.rejects(scanned).collect())
    assert rejects == [
        ("train_data_preprocessed/bad", "not_utf8", "\ufffd\ufffd{}"),
        ("train_data_preprocessed/p", "not_json", "{broken"),
        ("train_data_preprocessed/p", "not_object", "[1,2]"),
    ]


def test_shard_scan_matches_brute_force(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = sorted((r.object_name, r.generation, r.ordinal, r.value_text)
                 for r in shards.split_concatenated_json(spark, root).collect())
    expected = set()
    for row in pq.read_table(f"{root}/shard_objects.parquet").to_pylist():
        try:
            text = row["content"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        decoder, pos, ordinal = json.JSONDecoder(), 0, 0
        while True:
            while pos < len(text) and text[pos] in " \t\r\n":
                pos += 1
            if pos >= len(text):
                break
            try:
                _, end = decoder.raw_decode(text, pos)
            except ValueError:
                nl = text.find("\n", pos)
                pos = len(text) if nl < 0 else nl + 1
                continue
            expected.add((row["object_name"], row["generation"], ordinal, text[pos:end]))
            ordinal, pos = ordinal + 1, end
    assert got == sorted(expected)


def test_csv_records_quotes_nulls_and_rejects():
    body = ('\ufeff"id","highlights",article\r\n'
            'a,"He said ""hi"", then\r\nleft",body one\r\n'
            '\r\n'
            'b,,""\n'
            'c,too,many,fields\n'
            'd,x\ry,tail\n'
            'e,"open quote,never closed\n')
    got = list(cf.parse_file(body))
    assert got[0] == (1, {"id": "a", "highlights": 'He said "hi", then\r\nleft',
                          "article": "body one"}, None, None)
    assert got[1] == (2, {"id": "b", "highlights": None, "article": None}, None, None)
    assert got[2] == (3, None, "field_count", "c,too,many,fields")
    assert got[3] == (4, {"id": "d", "highlights": "x\ry", "article": "tail"}, None, None)
    assert got[4][2] == "unclosed_quote"
    assert len(got) == 5


def test_csv_exports_match_python_csv(spark, data_root):
    root = f"{data_root}/sf0.01"
    records, rejects = exports.load_exports(spark, exports.exports(spark, root), "test_csv")
    got = sorted((r.file_name, r.id or "", r.article or "", r.highlights or "")
                 for r in records.collect())
    expected = []
    for f in pq.read_table(f"{root}/csv_exports.parquet").to_pylist():
        rows = list(csv.reader(io.StringIO(f["body"].lstrip("\ufeff"), newline="")))
        header, body = rows[0], rows[1:]
        if body and f["body"].count('"') % 2 == 1:
            body = body[:-1]  # the file is cut inside a quoted field
        for r in body:
            if r and len(r) == len(header):
                d = dict(zip(header, r))
                expected.append((f["file_name"], d["id"], d["article"], d["highlights"]))
    assert got == sorted(expected)
    assert {r.reason for r in rejects.collect()} <= {"field_count", "unclosed_quote"}


def test_csv_line_mode_splits_physical_lines(spark):
    files = spark.createDataFrame(
        [("f.csv", "train", 'id,article,highlights\na,"two\nlines",h\n\nb,c,d')],
        ["file_name", "split", "body"])
    got = [tuple(r) for r in cf.parse_exports_line_mode(files).collect()]
    assert got == [
        ("f.csv", "train", "a", "two", None, None),
        ("f.csv", "train", 'lines"', "h", None, None),
        ("f.csv", "train", "b", "c", "d", None),
    ]
