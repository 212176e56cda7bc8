"""Loading folders of JSON files by path. All records are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairtext.sources import json_folder
from pairtext.sources import json_values as jv

FILES = {
    "part-0": b'{"id":1,"tags":["a"],"at":{"x":1,"y":null}}{"id":2.5,"ID":"upper","at":{"x":2}}\n\n',
    "retry/part 1%20.json": '{\n "id": 3,\n "deep": [{"k": true}, {"m": [1, 2.0]}]\n}\njunk line\n{"mixed": 1, "text": "Zoë \\u2028 }{"}'.encode(),
    "part-2": b'{"mixed":"one","empty":[],"none":null,"a.b":{"c d":[]}}\r\n[1,2]\n"text"\n{"mixed":{"inner":1},"big":12345678901234567890,"o":{}}',
    "part-3": b'{"id":1}\xff\xfe',
    "part-4": b'{"twice":1,"twice":2}{"id":4,"tags":[null,"b"],"one":1e2}{"cut": "off',
    "_SUCCESS": b"",
    ".part-0.crc": b'{"hidden":1}',
    "_temporary/0/part-9": b'{"hidden":1}',
    "empty": b"",
}
FIELDS = {
    ("id", "double", 4), ("ID", "string", 1), ("tags", "array<string>", 2), ("at", "struct", 2), ("at.x", "bigint", 2), ("at.y", "string", 0),
    ("deep", "array<struct>", 1), ("deep.k", "boolean", 1), ("deep.m", "array<double>", 1), ("mixed", "string", 3), ("text", "string", 1),
    ("empty", "array<string>", 1), ("none", "string", 0), ("a.b", "struct", 1), ("a.b.c d", "array<string>", 1), ("big", "double", 1),
    ("o", "struct", 1), ("one", "double", 1),
}


@pytest.fixture()
def folder(tmp_path):
    for name, content in FILES.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    return str(tmp_path / "in")


def test_every_field_of_any_record_is_loaded_with_its_type(spark, folder, scratch):
    found = json_folder.import_folder(spark, folder, f"{scratch}/out")
    assert {tuple(r) for r in found.fields.collect()} == FIELDS
    records = {json.dumps(r.asDict(True), sort_keys=True) for r in found.records.select(F.col("record.id_2").alias("id"), "record.mixed", "record.at.x", "record.deep.m", "file_name").collect()}
    assert records == {json.dumps(r, sort_keys=True) for r in [
        {"id": 1.0, "mixed": None, "x": 1, "m": None, "file_name": "part-0"}, {"id": 2.5, "mixed": None, "x": 2, "m": None, "file_name": "part-0"},
        {"id": 3.0, "mixed": None, "x": None, "m": [None, [1.0, 2.0]], "file_name": "retry/part 1%20.json"},
        {"id": None, "mixed": "1", "x": None, "m": None, "file_name": "retry/part 1%20.json"},
        {"id": None, "mixed": "one", "x": None, "m": None, "file_name": "part-2"}, {"id": None, "mixed": '{"inner":1}', "x": None, "m": None, "file_name": "part-2"},
        {"id": 4.0, "mixed": None, "x": None, "m": None, "file_name": "part-4"}]}
    assert {(r.file_name, r.reason) for r in found.rejects.collect()} == {
        ("retry/part 1%20.json", "not_json"), ("part-2", "not_object"), ("part-3", "not_utf8"), ("part-4", "not_loadable"), ("part-4", "not_json")}
    again = json_folder.import_folder(spark, folder, f"{scratch}/out")  # a rerun replaces the tables
    assert again.records.count() == 7


def test_a_given_schema_is_kept(spark, folder):
    schema = T.StructType.fromDDL("id bigint, tags array<string>, absent double")
    found = json_folder.import_folder(spark, folder, schema=schema)
    assert found.records.schema["record"].dataType.simpleString() == schema.simpleString()
    assert {r[0] for r in found.records.select("record.id").collect()} == {1, 3, 4, None}
    assert ("absent", "double", 0) in {tuple(r) for r in found.fields.collect()}


def test_files_and_table_rows_give_the_same_values(spark, folder):
    rows = [(n, 0, c) for n, c in FILES.items() if not n.startswith(("_", "."))]
    table = spark.createDataFrame(rows, "object_name string, generation long, content binary")
    files = json_folder.files_in(spark, folder).select(F.col("file_name").alias("object_name"), F.lit(0).alias("generation"), "content")
    key = lambda scanned: sorted(map(str, scanned.collect()))
    assert key(jv.scan_values(files)) == key(jv.scan_values(table))


def test_a_folder_without_records(spark, tmp_path):
    (tmp_path / "junk").write_text("nothing here")
    found = json_folder.import_folder(spark, str(tmp_path))
    assert found.records.count() == found.fields.count() == 0 and found.rejects.count() == 1
