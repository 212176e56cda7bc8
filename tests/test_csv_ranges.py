"""CSV files that are written as one and read by many tasks. All texts are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import types as T

from pairtext.sinks import csv_file
from pairtext.sources import csv_ranges
from pairtext.sources.tables import news_pairs

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField('the, "name"\nof it', T.StringType()),
    T.StructField("at", T.TimestampType()), T.StructField("flag", T.BooleanType())])


@pytest.fixture()
def cut_at(monkeypatch):
    """Cut files into ranges of a given number of lines."""

    def cut(lines: int) -> None:
        def ranges(spark, path):
            files = [os.path.join(path, f) for f in os.listdir(path) if f.startswith("part")] if os.path.isdir(path) else [path]
            with open(files[0], newline="") as file:
                held = file.read().removesuffix("\n").split("\n")
            parts = [[(line, at) for line in held[at : at + lines]] for at in range(0, len(held), lines)]
            return spark.createDataFrame(spark.sparkContext.parallelize(parts, 3).flatMap(list), "value string, start long")

        monkeypatch.setattr(csv_ranges, "_lines", ranges)

    return cut


def odd_rows(count: int) -> list[tuple]:
    draw = random.Random(count)
    letters = ['"', '""', ",", "\n", "\r\n", "\r", " ", "\t", "\\", "a", "Ω", "\x0b", "\xa0", "null", "\n\n"]
    text = lambda: draw.choice([None, "", "".join(draw.choices(letters, k=draw.randrange(12)))])
    return [(i, text(), text(), dt.datetime(2024, 1, 1, 0, 0, 0, i), draw.choice([True, False, None])) for i in range(count)]


@pytest.mark.parametrize("lines", [1, 2, 3, 10, 10_000, None])
def test_rows_are_the_same_wherever_the_file_is_cut(spark, scratch, cut_at, lines):
    rows = [*odd_rows(60), (None, "many\nlines " * 60, None, None, None), (None,) * 5]
    csv_file.write_csv_file(spark.createDataFrame(rows, SCHEMA), f"{scratch}/file")
    if lines:
        cut_at(lines)
    records, rejects = csv_ranges.read_csv_file(spark, f"{scratch}/file", SCHEMA)
    assert Counter(map(tuple, records.collect())) == Counter(rows) and rejects.count() == 0


def test_columns_by_name_and_records_that_do_not_fit(spark, scratch, cut_at):
    with open(f"{scratch}/own.csv", "w", newline="") as file:
        file.write('b,a,extra\n1,x,\n2,y\n"3","z\n",""\nnot a number,w,1\n4,v,1,2\n5,"open,\n6,u,\n')
    for lines in (1, 1000):
        cut_at(lines)
        records, rejects = csv_ranges.read_csv_file(spark, f"{scratch}/own.csv", T.StructType.fromDDL("a string, b int, c string"))
        assert Counter(map(tuple, records.collect())) == Counter([("x", 1, None), ("z\n", 3, None), ("w", None, None)])
        assert {r.rejected for r in rejects.collect()} == {"2,y", "4,v,1,2", '5,"open,\n6,u,'}


def test_an_empty_file_and_a_header_alone(spark, scratch):
    csv_file.write_csv_file(spark.createDataFrame([], SCHEMA), f"{scratch}/header")
    open(f"{scratch}/none.csv", "w").close()
    for path in (f"{scratch}/header", f"{scratch}/none.csv"):
        records, rejects = csv_ranges.read_csv_file(spark, path, SCHEMA)
        assert records.schema.names == SCHEMA.names and records.count() == rejects.count() == 0


@pytest.fixture()
def small_ranges(spark):
    spark.conf.set("spark.sql.files.openCostInBytes", "50000")
    yield
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pairs_survive_the_file_unchanged(spark, data_root, scratch, small_ranges, folder):
    pairs = news_pairs(spark, f"{data_root}/{folder}")
    csv_file.write_csv_file(pairs, f"{scratch}/pairs")
    records, rejects = csv_ranges.read_csv_file(spark, f"{scratch}/pairs", pairs.schema)
    assert csv_ranges._lines(spark, f"{scratch}/pairs").select("start").distinct().count() > 1
    assert Counter(map(tuple, records.collect())) == Counter(map(tuple, pairs.collect())) and rejects.count() == 0
