"""Single files that all tasks write. All rows are made up."""

from __future__ import annotations

import os

import pytest

from pairtext.sinks import csv_file

SCHEMA = "id long, text string"


def _rows(spark, count: int):
    return spark.range(0, count, 1, 5).selectExpr("id", "repeat('é, ', cast(id % 7 as int)) AS text")


def _only_file(folder: str) -> str:
    [name] = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert {f for f in os.listdir(folder) if not f.startswith((".", "part-"))} == {"_SUCCESS"}
    return f"{folder}/{name}"


@pytest.mark.parametrize("write", [csv_file.write_csv_file])
def test_rows_are_not_gathered_in_one_task(spark, scratch, monkeypatch, write):
    rows, gathered = _rows(spark, 100), []
    repartition = type(rows).repartition
    monkeypatch.setattr(type(rows), "repartition", lambda self, *to: gathered.append(to) or repartition(self, *to))
    write(rows, f"{scratch}/one")
    assert not gathered
    _only_file(f"{scratch}/one")
