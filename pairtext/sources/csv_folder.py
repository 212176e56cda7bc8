"""Loading a folder of CSV files by path, whatever columns each file has.

Records are read by the rules of `csv_files`: quoted fields may hold line breaks, and every
record that does not fit its own file's header is kept aside with a reason.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairtext.session import run_dir
from pairtext.sources.csv_files import EXCERPT_CHARS, split_records

# Types tried for a column without a given one, in this order; a column that fits none is text.
INFERRED_TYPES = ("bigint", "double", "boolean", "timestamp")

# Record 0 of a file carries its header, the others the values of one record or why it is rejected.
_PARSED = "file_name string, record int, header array<string>, fields array<string>, reason string, excerpt string"
_ARROW = pa.schema([("file_name", pa.string()), ("record", pa.int32()), ("header", pa.list_(pa.string())),
                    ("fields", pa.list_(pa.string())), ("reason", pa.string()), ("excerpt", pa.string())])
_ROWS_A_BATCH = 1000


@dataclass(frozen=True)
class ImportedFolder:
    records: DataFrame  # file_name and every column of any file
    rejects: DataFrame  # file_name, record, reason, excerpt
    headers: DataFrame  # file_name, header; one row per file


def _file_rows(name: str, content: bytes) -> Iterator[tuple]:
    records = split_records(content.decode("utf-8", "replace").removeprefix("\ufeff"))
    header, raw, reason = next(records, ([], "", None))
    yield name, 0, header or [], None, reason, raw[:EXCERPT_CHARS] if reason else None
    for number, (fields, raw, reason) in enumerate(records, start=1):
        if fields is not None and len(fields) != len(header or []):
            reason = "field_count"
        if reason:
            yield name, number, header, None, reason, raw[:EXCERPT_CHARS]
        else:
            yield name, number, header, [value or None for value in fields], None, None


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column("file_name").to_pylist(), batch.column("content")):
            rows = list(_file_rows(name, content.as_py()))
            for at in range(0, len(rows), _ROWS_A_BATCH):
                columns = zip(*rows[at : at + _ROWS_A_BATCH])
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def _inferred(records: DataFrame, names: list[str]) -> dict[str, str]:
    """The first type that every value of a column has, from one pass over all records."""
    fits = [F.count(F.col(f"`{n}`").try_cast(t)).alias(f"{i}_{t}") for i, n in enumerate(names) for t in INFERRED_TYPES]
    held = [F.count(F.col(f"`{n}`")).alias(f"{i}_held") for i, n in enumerate(names)]
    found = records.agg(*fits, *held).first() if names else None
    return {n: next((t for t in INFERRED_TYPES if 0 < found[f"{i}_held"] == found[f"{i}_{t}"]), "string")
            for i, n in enumerate(names)}


def _empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files without content in ``folder``, which Spark's file sources leave out."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [f.getPath().getName() for f in listed if f.isFile() and f.getLen() == 0]
    return [name for name in names if not name.startswith(("_", "."))]


def import_folder(spark: SparkSession, folder: str, out_dir: str | None = None,
                  schema: T.StructType | None = None) -> ImportedFolder:
    """Load every CSV file in ``folder`` into one table, its columns matched by name.

    ``schema`` gives the columns to load with their types, in which a value that does not fit
    is null; without it, all columns of any file are loaded and their types inferred. Of two
    columns of one name in a file, the first counts. One task reads a file whole. The tables are
    written as ``records``, ``rejects`` and ``headers`` below ``out_dir``, by default a fresh folder.
    """
    out_dir = out_dir or run_dir(spark, "csv_folder")
    files = spark.read.format("binaryFile").load(folder).select(
        F.url_decode(F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\+", "%2B")).alias("file_name"), "content")
    files.mapInArrow(_parse, _PARSED).write.mode("overwrite").parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")

    empty = spark.createDataFrame([(name, []) for name in _empty_files(spark, folder)], "file_name string, header array<string>")
    headers = parsed.where("record = 0").select("file_name", "header").unionByName(empty)
    names = [r.name for r in headers.select(F.explode("header").alias("name")).where("name <> ''").distinct().orderBy("name").collect()]
    if schema is not None:
        names = schema.names

    def value(name: str) -> Column:
        return F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1).alias(name)

    records = parsed.where("record > 0 and reason is null").select("file_name", *[value(n) for n in names])
    types = {f.name: f.dataType for f in schema} if schema is not None else _inferred(records, names)
    records = records.select("file_name", *[F.col(f"`{n}`").try_cast(types[n]).alias(n) for n in names])
    tables = {"records": records, "headers": headers,
              "rejects": parsed.where("reason is not null").select("file_name", "record", "reason", "excerpt")}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return ImportedFolder(**{name: spark.read.parquet(f"{out_dir}/{name}") for name in tables})
