"""Loading a folder of JSON files by path into one table with every field that any record has.

Files are split into values by the rules of `json_values`, so objects may be glued together,
pretty-printed or surrounded by junk. The records become VARIANT values; Spark merges their
schemas in one aggregation, so nothing about the fields has to be known beforehand.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairtext.session import run_dir
from pairtext.sources import json_values as jv

FIELDS_SCHEMA = "field string, type string, records bigint"
_NUMBERS = (T.DecimalType, T.DoubleType, T.FloatType)


@dataclass(frozen=True)
class ImportedJson:
    records: DataFrame  # file_name and `record`, a struct with every field of any record
    rejects: DataFrame  # file_name, reason, excerpt
    fields: DataFrame  # field, type, records


def files_in(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` (file_name, relative to it, and content).

    Files and subfolders whose names start with ``.`` or ``_`` are bookkeeping and left out.
    The folder may be in any store that Spark reads.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    files = files.select(F.substring("path", len(root.rstrip("/")) + 2, 1 << 30).alias("file_name"), "content")
    return files.where(~F.col("file_name").rlike(r"(^|/)[._]"))


def merged_type(records: DataFrame, column: str) -> T.DataType:
    """The type that holds every value of a VARIANT column.

    Whole numbers are bigint, all others and mixtures of both are double. Values that share no
    type, and fields that are always null, are string. Objects are structs of all fields seen.
    """
    found = records.agg(F.schema_of_variant_agg(column)).first()[0]
    ddl = re.sub(r"`(?:[^`]|``)*`|\bOBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], found)
    return _settled(T.StructType.fromDDL(f"value {ddl}")[0].dataType)


def _settled(kind: T.DataType) -> T.DataType:
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _settled(f.dataType)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_settled(kind.elementType))
    if isinstance(kind, _NUMBERS):
        return T.DoubleType()
    return kind if isinstance(kind, (T.LongType, T.BooleanType)) else T.StringType()


def _storable(kind: T.DataType) -> T.DataType:
    """The same type for a Parquet file: names differ by more than case, and no struct is empty."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_storable(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    if not kind.fields:
        return T.StructType([T.StructField("_empty", T.StringType())])
    taken, fields = set(), []
    for field in kind:
        name, number = field.name, 1
        while name.lower() in taken:
            number += 1
            name = f"{field.name}_{number}"
        taken.add(name.lower())
        fields.append(T.StructField(name, _storable(field.dataType)))
    return T.StructType(fields)


def _filled(kind: T.DataType) -> T.DataType:
    """The type to read a record with: like it, but an empty struct has the field that `_storable` adds."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_filled(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    return T.StructType([T.StructField(f.name, _filled(f.dataType)) for f in kind] or [T.StructField("_empty", T.StringType())])


def type_name(kind: T.DataType) -> str:
    if isinstance(kind, T.ArrayType):
        return f"array<{type_name(kind.elementType)}>"
    return "struct" if isinstance(kind, T.StructType) else kind.simpleString()


def _places(kind: T.DataType, stored: T.DataType, found: Callable, path: str = "") -> Iterator[tuple[str, str, Column]]:
    """Path, type and presence of every field. `found(test)` tells whether a value here passes the test."""
    while isinstance(kind, T.ArrayType):
        kind, stored = kind.elementType, stored.elementType
        found = (lambda outer: lambda test: outer(lambda values: F.exists(values, test)))(found)
    if not isinstance(kind, T.StructType):
        return
    for field, held in zip(kind, stored):
        def inside(test: Callable, name: str = held.name, outer: Callable = found) -> Column:
            return outer(lambda value: test(value.getField(name)))

        yield path + field.name, type_name(field.dataType), inside(lambda value: value.isNotNull())
        yield from _places(field.dataType, held.dataType, inside, f"{path}{field.name}.")


def import_folder(spark: SparkSession, folder: str, out_dir: str | None = None, schema: T.StructType | None = None) -> ImportedJson:
    """Load every JSON object of every file below ``folder`` into one typed table.

    ``schema`` gives the fields to load; a value that does not fit is null. Without it, all fields
    of any record are loaded with the types that `merged_type` finds. A field that differs from an
    earlier one only by case gets a number behind its name. Text that holds no object is reported
    with its file and the reason, as are objects that repeat a key (``not_loadable``). The tables
    are written as ``records``, ``rejects`` and ``fields`` below ``out_dir``, by default a fresh
    folder. A file is read whole by one task, so it may have 2 GB at most.
    """
    out_dir = out_dir or run_dir(spark, "json_folder")
    files = files_in(spark, folder).select(F.col("file_name").alias("object_name"), F.lit(0).alias("generation"), "content")
    jv.scan_values(files).write.mode("overwrite").parquet(f"{out_dir}/values")
    scanned = spark.read.parquet(f"{out_dir}/values")

    values = jv.values_only(scanned).where(jv.is_object("value_text"))
    values = values.select(F.col("object_name").alias("file_name"), "value_text", F.try_parse_json("value_text").alias("value"))
    loadable = values.where("value is not null")
    kind = schema
    if kind is None:
        kind = merged_type(loadable, "value")
    if not isinstance(kind, T.StructType):  # no record at all
        kind = T.StructType([])
    stored = _storable(kind)
    record = F.col("value").try_cast(_filled(kind)) if schema is None else F.from_json("value_text", schema)
    loadable.select("file_name", record.cast(stored).alias("record")).write.mode("overwrite").parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")

    broken = values.where("value is null").select(
        "file_name", F.lit("not_loadable").alias("reason"), F.substring("value_text", 1, jv.EXCERPT_CHARS).alias("excerpt"))
    rejects = jv.rejects(scanned).select(F.col("object_name").alias("file_name"), "reason", "excerpt").unionByName(broken)
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")

    places = list(_places(kind, stored, lambda test: test(F.col("record"))))
    counts = records.agg(F.count("*"), *[F.count_if(held) for _, _, held in places]).first()
    fields = spark.createDataFrame([(path, name, n) for (path, name, _), n in zip(places, counts[1:])], FIELDS_SCHEMA)
    fields.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/fields")
    return ImportedJson(records, spark.read.parquet(f"{out_dir}/rejects"), spark.read.parquet(f"{out_dir}/fields"))
