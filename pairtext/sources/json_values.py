"""Splitting object contents into JSON values, and typing those values as shard records.

Published shard objects are not always clean JSON Lines: objects may be glued on one line,
pretty-printed over many, separated by blank lines or CRLF, interleaved with junk lines, or
hold bytes that are not UTF-8. Spark's JSON reader keeps only the first value of a line and
cannot report what it skipped, so the split runs as an Arrow-batched Python step (one object
version per input row, one output row per value or rejected stretch); everything after it,
typing the records with ``from_json`` included, runs in the JVM.

Scanning rule: skip whitespace (space, tab, CR, LF), read one complete JSON value, repeat.
Where no valid value starts, the text to the end of that line is rejected and the scan
resumes after its LF. Braces and quotes inside strings, escaped quotes and Unicode line
separators inside strings never end a value.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Longest excerpt kept for a rejected stretch of text, in characters.
EXCERPT_CHARS = 300
# Whitespace allowed between JSON values.
_BETWEEN_VALUES = " \t\r\n"

# Output of the split: a value (reason null) or a rejected stretch (value_text null).
VALUE_SCHEMA = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("generation", T.LongType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("excerpt", T.StringType()),
])

# Fields of a published shard record; vectors come back as MLlib vectors.
RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("pair_id", T.StringType()),
    T.StructField("highlights", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("features_article", VectorUDT()),
    T.StructField("features_highlights", VectorUDT()),
])
RECORD_FIELDS = [f.name for f in RECORD_SCHEMA.fields]


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# Python refuses to read integers of thousands of digits, which are valid JSON.
_DECODER = json.JSONDecoder(parse_constant=_reject_constant, parse_int=float)


def split_values(text: str) -> Iterator[tuple[str | None, str | None]]:
    """Yield ``(value_text, None)`` per JSON value and ``(None, rejected_line)`` per bad stretch."""
    for _, value_text, rejected in decoded_values(text):
        yield value_text, rejected


def decoded_values(text: str) -> Iterator[tuple[object, str | None, str | None]]:
    """Like ``split_values``, with the decoded value in front."""
    pos, n = 0, len(text)
    while True:
        while pos < n and text[pos] in _BETWEEN_VALUES:
            pos += 1
        if pos >= n:
            return
        try:
            value, end = _DECODER.raw_decode(text, pos)
        except (ValueError, RecursionError):
            eol = text.find("\n", pos)
            stop = n if eol < 0 else eol
            yield None, None, text[pos:stop]
            pos = stop + 1
            continue
        yield value, text[pos:end], None
        pos = end


def _split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    names = batch.column("object_name").to_pylist()
    generations = batch.column("generation").to_pylist()
    contents = batch.column("content").to_pylist()
    out = {f.name: [] for f in VALUE_SCHEMA.fields}

    def emit(name, gen, ordinal, value, reason, excerpt):
        out["object_name"].append(name)
        out["generation"].append(gen)
        out["ordinal"].append(ordinal)
        out["value_text"].append(value)
        out["reason"].append(reason)
        out["excerpt"].append(excerpt)

    for name, gen, content in zip(names, generations, contents):
        if content is None:
            continue
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError:
            head = content[: 4 * EXCERPT_CHARS].decode("utf-8", "replace")[:EXCERPT_CHARS]
            emit(name, gen, None, None, "not_utf8", head)
            continue
        ordinal = 0
        for value, rejected in split_values(text):
            if value is not None:
                emit(name, gen, ordinal, value, None, None)
                ordinal += 1
            else:
                emit(name, gen, None, None, "not_json", rejected[:EXCERPT_CHARS])
    return pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)


_ARROW_SCHEMA = pa.schema([
    ("object_name", pa.string()), ("generation", pa.int64()), ("ordinal", pa.int32()),
    ("value_text", pa.string()), ("reason", pa.string()), ("excerpt", pa.string()),
])


def _split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):  # the values of one object at a time are held as Python strings
            yield _split_batch(batch.slice(row, 1))


def scan_values(objects: DataFrame) -> DataFrame:
    """Split the content of every object version into JSON values and rejected stretches.

    ``objects`` needs object_name, generation and content; other columns are dropped and
    can be joined back by (object_name, generation). Values that are not objects are kept
    here (their value_text does not start with ``{``); callers decide what to do with them.
    """
    keys = objects.select("object_name", F.col("generation").cast("long"), "content")
    return keys.mapInArrow(_split_partition, VALUE_SCHEMA)


def values_only(scanned: DataFrame) -> DataFrame:
    return scanned.where(F.col("reason").isNull()).drop("reason", "excerpt")


def is_object(value_text) -> F.Column:
    """True when the value is a JSON object (its text starts with ``{``)."""
    c = F.col(value_text) if isinstance(value_text, str) else value_text
    return c.startswith("{")


def records(scanned: DataFrame, keep=("object_name", "generation")) -> DataFrame:
    """Type every JSON object value as a shard record; fields absent from it are null."""
    objs = values_only(scanned).where(is_object("value_text"))
    parsed = F.from_json("value_text", RECORD_SCHEMA)
    return objs.select(*keep, parsed.alias("_r")).select(*keep, *[f"_r.{f}" for f in RECORD_FIELDS])


def rejects(scanned: DataFrame) -> DataFrame:
    """Rejected content: undecodable objects, unreadable stretches and non-object values."""
    bad = scanned.where(F.col("reason").isNotNull()).select(
        "object_name", "generation", "reason", "excerpt")
    non_objects = values_only(scanned).where(~is_object("value_text")).select(
        "object_name", "generation", F.lit("not_object").alias("reason"),
        F.substring("value_text", 1, EXCERPT_CHARS).alias("excerpt"))
    return bad.unionByName(non_objects)
