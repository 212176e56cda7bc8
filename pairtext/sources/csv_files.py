"""Parsing CSV export files whose text is held in a table, one row per file.

Export files quote prose that holds commas, doubled quotes and line breaks, so a record
can span many physical lines. Spark's CSV reader handles that only for files it lists
itself (``multiLine``), maps columns by position rather than by each file's own header,
and cannot tell which records it dropped. Here each file is parsed whole inside one task
(a file is tens of records), Arrow-batched, with its own header, and every malformed
record is kept aside with a reason. Everything downstream runs in the JVM.

Format: the first record is the header, a leading U+FEFF is not part of it. Records end at
LF or CRLF outside double quotes. A field that starts with a quote runs to its closing
quote; a doubled quote inside is one quote; commas and line breaks inside are kept as
they are. An empty field, quoted or not, is null; nothing is trimmed. Blank lines hold no
record. A record whose field count differs from the header's (reason ``field_count``) or
whose quote is still open at the end of the file (``unclosed_quote``) is not a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns an export may carry, mapped from the header by name.
EXPORT_COLUMNS = ("id", "article", "highlights", "section")
# Longest excerpt of a rejected record, in characters.
EXCERPT_CHARS = 300

_QUOTED = re.compile(r'"((?:[^"]++|"")*+)"')
_BARE = re.compile(r"(?:[^,\r\n]++|\r(?!\n))*+")

PARSED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("split", T.StringType()),
     T.StructField("record", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS]
    + [T.StructField("reason", T.StringType()), T.StructField("excerpt", T.StringType())])
_ARROW_SCHEMA = pa.schema([(f.name, pa.int32() if f.name == "record" else pa.string())
                           for f in PARSED_SCHEMA.fields])


def split_records(text: str) -> Iterator[tuple[list[str] | None, str, str | None]]:
    """Yield ``(fields, raw_text, None)`` per record, or ``(None, raw_text, reason)``."""
    pos, n = 0, len(text)
    while pos < n:
        start = pos
        fields: list[str] = []
        while True:
            if pos < n and text[pos] == '"':
                m = _QUOTED.match(text, pos)
                if m is None:
                    yield None, text[start:], "unclosed_quote"
                    return
                value = m.group(1).replace('""', '"')
                pos = m.end()
                tail = _BARE.match(text, pos)
                value += tail.group(0)
                pos = tail.end()
            else:
                m = _BARE.match(text, pos)
                value = m.group(0)
                pos = m.end()
            fields.append(value)
            if pos < n and text[pos] == ",":
                pos += 1
                continue
            break
        raw = text[start:pos]
        pos += 2 if text.startswith("\r\n", pos) else 1
        if raw == "":
            continue
        yield fields, raw, None


def parse_file(body: str) -> Iterator[tuple[int, dict | None, str | None, str | None]]:
    """Yield ``(record_no, row, reason, excerpt)`` for one file; row maps column to value."""
    if body.startswith("\ufeff"):
        body = body[1:]
    records = split_records(body)
    header = next(records, None)
    if header is None:
        return
    names, raw, reason = header
    if names is None:
        yield 0, None, f"header_{reason}", raw[:EXCERPT_CHARS]
        return
    where = {c: names.index(c) for c in EXPORT_COLUMNS if c in names}
    for no, (fields, raw, reason) in enumerate(records, start=1):
        if fields is None:
            yield no, None, reason, raw[:EXCERPT_CHARS]
        elif len(fields) != len(names):
            yield no, None, "field_count", raw[:EXCERPT_CHARS]
        else:
            yield no, {c: (fields[i] or None) for c, i in where.items()}, None, None


def _parse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    out = {f.name: [] for f in PARSED_SCHEMA.fields}
    for name, split, body in zip(batch.column("file_name").to_pylist(),
                                 batch.column("split").to_pylist(),
                                 batch.column("body").to_pylist()):
        for no, row, reason, excerpt in parse_file(body or ""):
            out["file_name"].append(name)
            out["split"].append(split)
            out["record"].append(no)
            for c in EXPORT_COLUMNS:
                out[c].append(row.get(c) if row else None)
            out["reason"].append(reason)
            out["excerpt"].append(excerpt)
    return pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)


def _parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _parse_batch(batch)


def parse_exports(files: DataFrame) -> DataFrame:
    """Records and rejects of every file in ``files`` (file_name, split, body).

    A record row has a null reason; a reject row has null fields, a reason and an excerpt.
    ``record`` is the record's position in its file, the header being 0.
    """
    return files.select("file_name", "split", "body").mapInArrow(_parse_partition, PARSED_SCHEMA)


def parsed_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "split", *EXPORT_COLUMNS)


def parsed_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "split", "record", "reason", "excerpt")


def parse_exports_line_mode(files: DataFrame) -> DataFrame:
    """Each file read with default CSV options: every physical line starts a record.

    Lines end at LF, CRLF or CR. The first line of a file is its header, without a leading
    byte-order mark, and names the columns by position; blank lines are skipped; a line's
    fields beyond the header are dropped and missing ones are null, as the default
    permissive mode does. Quoted line breaks therefore split records and doubled quotes are
    not unescaped. Runs in the JVM.
    """
    body = F.regexp_replace("body", r"\A\uFEFF", "")
    per_file = files.select("file_name", "split", F.split(body, r"\r\n|\r|\n").alias("_lines"))
    # The widest header sets how many fields of a line are read.
    commas = F.regexp_count(F.element_at("_lines", 1), F.lit(","))
    fields = (per_file.agg(F.max(commas)).first()[0] or 0) + 1
    schema = ", ".join(f"c{i} STRING" for i in range(fields))
    lines = per_file.select(
        "file_name", "split",
        F.from_csv(F.element_at("_lines", 1), schema).alias("h"),
        F.posexplode("_lines").alias("line_no", "line"))
    body = (lines.where((F.col("line_no") > 0) & (F.col("line") != ""))
                 .select("file_name", "split", "h", F.from_csv("line", schema).alias("f")))

    def by_name(name: str):
        out = F.lit(None).cast("string")
        for i in reversed(range(fields)):
            out = F.when(F.col(f"h.c{i}") == name, F.col(f"f.c{i}")).otherwise(out)
        return out.alias(name)

    return body.select("file_name", "split", *[by_name(c) for c in EXPORT_COLUMNS])
