"""Reading one CSV file of any size by many tasks, though its quoted texts hold line breaks.

Spark cuts a large file into ranges of lines, but whether a line break inside a range ends a
record depends on all quotes before it. Quotes toggle between inside and outside a field, and
doubled ones toggle twice. So the number of quotes in every range, counted in a first pass,
gives the state in which each range begins. Then all ranges are parsed independently. Records
that cross from one range into the next are put together from their pieces at the end.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.csv as pc_csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairtext.session import run_dir

EXCERPT_CHARS = 300


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the file in order, and where the range begins that each belongs to."""
    return spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_block_start").alias("start"))


def _header(lines: DataFrame, starts: list[int]) -> list[str]:
    """The names in the first record, which may span lines and even ranges."""
    held: list[str] = []
    for start in starts:
        count, found = 0, held
        while len(found) - len(held) == count:
            count = 16 * (count or 1)
            found = [*held, *[r.value for r in lines.where(F.col("start") == start).take(count)]]
            for end in range(1, len(found) + 1):
                text = "\n".join(found[:end]) + "\n"
                if text.count('"') % 2 == 0:
                    return pc_csv.read_csv(io.BytesIO(text.encode()), parse_options=_parse_options()).column_names
        held = found
    return []


def _parse_options(**more) -> pc_csv.ParseOptions:
    return pc_csv.ParseOptions(newlines_in_values=True, double_quote=True, escape_char=False, ignore_empty_lines=False, **more)


def _parsed(text: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Batches of the text's records, each with a column for records of another width than the header's."""
    if not text:
        return
    rejected: list[str] = []

    def reject(row: pc_csv.InvalidRow) -> str:
        rejected.append((row.text or "")[:EXCERPT_CHARS])
        return "skip"

    raw = f"{text}\n".encode()
    table = pc_csv.read_csv(
        io.BytesIO(raw), pc_csv.ReadOptions(column_names=names, use_threads=False, block_size=len(raw) + 1), _parse_options(invalid_row_handler=reject),
        pc_csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string()), null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False))
    for batch in table.to_batches():
        yield _output(names, batch.columns)
    if rejected:
        yield _output(names, None, rejected=rejected)


def _output(names: list[str], fields: list[pa.Array] | None, **more: list) -> pa.RecordBatch:
    """A batch in the shape of `_shape`; columns that are not given are null."""
    rows = len(fields[0]) if fields else len(next(iter(more.values())))
    columns = fields or [pa.nulls(rows, pa.string()) for _ in names]
    kinds = {"start": pa.int64(), "part": pa.int32(), "piece": pa.string(), "rejected": pa.string()}
    columns = [*columns, *[pa.array(more.get(c, [None] * rows), kind) for c, kind in kinds.items()]]
    return pa.record_batch(columns, names=[*[f"c{i}" for i in range(len(names))], *kinds])


def _shape(names: list[str]) -> str:
    return ", ".join([*[f"c{i} string" for i in range(len(names))], "start long, part int, piece string, rejected string"])


def _parse_ranges(names: list[str], quoted) -> DataFrame:
    """Parse the whole records of every range; give the pieces of records that cross its ends.

    Part 0 of a range ends a record that began before it, or lies inside one; part 1 begins a
    record that goes on behind it, and part 2 the header.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, inside, crossing, header, held = None, False, False, False, []

        def rest() -> Iterator[pa.RecordBatch]:
            if held:
                yield _output(names, None, start=[start], part=[0 if crossing else 1 + header], piece=["\n".join(held)])

        for batch in batches:
            ready: list[str] = []
            for value, at in zip(batch.column("value").to_pylist(), batch.column("start").to_pylist()):
                if at != start:  # ranges of a small file may share a task
                    yield from _parsed("\n".join(ready), names)
                    yield from rest()
                    start, held, ready = at, [], []
                    inside = crossing = quoted.value[at]
                    header = at == 0
                held.append(value)
                inside ^= value.count('"') % 2 == 1
                if inside:
                    continue
                if crossing:
                    yield from rest()
                    crossing = False
                elif header:
                    header = False
                else:
                    ready += held
                held = []
            yield from _parsed("\n".join(ready), names)
        yield from rest()

    return run


def read_csv_file(spark: SparkSession, path: str, schema: T.StructType, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of one CSV file, or of a folder that holds one, with the types of ``schema``.

    Columns are matched by the names in the first record; one that the file lacks is null.
    Records end at a line break outside quotes, and a quote stands only in a quoted field. An
    empty field is null and ``""`` is the empty string; every other character is kept, line
    breaks of all kinds and edge whitespace included. Records with
    another number of fields than the header, and one whose quote is never closed, are rejects
    (``rejected``, their first characters). A value that does not fit its type is null.

    Wherever the file is cut, the result is the same. Tasks hold one batch of lines and one
    record; the Spark driver holds one bit per range. Results are staged below ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "csv_file")
    lines = _lines(spark, path)
    ranges = lines.groupBy("start").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes")).orderBy("start").collect()
    names = _header(lines, [r.start for r in ranges])
    states = accumulate((r.quotes % 2 == 1 for r in ranges), lambda inside, odd: inside != odd, initial=False)
    quoted = spark.sparkContext.broadcast({r.start: state for r, state in zip(ranges, states)})
    lines.mapInArrow(_parse_ranges(names, quoted), _shape(names)).write.mode("overwrite").parquet(f"{out_dir}/ranges")
    parsed = spark.read.parquet(f"{out_dir}/ranges")

    # Parts 1 and 2 open a record; the parts 0 behind one, up to the next, belong to it.
    opened = F.count_if(F.col("part") > 0).over(Window.orderBy("start", "part"))
    keys = parsed.where("piece is not null").select("start", "part", opened.alias("record"))
    pieces = parsed.where("piece is not null").select("start", "part", "piece").join(keys, ["start", "part"])
    ordered = F.sort_array(F.collect_list(F.struct("start", "part", "piece")))
    joined = pieces.groupBy("record").agg(F.array_join(ordered["piece"], "\n").alias("text"), F.max("part").alias("part"))
    joined = joined.where("part < 2").select("text")

    def parse_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text").to_pylist():
                if text.count('"') % 2:
                    yield _output(names, None, rejected=[text[:EXCERPT_CHARS]])
                else:
                    yield from _parsed(text, names)

    found = parsed.where("piece is null").unionByName(joined.mapInArrow(parse_joined, _shape(names)))
    where = {name: f"c{i}" for i, name in reversed([*enumerate(names)])}
    columns = [(F.col(where[f.name]) if f.name in where else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema]
    return found.where("rejected is null").select(*columns), found.where("rejected is not null").select("rejected")
