"""Removal of withdrawn pairs from published feature files.

A pair is withdrawn when the landed pairs no longer have it. Its records may remain in files that
no load reads today, such as older generations and leftovers of stopped runs, so every stored
file is rewritten.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairtext.plans.shards import listing
from pairtext.session import run_dir
from pairtext.sinks.releases import publish_release
from pairtext.sources.json_values import decoded_values
from pairtext.sources.tables import news_pairs

PAIR_SHARDS = "pair_shards"
FILE = ["object_name", "generation"]


def json_objects(content: bytes | None) -> list[tuple[str, bytes | None]]:
    """Source text of every JSON object in a file, with its pair_id if that is a string.

    Content that is not UTF-8 has none. Ids are bytes because JSON can escape half a surrogate
    pair, which no text column can hold.
    """
    try:
        text = (content or b"").decode("utf-8")
    except UnicodeDecodeError:
        return []
    found = [(source, value.get("pair_id")) for value, source, _ in decoded_values(text) if isinstance(value, dict)]
    return [(source, pair.encode("utf-8", "surrogatepass") if isinstance(pair, str) else None) for source, pair in found]


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def pair_ids(contents: pa.Array) -> pa.Array:
    ids = [sorted({pair for _, pair in json_objects(content.as_py()) if pair is not None}) for content in contents]
    return pa.array(ids, pa.list_(pa.binary()))


@F.arrow_udf(T.StructType([
    T.StructField("content", T.BinaryType()), T.StructField("kept", T.LongType()), T.StructField("removed", T.LongType())]))
def without(contents: pa.Array, withdrawn: pa.Array) -> pa.Array:
    rewritten, kept, removed = [], [], []
    for content, gone in zip(contents, withdrawn, strict=True):
        objects, gone = json_objects(content.as_py()), set(gone.as_py() or ())
        stay = [source for source, pair in objects if pair not in gone]
        rewritten.append("".join(f"{source}\n" for source in stay).encode())
        kept.append(len(stay))
        removed.append(len(objects) - len(stay))
    columns = [pa.array(rewritten, pa.binary()), pa.array(kept, pa.int64()), pa.array(removed, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["content", "kept", "removed"])


def remove_withdrawn(files: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every file of a listing without the JSON objects whose pair_id is not in ``pairs``.

    Objects that stay keep their text and order, one line feed after each. Whatever is not a
    JSON object goes, as cut-off text may hold withdrawn pairs too. Adds how many objects were
    ``kept`` and ``removed``. Copies of a file give one row. Only ids meet the pairs in a join;
    a file's content is exchanged once, to meet its own copies and withdrawn ids.
    """
    held = files.select(*FILE, F.explode(pair_ids("content")).alias("pair"))
    current = pairs.select(F.col("pair_id").cast("binary").alias("pair"))
    withdrawn = held.join(current, "pair", "left_anti").groupBy(*FILE).agg(F.collect_set("pair").alias("withdrawn"))
    once = files.groupBy(*FILE).agg(F.max("updated_at").alias("updated_at"), F.any_value("content").alias("content"))
    purged = once.join(withdrawn, FILE, "left").withColumn("new", without("content", "withdrawn"))
    return purged.select(*FILE, "updated_at", F.octet_length("new.content").cast("long").alias("size_bytes"), "new.*")


def purge_withdrawn_pairs(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rewrite all published feature files without withdrawn pairs; report what each lost.

    The files are stored below ``target`` as a listing with contents, which becomes current as a
    whole: a run that stops midway leaves the set before it, and the next run does all of the
    work. Earlier sets still hold withdrawn pairs and are for the caller to delete.
    """
    purged = remove_withdrawn(listing(spark, root, PAIR_SHARDS), news_pairs(spark, root))
    folder = publish_release(spark, target or run_dir(spark, "withdrawals"), "purged", purged.write.parquet)
    return spark.read.parquet(folder).select(*FILE, "kept", "removed", "size_bytes")
