"""Jobs over the published feature files as an object store lists them.

The training load reads every current, visible object under the train directory plus the
validation and test JSON Lines objects. These jobs list what such a load reads and what it
must skip (hidden bookkeeping files, stale generations, sibling prefixes), split contents
into JSON values, set aside what is not a record, and type the records with their feature
vectors restored as MLlib vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairtext.functions.vectors import is_dense, width
from pairtext.session import run_dir
from pairtext.sources import json_folder
from pairtext.sources import json_values as jv
from pairtext.sources import objects as ob
from pairtext.sources.tables import read_table

SHARD_OBJECTS = "shard_objects"
RECORD_COLUMNS = ["id", "highlights", "section", "features_article", "features_highlights"]
VECTOR_FIELDS = ("features_article", "features_highlights")


def listing(spark: SparkSession, root: str, table: str = SHARD_OBJECTS) -> DataFrame:
    return read_table(spark, root, table)


def split_of(directory) -> F.Column:
    """The split a published directory holds."""
    d = F.col(directory) if isinstance(directory, str) else directory
    out = F.lit(None).cast("string")
    for name, split in ob.SPLIT_OF_DIR.items():
        out = F.when(d == name, F.lit(split)).otherwise(out)
    return out


def staged_scan(spark: SparkSession, objects: DataFrame, job: str,
                dirs=ob.PUBLISHED_DIRS) -> DataFrame:
    """Split ``objects`` into values once and keep the result as a table in the shared folder.

    The Python split is the costly step; staging it means later filters (records, rejects,
    reports) read Parquet instead of re-running it, and a lost executor only redoes its
    own split tasks.
    """
    target = f"{run_dir(spark, job)}/values"
    jv.scan_values(objects).write.parquet(target)
    return spark.read.parquet(target).withColumn("directory", ob.directory_of("object_name", dirs))


def visible_shard_objects(spark: SparkSession, root: str) -> DataFrame:
    """Current, visible objects of the published directories, one row per name."""
    return ob.visible_listing(listing(spark, root))


def superseded_object_versions(spark: SparkSession, root: str) -> DataFrame:
    """Older generations of every name, flagged when they are a truncated earlier upload."""
    return ob.superseded_versions(listing(spark, root))


def prefix_sibling_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects that a bare prefix listing of the train directory would wrongly read."""
    return ob.prefix_siblings(listing(spark, root), ob.TRAIN_DIR)


def split_concatenated_json(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON value of every object version, in order, with its exact source text."""
    versions = ob.distinct_versions(listing(spark, root))
    scanned = staged_scan(spark, versions, "split_concatenated_json")
    return jv.values_only(scanned).select("object_name", "generation", "ordinal", "value_text")


def load_published(spark: SparkSession, root: str, dirs=ob.PUBLISHED_DIRS,
                   job: str = "published_load", table: str = SHARD_OBJECTS) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of the current visible objects in ``dirs`` that ``table`` lists.

    Records carry object_name, split and the record fields; rejects carry object_name,
    generation, reason (not_utf8, not_json, not_object) and an excerpt.
    """
    objects = ob.current_objects(listing(spark, root, table), dirs)
    scanned = staged_scan(spark, objects, job, dirs)
    recs = jv.records(scanned, keep=("object_name", "directory")).withColumn(
        "split", split_of("directory"))
    return recs, jv.rejects(scanned)


def quarantine_bad_shards(spark: SparkSession, root: str) -> DataFrame:
    """Everything in the published objects that the training load cannot read as a record."""
    _, rejects = load_published(spark, root, job="quarantine_bad_shards")
    return rejects


def read_shard_directory(spark: SparkSession, root: str,
                         report_target: str | None = None) -> DataFrame:
    """All records of the current train shards, fields merged by name.

    Undecodable objects and skipped lines are written as a JSON report to
    ``report_target`` (by default a fresh folder of this run), so a load never drops
    content silently.
    """
    recs, rejects = load_published(spark, root, (ob.TRAIN_DIR,), job="read_shard_directory")
    report_target = report_target or f"{run_dir(spark, 'read_shard_directory')}/rejects"
    rejects.write.mode("overwrite").json(report_target)
    return recs.select("object_name", *RECORD_COLUMNS)


def union_shard_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of all published train, validation and test objects in one table."""
    recs, _ = load_published(spark, root, job="union_shard_records")
    return recs.select("split", *RECORD_COLUMNS)


def read_heldout_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Validation and test JSON Lines objects as typed rows, vectors restored.

    Held-out objects are written as one JSON object per line, so this stays in the JVM:
    split the content on LF, drop blank lines, parse each with the record schema.
    """
    dirs = (ob.VALIDATION_DIR, ob.TEST_DIR)
    objects = ob.current_objects(listing(spark, root), dirs)
    lines = objects.select(
        split_of("directory").alias("split"),
        F.explode(F.split(F.col("content").cast("string"), "\n")).alias("line"))
    parsed = (lines.where(F.trim(F.col("line"), F.lit("\r\t ")) != "")
                   .select("split", F.from_json("line", jv.RECORD_SCHEMA).alias("_r")))
    return parsed.select("split", *[f"_r.{c}" for c in RECORD_COLUMNS])


def feature_width_check(spark: SparkSession, root: str) -> DataFrame:
    """Per split and vector field: how many vectors, their width range, and dense ones."""
    recs, _ = load_published(spark, root, job="feature_width_check")
    stacked = recs.select("split", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("vec")) for f in VECTOR_FIELDS
    ])).alias("_f")).select("split", "_f.field", "_f.vec").where(F.col("vec").isNotNull())
    return (stacked.groupBy("split", "field")
                   .agg(F.count(F.lit(1)).alias("vectors"),
                        F.min(width("vec")).alias("min_size"),
                        F.max(width("vec")).alias("max_size"),
                        F.count(F.when(is_dense("vec"), 1)).alias("dense_vectors"))
                   .withColumn("consistent", F.col("min_size") == F.col("max_size")))


def import_json_folder(spark: SparkSession, folder: str, out_dir: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Load a folder of JSON files by path and report its fields: field, type and how many records have it.

    See `json_folder` for the table and the report of skipped text that it writes below ``out_dir``.
    """
    return json_folder.import_folder(spark, folder, out_dir, schema).fields
