"""Structured Streaming versions of the feature, statistics, ingest and evaluation jobs.

Every job reads a streaming DataFrame (files landing in a folder), keeps its progress and
operator state in a checkpoint folder, and writes to an output folder in a way that stays
exactly-once across restarts:

* appends go to a file sink, whose commit log ignores files of uncommitted batches;
* running aggregates keep their state in Spark's state store and emit updated rows, which
  ``foreachBatch`` writes to ``updates/batch_id=<n>`` with overwrite, so a replayed batch
  replaces its own earlier attempt. The current table is the newest update of every key.

``run_available`` processes everything that has landed and stops, which is how the jobs
run on a schedule; the same writers run continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from pairtext.functions import metrics as m
from pairtext.functions import text
from pairtext.functions.vectors import DEFAULT_WIDTH, opened
from pairtext.operators import features as feat
from pairtext.sources import csv_files as cf
from pairtext.sources import json_values as jv
from pairtext.sources import objects as ob

UPDATES = "updates"
FIELDS = ("article", "highlights")
# Rows landing more than this long after publication count as late.
LATE_AFTER = "48 hours"
# What one batch reads unless the caller sets a number of files; a batch has a fixed cost of its own.
BATCH_BYTES = 1 << 30
# Columns of Spark's binary-file source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])


def run_available(writer: DataStreamWriter) -> None:
    """Start ``writer`` on what has landed so far, wait for it, and surface any failure."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _batch_limit(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}


def landing_table(spark: SparkSession, folder: str, schema: T.StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest first.

    A batch takes ``files_per_batch`` files, by default as many as hold ``BATCH_BYTES``.
    """
    return (spark.readStream.schema(schema).options(**_batch_limit(files_per_batch))
                 .option("latestFirst", False).parquet(folder))


def landing_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Whole files landing in ``folder``, decoded as UTF-8: ``(file_name, split, body)``.

    Batches are limited as in ``landing_table``.

    Read with the binary-file source, so each file is one row whatever its line breaks.
    The split is the file name's first ``-`` separated part, as exports name their files.
    """
    raw = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                .options(**_batch_limit(files_per_batch)).load(folder))
    name = F.substring_index(F.col("path"), "/", -1)
    return raw.select(name.alias("file_name"), F.substring_index(name, "-", 1).alias("split"),
                      F.decode(F.col("content"), "UTF-8").alias("body"))


def _idempotent_batches(out: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{out}/{UPDATES}/batch_id={batch_id}")
    return write


def current_values(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """The newest emitted row of every key from an update log."""
    log = spark.read.parquet(f"{out}/{UPDATES}")
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, "_v.*")


# --- feature rows ---------------------------------------------------------------------

def pair_feature_rows(pairs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Tokens and raw bucket counts of complete pairs; needs no corpus statistics."""
    complete = pairs.where(F.col("article").isNotNull() & F.col("highlights").isNotNull())
    tokens = complete.select("pair_id", "split", "ingested_at",
                             *[text.tokens(f).alias(f"tokens_{f}") for f in FIELDS])
    return feat.featurize_tokens(tokens, FIELDS, width)


def stream_pair_features(pairs: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append featurized pairs to ``out`` exactly once; returns the table as written so far."""
    rows = pair_feature_rows(pairs)
    run_available(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                      .outputMode("append").option("path", out))
    return pairs.sparkSession.read.parquet(out)


# --- running document frequencies -------------------------------------------------------

ROWS_BUCKET = -1  # pseudo bucket that counts the rows of a split and field


def df_entries(pairs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One ``(split, field, bucket)`` per complete row and distinct bucket it hits, plus one
    ``ROWS_BUCKET`` entry per row and field that counts the rows."""
    hashed = pair_feature_rows(pairs, width)
    stacked = hashed.select("split", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"),
                 F.array_union(F.array(F.lit(ROWS_BUCKET)), opened(f"raw_features_{f}")["indices"])
                  .alias("buckets"))
        for f in FIELDS])).alias("_f"))
    return stacked.select("split", "_f.field", F.explode("_f.buckets").alias("bucket"))


def stream_document_frequency(pairs: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep df per (split, field, bucket) and m per split in state; returns the current IDF table."""
    counts = df_entries(pairs).groupBy("split", "field", "bucket").agg(F.count(F.lit(1)).alias("n"))
    run_available(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                        .foreachBatch(_idempotent_batches(out)))
    return idf_from_state(pairs.sparkSession, out)


def idf_from_state(spark: SparkSession, out: str) -> DataFrame:
    state = current_values(spark, out, ["split", "field", "bucket"])
    m = state.where(F.col("bucket") == ROWS_BUCKET).select("split", "field", F.col("n").alias("m"))
    dfs = state.where(F.col("bucket") != ROWS_BUCKET).withColumnRenamed("n", "df")
    return dfs.join(m, ["split", "field"]).select(
        "split", "field", F.col("bucket").cast("int"), F.col("df").cast("long"), F.col("m").cast("long"),
        feat.idf(F.col("m"), F.col("df")).alias("idf"))


# --- daily ingest counts ----------------------------------------------------------------

def stream_daily_ingest_counts(pairs: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Rows, late rows and distinct pairs per publication day and outlet, late rows included.

    State is kept per (day, outlet, pair_id), so a straggler updates its day however late
    it lands and a pair counts once per day and outlet; no watermark drops anything.
    """
    rows = pairs.where(F.col("published_at").isNotNull()).select(
        F.to_date(F.to_utc_timestamp("published_at", F.current_timezone())).alias("day"),
        "outlet", "pair_id",
        (F.col("ingested_at") > F.col("published_at") + F.expr(f"INTERVAL {LATE_AFTER}"))
        .cast("long").alias("late"))
    per_pair = rows.groupBy("day", "outlet", "pair_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("late").alias("late_rows"))
    run_available(per_pair.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                          .foreachBatch(_idempotent_batches(out)))
    return daily_counts_from_state(pairs.sparkSession, out)


def daily_counts_from_state(spark: SparkSession, out: str) -> DataFrame:
    state = current_values(spark, out, ["day", "outlet", "pair_id"])
    return state.groupBy("day", "outlet").agg(
        F.sum("rows").cast("long").alias("rows"), F.sum("late_rows").cast("long").alias("late_rows"),
        F.count(F.lit(1)).alias("distinct_pairs"))


# --- running evaluation -------------------------------------------------------------------

def stream_metrics_rollup(scores: DataFrame, out: str, checkpoint: str, width: int = 32) -> DataFrame:
    """Running loss and accuracy per model run and split, each score_id counted once.

    ``dropDuplicates`` keeps the seen score ids in state, so a redelivery, even after a
    restart, changes nothing.
    """
    usable = scores.where(F.col("target").isNotNull() & F.col("prediction").isNotNull()
                          & (F.size("prediction") == width))
    once = usable.dropDuplicates(["score_id"])
    rows = once.select("model_run", "split",
                       m.cross_entropy("target", "prediction").alias("loss"),
                       m.hit("target", "prediction").cast("long").alias("hit"))
    sums = rows.groupBy("model_run", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("loss").alias("loss_sum"), F.sum("hit").alias("hits"))
    run_available(sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                      .foreachBatch(_idempotent_batches(out)))
    state = current_values(scores.sparkSession, out, ["model_run", "split"])
    return state.select("model_run", "split", "rows", (F.col("loss_sum") / F.col("rows")).alias("loss"),
                        (F.col("hits") / F.col("rows")).alias("accuracy"))


# --- shard and CSV ingest -----------------------------------------------------------------

def stream_shard_ingest(objects: DataFrame, out: str, checkpoint: str,
                        directory: str = ob.TRAIN_DIR) -> DataFrame:
    """Records of visible objects in ``directory`` as they land; newer generations win.

    Each batch splits its objects into records and appends them, tagged with their
    generation, to ``records/batch_id=<n>``. The current table keeps, per object name,
    only the records of the highest generation landed so far, so an older generation
    landing late never replaces a newer one.
    """
    visible = objects.where(F.col("object_name").startswith(f"{directory}/")
                            & ~ob.is_hidden("object_name", F.lit(directory)))

    def write(batch: DataFrame, batch_id: int) -> None:
        scanned = jv.scan_values(batch)
        records = jv.records(scanned, keep=("object_name", "generation"))
        records.write.mode("overwrite").parquet(f"{out}/records/batch_id={batch_id}")
        (batch.select("object_name", "generation").distinct()
              .write.mode("overwrite").parquet(f"{out}/{UPDATES}/batch_id={batch_id}"))

    run_available(visible.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    return current_shard_records(objects.sparkSession, out)


def current_shard_records(spark: SparkSession, out: str) -> DataFrame:
    latest = (spark.read.parquet(f"{out}/{UPDATES}").groupBy("object_name")
                   .agg(F.max("generation").alias("generation")))
    records = spark.read.parquet(f"{out}/records").drop("batch_id")
    return records.join(latest, ["object_name", "generation"], "left_semi").select(
        "object_name", "generation", "id", "highlights", "features_article", "features_highlights")


def stream_csv_ingest(files: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Parse export files as they land; records and rejected records, each file once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = cf.parse_exports(batch).persist()
        cf.parsed_records(parsed).write.mode("overwrite").parquet(f"{out}/records/batch_id={batch_id}")
        cf.parsed_rejects(parsed).write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")
        parsed.unpersist()

    run_available(files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    return files.sparkSession.read.parquet(f"{out}/records").drop("batch_id")
