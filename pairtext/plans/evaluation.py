"""Evaluation of stored model predictions: loss, accuracy, row checks and reports.

A scoring run may deliver a row more than once; repeats carry the same score_id and are
counted once. Every per-row quantity (loss, argmax, hit) is computed where the row is
read, inside whole-stage code, and only a few numbers per row cross the shuffle that
removes repeats, so the full probability arrays never move between executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairtext.functions import metrics as m
from pairtext.plans.common import HELD_OUT
from pairtext.session import run_dir
from pairtext.sources.tables import news_pairs, read_table

GROUP = ("model_run", "split")


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores")


def usable(scores: DataFrame) -> DataFrame:
    """Rows evaluation can use: both arrays present and a full-length prediction."""
    return scores.where(F.col("target").isNotNull() & F.col("prediction").isNotNull()
                        & (F.size("prediction") == m.CLASSES))


def once_per_score(rows: DataFrame, keys, values: dict[str, Column]) -> DataFrame:
    """``(keys..., values...)`` with repeated score_ids collapsed to one row.

    ``values`` are computed per row before the shuffle; repeats are exact copies, so any
    of them stands for the score. The aggregation combines map-side.
    """
    keys = list(keys)
    per_row = rows.select("score_id", *keys, *[v.alias(k) for k, v in values.items()])
    return per_row.groupBy("score_id", *keys).agg(*[F.any_value(k).alias(k) for k in values])


def row_metrics(spark: SparkSession, root: str, splits=None, keys=GROUP) -> DataFrame:
    """``(score_id, keys..., loss, hit, target_sum)`` once per usable score."""
    scores = usable(model_scores(spark, root))
    if splits:
        scores = scores.where(F.col("split").isin(*splits))
    return once_per_score(scores, keys, {
        "loss": m.cross_entropy("target", "prediction"),
        "hit": m.hit("target", "prediction"),
        "target_sum": m.total("target"),
    })


def loss_and_accuracy(rows: DataFrame, keys=GROUP) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("loss").alias("loss"),
        F.avg("hit").cast("double").alias("accuracy"))


def evaluate_all(spark: SparkSession, root: str) -> DataFrame:
    """Loss and accuracy per model run and split, every split."""
    return loss_and_accuracy(row_metrics(spark, root))


def evaluate_splits(spark: SparkSession, root: str) -> DataFrame:
    """Loss and accuracy per model run for the validation and test splits."""
    return loss_and_accuracy(row_metrics(spark, root, HELD_OUT))


def split_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Mean and worst row cross-entropy per model run and split."""
    return row_metrics(spark, root).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("loss").alias("loss"),
        F.max("loss").alias("max_row_loss"))


def split_argmax_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Top-class agreement per model run and split."""
    return row_metrics(spark, root).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("hit").cast("long").alias("hits"),
        F.avg("hit").cast("double").alias("accuracy"))


def normalized_target_loss(spark: SparkSession, root: str) -> DataFrame:
    """Cross-entropy against targets scaled to sum to one, beside the raw loss."""
    scores = usable(model_scores(spark, root)).where(m.total("target") != 0)
    rows = once_per_score(scores, GROUP, {
        "loss": m.cross_entropy("target", "prediction", normalize=True),
        "raw_loss": m.cross_entropy("target", "prediction"),
    })
    return rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("loss").alias("loss"),
        F.avg("raw_loss").alias("raw_loss"))


def top_predicted_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Per scored pair: the top predicted class, its probability, the target's top class."""
    p = F.col("prediction")
    top = F.array_max(p)
    return once_per_score(usable(model_scores(spark, root)), ["pair_id", *GROUP], {
        "predicted": m.argmax(p),
        "probability": top,
        "target_top": m.argmax("target"),
        "tied": F.size(F.filter(p, lambda x: x == top)) > 1,
    })


# Tolerance on a prediction's sum before it counts as not normalized.
SUM_TOLERANCE = 1e-4


def score_row_validation(spark: SparkSession, root: str) -> DataFrame:
    """One row per (score_id, reason) that applies, with the score_id's row count."""
    t, p = F.col("target"), F.col("prediction")

    def bad_values(arr):
        return F.exists(arr, lambda x: (x < 0) | F.isnan(x))

    def wrong_length(arr):
        return arr.isNotNull() & (F.size(arr) != m.CLASSES)

    checks = {
        "null_target": t.isNull(),
        "null_prediction": p.isNull(),
        "bad_length": wrong_length(t) | wrong_length(p),
        "negative": F.coalesce(bad_values(t), F.lit(False)) | F.coalesce(bad_values(p), F.lit(False)),
        "not_normalized": F.coalesce(
            (F.size(p) == m.CLASSES) & (F.abs(m.total(p) - 1.0) > SUM_TOLERANCE), F.lit(False)),
    }
    flags = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]),
                     lambda r: r.isNotNull())
    per_score = (model_scores(spark, root).select("score_id", flags.alias("_r"))
                 .groupBy("score_id").agg(F.count(F.lit(1)).alias("count"),
                                          F.any_value("_r").alias("_r")))
    reasons = F.when(F.col("count") > 1, F.array_insert("_r", 1, F.lit("repeated"))).otherwise(F.col("_r"))
    return per_score.select("score_id", F.explode(reasons).alias("reason"), "count")


def latest_outlet(pairs: DataFrame) -> DataFrame:
    """``(pair_id, outlet)`` from each pair's latest landed row (ties: smallest outlet)."""
    order = F.struct(-F.unix_micros("ingested_at"), F.col("outlet").isNull(), F.col("outlet"))
    return pairs.groupBy("pair_id").agg(F.min_by("outlet", order).alias("outlet"))


def per_outlet_loss(spark: SparkSession, root: str) -> DataFrame:
    """Held-out loss and accuracy per model run and outlet of the scored pair."""
    rows = row_metrics(spark, root, HELD_OUT, keys=("pair_id", "model_run"))
    outlets = latest_outlet(news_pairs(spark, root).select("pair_id", "ingested_at", "outlet"))
    joined = rows.join(outlets, "pair_id", "left")
    return loss_and_accuracy(joined, keys=("model_run", "outlet"))


def report_lines(metrics: DataFrame, keys=GROUP) -> DataFrame:
    """``(keys..., value)`` where value is the two-line report."""
    return metrics.select(
        *keys, F.concat(F.lit("Loss: "), m.shortest_decimal("loss"), F.lit("\n"),
                         F.lit("Accuracy: "), m.shortest_decimal("accuracy")).alias("value"))


def write_reports(metrics: DataFrame, out_dir: str, keys=GROUP) -> None:
    """One text file per key (by default model run and split) below ``out_dir``.

    Earlier reports are replaced. Rows are hashed on the keys before writing, so every
    report is written by one task into its own ``<key>=<value>/`` folder.
    """
    lines = report_lines(metrics, keys)
    (lines.repartition(*keys).write.mode("overwrite").partitionBy(*keys)
          .option("lineSep", "\n").text(out_dir))


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reports read back: ``(model_run, split, loss_line, accuracy_line)`` per file."""
    files = (spark.read.schema("value string, model_run string, split string")
                  .text(out_dir, wholetext=True))
    lines = F.split(F.regexp_replace("value", r"\n$", ""), "\n")
    return files.select(*GROUP, lines[0].alias("loss_line"), lines[1].alias("accuracy_line"))


def write_split_metrics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Held-out reports per model run and split, written as text files and read back."""
    out_dir = out_dir or f"{run_dir(spark, 'split_metrics')}/reports"
    write_reports(evaluate_splits(spark, root), out_dir)
    return read_reports(spark, out_dir)


def evaluate_and_report_metrics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Loss and accuracy per model run and split, with a report file for each."""
    out_dir = out_dir or f"{run_dir(spark, 'metrics')}/reports"
    metrics = evaluate_all(spark, root).persist()
    write_reports(metrics, out_dir)
    return metrics


# DuckDB statements for tests. Repeats are dropped with one row per score_id.
SQL_USABLE = """
SELECT * FROM model_scores
WHERE target IS NOT NULL AND prediction IS NOT NULL AND len(prediction) = 32
QUALIFY row_number() OVER (PARTITION BY score_id) = 1
"""
SQL_ROW = f"""
SELECT score_id, pair_id, model_run, split,
       -list_sum(list_transform(range(32), lambda i: target[i + 1] * ln(greatest(prediction[i + 1], 1e-7)))) AS loss,
       (list_position(prediction, list_max(prediction)) = list_position(target, list_max(target)))::INT AS hit,
       list_sum(target) AS target_sum,
       prediction, target
FROM ({SQL_USABLE})
"""

EVALUATE_ALL_SQL = f"""
SELECT model_run, split, count(*) AS rows, avg(loss) AS loss, avg(hit) AS accuracy
FROM ({SQL_ROW}) GROUP BY model_run, split
"""
EVALUATE_SPLITS_SQL = f"""
SELECT model_run, split, count(*) AS rows, avg(loss) AS loss, avg(hit) AS accuracy
FROM ({SQL_ROW}) WHERE split IN ('validation', 'test') GROUP BY model_run, split
"""
SPLIT_CROSS_ENTROPY_SQL = f"""
SELECT model_run, split, count(*) AS rows, avg(loss) AS loss, max(loss) AS max_row_loss
FROM ({SQL_ROW}) GROUP BY model_run, split
"""
SPLIT_ARGMAX_ACCURACY_SQL = f"""
SELECT model_run, split, count(*) AS rows, sum(hit)::BIGINT AS hits, avg(hit) AS accuracy
FROM ({SQL_ROW}) GROUP BY model_run, split
"""
NORMALIZED_TARGET_LOSS_SQL = f"""
SELECT model_run, split, count(*) AS rows,
       avg(-list_sum(list_transform(range(32), lambda i:
            target[i + 1] / target_sum * ln(greatest(prediction[i + 1], 1e-7))))) AS loss,
       avg(loss) AS raw_loss
FROM ({SQL_ROW}) WHERE target_sum <> 0 GROUP BY model_run, split
"""
TOP_PREDICTED_BUCKET_SQL = f"""
SELECT score_id, pair_id, model_run, split,
       (list_position(prediction, list_max(prediction)) - 1)::INT AS predicted,
       list_max(prediction) AS probability,
       (list_position(target, list_max(target)) - 1)::INT AS target_top,
       len(list_filter(prediction, lambda x: x = list_max(prediction))) > 1 AS tied
FROM ({SQL_ROW})
"""
SCORE_ROW_VALIDATION_SQL = """
WITH c AS (SELECT score_id, count(*) AS n FROM model_scores GROUP BY score_id),
one AS (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY score_id) = 1),
r AS (
  SELECT score_id, 'repeated' AS reason FROM c WHERE n > 1
  UNION ALL SELECT score_id, 'null_target' FROM one WHERE target IS NULL
  UNION ALL SELECT score_id, 'null_prediction' FROM one WHERE prediction IS NULL
  UNION ALL SELECT score_id, 'bad_length' FROM one WHERE len(target) <> 32 OR len(prediction) <> 32
  UNION ALL SELECT score_id, 'negative' FROM one
    WHERE len(list_filter(target, lambda x: x < 0 OR isnan(x))) > 0
       OR len(list_filter(prediction, lambda x: x < 0 OR isnan(x))) > 0
  UNION ALL SELECT score_id, 'not_normalized' FROM one
    WHERE len(prediction) = 32 AND abs(list_sum(prediction) - 1) > 1e-4)
SELECT score_id, reason, n AS count FROM r JOIN c USING (score_id)
"""
PER_OUTLET_LOSS_SQL = f"""
WITH o AS (SELECT pair_id, outlet FROM news_pairs
           QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY ingested_at DESC, outlet ASC NULLS LAST) = 1)
SELECT model_run, outlet, count(*) AS rows, avg(loss) AS loss, avg(hit) AS accuracy
FROM ({SQL_ROW}) r LEFT JOIN o USING (pair_id)
WHERE split IN ('validation', 'test') GROUP BY model_run, outlet
"""
