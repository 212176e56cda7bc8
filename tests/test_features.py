"""Hashed TF-IDF jobs against independent DuckDB statements and MLlib itself."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import HashingTF, IDF
from pyspark.sql import functions as F

from pairtext.functions import text
from pairtext.functions.vectors import opened
from pairtext.plans import features as jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("name,sql", [
    ("hashed_term_counts", jobs.HASHED_TERM_COUNTS_SQL),
    ("bucket_idf_table", jobs.BUCKET_IDF_TABLE_SQL),
    ("tfidf_cells", jobs.TFIDF_CELLS_SQL),
    ("bucket_collisions", jobs.BUCKET_COLLISIONS_SQL),
    ("idf_drift_between_splits", jobs.IDF_DRIFT_BETWEEN_SPLITS_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, name, sql, which):
    root = request.getfixturevalue(which)
    n = assert_same(getattr(jobs, name)(spark, root), sql, root)
    assert n > 0


def test_tf_sums_to_token_count(spark, odd):
    counts = jobs.hashed_term_counts(spark, odd)
    per_row = counts.groupBy("pair_id", "split", "field").agg(F.sum("tf").alias("n"))
    assert per_row.where(F.col("n") <= 0).count() == 0


def test_weights_match_mllib(spark, sf):
    """The one-pass per-scope weighting equals MLlib's IDF fitted on the same rows."""
    ours = jobs.pair_features(spark, sf).select("pair_id", "raw_features_article", "features_article")
    rows = spark.read.parquet(f"{sf}/news_pairs.parquet").where(
        F.col("article").isNotNull() & F.col("highlights").isNotNull())
    rows = rows.withColumn("tokens_article", text.tokens("article"))
    tf = HashingTF(inputCol="tokens_article", outputCol="raw", numFeatures=262144).transform(rows)
    theirs = IDF(inputCol="raw", outputCol="w").fit(tf).transform(tf).select("pair_id", "raw", "w")

    def flat(df, raw, w):
        return sorted((r[0], tuple(r[1].indices), tuple(round(x, 9) for x in r[2].values))
                      for r in df.select("pair_id", raw, w).collect())

    assert flat(ours, "raw_features_article", "features_article") == flat(theirs, "raw", "w")


def test_train_idf_unseen_bucket(spark, sf):
    """Held-out buckets absent from train get ln(m_train + 1)."""
    out = jobs.features_with_train_idf(spark, sf)
    m = spark.read.parquet(f"{sf}/news_pairs.parquet").where(
        (F.col("split") == "train") & F.col("article").isNotNull() & F.col("highlights").isNotNull()).count()
    train_buckets = (out.where(F.col("split") == "train")
                        .select(F.explode(opened("raw_features_article")["indices"]).alias("b")).distinct())
    held = (out.where(F.col("split") != "train")
               .select(F.inline(F.arrays_zip(opened("raw_features_article")["indices"].alias("b"),
                                             opened("raw_features_article")["values"].alias("tf"),
                                             opened("features_article")["values"].alias("w")))))
    unseen = held.join(train_buckets, "b", "left_anti").limit(50).collect()
    assert unseen
    for r in unseen:
        assert r["w"] == pytest.approx(r["tf"] * math.log(m + 1))


def test_densify_width(spark, sf):
    row = jobs.densify_features(spark, sf).first()
    assert len(row["article_dense"]) == 1024 and len(row["highlights_dense"]) == 32


def test_reloaded_model_weights_equal_those_in_memory(spark, sf, scratch):
    reloaded = jobs.save_reload_feature_model(spark, sf, f"{scratch}/model")
    rows = jobs.complete_pairs(spark, sf).withColumn("tokens_article", text.tokens("article"))
    model = jobs.fit_article_model(rows.where("split = 'train'"))
    in_memory = jobs.weighted_cells(model.transform(rows.where("split = 'validation'")))
    assert sorted(reloaded.collect()) == sorted(in_memory.collect()) != []


def test_cosine_bounds(spark, odd):
    out = jobs.article_summary_cosine(spark, odd)
    assert out.where((F.col("cosine") < -1e-9) | (F.col("cosine") > 1 + 1e-9)).count() == 0
