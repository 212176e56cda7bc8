"""Streaming jobs across restarts: nothing lost, nothing counted twice."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import pytest

from pyspark.sql import functions as F

from pairtext.streaming import jobs

SCORES = ("score_id bigint, pair_id string, split string, model_run string, scored_at timestamp, "
          "target array<double>, prediction array<double>")
PAIRS = ("pair_id string, split string, outlet string, section string, published_at timestamp, "
         "ingested_at timestamp, article string, highlights string")


def _score(i, run="r", split="test", hit=True):
    # Made-up scores: a one-hot target and a prediction that does or does not agree with it.
    target = [0.0] * 32
    target[3] = 2.0
    pred = [0.5 / 31] * 32
    pred[3 if hit else 4] = 0.5
    return (i, f"p{i}", split, run, dt.datetime(2025, 1, 1, 0, 0, i), target, pred)


def test_metrics_rollup_survives_restart(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    schema = spark.createDataFrame([], SCORES).schema
    spark.createDataFrame([_score(1), _score(2, hit=False)], SCORES).write.mode("append").parquet(landing)
    first = jobs.stream_metrics_rollup(jobs.landing_table(spark, landing, schema), out, ck).collect()
    assert [(r.rows, r.accuracy) for r in first] == [(2, 0.5)]
    # A redelivery of score 1, a new score, and a row whose prediction is too short.
    bad = _score(9)
    bad = bad[:6] + (bad[6][:31],)
    spark.createDataFrame([_score(1), _score(3), bad], SCORES).write.mode("append").parquet(landing)
    second = jobs.stream_metrics_rollup(jobs.landing_table(spark, landing, schema), out, ck).collect()
    assert [(r.rows, round(r.accuracy, 12)) for r in second] == [(3, round(2 / 3, 12))]
    hit_loss, miss_loss = -2 * math.log(0.5), -2 * math.log(0.5 / 31)
    assert first[0].loss == pytest.approx((hit_loss + miss_loss) / 2)
    assert second[0].loss == pytest.approx((2 * hit_loss + miss_loss) / 3)


def _pair(i, ingested_day, published_day=1, article="a b", highlights="b"):
    return (f"p{i}", "train", "Outlet", None, dt.datetime(2024, 1, published_day, 12),
            dt.datetime(2024, 1, ingested_day, 12), article, highlights)


def test_pair_features_and_frequencies_append_once(spark, scratch):
    landing = f"{scratch}/landing"
    schema = spark.createDataFrame([], PAIRS).schema
    spark.createDataFrame([_pair(1, 1), _pair(2, 1, highlights=None)], PAIRS).write.mode("append").parquet(landing)

    def run():
        feats = jobs.stream_pair_features(jobs.landing_table(spark, landing, schema),
                                          f"{scratch}/feat", f"{scratch}/feat_ck")
        idf = jobs.stream_document_frequency(jobs.landing_table(spark, landing, schema),
                                             f"{scratch}/df", f"{scratch}/df_ck")
        days = jobs.stream_daily_ingest_counts(jobs.landing_table(spark, landing, schema),
                                               f"{scratch}/days", f"{scratch}/days_ck")
        return feats, idf, days

    feats, idf, days = run()
    assert feats.count() == 1
    # The same pair again (a repeat) and a straggler landing five days late.
    spark.createDataFrame([_pair(1, 1), _pair(3, 6, article="c")], PAIRS).write.mode("append").parquet(landing)
    feats, idf, days = run()
    assert sorted(r.pair_id for r in feats.collect()) == ["p1", "p1", "p3"]
    m = {r.m for r in idf.where(F.col("field") == "article").collect()}
    assert m == {3}
    day = days.collect()
    assert [(r.rows, r.late_rows, r.distinct_pairs) for r in day] == [(4, 1, 3)]


def test_many_small_files_share_a_batch_and_each_is_read_once(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(landing)

    def land(names):
        for name in names:  # made-up exports of one record
            with open(f"{landing}/train-{name}.csv", "w", encoding="utf-8") as f:
                f.write(f"id,article,highlights\n{name},a,b\n")
        return jobs.stream_csv_ingest(jobs.landing_files(spark, landing), out, ck)

    assert sorted(r.id for r in land("abcdefgh").collect()) == [*"abcdefgh"]
    assert sorted(r.id for r in land("ij").collect()) == [*"abcdefghij"]
    assert len(glob.glob(f"{out}/records/batch_id=*")) == 2
