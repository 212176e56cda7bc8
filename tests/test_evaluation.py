"""Evaluation of stored predictions against DuckDB statements and hand-computed rows."""

from __future__ import annotations

import math

import pytest

from pairtext.plans import evaluation as ev
from tests.oracle import assert_same

CASES = [
    ("evaluate_all", ev.EVALUATE_ALL_SQL),
    ("evaluate_splits", ev.EVALUATE_SPLITS_SQL),
    ("split_cross_entropy", ev.SPLIT_CROSS_ENTROPY_SQL),
    ("split_argmax_accuracy", ev.SPLIT_ARGMAX_ACCURACY_SQL),
    ("normalized_target_loss", ev.NORMALIZED_TARGET_LOSS_SQL),
    ("top_predicted_bucket", ev.TOP_PREDICTED_BUCKET_SQL),
    ("score_row_validation", ev.SCORE_ROW_VALIDATION_SQL),
    ("per_outlet_loss", ev.PER_OUTLET_LOSS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, name, sql, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(ev, name)(spark, root), sql, root, places=9)


def test_row_metrics_by_hand(spark):
    from pyspark.sql import functions as F
    from pairtext.functions import metrics as m
    # Made-up rows: a tie in the prediction, an all-zero target.
    rows = spark.createDataFrame(
        [([0.0, 2.0, 1.0], [0.2, 0.4, 0.4]), ([0.0, 0.0, 0.0], [0.5, 0.0, 0.5])],
        "target array<double>, prediction array<double>")
    out = rows.select(m.cross_entropy("target", "prediction").alias("l"),
                      m.argmax("prediction").alias("a"), m.hit("target", "prediction").alias("h"),
                      m.cross_entropy("target", "prediction", normalize=True).alias("n")).collect()
    assert out[0]["l"] == pytest.approx(-(2 * math.log(0.4) + math.log(0.4)))
    assert out[0]["a"] == 1 and out[0]["h"] == 1
    assert out[0]["n"] == pytest.approx(-math.log(0.4))
    assert out[1]["l"] == 0.0 and math.copysign(1, out[1]["l"]) == 1.0
    assert out[1]["a"] == 0 and out[1]["h"] == 1 and out[1]["n"] is None


def test_reports_round_trip(spark, sf, scratch):
    out = {(r[0], r[1]): r for r in ev.write_split_metrics(spark, sf, f"{scratch}/r").collect()}
    want = {(r["model_run"], r["split"]): r for r in ev.evaluate_splits(spark, sf).collect()}
    assert set(out) == set(want)
    for k, r in want.items():
        assert out[k]["loss_line"] == f"Loss: {r['loss']!r}"
        assert out[k]["accuracy_line"] == f"Accuracy: {r['accuracy']!r}"
    # A second run replaces the reports rather than adding files.
    again = ev.write_split_metrics(spark, sf, f"{scratch}/r")
    assert again.count() == len(want)
