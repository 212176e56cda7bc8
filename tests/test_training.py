"""Model fitting: the softmax summary model and the extractive copy-mixture model."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairtext.operators import copy_mixture, softmax
from pairtext.plans import shards


def _brute_force(model, prior_rows, rows, width):
    prior = np.full(width, model.floor)
    for r in prior_rows:
        prior[r.bucket] = r.prior
    out = []
    for r in rows:
        x = np.zeros(width)
        y = np.zeros(width)
        xa, ya = r.features_article.toArray(), r.features_highlights.toArray()
        x[: len(xa)] = xa
        y[: len(ya)] = ya
        p = prior if x.sum() <= 0 else model.lam * x / x.sum() + (1 - model.lam) * prior
        loss = float(-(y * np.log(np.maximum(p, 1e-7))).sum())
        out.append((r.split, loss, int(np.argmax(p) == np.argmax(y))))
    return out


def test_copy_mixture_matches_dense_computation(spark, data_root):
    root = f"{data_root}/sf0.01"
    records, _ = shards.load_published(spark, root, job="test_copy_mixture")
    usable = records.where(F.col("features_article").isNotNull()
                           & F.col("features_highlights").isNotNull()).persist()
    model = copy_mixture.fit(usable.where(F.col("split") == "train"),
                             "features_article", "features_highlights")
    held = usable.where(F.col("split") != "train")
    got = sorted((r.split, round(r.row_loss, 6), r.hit) for r in copy_mixture.score(
        model, held, "features_article", "features_highlights", keys=("split",)).collect())
    want = sorted((s, round(loss, 6), h) for s, loss, h in _brute_force(
        model, model.prior.collect(), held.collect(), 262144))
    assert got == want
    assert 0.0 <= model.lam < 1.0
    total = sum(r.prior for r in model.prior.collect())
    unseen = 262144 - model.prior.count()
    assert total + unseen * model.floor == pytest.approx(1.0, abs=1e-9)


def test_softmax_equals_logistic_regression_with_an_example_per_summary_bucket(spark):
    draw = np.random.default_rng(5)  # made-up vectors
    rows = [(Vectors.sparse(6, {int(b): float(draw.random() + 0.5) for b in draw.choice(6, 3, replace=False)}),
             Vectors.sparse(4, {int(b): float(draw.random() + 0.1) for b in draw.choice(4, 2, replace=False)})) for _ in range(300)]
    schema = T.StructType([T.StructField("x", VectorUDT()), T.StructField("y", VectorUDT())])
    fitted = softmax.fit(spark.createDataFrame([*rows, (rows[0][0], Vectors.sparse(4, {}))], schema), "x", "y", 4, reg=0.01, tol=1e-10)
    copies = [(x, float(k), float(v)) for x, y in rows for k, v in zip(y.indices, y.values)]
    expected = LogisticRegression(family="multinomial", weightCol="w", regParam=0.01, tol=1e-10).fit(spark.createDataFrame(copies, ["features", "label", "w"]))
    assert fitted.coefficientMatrix.toArray() == pytest.approx(expected.coefficientMatrix.toArray(), abs=1e-3)
    assert fitted.interceptVector.toArray() == pytest.approx(expected.interceptVector.toArray(), abs=1e-3)


def test_softmax_needs_few_steps_when_features_occur_together(spark):
    draw = np.random.default_rng(5)  # made-up vectors
    shared = draw.random((300, 1)) * 5
    rows = [(Vectors.dense(x), Vectors.dense(y)) for x, y in zip(shared + draw.random((300, 12)) / 5, draw.random((300, 4)) ** 4)]
    frame = spark.createDataFrame([(Vectors.sparse(12, range(12), x.toArray()), y) for x, y in rows], ["x", "y"])
    soon, late = (softmax.fit(frame, "x", "y", 4, reg=1e-4, max_iter=most, tol=1e-12) for most in (6, 500))
    assert soon.coefficientMatrix.toArray() == pytest.approx(late.coefficientMatrix.toArray(), abs=0.02)


def test_softmax_keeps_one_copy_of_an_article(spark):
    row = Row(buckets=[0, 2], values=[1.0, 2.0], target=[1.0, 1.0, 1.0])  # three summary buckets
    owner, at, values, target = next(softmax._blocks(iter([row])))
    assert (len(owner), at.tolist(), values.tolist(), target.shape) == (2, [0, 2], [1.0, 2.0], (1, 3))
