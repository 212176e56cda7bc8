"""A softmax model from article features to a distribution over summary buckets.

It minimizes the cross-entropy ``−Σ_k y_k ln p_k`` with non-negative, unnormalized targets
``y``. MLlib's logistic regression knows one label per example, so it would need a copy of the
article for every bucket of its summary. Here an article is one example whatever its summary
holds: tasks compute the loss and gradient of their examples, Spark adds them up, and L-BFGS on
the Spark driver makes the steps, whose size is ``features × classes``. Each step is a pass over
all examples, so the steps start from the curvature of the loss, which one more pass finds: a few
of them then do, where features that occur together would need many. The result is an MLlib model.
Rows whose target is all zero add nothing to the loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pairtext.functions import metrics as m
from pairtext.functions.vectors import opened

BLOCK_ROWS = 1024
MEMORY = 10  # steps that L-BFGS remembers
CORRELATED_WIDTH = 4096  # up to so many features, their correlations (64 MB then) shape the steps


def _blocks(rows: Iterator[Row]) -> Iterator[tuple]:
    """Up to BLOCK_ROWS examples at a time: places and values of their features, and their targets."""
    held: list[Row] = []

    def block() -> tuple:
        owner = np.repeat(np.arange(len(held)), [len(r.buckets) for r in held])
        at = np.concatenate([np.asarray(r.buckets, np.int32) for r in held])
        return owner.astype(np.int16), at, np.concatenate([np.asarray(r.values, float) for r in held]), np.array([r.target for r in held])

    for row in rows:
        held.append(row)
        if len(held) == BLOCK_ROWS:
            yield block()
            held = []
    if held:
        yield block()


def _dense(block: tuple, width: int) -> tuple[np.ndarray, np.ndarray]:
    owner, at, values, target = block
    x = np.zeros((len(target), width))
    x[owner, at] = values
    return x, target


def _total(blocks: RDD, of_block: Callable[[tuple], np.ndarray]) -> np.ndarray:
    return blocks.map(of_block).treeReduce(np.add)


def _newton_step(correlations: np.ndarray | None, chances: np.ndarray, reg: float) -> Callable[[np.ndarray], np.ndarray]:
    """Divides a slope by the curvature of the loss where every example has the same ``chances``.

    There the curvature is the product of the features' correlations and the covariance of the
    classes, so it is inverted in the eigenvectors of both. Without ``correlations``, features count as uncorrelated.
    """
    classes = len(chances)
    # All classes moved alike change no chance; the added share keeps that direction from having no curvature.
    of_classes, class_ways = np.linalg.eigh(np.diag(chances) - np.outer(chances, chances) + 1 / classes)
    of_features, ways = (np.ones(1), None) if correlations is None else np.linalg.eigh(correlations)
    curvature = np.maximum(of_features, 0)[:, None] * of_classes + reg

    def step(slope: np.ndarray) -> np.ndarray:
        turned = slope.reshape(-1, classes) @ class_ways
        factors = turned[:-1] / curvature if ways is None else ways @ (ways.T @ turned[:-1] / curvature)
        return (np.vstack([factors, turned[-1] / of_classes]) @ class_ways.T).ravel()

    return step


def _minimize(loss_and_gradient: Callable, newton_step: Callable, at: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """L-BFGS from the curvature in ``newton_step``, with steps halved until they lower the loss enough."""
    loss, slope = loss_and_gradient(at)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        way, shares = -slope, []
        for moved, turned in reversed(steps):
            shares.append((moved @ way) / (moved @ turned))
            way = way - shares[-1] * turned
        way = newton_step(way)
        if steps:
            way = way * (steps[-1][0] @ steps[-1][1]) / (steps[-1][1] @ newton_step(steps[-1][1]))
        for moved, turned in steps:
            way = way + (shares.pop() - (turned @ way) / (moved @ turned)) * moved
        size = 1.0
        while True:
            found, next_slope = loss_and_gradient(at + size * way)
            if found <= loss + 1e-4 * size * (slope @ way):
                break
            size /= 2
            if size < 1e-10:
                return at
        moved, turned = size * way, next_slope - slope
        if moved @ turned > 0:
            steps = [*steps, (moved, turned)][-MEMORY:]
        at, slope, former, loss = at + moved, next_slope, loss, found
        if former - loss <= tol * abs(former):
            break
    return at


def fit(rows: DataFrame, input_col: str, target_col: str, classes: int,
        reg: float = 1e-4, max_iter: int = 100, tol: float = 1e-6) -> LogisticRegressionModel:
    """Fit the softmax model on ``rows`` (sparse input and target vectors).

    Fitting ends when an iteration lowers the loss by less than the share ``tol``, or after
    ``max_iter`` iterations. ``reg`` weighs the squared coefficients of standardized features.
    """
    context = rows.sparkSession.sparkContext
    x = opened(input_col)
    target = F.transform(vector_to_array(target_col), lambda v: F.greatest(v, F.lit(0.0)))
    used = rows.select(x["size"].alias("size"), x["indices"].alias("buckets"), x["values"].alias("values"), target.alias("target"))
    used = used.where(F.exists("target", lambda v: v > 0))
    first = used.first()
    if first is None:
        raise ValueError("no row to fit on has a summary")
    width = first["size"]
    blocks = used.rdd.mapPartitions(_blocks).persist()

    def moments(block: tuple) -> np.ndarray:
        x, y = _dense(block, width)
        mass = y.sum(axis=1)
        return np.concatenate([mass @ x, mass @ x**2, y.sum(axis=0), [(y**2).sum()]])

    try:
        sums = _total(blocks, moments)
        of_class = sums[2 * width : -1]
        mass = of_class.sum()
        mean = sums[:width] / mass
        spread = np.sqrt(np.maximum(sums[width : 2 * width] - mass * mean**2, 0) / max(mass - sums[-1] / mass, 1e-12))
        scale = np.divide(1, spread, out=np.zeros(width), where=spread > 1e-9)

        def correlations(block: tuple) -> np.ndarray:
            x, y = _dense(block, width)
            standard = ((x - mean) * scale * np.sqrt(y.sum(axis=1, keepdims=True))).astype(np.float32)
            return standard.T @ standard

        def loss_and_gradient(at: np.ndarray) -> tuple[float, np.ndarray]:
            standard = at.reshape(width + 1, classes)
            factors = standard[:-1] * scale[:, None]
            shared = context.broadcast((factors, standard[-1] - mean @ factors))

            def of_block(block: tuple) -> np.ndarray:
                x, y = _dense(block, width)
                scores = x @ shared.value[0] + shared.value[1]
                scores -= scores.max(axis=1, keepdims=True)
                chances = np.exp(scores)
                total = chances.sum(axis=1, keepdims=True)
                wrong = chances / total * y.sum(axis=1, keepdims=True) - y
                return np.concatenate([(x.T @ wrong).ravel(), wrong.sum(axis=0), [(y * (np.log(total) - scores)).sum()]])

            found = _total(blocks, of_block) / mass
            shared.unpersist()
            slope = found[:-1].reshape(width + 1, classes)
            slope[:-1] = (slope[:-1] - np.outer(mean, slope[-1])) * scale[:, None] + reg * standard[:-1]
            return float(found[-1] + reg / 2 * (standard[:-1] ** 2).sum()), slope.ravel()

        start = np.zeros((width + 1, classes))
        start[-1] = np.log(of_class + 1)
        correlated = _total(blocks, correlations) / mass if width <= CORRELATED_WIDTH else None
        newton_step = _newton_step(correlated, (of_class + 1) / (mass + classes), reg)
        fitted = _minimize(loss_and_gradient, newton_step, start.ravel(), max_iter, tol).reshape(width + 1, classes)
    finally:
        blocks.unpersist()
    factors = fitted[:-1] * scale[:, None]
    intercepts = fitted[-1] - mean @ factors
    return LogisticRegressionModel(JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel", LogisticRegression().uid,
        _py2java(context, Matrices.dense(classes, width, factors.ravel())),
        _py2java(context, Vectors.dense(intercepts - intercepts.mean())), classes, True))


def score(model: LogisticRegressionModel, rows: DataFrame, input_col: str,
          target_col: str) -> DataFrame:
    """Add ``prediction`` (class probabilities as an array) and ``row_loss`` to ``rows``."""
    scored = model.setFeaturesCol("_x").setProbabilityCol("_p").setPredictionCol("_c") \
                  .setRawPredictionCol("_raw").transform(rows.withColumn("_x", F.col(input_col)))
    pred = vector_to_array("_p")
    target = vector_to_array(target_col)
    return (scored.withColumn("prediction", pred)
                  .withColumn("row_loss", m.cross_entropy(target, "prediction"))
                  .drop("_x", "_p", "_c", "_raw"))
