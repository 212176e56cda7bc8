"""Per-row model metrics over array columns, as built-in higher-order expressions.

Cross-entropy, argmax and sums run inside the JVM on each row's arrays, so evaluation
needs no Python worker and no exchange of the arrays themselves.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Classes per prediction: the summary-bucket width of the softmax models.
CLASSES = 32
# Probabilities are clipped to at least this before taking the logarithm.
EPSILON = 1e-7


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total(arr) -> Column:
    """Sum of a double array (0.0 when empty)."""
    return F.aggregate(_col(arr), F.lit(0.0), lambda acc, x: acc + x)


def cross_entropy(target, prediction, normalize: bool = False) -> Column:
    """``-sum_k y_k * ln(max(p_k, EPSILON))``; with ``normalize`` y is scaled to sum to one
    (null for an all-zero target).

    The sum starts from 0.0 and is subtracted from 0.0, so an all-zero target gives 0.0,
    never -0.0.
    """
    t, p = _col(target), _col(prediction)
    if normalize:
        s = total(t)
        t = F.transform(t, lambda y: F.try_divide(y, s))
    terms = F.zip_with(t, p, lambda y, q: y * F.log(F.greatest(q, F.lit(EPSILON))))
    return F.lit(0.0) - total(terms)


def argmax(arr) -> Column:
    """First index (from 0) of the array's maximum; ties go to the lowest index."""
    a = _col(arr)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def hit(target, prediction) -> Column:
    """1 when the top predicted class is the target's top class, else 0."""
    return (argmax(prediction) == argmax(target)).cast("int")


@F.pandas_udf(T.StringType())
def shortest_decimal(x: pd.Series) -> pd.Series:
    """The shortest decimal text that reads back as the same double (Python's repr).

    Used only on aggregated report rows, one per model run and split.
    """
    return x.map(lambda v: None if pd.isna(v) else repr(float(v)))
