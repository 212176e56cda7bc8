"""Sparse-vector helpers that stay inside the JVM.

MLlib vectors are opaque to SQL. ``unwrap_udt`` opens one as
``struct<type, size, indices, values>``; a vector is rebuilt from arrays by handing
``from_json`` a schema with a ``VectorUDT`` field, which restores sparse and dense vectors
exactly. Neither step needs a Python worker.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Width of HashingTF's default feature space, 2**18.
DEFAULT_WIDTH = 262144

_WRAPPED_VECTOR = T.StructType([T.StructField("v", VectorUDT())])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def opened(vec) -> Column:
    """The vector's storage struct: type (0 sparse, 1 dense), size, indices, values."""
    return F.unwrap_udt(_col(vec))


def sparse_vector(size, indices, values) -> Column:
    """A sparse ``VectorUDT`` from a size and parallel index and value arrays."""
    body = F.struct(
        F.lit(0).alias("type"),
        _col(size).cast("int").alias("size"),
        _col(indices).alias("indices"),
        _col(values).alias("values"),
    )
    return F.from_json(F.to_json(F.struct(body.alias("v"))), _WRAPPED_VECTOR)["v"]


def cells(vec, index_name: str = "bucket", value_name: str = "value") -> Column:
    """Array of ``struct(bucket, value)`` for the stored entries of a sparse vector.

    Use with ``F.inline`` to get one row per stored entry (explicit zeros included).
    """
    u = opened(vec)
    return F.zip_with(
        u["indices"], u["values"],
        lambda i, v: F.struct(i.alias(index_name), v.alias(value_name)),
    )


def width(vec) -> Column:
    """A vector's width: its size if sparse, its count of values if dense."""
    u = opened(vec)
    return F.when(u["type"] == 1, F.size(u["values"])).otherwise(u["size"]).cast("long")


def is_dense(vec) -> Column:
    return opened(vec)["type"] == 1
