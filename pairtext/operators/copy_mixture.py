"""An extractive summary model over the full hashed bucket space.

Summaries reuse their article's words, so a strong and cheap predictor of summary bucket
weights is a mixture of the article's own normalized bucket weights and a prior over
buckets learnt from the train summaries:

    p_k = λ · x_k / Σx + (1 − λ) · prior_k        (p = prior when Σx = 0)

``prior_k = (s_k + α) / (S + α·width)`` where ``s_k`` sums the train summary weights of
bucket ``k``; every bucket therefore has positive probability and ``p`` sums to one. ``λ``
is picked from a grid by the mean train cross-entropy, all grid points in one pass.

Everything runs as DataFrame operations. The prior has at most ``width`` rows (one per
bucket, a bound fixed by the feature width, not by the data) and is broadcast to the
joins. Per-row results are combined with partial aggregation, so the shuffle carries one
row per input row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairtext.functions.metrics import EPSILON
from pairtext.functions.vectors import DEFAULT_WIDTH, opened

# Mixing weights tried when fitting λ.
LAMBDA_GRID = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95)
# Additive smoothing of the prior, in target-weight units per bucket.
SMOOTHING = 1.0


@dataclass(frozen=True)
class CopyMixture:
    prior: DataFrame  # (bucket, prior) for buckets seen in train summaries
    floor: float  # prior of every other bucket
    lam: float
    top_bucket: int  # first bucket of highest prior
    top_prior: float

    def save(self, spark: SparkSession, path: str) -> None:
        self.prior.write.mode("overwrite").parquet(f"{path}/prior")
        params = spark.createDataFrame(
            [(self.floor, self.lam, self.top_bucket, self.top_prior)],
            "floor double, lam double, top_bucket int, top_prior double")
        params.coalesce(1).write.mode("overwrite").json(f"{path}/params")

    @staticmethod
    def load(spark: SparkSession, path: str) -> CopyMixture:
        p = spark.read.schema("floor double, lam double, top_bucket int, top_prior double") \
                 .json(f"{path}/params").first()
        return CopyMixture(spark.read.parquet(f"{path}/prior"), p.floor, p.lam,
                           p.top_bucket, p.top_prior)


def entries(vec) -> tuple[Column, Column]:
    """Stored indices and values of a sparse or dense vector."""
    u = opened(vec)
    dense = u["type"] == 1
    idx = F.when(dense, F.sequence(F.lit(0), F.size(u["values"]) - 1)).otherwise(u["indices"])
    idx = F.when(dense & (F.size(u["values"]) == 0), F.array().cast("array<int>")).otherwise(idx)
    return idx, u["values"]


def first_argmax(vec) -> Column:
    """First index of the maximum over the full vector (zeros count; all-zero gives 0).

    Expects the vector's maximum stored value in column ``_vtop`` next to it, so the
    maximum is not recomputed for every entry inside the lambda.
    """
    idx, vals = entries(vec)
    first_top = F.aggregate(
        F.arrays_zip(idx.alias("i"), vals.alias("v")), F.lit(None).cast("int"),
        lambda acc, e: F.when(acc.isNull() & (e["v"] == F.col("_vtop")), e["i"]).otherwise(acc))
    return F.when(F.coalesce(F.col("_vtop"), F.lit(0.0)) > 0, first_top).otherwise(F.lit(0))


def with_top_value(rows: DataFrame, vec) -> DataFrame:
    """Add ``_vtop``, the largest stored value of ``vec``, for ``first_argmax``."""
    return rows.withColumn("_vtop", F.array_max(entries(vec)[1]))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, v: a + v)


def fit(train: DataFrame, x_col: str, y_col: str, width: int = DEFAULT_WIDTH) -> CopyMixture:
    """Fit the prior and λ on ``train`` rows that hold both vectors."""
    y_idx, y_val = entries(y_col)
    cells = train.select(F.inline(F.arrays_zip(y_idx.alias("bucket"), y_val.alias("y"))))
    sums = cells.groupBy("bucket").agg(F.sum("y").alias("s")).persist()
    total = sums.select(F.sum("s")).first()[0] or 0.0
    denom = total + SMOOTHING * width
    prior = sums.select("bucket", ((F.col("s") + SMOOTHING) / denom).alias("prior"))
    floor = SMOOTHING / denom
    top = prior.orderBy(F.desc("prior"), "bucket").first()
    top_bucket, top_prior = (top.bucket, top.prior) if top else (0, floor)
    if top_prior == floor:
        top_bucket = 0
    prior = prior.persist()
    model = CopyMixture(prior, floor, 0.0, top_bucket, top_prior)
    losses = _grid_losses(model, train, x_col, y_col)
    best = min(range(len(LAMBDA_GRID)), key=lambda i: (losses[i], i))
    return CopyMixture(prior, floor, LAMBDA_GRID[best], top_bucket, top_prior)


def _with_x(rows: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Add per-row x sum and, for each y entry, the x weight of that bucket."""
    x_idx, x_val = entries(x_col)
    y_idx, y_val = entries(y_col)
    # The article map is its own column: inside the lambda it would be rebuilt per entry.
    rows = rows.withColumn("_xmap", F.map_from_arrays(x_idx, x_val))
    y_cells = F.zip_with(y_idx, y_val, lambda i, v: F.struct(
        i.alias("bucket"), v.alias("y"),
        F.coalesce(F.element_at(F.col("_xmap"), i), F.lit(0.0)).alias("xk")))
    return rows.withColumn("_xs", _sum(x_val)).withColumn("_ycells", y_cells).drop("_xmap")


def _grid_losses(model: CopyMixture, train: DataFrame, x_col: str, y_col: str) -> list[float]:
    rows = _with_x(train, x_col, y_col).select("_xs", F.inline("_ycells"))
    joined = rows.join(model.prior, "bucket", "left")
    prior = F.coalesce(F.col("prior"), F.lit(model.floor))
    xn = F.when(F.col("_xs") > 0, F.col("xk") / F.col("_xs"))
    n_rows = train.count()
    aggs = []
    for lam in LAMBDA_GRID:
        p = F.when(F.col("_xs") > 0, lam * xn + (1 - lam) * prior).otherwise(prior)
        aggs.append(F.sum(-F.col("y") * F.log(F.greatest(p, F.lit(EPSILON)))))
    sums = joined.agg(*aggs).first()
    return [(s or 0.0) / max(n_rows, 1) for s in sums]


def score(model: CopyMixture, rows: DataFrame, x_col: str, y_col: str,
          keys: tuple[str, ...]) -> DataFrame:
    """``(keys..., row_loss, hit)`` for every row of ``rows``.

    ``row_loss = −Σ_k y_k ln(max(p_k, 1e-7))`` over stored target entries (all-zero
    targets give 0.0); ``hit`` compares the first index of the maximum of ``p`` with that
    of ``y``. The maximum of ``p`` lies on an article bucket or on the prior's top bucket,
    so only those candidates are evaluated.
    """
    lam = F.lit(model.lam)
    x_idx, x_val = entries(x_col)
    base = _with_x(rows.withColumn("_row", F.monotonically_increasing_id()), x_col, y_col)
    base = with_top_value(base, y_col)
    xmap = F.map_from_arrays(x_idx, x_val)
    candidates = F.concat(
        F.transform("_ycells", lambda c: F.struct(
            c["bucket"].alias("bucket"), c["y"].alias("y"), c["xk"].alias("xk"),
            F.lit(False).alias("cand"))),
        F.zip_with(x_idx, x_val, lambda i, v: F.struct(
            i.alias("bucket"), F.lit(0.0).alias("y"), v.alias("xk"), F.lit(True).alias("cand"))),
        F.array(F.struct(
            F.lit(model.top_bucket).alias("bucket"), F.lit(0.0).alias("y"),
            F.coalesce(F.element_at(xmap, F.lit(model.top_bucket)), F.lit(0.0)).alias("xk"),
            F.lit(True).alias("cand"))))
    exploded = base.select("_row", *keys, "_xs", first_argmax(y_col).alias("_ytop"),
                           F.inline(candidates))
    joined = exploded.join(model.prior, "bucket", "left")
    prior = F.coalesce(F.col("prior"), F.lit(model.floor))
    p = F.when(F.col("_xs") > 0, lam * F.col("xk") / F.col("_xs") + (1 - lam) * prior).otherwise(prior)
    joined = joined.withColumn("_p", p)
    per_row = joined.groupBy("_row", *keys).agg(
        (F.lit(0.0) - F.sum(F.when(~F.col("cand"), F.col("y") * F.log(F.greatest("_p", F.lit(EPSILON))))
                          .otherwise(0.0))).alias("row_loss"),
        F.max_by("bucket", F.when(F.col("cand"), F.struct(F.col("_p"), -F.col("bucket")))).alias("_ptop"),
        F.first("_ytop").alias("_ytop"))
    return per_row.select(*keys, "row_loss",
                          (F.col("_ptop") == F.col("_ytop")).cast("int").alias("hit"))
