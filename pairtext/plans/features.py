"""Hashed TF-IDF jobs over the landed pairs.

Every job cleans and tokenizes with the feature job's rules, hashes tokens with
``HashingTF`` and fits document frequencies with one aggregation per call, whatever the
number of splits and fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairtext.functions import text
from pairtext.functions.vectors import DEFAULT_WIDTH, opened
from pairtext.operators import features as feat
from pairtext.operators.scoped_idf import ScopedIDF
from pairtext.plans.common import FIELDS, HELD_OUT, TRAIN, complete_pairs, pairs_with
from pairtext.session import run_dir, spread, stage


def featurize(rows: DataFrame, fields: Sequence[str] = FIELDS, scope: Sequence[str] = ("split",),
              width: int = DEFAULT_WIDTH) -> DataFrame:
    """Clean, tokenize, hash and weight each field.

    ``scope`` lists the columns that define one IDF fit (``("split",)`` fits per split, as
    the feature job does; ``()`` fits once over all rows). The rows are hashed once and staged;
    the fits and the weighting read the staged counts.
    """
    hashed = stage(feat.normalize_and_hash(rows, fields, width), "featurize", "hashed")
    return ScopedIDF(fields, scope).fit(hashed).transform(hashed)


def hashed_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Long-form bucket counts: one row per (pair row, field, bucket) with tf > 0."""
    rows = feat.normalize_and_hash(complete_pairs(spark, root), FIELDS)
    stacked = feat.field_vectors(rows, ["pair_id", "split"], FIELDS)
    return feat.long_counts(stacked, ["pair_id", "split", "field"])


def bucket_idf_table(spark: SparkSession, root: str) -> DataFrame:
    """m, df and idf per (split, field, bucket), fitted per split and field."""
    rows = feat.normalize_and_hash(complete_pairs(spark, root), FIELDS)
    return feat.idf_table(feat.field_vectors(rows, ["split"], FIELDS), ["split", "field"])


def tfidf_cells(spark: SparkSession, root: str) -> DataFrame:
    """Article bucket weights with one IDF fitted over every article.

    The hashed vectors feed both the IDF fit and the cells, so they are staged once and
    the article text is tokenized a single time.
    """
    rows = feat.normalize_and_hash(pairs_with(spark, root, "article"), ["article"])
    vectors = stage(rows.select("pair_id", F.col("raw_features_article").alias("vec")),
                    "tfidf_cells", "vectors")
    table = feat.idf_table(vectors, [])
    counts = feat.long_counts(vectors, ["pair_id"])
    # The IDF table has at most one row per bucket of the feature width.
    weights = F.broadcast(table.select("bucket", "idf"))
    return (counts.join(weights, "bucket", "inner")
                  .select("pair_id", "bucket", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")))


def staged_vectors(rows: DataFrame, widths: Sequence[tuple[str, int]], job: str,
                   keep: Sequence[str] = ("pair_id", "split")) -> DataFrame:
    """``keep`` plus ``raw_features_<f>`` for each ``(f, width)``, hashed in one pass and staged.

    Only the sparse count vectors are written, so the IDF fits and the weighting that
    follow read counts instead of tokenizing the text again.
    """
    hashed = rows
    for f, w in widths:
        hashed = feat.normalize_and_hash(hashed, [f], w)
    return stage(hashed.select(*keep, *[f"raw_features_{f}" for f, _ in widths]), job, "hashed")


def pair_features(spark: SparkSession, root: str) -> DataFrame:
    """Raw and weighted vectors for both fields, one IDF per field over all pairs."""
    hashed = staged_vectors(complete_pairs(spark, root), [(f, DEFAULT_WIDTH) for f in FIELDS],
                            "pair_features")
    return ScopedIDF(FIELDS).fit(hashed).transform(hashed).select(
        "pair_id", "split", "raw_features_article", "features_article", "raw_features_highlights", "features_highlights")


def _train_weighted(spark: SparkSession, root: str, width_article: int = DEFAULT_WIDTH,
                    width_highlights: int = DEFAULT_WIDTH) -> DataFrame:
    widths = (("article", width_article), ("highlights", width_highlights))
    hashed = staged_vectors(complete_pairs(spark, root), widths, "train_weighted")
    return ScopedIDF(FIELDS).fit(hashed.where(F.col("split") == TRAIN)).transform(hashed)


def features_with_train_idf(spark: SparkSession, root: str) -> DataFrame:
    """Every split weighted with IDF fitted on train rows only."""
    return _train_weighted(spark, root).select(
        "pair_id", "split", "raw_features_article", "features_article",
        "raw_features_highlights", "features_highlights")


def training_examples(spark: SparkSession, root: str) -> DataFrame:
    """Model input (article weights) and target (summary weights) on the same row."""
    return _train_weighted(spark, root).select(
        "pair_id", "split", F.col("features_article").alias("input"),
        F.col("features_highlights").alias("target"))


# Small widths for dense model inputs: article vectors and summary targets.
DENSE_ARTICLE_WIDTH = 1024
DENSE_SUMMARY_WIDTH = 32


def densify_features(spark: SparkSession, root: str) -> DataFrame:
    """Dense train-IDF weights at small widths (1024 for articles, 32 for summaries)."""
    out = _train_weighted(spark, root, DENSE_ARTICLE_WIDTH, DENSE_SUMMARY_WIDTH)
    return out.select("pair_id", "split",
                      vector_to_array("features_article").alias("article_dense"),
                      vector_to_array("features_highlights").alias("highlights_dense"))


def bucket_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Buckets that two or more distinct tokens hash to, with their most frequent token."""
    pairs = spread(pairs_with_any_text(spark, root))
    toks = pairs.select(F.explode(F.array(
        *[text.tokens(f) for f in FIELDS])).alias("toks")).where(F.col("toks").isNotNull())
    terms = (toks.select(F.explode("toks").alias("term"))
                 .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    hashed = feat.hash_counts(terms.withColumn("one", F.array("term")), "one", "h")
    hashed = hashed.select("term", "n", opened("h")["indices"][0].alias("bucket"))
    return (hashed.groupBy("bucket")
                  .agg(F.count(F.lit(1)).alias("distinct_terms"),
                       F.sum("n").alias("occurrences"),
                       F.min_by("term", F.struct(-F.col("n"), F.col("term"))).alias("top_term"))
                  .where(F.col("distinct_terms") >= 2))


def pairs_with_any_text(spark: SparkSession, root: str) -> DataFrame:
    from pairtext.sources.tables import news_pairs
    return news_pairs(spark, root).where(F.col("article").isNotNull() | F.col("highlights").isNotNull())


def idf_drift_between_splits(spark: SparkSession, root: str) -> DataFrame:
    """Held-out IDF per bucket against train IDF, each with its own m (df 0 when unseen)."""
    rows = staged_vectors(complete_pairs(spark, root), [(f, DEFAULT_WIDTH) for f in FIELDS], "idf_drift")
    table = feat.idf_table(feat.field_vectors(rows, ["split"], FIELDS), ["split", "field"])
    sizes = feat.scope_sizes(rows, ["split"])
    held = table.where(F.col("split").isin(*HELD_OUT)).select(
        "split", "field", "bucket", F.col("idf").alias("idf_s"))
    train = (table.where(F.col("split") == TRAIN)
                  .select("field", "bucket", F.col("idf").alias("idf_t"))
                  .withColumn("split", F.explode(F.array(*[F.lit(s) for s in HELD_OUT]))))
    m_split = sizes.select("split", F.col("m").alias("m_s"))
    m_train = sizes.where(F.col("split") == TRAIN).select(F.col("m").alias("m_t"), F.lit(0).alias("_k"))
    out = (held.join(train, ["split", "field", "bucket"], "full_outer")
               .join(F.broadcast(m_split), "split", "left")
               .withColumn("_k", F.lit(0)).join(F.broadcast(m_train), "_k", "left"))
    idf_split = F.coalesce("idf_s", F.log(F.coalesce("m_s", F.lit(0)).cast("double") + 1.0))
    idf_train = F.coalesce("idf_t", F.log(F.coalesce("m_t", F.lit(0)).cast("double") + 1.0))
    return out.select("split", "field", "bucket", idf_split.alias("idf_split"),
                      idf_train.alias("idf_train"), (idf_split - idf_train).alias("diff"))


def _dot(a_map, b):
    """Dot product of a sparse vector, given as a map column, and a sparse vector."""
    ub = opened(b)
    prods = F.zip_with(ub["indices"], ub["values"],
                       lambda i, v: v * F.coalesce(F.try_element_at(F.col(a_map), i), F.lit(0.0)))
    return F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)


def _norm(a):
    return F.sqrt(F.aggregate(opened(a)["values"], F.lit(0.0), lambda acc, x: acc + x * x))


def article_summary_cosine(spark: SparkSession, root: str) -> DataFrame:
    """Cosine of each pair's article and summary TF-IDF vectors (IDF per split and field)."""
    hashed = staged_vectors(complete_pairs(spark, root), [(f, DEFAULT_WIDTH) for f in FIELDS], "cosine")
    out = ScopedIDF(FIELDS, ["split"]).fit(hashed).transform(hashed)
    ua = opened("features_article")
    # The article map is its own column, built once per row rather than once per entry.
    out = out.withColumn("_amap", F.map_from_arrays(ua["indices"], ua["values"]))
    na, nh = _norm("features_article"), _norm("features_highlights")
    cosine = F.when((na == 0) | (nh == 0), F.lit(None).cast("double")).otherwise(
        _dot("_amap", "features_highlights") / (na * nh))
    return out.select("pair_id", "split", cosine.alias("cosine"))


def fit_article_model(train_rows: DataFrame, width: int = DEFAULT_WIDTH) -> PipelineModel:
    """MLlib pipeline: hash ``tokens_article`` and fit its IDF."""
    return Pipeline(stages=[
        HashingTF(inputCol="tokens_article", outputCol="raw_features_article", numFeatures=width),
        IDF(inputCol="raw_features_article", outputCol="features_article"),
    ]).fit(train_rows)


def weighted_cells(scored: DataFrame) -> DataFrame:
    """``(pair_id, bucket, tf, weight)`` from raw and weighted article vectors."""
    raw, w = opened("raw_features_article"), opened("features_article")
    return scored.select("pair_id", F.inline(F.arrays_zip(
        raw["indices"].alias("bucket"), raw["values"].alias("tf"), w["values"].alias("weight"))))


def save_reload_feature_model(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit hashing + IDF on train articles, save, reload, and weight validation articles."""
    rows = complete_pairs(spark, root).withColumn("tokens_article", text.tokens("article"))
    model = fit_article_model(rows.where(F.col("split") == TRAIN))
    path = model_dir or f"{run_dir(spark, 'feature_model')}/model"
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    return weighted_cells(reloaded.transform(rows.where(F.col("split") == "validation")))


# DuckDB statements that state the jobs' results independently, for tests. The bucket
# CTE spells out MurmurHash3 x86 32 (seed 42) over ASCII tokens; DuckDB's own ``hash``
# is a different function. DuckDB's ``\s`` lacks the vertical tab, hence ``\x0B``.
SQL_CLEAN = r"regexp_replace(lower({0}), '[^a-z\s\x0B]', '', 'g')"
SQL_TOKENS = r"string_split_regex(" + SQL_CLEAN + r", '[\s\x0B]+')"
SQL_BUCKET_CTES = r"""
blk AS (
  SELECT term, length(term) AS n,
         list_transform(range(length(term) // 4 + 1), lambda i:
           (ascii(substr(term, 4*i+1, 1))::HUGEINT + ascii(substr(term, 4*i+2, 1)) * 256
            + ascii(substr(term, 4*i+3, 1)) * 65536 + ascii(substr(term, 4*i+4, 1)) * 16777216)
           * 3432918353 % 4294967296) AS ks
  FROM (SELECT DISTINCT term FROM tok)),
mix AS (
  SELECT term, n, list_transform(ks, lambda k:
           (k * 32768 % 4294967296 + k // 131072) * 461845907 % 4294967296) AS ks FROM blk),
h0 AS (
  SELECT term, xor(xor(list_reduce(list_prepend(42::HUGEINT, ks[1 : n // 4]), lambda h, k:
           ((xor(h, k) * 8192 % 4294967296 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296),
           ks[n // 4 + 1]), n::HUGEINT) AS h FROM mix),
h1 AS (SELECT term, xor(h, h // 65536) * 2246822507 % 4294967296 AS h FROM h0),
h2 AS (SELECT term, xor(h, h // 8192) * 3266489909 % 4294967296 AS h FROM h1),
h3 AS (SELECT term, xor(h, h // 65536) AS h FROM h2),
bucket_of AS (
  SELECT term, (((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % {width}
                + {width}) % {width})::INTEGER AS bucket FROM h3)
"""


def _tok_cte(fields, where: str) -> str:
    parts = [
        f"SELECT rid, pair_id, split, '{f}' AS field, unnest({SQL_TOKENS.format(f)}) AS term FROM base"
        for f in fields
    ]
    return (f"WITH base AS (SELECT row_number() OVER () AS rid, * FROM news_pairs WHERE {where}),\n"
            f"tok AS ({' UNION ALL '.join(parts)}),")


def bucket_sql(fields=FIELDS, where: str = "article IS NOT NULL AND highlights IS NOT NULL",
               width: int = DEFAULT_WIDTH) -> str:
    """Prefix of a DuckDB statement defining ``tok`` (rid, pair_id, split, field, term) and
    ``bucket_of`` (term, bucket); append ``SELECT ...`` to finish it."""
    return _tok_cte(fields, where) + SQL_BUCKET_CTES.format(width=width)


HASHED_TERM_COUNTS_SQL = bucket_sql() + """
SELECT pair_id, split, field, bucket, count(*)::BIGINT AS tf
FROM tok JOIN bucket_of USING (term) GROUP BY rid, pair_id, split, field, bucket
"""

BUCKET_IDF_TABLE_SQL = bucket_sql() + """,
cells AS (SELECT DISTINCT rid, split, field, bucket FROM tok JOIN bucket_of USING (term)),
m AS (SELECT split, count(*) AS m FROM base GROUP BY split)
SELECT split, field, bucket, m::BIGINT AS m, count(*)::BIGINT AS df,
       ln((m + 1)::DOUBLE / (count(*) + 1)) AS idf
FROM cells JOIN m USING (split) GROUP BY split, field, bucket, m
"""

TFIDF_CELLS_SQL = bucket_sql(["article"], "article IS NOT NULL") + """,
tf AS (SELECT rid, pair_id, bucket, count(*) AS tf FROM tok JOIN bucket_of USING (term)
       GROUP BY rid, pair_id, bucket),
df AS (SELECT bucket, count(*) AS df FROM tf GROUP BY bucket),
m AS (SELECT count(*) AS m FROM base)
SELECT pair_id, bucket, tf::BIGINT AS tf, tf * ln((m + 1)::DOUBLE / (df + 1)) AS tfidf
FROM tf JOIN df USING (bucket) CROSS JOIN m
"""

BUCKET_COLLISIONS_SQL = r"""
WITH tok AS (
  SELECT unnest(""" + SQL_TOKENS.format("article") + r""") AS term FROM news_pairs WHERE article IS NOT NULL
  UNION ALL
  SELECT unnest(""" + SQL_TOKENS.format("highlights") + r""") AS term FROM news_pairs WHERE highlights IS NOT NULL),
""" + SQL_BUCKET_CTES.format(width=DEFAULT_WIDTH) + """,
counts AS (SELECT term, count(*) AS n FROM tok GROUP BY term)
SELECT bucket, count(*)::BIGINT AS distinct_terms, sum(n)::BIGINT AS occurrences,
       arg_min(term, (-n, term)) AS top_term
FROM counts JOIN bucket_of USING (term) GROUP BY bucket HAVING count(*) >= 2
"""

IDF_DRIFT_BETWEEN_SPLITS_SQL = bucket_sql() + """,
cells AS (SELECT DISTINCT rid, split, field, bucket FROM tok JOIN bucket_of USING (term)),
m AS (SELECT split, count(*) AS m FROM base GROUP BY split),
dfs AS (SELECT split, field, bucket, count(*) AS df FROM cells GROUP BY ALL),
held AS (SELECT s.split, d.field, d.bucket FROM dfs d JOIN (VALUES ('validation'), ('test')) s(split)
         ON d.split = s.split OR d.split = 'train'),
keys AS (SELECT DISTINCT * FROM held),
calc AS (
  SELECT k.split, k.field, k.bucket,
         ln((coalesce(ms.m, 0) + 1)::DOUBLE / (coalesce(ds.df, 0) + 1)) AS idf_split,
         ln((coalesce(mt.m, 0) + 1)::DOUBLE / (coalesce(dt.df, 0) + 1)) AS idf_train
  FROM keys k
  LEFT JOIN dfs ds ON ds.split = k.split AND ds.field = k.field AND ds.bucket = k.bucket
  LEFT JOIN dfs dt ON dt.split = 'train' AND dt.field = k.field AND dt.bucket = k.bucket
  LEFT JOIN m ms ON ms.split = k.split
  LEFT JOIN m mt ON mt.split = 'train')
SELECT split, field, bucket, idf_split, idf_train, idf_split - idf_train AS diff FROM calc
"""
