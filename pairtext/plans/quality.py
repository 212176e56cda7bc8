"""Data-quality jobs over the landed pairs: rule checks, repeats, versions and leakage.

Row identity is decided on compact digests: text columns are reduced to their SHA-256
and length before any shuffle, so grouping or joining whole rows never moves the text
itself across the network. Two different texts would have to collide in SHA-256 to be
taken as equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairtext.functions import text
from pairtext.plans.common import HELD_OUT, TRAIN
from pairtext.session import stage, parallelism, run_dir
from pairtext.sources.tables import news_pairs

SPLITS = (TRAIN, *HELD_OUT)
TEXT_COLUMNS = ("article", "highlights")
# A pair id is 40 lower-case hexadecimal digits.
PAIR_ID_PATTERN = r"\A[0-9a-f]{40}\z"
# Partitions per split used by the feature job before its text work.
REBALANCE_PARTITIONS = 200


def digest(c: str) -> Column:
    """A shuffle-cheap stand-in for a text value: (SHA-256, length), null for null."""
    return F.when(F.col(c).isNotNull(), F.struct(F.sha2(F.col(c), 256).alias("h"),
                                                  F.length(c).alias("n")))


def row_key(df: DataFrame, text_cols=TEXT_COLUMNS) -> list[Column]:
    """Columns that identify a row exactly: other columns as they are, text by digest."""
    return [digest(c).alias(c) if c in text_cols else F.col(c) for c in df.columns]


def violations(rows: DataFrame) -> DataFrame:
    """``(row columns..., reason)``: one row per input row and rule it breaks."""
    checks = [
        ("bad_id", ~F.coalesce(F.col("pair_id").rlike(PAIR_ID_PATTERN), F.lit(False))),
        ("bad_split", ~F.coalesce(F.col("split").isin(*SPLITS), F.lit(False))),
        ("null_article", F.col("article").isNull()),
        ("null_highlights", F.col("highlights").isNull()),
        ("blank_article", F.coalesce(text.is_blank("article"), F.lit(False))),
        ("blank_highlights", F.coalesce(text.is_blank("highlights"), F.lit(False))),
        ("ingest_before_publish", F.coalesce(F.col("ingested_at") < F.col("published_at"), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    return rows.withColumn("_reasons", reasons)


def validate_pairs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rule violations per (pair_id, ingested_at, reason), written beside the clean rows.

    The job writes ``clean/`` (rows breaking no rule, unchanged) and ``quarantine/`` (one
    row per row and reason) under ``out_dir`` and returns the quarantine counts read back.
    """
    out_dir = out_dir or run_dir(spark, "validate_pairs")
    checked = violations(news_pairs(spark, root))
    (checked.where(F.size("_reasons") == 0).drop("_reasons")
            .write.mode("overwrite").parquet(f"{out_dir}/clean"))
    (checked.where(F.size("_reasons") > 0)
            .select("pair_id", "split", "ingested_at", "published_at", F.explode("_reasons").alias("reason"))
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    return quarantine.groupBy("pair_id", "ingested_at", "reason").agg(F.count(F.lit(1)).alias("rows"))


def pair_split_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pair ids seen in two or more splits, with their sorted splits and row count."""
    rows = news_pairs(spark, root).select("pair_id", "split")
    per = rows.groupBy("pair_id", "split").agg(F.count(F.lit(1)).alias("n"))
    out = per.groupBy("pair_id").agg(F.array_sort(F.collect_list("split")).alias("splits"),
                                     F.sum("n").cast("long").alias("rows"))
    return out.where(F.size("splits") >= 2)


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered more than once with every column equal (nulls equal)."""
    rows = news_pairs(spark, root)
    grouped = rows.groupBy(*row_key(rows)).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") >= 2).select("pair_id", "ingested_at", "copies")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per pair_id: its latest landed row and the number of distinct versions.

    The latest row has the greatest ingested_at, then article, then highlights (null
    lowest), then the remaining columns, so the choice is deterministic. Both steps are
    partial aggregations: a pair delivered very often is combined map-side.
    """
    cols = rows.columns
    rest = [c for c in cols if c not in ("pair_id", "ingested_at", "article", "highlights")]
    order = F.struct("ingested_at", "article", "highlights", *rest)
    latest = rows.groupBy("pair_id").agg(F.max_by(F.struct(*cols), order).alias("_r"))
    versions = (rows.groupBy(*row_key(rows)).agg(F.count(F.lit(1)).alias("_n"))
                    .groupBy("pair_id").agg(F.count(F.lit(1)).alias("versions")))
    return latest.select("_r.*").join(versions, "pair_id", "inner")


def latest_pair_versions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Current version of each pair, written as a table keyed by pair_id and read back.

    The target is overwritten as a whole from the full input, so rerunning on the same
    input leaves the same table.
    """
    target = target or f"{run_dir(spark, 'latest_pair_versions')}/table"
    latest_versions(news_pairs(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def split_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Held-out pairs whose normalized article also appears under another train pair id.

    Articles are compared on the digest of their normalized text. The count of distinct
    matching train ids is built without emitting every (held-out, train) pair of a shared
    text: train ids with a single text are counted per text and joined back once, and only
    train ids with several texts (re-delivered versions) are joined individually.
    """
    rows = news_pairs(spark, root).where(F.col("article").isNotNull())
    normed = rows.select("pair_id", "split", text.normalized("article").alias("_norm"))
    normed = normed.where(F.col("_norm") != "").select(
        "pair_id", "split", F.sha2("_norm", 256).alias("d"))
    # The digests feed five branches below; staging them normalizes every article once.
    normed = stage(normed, "split_leakage", "digests")
    train = normed.where(F.col("split") == TRAIN).select("d", F.col("pair_id").alias("tid")).distinct()
    held = normed.where(F.col("split").isin(*HELD_OUT)).distinct()
    held = held.join(train.select("d").distinct(), "d", "left_semi")

    texts_per_id = train.groupBy("tid").agg(F.count(F.lit(1)).alias("k"))
    single = train.join(texts_per_id.where(F.col("k") == 1), "tid", "left_semi")
    multi = train.join(texts_per_id.where(F.col("k") > 1), "tid", "left_semi")

    per_text = single.groupBy("d").agg(F.count(F.lit(1)).alias("c"))
    own = single.select("d", F.col("tid").alias("pair_id"), F.lit(1).alias("own"))
    counted = (held.join(per_text, "d", "inner").join(own, ["d", "pair_id"], "left")
                   .select("pair_id", "split", (F.col("c") - F.coalesce("own", F.lit(0))).alias("n")))
    listed = (held.join(multi, "d", "inner").where(F.col("tid") != F.col("pair_id"))
                  .select("pair_id", "split", "tid").distinct()
                  .groupBy("pair_id", "split").agg(F.count(F.lit(1)).alias("n")))
    total = counted.unionByName(listed).groupBy("pair_id", "split").agg(
        F.sum("n").cast("long").alias("train_pairs"))
    return total.where(F.col("train_pairs") > 0)


def rebalance(rows: DataFrame, n: int = REBALANCE_PARTITIONS) -> dict[str, DataFrame]:
    """Each split in ``rows`` spread round-robin over ``n`` partitions, as the feature job does."""
    splits = sorted(r.split for r in rows.select("split").where("split is not null").distinct().collect())
    return {s: rows.where(F.col("split") == s).repartition(n) for s in splits}


def rebalance_splits(spark: SparkSession, root: str, n: int = REBALANCE_PARTITIONS) -> DataFrame:
    """Per split: rows, partitions and rows in the fullest partition after rebalancing."""
    rows = news_pairs(spark, root)
    parts = []
    for s, df in rebalance(rows, n).items():
        sizes = df.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("c"))
        parts.append(sizes.agg(F.sum("c").alias("rows"), F.max("c").alias("largest_partition"))
                          .select(F.lit(s).alias("split"), "rows", F.lit(n).alias("partitions"),
                                  "largest_partition"))
    if not parts:
        return spark.createDataFrame([], "split string, rows bigint, partitions int, largest_partition bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements stating each job's result independently, for tests.
SQL_BLANK = r"regexp_matches({0}, '^[\s\x0B]*$')"

VALIDATE_PAIRS_SQL = f"""
WITH r AS (
  SELECT pair_id, ingested_at, unnest([
    CASE WHEN NOT coalesce(regexp_full_match(pair_id, '[0-9a-f]{{40}}'), false) THEN 'bad_id' END,
    CASE WHEN NOT coalesce(split IN ('train', 'validation', 'test'), false) THEN 'bad_split' END,
    CASE WHEN article IS NULL THEN 'null_article' END,
    CASE WHEN highlights IS NULL THEN 'null_highlights' END,
    CASE WHEN {SQL_BLANK.format('article')} THEN 'blank_article' END,
    CASE WHEN {SQL_BLANK.format('highlights')} THEN 'blank_highlights' END,
    CASE WHEN ingested_at < published_at THEN 'ingest_before_publish' END]) AS reason
  FROM news_pairs)
SELECT pair_id, ingested_at, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL
GROUP BY ALL
"""

PAIR_SPLIT_CONFLICTS_SQL = """
SELECT pair_id, list_sort(list(DISTINCT split)) AS splits, count(*) AS rows
FROM news_pairs GROUP BY pair_id HAVING count(DISTINCT split) >= 2
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT pair_id, ingested_at, copies FROM (
  SELECT pair_id, split, outlet, section, published_at, ingested_at, article, highlights,
         count(*) AS copies
  FROM news_pairs GROUP BY ALL) WHERE copies >= 2
"""

LATEST_PAIR_VERSIONS_SQL = """
WITH v AS (SELECT pair_id, count(*) AS versions FROM (SELECT DISTINCT * FROM news_pairs) GROUP BY pair_id),
r AS (SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY ingested_at DESC,
                                   article DESC NULLS LAST, highlights DESC NULLS LAST,
                                   split DESC NULLS LAST, outlet DESC NULLS LAST,
                                   section DESC NULLS LAST, published_at DESC NULLS LAST) AS rn
      FROM news_pairs)
SELECT r.pair_id, split, outlet, section, published_at, ingested_at, article, highlights, versions
FROM r JOIN v USING (pair_id) WHERE rn = 1
"""

SPLIT_LEAKAGE_SQL = r"""
WITH n AS (
  SELECT pair_id, split, array_to_string(list_filter(string_split_regex(
           regexp_replace(lower(article), '[^a-z\s\x0B]', '', 'g'), '[\s\x0B]+'), lambda t: t <> ''), ' ') AS norm
  FROM news_pairs WHERE article IS NOT NULL),
m AS (SELECT h.pair_id, h.split, t.pair_id AS tid
      FROM n h JOIN n t ON h.norm = t.norm
      WHERE h.norm <> '' AND h.split IN ('validation', 'test') AND t.split = 'train'
        AND t.pair_id <> h.pair_id)
SELECT pair_id, split, count(DISTINCT tid) AS train_pairs FROM m GROUP BY pair_id, split
"""
