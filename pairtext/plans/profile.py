"""Text profiling jobs: cleaning, token statistics, vocabulary and per-outlet views.

All of them are single-pass aggregations over the pairs with map-side partial
aggregation, so hot outlets or very common terms never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairtext.functions import text
from pairtext.plans.common import FIELDS, HELD_OUT, TRAIN, complete_pairs, pairs_with
from pairtext.session import spread
from pairtext.sources.tables import news_pairs

# Rows whose lag between publication and landing exceeds this many hours are late.
LATE_AFTER_HOURS = 48
# Terms kept per outlet by the top-terms view.
TOP_TERMS = 10


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """``clean(article)`` and ``clean(highlights)`` for every row."""
    rows = spread(news_pairs(spark, root))
    return rows.select("pair_id", *[text.clean(f).alias(f"clean_{f}") for f in FIELDS])


def normalize(rows: DataFrame, fields=FIELDS, pattern: str = text.STRIP_PATTERN) -> DataFrame:
    """Every input column, then ``clean_<f>`` and ``tokens_<f>`` per field.

    Derived columns are computed from the source text in one projection; an input column
    of the same name is replaced rather than duplicated.
    """
    derived = {}
    for f in fields:
        derived[f"clean_{f}"] = text.clean(f, pattern)
        derived[f"tokens_{f}"] = text.tokens(f, pattern)
    keep = [c for c in rows.columns if c not in derived]
    return rows.select(*keep, *[v.alias(k) for k, v in derived.items()])


def normalize_fields(spark: SparkSession, root: str) -> DataFrame:
    return normalize(spread(news_pairs(spark, root)))


def drop_null_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Rows with both texts present; empty and blank texts stay."""
    return news_pairs(spark, root).where(
        F.col("article").isNotNull() & F.col("highlights").isNotNull())


def null_pair_report(spark: SparkSession, root: str) -> DataFrame:
    """Per split: rows lost to a missing article or summary, and blank texts kept."""
    rows = news_pairs(spark, root).select("split", "article", "highlights")
    na, nh = F.col("article").isNull(), F.col("highlights").isNull()
    kept = ~na & ~nh
    blank = kept & (text.is_blank("article") | text.is_blank("highlights"))

    def n(cond):
        return F.count(F.when(cond, 1)).cast("long")

    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), n(na).alias("null_article"), n(nh).alias("null_highlights"),
        n(na | nh).alias("dropped"), n(kept).alias("kept"), n(blank).alias("blank_kept"))


def non_ascii_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Per outlet: characters the ASCII-only cleaning deletes from articles."""
    rows = spread(pairs_with(spark, root, "article").select("outlet", "article"))
    chars = F.length("article")
    non_ascii = F.length(F.regexp_replace("article", r"[\x00-\x7F]", ""))
    deleted = chars - F.length(text.clean("article"))
    per_row = rows.select("outlet", chars.alias("chars"), non_ascii.alias("na"), deleted.alias("deleted"))
    return per_row.groupBy("outlet").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("na") > 0, 1)).cast("long").alias("rows_with_non_ascii"),
        F.sum("na").cast("long").alias("non_ascii_chars"),
        F.sum("deleted").cast("long").alias("deleted_chars"),
        F.sum("chars").cast("long").alias("total_chars"))


def field_tokens(rows: DataFrame, keep, fields=FIELDS) -> DataFrame:
    """One row per input row and field: ``(keep..., field, toks)`` with all tokens."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), text.tokens(f).alias("toks")) for f in fields]))
    return rows.select(*keep, stacked.alias("_ft")).select(*keep, "_ft.field", "_ft.toks")


def empty_token_report(spark: SparkSession, root: str) -> DataFrame:
    """Per split and field: empty tokens produced by edge whitespace and deleted text."""
    per_row = field_tokens(complete_pairs(spark, root), ["split"]).select(
        "split", "field", F.size("toks").alias("n"),
        F.size(F.filter("toks", lambda t: t == F.lit(""))).alias("e"))
    return per_row.groupBy("split", "field").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("n").cast("long").alias("tokens"),
        F.sum("e").cast("long").alias("empty_tokens"),
        F.count(F.when(F.col("e") > 0, 1)).cast("long").alias("rows_with_empty"),
        F.count(F.when(F.col("e") == F.col("n"), 1)).cast("long").alias("rows_only_empty"))


def token_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per split and field: row count and the distribution of non-empty token counts."""
    per_row = field_tokens(complete_pairs(spark, root), ["split"]).select(
        "split", "field", F.size(text.non_empty("toks")).cast("long").alias("n"))
    return per_row.groupBy("split", "field").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("n").alias("total_tokens"),
        F.min("n").alias("min_tokens"), F.max("n").alias("max_tokens"),
        F.avg("n").alias("mean_tokens"),
        # The lower median; the discrete percentile keeps one counter per distinct length.
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n)").cast("long").alias("median_tokens"))


def term_rows(rows: DataFrame, keep, fields=FIELDS, non_empty: bool = False) -> DataFrame:
    """``(keep..., field, term, occ, hit)``: one row per token (occ 1) and one per distinct
    token of a row (hit 1), so a single aggregation yields occurrences and containing rows."""
    ft = field_tokens(rows, keep, fields)
    if non_empty:
        ft = ft.withColumn("toks", text.non_empty("toks"))

    def tag(arr, occ, hit):
        return F.transform(arr, lambda t: F.struct(
            t.alias("term"), F.lit(occ).alias("occ"), F.lit(hit).alias("hit")))

    tagged = F.concat(tag(F.col("toks"), 1, 0), tag(F.array_distinct("toks"), 0, 1))
    return ft.select(*keep, "field", F.inline(tagged))


def vocabulary_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct token per split and field with its occurrences and containing rows."""
    terms = term_rows(complete_pairs(spark, root), ["split"])
    return terms.groupBy("split", "field", "term").agg(
        F.sum("occ").cast("long").alias("occurrences"), F.sum("hit").cast("long").alias("rows"))


def summary_article_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Share of each summary's non-empty tokens that also occur in its own article."""
    rows = complete_pairs(spark, root)
    h = text.non_empty(text.tokens("highlights"))
    a = text.non_empty(text.tokens("article"))
    # The shared terms are a column of their own: an expression used inside a lambda is
    # evaluated once per array element, which would re-tokenize the article per token.
    step = rows.select("pair_id", "split", h.alias("_h"),
                       F.array_intersect(F.array_distinct(h), a).alias("_shared"))
    covered = F.size(F.filter("_h", lambda t: F.array_contains(F.col("_shared"), t))).cast("long")
    n = F.size("_h").cast("long")
    out = step.select("pair_id", "split", n.alias("summary_tokens"), covered.alias("covered"))
    return out.withColumn("overlap", F.when(F.col("summary_tokens") > 0,
                                            F.col("covered") / F.col("summary_tokens")))


def compression_ratio_by_outlet(spark: SparkSession, root: str) -> DataFrame:
    """Per outlet and split: mean summary/article token ratio and token totals."""
    rows = complete_pairs(spark, root).select(
        "outlet", "split",
        F.size(text.non_empty(text.tokens("article"))).cast("long").alias("a"),
        F.size(text.non_empty(text.tokens("highlights"))).cast("long").alias("h"))
    return rows.where(F.col("a") > 0).groupBy("outlet", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("h") / F.col("a")).alias("mean_ratio"),
        F.sum("a").alias("total_article_tokens"), F.sum("h").alias("total_summary_tokens"))


def outlet_split_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct pairs per outlet and split, with the outlet's share of its split."""
    rows = news_pairs(spark, root).select("outlet", "split", "pair_id")
    # Distinct (outlet, split, pair_id) first, so a hot outlet's ids are counted map-side.
    per_pair = rows.groupBy("outlet", "split", "pair_id").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_pair.groupBy("outlet", "split").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_pairs"))
    # The grouped table has one row per (outlet, split): small enough for a window per split.
    split_total = F.sum("rows").over(Window.partitionBy("split"))
    return grouped.select("outlet", "split", "rows", (F.col("rows") / split_total).alias("share"),
                          "distinct_pairs")


def heldout_oov_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per held-out split and field: share of non-empty tokens absent from train's vocabulary."""
    terms = term_rows(complete_pairs(spark, root), ["split"], non_empty=True)
    counts = terms.where(F.col("occ") == 1).groupBy("split", "field", "term").agg(
        F.count(F.lit(1)).alias("n"))
    vocab = counts.where(F.col("split") == TRAIN).select("field", "term", F.lit(True).alias("seen"))
    held = counts.where(F.col("split").isin(*HELD_OUT)).join(vocab, ["field", "term"], "left")
    oov = F.col("seen").isNull()
    out = held.groupBy("split", "field").agg(
        F.sum("n").cast("long").alias("tokens"),
        F.coalesce(F.sum(F.when(oov, F.col("n"))), F.lit(0)).cast("long").alias("oov_tokens"),
        F.count(F.when(oov, 1)).cast("long").alias("distinct_oov"))
    return out.select("split", "field", "tokens", "oov_tokens",
                      (F.col("oov_tokens") / F.col("tokens")).alias("oov_rate"), "distinct_oov")


def late_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per outlet: lag from publication to landing, late and negative-lag rows."""
    rows = news_pairs(spark, root).where(F.col("published_at").isNotNull())
    lag = (F.unix_micros("ingested_at") - F.unix_micros("published_at")) / F.lit(3_600_000_000.0)
    per_row = rows.select("outlet", lag.alias("lag"))
    return per_row.groupBy("outlet").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > LATE_AFTER_HOURS, 1)).cast("long").alias("late_rows"),
        F.max("lag").alias("max_lag_hours"),
        F.count(F.when(F.col("lag") < 0, 1)).cast("long").alias("negative_lag_rows"))


def top_terms_per_outlet(spark: SparkSession, root: str, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` terms present in the most articles of each outlet."""
    rows = spread(pairs_with(spark, root, "article", "outlet").select("outlet", "article"))
    terms = rows.select("outlet", F.explode(F.array_distinct(
        text.non_empty(text.tokens("article")))).alias("term"))
    counts = terms.groupBy("outlet", "term").agg(F.count(F.lit(1)).alias("rows_with"))
    # A window per outlet over its distinct terms: bounded by the vocabulary, not the rows.
    rank = F.row_number().over(Window.partitionBy("outlet").orderBy(F.desc("rows_with"), "term"))
    return (counts.select("outlet", rank.alias("rank"), "term", "rows_with")
                  .where(F.col("rank") <= k))


# ISO-8601 with microseconds and offset, so timestamps survive a JSON round trip exactly.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"timestampFormat": JSON_TIMESTAMP_FORMAT, "ignoreNullFields": "true"}


def encode_rows(rows: DataFrame) -> Column:
    """One single-line JSON object per row: non-null columns by name, in table order."""
    return F.to_json(F.struct(*rows.columns), JSON_OPTIONS)


def encode_rows_json(spark: SparkSession, root: str) -> DataFrame:
    """Each row as one JSON object string of its non-null columns (the publish format)."""
    rows = news_pairs(spark, root)
    return rows.select("pair_id", encode_rows(rows).alias("json"))


# DuckDB statements stating each job's result independently, for tests. DuckDB's ``\s``
# lacks the vertical tab, hence the explicit ``\x0B``.
SQL_CLEAN = r"regexp_replace(lower({0}), '[^a-z\s\x0B]', '', 'g')"
SQL_TOKENS = r"string_split_regex(" + SQL_CLEAN + r", '[\s\x0B]+')"
SQL_WORDS = "list_filter(" + SQL_TOKENS + ", lambda t: t <> '')"
SQL_BLANK = r"regexp_matches({0}, '^[\s\x0B]*$')"
SQL_COMPLETE = "SELECT * FROM news_pairs WHERE article IS NOT NULL AND highlights IS NOT NULL"


def _per_field(expr: str, source: str = SQL_COMPLETE) -> str:
    """``(split, field, x)`` rows with ``x`` = expr of each text field."""
    return " UNION ALL ".join(
        f"SELECT split, '{f}' AS field, {expr.format(f)} AS x FROM ({source})" for f in ("article", "highlights"))


CLEAN_TEXT_SQL = (f"SELECT pair_id, {SQL_CLEAN.format('article')} AS clean_article, "
                  f"{SQL_CLEAN.format('highlights')} AS clean_highlights FROM news_pairs")

NORMALIZE_FIELDS_SQL = (
    "SELECT *, " + ", ".join(f"{SQL_CLEAN.format(f)} AS clean_{f}, {SQL_TOKENS.format(f)} AS tokens_{f}"
                             for f in ("article", "highlights")) + " FROM news_pairs")

DROP_NULL_PAIRS_SQL = SQL_COMPLETE

NULL_PAIR_REPORT_SQL = f"""
SELECT split, count(*) AS rows, count(*) FILTER (article IS NULL) AS null_article,
       count(*) FILTER (highlights IS NULL) AS null_highlights,
       count(*) FILTER (article IS NULL OR highlights IS NULL) AS dropped,
       count(*) FILTER (article IS NOT NULL AND highlights IS NOT NULL) AS kept,
       count(*) FILTER (article IS NOT NULL AND highlights IS NOT NULL
                        AND ({SQL_BLANK.format('article')} OR {SQL_BLANK.format('highlights')})) AS blank_kept
FROM news_pairs GROUP BY split
"""

NON_ASCII_LOSS_REPORT_SQL = rf"""
SELECT outlet, count(*) AS rows, count(*) FILTER (na > 0) AS rows_with_non_ascii,
       sum(na)::BIGINT AS non_ascii_chars, sum(chars - cl)::BIGINT AS deleted_chars,
       sum(chars)::BIGINT AS total_chars
FROM (SELECT outlet, length(article) AS chars,
             length(regexp_replace(article, '[\x00-\x7F]', '', 'g')) AS na,
             length({SQL_CLEAN.format('article')}) AS cl
      FROM news_pairs WHERE article IS NOT NULL) GROUP BY outlet
"""

EMPTY_TOKEN_REPORT_SQL = f"""
SELECT split, field, count(*) AS rows, sum(len(x))::BIGINT AS tokens,
       sum(len(list_filter(x, lambda t: t = '')))::BIGINT AS empty_tokens,
       count(*) FILTER (len(list_filter(x, lambda t: t = '')) > 0) AS rows_with_empty,
       count(*) FILTER (len(list_filter(x, lambda t: t = '')) = len(x)) AS rows_only_empty
FROM ({_per_field(SQL_TOKENS)}) GROUP BY split, field
"""

TOKEN_LENGTH_STATS_SQL = f"""
WITH n AS (SELECT split, field, len(x)::BIGINT AS n FROM ({_per_field(SQL_WORDS)})),
r AS (SELECT *, row_number() OVER (PARTITION BY split, field ORDER BY n) AS pos,
             count(*) OVER (PARTITION BY split, field) AS c FROM n)
SELECT split, field, count(*) AS rows, sum(n)::BIGINT AS total_tokens, min(n) AS min_tokens,
       max(n) AS max_tokens, avg(n) AS mean_tokens,
       max(n) FILTER (pos = (c + 1) // 2) AS median_tokens
FROM r GROUP BY split, field
"""

VOCABULARY_COUNTS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, split, field, x FROM ({_per_field(SQL_TOKENS)})),
t AS (SELECT rid, split, field, unnest(x) AS term FROM r)
SELECT split, field, term, count(*) AS occurrences, count(DISTINCT rid) AS rows
FROM t GROUP BY split, field, term
"""

SUMMARY_ARTICLE_OVERLAP_SQL = f"""
SELECT pair_id, split, len(h)::BIGINT AS summary_tokens,
       len(list_filter(h, lambda t: list_contains(a, t)))::BIGINT AS covered,
       CASE WHEN len(h) > 0 THEN len(list_filter(h, lambda t: list_contains(a, t))) / len(h) END AS overlap
FROM (SELECT pair_id, split, {SQL_WORDS.format('article')} AS a, {SQL_WORDS.format('highlights')} AS h
      FROM ({SQL_COMPLETE}))
"""

COMPRESSION_RATIO_BY_OUTLET_SQL = f"""
SELECT outlet, split, count(*) AS rows, avg(h / a) AS mean_ratio,
       sum(a)::BIGINT AS total_article_tokens, sum(h)::BIGINT AS total_summary_tokens
FROM (SELECT outlet, split, len({SQL_WORDS.format('article')}) AS a,
             len({SQL_WORDS.format('highlights')}) AS h FROM ({SQL_COMPLETE}))
WHERE a > 0 GROUP BY outlet, split
"""

OUTLET_SPLIT_PROFILE_SQL = """
SELECT outlet, split, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
       count(DISTINCT pair_id) AS distinct_pairs
FROM news_pairs GROUP BY outlet, split
"""

HELDOUT_OOV_RATE_SQL = f"""
WITH t AS (SELECT split, field, unnest(x) AS term FROM ({_per_field(SQL_WORDS)})),
v AS (SELECT DISTINCT field, term FROM t WHERE split = 'train'),
h AS (SELECT t.split, t.field, t.term, v.term IS NULL AS oov
      FROM t LEFT JOIN v ON t.field = v.field AND t.term = v.term
      WHERE t.split IN ('validation', 'test'))
SELECT split, field, count(*) AS tokens, count(*) FILTER (oov) AS oov_tokens,
       count(*) FILTER (oov) / count(*) AS oov_rate, count(DISTINCT term) FILTER (oov) AS distinct_oov
FROM h GROUP BY split, field
"""

LATE_INGEST_REPORT_SQL = """
SELECT outlet, count(*) AS rows, count(*) FILTER (lag > 48) AS late_rows, max(lag) AS max_lag_hours,
       count(*) FILTER (lag < 0) AS negative_lag_rows
FROM (SELECT outlet, (epoch_us(ingested_at) - epoch_us(published_at)) / 3600000000.0 AS lag
      FROM news_pairs WHERE published_at IS NOT NULL) GROUP BY outlet
"""

TOP_TERMS_PER_OUTLET_SQL = f"""
WITH t AS (SELECT outlet, unnest(list_distinct({SQL_WORDS.format('article')})) AS term
           FROM news_pairs WHERE article IS NOT NULL AND outlet IS NOT NULL),
c AS (SELECT outlet, term, count(*) AS rows_with FROM t GROUP BY outlet, term),
r AS (SELECT *, row_number() OVER (PARTITION BY outlet ORDER BY rows_with DESC, term) AS rank FROM c)
SELECT outlet, rank::INTEGER AS rank, term, rows_with FROM r WHERE rank <= 10
"""
