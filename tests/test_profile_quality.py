"""Profiling and data-quality jobs against DuckDB statements, brute force and round trips."""

from __future__ import annotations

import itertools
import json

import pytest
from pyspark.sql import functions as F

from pairtext.plans import neardup, profile, quality
from tests.oracle import assert_same, duck

CASES = [
    (profile, "clean_text", profile.CLEAN_TEXT_SQL),
    (profile, "normalize_fields", profile.NORMALIZE_FIELDS_SQL),
    (profile, "drop_null_pairs", profile.DROP_NULL_PAIRS_SQL),
    (profile, "null_pair_report", profile.NULL_PAIR_REPORT_SQL),
    (profile, "non_ascii_loss_report", profile.NON_ASCII_LOSS_REPORT_SQL),
    (profile, "empty_token_report", profile.EMPTY_TOKEN_REPORT_SQL),
    (profile, "token_length_stats", profile.TOKEN_LENGTH_STATS_SQL),
    (profile, "vocabulary_counts", profile.VOCABULARY_COUNTS_SQL),
    (profile, "summary_article_overlap", profile.SUMMARY_ARTICLE_OVERLAP_SQL),
    (profile, "compression_ratio_by_outlet", profile.COMPRESSION_RATIO_BY_OUTLET_SQL),
    (profile, "outlet_split_profile", profile.OUTLET_SPLIT_PROFILE_SQL),
    (profile, "heldout_oov_rate", profile.HELDOUT_OOV_RATE_SQL),
    (profile, "late_ingest_report", profile.LATE_INGEST_REPORT_SQL),
    (profile, "top_terms_per_outlet", profile.TOP_TERMS_PER_OUTLET_SQL),
    (quality, "validate_pairs", quality.VALIDATE_PAIRS_SQL),
    (quality, "pair_split_conflicts", quality.PAIR_SPLIT_CONFLICTS_SQL),
    (quality, "exact_duplicate_rows", quality.EXACT_DUPLICATE_ROWS_SQL),
    (quality, "latest_pair_versions", quality.LATEST_PAIR_VERSIONS_SQL),
    (quality, "split_leakage", quality.SPLIT_LEAKAGE_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, module, name, sql, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(module, name)(spark, root), sql, root)


def test_clean_laws(spark, odd):
    out = profile.clean_text(spark, odd).where(F.col("clean_article").isNotNull())
    again = out.select(F.col("clean_article") == F.regexp_replace(
        F.lower("clean_article"), r"[^a-zA-Z\s]", "")).collect()
    assert all(r[0] for r in again)


def test_normalize_examples(spark):
    # Made-up texts covering the documented tokenizer cases.
    rows = spark.createDataFrame(
        [("Hello, World!",), (" a  b ",), ("a\tb\nc",), ("Café",), ("",), (None,)], "article string")
    out = profile.normalize(rows, ["article"]).collect()
    assert [r["tokens_article"] for r in out] == [
        ["hello", "world"], ["", "a", "b", ""], ["a", "b", "c"], ["caf"], [""], None]
    assert out[3]["clean_article"] == "caf"


def test_encode_rows_json_round_trip(spark, odd):
    rows = spark.read.parquet(f"{odd}/news_pairs.parquet")
    enc = profile.encode_rows_json(spark, odd)
    assert enc.where(F.col("json").contains("\n")).count() == 0
    back = enc.select(F.from_json("json", rows.schema, profile.JSON_OPTIONS).alias("r")).select("r.*")
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    first = json.loads(enc.first()["json"])
    assert all(v is not None for v in first.values())


def test_rebalance_keeps_rows(spark, odd):
    out = {r["split"]: r for r in quality.rebalance_splits(spark, odd).collect()}
    rows = spark.read.parquet(f"{odd}/news_pairs.parquet").groupBy("split").count().collect()
    for r in rows:
        if r["split"] in quality.SPLITS:
            assert out[r["split"]]["rows"] == r["count"]
            assert out[r["split"]]["partitions"] == 200
    whole = quality.rebalance(spark.read.parquet(f"{odd}/news_pairs.parquet"))
    assert whole["train"].rdd.getNumPartitions() == 200


def test_validate_writes_clean_and_quarantine(spark, odd, scratch):
    out = quality.validate_pairs(spark, odd, f"{scratch}/v")
    clean = spark.read.parquet(f"{scratch}/v/clean")
    total = spark.read.parquet(f"{odd}/news_pairs.parquet").count()
    flagged = quality.violations(spark.read.parquet(f"{odd}/news_pairs.parquet")).where(
        F.size("_reasons") > 0).count()
    assert clean.count() + flagged == total
    assert out.count() > 0


def test_latest_rerun_is_stable(spark, odd, scratch):
    a = quality.latest_pair_versions(spark, odd, f"{scratch}/t").collect()
    b = quality.latest_pair_versions(spark, odd, f"{scratch}/t").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def _brute_force_pairs(con, threshold):
    rows = con.execute(r"""
      SELECT pair_id, list_filter(string_split_regex(regexp_replace(lower(article), '[^a-z\s\x0B]', '', 'g'),
                                                   '[\s\x0B]+'), lambda t: t <> '') AS t
      FROM news_pairs WHERE article IS NOT NULL""").fetchall()
    sets = []
    for pid, toks in rows:
        if len(toks) >= 3:
            sets.append((pid, {" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)}))
    best = {}
    for (p1, s1), (p2, s2) in itertools.combinations(sets, 2):
        if p1 == p2:
            continue
        j = len(s1 & s2) / len(s1 | s2)
        key = (min(p1, p2), max(p1, p2))
        if j >= threshold and j > best.get(key, -1):
            best[key] = j
    return best


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_near_duplicates_against_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    truth = _brute_force_pairs(duck(root), 0.7)
    got = {(r[0], r[1]): r[2] for r in neardup.near_duplicate_articles(spark, root).collect()}
    for k, j in got.items():
        assert j >= 0.8 and truth[k] == pytest.approx(j)
    strong = [k for k, j in truth.items() if j >= 0.9]
    missing = [k for k in strong if k not in got]
    assert len(missing) <= 0.05 * max(1, len(strong))


def test_near_duplicates_exchange_only_texts_that_share_a_key(spark, monkeypatch):
    words = [" ".join(f"{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10 % 10]}{'uvwxyz'[n]}" for k in range(60)) for n in range(5)]
    rows = [(str(n), text) for n, text in enumerate(words)] + [("copy", words[0]), ("near", f"{words[1]} end"), ("short", "two words")]
    compared = []
    stage = neardup.stage
    monkeypatch.setattr(neardup, "stage", lambda *args: compared.append(stage(*args)) or compared[-1])
    got = neardup.near_duplicate_pairs(spark.createDataFrame(rows, "pair_id string, article string")).collect()
    assert {tuple(r) for r in got} == {("0", "copy", 1.0), ("1", "near", 58 / 59)}
    assert compared[-1].count() == 1
