"""Near-duplicate groups by MinHash against a comparison of all pairs. All texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairtext.llm import circulant_minhash, membership
from tests.llm.test_corpus_operators import linked_by_hand, words

SCHEMA = "doc_id long, text string, node string, keys string, component string"


def versions(draw, base, count, most):
    """Copies of a text in which up to `most` words are changed."""
    for _ in range(count):
        copy = base.split(" ")
        for _ in range(draw.randrange(most + 1)):
            copy[draw.randrange(len(copy))] = f"new{draw.random()}"
        yield " ".join(copy)


@pytest.mark.parametrize(("width", "threshold", "block"), [(3, (85, 100), 10**6), (5, (8, 10), 10**6), (3, (85, 100), 400)])
def test_groups_equal_those_of_all_pairs(spark, width, threshold, block):
    draw = random.Random(width)
    texts = [words(draw, "abcdef", draw.choice([1, 2, 6, 12, 40, 200])) for _ in range(60)]
    for base in texts[:25]:
        texts += versions(draw, base, draw.randrange(8), 3)
    texts += versions(draw, words(draw, "abcdef", 90), 150, 2)  # a large group, cut into many blocks by the last case
    texts += versions(draw, words(draw, "abcdef", 60), 60, 9)  # candidates of which many are not similar
    draw.shuffle(texts)
    rows = [*enumerate([*texts, None, "", " \t", "x", "x", "X", "long " * 50_000])]
    table = spark.createDataFrame([(d, t, "a", "b", "c") for d, t in [*rows, (None, "x")]], SCHEMA).repartition(3)
    found = circulant_minhash.near_duplicates(table, width=width, threshold=threshold, block=block).collect()
    by_hand = linked_by_hand(rows, width, threshold)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == by_hand
    assert all(r.kept == (r.doc_id is None or r.component_id == r.doc_id) for r in found) and len(found) == len(rows) + 1


def test_repeated_rows_and_empty_tables(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (7, "something else"), (3, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = circulant_minhash.near_duplicates(table, width=3).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, 0, True), (0, 4, 0, True), (3, 4, 3, True), (7, 1, 7, True), (7, 4, 3, False), (7, 4, 3, False)]
    assert circulant_minhash.near_duplicates(table.limit(0)).count() == 0


def test_signatures_agree_as_often_as_sets_overlap():
    draw = np.random.default_rng(1)
    union = np.unique(draw.integers(0, 1 << 52, 3000, np.uint64))
    sets = [union[: len(union) * 9 // 10], union[len(union) // 10 :]]  # 80 % of the union in both
    begins = np.cumsum([0, len(sets[0]), 0, len(sets[1])])
    one, other = circulant_minhash.signatures(np.concatenate(sets), begins, 2000)
    assert (one == other).mean() == pytest.approx(0.8, abs=0.04)
    for threshold in ((85, 100), (8, 10), (5, 10)):
        count, rows = circulant_minhash.bands(threshold)
        assert (1 - (threshold[0] / threshold[1]) ** rows) ** count <= circulant_minhash.LEAST_MISSED


def test_every_member_passes_the_bitmap(spark):
    rows = spark.range(20_000).select("id", F.lit("x").alias("word"), F.lit("y").alias("bits"))
    members = rows.where("id % 50 = 0").select(F.col("id").alias("id"))
    found = membership.possible_members(rows, "id", members, "id")
    assert found.columns == rows.columns and found.join(members, "id", "left_semi").count() == 400
    assert found.count() < 410 and membership.possible_members(rows, "id", members.limit(0), "id").count() == 0


@pytest.mark.parametrize("gap", [1, 1 << 40])
def test_members_only_equals_a_semi_join(spark, monkeypatch, gap):
    monkeypatch.setattr(membership, "SLOTS", 1 << 10)
    rows = spark.range(-300, 300).selectExpr(f"if(id = 7, null, id * {gap}) as id", "cast(id as string) as text")
    rows = rows.union(rows.where("text = '3'"))
    members = spark.range(-100, 400, 3).selectExpr(f"if(id = 20, null, id * {gap}) as id")
    found = membership.members_only(rows, members, "id")
    assert sorted(found.collect()) == sorted(rows.join(members, "id", "left_semi").collect())
    assert ("LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()) == (gap > 1)
