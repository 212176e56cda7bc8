"""Joins, models and mixing against brute force, sums and held-out rows. All rows are made up."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pairtext.llm import jaccard_join, kneser_ney, language_id, mixing, neighbours, queries, toxicity
from pairtext.llm.components import components
from pairtext.llm.text_arrays import chunks

DOCS = "doc_id long, text string, lang string, component string"


def words(draw, letters, count):
    return " ".join("".join(draw.choices(letters, k=draw.randrange(2, 8))) for _ in range(count))


def linked_by_hand(rows, width, threshold):
    """Smallest linked id of every document, by comparing all pairs of shingle sets."""
    part, whole = threshold
    sets = {}
    for doc, text in rows:
        found = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(found[i : i + width]) for i in range(max(len(found) - width + 1, min(len(found), 1)))}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and common * whole >= part * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


@pytest.mark.parametrize(("width", "threshold"), [(3, (9, 10)), (5, (8, 10))])
def test_similar_documents_equal_brute_force(spark, width, threshold):
    draw = random.Random(width)
    texts = [words(draw, "abcdef", draw.choice([1, 2, 6, 12, 40, 200])) for _ in range(60)]
    for base in texts[:25]:  # copies with more and more words changed
        for changes in range(draw.randrange(8)):
            copy = base.split(" ")
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = "new" + str(draw.random())
            texts.append(" ".join(copy).upper() if changes % 2 else "\n".join(copy))
    rows = list(enumerate([*texts, None, "", " \t", "x", "x", "X"]))
    table = spark.createDataFrame([(d, t, "en", "clash") for d, t in [*rows, (None, "x")]], DOCS)
    found = jaccard_join.similar_documents(table, width=width, threshold=threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == linked_by_hand(rows, width, threshold)
    assert [(r.n_shingles, r.component_id) for r in found if r.doc_id is None] == [(1, None)]
    assert jaccard_join.similar_documents(table.limit(0)).count() == 0


def test_near_copies_of_copies_in_different_batches_are_compared(spark):
    batches = [], []
    for i in range(0, 400, 4):  # a text, its copy, and two texts that each extend the one before
        text = [f"w{i}x{at}" for at in range(26)]
        batches[0].extend([(i, " ".join(text[:22])), (i + 2, " ".join(text[:24]))])
        batches[1].extend([(i + 1, " ".join(text[:22])), (i + 3, " ".join(text))])
    table = spark.createDataFrame(spark.sparkContext.parallelize([*batches[0], *batches[1]], 2), "doc_id long, text string")
    found = jaccard_join.similar_documents(table, width=3, threshold=(9, 10)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 4 for i in range(400)}


def test_components_follow_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_perplexity_sets_junk_apart_and_shards_agree(spark):
    draw = random.Random(3)
    good = [(i, words(draw, "aeinrst", 60), "en", None) for i in range(150)]
    junk = [(1000 + i, words(draw, "#$%&XYZ", 60), "en" if i else None, None) for i in range(10)]
    table = spark.createDataFrame([*good, *junk, (2000, None, "en", None), (None, good[0][1], "de", None)], DOCS)
    found = {r.doc_id: r for r in kneser_ney.score_quality(table, table.where("doc_id < 100"), quantile=1.0).collect()}
    assert sum(found[i].keep for i in range(150)) > 140 and found[None].keep
    assert not any(found[1000 + i].keep for i in range(10))
    assert found[2000].perplexity is None and not found[2000].keep
    whole, cut = (kneser_ney.CharacterModel(table.where("doc_id < 100"), shard_rows=n) for n in (10**6, 700))
    scores = cut.with_perplexity(whole.with_perplexity(table, name="one"), name="many").where("one is not null").collect()
    assert cut.shards > kneser_ney.SHARDS_AT_ONCE and np.allclose([r.one for r in scores], [r.many for r in scores])
    assert kneser_ney.score_quality(table, table.limit(0)).where("keep").count() == 161


def test_one_odd_trusted_text_or_a_rare_language_does_not_set_a_limit(spark):
    draw = random.Random(8)
    held_out = [i for i in range(1500) if zlib.crc32(f"limit{i}".encode()) % kneser_ney.CALIBRATION_SHARE == 0]
    rows = {i: (i, words(draw, "aeinrst", draw.choice([20, 60])), "en", None) for i in range(400)}
    rows[held_out[0]] = (held_out[0], words(draw, "#$%&XYZ", 60), "en", None)
    rare = [i for i in held_out if i >= 400][0]  # the only trusted text of its language, and an easy one
    rows[rare] = (rare, "aeinrst " * 60, "rare", None)
    rows |= {i: (i, words(draw, "aeinrst", 60), "rare", None) for i in range(2000, 2040)}
    rows |= {i: (i, words(draw, "#$%&XYZ", 60), "en", None) for i in range(3000, 3020)}
    table = spark.createDataFrame([*rows.values()], DOCS)
    kept = {r.doc_id for r in kneser_ney.score_quality(table, table.where("doc_id < 2000")).where("keep").collect()}
    assert not kept & {held_out[0], *range(3000, 3020)}
    assert len(kept & {*range(2000, 2040)}) >= 36 and len(kept & {*range(400)}) >= 390


def test_probabilities_add_up_to_one(spark):
    draw = random.Random(6)
    model = kneser_ney.CharacterModel(spark.createDataFrame([(words(draw, "abc", 300),)], "text string"))
    seen = [ord(c) for c in "abc "] + [4000]  # the last stands for all unseen characters
    for context in ("\n\n\n\n", "ab c", "zzzz"):
        start = sum(ord(c) << 12 * (4 - at) for at, c in enumerate(context))
        assert np.exp(model.parts[0].value.log_probability(np.array([start + c for c in seen]))).sum() == pytest.approx(1, abs=1e-5)


def test_toxicity_learns_a_pair_whose_words_mean_nothing_alone():
    draw = np.random.default_rng(1)  # made-up texts; those with exactly one of two words are toxic

    def labelled(count):
        with_words = draw.random((count, 2)) < 0.5
        texts = [" ".join([*(f"word{n}" for n in draw.integers(0, 300, 20)), *np.array(["amber", "basil"])[held]]) for held in with_words]
        return pa.array(texts), (with_words.sum(axis=1) == 1).astype(float)

    texts, labels = labelled(1500)
    new_texts, new_labels = labelled(500)
    ((_, _, data, offsets),) = chunks(texts)
    pairs = toxicity.text_terms(data, offsets)
    right = {factors: ((toxicity.fit(*pairs, labels, factors).scores(new_texts) >= 0.5) == new_labels).mean() for factors in (8, 0)}
    # Weights alone can get three of the four combinations right at most.
    assert right[8] >= 0.95 and right[0] < 0.8


def test_toxicity_learns_terms_and_pairs_of_terms(spark):
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(1200):
        insult, group = draw.random() < 0.5, draw.random() < 0.5  # only both together are toxic
        rows.append((i, f"{words(draw, 'aeinrst', 8)} {'blarg' if insult else ''} {'zorps' if group else ''}", "en", None))
        labels.append((i, int(insult and group)))
    docs, labels = spark.createDataFrame([*rows, (None, None, None, None)], DOCS), spark.createDataFrame([*labels, (None, 1)], "doc_id long, toxic int")
    machine = toxicity.learn(docs, labels.where("doc_id < 900"))
    scored = docs.withColumn("s", toxicity.toxicity(docs, machine, F.col("text"))).join(labels, "doc_id").where("doc_id >= 900")
    assert scored.where((F.col("s") >= 0.5) == (F.col("toxic") == 1)).count() >= 295
    untaught = toxicity.learn(docs, labels.limit(0))
    assert 0 <= docs.select(toxicity.toxicity(docs, untaught, F.col("text"))).first()[0] <= 1


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    letters = {"aa": "aeinrst", "bb": "oumklpéü"}
    rows = [(i, words(draw, letters[lang], draw.choice([15, 80])), lang, None) for i in range(300) for lang in [draw.choice([*letters])]]
    table = spark.createDataFrame([*rows, (900, None, "aa", None), (901, "123 !", "aa", None), (902, "aein", None, None)], DOCS)
    network = language_id.learn(table.where("doc_id < 200"))
    found = {r.doc_id: r for r in table.select("doc_id", "lang", language_id.language(table, network, F.col("text")).alias("l")).collect()}
    assert sum(found[i].l.lang_pred == found[i].lang for i in range(200, 300)) >= 97
    assert found[900].l.lang_pred == found[901].l.lang_pred == "und" and found[902].l.lang_pred == "aa"
    assert language_id.learn(table.limit(0)) is None


def test_budgets_go_to_siblings_before_they_go_up(spark):
    leaves = [("a", "x", 10.0), ("a", "y", 1000.0), ("b", "x", 1000.0), ("c", "x", 30.0)]
    table = spark.createDataFrame(leaves, "top string, leaf string, capacity double")
    found = mixing.leaf_budgets(table, ["top", "leaf"], [{"a": 2.0}, {}], F.lit(400.0)).collect()
    assert {(r.top, r.leaf): round(r.budget, 6) for r in found} == {
        ("a", "x"): 10.0, ("a", "y"): round(370 * 2 / 3 - 10, 6), ("b", "x"): round(370 / 3, 6), ("c", "x"): 30.0}


def test_names_that_are_not_listed_take_little_of_the_budget(spark):
    domains, languages, _ = queries.MIXTURE
    leaves = [(d, lang, 1e6) for d in ("web", "reference", "unknown") for lang in ("en", "de", "fr", "es", "it", "unknown")]
    table = spark.createDataFrame(leaves, "domain string, lang string, capacity double")
    found = mixing.leaf_budgets(table, ["domain", "lang"], [domains, languages], F.lit(1000.0)).collect()
    assert sum(r.budget for r in found) == pytest.approx(1000)
    assert sum(r.budget for r in found if r.domain == "unknown") < 20
    assert sum(r.budget for r in found if r.lang in ("it", "unknown")) < 30


def test_documents_are_read_in_whole_epochs_and_a_part(spark):
    rows = [(i, "w " * 10, ["big", "small", None][min(i // 300, 2)], "clash") for i in range(401)] + [(500, None, "big", None)]
    table = spark.createDataFrame(rows, DOCS)
    chosen = mixing.mix(table, {"lang": F.col("lang")}, [{"unknown": 1.0}], mixing.word_count(F.col("text")), most_epochs=2)
    assert chosen.columns == [*table.columns, "epoch"]
    counts = {r.lang: (r.n, r.last) for r in chosen.where("text is not null").groupBy("lang").agg(F.count("*").alias("n"), F.max("epoch").alias("last")).collect()}
    assert counts == {"small": (200, 2), "big": (200, 1)}  # half of 4,010 words each, 10 a document
    assert mixing.mix(table.limit(0), {"lang": F.col("lang")}, [{}], F.lit(1)).count() == 0


def test_no_column_name_of_a_document_can_clash(spark):
    names = ["start", "last", "whole", "id", "document", "tokens", "_level_0", "a.b"]
    table = spark.createDataFrame([(i, *[f"{name} {i}" for name in names]) for i in range(20)], ["doc_id", *names])
    chosen = mixing.mix(table, {"lang": F.lit("en")}, [{}], F.lit(1), budget_share=0.5)
    rows = [tuple(r) for r in chosen.collect()]
    assert chosen.columns == [*table.columns, "epoch"] and len({*rows}) == 10
    assert all(row[1:-1] == tuple(f"{name} {row[0]}" for name in names) for row in rows)


def test_neighbours_equal_brute_force_in_a_small_table_and_nearly_in_a_large_one(spark):
    random_ = np.random.default_rng(0)
    for count, least in ((300, 1.0), (3000, 0.9)):
        centres = random_.normal(size=(20, 16))
        vectors = (centres[random_.integers(0, 20, count)] + 0.4 * random_.normal(size=(count, 16))).astype(np.float32)
        vectors[::7] = vectors[0]  # many equal vectors, so ties
        rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
        bad = [(count, None), (count + 1, [0.0] * 16), (count + 2, [float("nan")] * 16), (count + 3, [None] * 16), (count + 4, [1.0])]
        table = spark.createDataFrame([*rows, *bad], "vec_id long, embedding array<float>")
        found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
        unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
        hits = 0
        for query in range(0, count, 50):
            scores = (unit @ unit[query]).round(12)
            scores[query] = -2
            best = np.lexsort((np.arange(count), -scores))[:5].tolist()
            got = [r.vec_id for r in found if r.query_id == query]
            assert len(got) == 5
            hits += len({*best} & {*got})
        assert hits >= least * len(found)
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
