"""Collocations against a plain count of all phrases. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pairtext.llm import collocations


def by_hand(rows, least, longest, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    found = {}
    for (lang, *words), a in frequent.items():
        if any(len(p) > len(words) + 1 and p[0] == lang and 100 * b >= 80 * a and any([*p[i : i + len(words)]] == words for i in range(1, len(p)))
               for p, b in frequent.items()):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (left + right), k, left, right) for k, (left, right) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
            for lang, rows in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}


@pytest.mark.parametrize("ranks", [collocations.RANKS, 5])
def test_phrases_equal_a_plain_count(spark, ranks):
    draw = random.Random(5)
    vocabulary = ["new", "york", "City", "of", "the", "é", "中文", "a b", "x1", "\U0001f600", "same"]
    rows = []
    for i in range(300):
        words = draw.choices(vocabulary, k=draw.randrange(60)) + ["New", "york", "city"] * draw.randrange(3)
        text = "".join(w + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "?"]) for w in words)
        rows.append((draw.choice(["en", "de", None]), text))
    rows += [("en", None), ("en", ""), (None, "..."), ("de", "the the the the the " * 400), ("one", "word " * 29), *[("fr", "deux mots")] * 40]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, a int").repartition(3)
    found = collocations.collocations(table, least=30, top=40, ranks=ranks)
    assert {tuple(r) for r in found.collect()} == by_hand(rows, 30, 4, 40)
    assert collocations.collocations(table.limit(0)).count() == 0


def test_tiles_count_every_pair_once():
    draw = np.random.default_rng(0)
    first = np.minimum(draw.geometric(0.002, 400_000), collocations.RANKS - 1)  # busy and sparse tiles
    second = np.where(draw.random(400_000) < 0.1, draw.integers(0, collocations.RANKS, 400_000), first[::-1])
    found = Counter()
    for one, other, counts in collocations.count_tiles(first, second):
        found.update(dict(zip(zip(one.tolist(), other.tolist(), strict=True), counts.tolist(), strict=True)))
    assert found == Counter(zip(first.tolist(), second.tolist(), strict=True))
    tiles = (first >> collocations.TILE_BITS) * (collocations.RANKS >> collocations.TILE_BITS) + (second >> collocations.TILE_BITS)
    assert np.bincount(tiles).max() >= collocations.BUSY
