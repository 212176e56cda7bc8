"""Approximate statistics against exact counts computed in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from pairtext.plans import sketches

_STRIP = re.compile(r"[^a-zA-Z \t\n\x0b\f\r]")
_SPLIT = re.compile(r"[ \t\n\x0b\f\r]+")


def _tokens(s):
    return [t for t in _SPLIT.split(_STRIP.sub("", s.lower())) if t]


def _rows(root):
    return pq.read_table(f"{root}/news_pairs.parquet",
                         columns=["split", "article", "highlights"]).to_pylist()


def test_distinct_terms_within_five_percent(spark, data_root):
    root = f"{data_root}/sf0.01"
    exact, rows = defaultdict(set), Counter()
    for r in _rows(root):
        if r["article"] is None or r["highlights"] is None:
            continue
        for f in ("article", "highlights"):
            rows[r["split"], f] += 1
            exact[r["split"], f].update(_tokens(r[f]))
    got = {(r.split, r.field): r for r in sketches.approx_distinct_terms(spark, root).collect()}
    assert got.keys() == rows.keys()
    for k, r in got.items():
        assert r.rows == rows[k]
        assert abs(r.distinct_terms - len(exact[k])) <= 0.05 * len(exact[k])


def test_length_quantiles_within_one_percent_of_rank(spark, data_root):
    root = f"{data_root}/sf0.01"
    lengths = defaultdict(list)
    for r in _rows(root):
        if r["article"] is None or r["highlights"] is None:
            continue
        for f in ("article", "highlights"):
            lengths[r["split"], f].append(len(_tokens(r[f])))
    for r in sketches.approx_token_length_quantiles(spark, root).collect():
        values = sorted(lengths[r.split, r.field])
        n = len(values)
        assert r.rows == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            assert est in values
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_terms_exact_enough(spark, data_root):
    root = f"{data_root}/sf0.01"
    counts = defaultdict(Counter)
    for r in _rows(root):
        if r["article"] is not None:
            counts[r["split"]].update(_tokens(r["article"]))
    got = defaultdict(list)
    for r in sketches.approx_top_terms(spark, root).collect():
        got[r.split].append((r.rank, r.term, r.occurrences))
    for split, c in counts.items():
        ranked = sorted(got[split])
        assert [x[0] for x in ranked] == list(range(1, min(100, len(c)) + 1))
        for _, term, occ in ranked:
            assert abs(occ - c[term]) <= 0.01 * c[term]
        kth = sorted(c.values(), reverse=True)[min(100, len(c)) - 1]
        reported = {t for _, t, _ in ranked}
        assert all(t in reported for t, v in c.items() if v > 1.02 * kth)
        assert [(-o, t) for _, t, o in ranked] == sorted((-o, t) for _, t, o in ranked)
