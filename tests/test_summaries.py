"""Extracted summaries and ROUGE scores against plain Python; generation, folder import, the whole run."""

import functools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pairtext.plans import exports


def tokens(text):
    return [t for t in re.split(r"[ \t\n\x0b\f\r]+", re.sub(r"[^a-z \t\n\x0b\f\r]", "", text.lower())) if t]


def plain_sentences(text):
    pieces = [p.strip(" \t\n\x0b\f\r") for p in re.split(r"\n|(?<=[.!?])(?=[ \t\n\x0b\f\r])", text)]
    return [p for p in pieces if tokens(p)]


def plain_summaries(rows):
    bucket = functools.cache(HashingTF().indexOf)
    counts = [Counter(bucket(t) for t in tokens(article)) for _, _, article in rows]
    sizes = Counter(split for _, split, _ in rows)
    held = Counter((split, b) for (_, split, _), whole in zip(rows, counts) for b in whole)
    result = []
    for (pair, split, article), whole in zip(rows, counts):
        idf = {b: math.log((sizes[split] + 1) / (held[split, b] + 1)) for b in whole}

        def cosine(sentence):
            own = Counter(bucket(t) for t in tokens(sentence))
            lengths = [math.sqrt(sum((n * idf[b]) ** 2 for b, n in c.items())) for c in (own, whole)]
            return sum(n * whole[b] * idf[b] ** 2 for b, n in own.items()) / math.prod(lengths) if math.prod(lengths) else 0.0

        unique = list(dict.fromkeys(plain_sentences(article)))
        best = sorted(sorted(range(len(unique)), key=lambda k: (-round(cosine(unique[k]), 9), k))[:3])
        result.append((pair, split, "\n".join(unique[k] for k in best)))
    return sorted(result)


def longest_common(a, b):
    lengths = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for k, y in enumerate(b, start=1):
            before, lengths[k] = lengths[k], before + 1 if x == y else max(lengths[k], lengths[k - 1])
    return lengths[-1]


def test_folder_import_accounts_for_every_record(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    files = {  # made up for the test
        "train-1.csv": '\ufeffid,article,highlights\r\n1,"a\n""b"", c",h\r\n2,,h\r\n\r\n3,x\r\n',
        "test-1 a+b.csv": 'id,highlights,article,size\n4,h,a,1.5\n4,h,a,1.5\n5,h,"cut',
        "test-2.csv": "", "dev-1.csv": "id,article\n7,a\n"}
    for name, body in files.items():
        (folder / name).write_bytes(body.encode())
    got = {r.file_name: tuple(r)[1:] for r in exports.import_csv_folder(spark, str(folder), str(tmp_path / "out")).collect()}
    assert got == {
        "train-1.csv": ("train", ["id", "article", "highlights"], 2, 1, 1),
        "test-1 a+b.csv": ("test", ["id", "highlights", "article", "size"], 2, 1, 0),
        "test-2.csv": ("test", [], 0, 0, 0), "dev-1.csv": ("dev", ["id", "article"], 1, 0, 1)}
    records = spark.read.parquet(str(tmp_path / "out" / "records"))
    assert dict(records.dtypes) == {"file_name": "string", "id": "bigint", "article": "string", "highlights": "string", "size": "double"}
    assert records.where("id = 1").first().article == 'a\n"b", c'
    assert {r.reason for r in spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()} == {"field_count", "unclosed_quote"}
