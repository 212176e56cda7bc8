"""Aligned tokens against a plain comparison of all byte ranges. All texts are made up."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pairtext.llm import alignment
from tests.llm.test_text_operators import odd_texts


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def by_hand(texts, paths):
    one, other = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    byte_of = {chr(b) if b in plain else chr(next(rest)): b for b in range(256)}

    def spans(pieces):
        at, found = 0, []
        for piece in pieces:
            found.append((at, at := at + len(piece)))
        return found

    rows = []
    for text in texts:
        ids_a, ids_b = one.encode(f" {text or ''}").ids, other.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in one.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [other.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            rows.append(None)
            continue
        spans_a, spans_b = spans(bytes_a), spans(bytes_b)
        links = [(ids_a[i], ids_b[j]) for i, (a, b) in enumerate(spans_a) for j, (c, d) in enumerate(spans_b) if a < d and c < b]
        groups, start = [], 0
        for end in sorted({b for _, b in spans_a} & {b for _, b in spans_b}):
            parts = [",".join(str(i) for i, (a, b) in zip(ids, held, strict=True) if start <= a and b <= end) for ids, held in ((ids_a, spans_a), (ids_b, spans_b))]
            groups.append("|".join(parts))
            start = end
        rows.append((len(ids_a), len(ids_b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts, most = Counter(pair for r in rows if r for pair in set(r[3])), defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [(*r[:3], len(r[3]), sum(counts[p] == most[p[0]] for p in r[3]), sum(counts[p] for p in r[3]), r[4]) if r else (0, 0, 0, 0, 0, 0, "") for r in rows]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 10, 0])
def test_alignment_equals_a_plain_comparison(spark, paths, frequent):
    texts = [*odd_texts(300), "A plain sentence, tokenized twice.", " leading space", "two  spaces", "ﬁ ligature", "Überraschung für alle", "x" * 300]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, pairs string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in alignment.align_tokenizers(table, *paths, frequent=frequent).collect()}
    assert [found[i] for i in range(len(texts))] == by_hand(texts, paths)
    assert sum(r[0] > 0 for r in found.values()) > 100


def test_repeated_rows_and_no_rows(spark, paths):
    table = spark.createDataFrame([(None, "same text"), (None, "same text"), (1, None)], "doc_id long, text string")
    found = alignment.align_tokenizers(table, *paths).collect()
    assert sorted((r.doc_id, r.n_links, r.n_best, r.count_sum) for r in found if r.doc_id is None or r.n_links) == [(None, 2, 2, 4)] * 2
    assert alignment.align_tokenizers(table.limit(0), *paths).count() == 0
