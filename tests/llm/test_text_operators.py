"""Encoding, counting, extraction and fingerprints against plain versions. All texts are made up."""

import base64
import hashlib
import os
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairtext.llm import byte_pairs, fingerprints, html_text, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts(count: int = 1500) -> list:
    draw = random.Random(4)
    letters = [*" \n\t'stremdvl.!?19é中\x85\xa0😀🇩ñ²", "<|endoftext|>"]
    texts = ["".join(draw.choices(letters, k=draw.randrange(50))) for _ in range(count)]
    return [*texts, None, "", " ", "'s", "it's we'll", "a" * 2000 + " " * 400 + "ab" * 900, "same", "same"]


@pytest.fixture(scope="module")
def folder():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


def as_table(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")


def test_ids_are_those_of_the_reference_library_and_decode_to_the_text(spark, folder):
    path = f"{folder}/byte_bpe_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    found = {r.doc_id: r for r in byte_pairs.encode_documents(as_table(spark, texts), path).collect()}
    for at, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert found[at].token_ids == ids and found[at].n_tokens == len(ids)
        assert found[at].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert found[at].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_counts_are_those_of_the_tokenizer(spark, folder):
    path = f"{folder}/byte_bpe_50k.json"
    library, texts = Tokenizer.from_file(path), odd_texts()
    for row in token_counts.count_tokens(as_table(spark, texts), path, limit=20).collect():
        text = texts[row.doc_id] or ""
        count = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count, count > 20)
    assert token_counts.count_tokens(as_table(spark, [None, ""]), path).agg(F.sum("n_tokens")).first()[0] == 0
    assert token_counts.count_tokens(as_table(spark, ["x"]).limit(0), path).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/a>menu</a></ul></nav>
<div class="cookie-notice">We use cookies</div><article><header><h1>A title &amp; more</h1></header><p>First <b>bold</b>
 text, long enough to count as an article.<br>Next line<p>Ti.</p><script>var t="</p>";</script>
<form><input><button>Send</button></form></article><section id="comments"><p>A reader says hello</p></section>
<aside>Also read</aside><footer>&copy; somebody</footer></body></html>"""


def test_main_text_of_a_page(spark):
    pages = spark.createDataFrame([(0, PAGE), (1, None), (2, ""), (3, "plain &lt;text"), (4, "<nav>menu</nav>"), (5, "<a '")], "id int, html string")
    found = {r.id: r.text for r in pages.select("id", html_text.extract_text(F.col("html")).alias("text")).collect()}
    assert found == {0: "A title & more\n\nFirst bold text, long enough to count as an article. Next line\n\nTi.", 1: "", 2: "", 3: "plain <text", 4: "", 5: ""}


STORY = "<h1>Title</h1>" + "<p>A made-up sentence that is long enough for a story, and one more.</p>" * 8 + "<p>End.</p>"


@pytest.mark.parametrize("around", ["{}", "<div>{}</div>", "<div><div>{}</div></div>", "<main>{}</main>", "<div><article>{}</article></div>"])
def test_thin_parts_without_a_telling_name_are_left_out(around):
    notice, teaser = '<div class="x1">All rights reserved.</div>', '<div class="x2"><h3>More</h3><p>A teaser, <a href="/t">read on</a></p></div>'
    text = html_text.main_text(f"<html><head><title>T</title></head><body>{notice}{around.format(STORY)}{teaser}</body></html>")
    assert text.startswith("Title\n\nA made-up") and text.endswith("one more.\n\nEnd.")


@pytest.mark.parametrize("around", [
    '<div class="content has-sidebar">{}</div>', '<div class="no-sidebar">{}</div>', '<div class="category-social">{}</div>',
    "<form><nav>menu</nav><div>{}</div></form>", '<div class="sidebar"><article>{}</article></div>'])
def test_an_article_is_not_lost_by_the_names_around_it(around):
    comments = '<div class="comments">' + "<p>A made-up comment of a reader, longer than the story is.</p>" * 20 + "</div>"
    text = html_text.main_text(f'<html><body>{around.format(STORY)}<div class="site-footer">somebody</div></body></html>')
    assert text.startswith("Title\n\nA made-up") and text.endswith("one more.\n\nEnd.")
    assert "reader" not in html_text.main_text(f"<body><article>{STORY}</article>{comments}</body>")


def test_likeness_is_the_exact_share_of_common_pieces(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(3000)]
    rows = [(" ".join(words[:n]), " ".join(words[: n // 2] + words[2000 : 2000 + n // 2])) for n in (10, 300, 1900)]
    rows += [("a b", "a b"), (None, ""), ("", "x y"), ("q " * 50, None)]
    table = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    one, other = F.col("a"), F.col("b")
    found = table.select(fingerprints.likeness(one, other), fingerprints.fingerprint(one), fingerprints.fingerprint(other)).collect()
    for (a, b), (likeness, print_a, print_b) in zip(rows, found, strict=True):
        import pyarrow as pa

        from pairtext.llm.text_arrays import text_bytes

        pieces = [set(fingerprints.piece_digests(*text_bytes(pa.array([t], pa.string())))[1].tolist()) for t in (a, b)]
        total = len(pieces[0]) + len(pieces[1])
        assert likeness == pytest.approx(1 - len(pieces[0] ^ pieces[1]) / total if total else 1)
        assert (print_a == print_b) == (pieces[0] == pieces[1])
