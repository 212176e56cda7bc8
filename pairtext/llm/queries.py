"""The corpus operators applied to the tables of a data folder, each over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairtext.llm import alignment, byte_pairs, circulant_minhash, collocations, html_text, jaccard_join, kneser_ney, language_id, mixing, neighbours, token_counts, toxicity
from pairtext.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose 3-word shingles have a Jaccard similarity of 0.9 or more."""
    return jaccard_join.similar_documents(read_table(spark, root, "documents"), width=3, threshold=(9, 10))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document by the 50k byte-pair ranks, decoded again, as digests."""
    return byte_pairs.encode_documents(
        read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), keep_ids=False)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document and whether it is over a context of 512 tokens."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def fold(folds: int):
    """Number from 0 below `folds` that a document's id always gets."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of the texts labelled good, and whether to keep it."""
    trusted = read_table(spark, root, "labels").where("quality = 1")
    return kneser_ney.score_quality(read_table(spark, root, "documents"), trusted)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model of four fifths of the labels; the rest is held out."""
    docs = read_table(spark, root, "documents")
    machine = toxicity.learn(docs, read_table(spark, root, "labels").where(fold(5) != 0))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), toxicity.toxicity(docs, machine, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by a model of two thirds of the documents; the rest is held out."""
    docs = read_table(spark, root, "documents")
    network = language_id.learn(docs.where(fold(3) != 1))
    found = docs.select("doc_id", (fold(3) == 1).alias("held_out"), language_id.language(docs, network, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


# Target weights by domain, language and source. None stands for each name that is not listed, so
# that unknown domains and languages take little from the listed ones; other sources have weight 1.
MIXTURE = ({"web": 0.65, "reference": 0.35, None: 0.01}, {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14, None: 0.01}, {"src0": 9.0})


def source_tree() -> dict:
    """Where a document stands in the tree of sources. Sources numbered below 10 are crawled from the web."""
    number = F.regexp_extract("source", r"(\d+)$", 1).try_cast("int")
    domain = F.when(number < 10, "web").when(number >= 10, "reference")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents to read, with the epoch, so that domains, languages and sources meet their weights."""
    docs = read_table(spark, root, "documents")
    docs = docs.select("doc_id", *[place.alias(level) for level, place in source_tree().items()], mixing.word_count(F.col("text")).alias("n_tokens"))
    levels = {level: F.col(level) for level in source_tree()}
    return mixing.mix(docs, levels, MIXTURE, F.col("n_tokens"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep of each group whose 3-word shingles have a Jaccard similarity of 0.85 or more."""
    return circulant_minhash.near_duplicates(read_table(spark, root, "documents"), width=3, threshold=(85, 100))


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations.collocations(read_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up on every document."""
    return alignment.align_tokenizers(
        read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
