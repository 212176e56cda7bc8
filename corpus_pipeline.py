"""From raw documents to token ids: filter, remove near duplicates, mix and encode.

Each stage takes the documents that the one before it kept and returns the same columns; the
last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairtext.llm import byte_pairs, jaccard_join, kneser_ney, mixing, queries, toxicity
from pairtext.session import stage
from pairtext.sources.tables import read_table


def _keep(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows of `docs` whose id, which may be null, is among the decisions."""
    ids = decisions.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose perplexity is within that of the texts labelled good."""
    trusted = read_table(spark, root, "labels").where("quality = 1")
    return _keep(docs, kneser_ney.score_quality(docs, trusted).where("keep"))


def drop_toxic_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    machine = toxicity.learn(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity.toxicity(docs, machine, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group whose 5-word shingles are 0.8 similar."""
    groups = jaccard_join.similar_documents(docs, width=5, threshold=(8, 10))
    firsts = groups.where("component_id is null or component_id = doc_id")
    return _keep(docs, firsts)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents by the target weights of their sources, repeated where they are read twice."""
    return mixing.mix(docs, queries.source_tree(), queries.MIXTURE, mixing.word_count(F.col("text"))).drop("epoch")


def encode_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return byte_pairs.encode_documents(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_text),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of a folder; each result is written before the next stage."""
    docs = read_table(spark, root, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, root), "corpus", name.replace(" ", "-"))
    return docs
