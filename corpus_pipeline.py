"""Prepares a table of documents for training: removes toxic texts and copies, mixes and tokenises.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data folder) and returns what the next one
works on; ``run`` writes every result to the stage folder and reads it back, so a lost executor costs
part of one stage.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunage.llm import bpe, exact_dedup, mixing, simhash, toxicity
from immunage.llm.common import in_small_batches, read_corpus_table
from immunage.sources.stages import StageStore


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, doesn't reject."""
    labels = read_corpus_table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), "toxic")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(StageStore.fresh(spark, "toxicity"), docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_copies(StageStore.fresh(spark, "exact_copies"), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return simhash.drop_near_copies(StageStore.fresh(spark, "near_copies"), docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that shares of sources, languages and topics are flatter."""
    return mixing.keep_mixture(StageStore.fresh(spark, "mixture"), docs)


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document with the characters they cover, and whether decoding them gives its text again."""
    # written between the two, so that encoders and decoders don't share an executor's memory
    encoded = StageStore.fresh(spark, "tokens").stage("encoded", lambda: bpe.with_tokens(
        spark, in_small_batches(docs).select("doc_id", "source", "lang", "text", F.sha2(
            F.coalesce("text", F.lit("")), 256).alias("text_sha256"))).select("doc_id", "source", "lang", "text_sha256", "tokens.*"))
    return bpe.decode_ids(spark, in_small_batches(encoded)).select(
        "doc_id", "source", "lang", "n_tokens", "ids", "spans", (F.sha2("decoded", 256) == F.col("text_sha256")).alias("exact"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixture", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    store = StageStore.fresh(spark, "corpus_pipeline")
    docs = read_corpus_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        docs = store.stage(f"{number}-{name.replace(' ', '-')}", lambda docs=docs, stage=stage: stage(spark, docs, data_dir))
    return docs
