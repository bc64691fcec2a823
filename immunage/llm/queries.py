"""The corpus operators applied to the tables of a folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunage.llm import (
    bpe, exact_dedup, grid_join, language, mixing, pseudonyms, resampling, secrets, sharding, simhash, toxicity,
)
from immunage.llm.common import read_corpus_table
from immunage.sources.stages import StageStore


def _fold(id_col: str, folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the document of the same text that stays, and the size of its group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    found = exact_dedup.exact_copies(StageStore.fresh(spark, "exact_copies"), docs)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its predicted language.  A quarter of the documents is held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold("doc_id", 4) == 2
    prototypes = language.learn_prototypes(docs.where(~held_out))
    return language.identify_languages(docs, prototypes).select(
        F.col("id").alias("doc_id"), (_fold("id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of its tokens, and checksums of their ids, places and the text decoded from them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    # written between the two, so that encoders and decoders don't share an executor's memory
    encoded = StageStore.fresh(spark, "tokens").stage("encoded", lambda: bpe.with_tokens(
        spark, docs.select("doc_id", "text")).select(
        "doc_id", "tokens.n_tokens", "tokens.ids", F.sha2("tokens.spans", 256).alias("spans_sha256")))
    return bpe.decode_ids(spark, encoded).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "spans_sha256")


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its chance in a mixture with flattened source, language and topic shares, and the draw."""
    docs = read_corpus_table(spark, data_dir, "documents")
    drawn = mixing.mixture_by_topic(StageStore.fresh(spark, "mixture"), docs)
    return drawn.select(F.col("id").alias("doc_id"), "source", "lang", "topic", "chance", "drawn")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id of its group of near-duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    found = simhash.near_copies(StageStore.fresh(spark, "near_copies"), docs)
    return found.select(F.col("id").alias("doc_id"), "fingerprint", "component_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity score and passages.  A fifth of the documents is held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").where(_fold("doc_id", 5) != 0)
    model = toxicity.fit_toxicity(StageStore.fresh(spark, "toxicity"), docs,
                                  labels.select(F.col("doc_id").alias("id"), "toxic"))
    return toxicity.score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), (_fold("id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts and spans of its secrets, and how many only one source holds, in a few documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    found = secrets.scan_secrets(StageStore.fresh(spark, "secrets"), docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
        F.sha2(secrets.span_text(F.col("base")), 256).alias("base_sha256"),
        secrets.span_text(F.col("secrets")).alias("spans"), F.col("live").alias("n_live"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: one of 16 shards with equal row counts, and its place there."""
    docs = read_corpus_table(spark, data_dir, "documents")
    dealt = sharding.deal_documents(StageStore.fresh(spark, "shards"), docs)
    return dealt.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: how many vectors of its label have a cosine of 0.98 or more with it, and its group."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return grid_join.near_vectors(StageStore.fresh(spark, "near_vectors"), vectors).withColumnRenamed("id", "vec_id")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text with pseudonyms for personal data, and where they stand.

    The key comes from the session's ``spark.immunage.pseudonymKey``; without it the pseudonyms are
    repeatable by anyone who has this code.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    key = spark.conf.get("spark.immunage.pseudonymKey", "immunage")
    return pseudonyms.replace_personal_data(docs, key).select(
        F.col("id").alias("doc_id"), "text", F.size("found").alias("n_found"), "found")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its likeness to the benchmark's texts, and its rank if it is among the 5 % drawn by it."""
    docs, target = (read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return resampling.resample(StageStore.fresh(spark, "resampling"), docs, target).select(
        F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
