"""Exact de-duplication of texts by a tree merge of sorted digest runs.

Every input partition turns its texts into a run of digests.  Runs are merged in rounds: in each
round a run hands every digest to the partner responsible for the next digit of the digest's
number, and the partner merges what it receives from ``fanout`` runs, keeping for every digest the
best row seen so far and the number of rows.  After the last round each digest lies in one place.
All steps are DataFrame aggregations: Spark combines equal digests before each exchange, so a text
that fills a third of the corpus adds one row per task, and only digests, never texts, are moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunage.llm.common import keep_rows, row_key
from immunage.sources.stages import StageStore

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def digest_runs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One narrow row per document: id, digest and length of the normalised text, length of the
    original text, and the number of the partition (run) that it lies in."""
    text = F.col(text_col)
    plain = normalised(text)
    return docs.select(
        F.col(id_col).alias("id"), row_key(F.col(id_col), text).alias("key"), F.sha2(plain, 256).alias("digest"),
        F.length(plain).alias("plain_chars"), F.coalesce(F.length(text), F.lit(0)).alias("chars"),
        F.spark_partition_id().cast("long").alias("run"))


def merge_runs(runs: DataFrame, fanout: int = 16, rounds: int = 2) -> DataFrame:
    """One row per distinct text: its digest, the row that stays and the number of rows.

    A digest is verified by the length of its text at every level: rows merge only if both agree.
    The row with the longest original text stays, then the smallest id (null ids last).
    """
    places = fanout ** rounds
    home = F.pmod(F.xxhash64("digest"), F.lit(places))
    level = runs.select("digest", "plain_chars", F.pmod("run", F.lit(places)).alias("run"), home.alias("home"),
                        F.struct("chars", F.col("id").isNotNull().alias("known"), (-F.col("id")).alias("minus_id"))
                        .alias("best"), F.lit(1).cast("long").alias("rows"))
    for turn in range(1, rounds + 1):
        step = fanout ** turn
        partner = F.col("run") - F.pmod("run", F.lit(step)) + F.pmod("home", F.lit(step))
        level = level.withColumn("run", partner).groupBy("run", "home", "digest", "plain_chars").agg(
            F.max("best").alias("best"), F.sum("rows").alias("rows"))
    return level.select("digest", "plain_chars", (-F.col("best.minus_id")).alias("keep_id"),
                        F.col("best.chars").alias("keep_chars"), F.col("rows").alias("group_size"))


def exact_copies(store: StageStore, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 fanout: int = 16, rounds: int = 2) -> DataFrame:
    """For every document, the document of the same text that stays.

    Texts are equal when identical after deleting ASCII white space; null counts as empty.
    Returns ``id``, ``keep_id``, ``group_size`` (long), ``kept`` (boolean), ``text_sha256`` of the
    normalised text and ``key`` (see ``row_key``), one row per input row; an empty table gives an
    empty one.  Rows that repeat an id and its text all carry ``kept``; ``drop_copies`` keeps one.
    Ids are numbers; columns of other names are ignored.
    """
    runs = store.stage("digest_runs", lambda: digest_runs(docs, id_col, text_col))
    merged = store.stage("merged_runs", lambda: merge_runs(runs, fanout, rounds).where("group_size > 1"))
    alone = F.col("group_size").isNull()
    return runs.join(merged, ["digest", "plain_chars"], "left").select(
        "id", F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars")))).alias("kept"),
        F.col("digest").alias("text_sha256"), "key")


def drop_copies(store: StageStore, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, its columns unchanged."""
    return keep_rows(store, docs, exact_copies(store, docs, id_col, text_col), id_col, text_col)
