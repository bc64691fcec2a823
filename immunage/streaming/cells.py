"""Streaming cell intake: running per-donor B cell, T cell and total counts as cells arrive.

Cells are de-duplicated by export position in the stream's state (copies of a row may arrive in
different micro-batches, or after a restart) and counted per donor by a streaming aggregation.
Both states live in the query's checkpoint, so a restarted query neither loses nor counts a cell
twice.  No watermark is set: a late row is never dropped.  The de-duplication state holds one
key per distinct cell, so the session should use the RocksDB state store (``build_session``
sets it).  Each micro-batch writes the complete current counts as the next version of the donor
table, so readers see the last finished version, never a part of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from immunage.plans.cells import B_CELL, T_CELL
from immunage.sources.schemas import CELL_OBS
from immunage.sources.versioned import VersionedTable
from immunage.streaming import batch_limit

DONOR_COUNT_SCHEMA = ("donor_id string, n_cells bigint, n_b_cells bigint, n_t_cells bigint, "
                      "bt_ratio double, last_ingested_at timestamp_ntz")


def donor_counts(cells: DataFrame) -> DataFrame:
    """Per donor over distinct cells: counts, B/T ratio and latest arrival (batch or stream)."""
    distinct = cells.dropDuplicates(["obs_pos"])
    counts = distinct.groupBy("donor_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.col("l1_label") == B_CELL).alias("n_b_cells"),
        F.count_if(F.col("l1_label") == T_CELL).alias("n_t_cells"),
        F.max("ingested_at").alias("last_ingested_at"))
    return counts


def _finish(counts: DataFrame) -> DataFrame:
    return counts.select(
        "donor_id", F.col("n_cells").cast("bigint").alias("n_cells"),
        F.col("n_b_cells").cast("bigint").alias("n_b_cells"), F.col("n_t_cells").cast("bigint").alias("n_t_cells"),
        (F.col("n_b_cells") / F.greatest(F.col("n_t_cells"), F.lit(1))).alias("bt_ratio"),
        "last_ingested_at")


def donor_table(spark: SparkSession, table_dir: str) -> VersionedTable:
    return VersionedTable(spark, table_dir, T.StructType.fromDDL(DONOR_COUNT_SCHEMA))


def start_donor_count_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                             files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the intake of cell files landing in ``source_dir``.

    A micro-batch takes what has landed, up to ``BATCH_BYTES`` or ``files_per_batch`` files: each one opens and
    saves the whole state, so many small ones take long.

    Every micro-batch adds a version of the complete donor table under ``table_dir``; a batch that is
    replayed after a restart writes its version only if it is missing or unfinished.  Progress and
    state are kept in ``checkpoint_dir``.
    """
    stream = spark.readStream.schema(CELL_OBS).options(**batch_limit(files_per_batch)).parquet(source_dir)

    def write_table(batch: DataFrame, batch_id: int) -> None:
        table = donor_table(spark, table_dir)
        if batch_id + 1 not in table.versions():
            table.commit(_finish(batch), batch_id + 1)

    writer = (donor_counts(stream).writeStream.outputMode("complete")
              .foreachBatch(write_table).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_donor_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The last finished version; None before the first."""
    return donor_table(spark, table_dir).read()
