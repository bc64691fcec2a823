"""Streaming surveillance intake: published and revised weekly reports merged as they arrive.

Each micro-batch is merged into the latest-version table (a stored row is replaced only by a
later ``report_ts``; older or repeated rows change nothing), and the weekly totals of its countries
are computed anew from the merged rows, so a revision replaces the counts it revises instead of adding to
them.  Both tables are partitioned by country, and only the countries in a batch are read and overwritten.
Merging a batch twice gives the same rows as merging it once, so a batch that was stopped anywhere is
put right when the restarted query replays it.  No watermark: weeks arriving more than a year late still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from immunage.plans.surveillance import merge_latest, weekly_totals
from immunage.sources.schemas import FLU_REPORTS
from immunage.sources.tables import path_exists
from immunage.streaming import batch_limit


def totals_schema() -> T.StructType:
    return T.StructType([
        T.StructField("country_code", T.StringType()), T.StructField("week_date", T.DateType()),
        T.StructField("ah3", T.LongType()), T.StructField("spec_processed_nb", T.LongType()),
        T.StructField("n_sources", T.LongType()),
    ])


def read_country_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A table partitioned by country; None before its first rows."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def overwrite_countries(rows: DataFrame, path: str) -> None:
    """Replace the countries that are in ``rows`` and leave all others as they are."""
    (rows.repartition("country_code").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("country_code").parquet(path))


def merge_batch(spark: SparkSession, batch: DataFrame, table_root: str) -> None:
    """Merge one micro-batch into the latest-version and weekly-total tables."""
    latest, totals = f"{table_root}/latest", f"{table_root}/weekly_totals"
    batch = batch.select(*FLU_REPORTS.fieldNames()).persist()
    try:
        countries = [r[0] for r in batch.select("country_code").distinct().collect()]
        if not countries:
            return
        touched = F.col("country_code").isin(countries)
        stored = read_country_table(spark, latest, FLU_REPORTS)
        overwrite_countries(merge_latest(None if stored is None else stored.where(touched), batch), latest)
        overwrite_countries(weekly_totals(read_country_table(spark, latest, FLU_REPORTS).where(touched)), totals)
    finally:
        batch.unpersist()


def start_surveillance_stream(spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str,
                              files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the intake of report files landing in ``source_dir`` into tables under ``table_root``.

    A micro-batch takes what has landed, up to ``BATCH_BYTES`` or ``files_per_batch`` files.
    """
    stream = spark.readStream.schema(FLU_REPORTS).options(**batch_limit(files_per_batch)).parquet(source_dir)
    writer = (stream.writeStream.foreachBatch(lambda df, _: merge_batch(spark, df, table_root))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_latest(spark: SparkSession, table_root: str) -> DataFrame | None:
    return read_country_table(spark, f"{table_root}/latest", FLU_REPORTS)


def read_totals(spark: SparkSession, table_root: str) -> DataFrame | None:
    return read_country_table(spark, f"{table_root}/weekly_totals", totals_schema())
