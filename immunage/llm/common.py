"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunage.sources.stages import StageStore

#: Row keys, of some 50 bytes each, that are broadcast at most.
SHARED_KEYS = 1_000_000
#: Bytes of a row group in Parquet files of long rows.
ROW_GROUP = 8 * 2 ** 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_small_batches(df: DataFrame, rows: int = 500) -> DataFrame:
    """The same rows, of which readers and Python workers hold at most ``rows`` at once.

    An executor holds a whole batch, with all columns, until it has been worked on, and a whole row group of a Parquet
    file while it reads or writes it; long texts and their tokens take much of its memory then.  The result belongs to a
    session of its own with the settings of the given one, which stays as it is: write it, rather than register it
    as a view.  Parquet files written from it have row groups of at most ``ROW_GROUP`` bytes.
    """
    given = df.sparkSession
    session = given.newSession()
    for key, value in given.conf.getAll.items():
        if given.conf.isModifiable(key):
            session.conf.set(key, value)
    for setting in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"):
        most = int(given.conf.get(setting))
        session.conf.set(setting, str(min(rows, most) if most > 0 else rows))
    session.conf.set("parquet.block.size", str(ROW_GROUP))
    # a table belongs to the session of the first part of a union, which is empty here
    none = session.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema]).where("false")
    return none.union(df)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_slices(column: pa.Array, rows: int = 256) -> Iterator[list[str]]:
    """The texts of an Arrow column, a few rows at a time; null texts come as empty ones."""
    for start in range(0, len(column), rows):
        yield [text or "" for text in column.slice(start, rows).to_pylist()]


def row_key(id_col: Column, text: Column) -> Column:
    """A string that only rows of equal id and equal text share; null ids and texts have their own."""
    return F.concat_ws(":", F.coalesce(id_col.cast("string"), F.lit("none")), F.hex(F.xxhash64(text)),
                       F.coalesce(F.length(text), F.lit(-1)))


def keep_rows(store: StageStore, docs: DataFrame, judged: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps (columns ``key``, see ``row_key``, and ``kept``), repeated rows once.

    Only the keys of dropped and repeated rows are looked up.  Up to ``SHARED_KEYS`` of them are broadcast, so that
    the texts stay where they are; a second look at ``docs`` picks one of each repeated row.
    """
    key = free_name(docs, "row_key")
    marked = store.stage("marked_rows", lambda: judged.groupBy("key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1").select(
        F.col("key").alias(key), "kept"))
    if marked.count() <= SHARED_KEYS:
        marked = F.broadcast(marked)
    keyed = docs.withColumn(key, row_key(F.col(id_col), F.col(text_col)))
    once = keyed.join(marked.select(key), key, "left_anti")
    repeated = keyed.join(marked.where("kept").select(key), key, "left_semi").dropDuplicates([key])
    return once.unionByName(repeated).select(*docs.columns)
