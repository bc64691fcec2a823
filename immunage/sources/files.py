"""Readers for raw text inputs and a writer for result tables.

* ``read_delimited``: CSV/TSV with a header, plain or gzipped, read as text and cast to a
  declared schema; NA tokens and unparseable values become NULL instead of failing the job.
* ``read_ordered_report``: a folder of sectioned report files read by column position, keeping
  each file's line order (a report is one small file, read whole).
* ``read_expression_matrix``: GCT expression text (two preamble lines, a ``Name`` header of
  sample ids, then one gene per line) turned into the block layout of the matrix jobs: one row
  per gene line with its values as text, plus a header table of sample positions.  Lines are
  numbered from a count of each file split, so no file is sorted.
* ``write_table``: a result written as CSV (or Parquet) with a header, replacing the old one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immunage.sources.quoted import read_quoted

NA_TOKENS = ("", "NA", "N/A", "nan", "NaN", "null", "NULL", "None")
#: What the CSV reader puts for a quoted empty text, so that it isn't taken for NULL.
EMPTY_TEXT = "\ue000"


def _csv_text(name: str) -> Column:
    """A text column as written in the file: NULL where nothing stands, empty where ``""`` does."""
    text = F.col(f"`{name}`")
    return F.when(text == EMPTY_TEXT, F.lit("")).otherwise(text)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   na_tokens: Sequence[str] = NA_TOKENS, multiline: bool = False) -> DataFrame:
    """Columns by header name, cast leniently to ``schema``; missing columns become NULL.

    Without ``na_tokens`` every text stays as it is, and a quoted empty text is not NULL.  With
    ``multiline`` quoted texts may hold line breaks; a large file is read by many tasks all the same.
    """
    raw = read_quoted(spark, path, sep, EMPTY_TEXT) if multiline else (
        spark.read.option("header", True).option("sep", sep).option("escape", '"').option("emptyValue", EMPTY_TEXT)
        .option("inferSchema", False).csv(path))
    cols = []
    for f in schema.fields:
        if f.name in raw.columns:
            text = _csv_text(f.name)
            clean = F.when(F.trim(text).isin(*na_tokens), F.lit(None).cast("string")).otherwise(text)
            if isinstance(f.dataType, T.StringType):
                cols.append(clean.alias(f.name))
            elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
                cols.append(F.try_to_timestamp(F.trim(clean)).cast(f.dataType).alias(f.name))
            elif isinstance(f.dataType, T.DateType):
                cols.append(F.try_to_timestamp(F.trim(clean)).cast("date").alias(f.name))
            else:
                cols.append(F.trim(clean).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


REPORT_COLUMNS = ("network_setting", "positive_text", "negative_text", "estimate_text", "age_group")


def read_ordered_report(spark: SparkSession, path: str, columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """``(report_id, line_no, <columns by position>)`` for every line of every report file.

    ``report_id`` is the file name without its extension; line 0 is the header line.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    # a file with quoted line breaks is never split, so its rows keep their order within one task
    raw = (spark.read.schema(schema).option("header", False).option("escape", '"').option("emptyValue", EMPTY_TEXT)
           .option("multiLine", True).csv(path))
    placed = raw.select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1).alias("report_id"),
        F.monotonically_increasing_id().alias("__pos"), *[_csv_text(c).alias(c) for c in columns])
    line = F.row_number().over(Window.partitionBy("report_id").orderBy("__pos")) - 1
    return placed.select("report_id", line.cast("bigint").alias("line_no"), *columns)


def read_expression_matrix(spark: SparkSession, path: str, sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """``(rows, header)`` in the block layout: rows ``(block_id, line_no, gene_id, gene_symbol,
    tpm array<string>)`` and header ``(block_id, position, sample_id)``; a block is one file, named
    by its path.

    ``line_no`` numbers the lines of each file from 0, so the first gene line is 3.  Tabs, line breaks
    and backslashes in names are written ``\\t``, ``\\n``, ``\\r`` and ``\\\\``.  Blank lines count but
    hold no gene.
    """
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("block_id"), F.col("_metadata.file_block_start").alias("__split"),
        F.monotonically_increasing_id().alias("__pos"), "value")
    # one row per file split: where it starts, and how many lines of the file come before it
    splits = text.groupBy("block_id", "__split").agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    before = Window.partitionBy("block_id").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__before", F.coalesce(F.sum("__lines").over(before), F.lit(0)))
    numbered = text.join(splits, ["block_id", "__split"]).withColumn(
        "line_no", F.col("__pos") - F.col("__first") + F.col("__before"))
    fields = F.split(F.col("value"), sep)
    header = (numbered.filter(F.col("line_no") == 2)
              .select("block_id", F.posexplode(F.slice(fields, 3, F.size(fields))).alias("position", "sample_id"))
              .select("block_id", F.col("position").cast("int").alias("position"),
                      _unescaped(F.col("sample_id")).alias("sample_id")))
    rows = numbered.filter((F.col("line_no") >= 3) & (F.col("value") != "")).select(
        "block_id", "line_no", _unescaped(F.get(fields, F.lit(0))).alias("gene_id"),
        _unescaped(F.get(fields, F.lit(1))).alias("gene_symbol"),
        F.slice(fields, 3, F.greatest(F.size(fields) - 2, F.lit(0))).alias("tpm"))
    return rows, header


def _unescaped(text: Column) -> Column:
    """``text`` with its escaped tabs, line breaks and backslashes as characters."""
    out = F.replace(text, F.lit("\\\\"), F.lit("\0"))
    for written, character in (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r"), ("\0", "\\")):
        out = F.replace(out, F.lit(written), F.lit(character))
    return out


def write_table(df: DataFrame, path: str, fmt: str = "csv", order_by: Sequence[str] = ()) -> None:
    """Write a result with a header, replacing the table previously written at ``path``.

    In CSV, NULL is nothing and an empty text is ``""``; outer spaces and quotes stay.
    """
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        (writer.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        writer.format(fmt).save(path)
