"""Delimited text whose quoted fields may hold line breaks, read by many tasks for each file.

A line starts a record exactly if the quotes before it are even in number.  So the quotes of each file split are
counted first; with the count of the splits before it, a task knows whether its split begins inside a quoted text.
Only records that cross from one split to the next are put together afterwards, at most two parts for each split.
Quotes must stand around a field or be doubled within one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARTS = "file string, split long, text string, first boolean, begins boolean, ends boolean"


def _quotes(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records, and parts of those that begin or end in another split, from lines (file, split, inside, value)."""
    place, inside, started, held = None, False, False, []
    schema = pa.schema([("file", pa.string()), ("split", pa.int64()), ("text", pa.string()), ("first", pa.bool_()),
                        ("begins", pa.bool_()), ("ends", pa.bool_())])

    def part(ends: bool) -> dict:
        return {"file": place[0], "split": place[1], "text": "\n".join(held), "first": started and top, "begins": started, "ends": ends}

    for batch in batches:
        files, splits = batch.column(0), batch.column(1).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(splits) != 0) + 1).tolist()] if len(splits) else []
        # two files may follow one another at the same offset
        cuts = sorted({*cuts, *(i for i in range(1, len(splits)) if splits[i] == 0 and splits[i - 1] == 0 and files[i] != files[i - 1])})
        for begin, end in zip(cuts, [*cuts[1:], len(splits)]):
            rows = batch.slice(begin, end - begin)
            here, out = (rows.column(0)[0].as_py(), int(splits[begin])), []
            if here != place:
                if held:
                    out.append(part(False))
                place, inside, started, held = here, rows.column(2)[0].as_py(), False, []
                top = place[1] == 0  # the next record is the file's first
            lines = rows.column(3)
            after = (inside + np.cumsum(pc.count_substring(lines, '"').to_numpy())) % 2 == 1
            before = np.r_[inside, after[:-1]]
            alone = ~before & ~after
            if top and alone[0]:
                alone[0] = False
            for i in np.flatnonzero(~alone).tolist():
                started = started if before[i] else True
                held.append(lines[i].as_py())
                if not after[i]:
                    out.append(part(True))
                    started, held, top = False, [], False
            inside = bool(after[-1])
            whole = lines.filter(pa.array(alone))
            yes = pa.array(np.ones(len(whole), bool))
            yield pa.RecordBatch.from_arrays([pa.array([here[0]] * len(whole), pa.string()), pa.array(np.full(len(whole), here[1])), whole,
                                              pa.array(np.zeros(len(whole), bool)), yes, yes], schema=schema)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
    if held:
        yield pa.RecordBatch.from_pylist([part(False)], schema=schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``text`` of every record below ``path``, and whether it is the ``first`` of its file, in any order."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")
    splits = lines.groupBy("file", "split").agg((F.sum(_quotes(F.col("value"))) % 2).alias("odd"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    inside = splits.select("file", "split", (F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    # one row for each file split
    parts = lines.join(F.broadcast(inside), ["file", "split"]).select("file", "split", "inside", "value").mapInArrow(_join_lines, PARTS)
    whole = F.col("begins") & F.col("ends")
    number = F.count_if("begins").over(Window.partitionBy("file").orderBy("split", "begins"))
    crossing = parts.where(~whole).withColumn("record", number).groupBy("file", "record").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("split", "text"))), lambda p: p["text"]), "\n").alias("text"),
        F.max("first").alias("first"))
    return parts.where(whole).select("text", "first").unionByName(crossing.select("text", "first"))


def read_quoted(spark: SparkSession, path: str, sep: str, empty: str) -> DataFrame:
    """All columns as text, named by the header of the first file; ``empty`` stands for quoted empty texts."""
    ended = F.col("text").endswith("\r")  # lines end with a carriage return too
    records = read_records(spark, path).where("text not in ('', '\r')").select("first", F.when(
        ended, F.replace(F.regexp_replace("text", "\r$", ""), F.lit("\r\n"), F.lit("\n"))).otherwise(F.col("text")).alias("text"))
    names = (spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True)
             .csv(path).columns)  # looks at the first record only
    if not names:
        return spark.createDataFrame([], "none string").select()
    fields = ", ".join(f"c{i} string" for i in range(len(names)))
    parsed = records.where("not first").select(F.from_csv("text", fields, {"sep": sep, "escape": '"', "emptyValue": empty}).alias("r"))
    return parsed.select(*[F.col(f"r.c{i}").alias(name) for i, name in enumerate(names)])
