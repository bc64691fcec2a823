"""Readers for the raw Parquet tables and writers for stage tables."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from immunage.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the plan stays declarative.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its (possibly remote) file system."""
    jpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A checksum of path, size and time of every file below ``data_dir``; it changes when the data do."""
    jpath, fs = _hadoop_path(spark, data_dir)
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file (such as a schema) straight to the file system."""
    jpath, fs = _hadoop_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str:
    jpath, fs = _hadoop_path(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if a table at ``path`` was written to the end (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_stage(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a written stage with its known schema, columns in their original order."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path).select(*schema.fieldNames())
