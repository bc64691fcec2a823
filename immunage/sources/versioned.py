"""A table kept as numbered versions, for merges that must survive a stop.

A merge reads the current version, combines it with new rows and writes the next version into
its own folder; the version becomes current only when its ``_SUCCESS`` marker exists.  A stop
part way leaves an unfinished folder that is ignored and written again by the retry, so no
row is lost or doubled and the reader never sees a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from immunage.sources.tables import is_complete, read_stage


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
                if is_complete(self.spark, f"{self.root}/{name}"):
                    found.append(int(name[1:]))
        return sorted(found)

    def current_version(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def read(self, max_version: int | None = None) -> DataFrame | None:
        """The current version (or the latest at most ``max_version``), None before any commit."""
        found = [v for v in self.versions() if max_version is None or v <= max_version]
        if not found:
            return None
        return read_stage(self.spark, self._version_path(found[-1]), self.schema)

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` (replacing an unfinished attempt at that version)."""
        path = self._version_path(version)
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        return read_stage(self.spark, path, self.schema)
