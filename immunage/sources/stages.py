"""Stage tables of one run: write once, read back, resume after a stop.

Every job writes its intermediate tables into a run folder on the shared stage root.  Within a
run each stage is computed once and later stages start from its files, which cuts lineage and
lets a restarted run skip finished stages.  A stage is finished when its ``_SUCCESS`` marker
exists; an unfinished stage of the same run is replaced when it is written again.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from immunage.session import new_run_dir, stage_root
from immunage.sources.tables import input_state, is_complete, read_small_text, read_stage, write_small_text


class StageStore:
    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self._schemas: dict[str, object] = {}
        self.written: list[str] = []
        self.reused: list[str] = []

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> StageStore:
        """A store in a new run folder, so no other run's files are touched."""
        return cls(spark, new_run_dir(spark, job))

    @classmethod
    def named(cls, spark: SparkSession, job: str, run_name: str, data_dir: str) -> StageStore:
        """A store for a named run over the files of ``data_dir``.

        Starting the run again resumes from its finished stages as long as those files are the same;
        changed or other input gets stages of its own.
        """
        return cls(spark, f"{stage_root(spark)}/{job}/{run_name}/{input_state(spark, data_dir)}")

    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def done(self, name: str) -> bool:
        return is_complete(self.spark, self.path(name))

    def stage(self, name: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = (),
              fmt: str = "parquet") -> DataFrame:
        """The stage ``name`` of this run: read if finished, else built, written and read back."""
        path = self.path(name)
        if name in self._schemas or self.done(name):
            schema = self._schemas.get(name)
            if schema is None:
                schema = T.StructType.fromJson(json.loads(read_small_text(self.spark, f"{path}.schema.json")))
                self._schemas[name] = schema
            self.reused.append(name)
            return read_stage(self.spark, path, schema, fmt)
        df = build()
        writer = df.write.mode("overwrite").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if fmt == "csv":
            writer = writer.option("header", True)
        write_small_text(self.spark, f"{path}.schema.json", df.schema.json())
        writer.save(path)
        self._schemas[name] = df.schema
        self.written.append(name)
        return read_stage(self.spark, path, df.schema, fmt)


def store_for(spark: SparkSession, job: str, store: StageStore | None) -> StageStore:
    return store if store is not None else StageStore.fresh(spark, job)
