"""Session construction and the shared folder that stage tables and checkpoints live in."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "immunage",
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and a UTC clock.

    On a cluster pass ``master=None`` and let spark-submit decide; the cluster's number of shuffle
    partitions then stays as it is unless ``shuffle_partitions`` is given.  With a master it is 8.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # streaming de-duplication keeps one key per distinct row; RocksDB keeps it off-heap
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions or master:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def stage_root(spark: SparkSession) -> str:
    """Folder for stage tables, stream checkpoints and report exports.

    It is the cluster's ``spark.checkpoint.dir`` (a shared file system), so written stages
    survive the loss of any executor.  Where it is unset they go to a folder in the warehouse, which all
    machines of a cluster share too.
    """
    root = checkpoint_dir(spark) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_immunage_stages"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the stage root for one run of ``job``."""
    return f"{stage_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
