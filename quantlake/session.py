"""Session construction and shared working folders."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "quantlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Times are computed as UTC instants, adaptive execution is on so that
    shuffle partition counts, join strategies and skewed partitions are
    re-planned at run time, and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, or else the one set on the context."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/quantlake/{name}/{uuid.uuid4().hex}"


def checkpointed(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """``frame`` computed once into the shared checkpoint folder, with its lineage cut.

    Later readers do not recompute it, and a lost executor reads the stored copy again
    instead of the raw tables.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return frame.checkpoint(eager=True)


def run_table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A few rows on runs, in one partition and without a Python worker. ``version`` is given in microseconds."""
    columns = {n: list(c) for n, c in zip(names, zip(*rows, strict=True), strict=True)}
    return spark.createDataFrame(pa.table(columns)).withColumn("version", F.timestamp_micros("version")).coalesce(1)
