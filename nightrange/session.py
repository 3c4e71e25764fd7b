"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "nightrange",
                  driver_memory: str = "8g") -> SparkSession:
    """A session tuned for the jobs here: UTC clock, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and stream state.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a private scratch folder, so tests run anywhere.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="nightrange-")
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the working folder for one run's output."""
    return f"{work_dir(spark)}/nightrange/{kind}/{uuid.uuid4().hex}"
