"""Session and workspace helpers.

Jobs that persist tables or streaming checkpoints write below a workspace
folder.  On a cluster that folder is the shared one named by
``spark.checkpoint.dir``; only when the setting is absent (a laptop or a test)
is a private folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = "local[*]", app_name: str = "touchline", **conf: str) -> SparkSession:
    """A session configured for the jobs: UTC, AQE with skew-join splitting,
    RocksDB streaming state (kept on local disk, not in the JVM heap), Spark UI off.

    ``master=None`` leaves the master to ``spark-submit`` (cluster runs).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registering a private one if unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    private = tempfile.mkdtemp(prefix="touchline-checkpoints-")
    sc.setCheckpointDir(private)
    return private


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    path = f"{checkpoint_root(spark)}/touchline/{name}-{uuid.uuid4().hex[:12]}"
    return path
