"""Spark session helpers shared by jobs and command-line entry points."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: timestamps are zone-less, so the session zone
# is pinned; adaptive execution re-plans joins and coalesces small partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "plushmetrics", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the shop jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Jobs that cut lineage or keep state write below this folder, never to a
    machine-local temporary directory.  The folder comes from the session's
    ``spark.checkpoint.dir`` setting (or the context's checkpoint directory).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/plushmetrics/{purpose}-{uuid.uuid4().hex[:12]}"
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return path
