"""Spark session and shared-storage helpers."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar dates, adaptive execution for
# runtime re-planning (partition coalescing, skew splitting, broadcast
# conversion from measured sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quartier", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``, the folder a cluster names for all
    executors. Only a local session without that setting gets a fresh
    temporary folder of its own, which is then registered as its
    checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every "
            "executor can reach")
    folder = tempfile.mkdtemp(prefix="quartier-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for a job's output under the shared folder.

    The same job over the same inputs always gets the same folder, so a
    rerun after a stop overwrites or resumes the earlier attempt instead of
    leaving a second copy.
    """
    digest = hashlib.sha1("|".join(os.path.abspath(i) if "://" not in i else i
                                   for i in inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/quartier/{job}/{digest}"


def materialize(df):
    """Write a small intermediate result to the shared folder and cut its lineage.

    Used for reductions (daily counts, zone counts) that several parts of a
    plan read: each later use scans the checkpoint instead of recomputing
    the reduction from the large input, and the checkpoint survives the
    loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    # Writing a checkpoint is a second job over the same data; caching first
    # keeps that job from computing the reduction again.
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
