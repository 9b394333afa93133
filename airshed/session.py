"""Session settings and the shared working folder.

Jobs that write tables (feature store, quarantine, CSV exports, saved models)
write below the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
It is read from the session; only a local session without one gets a fresh
folder of its own, which is how tests run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin UTC and adaptive execution; every day boundary here is a UTC day."""
    for key, value in _SESSION_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.sparkContext.master.startswith("local"):
        # One machine lists a date-partitioned table faster than a listing job can.
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "4096")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set to a fresh local one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for it"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-ckpt-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder path, unique to this call, below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "airshed", f"{name}-{uuid.uuid4().hex[:12]}")


def materialise(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and returns its copy in the reliable checkpoint folder.

    The rows are cached first, so writing the checkpoint reads the cache
    instead of running the plan a second time.
    """
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out
