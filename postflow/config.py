"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Hour keys are calendar parts of UTC instants, so the session zone must be
    UTC.  Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time; it is on by default and kept on here.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints, warehouses and job outputs.

    It is the session's checkpoint directory (``spark.checkpoint.dir``), which
    a cluster points at shared storage.  Only a local session without one gets
    a fresh temporary folder; a cluster session without one is an error,
    because executors could not see a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postflow-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder below :func:`shared_root` for one job run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
