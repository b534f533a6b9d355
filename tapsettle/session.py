"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job expects: exact decimals with ANSI overflow checks,
#: UTC so that ``timestamp_ntz`` casts never shift, and adaptive execution
#: to size shuffles and split skewed join partitions at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to a running session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written stages.

    It is the folder the cluster names in ``spark.checkpoint.dir``; every
    executor must see it, so on a cluster a machine-local folder is never
    assumed. Only a local-mode session without the setting gets a fresh
    scratch folder of its own.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set: name a folder every executor can reach"
                )
            # One machine runs every task in local mode, so a scratch folder
            # of this run is shared by all of them.
            configured = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(configured)
        found = sc.getCheckpointDir()
    return found


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder for one run under the shared work dir."""
    base = shared_work_dir(spark)
    return os.path.join(base, "tapsettle", f"{purpose}-{uuid.uuid4().hex}")
