"""Session-level helpers: where jobs write their lake, and run-scoped folders.

Jobs that write layers (Silver, Gold, Bronze files, checkpoints) put them under
the shared folder the cluster names in `spark.checkpoint.dir`, so every
executor sees them and a lost executor's work can be recomputed from storage.
Only a local-mode session without that setting gets a private temporary
folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written layers, from the session's checkpoint setting."""
    root = spark.conf.get(_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{_CONF} must name a shared folder when running on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bondlake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/bondlake/{job}/{uuid.uuid4().hex}"
