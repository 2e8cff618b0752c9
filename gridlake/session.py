"""Session helpers: where jobs keep the tables they write.

Stored tables, staging copies and stream checkpoints live under the shared folder
the cluster names in ``spark.checkpoint.dir``. Only a local-mode session, whose
executors are this process, gets a private folder where that is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new private one only in local mode without the setting."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridlake-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, for a warehouse or a job's stored output."""
    return f"{checkpoint_root(spark)}/gridlake/{name}-{uuid.uuid4().hex[:12]}"
