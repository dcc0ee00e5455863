"""Shared working folder for stored tables, stream checkpoints and quarantines.

Jobs that write keep their output under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage every executor can reach. Each
run takes a fresh sub-folder, so no run ever has to clear another run's files.

A session in local mode (one machine) that names no folder gets a private temporary
one; on a cluster the setting is required, since a machine-local folder would not be
visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def workspace_root(spark: SparkSession) -> str:
    """The shared folder configured for this session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared workspace for one run of one job."""
    return f"{workspace_root(spark)}/shelfwise/{purpose}-{uuid.uuid4().hex[:12]}"
