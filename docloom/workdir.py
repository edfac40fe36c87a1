"""Shared working folders for jobs that write (exports, generations, progress).

Jobs write below the folder the cluster names in ``spark.checkpoint.dir``, which
is shared storage on a cluster. Only when it is unset, in a local session, a
fresh folder is created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="docloom-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of one job, below the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/docloom/{purpose}/{uuid.uuid4().hex}"
