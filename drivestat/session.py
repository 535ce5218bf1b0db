"""Where jobs keep intermediate tables.

Jobs that write tables between steps (to cut lineage, or because the step is
itself a stored table) put them under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. On a local session without that setting a private
folder is made and registered as the checkpoint folder; on a cluster the
setting is required, since a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, made on local sessions when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="drivestat-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the checkpoint folder.

    Each call gives a fresh name, so runs never overwrite each other; the
    folders are left in place for the lazy reads that follow.
    """
    root = checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
