"""Where jobs put tables they build and intermediate results.

On a cluster the shared folder is ``spark.checkpoint.dir``, which the cluster sets. Only in
a local session without that setting do we create our own folder, so tests can run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set for local sessions if unset)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="creditmart-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/creditmart/{name}-{uuid.uuid4().hex[:12]}"
