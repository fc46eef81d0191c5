"""Where a job keeps the tables it writes.

Staged tables, published versions, run logs and stream checkpoints must live in
a folder every executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``; the library only invents one when the setting is
absent on a local session (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide working folder, taken from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="gatehouse-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one job run."""
    return f"{shared_root(spark)}/gatehouse/{label}-{uuid.uuid4().hex[:12]}"
