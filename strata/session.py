"""Where a job keeps its tables and checkpoints.

Durable state (streaming checkpoints, layer tables, snapshot versions) must
live in storage every executor can reach. The cluster names that place in
``spark.checkpoint.dir``; this module reads it from the session. Only on a
local master with the setting absent (tests, laptops) does it create a folder
of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises on a cluster where ``spark.checkpoint.dir`` is unset, since a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
            root = tempfile.mkdtemp(prefix="strata-checkpoints-")
            sc.setCheckpointDir(root)
            spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"
