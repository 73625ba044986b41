"""Where jobs put stages, quarantines and other intermediate tables.

On a cluster this must be shared storage that every executor and the driver
see, so the root is taken from the session's ``spark.checkpoint.dir``
setting.  Only a local-mode session without that setting falls back to a
fresh local temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return str(root).rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        return str(spark.sparkContext.getCheckpointDir()).rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared directory for staging tables")


def new_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the scratch root (not created)."""
    return unique_child(f"{scratch_root(spark)}/tidemark", label)


def unique_child(parent: str, label: str) -> str:
    """A fresh, unique path below ``parent`` (not created).  Jobs given a
    location by their caller write below it, never over it."""
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
