"""Session helpers: the shared scratch folder and run-unique sub-folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a fresh private folder; a cluster session
    without one is an error, since a machine-local folder would not be seen
    by the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="tradelens-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder path under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_dir(path: str) -> str:
    p = local_path(path)
    os.makedirs(p, exist_ok=True)
    return p
