"""Session helpers: a local session for the command line and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "wattline", cores: str = "*") -> SparkSession:
    """A local session for running the jobs on one machine."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A session on one machine that names none gets a temporary folder of its own.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and context.master.startswith("local") and "cluster" not in context.master:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="wattline-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "work tables and stream state are written under it"
        )
    return root.rstrip("/")


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run under the checkpoint root."""
    return "/".join([checkpoint_root(spark), "wattline", *parts, uuid.uuid4().hex])
