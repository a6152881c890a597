"""Session helpers: shared checkpoint folder and default lake location."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder used to cut lineage.

    The cluster names it in ``spark.checkpoint.dir``. When neither that
    setting nor the context's checkpoint directory is set and Spark runs in
    local mode, a fresh folder under the system temp directory is used; on a
    cluster a missing setting is an error, since executors must share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="shelfcast-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def default_lake_root(spark: SparkSession, raw_root: str) -> str:
    """Lake folder for outputs of a run over ``raw_root``.

    It lies in the shared checkpoint folder and depends only on the input
    location, so a rerun over the same inputs replaces the same outputs.
    """
    key = hashlib.sha1(raw_root.rstrip("/").encode()).hexdigest()[:16]
    base = checkpoint_dir(spark).rstrip("/")
    # The context adds a per-application subfolder; the lake sits beside it.
    parent = base.rsplit("/", 1)[0] if "/" in base else base
    return f"{parent}/shelfcast-lake/{key}"


def scratch_table_path(spark: SparkSession, label: str) -> str:
    """A new folder in the shared checkpoint area for one intermediate table."""
    import uuid

    parent = checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
    return f"{parent}/shelfcast-tables/{label}-{uuid.uuid4().hex}"
