"""Where jobs keep their own output, state and checkpoints.

On a cluster every such path must be on shared storage, so it is taken from
the session's ``spark.checkpoint.dir``. Only a local-mode session without that
setting falls back to a folder of its own under the system temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job output, state and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        key = id(spark.sparkContext)
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="marquee-")
        return _LOCAL_FALLBACK[key]
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder: jobs write their state there"
    )


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the work folder for one run."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written as Parquet to a new shared folder and read
    back: later steps neither recompute them nor depend on executors that held
    them, and the planner knows their size."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the work folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_dir(spark)}/rdd-checkpoints")
    return sc.getCheckpointDir()


def local_path(path: str) -> str:
    """Path without a ``file:`` scheme, for local-only helpers such as Derby."""
    if path.startswith("file:"):
        path = path[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
