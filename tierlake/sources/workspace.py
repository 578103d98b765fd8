"""Where jobs put the tables they write when the caller names no path.

Output goes under the session's checkpoint folder (`spark.checkpoint.dir`),
the shared folder a cluster names for checkpoints, so every executor can
read it back. Only a session that sets none, such as a local test session,
gets a fresh folder of its own, which then also serves as its checkpoint
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. Where none is set, a session on one
    machine gets a new local folder, and one on a cluster an error."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured is None and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="tierlake-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_area(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job, under shared_root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write df to the shared work folder and read it back, so that later
    steps neither recompute it nor depend on an executor that may be lost."""
    path = new_area(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
