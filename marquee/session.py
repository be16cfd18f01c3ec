"""Where jobs keep intermediate and output tables.

Jobs that write (stores, checkpoints, stream state) place their folders
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. On a
cluster that setting must point at shared storage. Only a local-mode session
without the setting gets a fresh private folder, so tests and single-machine
runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if a local session has none."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage that every executor can reach")
    path = tempfile.mkdtemp(prefix="marquee-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


#: Run folders that this process made; only what lies in them may be removed.
_made: set[str] = set()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    path = os.path.join(base, "marquee-runs", f"{job}-{uuid.uuid4().hex[:12]}")
    _made.add(path)
    return path


def remove_made(spark: SparkSession, path: str) -> bool:
    """Remove a folder inside a run folder that this process made; any other is left alone.

    Returns whether the folder was removed.
    """
    if ".." in path.split("/") or not any(path.startswith(run + "/") for run in _made):
        return False
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True))
