"""Session helpers: where jobs keep the folders they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs write their intermediate and output folders below it, because every
    executor can reach it and it outlives any one executor.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the driver and all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of a job; nothing is created yet."""
    return f"{shared_dir(spark)}/claimscope/{name}-{uuid.uuid4().hex[:12]}"


def remove_run_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run named with :func:`run_dir` and no longer needs."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
