"""Session settings and shared storage locations.

Jobs never assume a machine-local scratch folder: anything written to cut a
lineage or to stage output goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  Tests that run without a cluster set that folder
themselves before calling the library.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without the setting it is a folder under ``spark.sql.warehouse.dir``, which
    every session has and all executors share.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are tuned for; callers merge them into their session.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and turns sort-merge joins into broadcast joins only when the
    runtime size of a side is under the threshold.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (a folder in the shared checkpoint area) and
    read it back.

    Cuts the lineage in one job; ``Dataset.checkpoint`` would compute an
    unpersisted plan twice.  ``path`` must be a new folder made by the caller.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared checkpoint area and
    read it back, so several branches of a job scan it instead of each
    recomputing its lineage."""
    return stage(df, run_folder(df.sparkSession, purpose))


@contextmanager
def many_writers(spark: SparkSession) -> Iterator[None]:
    """Rows that are rebalanced and written within go to all cores, however few
    they are.  Making the files of many partitions takes one task long."""
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(key)
    spark.conf.set(key, "1b")
    try:
        yield
    finally:
        spark.conf.set(key, before)
