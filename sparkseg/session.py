"""Session helpers: where jobs may write intermediate and output tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; jobs write their
    tables and streaming checkpoints below it. A local session without the
    setting gets a fresh temporary folder, which is then registered as the
    checkpoint directory so that ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = sc.getCheckpointDir()
        if root:
            # getCheckpointDir returns a per-application subfolder; use its parent
            root = os.path.dirname(root.rstrip("/"))
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "jobs can write their tables and checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="sparkseg-")
    sc.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has cores.

    Meant for a plain scan, before per-row Python work such as decoding: a
    large scan already has many partitions and is left alone (no shuffle of
    file contents), while a small or single-row-group table would otherwise
    be worked through by one task. Counting the partitions of a plan without
    shuffles runs nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
