"""Session-level helpers: where durable intermediate data goes.

Iterative jobs (PageRank) and numbered outputs cut their lineage by writing
to the checkpoint folder that the cluster names in ``spark.checkpoint.dir``.
That folder must be shared storage on a cluster.  Only a local-mode session
without a setting gets a fresh folder of its own, because there "shared" and
"local" are the same machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rankworks-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder: iterative and numbered "
        "jobs write their intermediate results there"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint folder, for job outputs."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of an executor, unlike cached or
    locally checkpointed blocks.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has cores.

    A table stored as a few large row groups is read by a few tasks only; a
    round-robin exchange then lets every core tokenize.  Inputs that already
    arrive in enough splits are returned unchanged, so a large scan is never
    shuffled for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
