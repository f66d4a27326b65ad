"""Session helpers: the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_CONF = "spark.orbit.state.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir``.  It must be a shared
    file system path (HDFS, object store, NFS) so that a checkpoint
    survives the loss of the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "before running jobs that cut lineage"
            )
        # A single-machine session has no executors to lose: a fresh folder
        # of this run stands in for the shared one.
        configured = tempfile.mkdtemp(prefix="orbit-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for stored tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}"


def state_dir(spark: SparkSession, name: str) -> str:
    """A folder for what later sessions go on with: stream state and fitted models.

    It lies in the shared folder that ``spark.orbit.state.dir`` names.  Where
    that is unset it lasts for this session only.
    """
    base = spark.conf.get(STATE_CONF, None)
    return f"{base.rstrip('/')}/{name}" if base else work_dir(spark, name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and read it back.

    Used after long chains of staged column expressions (the orbit
    propagator): it stops the optimizer from inlining those expressions
    into filters placed above them, and it lets a lost executor's work be
    re-read instead of recomputed.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
