"""Session-level helpers: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The session's setting wins; a directory set on the SparkContext is used
    when the setting is absent. Jobs write their checkpoints and output tables
    below this folder so that every executor can read them after a loss.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return posixpath.dirname(current.rstrip("/"))
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: writes ``df`` to the shared folder and cuts its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for job output below the shared folder."""
    return posixpath.join(shared_dir(spark), "reachlens", *parts)


def run_path(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job``."""
    return output_path(spark, job, uuid.uuid4().hex)

