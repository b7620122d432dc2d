"""Where jobs put files they write: the cluster's shared checkpoint folder.

Jobs that write output, cut lineage or keep store versions need a folder every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; jobs
read it from the session and never fall back to a machine-local temporary
folder.  :func:`ensure_checkpoint_dir` sets one only where none is set, which
is what local runs and tests do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session, or an error when there is none."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-context subfolder; work files go beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        f"No shared folder configured: set {CHECKPOINT_CONF} to a folder every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> str:
    """Use ``folder`` as the checkpoint folder unless the session already names one."""
    try:
        existing = shared_dir(spark)
    except RuntimeError:
        existing = None
    if existing is None:
        spark.sparkContext.setCheckpointDir(folder)
        existing = folder.rstrip("/")
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(existing)
    return existing


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/bidscope/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, with its lineage cut.

    Unlike after a checkpoint, Spark then plans with the size of the files.  A checkpoint
    keeps the estimate of its plan, which multiplies with every join: over many rounds of
    joins it becomes a number that fills the driver's memory.
    """
    path = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
