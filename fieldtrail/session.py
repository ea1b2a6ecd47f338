"""Session helpers: a builder for command-line use and the shared state folder.

Jobs that store tables or stream progress need a folder every executor can
reach. They take it from the session's ``spark.checkpoint.dir`` setting (the
cluster's shared checkpoint folder) rather than from a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "fieldtrail") -> SparkSession:
    """A session configured for the audit-trail jobs.

    AQE re-plans joins at run time (broadcasting small sides, splitting skewed
    partitions) and coalesces shuffle partitions; the session zone is UTC so
    packed wall-clock times never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored job state.

    It is the session's ``spark.checkpoint.dir``. When that is unset, the
    folder ``_checkpoints`` under the session's warehouse directory is used,
    since clusters keep the warehouse on storage every executor reaches; on a
    cluster whose warehouse is a local folder that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{warehouse}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_state_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/fieldtrail/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for relations read by several actions.

    The rows are written to the shared checkpoint folder, so a lost executor
    does not force the extraction to run again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
