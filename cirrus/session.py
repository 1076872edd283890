"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "cirrus", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time and splits skewed partitions; the UI stays off for batch runs. The number
    of shuffle partitions is the cluster's own unless given.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode (tests, a
    laptop) a fresh folder is created and recorded in the session; on a
    cluster the setting is required, because a machine-local folder would not
    survive the loss of an executor.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running stateful jobs")
        value = tempfile.mkdtemp(prefix="cirrus-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: later steps neither recompute ``df`` nor depend on
    the executors that made it, and Spark knows the table's true size when it
    plans joins. The folder is scratch space and can be emptied between jobs.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
