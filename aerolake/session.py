"""Session helpers: checkpoint folder resolution and a local session for tools."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, the shared place for cut lineage.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh private folder; a cluster session without one is an
    error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aerolake-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
        "before running iterative or incremental jobs"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint folder for tables a job writes for itself."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/aerolake-work/{name}"


def local_session(cores: int = 8, app: str = "aerolake") -> SparkSession:
    """A local session with the settings the jobs are tuned for (tools and tests)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
