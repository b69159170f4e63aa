"""Session helpers: a local session for development and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "loanbook", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the operators are written for.

    AQE re-plans joins and coalesces partitions at runtime and splits skewed
    join partitions (hot customers); the UI stays off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="loanbook-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, job: str) -> str:
    """A folder for a job's published tables.

    Under the root that ``spark.loanbook.output.dir`` names, a job always gets the same
    folder, so later runs replace or continue what earlier ones wrote. Without that
    setting it is a new folder under the shared checkpoint folder on each call.
    """
    root = spark.conf.get("spark.loanbook.output.dir", None)
    if root:
        return os.path.join(root, job)
    root = os.path.join(checkpoint_dir(spark), "loanbook-output")
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")
