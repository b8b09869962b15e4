"""Session helpers: building a session, and where jobs put what they write.

Jobs that write tables, checkpoints or model bundles put them below one
shared root.  On a cluster that root is the folder configured as
``spark.checkpoint.dir`` (it must be on storage every executor can reach);
``spark.ringfence.workDir`` overrides it.  Only when neither is set and the
session runs in local mode does the library make a fresh local folder and
register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.ringfence.workDir"


def build_session(master: str = "local[*]", app_name: str = "ringfence",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings this library is tested under."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Short Python jobs, such as those that grow trees, wait half as long as over TCP.
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder below which jobs write their outputs."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/ringfence"
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.ringfence.workDir) to a folder on "
            "storage shared by all executors")
    root = tempfile.mkdtemp(prefix="ringfence-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir():
        return
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        spark.sparkContext.setCheckpointDir(checkpoint)
        return
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/checkpoints")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``; nothing else writes there.

    Jobs write their outputs with Spark's error-if-exists mode, so an output
    path passed by a caller is never replaced; only folders a job manages
    itself (snapshot versions, per-batch stream folders, running totals) are
    rewritten.
    """
    return f"{work_root(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"
