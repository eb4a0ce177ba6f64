"""Session settings the jobs rely on, and the shared work folder for stored tables and stream checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session running these jobs should have: UTC dates, adaptive execution with skew handling,
# ANSI semantics, and no web UI.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of ranked results are removed by Spark once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "quotacast", **conf: str) -> SparkSession:
    """A session with ``SESSION_CONF`` plus ``conf`` (dots written as underscores are not translated)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if runs_on_one_machine(spark):
        checkpoint_root(spark)
    return spark


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Whether the session's executors share this process and its local folders."""
    return spark.sparkContext.master == "local" or spark.sparkContext.master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs store tables and checkpoints below it.

    A session on one machine that names none gets a temporary folder; on a cluster that is an error.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if not root and runs_on_one_machine(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quotacast-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach, or pass out_dir"
        )
    return root


def work_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder for one run of ``job``: ``out_dir`` when given, else a new folder under the checkpoint root."""
    if out_dir:
        return out_dir
    return os.path.join(checkpoint_root(spark), "quotacast", f"{job}-{uuid.uuid4().hex[:12]}")
