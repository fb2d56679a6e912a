"""Session construction and the shared folders that jobs write to.

Jobs never pick a machine-local folder on a cluster: results, checkpoints
and streaming state go under ``spark.checkpoint.dir`` (or the folder named
by ``spark.countertrends.work.dir``), which a cluster points at shared storage.
Only a local-mode session without either setting gets a fresh temporary
folder, as tests need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.countertrends.work.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are written for.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "countertrends",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` or the context; a local session with
    neither gets a new temporary folder, a cluster session raises.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage before running these jobs")
        configured = tempfile.mkdtemp(prefix="countertrends-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Base folder for results written by the report functions."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    spark.conf.set(WORK_DIR_CONF, base + "/countertrends-work")
    return base + "/countertrends-work"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path that no earlier run used, for one job's outputs."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
