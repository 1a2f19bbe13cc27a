"""Spark session helpers and the shared work folder.

Jobs that write tables or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared storage
on a cluster; only a local-mode session without the setting gets a fresh
local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sparkboard",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and Spark runs in local mode, a new local folder is
    made and registered; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="sparkboard-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/sparkboard/{job}/{uuid.uuid4().hex}"
