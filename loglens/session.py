"""Session settings and shared storage locations used by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_log_clock(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Log times are the server's wall clock with the zone offset dropped, so
    days and hours must be computed without any further shift.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder: the session's checkpoint dir.

    On a cluster this names storage that every executor can reach, and a
    session without one is refused. Only a local session without one gets a
    fresh local folder, registered as its checkpoint dir.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder on storage every executor can reach")
    local = tempfile.mkdtemp(prefix="run-")
    spark.conf.set(CHECKPOINT_DIR_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def fresh_name(label: str) -> str:
    """A new catalog-safe identifier (database, table or query name)."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
