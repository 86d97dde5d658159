"""Session settings and the shared folder for stored tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "meterline") -> SparkSession:
    """A session with the settings the warehouse relies on: UTC session zone (no
    result depends on it, but it keeps printed times stable), adaptive execution
    with skew-join splitting and partition coalescing, and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def storage_root(spark: SparkSession) -> str:
    """The shared folder that holds stored tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir`` or, where that is unset, the
    session's warehouse folder, which a cluster keeps on shared storage too."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the storage root for one run of one job."""
    root = storage_root(spark)
    return os.path.join(root, "meterline", f"{label}-{uuid.uuid4().hex[:12]}")


def lasting_folder(spark: SparkSession, label: str, identity: str) -> str:
    """The folder of a job that goes on where an earlier run stopped: the same for
    every run with the same ``identity``."""
    return os.path.join(storage_root(spark), "meterline", f"{label}-{identity[:12]}")
