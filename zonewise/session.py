"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a telemetry session: UTC wall clock, adaptive execution with
# partition coalescing and skew-join splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app: str = "zonewise", **conf: str) -> SparkSession:
    """Create or reuse a session with the telemetry defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Readings carry UTC wall-clock text; parsing zone-less text and rendering
    timestamps both follow the session zone, so every job runs in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and materialised intermediate tables go
    below it, so they survive the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so its own disk is shared by all.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="zonewise-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on the cluster's distributed file system)"
        )
    return str(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder; returns it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job below the shared folder."""
    return os.path.join(shared_dir(spark), "zonewise", job, uuid.uuid4().hex)


_SHIPPED_FLAG = "spark.zonewise.pythonPackageShipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Jobs with pandas UDFs or grouped state functions run library code in
    executor Python processes; the package is zipped on the driver and
    distributed with ``addPyFile`` unless it is already installed there.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="zonewise-py-"), "zonewise.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_FLAG, "true")
