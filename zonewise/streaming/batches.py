"""Per-micro-batch outputs that make replays harmless without deleting.

A sink folder holds ``batch_id=N/attempt=A`` sub-folders. Every attempt of
a batch writes a new attempt folder (attempt names sort by write time), and
readers keep only the newest committed attempt of each batch. A batch that
Spark replays after a failure thus supersedes its earlier, possibly
partial, output; nothing is written twice and nothing is deleted.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from zonewise.sinks.tables import committed_folders


def batch_path(sink: str, batch_id: int) -> str:
    return os.path.join(sink, f"batch_id={batch_id}")


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write ``df`` as a new attempt of ``batch_id`` in ``sink``."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(
        os.path.join(batch_path(sink, batch_id), f"attempt={attempt}")
    )


def read_batches(spark: SparkSession, sink: str) -> DataFrame | None:
    """Every batch's newest committed attempt, with a ``batch_id`` column; None if there is none."""
    attempts = committed_folders(spark, os.path.join(sink, "batch_id=*", "attempt=*"))
    newest = {os.path.dirname(path): path for path in attempts}
    if not newest:
        return None
    return spark.read.option("basePath", sink).parquet(*newest.values()).drop("attempt")


def read_batch(spark: SparkSession, sink: str, batch_id: int) -> DataFrame | None:
    """The newest committed attempt of one batch; None when there is none."""
    attempts = committed_folders(spark, os.path.join(batch_path(sink, batch_id), "attempt=*"))
    return spark.read.parquet(attempts[-1]) if attempts else None
