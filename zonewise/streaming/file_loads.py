"""Loading uploads as they land: registry files and sensor files.

Each landed file is read whole and processed inside one micro-batch. The
source checkpoint records the files already taken, so after a restart no
file is skipped or taken twice; each batch's output replaces its own
folder, so a replayed batch cannot duplicate rows, and a file's rows
become visible together when the batch's write commits.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonewise.operators import publish, registry
from zonewise.session import use_utc
from zonewise.streaming.batches import read_batches, write_batch
from zonewise.streaming.sources import file_lines, landed_files


def _start(files: DataFrame, handle, root: str, trigger: dict | None) -> StreamingQuery:
    use_utc(files.sparkSession)
    return (
        files.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_registry_file_load(spark: SparkSession, landing: str, root: str,
                             trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate and load every registry file landing below ``landing``.

    A file loads in full or not at all. Per batch, loaded rows go to
    ``registry``, per-file outcomes to ``status`` and failing rows to
    ``rejected``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = file_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(registry.registry_load(lines), os.path.join(root, "registry"), batch_id)
            write_batch(registry.registry_load_status(lines), os.path.join(root, "status"), batch_id)
            write_batch(registry.registry_bad_rows(lines), os.path.join(root, "rejected"), batch_id)
        finally:
            lines.unpersist()

    return _start(landed_files(spark, landing, max_files_per_trigger), handle, root, trigger)


def _written(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The rows written to ``sink``; none before the first file has landed."""
    rows = read_batches(spark, sink)
    empty = spark.createDataFrame([], schema)
    return empty if rows is None else rows.select(empty.columns)


def loaded_registry(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, os.path.join(root, "registry"), "device_id int, cyclist string, threshold_speed int")


def start_sensor_file_publish(spark: SparkSession, landing: str, root: str,
                              trigger: dict | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish every sensor file landing below ``landing`` as envelope messages.

    Messages of batch ``N`` go to ``messages/batch_id=N``; all rows of a batch
    carry that batch's publish time.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(publish.sensor_publish(file_lines(batch)), os.path.join(root, "messages"), batch_id)

    return _start(landed_files(spark, landing, max_files_per_trigger), handle, root, trigger)


def published_messages(spark: SparkSession, root: str) -> DataFrame:
    return _written(
        spark, os.path.join(root, "messages"),
        "file_key string, line_no int, record_key string, data map<string,string>, "
        "timestamp string, partition_key string, value string",
    )
