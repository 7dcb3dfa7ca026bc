"""Streaming sources: the event stream and landing folders of uploads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.sources.tables import TABLE_SCHEMAS, table_path
from zonewise.sources.uploads import file_key_column, file_lines

__all__ = ["event_stream", "file_lines", "landed_files", "parquet_stream", "stream_table"]


def event_stream(raw: DataFrame) -> DataFrame:
    """Stream records from a Kafka-style source (key, value, partition, offset, timestamp).

    A broker's partition plays the shard, its offset the sequence number
    and its append time the arrival time. Start such a source from the
    earliest offsets and bound micro-batches with ``maxOffsetsPerTrigger``.
    """
    return raw.select(
        F.col("offset").cast("bigint").alias("seq_no"),
        F.format_string("shard-%03d", F.col("partition")).alias("shard_id"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("timestamp").cast("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("payload"),
    )


#: Bytes of new files in one micro-batch, which is cached and written as a whole.
BATCH_BYTES = 64 * 2**30


def parquet_stream(spark: SparkSession, path: str, name: str = "stream_records",
                   batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The Parquet files at ``path`` as a stream of table ``name``, oldest first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    files = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = files.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(files)
    if found and len(found) == 1 and found[0].isFile():
        # A file stream watches folders, so a single file is picked by its name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str = "stream_records",
                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A telemetry table, one file or a folder of files, read as a stream."""
    return parquet_stream(spark, table_path(folder, name), name, batch_bytes)


def landed_files(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Text files landing anywhere below ``landing``, one row per whole file.

    Columns: ``file_key`` (the path relative to ``landing``) and ``content``.
    Each file is read whole, so it is never split across micro-batches, and
    the source's checkpoint records which files were taken.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing).select(
        file_key_column(landing), F.col("value").alias("content")
    )
