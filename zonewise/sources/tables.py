"""The telemetry tables, read from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of part files).
Reads pass the declared schema, so no inference pass runs, and stay lazy:
Catalyst pushes filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "stream_records": (
        "seq_no bigint, shard_id string, partition_key string, "
        "arrival_ts timestamp, payload string"
    ),
    "sensor_lines": "file_key string, line_no int, line string",
    "registry_lines": "file_key string, line_no int, line string",
    "rider_thresholds": "device_id bigint, cyclist string, threshold_speed int",
    "zone_items": (
        "device_id bigint, timestamp timestamp, seq_no bigint, speed_km_per_h int, "
        "power_watts int, elevation_m int, cyclist string, threshold_speed int, "
        "zone string, batch_id bigint, written_at timestamp"
    ),
    "shard_checkpoints": (
        "commit_id bigint, consumer string, shard_id string, seq_no bigint, "
        "committed_at timestamp"
    ),
    "store_versions": (
        "version_id bigint, kind string, path string, started_at timestamp, "
        "committed_at timestamp, size_bytes bigint"
    ),
    "upload_pieces": "file_key string, piece_no int, text string",
    "threshold_edits": (
        "edit_id bigint, device_id bigint, cyclist string, threshold_speed int, valid_from timestamp"
    ),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one telemetry table from ``folder`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
