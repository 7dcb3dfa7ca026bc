"""Jobs over uploaded sensor and registry CSV files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.operators import publish, registry, whole_files
from zonewise.plans.common import Telemetry
from zonewise.plans.streams import consume
from zonewise.session import run_dir, ship_package
from zonewise.sinks.tables import append_rows, read_current, replace_table
from zonewise.streaming.batches import read_batches
from zonewise.streaming.sources import parquet_stream


def scan_sensor_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor upload lines as rows of text cells bound by header name."""
    return publish.scan_sensor_csv(Telemetry(spark, folder).table("sensor_lines"))


def scan_registry_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Registry upload lines as rows of text cells bound by header name."""
    return registry.scan_registry_csv(Telemetry(spark, folder).table("registry_lines"))


def scan_whole_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Whole uploaded files, whose quoted cells may span lines, as one row per data row."""
    ship_package(spark)
    return whole_files.scan_whole_files(Telemetry(spark, folder).table("upload_pieces"))


def registry_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Registry data rows that fail validation, with the first bad column.

    The rows are also appended to a quarantine table below the run folder.
    """
    rejected = registry.registry_bad_rows(Telemetry(spark, folder).table("registry_lines"))
    return append_rows(rejected, os.path.join(run_dir(spark, "registry_bad_rows"), "quarantine"))


def registry_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per registry file: committed (200) or rolled back (500), rows loaded and bad."""
    return registry.registry_load_status(Telemetry(spark, folder).table("registry_lines"))


def registry_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every registry file, all rows or none, into a new registry table.

    Files are validated before the write, and all rows commit together.
    """
    loaded = registry.registry_load(Telemetry(spark, folder).table("registry_lines"))
    return append_rows(loaded, os.path.join(run_dir(spark, "registry_load"), "registry"))


def registry_load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that failed registry loads set aside, written to a quarantine table."""
    rows = registry.registry_load_quarantine(Telemetry(spark, folder).table("registry_lines"))
    return append_rows(rows, os.path.join(run_dir(spark, "registry_load_quarantine"), "quarantine"))


def upsert_registry(lines: DataFrame, root: str) -> DataFrame:
    """Merge uploaded files into the registry table at ``root`` and return the new table.

    The new version counts once its write has committed, so a failed run
    changes nothing, and a repeated one writes the same rows.
    """
    spark = lines.sparkSession
    replace_table(registry.registry_upsert(lines, read_current(spark, root)), root)
    return read_current(spark, root)


def registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The rider registry after uploaded files replaced the rows of the devices they list."""
    t = Telemetry(spark, folder)
    root = os.path.join(run_dir(spark, "registry_upsert"), "registry")
    replace_table(t.registry, root)
    return upsert_registry(t.table("registry_lines"), root)


def registry_reload_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Device-by-device comparison of the uploaded registry with the current table."""
    t = Telemetry(spark, folder)
    return registry.registry_reload_diff(
        registry.registry_load(t.table("registry_lines")), t.registry
    )


def registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Devices registered more than once and whether their rows disagree."""
    return registry.registry_conflicts(Telemetry(spark, folder).registry)


def rider_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Registry names that differ only in case, spacing or Unicode form."""
    ship_package(spark)
    return registry.rider_name_variants(Telemetry(spark, folder).registry)


def _publish(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Append the sensor rows' messages to a new stream, then the notice of their number."""
    root = run_dir(spark, "sensor_publish")
    messages = publish.sensor_publish(Telemetry(spark, folder).table("sensor_lines"))
    sent = append_rows(messages, os.path.join(root, "messages"))
    return sent, append_rows(publish.publish_total(sent), os.path.join(root, "notices"))


def sensor_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed JSON envelope messages published for every non-blank sensor data row."""
    return _publish(spark, folder)[0]


def publish_total(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages one publish run sent, with the notice text."""
    return _publish(spark, folder)[1]


def sensor_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor file: header form, data lines, published and blank rows."""
    return publish.sensor_file_report(Telemetry(spark, folder).table("sensor_lines"))


def upload_delivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor file, which of its rows never reached the event stream."""
    t = Telemetry(spark, folder)
    return publish.delivery_check(t.table("sensor_lines"), t.records)


def sensor_files_to_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sensor files to a stream, consume it, and trace each stored row to its line.

    A stream record keeps the file and line it came from, and its sequence
    number is its own, so the store's rows find their line by that number.
    """
    stream = os.path.join(run_dir(spark, "sensor_files_to_zones"), "stream")
    messages = publish.sensor_publish(Telemetry(spark, folder).table("sensor_lines"))
    records = append_rows(publish.stream_records(messages), stream)
    out = consume(parquet_stream(spark, os.path.join(stream, "*")), folder, "sensor_files_to_zones")
    stored = read_batches(spark, out.store).withColumn("device_id", F.col("device_id").cast("int"))
    return stored.join(records.select("seq_no", "file_key", "line_no"), "seq_no").select(
        "file_key", "line_no", "timestamp", "device_id", "speed_km_per_h", "power_watts",
        "elevation_m", "cyclist", "threshold_speed", "zone",
    )
