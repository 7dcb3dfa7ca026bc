"""Live views of the zoned stream: per-rider counts, alerts, live registry."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonewise.constants import RED_ZONE, RIDER_KEY
from zonewise.operators import envelopes, readings
from zonewise.session import use_utc
from zonewise.streaming.batches import read_batches, write_batch


def zoned_stream(records: DataFrame, registry: DataFrame, fill: bool = True) -> DataFrame:
    """Stream-static pipeline: decode, clean and zone a stream of records."""
    use_utc(records.sparkSession)
    clean = readings.clean_readings(envelopes.decode_envelopes(records))
    return readings.zone_readings(clean, registry, fill=fill)


def start_rider_zone_counts(records: DataFrame, registry: DataFrame, root: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Running per-rider reading and red-zone counts, in update mode.

    The aggregate lives in the checkpointed state store, partially
    aggregated before its shuffle; each micro-batch writes the riders it
    changed to ``updates/batch_id=N``.
    """
    zoned = zoned_stream(records, registry)
    counts = zoned.groupBy(*RIDER_KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("zone") == F.lit(RED_ZONE)).alias("red_readings"),
        F.max("timestamp").alias("last_ts"),
    )
    updates = os.path.join(root, "updates")
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, updates, batch_id))
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def rider_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Latest counts per rider from the update log."""
    log = read_batches(spark, os.path.join(root, "updates"))
    latest = F.max_by(F.struct("readings", "red_readings", "last_ts"), F.col("batch_id"))
    return log.groupBy(*RIDER_KEY).agg(latest.alias("r")).select(
        *RIDER_KEY, "r.readings", "r.red_readings", "r.last_ts"
    )


def start_red_zone_feed(records: DataFrame, registry: DataFrame, root: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append every red-zone reading to an alert table as soon as it is zoned.

    The Parquet file sink commits each batch in its own log, so after a
    restart no alert is lost or written twice.
    """
    alerts = zoned_stream(records, registry).where(F.col("zone") == F.lit(RED_ZONE)).select(
        *readings.ZONED_COLUMNS
    )
    return (
        alerts.writeStream.format("parquet")
        .option("path", os.path.join(root, "alerts"))
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def red_zone_alerts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "alerts"))


def start_live_registry_zoning(records: DataFrame, load_registry: Callable[[], DataFrame],
                               root: str, trigger: dict | None = None) -> StreamingQuery:
    """Zone each micro-batch against the registry as it is at that moment.

    The registry is read afresh for every batch, so edits made while the
    job runs reach all later readings.
    """
    out = os.path.join(root, "zoned")

    def handle(batch: DataFrame, batch_id: int) -> None:
        zoned = zoned_stream(batch, load_registry()).select(*readings.ZONED_COLUMNS)
        write_batch(zoned, out, batch_id)

    return (
        records.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def live_zoned(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, os.path.join(root, "zoned")).select(*readings.ZONED_COLUMNS)


def start_rider_hourly_counts(records: DataFrame, registry: DataFrame, root: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Per rider and hour of reading time: readings and red readings, live.

    Each micro-batch writes what it adds to the (rider, hour) counts, so no
    state is kept and readings count however late they arrive.
    """
    zoned = zoned_stream(records, registry).where(F.col("timestamp").isNotNull())
    additions = os.path.join(root, "additions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"), *RIDER_KEY).agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("zone") == F.lit(RED_ZONE)).alias("red_readings"),
        )
        write_batch(counts, additions, batch_id)

    return (
        zoned.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def rider_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per (rider, hour), summed over the micro-batches."""
    log = read_batches(spark, os.path.join(root, "additions"))
    return log.groupBy("hour_start", *RIDER_KEY).agg(
        F.sum("readings").alias("readings"), F.sum("red_readings").alias("red_readings")
    )
