"""Ride metrics on the live stream, corrected when readings arrive late.

A reading's changes depend on the reading before it, and how long it lasts
depends on the one after it. A new reading therefore gets its own values and
corrects those of its two neighbours in time, however late it arrives, and
the results after a stream don't depend on how it was cut into batches.

Below ``root`` the job keeps three tables:

* ``readings/day=D`` -- every typed reading so far, by UTC day. Batches only
  append; a replayed batch or a repeated delivery appends equal rows, which
  count once.
* ``days`` -- the days on which each device has readings: a small index that
  finds a device's neighbouring days across any gap.
* ``metrics/batch_id=N`` -- per batch, the new values of its readings and of
  their neighbours. The newest batch counts (see ``streaming.batches``).

A batch reads back the days it touches and, for each device, the two days
with readings on either side; two, since a neighbour's own neighbour may lie
one day further. Metrics belong to a device, whatever the registry says, so
the registry is joined when results are read and may change at any time.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from zonewise.constants import MEASURES, RED_ZONE, RIDER_KEY
from zonewise.functions.time import utc_day
from zonewise.operators import envelopes, readings
from zonewise.operators.metrics import CHANGED
from zonewise.operators.series import series_scan
from zonewise.session import use_utc
from zonewise.sinks.tables import append_rows, committed_folders, read_rows
from zonewise.streaming.batches import read_batches, write_batch

READING_SCHEMA = (
    "shard_id string, seq_no bigint, timestamp timestamp, device_id int, "
    "speed_km_per_h int, power_watts int, elevation_m int"
)


def device_readings(records: DataFrame) -> DataFrame:
    """Typed readings of stream records that carry a device and a time."""
    use_utc(records.sparkSession)
    clean = readings.clean_readings(envelopes.decode_envelopes(records))
    return clean.where(F.col("timestamp").isNotNull() & F.col("device_id").isNotNull())


def _days_around(touched: DataFrame, days_dir: str) -> DataFrame:
    """The touched device days, and each device's two nearest days with readings on either side."""
    spark, index = touched.sparkSession, touched.withColumn("_touched", F.lit(1))
    if committed_folders(spark, os.path.join(days_dir, "load-*")):
        known = read_rows(spark, days_dir).join(touched.select("device_id").distinct(), "device_id", "left_semi")
        index = index.unionByName(known.withColumn("_touched", F.lit(0)))
    near = Window.partitionBy("device_id").orderBy("day").rowsBetween(-2, 2)
    return (
        index.groupBy("device_id", "day").agg(F.max("_touched").alias("_touched"))
        .withColumn("_near", F.max("_touched").over(near))
        .where(F.col("_near") == 1)
    )


def _stored_readings(around: DataFrame, readings_dir: str) -> DataFrame:
    """All readings of the device days in ``around``; only those days' folders are read."""
    days = [r.day for r in around.select(F.col("day").cast("string").alias("day")).distinct().collect()]
    stored = around.sparkSession.read.schema(READING_SCHEMA + ", day date").option("basePath", readings_dir).parquet(
        *(os.path.join(readings_dir, f"day={day}") for day in days)
    )
    return stored.join(around.select("device_id", "day"), ["device_id", "day"], "left_semi")


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store one micro-batch of ``device_readings`` and every value that it changes."""
    readings_dir, days_dir = os.path.join(root, "readings"), os.path.join(root, "days")
    rows = batch.withColumn("day", utc_day(F.col("timestamp"))).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = rows.select("device_id", "day").distinct()
        around = _days_around(touched, days_dir).persist(StorageLevel.MEMORY_AND_DISK)
        if around.isEmpty():
            return
        rows.repartition("day", F.pmod(F.xxhash64("shard_id", "seq_no"), F.lit(16))).write.mode("append").partitionBy(
            "day"
        ).parquet(readings_dir)
        append_rows(touched, days_dir)
        known = _stored_readings(around, readings_dir).withColumn("_new", F.lit(False))
        series = known.unionByName(rows.withColumn("_new", F.lit(True)))
        series = series.groupBy(*batch.columns).agg(F.max("_new").alias("_new"))
        scanned = series_scan(series, key=("device_id",), carry=(*MEASURES, "_new"), ahead=("_new",))
        changed = F.col("_new") | F.coalesce("prev._new", F.lit(False)) | F.coalesce("next._new", F.lit(False))
        metrics = scanned.where(changed).select(
            *batch.columns,
            *((F.col(m).cast("bigint") - F.col(f"prev.{m}").cast("bigint")).alias(c) for m, c in CHANGED.items()),
            (F.unix_micros("next_ts") - F.unix_micros("timestamp")).alias("lasts_micros"),
        )
        write_batch(metrics, os.path.join(root, "metrics"), batch_id)
        around.unpersist()
    finally:
        rows.unpersist()


def start_ride_metrics(rows: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ride metrics below ``root`` for a stream of ``device_readings``."""
    return (
        rows.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, root))
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def device_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per reading, its newest changes and ``lasts_micros``, the time until the next one.

    Every value has a fixed width, so the newest is found by hashing, without a sort.
    """
    log = read_batches(spark, os.path.join(root, "metrics"))
    if log is None:
        log = spark.createDataFrame([], f"{READING_SCHEMA}, batch_id int, lasts_micros bigint, " + ", ".join(
            f"{c} bigint" for c in CHANGED.values()
        ))
    values = [c for c in log.columns if c not in ("shard_id", "seq_no", "batch_id")]
    return log.groupBy("shard_id", "seq_no").agg(*(F.max_by(c, "batch_id").alias(c) for c in values))


def ride_metrics(spark: SparkSession, root: str, registry: DataFrame) -> DataFrame:
    """Each registered reading's zone, changes and red-zone time as of the newest batch."""
    zoned = readings.label_zones(readings.join_registry(device_metrics(spark, root), registry))
    red = F.when(F.col("zone") == F.lit(RED_ZONE), F.coalesce("lasts_micros", F.lit(0))).otherwise(F.lit(0))
    return zoned.select(
        "shard_id", "seq_no", "timestamp", *RIDER_KEY, "zone", "speed_change", "elevation_change", "power_change",
        red.cast("bigint").alias("red_micros"),
    )


def red_time(spark: SparkSession, root: str, registry: DataFrame) -> DataFrame:
    """Per registry row: readings and time in the red zone as of the newest batch."""
    riders = readings.distinct_riders(registry)
    device = riders.select("device_id", "cyclist", "threshold_speed", "listed")
    per = ride_metrics(spark, root, device.drop("listed")).groupBy(*RIDER_KEY).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("red_micros").cast("bigint").alias("red_micros")
    )
    listed = F.struct(F.col("device_id").cast("bigint").alias("device_id"), "cyclist", "threshold_speed")
    per = per.withColumn("_rider", listed).join(riders.select(listed.alias("_rider"), "listed"), "_rider")
    return readings.repeat_rows(per.drop("_rider")).select(*RIDER_KEY, "readings", "red_micros")
