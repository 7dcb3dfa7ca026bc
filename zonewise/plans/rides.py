"""Ride metrics and per-rider reports over the zoned readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonewise.constants import RED_ZONE, RIDER_KEY
from zonewise.functions import utc_day
from zonewise.operators import metrics, power, readings, repeats, training
from zonewise.plans.common import Telemetry
from zonewise.session import ensure_checkpoint_dir, ship_package


def _enriched_by_rider(t: Telemetry) -> DataFrame:
    """Enriched rows joined to distinct registry row values (with ``listed``)."""
    return t.enriched(registry=readings.distinct_riders(t.registry))


def speed_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, the change in speed from the rider's previous reading."""
    return metrics.change_rows(_enriched_by_rider(Telemetry(spark, folder)), "speed_km_per_h")


def elevation_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, the change in elevation from the rider's previous reading."""
    return metrics.change_rows(_enriched_by_rider(Telemetry(spark, folder)), "elevation_m")


def power_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, the change in power from the rider's previous reading."""
    return metrics.change_rows(_enriched_by_rider(Telemetry(spark, folder)), "power_watts")


def time_in_red_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Per rider series, readings and microseconds spent in the red zone."""
    return metrics.time_in_red_zone(_enriched_by_rider(Telemetry(spark, folder)))


def red_zone_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each unbroken stretch of red-zone readings per rider."""
    return metrics.red_zone_episodes(_enriched_by_rider(Telemetry(spark, folder)))


def rider_metrics_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rider: absolute speed, elevation and power change, and red time."""
    return metrics.rider_metrics_summary(_enriched_by_rider(Telemetry(spark, folder)))


def rider_red_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per rider and UTC day: time covered by readings and the share spent in the red zone."""
    return metrics.red_share_by_day(_enriched_by_rider(Telemetry(spark, folder)))


def rider_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Each rider's rides (readings no more than five minutes apart) with speeds and red time."""
    return metrics.rides(_enriched_by_rider(Telemetry(spark, folder)))


def top_red_time_riders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Riders with the most red-zone time; ties share a rank and all make the cut.

    The k-th largest value is found with a distributed top-k (at most k rows
    reach the driver); every rider at or above it is kept. Ranks come from
    the counts per distinct value among those rows, at most k values.
    """
    t = Telemetry(spark, folder)
    # One row per rider: checkpointed so the cut-off and the result read it
    # instead of scanning the readings twice.
    ensure_checkpoint_dir(spark)
    per_rider = metrics.time_in_red_zone(_enriched_by_rider(t)).select(
        *RIDER_KEY, "red_micros"
    ).distinct().checkpoint(eager=True)
    top = per_rider.orderBy(F.col("red_micros").desc()).limit(k)
    cutoff = top.agg(F.min("red_micros")).first()[0]
    if cutoff is None:
        return per_rider.select(F.lit(1).alias("rank"), *RIDER_KEY, "red_micros").limit(0)
    kept = per_rider.where(F.col("red_micros") >= F.lit(cutoff))
    values = kept.groupBy("red_micros").agg(F.count(F.lit(1)).alias("_n"))
    larger = F.sum("_n").over(
        Window.orderBy(F.col("red_micros").desc()).rowsBetween(
            Window.unboundedPreceding, -1
        )
    )
    ranks = values.select("red_micros", (F.coalesce(larger, F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(F.broadcast(ranks), "red_micros").select(
        "rank", *RIDER_KEY, "red_micros"
    )


def best_power_by_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's best average power over 5 seconds and 1, 5 and 20 minutes."""
    return power.best_power(Telemetry(spark, folder).device_readings(dedup=False))


def republished_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that repeat an earlier stretch of the same device under new timestamps."""
    return repeats.republished_readings(Telemetry(spark, folder).device_readings())


def climbs(spark: SparkSession, folder: str) -> DataFrame:
    """Every climb each device recorded, with its gain and average power."""
    ship_package(spark)
    return training.climbs(Telemetry(spark, folder).device_readings())


def daily_ride_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Distance, climbing, work and riding time per device and UTC day."""
    return training.daily_totals(Telemetry(spark, folder).device_readings())


def zones_at_reading_time(spark: SparkSession, folder: str) -> DataFrame:
    """Readings labelled against the threshold their rider had at that moment."""
    t = Telemetry(spark, folder)
    return readings.zone_at_reading_time(t.device_readings(), t.table("threshold_edits"))


def daily_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per rider and UTC day: readings, red readings, first and last time."""
    t = Telemetry(spark, folder)
    rows = t.zoned(dedup=True, fill=False, registry=readings.distinct_riders(t.registry))
    rows = rows.where(F.col("timestamp").isNotNull())
    return rows.groupBy(utc_day(F.col("timestamp")).alias("day"), *RIDER_KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("zone") == F.lit(RED_ZONE)).alias("red_readings"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def rider_zone_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rider: distinct readings, red readings, top and mean speed."""
    t = Telemetry(spark, folder)
    rows = t.zoned(dedup=True, registry=readings.distinct_riders(t.registry))
    return rows.groupBy(*RIDER_KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("zone") == F.lit(RED_ZONE)).alias("red_readings"),
        F.max("speed_km_per_h").alias("top_speed"),
        F.avg("speed_km_per_h").cast("double").alias("avg_speed"),
    )


def latest_reading_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Each registered device's reading with the greatest (timestamp, seq_no)."""
    t = Telemetry(spark, folder)
    clean = t.clean().where(F.col("timestamp").isNotNull())
    ids = t.registry.select(F.col("device_id").alias("_reg_id")).distinct()
    registered = clean.join(ids, clean.device_id.cast("bigint") == ids._reg_id, "left_semi")
    order = F.struct("timestamp", "seq_no")
    latest = registered.groupBy("device_id").agg(
        F.max_by(F.struct("timestamp", "seq_no", "speed_km_per_h", "power_watts", "elevation_m"), order).alias("r")
    )
    return latest.select(
        "device_id", "r.timestamp", "r.seq_no",
        *(F.coalesce(F.col(f"r.{m}"), F.lit(0)).alias(m) for m in ("speed_km_per_h", "power_watts", "elevation_m")),
    )
