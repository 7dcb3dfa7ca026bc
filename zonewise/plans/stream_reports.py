"""Reports on the stream itself: arrival order, delays, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.operators import arrival, sketches
from zonewise.plans.common import Telemetry


def out_of_order_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: readings that arrived after a later-stamped one, and the worst lag."""
    rows = Telemetry(spark, folder).clean(dedup=True, keep=("arrival_ts",)).where(
        F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    return arrival.out_of_order(rows)


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th-percentile speed per device."""
    rows = Telemetry(spark, folder).clean(dedup=True).where(
        F.col("device_id").isNotNull() & F.col("speed_km_per_h").isNotNull()
    )
    return sketches.speed_quantiles(rows)


def approx_active_devices_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: readings and approximate distinct reporting devices."""
    rows = Telemetry(spark, folder).clean(dedup=True).where(
        F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    return sketches.active_devices_per_day(rows)


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: approximate median and p99 of arrival delay, exact maximum."""
    rows = Telemetry(spark, folder).clean(dedup=True, keep=("arrival_ts",)).where(
        F.col("timestamp").isNotNull()
    )
    return sketches.arrival_delay_quantiles(rows)
