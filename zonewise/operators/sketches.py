"""Approximate per-group statistics with mergeable sketches.

``percentile_approx`` and ``approx_count_distinct`` aggregate partially on
every task and merge small sketches after the shuffle, so their cost does
not depend on how readings spread over devices, days or shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.functions import utc_day

# Relative rank error of the quantile sketch is 1 / QUANTILE_ACCURACY: ten
# times finer than the 1% rank tolerance the reports promise, while the
# sketch kept per device (one per group) stays small.
QUANTILE_ACCURACY = 1_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def speed_quantiles(rows: DataFrame) -> DataFrame:
    """Per device: exact reading count, approximate median and p95 speed."""
    q = F.percentile_approx("speed_km_per_h", [0.5, 0.95], QUANTILE_ACCURACY)
    return rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    ).select(
        "device_id", "readings",
        F.col("_q")[0].cast("int").alias("p50_speed"),
        F.col("_q")[1].cast("int").alias("p95_speed"),
    )


def active_devices_per_day(rows: DataFrame) -> DataFrame:
    """Per UTC day: exact reading count and approximate distinct devices."""
    return rows.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("device_id", DISTINCT_RSD).alias("devices"),
    )


def arrival_delay_quantiles(rows: DataFrame) -> DataFrame:
    """Per shard: records, exact max delay and approximate p50 and p99 in ms."""
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("timestamp")) / F.lit(1000.0)
    q = F.percentile_approx("delay_ms", [0.5, 0.99], QUANTILE_ACCURACY)
    return rows.select("shard_id", delay.alias("delay_ms")).groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("delay_ms").alias("max_delay_ms"),
        q.alias("_q"),
    ).select(
        "shard_id", "records", "max_delay_ms",
        F.col("_q")[0].alias("p50_delay_ms"), F.col("_q")[1].alias("p99_delay_ms"),
    )
