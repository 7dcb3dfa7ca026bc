"""Ride metrics over rider series: changes, time in the red zone, episodes.

A rider series is the enriched readings sharing one registry row value
(device_id, cyclist, threshold_speed), ordered by timestamp then seq_no.
Series are computed once per distinct registry row value; a registry row
listed k times then has its output rows repeated k times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.constants import RED_ZONE, RIDER_KEY
from zonewise.functions.time import MICROS_PER_DAY, utc_day
from zonewise.operators.readings import repeat_rows
from zonewise.operators.series import series_scan

CHANGED = {
    "speed_km_per_h": "speed_change",
    "elevation_m": "elevation_change",
    "power_watts": "power_change",
}


def _micros(ts):
    return F.unix_micros(ts)


def scanned_series(enriched: DataFrame) -> DataFrame:
    """Enriched rows (with a ``listed`` count) plus their series neighbours."""
    return series_scan(
        enriched,
        key=RIDER_KEY,
        carry=tuple(CHANGED),
        flag=F.col("zone") == F.lit(RED_ZONE),
    )


def with_changes(scanned: DataFrame) -> DataFrame:
    """Each measure minus the previous row's, as a 64-bit integer."""
    return scanned.select(
        "*",
        *(
            (F.col(m).cast("bigint") - F.col(f"prev.{m}").cast("bigint")).alias(change)
            for m, change in CHANGED.items()
        ),
    )


def red_duration():
    """Micros a row spends in the red zone: until the next row, 0 when last."""
    return F.when(
        (F.col("zone") == F.lit(RED_ZONE)) & F.col("next_ts").isNotNull(),
        _micros(F.col("next_ts")) - _micros(F.col("timestamp")),
    ).otherwise(F.lit(0))


def change_rows(enriched: DataFrame, measure: str) -> DataFrame:
    """Per enriched row, the change of ``measure`` from the previous row."""
    change = CHANGED[measure]
    rows = with_changes(scanned_series(enriched)).select(
        "shard_id", "seq_no", "timestamp", *RIDER_KEY, measure, change, "listed"
    )
    return repeat_rows(rows).select(
        "shard_id", "seq_no", "timestamp", "device_id", "cyclist", "threshold_speed",
        measure, change,
    )


def time_in_red_zone(enriched: DataFrame) -> DataFrame:
    """Per rider series: readings and micros spent in the red zone."""
    per = (
        scanned_series(enriched)
        .select(*RIDER_KEY, "listed", red_duration().alias("_red"))
        .groupBy(*RIDER_KEY, "listed")
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("_red").cast("bigint").alias("red_micros"))
    )
    return repeat_rows(per).select(*RIDER_KEY, "readings", "red_micros")


def red_zone_episodes(enriched: DataFrame) -> DataFrame:
    """Maximal runs of consecutive red rows per series.

    A run's rows share ``pos - flag_pos`` (rows so far minus red rows so
    far), which only grows across a non-red row, so it names the run.
    """
    scanned = scanned_series(enriched)
    red = scanned.where(F.col("zone") == F.lit(RED_ZONE)).select(
        *RIDER_KEY, "listed", "timestamp", "seq_no", "shard_id", "next_ts",
        (F.col("pos") - F.col("flag_pos")).alias("_run"),
    )
    order = F.struct("timestamp", "seq_no", "shard_id")
    runs = red.groupBy(*RIDER_KEY, "listed", "_run").agg(
        F.min("timestamp").alias("start_ts"),
        F.max("timestamp").alias("last_red_ts"),
        F.max_by("next_ts", order).alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
    )
    runs = runs.withColumn(
        "red_micros",
        _micros(F.coalesce("end_ts", "last_red_ts")) - _micros(F.col("start_ts")),
    )
    return repeat_rows(runs.drop("_run")).select(
        *RIDER_KEY, "start_ts", "last_red_ts", "end_ts", "readings", "red_micros"
    )


def rider_metrics_summary(enriched: DataFrame) -> DataFrame:
    """Per series: absolute change totals and red-zone time in one row."""
    rows = with_changes(scanned_series(enriched))
    per = rows.groupBy(*RIDER_KEY, "listed").agg(
        F.count(F.lit(1)).alias("readings"),
        *(
            F.coalesce(F.sum(F.abs(change)), F.lit(0)).cast("bigint").alias(f"abs_{change}")
            for change in CHANGED.values()
        ),
        F.sum(red_duration()).cast("bigint").alias("red_micros"),
    )
    return repeat_rows(per).select(
        *RIDER_KEY, "readings", "abs_speed_change", "abs_elevation_change",
        "abs_power_change", "red_micros",
    )


# A gap longer than this between a rider's readings ends one ride and
# starts the next.
RIDE_GAP_MICROS = 300_000_000


def red_share_by_day(enriched: DataFrame, gap_micros: int = RIDE_GAP_MICROS) -> DataFrame:
    """Per rider series and UTC day: riding time, time in the red zone, share.

    A reading covers the time until the rider's next one; a gap longer than
    ``gap_micros`` is a pause and covers none. Time is split at midnight, so a
    day never holds more than 24 hours.
    """
    scanned = scanned_series(enriched)
    step = _micros(F.col("next_ts")) - _micros(F.col("timestamp"))
    ridden = scanned.select(
        *RIDER_KEY, "listed", "zone", utc_day(F.col("timestamp")).alias("_day"),
        F.when(step <= F.lit(gap_micros), step).otherwise(F.lit(0)).alias("_step"),
        (F.lit(MICROS_PER_DAY) - F.pmod(_micros(F.col("timestamp")), F.lit(MICROS_PER_DAY))).alias("_left"),
    )
    # A ride's gap is far below a day, so it meets one midnight at most.
    today = F.struct(F.col("_day").alias("day"), F.lit(1).alias("readings"), F.least("_step", "_left").alias("covered"))
    later = F.struct(
        F.date_add("_day", 1).alias("day"), F.lit(0).alias("readings"), (F.col("_step") - F.col("_left")).alias("covered")
    )
    parts = F.when(F.col("_step") > F.col("_left"), F.array(today, later)).otherwise(F.array(today))
    per = ridden.select(*RIDER_KEY, "listed", "zone", F.inline(parts)).groupBy("day", *RIDER_KEY, "listed").agg(
        F.sum("readings").cast("bigint").alias("readings"),
        F.sum("covered").cast("bigint").alias("covered_micros"),
        F.sum(F.when(F.col("zone") == F.lit(RED_ZONE), F.col("covered")).otherwise(0)).cast("bigint").alias("red_micros"),
    )
    share = F.when(
        F.col("covered_micros") > 0, F.col("red_micros") / F.col("covered_micros")
    )
    return repeat_rows(per).select(
        "day", *RIDER_KEY, "readings", "covered_micros", "red_micros", share.alias("red_share")
    )


def rides(enriched: DataFrame, gap_micros: int = RIDE_GAP_MICROS) -> DataFrame:
    """Each rider's series cut into rides at gaps longer than ``gap_micros``.

    Two bucketed scans: the first finds each row's previous reading and so
    the ride starts; the second counts starts up to each row, which numbers
    the rides. A red reading lasts until the next reading of the same ride.
    """
    first = series_scan(enriched, key=RIDER_KEY, carry=("timestamp",))
    gap = _micros(F.col("timestamp")) - _micros(F.col("prev.timestamp"))
    starts = first.select(
        *(c for c in enriched.columns),
        (F.col("prev").isNull() | (gap > F.lit(gap_micros))).alias("_start"),
    )
    second = series_scan(starts, key=RIDER_KEY, carry=("timestamp",), flag=F.col("_start"))
    step = _micros(F.col("next_ts")) - _micros(F.col("timestamp"))
    red = F.when(
        (F.col("zone") == F.lit(RED_ZONE)) & F.col("next_ts").isNotNull()
        & (step <= F.lit(gap_micros)),
        step,
    ).otherwise(F.lit(0))
    per = second.select(
        *RIDER_KEY, "listed", "timestamp", "speed_km_per_h",
        F.col("flag_pos").alias("_ride"), red.alias("_red"),
    ).groupBy(*RIDER_KEY, "listed", "_ride").agg(
        F.min("timestamp").alias("ride_start"),
        F.max("timestamp").alias("ride_end"),
        F.count(F.lit(1)).alias("readings"),
        F.max("speed_km_per_h").alias("top_speed"),
        F.avg("speed_km_per_h").cast("double").alias("avg_speed"),
        F.sum("_red").cast("bigint").alias("red_micros"),
    )
    return repeat_rows(per.drop("_ride")).select(
        *RIDER_KEY, "ride_start", "ride_end", "readings", "top_speed", "avg_speed", "red_micros"
    )
