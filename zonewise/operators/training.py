"""What riders keep in a training diary: climbs and totals of each day."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.functions.time import MICROS_PER_DAY, utc_day
from zonewise.operators.series import series_scan

SECOND = 1_000_000
HOLD_S = 30
CLIMB_GAIN_M, CLIMB_DROP_M, CLIMB_PAUSE_S = 30, 10, 300


def daily_totals(readings: DataFrame, hold_s: int = HOLD_S) -> DataFrame:
    """Distance, work, ascent and riding time per device and UTC day.

    A reading holds until the device's next one if that follows within
    ``hold_s`` seconds, else for no time; time across midnight is split. A rise
    counts on the day of the later reading. An unknown measure adds nothing.
    """
    scanned = series_scan(readings, key=("device_id",), carry=("timestamp", "elevation_m"))
    at = F.unix_micros("timestamp")
    gap, since = F.unix_micros("next_ts") - at, at - F.unix_micros("prev.timestamp")
    rise = F.col("elevation_m").cast("bigint") - F.col("prev.elevation_m")
    rows = scanned.select(
        "device_id", "speed_km_per_h", "power_watts", utc_day(F.col("timestamp")).alias("_day"),
        F.when(gap <= hold_s * SECOND, gap).otherwise(F.lit(0)).alias("_held"),
        (F.lit(MICROS_PER_DAY) - F.pmod(at, F.lit(MICROS_PER_DAY))).alias("_left"),
        F.when((since <= hold_s * SECOND) & (rise > 0), rise).otherwise(F.lit(0)).alias("_rise"),
    )
    today = F.struct(F.col("_day").alias("day"), F.lit(1).alias("reading"),
                     F.least("_held", "_left").alias("held"), F.col("_rise").alias("rise"))
    tomorrow = F.struct(F.date_add("_day", 1).alias("day"), F.lit(0).alias("reading"),
                        (F.col("_held") - F.col("_left")).alias("held"), F.lit(0).cast("bigint").alias("rise"))
    parts = F.when(F.col("_held") > F.col("_left"), F.array(today, tomorrow)).otherwise(F.array(today))

    def total(measure: str, unit: float):
        # Whole numbers, so that the order of the sum doesn't matter.
        product = F.col(measure).cast("decimal(10,0)") * F.col("held").cast("decimal(10,0)")
        return F.coalesce(F.sum(product).cast("double") / F.lit(unit), F.lit(0.0))

    return rows.select("device_id", "speed_km_per_h", "power_watts", F.inline(parts)).groupBy("device_id", "day").agg(
        F.sum("reading").alias("readings"),
        F.sum("held").alias("riding_micros"),
        total("speed_km_per_h", 3600.0 * SECOND).alias("distance_km"),
        total("power_watts", 1000.0 * SECOND).alias("work_kj"),
        F.sum("rise").alias("ascent_m"),
    )


def climbs(readings: DataFrame, gain_m: int = CLIMB_GAIN_M, drop_m: int = CLIMB_DROP_M,
           pause_s: int = CLIMB_PAUSE_S) -> DataFrame:
    """Every climb of every device: where it starts and ends, its gain and mean power.

    A climb is a longest run of a device's readings that starts at its lowest
    and ends at its highest one, ``gain_m`` or more above, falls by less than
    ``drop_m`` from any reading to a later one, and has no gap over ``pause_s``.

    No climb holds a gap or a single step down of ``drop_m``. A device's series
    is cut there, so that a busy one spreads over tasks, and each stretch is
    read in order, holding one climb at a time.
    """
    known = readings.where(F.col("elevation_m").isNotNull()).select(
        "device_id", "shard_id", "seq_no", "timestamp", "elevation_m", "power_watts"
    )
    scanned = series_scan(known, key=("device_id",), carry=("timestamp", "elevation_m"))
    pause = F.unix_micros("timestamp") - F.unix_micros("prev.timestamp") > pause_s * SECOND
    fall = F.col("prev.elevation_m").cast("bigint") - F.col("elevation_m") >= drop_m
    cut = scanned.select(*known.columns, (F.col("prev").isNull() | pause | fall).alias("cut"))
    stretches = series_scan(cut, key=("device_id",), carry=("timestamp",), flag=F.col("cut")).select(
        "device_id", F.col("flag_pos").alias("stretch"), F.unix_micros("timestamp").alias("at"),
        "seq_no", "shard_id", F.col("elevation_m").cast("bigint").alias("height"), "power_watts",
    )
    ordered = stretches.repartition("device_id", "stretch").sortWithinPartitions(
        "device_id", "stretch", "at", "seq_no", "shard_id"
    )
    found = ordered.mapInPandas(
        lambda batches: _scan_climbs(batches, gain_m, drop_m),
        "device_id int, shard_id string, seq_no bigint, start_at bigint, end_at bigint, "
        "readings bigint, gain_m bigint, avg_watts double",
    )
    return found.select(
        "device_id", "shard_id", "seq_no", F.timestamp_micros("start_at").alias("start_ts"),
        F.timestamp_micros("end_at").alias("end_ts"), "readings", "gain_m", "avg_watts",
    )


class _Run:
    """A run of readings from its lowest one on, and its part up to the highest."""

    def __init__(self, row):
        self.stretch = (row.device_id, row.stretch)
        self.start = (row.device_id, row.shard_id, row.seq_no, row.at)
        self.low = self.high = row.height
        self.readings = self.watts = self.powered = 0
        self.add(row)

    def takes(self, row, drop: int) -> bool:
        return (row.device_id, row.stretch) == self.stretch and row.height >= self.low and self.high - row.height < drop

    def add(self, row) -> None:
        self.readings += 1
        if not pd.isna(row.power_watts):
            self.watts, self.powered = self.watts + row.power_watts, self.powered + 1
        if row.height >= self.high:
            self.high = row.height
            self.climb = (row.at, self.readings, self.high - self.low, self.watts / self.powered if self.powered else None)


def _scan_climbs(batches: Iterator[pd.DataFrame], gain: int, drop: int) -> Iterator[pd.DataFrame]:
    """Climbs of stretches in order.

    A reading below the run's lowest, or ``drop`` below its highest, is lower
    than all readings since that highest one, so no climb holds both.
    """
    columns = ["device_id", "shard_id", "seq_no", "start_at", "end_at", "readings", "gain_m", "avg_watts"]
    run, found = None, []
    for batch in batches:
        for row in batch.itertuples(index=False):
            if run and run.takes(row, drop):
                run.add(row)
                continue
            if run and run.high - run.low >= gain:
                found.append(run.start + run.climb)
            run = _Run(row)
        yield pd.DataFrame(found, columns=columns).astype({"avg_watts": "float64"})
        found = []
    if run and run.high - run.low >= gain:
        yield pd.DataFrame([run.start + run.climb], columns=columns).astype({"avg_watts": "float64"})
