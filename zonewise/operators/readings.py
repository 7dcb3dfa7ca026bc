"""Cleaning and zoning of decoded readings.

The stage order decides results and is kept: typed measures are labelled
against the threshold first and only then zero-filled, so an unreadable
speed ends as 0 in the ``Safe zone``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonewise.constants import MEASURES, RED_ZONE, RIDER_KEY, SAFE_ZONE
from zonewise.functions.text import lenient_int
from zonewise.functions.time import iso_timestamp

CLEAN_COLUMNS = ("shard_id", "seq_no", "timestamp", "device_id", *MEASURES)
ZONED_COLUMNS = (*CLEAN_COLUMNS, "cyclist", "threshold_speed", "zone")
RECORD_KEY = ("shard_id", "seq_no")


def clean_readings(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings of decoded envelopes that carry both id and time text.

    Blank or junk text still passes the filter and becomes NULL in the
    lenient casts; ``keep`` names extra input columns to carry along.
    """
    return decoded.where(
        F.col("device_id_text").isNotNull() & F.col("ts_text").isNotNull()
    ).select(
        "shard_id",
        "seq_no",
        iso_timestamp(F.col("ts_text")).alias("timestamp"),
        lenient_int(F.col("device_id_text")).alias("device_id"),
        lenient_int(F.col("speed_text")).alias("speed_km_per_h"),
        lenient_int(F.col("power_text")).alias("power_watts"),
        lenient_int(F.col("elevation_text")).alias("elevation_m"),
        *keep,
    )


def zone_label(speed: Column, threshold: Column) -> Column:
    """Red when speed is strictly above the threshold; NULL on either side is Safe."""
    return F.when(speed > threshold, F.lit(RED_ZONE)).otherwise(F.lit(SAFE_ZONE))


def join_registry(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Inner equi-join of readings to registry rows on ``device_id``.

    Readings with a NULL or unregistered id drop out; a device registered
    twice gives two rows. The planner
    broadcasts the registry only when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution
    re-checks the real size at run time); a larger registry is joined by
    shuffle, where adaptive skew handling splits a hot device's partition.
    """
    side = registry.withColumnRenamed("device_id", "_reg_id")
    joined = readings.join(side, readings["device_id"].cast("bigint") == side["_reg_id"])
    return joined.drop("_reg_id")


def label_zones(joined: DataFrame) -> DataFrame:
    return joined.withColumn(
        "zone", zone_label(F.col("speed_km_per_h"), F.col("threshold_speed"))
    )


def zero_fill(zoned: DataFrame) -> DataFrame:
    """Unreadable measures become 0, after labelling; thresholds stay NULL."""
    return zoned.na.fill(0, list(MEASURES))


def zone_readings(clean: DataFrame, registry: DataFrame, fill: bool = True) -> DataFrame:
    """Zoned readings: join, label, then (by default) zero-fill."""
    zoned = label_zones(join_registry(clean, registry))
    if fill:
        zoned = zero_fill(zoned)
    return zoned


def threshold_periods(edits: DataFrame) -> DataFrame:
    """Threshold edits with the time until which each is in force (NULL: still).

    Of a device's edits for the same instant the one entered last counts.
    """
    row = F.max_by(F.struct("cyclist", "threshold_speed"), "edit_id")
    kept = edits.groupBy("device_id", "valid_from").agg(row.alias("_edit"))
    later = F.lead("valid_from").over(Window.partitionBy("device_id").orderBy("valid_from"))
    return kept.select(
        F.col("device_id").alias("_edit_id"), "valid_from", later.alias("valid_until"), "_edit.cyclist",
        "_edit.threshold_speed",
    )


def zone_at_reading_time(readings: DataFrame, edits: DataFrame) -> DataFrame:
    """Readings labelled against the threshold in force at their own time, then zero-filled.

    Readings before their device's first edit drop out. Each reading meets
    one period only, so a later edit changes no earlier label.
    """
    periods = threshold_periods(edits)
    at = F.col("timestamp")
    in_force = (at >= F.col("valid_from")) & (F.col("valid_until").isNull() | (at < F.col("valid_until")))
    joined = readings.join(periods, (F.col("device_id").cast("bigint") == F.col("_edit_id")) & in_force)
    return zero_fill(label_zones(joined)).select(*ZONED_COLUMNS)


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per (shard_id, seq_no): a re-delivered record counts once."""
    return records.dropDuplicates(list(RECORD_KEY))


def distinct_riders(registry: DataFrame) -> DataFrame:
    """Distinct registry row values with how often each is listed."""
    return registry.groupBy(*RIDER_KEY).agg(F.count(F.lit(1)).alias("listed"))


def repeat_rows(df: DataFrame, times: str = "listed") -> DataFrame:
    """Give each row ``times`` copies (a registry row listed k times)."""
    copies = F.explode(F.array_repeat(F.lit(1), F.col(times).cast("int")))
    return df.select("*", copies.alias("_copy")).drop("_copy", times)
