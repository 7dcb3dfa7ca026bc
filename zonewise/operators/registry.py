"""Rider registry uploads: validation, all-or-nothing loads and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.constants import (
    CYCLIST_HEADER,
    ID_HEADER,
    LOAD_COMMITTED,
    LOAD_ROLLED_BACK,
    REGISTRY_HEADERS,
    THRESHOLD_HEADER,
)
from zonewise.functions import csv_cells, name_key, strict_int

REGISTRY_CELLS = {
    "device_id_text": ID_HEADER,
    "cyclist": CYCLIST_HEADER,
    "threshold_text": THRESHOLD_HEADER,
}


def has_headers(names) -> "F.Column":
    """True when the header cells include every required registry name."""
    return F.forall(
        F.array(*(F.lit(h) for h in REGISTRY_HEADERS)),
        lambda h: F.coalesce(F.array_contains(names, h), F.lit(False)),
    )


def registry_reload_diff(loaded: DataFrame, table: DataFrame) -> DataFrame:
    """Per device on either side: row counts and added/removed/same/changed.

    Both sides are unioned with side flags and grouped by (device, cyclist,
    threshold) -- NULLs group together -- then by device; a device is 'same'
    when no (cyclist, threshold) pair appears on one side only.
    """
    sides = loaded.select(
        F.col("device_id").cast("bigint").alias("device_id"), "cyclist",
        "threshold_speed", F.lit(1).alias("in_file"), F.lit(0).alias("in_table"),
    ).unionByName(
        table.select(
            F.col("device_id").cast("bigint").alias("device_id"), "cyclist",
            "threshold_speed", F.lit(0).alias("in_file"), F.lit(1).alias("in_table"),
        )
    )
    pairs = sides.groupBy("device_id", "cyclist", "threshold_speed").agg(
        F.sum("in_file").alias("f"), F.sum("in_table").alias("t")
    )
    per = pairs.groupBy("device_id").agg(
        F.sum("f").cast("bigint").alias("file_rows"),
        F.sum("t").cast("bigint").alias("table_rows"),
        F.count_if((F.col("f") == 0) != (F.col("t") == 0)).alias("one_sided"),
    )
    status = (
        F.when(F.col("table_rows") == 0, F.lit("added"))
        .when(F.col("file_rows") == 0, F.lit("removed"))
        .when(F.col("one_sided") == 0, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return per.select("device_id", "file_rows", "table_rows", status.alias("status"))


def registry_conflicts(table: DataFrame) -> DataFrame:
    """Devices registered more than once, and whether their rows disagree."""
    pair = F.struct("cyclist", "threshold_speed")
    return (
        table.groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.count_distinct("threshold_speed").alias("thresholds"),
            F.count_if(F.col("threshold_speed").isNull()).alias("null_thresholds"),
            F.count_distinct("cyclist").alias("cyclists"),
            F.min(pair).alias("_lo"),
            F.max(pair).alias("_hi"),
        )
        .where(F.col("registrations") > 1)
        .select(
            "device_id", "registrations", "thresholds", "null_thresholds", "cyclists",
            (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
        )
    )


def rider_name_variants(table: DataFrame) -> DataFrame:
    """Names that differ only in case, spacing or Unicode form.

    The Python normaliser runs once per distinct name, not per row.
    """
    named = table.where(F.col("cyclist").isNotNull()).select("device_id", "cyclist")
    keys = named.select("cyclist").distinct().select(
        "cyclist", name_key(F.col("cyclist")).alias("name_key")
    )
    return (
        named.join(keys, "cyclist")
        .groupBy("name_key")
        .agg(
            F.count_distinct("cyclist").alias("spellings"),
            F.count_distinct("device_id").alias("devices"),
        )
        .where(F.col("spellings") >= 2)
    )
