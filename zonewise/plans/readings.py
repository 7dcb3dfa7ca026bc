"""Jobs that decode, clean and zone the event stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonewise.functions import iso_timestamp, lenient_int
from zonewise.operators import envelopes, readings
from zonewise.plans.common import Telemetry
from zonewise.session import run_dir
from zonewise.sinks.tables import append_rows


def decode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Usable envelopes of every stream row, timestamp and cells as text."""
    return Telemetry(spark, folder).decoded()


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream rows whose payload is not a usable envelope, with the reason.

    The rejects are also appended to a side table below the run folder; the
    usable rows go on through ``decode_envelopes`` untouched.
    """
    rejects = envelopes.quarantine_bad_records(Telemetry(spark, folder).records)
    return append_rows(rejects, os.path.join(run_dir(spark, "quarantine_bad_records"), "rejects"))


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Leniently typed readings of envelopes that carry id and time text."""
    return Telemetry(spark, folder).clean()


def zoned_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings of registered devices, labelled and zero-filled."""
    return Telemetry(spark, folder).zoned().select(*readings.ZONED_COLUMNS)


def enriched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The series the ride metrics use: labelled, not zero-filled, deduplicated."""
    return Telemetry(spark, folder).enriched().select(*readings.ZONED_COLUMNS)


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (shard_id, seq_no) of the stream, all columns kept."""
    return readings.dedup_records(Telemetry(spark, folder).records)


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages sent more than once: one partition key and payload, several records.

    Re-deliveries (same shard and sequence number) count once. The partition
    key carries the publish timestamp, so repeats are rare: candidate keys
    are found first from small (key, shard, sequence) rows, and only the
    candidates' payload text is shuffled for the exact comparison.
    """
    records = Telemetry(spark, folder).records
    keys = records.select("partition_key", "shard_id", "seq_no").distinct()
    candidates = keys.groupBy("partition_key").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= 2
    ).select("partition_key")
    repeated = readings.dedup_records(records.join(candidates, "partition_key", "left_semi"))
    return (
        repeated.groupBy("partition_key", "payload")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("seq_no").alias("first_seq_no"),
            F.max("seq_no").alias("last_seq_no"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


def measure_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned field: cells missing, parsed and unreadable.

    One scan and one aggregate; the five fields are unpivoted at the end.
    """
    texts = {
        "device_id": "device_id_text",
        "speed_km_per_h": "speed_text",
        "power_watts": "power_text",
        "elevation_m": "elevation_text",
        "timestamp": "ts_text",
    }
    clean = Telemetry(spark, folder).clean(keep=tuple(texts.values()))
    aggs = []
    for field, text in texts.items():
        t, v = F.col(text), F.col(field)
        aggs += [
            F.count_if(t.isNull()).alias(f"{field}__missing"),
            F.count_if(t.isNotNull() & v.isNotNull()).alias(f"{field}__parsed"),
            F.count_if(t.isNotNull() & v.isNull()).alias(f"{field}__unreadable"),
        ]
    totals = clean.agg(*aggs)
    stack = ", ".join(
        f"'{f}', `{f}__missing`, `{f}__parsed`, `{f}__unreadable`" for f in texts
    )
    return totals.selectExpr(
        f"stack({len(texts)}, {stack}) as (field, missing, parsed, unreadable)"
    )


def consumer_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One-row report of how many stream rows survive each consumer stage.

    The readings are pre-aggregated by (stage, device, speed, has-timestamp)
    before meeting the registry, so the join sees a small table and no row
    fans out; registry duplicates are counted, not materialised.
    """
    t = Telemetry(spark, folder)
    env = envelopes.parse_envelope(F.col("payload"))
    parsed = t.records.select(env.alias("_env")).select(
        F.col("_env").isNotNull().alias("usable"), *envelopes.envelope_columns(F.col("_env"))
    )
    kept = parsed.usable & parsed.device_id_text.isNotNull() & parsed.ts_text.isNotNull()
    typed = parsed.select(
        "usable",
        kept.alias("kept"),
        F.when(kept, lenient_int(F.col("device_id_text"))).alias("device_id"),
        F.when(kept, lenient_int(F.col("speed_text"))).alias("speed"),
        F.when(kept, iso_timestamp(F.col("ts_text")).isNull()).alias("no_ts"),
    )
    groups = typed.groupBy("usable", "kept", "device_id", "speed", "no_ts").agg(
        F.count(F.lit(1)).alias("n")
    )
    reg = t.registry.groupBy("device_id", "threshold_speed").agg(F.count(F.lit(1)).alias("listed"))
    reg = reg.select(F.col("device_id").alias("_reg_id"), "threshold_speed", "listed")
    matched = groups.join(reg, groups.device_id.cast("bigint") == reg._reg_id, "left")
    hit = F.col("_reg_id").isNotNull()
    # Each reading group appears once per distinct (device, threshold) it
    # matches; count it once for the record-level stages.
    group = Window.partitionBy("usable", "kept", "device_id", "speed", "no_ts")
    first = F.row_number().over(group.orderBy("threshold_speed")) == 1
    n, fan = F.col("n"), F.col("n") * F.col("listed")
    red = hit & (F.col("speed") > F.col("threshold_speed"))
    return matched.select("*", first.alias("first")).agg(
        F.sum(F.when(F.col("first"), n)).alias("records"),
        F.sum(F.when(F.col("first") & ~F.col("usable"), n)).alias("quarantined"),
        F.sum(F.when(F.col("first") & F.col("usable"), n)).alias("decoded"),
        F.sum(F.when(F.col("first") & F.col("kept"), n)).alias("kept"),
        F.sum(F.when(F.col("kept") & ~hit, n)).alias("unregistered"),
        F.sum(F.when(F.col("kept") & hit, fan)).alias("zoned"),
        F.sum(F.when(F.col("kept") & red, fan)).alias("red"),
        F.sum(F.when(F.col("kept") & hit & F.col("no_ts"), fan)).alias("null_timestamp"),
    ).select(*(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
        "records", "quarantined", "decoded", "kept", "unregistered", "zoned", "red",
        "null_timestamp")))


def unregistered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Device ids whose readings match no registry row, NULL ids as one group."""
    t = Telemetry(spark, folder)
    clean = t.clean()
    ids = t.registry.select(F.col("device_id").alias("_reg_id")).distinct()
    unmatched = clean.join(ids, clean.device_id.cast("bigint") == ids._reg_id, "left_anti")
    return unmatched.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
