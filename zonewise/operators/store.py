"""The keyed store of zoned readings, kept as an append-only write log.

Parquet has no in-place update, so every write appends rows tagged with the
batch that wrote them and when. The current item of a key
(device_id, timestamp, seq_no) -- a NULL timestamp is one value -- is its
newest write. Resolving keys is a grouped ``max_by``: partial aggregation
runs before the shuffle, so a hot device never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonewise.constants import MEASURES, STORE_KEY
from zonewise.functions.time import MICROS_PER_DAY
from zonewise.operators.readings import zone_label

ITEM_COLUMNS = (
    "device_id", "timestamp", "seq_no", *MEASURES, "cyclist", "threshold_speed", "zone",
)
#: Which of a device's registry rows an item shows: the greatest by these.
REGISTRY_CHOICE = ("threshold_speed", "cyclist")
LOG_COLUMNS = (*ITEM_COLUMNS, "batch_id", "written_at")


def newest_per_key(log: DataFrame, order: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """One row per store key: the row with the greatest ``order`` values."""
    value = [c for c in columns if c not in STORE_KEY]
    best = F.max_by(F.struct(*value), F.struct(*order))
    return log.groupBy(*STORE_KEY).agg(best.alias("_row")).select(
        *STORE_KEY, *(F.col(f"_row.{c}").alias(c) for c in value)
    ).select(*columns)


def store_keyed_view(log: DataFrame) -> DataFrame:
    """Current items: per key, the write with the greatest (written_at, batch_id)."""
    return newest_per_key(log, ("written_at", "batch_id"), LOG_COLUMNS)


def store_rows(zoned: DataFrame) -> DataFrame:
    """Rows a consumer puts in the store: one per key of zero-filled zoned readings.

    Re-delivered records share a key; measures come from the record, so any
    copy will do. With several registry rows for a device, the one with the
    highest threshold counts, so that a repeated run stores the same.
    """
    items = zoned.withColumn("device_id", F.col("device_id").cast("bigint"))
    return newest_per_key(items, REGISTRY_CHOICE, ITEM_COLUMNS)


def document_json(items: DataFrame) -> DataFrame:
    """Items with a JSON document each; NULL members are left out.

    The timestamp is UTC text cut to milliseconds with a 'Z' suffix.
    """
    ts_text = F.date_format(F.col("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    doc = F.to_json(
        F.struct(
            ts_text.alias("timestamp"), "device_id", "seq_no", *MEASURES,
            "cyclist", "threshold_speed", "zone",
        )
    )
    return items.select(*STORE_KEY, doc.alias("document"))


def rezone_changes(items: DataFrame, registry: DataFrame) -> DataFrame:
    """Current items whose zone would change against today's thresholds."""
    reg = registry.select(
        F.col("device_id").cast("bigint").alias("_reg_id"),
        F.col("threshold_speed").alias("new_threshold"),
    )
    joined = items.join(reg, items.device_id == reg._reg_id)
    relabelled = joined.select(
        *STORE_KEY,
        F.col("zone").alias("old_zone"),
        zone_label(F.col("speed_km_per_h"), F.col("new_threshold")).alias("new_zone"),
        F.col("threshold_speed").alias("old_threshold"),
        "new_threshold",
    )
    return relabelled.where(~F.col("new_zone").eqNullSafe(F.col("old_zone")))


def _key_match(left: DataFrame, right: DataFrame):
    return (
        (left.device_id == right.device_id)
        & left.timestamp.eqNullSafe(right.timestamp)
        & (left.seq_no == right.seq_no)
    )


def reconcile(derived: DataFrame, items: DataFrame) -> DataFrame:
    """Derived keys missing from the store or stored with other measures."""
    d = derived.alias("d")
    s = items.select(*STORE_KEY, *MEASURES).alias("s")
    joined = d.join(s, _key_match(d, s), "left")
    missing = F.col("s.device_id").isNull()
    differs = ~missing & (
        ~F.col("d.speed_km_per_h").eqNullSafe(F.col("s.speed_km_per_h"))
        | ~F.col("d.power_watts").eqNullSafe(F.col("s.power_watts"))
        | ~F.col("d.elevation_m").eqNullSafe(F.col("s.elevation_m"))
    )
    status = F.when(missing, F.lit("missing")).when(differs, F.lit("differs"))
    return joined.select(
        F.col("d.device_id").alias("device_id"),
        F.col("d.timestamp").alias("timestamp"),
        F.col("d.seq_no").alias("seq_no"),
        status.alias("status"),
        F.col("s.speed_km_per_h").alias("stored_speed"),
        F.col("d.speed_km_per_h").alias("derived_speed"),
    ).where(F.col("status").isNotNull())


def merge_into_store(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert into a write log: per key the new row where there is one, else the current item."""
    return upsert(store_keyed_view(existing), new_rows)


def upsert(items: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Items, one per key, with the new rows in place of those of the same key.

    A union and one grouped ``max_by`` on a priority flag -- no join -- so
    re-merging the same new rows changes nothing.
    """
    current = items.select(*ITEM_COLUMNS, F.lit(0).alias("_new"))
    incoming = new_rows.select(*ITEM_COLUMNS, F.lit(1).alias("_new"))
    return newest_per_key(current.unionByName(incoming), ("_new",), ITEM_COLUMNS)


def deletable_versions(versions: DataFrame) -> DataFrame:
    """Store versions that a committed compaction has made superfluous, and since when.

    A compaction holds all that had committed before it started. A version may
    go once such a compaction has committed: ``deletable_since`` is the least
    ``committed_at`` of the compactions that started after the version's own
    commit. Versions that never committed stay, since they may still run.

    Seen from the newest event back, that is a running minimum over the
    compactions' starts. It runs inside each day, and once over one row a day.
    """
    done = versions.where(F.col("committed_at").isNotNull())
    committed = done.select(
        "version_id", "path", "size_bytes", F.unix_micros("committed_at").alias("at"), F.lit(None).cast("bigint").alias("frees")
    )
    # A compaction that starts after its own commit would free itself.
    starts = done.where((F.col("kind") == "compaction") & (F.col("started_at") <= F.col("committed_at"))).select(
        F.unix_micros("started_at").alias("at"), F.unix_micros("committed_at").alias("frees")
    )
    events = committed.unionByName(starts, allowMissingColumns=True).withColumn(
        "day", F.floor(F.col("at") / F.lit(MICROS_PER_DAY))
    )
    newest_first = Window.partitionBy("day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("day").agg(F.min("frees").alias("frees")).select(
        "day", F.min("frees").over(
            Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_later"),
    )
    since = F.least(F.col("_today"), F.col("_later"))
    return (
        events.withColumn("_today", F.min("frees").over(newest_first))
        .join(days, "day")
        .where(F.col("version_id").isNotNull() & since.isNotNull())
        .select("version_id", "path", "size_bytes", F.timestamp_micros(since).alias("deletable_since"))
    )
