"""The stream consumer: decode, clean, zone and store every micro-batch.

Per micro-batch ``N`` it writes, each replacing any earlier attempt of the
same batch:

* ``quarantine/batch_id=N`` -- records whose payload is not an envelope,
  with the reason; the rest of the batch carries on;
* ``store/batch_id=N`` -- zoned, zero-filled readings handed to the keyed
  store, stamped with the batch id and write time;
* ``counts/batch_id=N`` -- rows handed to the store and the running total;
* ``notices/batch_id=N`` -- a notice for each multiple of 100 rows it passed;
* ``positions/batch_id=N`` -- how far it read in each shard.

The registry is read again for every batch, so threshold edits reach later
readings. The source checkpoint records which input each batch took, so a
restart replays an unfinished batch with the same id and input; the
per-batch folders make that replay harmless. The running total is kept
per batch from the previous batch's row, never in driver memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonewise.constants import MILESTONE_EVERY, MILESTONE_NOTICE
from zonewise.operators import envelopes, positions, readings, store
from zonewise.session import use_utc
from zonewise.streaming.batches import read_batch, read_batches, write_batch

RegistryLoader = Callable[[], DataFrame]


@dataclass(frozen=True)
class ConsumerOutputs:
    """Folders of one consumer deployment."""

    root: str

    @property
    def store(self) -> str:
        return os.path.join(self.root, "store")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def counts(self) -> str:
        return os.path.join(self.root, "counts")

    @property
    def notices(self) -> str:
        return os.path.join(self.root, "notices")

    @property
    def positions(self) -> str:
        return os.path.join(self.root, "positions")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")


def previous_total(spark: SparkSession, counts: str, batch_id: int) -> int:
    """Running total after the latest batch before ``batch_id`` (0 if none).

    Batch ids rise by one per micro-batch and every batch writes its count
    row, so normally only the previous batch's folder is read; the whole
    count log is searched only when that folder is missing.
    """
    if batch_id == 0:
        return 0
    previous = read_batch(spark, counts, batch_id - 1)
    row = previous.first() if previous is not None else None
    if row is not None:
        return int(row.total)
    done = read_batches(spark, counts)
    if done is None:
        return 0
    row = done.where(F.col("batch_id") < batch_id).agg(
        F.max_by("total", "batch_id").alias("t")
    ).first()
    return int(row.t) if row is not None and row.t is not None else 0


def committed_positions(batch: DataFrame, consumer_name: str) -> DataFrame:
    """The greatest sequence number the batch processed in each shard."""
    return batch.groupBy("shard_id").agg(F.max("seq_no").alias("seq_no")).select(
        F.lit(consumer_name).alias("consumer"), "shard_id", "seq_no",
        F.current_timestamp().alias("committed_at"),
    )


def latest_positions(spark: SparkSession, out: ConsumerOutputs) -> DataFrame:
    """Per (consumer, shard): the position committed by the newest batch."""
    log = read_batches(spark, out.positions)
    return log.groupBy("consumer", "shard_id").agg(
        F.max_by("seq_no", "batch_id").alias("seq_no")
    )


def process_batch(batch: DataFrame, batch_id: int, load_registry: RegistryLoader,
                  out: ConsumerOutputs, consumer_name: str = "zone-writer") -> None:
    """Quarantine, zone and store one micro-batch, then record its count, its
    notices and the shard positions it reached (as ``shard_checkpoints`` rows)."""
    spark = batch.sparkSession
    records = envelopes.sorted_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = records.where(F.col("reason").isNotNull())
        write_batch(
            rejected.select("shard_id", "seq_no", "arrival_ts", "payload", "reason"), out.quarantine, batch_id
        )
        usable = records.where(F.col("reason").isNull())
        clean = readings.clean_readings(usable.select(*envelopes.DECODED_COLUMNS))
        zoned = readings.zone_readings(clean, load_registry())
        items = zoned.select(
            F.col("device_id").cast("bigint").alias("device_id"),
            *(c for c in store.ITEM_COLUMNS if c != "device_id"),
            F.current_timestamp().alias("written_at"),
        )
        # The rows handed to the store are counted while they are written.
        seen = Observation(f"store-batch-{batch_id}")
        write_batch(items.observe(seen, F.count(F.lit(1)).alias("n")), out.store, batch_id)
        written = int(seen.get["n"])
        total = previous_total(spark, out.counts, batch_id) + written
        counts = spark.createDataFrame([(written, total)], "n bigint, total bigint")
        write_batch(counts, out.counts, batch_id)
        write_batch(milestones(counts), out.notices, batch_id)
        write_batch(committed_positions(records, consumer_name), out.positions, batch_id)
    finally:
        records.unpersist()


def start_zone_consumer(
    records: DataFrame,
    load_registry: RegistryLoader,
    out: ConsumerOutputs,
    trigger: dict | None = None,
    resume_from: DataFrame | None = None,
    consumer_name: str = "zone-writer",
) -> StreamingQuery:
    """Start the consumer on a streaming DataFrame of stream records.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default runs
    until the available input is consumed (``availableNow``). A deployment
    would use ``{"processingTime": "3 seconds"}``. ``resume_from`` holds
    committed positions (``shard_id``, ``position``), one row per shard;
    records at or before them are skipped.
    """
    use_utc(records.sparkSession)
    if resume_from is not None:
        records = positions.after_positions(records, resume_from)
    return (
        records.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(df, batch_id, load_registry, out, consumer_name)
        )
        .option("checkpointLocation", out.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def keyed_store(spark: SparkSession, out: ConsumerOutputs) -> DataFrame:
    """The consumer's store resolved to one row per key, newest batch first."""
    log = read_batches(spark, out.store)
    current = store.newest_per_key(log, ("batch_id", *store.REGISTRY_CHOICE), store.ITEM_COLUMNS)
    return current.select(
        F.col("device_id").cast("int").alias("device_id"),
        *(c for c in store.ITEM_COLUMNS if c != "device_id"),
    )


def written_counts(spark: SparkSession, out: ConsumerOutputs) -> DataFrame:
    """Per micro-batch that wrote rows: batch id, rows, running total."""
    return read_batches(spark, out.counts).where(F.col("n") > 0).select(
        F.col("batch_id").cast("bigint").alias("batch_id"), "n", "total"
    )


def milestones(counts: DataFrame, every: int = MILESTONE_EVERY) -> DataFrame:
    """A notice for every multiple of ``every`` the running total passes.

    A batch moving the total from ``a`` to ``b`` crosses the multiples
    ``every * k`` for ``a div every < k <= b div every``.
    """
    lo = F.floor((F.col("total") - F.col("n")) / every) + 1
    hi = F.floor(F.col("total") / every)
    ks = F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    head, tail = MILESTONE_NOTICE.split("{n}")
    return counts.select(F.explode(ks).alias("k")).select(
        (F.col("k") * every).cast("bigint").alias("record_count")
    ).select(
        "record_count",
        F.concat(F.lit(head), F.col("record_count").cast("string"), F.lit(tail)).alias("message"),
    )


def quarantined(spark: SparkSession, out: ConsumerOutputs) -> DataFrame:
    """Records the consumer set aside, with reasons."""
    return read_batches(spark, out.quarantine).drop("batch_id")

