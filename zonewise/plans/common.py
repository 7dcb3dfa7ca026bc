"""Shared inputs of the jobs: the tables and the reading pipeline over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.operators import envelopes, readings
from zonewise.session import use_utc
from zonewise.sources.tables import read_table


class Telemetry:
    """Lazy views of the tables in ``folder`` and the readings derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def records(self) -> DataFrame:
        return self.table("stream_records")

    @property
    def registry(self) -> DataFrame:
        return self.table("rider_thresholds")

    def decoded(self) -> DataFrame:
        return envelopes.decode_envelopes(self.records)

    def clean(self, dedup: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
        """Clean readings; with ``dedup``, one per (shard_id, seq_no).

        Re-delivered copies are identical rows, so they are collapsed after
        typing: the shuffle then carries a few fixed-width columns instead of
        the JSON payload, and it runs as a hash aggregate.
        """
        clean = readings.clean_readings(self.decoded(), keep)
        if dedup:
            clean = readings.dedup_records(clean)
        return clean

    def device_readings(self, dedup: bool = True) -> DataFrame:
        """Clean readings that carry a device and a time, registered or not."""
        return self.clean(dedup).where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())

    def zoned(self, dedup: bool = False, fill: bool = True,
              registry: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
        reg = self.registry if registry is None else registry
        return readings.zone_readings(self.clean(dedup, keep), reg, fill)

    def enriched(self, registry: DataFrame | None = None) -> DataFrame:
        """Zoned, not zero-filled, one copy per record, timestamped rows only."""
        clean = self.clean(dedup=True).where(F.col("timestamp").isNotNull())
        reg = self.registry if registry is None else registry
        return readings.zone_readings(clean, reg, fill=False)
