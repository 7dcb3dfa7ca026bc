"""Streaming jobs run to completion over the tables in a folder.

Each job starts its stream on the stream table (or a landing folder),
processes everything available, stops, and returns the sink's final
contents. Run folders live below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.operators import positions
from zonewise.session import run_dir, use_utc
from zonewise.sources.tables import read_table
from zonewise.streaming import consumer, live, ride_metrics
from zonewise.streaming.batches import read_batches
from zonewise.streaming.sources import stream_table


def _finish(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _registry_loader(spark: SparkSession, folder: str):
    return lambda: read_table(spark, folder, "rider_thresholds")


def consume(records: DataFrame, folder: str, job: str, **options) -> consumer.ConsumerOutputs:
    """Run the zone consumer over all of ``records`` with the registry in ``folder``."""
    spark = records.sparkSession
    out = consumer.ConsumerOutputs(run_dir(spark, job))
    _finish(consumer.start_zone_consumer(records, _registry_loader(spark, folder), out, **options))
    return out


def run_zone_consumer(spark: SparkSession, folder: str, job: str) -> consumer.ConsumerOutputs:
    return consume(stream_table(spark, folder), folder, job)


def stream_zone_consumer(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer's keyed store after consuming the whole stream."""
    out = run_zone_consumer(spark, folder, "stream_zone_consumer")
    return consumer.keyed_store(spark, out)


def running_written_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer micro-batch: rows written and the running total."""
    out = run_zone_consumer(spark, folder, "running_written_count")
    return consumer.written_counts(spark, out)


def consumer_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Progress notices at every multiple of 100 rows the consumer wrote."""
    out = run_zone_consumer(spark, folder, "consumer_milestones")
    return read_batches(spark, out.notices).select("record_count", "message")


def stream_consumer_resume(spark: SparkSession, folder: str,
                           consumer_name: str = "zone-writer") -> DataFrame:
    """Restart a consumer after its committed positions; the store rows of what was waiting.

    Each batch commits the positions it reached, so a later run goes on from there.
    """
    commits = positions.latest_commits(read_table(spark, folder, "shard_checkpoints"))
    out = consume(
        stream_table(spark, folder), folder, "stream_consumer_resume",
        resume_from=commits.where(F.col("consumer") == F.lit(consumer_name)), consumer_name=consumer_name,
    )
    return consumer.keyed_store(spark, out)


def stream_rider_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-rider reading and red-zone counts maintained over the stream."""
    use_utc(spark)
    root = run_dir(spark, "stream_rider_zone_counts")
    _finish(live.start_rider_zone_counts(
        stream_table(spark, folder), read_table(spark, folder, "rider_thresholds"), root
    ))
    return live.rider_zone_counts(spark, root)


def stream_rider_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per rider and hour of reading time, counts kept on the stream."""
    use_utc(spark)
    root = run_dir(spark, "stream_rider_hourly_counts")
    _finish(live.start_rider_hourly_counts(
        stream_table(spark, folder), read_table(spark, folder, "rider_thresholds"), root
    ))
    return live.rider_hourly_counts(spark, root)


def stream_red_zone_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every red-zone reading, emitted as an alert as it is zoned."""
    use_utc(spark)
    root = run_dir(spark, "stream_red_zone_feed")
    _finish(live.start_red_zone_feed(
        stream_table(spark, folder), read_table(spark, folder, "rider_thresholds"), root
    ))
    return live.red_zone_alerts(spark, root)


def stream_zones_live_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The stream zoned against the registry as it stands at each micro-batch."""
    use_utc(spark)
    root = run_dir(spark, "stream_zones_live_registry")
    _finish(live.start_live_registry_zoning(
        stream_table(spark, folder), _registry_loader(spark, folder), root
    ))
    return live.live_zoned(spark, root)


def _ride_metrics(spark: SparkSession, folder: str, job: str) -> str:
    """Keep ride metrics over the whole stream; returns the run folder."""
    root = run_dir(spark, job)
    _finish(ride_metrics.start_ride_metrics(ride_metrics.device_readings(stream_table(spark, folder)), root))
    return root


def stream_ride_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered reading with its changes and red-zone time, kept right on the stream.

    Late readings get their own values and correct their neighbours', so the
    result doesn't depend on arrival order or on how the stream is cut.
    """
    root = _ride_metrics(spark, folder, "stream_ride_metrics")
    return ride_metrics.ride_metrics(spark, root, read_table(spark, folder, "rider_thresholds"))


def stream_ride_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered reading, the speed, elevation and power changes kept on the stream."""
    root = _ride_metrics(spark, folder, "stream_ride_changes")
    return ride_metrics.ride_metrics(spark, root, read_table(spark, folder, "rider_thresholds")).drop(
        "zone", "red_micros"
    )


def stream_time_in_red_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Running red-zone time per registry row, kept on the stream."""
    root = _ride_metrics(spark, folder, "stream_time_in_red_zone")
    return ride_metrics.red_time(spark, root, read_table(spark, folder, "rider_thresholds"))
