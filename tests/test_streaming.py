"""Streaming jobs equal their batch counterparts, also across a restart."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from zonewise.operators import metrics, positions
from zonewise.plans import readings, rides, streams
from zonewise.plans.common import Telemetry
from zonewise.sources.tables import TABLE_SCHEMAS, read_table
from zonewise.streaming import consumer, live, ride_metrics
from zonewise.streaming.batches import read_batch, read_batches, write_batch
from zonewise.streaming.sources import stream_table


def _split_stream(spark, folder, parts=4):
    """Stream records cut into ``parts`` files in arrival order, in a new folder."""
    staged = tempfile.mkdtemp(prefix="zonewise-stream-")
    read_table(spark, folder, "stream_records").repartitionByRange(parts, "arrival_ts", "seq_no") \
        .sortWithinPartitions("arrival_ts").write.parquet(os.path.join(staged, "all"))
    return sorted(glob.glob(os.path.join(staged, "all", "part-*.parquet")))


def _land(files, landing, start=0):
    """Copy files into the landing folder with increasing modification times."""
    for i, f in enumerate(files):
        target = shutil.copy(f, landing)
        os.utime(target, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def _stream(spark, landing):
    return spark.readStream.schema(TABLE_SCHEMAS["stream_records"]) \
        .option("maxFilesPerTrigger", 1).parquet(landing)


def _multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_consumer_survives_a_restart(spark, scratch_dir):
    folder = table_dir("sf0.001")
    files = _split_stream(spark, folder)
    landing = os.path.join(scratch_dir, "consumer_landing")
    os.makedirs(landing)
    out = consumer.ConsumerOutputs(os.path.join(scratch_dir, "consumer_run"))

    def loader():
        return read_table(spark, folder, "rider_thresholds")

    _land(files[:2], landing)
    q = consumer.start_zone_consumer(_stream(spark, landing), loader, out)
    q.awaitTermination()
    # Replaying an already committed batch rewrites its own folders only.
    first = read_batch(spark, out.store, 0).count()
    consumer.process_batch(spark.read.parquet(files[0]), 0, loader, out)
    assert read_batch(spark, out.store, 0).count() == first
    _land(files[2:], landing, start=2)
    q = consumer.start_zone_consumer(_stream(spark, landing), loader, out)
    q.awaitTermination()

    counts = consumer.written_counts(spark, out).orderBy("batch_id").collect()
    assert len(counts) == 4
    totals = [c.total for c in counts]
    assert totals == sorted(set(totals))
    expected_rows = readings.zoned_readings(spark, folder).count()
    assert totals[-1] == expected_rows == sum(c.n for c in counts)

    store = consumer.keyed_store(spark, out)
    batch = readings.zoned_readings(spark, folder)
    assert store.count() == batch.select("device_id", "timestamp", "seq_no").distinct().count()
    key_measures = ["device_id", "timestamp", "seq_no", "speed_km_per_h", "power_watts", "elevation_m"]
    assert _multiset(store.select(*key_measures)) == _multiset(batch.select(*key_measures).distinct())

    rejected = consumer.quarantined(spark, out)
    assert _multiset(rejected.select("shard_id", "seq_no", "reason")) == _multiset(
        readings.quarantine_bad_records(spark, folder).select("shard_id", "seq_no", "reason")
    )
    notices = [m.record_count for m in read_batches(spark, out.notices).collect()]
    assert sorted(notices) == list(range(100, expected_rows + 1, 100))


def test_live_counts_and_alert_feed_equal_batch(spark, scratch_dir):
    folder = table_dir("sf0.001")
    files = _split_stream(spark, folder, parts=3)
    landing = os.path.join(scratch_dir, "live_landing")
    os.makedirs(landing)
    registry = read_table(spark, folder, "rider_thresholds")
    root = os.path.join(scratch_dir, "live_counts")
    # Stop after the first file and restart: the aggregation state resumes.
    _land(files[:1], landing)
    live.start_rider_zone_counts(_stream(spark, landing), registry, root).awaitTermination()
    _land(files[1:], landing, start=1)
    live.start_rider_zone_counts(_stream(spark, landing), registry, root).awaitTermination()
    got = live.rider_zone_counts(spark, root)
    zoned = readings.zoned_readings(spark, folder)
    want = zoned.groupBy("device_id", "cyclist", "threshold_speed").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("zone") == "Red zone").alias("red_readings"),
        F.max("timestamp").alias("last_ts"),
    )
    assert _multiset(got) == _multiset(want.select(*got.columns))

    root = os.path.join(scratch_dir, "live_alerts")
    live.start_red_zone_feed(_stream(spark, landing), registry, root).awaitTermination()
    alerts = live.red_zone_alerts(spark, root)
    assert _multiset(alerts) == _multiset(zoned.where(F.col("zone") == "Red zone").select(*alerts.columns))


def test_live_registry_edits_reach_later_batches(spark, scratch_dir):
    folder = table_dir("sf0.001")
    files = _split_stream(spark, folder, parts=2)
    landing = os.path.join(scratch_dir, "live_registry_landing")
    os.makedirs(landing)
    registry_root = os.path.join(scratch_dir, "live_registry_table")
    base = read_table(spark, folder, "rider_thresholds")
    base.write.parquet(os.path.join(registry_root, "v0"))
    current = {"path": os.path.join(registry_root, "v0")}

    def loader():
        return spark.read.parquet(current["path"])

    root = os.path.join(scratch_dir, "live_registry_run")
    _land(files[:1], landing)
    live.start_live_registry_zoning(_stream(spark, landing), loader, root).awaitTermination()
    # Every rider's threshold drops to -1, made up for the test.
    base.withColumn("threshold_speed", F.lit(-1)).write.parquet(os.path.join(registry_root, "v1"))
    current["path"] = os.path.join(registry_root, "v1")
    _land(files[1:], landing, start=1)
    live.start_live_registry_zoning(_stream(spark, landing), loader, root).awaitTermination()
    zoned = read_batches(spark, os.path.join(root, "zoned"))
    later = zoned.where(F.col("batch_id") == 1)
    assert later.count() > 0
    assert later.where(F.col("threshold_speed") != -1).count() == 0
    # Negative speeds up to the threshold are safe, and so are unreadable ones, stored as 0.
    wrong = (F.col("zone") == "Safe zone") & (F.col("speed_km_per_h") > 0)
    assert later.where(wrong | ((F.col("zone") == "Red zone") & (F.col("speed_km_per_h") <= -1))).count() == 0
    assert later.where(F.col("zone") == "Red zone").count() > 0
    earlier = zoned.where(F.col("batch_id") == 0)
    assert earlier.where(F.col("threshold_speed") == -1).count() == 0


def test_resuming_in_several_bounded_batches_equals_one_batch(spark, scratch_dir):
    folder = table_dir("sf0.001")
    table = os.path.join(scratch_dir, "bounded", "stream_records.parquet")
    os.makedirs(table)
    _land(_split_stream(spark, folder), table)
    whole = stream_table(spark, os.path.dirname(table))
    # A bound below any file's size takes one file at a time.
    parts = stream_table(spark, os.path.dirname(table), batch_bytes=1)
    commits = positions.latest_commits(read_table(spark, folder, "shard_checkpoints"))
    # Shards without a commit are read from their start.
    commits = commits.where((F.col("consumer") == "zone-writer") & (F.col("shard_id") < "shard-003"))
    runs = [streams.consume(records, folder, "resume_test", resume_from=commits) for records in (whole, parts)]
    assert [read_batches(spark, out.counts).count() for out in runs] == [1, 4]
    measures = ["device_id", "timestamp", "seq_no", "speed_km_per_h", "power_watts", "elevation_m"]
    one, several = (
        [
            _multiset(consumer.keyed_store(spark, out).select(measures)),
            _multiset(read_batches(spark, out.notices).drop("batch_id")),
            _multiset(consumer.latest_positions(spark, out)),
            _multiset(consumer.quarantined(spark, out)),
        ]
        for out in runs
    )
    assert one == several and all(one[:3])


def _batch_metrics(spark, folder):
    """The batch queries' changes and red time of the stream in ``folder``."""
    enriched = Telemetry(spark, folder).enriched()
    scanned = metrics.with_changes(metrics.scanned_series(enriched.distinct().withColumn("listed", F.lit(1))))
    rows = scanned.withColumn("red_micros", metrics.red_duration().cast("bigint"))
    registry = read_table(spark, folder, "rider_thresholds")
    listed = registry.groupBy(F.struct(*registry.columns).alias("_r")).count()
    rider = F.struct(F.col("device_id").cast("bigint").alias("device_id"), "cyclist", "threshold_speed")
    rows = rows.withColumn("_r", rider).join(listed, "_r")
    return rows.select("*", F.explode(F.sequence(F.lit(1), "count")))


@pytest.mark.parametrize("cut", ["one batch", "a batch a shard", "newest first"])
def test_ride_metrics_do_not_depend_on_the_batches(spark, scratch_dir, cut):
    folder = table_dir("sf0.001")
    records = read_table(spark, folder, "stream_records")
    parts = {
        "one batch": records.coalesce(1),
        "a batch a shard": records.repartitionByRange(8, "shard_id"),
        "newest first": records.orderBy(F.desc("arrival_ts")).coalesce(1).repartitionByRange(5, F.desc("arrival_ts")),
    }[cut]
    staged = tempfile.mkdtemp(prefix="zonewise-cut-")
    parts.write.parquet(os.path.join(staged, "all"))
    landing, root = tempfile.mkdtemp(prefix="zonewise-land-"), tempfile.mkdtemp(prefix="zonewise-metrics-")
    _land(sorted(glob.glob(os.path.join(staged, "all", "part-*.parquet"))), landing)
    # The stream stops after every run and is started again from its checkpoint.
    rows = ride_metrics.device_readings(_stream(spark, landing))
    ride_metrics.start_ride_metrics(rows, root).awaitTermination()
    registry = read_table(spark, folder, "rider_thresholds")
    got = ride_metrics.ride_metrics(spark, root, registry)
    assert _multiset(got) == _multiset(_batch_metrics(spark, folder).select(*got.columns))
    red = ride_metrics.red_time(spark, root, registry)
    assert _multiset(red) == _multiset(rides.time_in_red_zone(spark, folder).select(*red.columns))


def test_late_readings_correct_their_neighbours(spark, scratch_dir):
    # Made-up readings of one device, days apart; each batch falls between earlier ones.
    day = 86_400

    def batch(*rows):
        data = [("s", seq, seconds, 5, speed, 100, None) for seq, seconds, speed in rows]
        return spark.createDataFrame(data, ride_metrics.READING_SCHEMA.replace("timestamp timestamp", "timestamp bigint")) \
            .withColumn("timestamp", F.timestamp_seconds("timestamp"))

    registry = spark.createDataFrame([(5, "A", 30)], "device_id bigint, cyclist string, threshold_speed int")
    root = os.path.join(scratch_dir, "late_readings")
    ride_metrics.process_batch(batch((1, 0, 31), (2, 9 * day, 40)), 0, root)
    ride_metrics.process_batch(batch((3, 4 * day, None)), 1, root)
    ride_metrics.process_batch(batch((4, 2 * day, 35), (1, 0, 31)), 2, root)
    ride_metrics.process_batch(batch((4, 2 * day, 35)), 2, root)
    ride_metrics.process_batch(batch(), 3, root)
    got = {r.seq_no: (r.speed_change, r.red_micros // 1_000_000)
           for r in ride_metrics.ride_metrics(spark, root, registry).collect()}
    assert got == {1: (None, 2 * day), 4: (4, 2 * day), 3: (None, 0), 2: (None, 0)}


def _land_by_shard(spark, folder, landing):
    """Three shards, a file and a trigger each, the last one delivered twice."""
    records = read_table(spark, folder, "stream_records")
    shards = sorted(r[0] for r in records.select("shard_id").distinct().collect())[:3]
    for i, shard in enumerate([*shards, shards[-1]]):
        staged = os.path.join(tempfile.mkdtemp(prefix="zonewise-shard-"), f"shard{i}")
        records.where(F.col("shard_id") == shard).coalesce(1).write.parquet(staged)
        _land(glob.glob(os.path.join(staged, "part-*.parquet")), landing, start=i)
    return shards


def test_lagging_shards_keep_every_record(spark, scratch_dir):
    folder = table_dir("sf0.001")
    registry = read_table(spark, folder, "rider_thresholds").distinct()
    landing = os.path.join(scratch_dir, "shard_landing")
    os.makedirs(landing)
    shards = _land_by_shard(spark, folder, landing)
    root = os.path.join(scratch_dir, "shard_changes")
    ride_metrics.start_ride_metrics(ride_metrics.device_readings(_stream(spark, landing)), root).awaitTermination()
    key = ["shard_id", "seq_no", "device_id", "cyclist", "threshold_speed"]
    want = rides.speed_change(spark, folder).where(F.col("shard_id").isin(shards)).select(*key).distinct()
    assert _multiset(ride_metrics.ride_metrics(spark, root, registry).select(*key)) == _multiset(want)

    root = os.path.join(scratch_dir, "shard_hours")
    live.start_rider_hourly_counts(_stream(spark, landing), registry, root).awaitTermination()
    got = live.rider_hourly_counts(spark, root)
    records = read_table(spark, folder, "stream_records").where(F.col("shard_id").isin(shards))
    twice = records.unionAll(records.where(F.col("shard_id") == shards[-1]))
    zoned = live.zoned_stream(twice, registry).where(F.col("timestamp").isNotNull())
    want = zoned.groupBy(
        F.date_trunc("hour", "timestamp").alias("hour_start"), "device_id", "cyclist", "threshold_speed"
    ).agg(F.count(F.lit(1)).alias("readings"),
          F.count_if(F.col("zone") == "Red zone").alias("red_readings"))
    assert _multiset(got) == _multiset(want.select(*got.columns))


def test_an_empty_or_unfinished_attempt(spark, scratch_dir):
    sink = os.path.join(scratch_dir, "attempts")
    assert read_batches(spark, sink) is None
    write_batch(spark.range(3), sink, 0)
    write_batch(spark.range(2), sink, 1)
    write_batch(spark.range(0), sink, 0)
    assert read_batch(spark, sink, 0).count() == 0
    assert sorted(tuple(r) for r in read_batches(spark, sink).collect()) == [(0, 1), (1, 1)]
    # An attempt still being written has no mark of its commit yet.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        os.path.join(sink, "batch_id=1", "attempt=9")
    )
    assert read_batches(spark, sink).count() == 2
