"""Bucketed series scans equal whole-series scans; sketches stay in tolerance."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from zonewise.operators.series import series_scan
from zonewise.plans import stream_reports
from zonewise.plans.common import Telemetry


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rider = rng.choice([(1, "a", 30), (1, "a", None), (2, None, 25), (3, "c", 20)])
        ts = 1_700_000_000_000_000 + rng.randrange(0, 600) * 1_000_000  # many ties
        speed = rng.choice([None, *range(10, 50)])
        red = speed is not None and rider[2] is not None and speed > rider[2]
        rows.append((*rider, ts, i, "s", speed, "Red zone" if red else "Safe zone"))
    return rows


@pytest.mark.parametrize("bucket_micros", [1_000_000, 7_000_000, 3_600_000_000])
def test_bucketed_scan_equals_brute_force(spark, bucket_micros):
    rows = _rows()
    df = spark.createDataFrame(
        rows,
        "device_id int, cyclist string, threshold_speed int, ts_us long, seq_no long, "
        "shard_id string, speed int, zone string",
    ).withColumn("timestamp", F.timestamp_micros("ts_us"))
    # Small buckets cut every series into many pieces, so seams matter; an
    # hour-wide bucket holds whole series.
    got = series_scan(
        df, key=("device_id", "cyclist", "threshold_speed"), carry=("speed",),
        flag=F.col("zone") == "Red zone", bucket_micros=bucket_micros,
    ).select("seq_no", F.col("prev.speed").alias("prev_speed"),
             F.col("prev").isNull().alias("first"), F.unix_micros("next_ts").alias("next_ts"),
             "pos", "flag_pos").collect()
    series = defaultdict(list)
    for r in rows:
        series[r[:3]].append(r)
    want = {}
    for members in series.values():
        members.sort(key=lambda r: (r[3], r[4], r[5]))
        reds = 0
        for i, r in enumerate(members):
            reds += r[7] == "Red zone"
            prev = members[i - 1] if i else None
            nxt = members[i + 1] if i + 1 < len(members) else None
            want[r[4]] = (prev[6] if prev else None, prev is None, nxt[3] if nxt else None, i + 1, reds)
    assert {r.seq_no: (r.prev_speed, r.first, r.next_ts, r.pos, r.flag_pos) for r in got} == want


def _rank_ok(values, got, q):
    """``got`` is a value whose rank range meets ceil(q*n) within 0.01*n."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    return hi >= lo and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_speed_quantiles_within_rank_tolerance(spark):
    folder = table_dir("sf0.01")
    rows = Telemetry(spark, folder).clean(dedup=True).where(
        F.col("device_id").isNotNull() & F.col("speed_km_per_h").isNotNull()
    ).select("device_id", "speed_km_per_h").collect()
    speeds = defaultdict(list)
    for r in rows:
        speeds[r.device_id].append(r.speed_km_per_h)
    for r in stream_reports.approx_speed_quantiles(spark, folder).collect():
        assert r.readings == len(speeds[r.device_id])
        assert _rank_ok(speeds[r.device_id], r.p50_speed, 0.5)
        assert _rank_ok(speeds[r.device_id], r.p95_speed, 0.95)


def test_arrival_delays_and_active_devices(spark):
    folder = table_dir("sf0.01")
    t = Telemetry(spark, folder)
    rows = t.clean(dedup=True, keep=("arrival_ts",)).where(F.col("timestamp").isNotNull()).select(
        "shard_id", "device_id",
        ((F.unix_micros("arrival_ts") - F.unix_micros("timestamp")) / 1000.0).alias("d"),
        F.to_date("timestamp").alias("day"),
    ).collect()
    delays, devices, counts = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in rows:
        delays[r.shard_id].append(r.d)
        if r.device_id is not None:
            devices[r.day].add(r.device_id)
            counts[r.day] += 1
    for r in stream_reports.arrival_delay_quantiles(spark, folder).collect():
        assert r.records == len(delays[r.shard_id])
        assert r.max_delay_ms == max(delays[r.shard_id])
        assert _rank_ok(delays[r.shard_id], r.p50_delay_ms, 0.5)
        assert _rank_ok(delays[r.shard_id], r.p99_delay_ms, 0.99)
    for r in stream_reports.approx_active_devices_per_day(spark, folder).collect():
        assert r.readings == counts[r.day]
        assert abs(r.devices - len(devices[r.day])) <= 0.05 * len(devices[r.day])


def test_arrival_scan_does_not_depend_on_bucket_width(spark):
    from collections import Counter

    from zonewise.operators.arrival import out_of_order

    t = Telemetry(spark, table_dir("sf0.01"))
    rows = t.clean(dedup=True, keep=("arrival_ts",)).where(
        F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    results = [
        Counter(tuple(r) for r in out_of_order(rows, bucket_micros=width).collect())
        for width in (1_000_000, 60_000_000, 86_400_000_000)
    ]
    assert results[0] == results[1] == results[2]
    assert sum(r[2] for r in results[0]) > 0
