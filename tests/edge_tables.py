"""Small made-up telemetry tables for edge-case tests.

All rows here are invented for the tests: payloads cover the byte-order
mark, JSON null cells, blank and junk cells, bad timestamps and a broken
envelope; the registry has a NULL threshold, a negative threshold and a
device registered twice.
"""

from __future__ import annotations

import datetime as dt
import json
import os

BOM = "﻿"
T0 = dt.datetime(2026, 5, 4, 10, 0, 0, tzinfo=dt.timezone.utc)

REGISTRY = [(101, "A", 30), (102, "B", None), (103, "C", -1), (104, "D", 20), (104, "E", 50)]


def envelope(device, speed, ts="2026-05-04T10:00:00.000000", bom=True, power="200", raw_ts=False):
    data = {(BOM if bom else "") + "Device ID": device, "Speed (km/h)": speed,
            "Power (watts)": power, "Elevation (m)": "100"}
    body = {"timestamp": ts, "data": data, "device_id": device}
    return json.dumps(body)


# (label, payload): one stream record each.
PAYLOADS = [
    ("red", envelope("101", "31")),
    ("equal", envelope("101", "30")),
    ("fraction", envelope("101", "30.9")),
    ("empty_speed", envelope("101", "")),
    ("overflow", envelope("101", "2147483648")),
    ("na_negative_threshold", envelope("103", "NA")),
    ("null_threshold", envelope("102", "99")),
    ("twice_registered", envelope("104", "30")),
    ("unregistered", envelope("999", "40")),
    ("blank_id", envelope("", "40")),
    ("null_ts", envelope("101", "31", ts=None)),
    ("bad_ts", envelope("101", "31", ts="not-a-time")),
    ("no_bom", envelope("101", "31", bom=False)),
    ("null_power", envelope("101", "31", power=None)),
    ("broken", "{bad"),
]


def write_tables(spark, folder: str, payloads=PAYLOADS, registry=REGISTRY) -> None:
    records = [
        (1000 + i, "shard-000", f"k{i}", T0 + dt.timedelta(seconds=i), payload)
        for i, (_, payload) in enumerate(payloads)
    ]
    spark.createDataFrame(
        records, "seq_no bigint, shard_id string, partition_key string, arrival_ts timestamp, payload string"
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "stream_records.parquet"))
    spark.createDataFrame(
        registry, "device_id bigint, cyclist string, threshold_speed int"
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "rider_thresholds.parquet"))


def seq_of(label: str, payloads=PAYLOADS) -> int:
    return 1000 + [p[0] for p in payloads].index(label)
