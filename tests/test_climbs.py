"""Climbs against all runs of readings, tried one by one."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import table_dir
from zonewise.operators.training import climbs
from zonewise.plans import rides
from zonewise.plans.common import Telemetry

COLUMNS = ("device_id", "shard_id", "seq_no", "at", "elevation_m", "power_watts")


def _expected(rows, gain=30, drop=10, pause=300_000_000):
    series = defaultdict(list)
    for row in set(rows):
        if row[4] is not None:
            series[row[0]].append(row)
    found = []
    for readings in series.values():
        readings.sort(key=lambda r: (r[3], r[2], r[1]))
        last_end = -1
        for i, first in enumerate(readings):
            top, end = first[4], None
            for j in range(i, len(readings)):
                row = readings[j]
                if row[4] < first[4] or top - row[4] >= drop or (j > i and row[3] - readings[j - 1][3] > pause):
                    break
                top = max(top, row[4])
                if row[4] == top and top - first[4] >= gain:
                    end = j
            if end is not None and end > last_end:
                last_end, run = end, readings[i:end + 1]
                watts = [r[5] for r in run if r[5] is not None]
                found.append((*first[:4], run[-1][3], len(run), run[-1][4] - first[4],
                              round(sum(watts) / len(watts), 6) if watts else None))
    return sorted(found)


def _found(table):
    rows = table.withColumns({c: F.unix_micros(c) for c in ("start_ts", "end_ts")}).collect()
    return sorted((*r[:7], None if r.avg_watts is None else round(r.avg_watts, 6)) for r in rows)


def _rows(table):
    return [tuple(r) for r in table.withColumn("at", F.unix_micros("timestamp")).select(*COLUMNS).collect()]


def test_climbs_of_the_stream(spark):
    folder = table_dir("sf0.01")
    expected = _expected(_rows(Telemetry(spark, folder).device_readings()))
    assert expected and _found(rides.climbs(spark, folder)) == expected


def test_climbs_with_ties_pauses_and_falls(spark):
    """Made-up series that mostly rise, with level parts, falls of any size and gaps near the limit."""
    draw = random.Random(3)
    rows = []
    for device in range(40):
        at, height = 0, 100
        for number in range(150):
            at += draw.choice([0, 1, 5, 5, 5, 300] + [301] * (number % 50 == 0)) * 1_000_000
            height += draw.choice([0, 0, 1, 3, 6, 9, -1, -3, -9] + [-10] * (number % 20 == 0))
            rows.append((device, f"s{number % 3}", number // 2, at, draw.choice([height] * 9 + [None]),
                         draw.choice([None, 200, 300])))
    table = spark.createDataFrame(
        rows, "device_id int, shard_id string, seq_no bigint, at bigint, elevation_m int, power_watts int"
    ).withColumn("timestamp", F.timestamp_micros("at"))
    expected = _expected(rows)
    assert len(expected) > 40 and _found(climbs(table)) == expected
