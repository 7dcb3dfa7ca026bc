"""Writers, whole-file readers, stream adapters and round trips."""

import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import table_dir
from zonewise.functions import lenient_int
from zonewise.operators import envelopes
from zonewise.operators.publish import encode_envelope
from zonewise.plans import store
from zonewise.sinks.tables import current_version, read_current, replace_table
from zonewise.streaming.sources import event_stream


def test_replace_table_is_atomic_by_version_and_idempotent(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store_versions")
    items = store.store_keyed_view(spark, table_dir("sf0.001"))
    replace_table(items, root)
    again = store.store_keyed_view(spark, table_dir("sf0.001"))
    replace_table(again, root)
    assert current_version(spark, root) == 1
    current = read_current(spark, root)
    assert current.exceptAll(items).count() == 0 and items.exceptAll(current).count() == 0


def test_event_stream_maps_broker_columns(spark):
    # A made-up broker record: key, value, partition, offset, append time.
    raw = spark.createDataFrame(
        [(b"7:2026-05-04T10:00:00.000000", b'{"data": {}}', 3, 42, "2026-05-04 10:00:01")],
        "key binary, value binary, partition int, offset long, timestamp string",
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    row = event_stream(raw).first()
    assert (row.shard_id, row.seq_no, row.partition_key, row.payload) == (
        "shard-003", 42, "7:2026-05-04T10:00:00.000000", '{"data": {}}'
    )


cells = st.one_of(st.none(), st.text(alphabet=" 0123456789.,+-exNA\t﻿", max_size=8))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(cells, cells, cells), min_size=1, max_size=20))
def test_decode_undoes_encode(spark, rows):
    headers = ["﻿Device ID", "Speed (km/h)", "Power (watts)"]
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)], "i int, a string, b string, c string"
    )
    data = F.create_map(*[x for h, c in zip(headers, "abc") for x in (F.lit(h), F.col(c))])
    encoded = df.select(
        "i", F.lit("k").alias("seq"),
        encode_envelope(F.lit("2026-05-04T10:00:00.000000"), data, F.col("a")).alias("payload"),
    )
    decoded = envelopes.usable_envelopes(encoded, "i").select(
        "i", *envelopes.envelope_columns(F.col("_env"))
    ).orderBy("i").collect()
    assert [(r.device_id_text, r.speed_text, r.power_text, r.envelope_key) for r in decoded] == [
        (a, b, c, a) for a, b, c in rows
    ]
    for r in encoded.collect():
        json.loads(r.payload)


numbers = st.text(alphabet="0123456789.+- ", min_size=0, max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=30))
def test_lenient_int_equals_the_legacy_cast(spark, values):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
        rows = df.select("i", lenient_int(F.col("v")).alias("ours"),
                         F.col("v").cast("int").alias("legacy")).orderBy("i").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert [r.ours for r in rows] == [r.legacy for r in rows]
