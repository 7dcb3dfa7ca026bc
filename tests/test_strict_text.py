"""Text that looks like numbers, times, cells or JSON but is not quite."""

from pyspark.sql import functions as F

from zonewise.functions.text import csv_cells, lenient_int, strict_int
from zonewise.functions.time import iso_timestamp
from zonewise.operators.envelopes import decode_envelopes, quarantine_bad_records


def test_a_final_line_end_is_part_of_the_text(spark):
    df = spark.createDataFrame([("25\u0085", "2026-05-04T10:00:00\n"), ("25", "2026-05-04T10:00:00")], "n string, t string")
    rows = df.select(lenient_int(F.col("n")), strict_int(F.col("n")), iso_timestamp(F.col("t")).isNull()).collect()
    assert [tuple(r) for r in rows] == [(None, None, True), (25, 25, False)]


def test_very_long_quoted_cells(spark):
    long = "x, " * 70_000
    df = spark.createDataFrame([(f'1,"{long}",3',), ('"a ""b"", c","d',)], "line string")
    assert [r[0] for r in df.select(csv_cells(F.col("line"))).collect()] == [["1", long, "3"], ['a "b", c', '"d']]


def test_only_whole_json_objects_are_envelopes(spark):
    # Made-up corrupt payloads.
    bad = ['{"data": {}} x', "{'data': {}}", '{"data": {"a": NaN}}', '{"data": {}},"y":{}', "NaN", "", None, '{"data": {}',
           '{"data":{}}}', '{"data":{}}} any text', '{"data":{}}] x', '{"data":{}},{"end":"1"}]', '[{"data":{}}]']
    good = ['{"data": {}}', ' {"data": {"Speed (km/h)": "3"}, "timestamp": "t"} ']
    rows = [("s", i, None, p) for i, p in enumerate(bad + good)]
    records = spark.createDataFrame(rows, "shard_id string, seq_no long, arrival_ts timestamp, payload string")
    kept = quarantine_bad_records(records).collect()
    assert {r["seq_no"] for r in kept} == set(range(len(bad)))
    assert all(r["reason"] for r in kept)
    assert decode_envelopes(records).count() == len(good)


def test_bare_numbers_keep_their_text(spark):
    payload = '{"timestamp": 1.50, "data": {"\\ufeffDevice ID": 7, "Speed (km/h)": 1e2, "Power (watts)" : 1.50, "Notes": "Speed (km/h): 1e2"}}'
    records = spark.createDataFrame([("s", 1, None, payload)], "shard_id string, seq_no long, arrival_ts timestamp, payload string")
    row = decode_envelopes(records).first()
    assert (row.ts_text, row.device_id_text, row.speed_text, row.power_text) == (None, "7", "1e2", "1.50")
