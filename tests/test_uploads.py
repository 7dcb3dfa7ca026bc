"""Upload jobs against a plain-Python reading of the same line tables."""

import csv
import io
import json
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from zonewise.operators import envelopes, publish, readings, registry
from zonewise.plans import uploads
from zonewise.sinks.tables import append_rows, read_rows
from zonewise.sources.tables import read_table

BOM = "﻿"
SCALES = [s for s in ("sf0.01", "sf0.1", "odd") if os.path.isdir(table_dir(s))]


def _files(spark, folder, table):
    files = defaultdict(list)
    for r in read_table(spark, folder, table).collect():
        files[r.file_key].append((r.line_no, r.line))
    return {k: sorted(v) for k, v in files.items()}


def _cells(text):
    return next(csv.reader(io.StringIO(text))) if text else [""]


def _parse(files):
    """(file_key, line_no, header names, header as written, cells) per data line."""
    out = []
    for key, lines in files.items():
        header_raw = lines[0][1].rstrip("\r") if lines and lines[0][0] == 1 else None
        for no, line in lines:
            text = line.rstrip("\r")
            if no == 1 or text == "":
                continue
            written = _cells(header_raw) if header_raw is not None else []
            names = [written[0].removeprefix(BOM), *written[1:]] if written else []
            out.append((key, no, names, written, _cells(text), line))
    return out


def _bound(names, cells, header):
    if header not in names:
        return None
    i = names.index(header)
    return cells[i] if i < len(cells) else None


@pytest.mark.parametrize("scale", SCALES)
def test_scan_sensor_csv(spark, scale):
    folder = table_dir(scale)
    heads = ["Device ID", "Speed (km/h)", "Power (watts)", "Elevation (m)"]
    want = Counter(
        (key, no, *(_bound(names, cells, h) for h in heads))
        for key, no, names, _, cells, _ in _parse(_files(spark, folder, "sensor_lines"))
    )
    got = Counter(tuple(r) for r in uploads.scan_sensor_csv(spark, folder).collect())
    assert got == want


def _content(pairs):
    return frozenset((k.removeprefix(BOM), v) for k, v in pairs if v is not None)


@pytest.mark.parametrize("scale", [s for s in SCALES if s != "sf0.1"])
def test_upload_delivery_check(spark, scale):
    folder = table_dir(scale)
    arrived = set()
    for row in read_table(spark, folder, "stream_records").select("payload").distinct().collect():
        try:
            data = json.loads(row.payload)["data"]
            arrived.add(_content(data.items()))
        except (ValueError, TypeError, KeyError, AttributeError):
            pass
    files = _files(spark, folder, "sensor_lines")
    sent = {key: [] for key in files}
    for key, no, _, written, cells, _ in _parse(files):
        cells = [*cells, *[None] * len(written)][:len(written)]
        if any(c is not None and re.search(r"\S", c) for c in cells):
            sent[key].append((no, _content(zip(written, cells)) in arrived))
    want = {
        (key, len(rows), len(lost := [no for no, there in rows if not there]), min(lost, default=None))
        for key, rows in sent.items()
    }
    got = uploads.upload_delivery_check(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_a_digest_ignores_order_marks_and_missing_cells(spark):
    maps = [[("a", "1"), ("b", "2")], [("b", "2"), (BOM + "a", "1"), ("c", None)], [("a", "1"), ("b", "2 ")], [("A", "1"), ("b", "2")]]
    df = spark.createDataFrame([(dict(m),) for m in maps], "m map<string,string>")
    first, same, spaces, case = (r[0] for r in df.select(publish.cells_digest(F.col("m"))).collect())
    assert first == same and len({first, spaces, case}) == 3


def _int(text):
    if text is None:
        return None
    t = text.strip()
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(t)
    return value if -(2**31) <= value < 2**31 else None


@pytest.mark.parametrize("scale", SCALES)
def test_sensor_publish_and_report(spark, scale):
    import json

    folder = table_dir(scale)
    files = _files(spark, folder, "sensor_lines")
    want = Counter()
    report = {}
    for key, lines in files.items():
        report[key] = [lines[0][1].startswith(BOM), lines[0][1].rstrip("\r").removeprefix(BOM), 0, 0, 0]
    for key, no, names, written, cells, _ in _parse(files):
        paired = [cells[i] if i < len(cells) else None for i in range(len(written))]
        record_key = next((c for c in paired if c is not None and c.strip() != ""), None)
        report[key][2] += 1
        if record_key is None:
            report[key][4] += 1
            continue
        report[key][3] += 1
        want[(key, no, record_key, tuple(sorted(zip(written, paired), key=str)))] += 1
    published = uploads.sensor_publish(spark, folder).collect()
    got = Counter()
    for r in published:
        env = json.loads(r.value)
        assert env["device_id"] == r.record_key and env["timestamp"] == r.timestamp
        assert env["data"] == dict(r.data)
        assert r.partition_key == f"{r.record_key}:{r.timestamp}"
        got[(r.file_key, r.line_no, r.record_key, tuple(sorted(r.data.items(), key=str)))] += 1
    assert got == want
    total = uploads.publish_total(spark, folder).first()
    assert total.record_count == len(published)
    assert total.message == f"Total records added: {len(published)}."
    got_report = {r.file_key: [r.header_has_bom, r.header, r.data_lines, r.published, r.blank_rows]
                  for r in uploads.sensor_file_report(spark, folder).collect()}
    assert got_report == report


def test_repeated_header_name_keeps_its_last_cell(spark):
    from zonewise.operators.publish import sensor_publish

    # Made-up upload whose header names the speed column twice.
    lines = spark.createDataFrame(
        [("f.csv", 1, "Device ID,Speed (km/h),Speed (km/h)"), ("f.csv", 2, "7,10,20"), ("f.csv", 3, ",,")],
        "file_key string, line_no int, line string",
    )
    rows = sensor_publish(lines).collect()
    assert [(r.record_key, dict(r.data)) for r in rows] == [
        ("7", {"Device ID": "7", "Speed (km/h)": "20"})
    ]


def test_appends_add_up_and_an_unfinished_one_does_not_count(spark, scratch_dir):
    root = os.path.join(scratch_dir, "appended")
    rows = spark.createDataFrame([(1, "A"), (2, None)], "device_id int, cyclist string")
    assert Counter(append_rows(rows, root).collect()) == Counter(rows.collect())
    assert append_rows(rows.limit(0), root).count() == 0
    append_rows(rows, root)
    unfinished = os.path.join(root, "load-9")
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    assert Counter(read_rows(spark, root).collect()) == Counter(rows.collect() * 2)


@pytest.mark.parametrize("scale", SCALES)
def test_sensor_files_to_zones_equals_zoning_the_messages(spark, scale):
    folder = table_dir(scale)
    sent = uploads.sensor_publish(spark, folder).withColumnRenamed("value", "payload")
    records = sent.select("file_key", "line_no", "payload", F.lit("s").alias("shard_id"), F.lit(0).cast("long").alias("seq_no"))
    decoded = envelopes.usable_envelopes(records, "file_key", "line_no", "shard_id", "seq_no").select(
        "file_key", "line_no", "shard_id", "seq_no", *envelopes.envelope_columns(F.col("_env"))
    )
    clean = readings.clean_readings(decoded, keep=("file_key", "line_no"))
    want = readings.zone_readings(clean, read_table(spark, folder, "rider_thresholds"))
    got = uploads.sensor_files_to_zones(spark, folder)
    columns = [c for c in got.columns if c != "timestamp"]
    assert Counter(got.select(columns).collect()) == Counter(want.select(columns).collect())
    assert got.where("timestamp is null").count() == 0 and got.count() > 0
