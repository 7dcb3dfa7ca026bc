"""Hand-worked edge cases of cleaning, zoning, metrics and progress counts."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tests.edge_tables import envelope, seq_of, write_tables
from zonewise.operators.store import document_json, store_rows, upsert
from zonewise.plans import readings, rides, store
from zonewise.streaming.consumer import milestones


def _folder(spark, scratch_dir, name, **kw):
    folder = os.path.join(scratch_dir, name)
    write_tables(spark, folder, **kw)
    return folder


def test_zoning_edge_cases(spark, scratch_dir):
    folder = _folder(spark, scratch_dir, "edge_zoning")
    rows = readings.zoned_readings(spark, folder).collect()
    by_seq = {}
    for r in rows:
        by_seq.setdefault(r.seq_no, []).append(r)

    def one(label):
        found = by_seq[seq_of(label)]
        assert len(found) == 1
        return found[0]

    assert (one("red").speed_km_per_h, one("red").zone) == (31, "Red zone")
    assert one("equal").zone == "Safe zone"
    assert (one("fraction").speed_km_per_h, one("fraction").zone) == (30, "Safe zone")
    assert (one("empty_speed").speed_km_per_h, one("empty_speed").zone) == (0, "Safe zone")
    assert (one("overflow").speed_km_per_h, one("overflow").zone) == (0, "Safe zone")
    assert (one("na_negative_threshold").speed_km_per_h, one("na_negative_threshold").zone) == (0, "Safe zone")
    assert (one("null_threshold").zone, one("null_threshold").threshold_speed) == ("Safe zone", None)
    twice = sorted((r.cyclist, r.zone) for r in by_seq[seq_of("twice_registered")])
    assert twice == [("D", "Red zone"), ("E", "Safe zone")]
    for dropped in ("unregistered", "blank_id", "null_ts", "broken"):
        assert seq_of(dropped) not in by_seq
    assert one("bad_ts").timestamp is None and one("bad_ts").zone == "Red zone"
    assert one("no_bom").zone == "Red zone"
    assert one("null_power").power_watts == 0


def test_quarantine_keeps_the_rest(spark, scratch_dir):
    folder = _folder(spark, scratch_dir, "edge_quarantine")
    bad = readings.quarantine_bad_records(spark, folder).collect()
    assert [r.seq_no for r in bad] == [seq_of("broken")]
    assert bad[0].reason == "not JSON text"
    decoded = readings.decode_envelopes(spark, folder).count()
    assert decoded == 14


def test_documents_omit_null_members(spark, scratch_dir):
    folder = _folder(spark, scratch_dir, "edge_documents")
    zoned = readings.zoned_readings(spark, folder).where(F.col("seq_no") == seq_of("null_threshold"))
    doc = json.loads(document_json(store_rows(zoned)).first().document)
    assert "threshold_speed" not in doc
    assert doc["speed_km_per_h"] == 99 and doc["zone"] == "Safe zone"
    assert doc["timestamp"] == "2026-05-04T10:00:00.000Z"


def test_changes_and_red_time_worked_example(spark, scratch_dir):
    # Device 101 (threshold 30) at 0, 3, 9, 12, 15 s with speeds 28, 33, 35, blank, 31.
    t0 = dt.datetime(2026, 5, 4, 10, 0, 0)
    speeds = [(0, "28"), (3, "33"), (9, "35"), (12, ""), (15, "31")]
    payloads = [
        (f"r{i}", envelope("101", s, ts=(t0 + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%S.%f")))
        for i, (sec, s) in enumerate(speeds)
    ]
    folder = _folder(spark, scratch_dir, "edge_metrics", payloads=payloads,
                     registry=[(101, "A", 30)])
    changes = [r.speed_change for r in rides.speed_change(spark, folder).orderBy("timestamp").collect()]
    assert changes == [None, 5, 2, None, None]
    red = rides.time_in_red_zone(spark, folder).collect()
    assert [(r.readings, r.red_micros) for r in red] == [(5, 9_000_000)]
    episodes = rides.red_zone_episodes(spark, folder).orderBy("start_ts").collect()
    assert [(e.readings, e.red_micros) for e in episodes] == [(2, 9_000_000), (1, 0)]
    assert episodes[1].end_ts is None


def test_registry_listed_twice_repeats_metric_rows(spark, scratch_dir):
    payloads = [("a", envelope("101", "31")), ("b", envelope("101", "35", ts="2026-05-04T10:00:05.000000"))]
    folder = _folder(spark, scratch_dir, "edge_listed", payloads=payloads,
                     registry=[(101, "A", 30), (101, "A", 30)])
    rows = rides.speed_change(spark, folder).collect()
    assert sorted(r.speed_change if r.speed_change is not None else -1 for r in rows) == [-1, -1, 4, 4]
    top = rides.top_red_time_riders(spark, folder).collect()
    assert [(t.rank, t.red_micros) for t in top] == [(1, 5_000_000)]


def test_milestones_cross_each_multiple_once(spark):
    counts = spark.createDataFrame(
        [(0, 60, 60), (1, 30, 90), (2, 10, 100), (3, 250, 350)], "batch_id long, n long, total long"
    )
    got = [r.record_count for r in milestones(counts).orderBy("record_count").collect()]
    assert got == [100, 200, 300]


def test_documents_round_trip_to_store_items(spark):
    import json as _json

    from tests.conftest import table_dir
    from zonewise.plans import store as store_jobs

    folder = table_dir("sf0.001")
    items = {(r.device_id, r.timestamp, r.seq_no): r for r in store_jobs.store_keyed_view(spark, folder).collect()}
    docs = store_jobs.store_documents_export(spark, folder).collect()
    assert len(docs) == len(items)
    for d in docs:
        item = items[(d.device_id, d.timestamp, d.seq_no)]
        doc = _json.loads(d.document)
        for field in ("device_id", "seq_no", "speed_km_per_h", "power_watts", "elevation_m",
                      "cyclist", "threshold_speed", "zone"):
            value = getattr(item, field)
            assert doc.get(field) == value if value is not None else field not in doc
        if item.timestamp is None:
            assert "timestamp" not in doc
        else:
            assert doc["timestamp"].endswith("Z") and len(doc["timestamp"]) == 24


def test_daily_red_share_splits_at_midnight_and_skips_pauses(spark, scratch_dir):
    # Threshold 30: red for 2 minutes before and 1 after midnight, safe for 4, then a long pause.
    t0 = dt.datetime(2026, 5, 4, 23, 58, 0)
    speeds = [(0, "31"), (180, "20"), (420, "35"), (90_000, "36")]
    payloads = [
        (f"r{i}", envelope("101", s, ts=(t0 + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%S.%f")))
        for i, (sec, s) in enumerate(speeds)
    ]
    folder = _folder(spark, scratch_dir, "edge_share", payloads=payloads, registry=[(101, "A", 30)])
    got = [
        (r.day.isoformat(), r.readings, r.covered_micros // 10**6, r.red_micros // 10**6)
        for r in rides.rider_red_share_by_day(spark, folder).orderBy("day").collect()
    ]
    assert got == [("2026-05-04", 1, 120, 120), ("2026-05-05", 2, 300, 60), ("2026-05-06", 1, 0, 0)]


def test_merging_again_changes_nothing(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    merged = store.zone_store_merge(spark, folder)
    again = upsert(merged, store_rows(readings.zoned_readings(spark, folder)))
    measures = ["device_id", "timestamp", "seq_no", "speed_km_per_h", "power_watts", "elevation_m"]
    assert merged.count() == again.count()
    assert merged.select(measures).exceptAll(again.select(measures)).count() == 0
