"""Physical plans: broadcast registry, no Python in the hot path, pruned scans."""

from tests.conftest import table_dir
from zonewise.plans import readings, rides


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_zoning_broadcasts_the_registry_and_stays_in_the_jvm(spark):
    plan = _plan(readings.zoned_readings(spark, table_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark):
    df = readings.unregistered_readings(spark, table_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<device_id:bigint>" in plan
    assert "partition_key" not in plan


def test_series_scan_parses_payloads_once(spark):
    # The window, the bucket summary and the seam join all read one
    # checkpointed copy of the typed rows instead of re-parsing the stream.
    plan = _plan(rides.speed_change(spark, table_dir("sf0.001")))
    assert "from_json" not in plan
    assert "ExistingRDD" in plan
    assert "ArrowEvalPython" not in plan
