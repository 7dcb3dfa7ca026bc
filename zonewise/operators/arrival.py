"""Arrival order on the stream: readings that reach it behind newer ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonewise.operators.series import DEFAULT_BUCKET_MICROS
from zonewise.session import ensure_checkpoint_dir


def out_of_order(rows: DataFrame, bucket_micros: int = DEFAULT_BUCKET_MICROS,
                 materialize: bool = True) -> DataFrame:
    """Per device: records, how many arrived after a later-stamped one, worst lag.

    ``rows`` carries device_id, seq_no, timestamp and arrival_ts, one row per
    record. The running maximum of earlier timestamps (in arrival order) is
    a prefix scan; it is computed per (device, arrival bucket) and the
    buckets' maxima are carried forward from a one-row-per-bucket summary,
    so a busy device is split across tasks.
    """
    bucket = F.floor(F.unix_micros("arrival_ts") / F.lit(bucket_micros))
    rows = rows.select("device_id", "seq_no", "timestamp", "arrival_ts", bucket.alias("_b"))
    if materialize:
        # The window and the per-bucket summary both read one checkpointed
        # copy, so the stream is parsed once.
        ensure_checkpoint_dir(rows.sparkSession)
        rows = rows.checkpoint(eager=True)
    inside = (
        Window.partitionBy("device_id", "_b")
        .orderBy("arrival_ts", "seq_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = rows.select("*", F.max("timestamp").over(inside).alias("_local_max"))
    summary = local.groupBy("device_id", "_b").agg(F.max("timestamp").alias("_bucket_max"))
    before = (
        Window.partitionBy("device_id").orderBy("_b")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = summary.select("device_id", "_b", F.max("_bucket_max").over(before).alias("_carried"))
    joined = local.join(carried, ["device_id", "_b"])
    prior = F.greatest(F.col("_local_max"), F.col("_carried"))
    late = F.col("timestamp") < prior
    lag = F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))
    return joined.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("out_of_order"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0)).cast("bigint").alias("max_lag_micros"),
    )
