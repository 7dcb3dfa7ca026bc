"""Readings that a producer sent again in a later pass, under new timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonewise.constants import MEASURES
from zonewise.operators.series import series_scan
from zonewise.session import ensure_checkpoint_dir

#: Readings of one device in one window of the search for repeats.
BLOCK = 1000


def _stretches(placed: DataFrame, n: int) -> DataFrame:
    """Every run of ``n`` consecutive readings of a device, by the position of its first.

    Positions are cut into blocks, and the first readings of a block also
    close the one before it, so no window holds a whole series.
    """
    block, place = F.floor((F.col("pos") - 1) / BLOCK), F.pmod(F.col("pos") - 1, F.lit(BLOCK))
    blocks = F.when(place < n - 1, F.array(block, block - 1)).otherwise(F.array(block))
    inside = Window.partitionBy("device_id", "_part").orderBy("pos")
    content = F.array(*(F.lead("measures", i).over(inside) for i in range(n)))
    return (
        placed.select("device_id", "pos", F.struct(*MEASURES).alias("measures"), block.alias("_own"),
                      F.explode(blocks).alias("_part"))
        .select("device_id", "pos", "_own", "_part", content.alias("content"))
        .where((F.col("_own") == F.col("_part")) & F.col("content")[n - 1].isNotNull())
        .where(F.size(F.array_distinct("content")) > 1)
        .select("device_id", "pos", "content", F.xxhash64("content").alias("mark"))
    )


def republished_readings(readings: DataFrame, n: int = 5) -> DataFrame:
    """Readings in a stretch of ``n`` that repeats an earlier stretch of the same device.

    Stretches match when all measures are equal, NULL to NULL, and they share
    no reading. A stretch of one repeated value matches nothing, so standing
    still is no repeat. ``readings`` hold each record once, with a device and
    a time. A hash finds the few stretches that may repeat; their measures decide.
    """
    ensure_checkpoint_dir(readings.sparkSession)
    placed = series_scan(readings, key=("device_id",), carry=("seq_no",)).select(
        "shard_id", "seq_no", "timestamp", "device_id", "pos", *MEASURES
    )
    stretches = _stretches(placed, n)
    marks = stretches.groupBy("device_id", "mark").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    marks = marks.where(F.col("last") - F.col("first") >= n).select("device_id", "mark")
    likely = stretches.join(marks, ["device_id", "mark"], "left_semi").drop("mark").checkpoint()
    firsts = likely.groupBy("device_id", "content").agg(F.min("pos").alias("first"))
    again = likely.join(firsts, ["device_id", "content"]).where(F.col("pos") - F.col("first") >= n)
    covered = again.select("device_id", F.explode(F.sequence("pos", F.col("pos") + n - 1)).alias("pos")).distinct()
    return placed.join(covered, ["device_id", "pos"], "left_semi").select(
        "shard_id", "seq_no", "timestamp", "device_id"
    )
