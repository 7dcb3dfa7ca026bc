"""Consumer read positions on the sharded stream, and what waits beyond them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_commits(checkpoints: DataFrame) -> DataFrame:
    """Per (consumer, shard): the latest commit, even when it moved backwards."""
    latest = F.max_by(F.struct("commit_id", "seq_no"), F.struct("committed_at", "commit_id"))
    return checkpoints.groupBy("consumer", "shard_id").agg(latest.alias("c")).select(
        "consumer", "shard_id", F.col("c.commit_id").alias("commit_id"),
        F.col("c.seq_no").alias("position"),
    )


def after_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records past their shard's position; a NULL or absent position is the start.

    ``positions`` has one row per shard (``shard_id``, ``position``); Spark
    broadcasts it when its size allows, which it does for any real shard
    count.
    """
    pos = positions.select("shard_id", "position")
    joined = records.join(pos, "shard_id", "left")
    return joined.where(
        F.col("position").isNull() | (F.col("seq_no") > F.col("position"))
    ).drop("position")


def consumer_backlog(checkpoints: DataFrame, records: DataFrame) -> DataFrame:
    """Per consumer and shard: latest commit, position, pending records.

    Every consumer named in the checkpoints gets a row for every shard seen
    in either table. Records are counted once for all consumers: a record's
    level is the number of its shard's committed positions that lie before
    it, and what waits for a consumer is all levels from its own position on.
    """
    commits = latest_commits(checkpoints)
    marks = commits.groupBy("shard_id").agg(F.array_sort(F.collect_set("position")).alias("marks"))
    # Copies of a record are equal, so they collapse in a hash aggregate.
    distinct_records = records.select("shard_id", "seq_no", "arrival_ts").distinct()
    level = F.size(F.filter("marks", lambda mark: mark < F.col("seq_no")))
    levels = (
        distinct_records.join(marks, "shard_id", "left")
        .groupBy("shard_id", F.when(F.col("marks").isNull(), 0).otherwise(level).alias("level"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("arrival_ts").alias("oldest"))
        .groupBy("shard_id").agg(F.collect_list(F.struct("level", "n", "oldest")).alias("levels"))
    )
    shards = levels.join(marks, "shard_id", "full")
    # A row for every pair of a consumer and a shard is what the report is.
    grid = checkpoints.select("consumer").distinct().crossJoin(shards)
    first = F.coalesce(F.array_position("marks", F.col("position")), F.lit(0))
    waiting = F.filter("levels", lambda x: x["level"] >= F.col("first"))
    return grid.join(commits, ["consumer", "shard_id"], "left").withColumn("first", first).select(
        "consumer", "shard_id", "commit_id", "position",
        F.coalesce(F.aggregate(waiting, F.lit(0).cast("bigint"), lambda n, x: n + x["n"]), F.lit(0)).cast("bigint").alias("pending"),
        F.array_min(F.transform(waiting, lambda x: x["oldest"])).alias("oldest_pending"),
    )
