"""Shards of near-equal size by a histogram sort, written with one exchange."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonewise.llm.columns import pack, unpack
from zonewise.session import ensure_checkpoint_dir

#: Sort keys are whole numbers of so many bits.
KEY_BITS = 62
#: A round of counting cuts each open range of keys into 2**PROBE_BITS parts.
PROBE_BITS = 9
#: How far a boundary may lie from its place, as a share of one shard.
TOLERANCE = 0.001
#: Bytes of the part of a shard that one task writes.
PART_BYTES = 128 * 2**20
#: Bytes that count for a document besides its text.
OVERHEAD = 16


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text plus a fixed overhead; NULL has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def splitters(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which the shards after the first begin, for ``rows`` of ``key`` and ``size``.

    Each boundary starts with all keys as its range. A round counts the exact
    bytes of every part of the open ranges, over all partitions at once, and
    keeps for each boundary the part that holds its place. A boundary settles
    where the bytes below it are within ``tolerance`` of its place, or next to
    the one key that covers it. Only the counts reach the driver: at most
    2**PROBE_BITS for each boundary, however many rows there are.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    found, slack = {}, tolerance * total / shards
    # Per open boundary: the first key of its range and the bytes below that.
    open_at, width = {i: (0, 0) for i in range(1, shards)}, KEY_BITS
    while open_at:
        shift = max(0, width - PROBE_BITS)
        ranges = sorted({low >> width for low, _ in open_at.values()})
        inside = F.shiftright("key", width).isin(ranges) if width < KEY_BITS else F.lit(True)
        counted = rows.where(inside).groupBy(F.shiftright("key", shift).alias("part")).agg(F.sum("size").alias("size"))
        parts: dict[int, list[tuple[int, int]]] = {}
        for part, size in sorted(tuple(r) for r in counted.collect()):
            parts.setdefault(part >> (width - shift), []).append((part << shift, size))
        still = {}
        for i, (low, below) in open_at.items():
            place = total * i / shards
            for start, size in parts.get(low >> width, []):
                if below + size >= place:
                    break
                below += size
            else:
                start, size = low + (1 << width), 0
            if place - below <= slack:
                found[i] = start
            elif below + size - place <= slack:
                found[i] = start + (1 << shift)
            elif shift:
                still[i] = (start, below)
            else:
                found[i] = start if place - below <= below + size - place else start + 1
        open_at, width = still, shift
    return [found[i] for i in range(1, shards)]


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write all ``docs`` to ``path``, in ``shards`` folders whose sizes are nearly equal.

    Documents are sorted by a hash, as good as a random order, and cut where the
    bytes before a document reach the next shard's share (``splitters``). Only
    keys and sizes are read to find the cuts; then every document moves once.

    All columns pass through; ``size`` (see ``document_bytes``), ``shard`` and
    ``sort_key`` are added and replace columns of those names. NULL and empty
    texts are documents like any other. Repeated rows are kept and spread like
    different ones. A document larger than a shard's share has a shard to
    itself, and shards without documents have no folder.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col("row.text")
    # The running number tells repeated rows apart, so that they can part.
    hashed = F.xxhash64(F.col("row.doc_id"), F.octet_length(text), "number")
    keyed = pack(docs).withColumn("number", F.monotonically_increasing_id()).select(
        "row", document_bytes(text).alias("size"), F.shiftrightunsigned(hashed, 64 - KEY_BITS).alias("key")
    )
    keys = keyed.select("key", "size").checkpoint()
    cuts = splitters(keys, shards)
    shard = sum(((F.col("key") >= F.lit(cut)).cast("int") for cut in cuts), F.lit(0))
    parts = (keys.agg(F.sum("size")).first()[0] or 0) // PART_BYTES + 1
    dealt = keyed.withColumn("shard", shard).repartition("shard", F.shiftright("key", KEY_BITS - int(parts).bit_length()))
    rows = unpack(dealt, size=F.col("size"), sort_key=F.col("key"), shard=F.col("shard"))
    rows.sortWithinPartitions("shard", "sort_key").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns in ``schema`` of documents that ``write_shards`` wrote, with ``sort_key`` and ``shard``."""
    columns = f"{schema}, sort_key long, shard int"
    return spark.read.schema(columns).parquet(path) if _written(spark, path) else spark.createDataFrame([], columns)


def number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``, each document's place in its shard from 0 on, in the order of the files.

    A shard is numbered in ranges of keys that hold about as many documents
    each, so that no task sees a whole shard. Leave out columns such as the text
    first: all of ``rows`` is sorted.
    """
    bits = int(rows.count() // 100_000).bit_length()
    rows = rows.withColumn("_range", F.shiftright("sort_key", KEY_BITS - bits))
    inside = Window.partitionBy("shard", "_range").orderBy("sort_key")
    earlier = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("shard", "_range").count().select(
        "shard", "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")
    )
    slot = F.col("_before") + F.row_number().over(inside) - 1
    return rows.join(before, ["shard", "_range"]).withColumn("slot", slot).drop("_range", "_before")


def _written(spark: SparkSession, path: str) -> bool:
    folders = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "shard=*"))
    return bool(folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders))
