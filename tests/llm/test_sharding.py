"""Shards of near-equal size, against the documents that went in."""

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from zonewise.llm import queries, sharding


def check_shards(docs, rows, shards, slack):
    """Every document once, gapless slots, and sizes apart by ``slack`` at most."""
    want = sorted((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in docs)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == want
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / shards
    assert all(abs(sizes[i] - mean) <= slack * mean + max(w[1] for w in want) for i in range(shards))


def test_documents_fill_shards_of_equal_size(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    check_shards([tuple(r) for r in docs], queries.sharded_documents(spark, small_dir).collect(), 40, 0.01)


def _placed(spark, docs, path, shards):
    sharding.write_shards(docs, path, shards)
    rows = sharding.read_shards(spark, path, "doc_id long, text string, size long")
    rows = rows.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return sharding.number_slots(rows).collect()


def test_copies_and_odd_texts(spark, odd_docs, empty_docs, tmp_path):
    # Made-up rows: a third of all rows are the same, with the same id.
    copies = spark.range(4000, numPartitions=3).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).cast("long").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "copy").otherwise(F.repeat(F.lit("x"), (F.col("id") % 50).cast("int"))).alias("text"),
        F.lit("clash").alias("Shard"), F.lit(1.5).alias("size"), F.lit(0).alias("number"),
    )
    rows = _placed(spark, copies, str(tmp_path / "copies"), 10)
    check_shards([tuple(r)[:2] for r in copies.collect()], rows, 10, 0.01)
    odd = odd_docs.unionByName(odd_docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    rows = _placed(spark, odd, str(tmp_path / "odd"), 3)
    assert len(rows) == odd.count() and sum(r.doc_id is None for r in rows) == 3
    assert _placed(spark, empty_docs, str(tmp_path / "none"), 3) == []


@pytest.mark.parametrize("shards", [1, 2, 7])
def test_splitters_of_crowded_keys(spark, shards):
    # Keys that lie close together take several rounds; one key holds half of all bytes.
    keys = [2**61 + i for i in range(300)] + [5] * 300
    rows = spark.createDataFrame([(k, 10) for k in keys], "key long, size long")
    cuts = sharding.splitters(rows, shards)
    assert cuts == sorted(cuts) and len(cuts) == shards - 1
    for i, cut in enumerate(cuts, 1):
        below, place = sum(10 for k in keys if k < cut), 6000 * i / shards
        best = min(abs(sum(10 for k in keys if k < c) - place) for c in {*keys, max(keys) + 1})
        assert abs(below - place) <= best + 0.001 * 6000 / shards
