"""The corpus operators applied to whole tables: (session, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm import alignment, chat, decontamination, hard_negatives, licenses, line_dedup, near_duplicates, packing, pseudonyms, quality, sharding, toxicity, warc
from zonewise.session import run_dir
from zonewise.sources.tables import read_table


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, lines before and dropped, and a digest of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the statistics that the quality rules test, and their verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.apply_quality_rules(docs).select(
        "doc_id", *[F.col("statistics")[c].alias(c) for c in counts], "base_failed", "kept", "failed"
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words and items of benchmark passages in it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licences that its text names, and where phrases name them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    starts = F.col("phrases.start")
    return licenses.scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once per participant, with loss masks."""
    return chat.rotate_perspectives(read_table(spark, folder, "conversations"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives without repeated payloads, then read back."""
    archives = run_dir(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from four fifths of the labels."""
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(part != 0)
    scored = toxicity.score_toxicity(docs, labels)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", (part == 0).alias("held_out"), "score", predicted.alias("predicted"), "toxic")


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "documents") -> DataFrame:
    """Every document with pseudonyms for the personal data in it.

    Give a key of your own where the result leaves the house.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    changed = pseudonyms.pseudonymise_documents(docs, key)
    return changed.select("doc_id", "text", F.size("kinds").cast("long").alias("n_values"), F.array_sort(F.array_distinct("kinds")).alias("kinds"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates; the first of each group is kept."""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal size, read back from their files."""
    path = run_dir(spark, "shards")
    sharding.write_shards(read_table(spark, folder, "documents"), path, 40)
    rows = sharding.read_shards(spark, path, "doc_id long, text string, size long").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    )
    return sharding.number_slots(rows.drop("text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def hard_negatives_of_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with the labels of every seventh moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens under a byte-level and a piece tokenizer, aligned by bytes."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokenizers(
        read_table(spark, folder, "documents"),
        os.path.join(tokenizers, "byte_bpe_50k.json"),
        os.path.join(tokenizers, "piece_bpe_32k.model"),
    )
