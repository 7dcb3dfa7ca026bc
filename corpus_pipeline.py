"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, written as Parquet in
between, and returns documents with the same columns; the last returns where
every piece of a document stands in the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm import decontamination, line_dedup, near_duplicates, packing, quality
from zonewise.session import run_dir
from zonewise.sources.tables import read_table


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, and ``n_chars`` of the new text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that break a quality rule."""
    return quality.apply_quality_rules(docs).where("kept").select(docs.columns)


#: Documents that keep a smaller share of their text than this were copies of others.
LEAST_OWN_TEXT = 0.1


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that several documents share in one of them only.

    A near copy shares almost all its lines. The scraps left of it resemble
    nothing, so no later stage would find them; they go here.
    """
    deduped = line_dedup.dedup_lines(docs.withColumn("_length_before", F.length("text")))
    left = F.coalesce(F.length("text"), F.lit(0))
    return _like(docs, deduped.where(left >= LEAST_OWN_TEXT * F.coalesce("_length_before", F.lit(0))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.decontaminate(docs, benchmark, remove="documents").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 4096."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; tables go below the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
