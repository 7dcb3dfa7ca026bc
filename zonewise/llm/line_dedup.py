"""Removal of lines that several documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.llm.columns import WHITE_SPACE, let, lower_ascii, pack, unpack, without_positions


def _line_keys(text: Column) -> Column:
    """Per line its key's two hashes (128 bits together) and length."""
    def keyed(line: Column) -> Column:
        return let(
            F.btrim(line, F.lit(WHITE_SPACE)),
            lambda key: F.struct(
                F.xxhash64(F.lit(1), key).alias("h1"),
                F.xxhash64(F.lit(2), key).alias("h2"),
                F.length(key).alias("chars"),
            ),
        )

    return F.transform(F.split(lower_ascii(text), "\n", -1), keyed)


def dedup_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Keep a line found in ``min_docs`` documents or more in one of them only.

    Lines are compared without the white space at their ends and with A-Z in
    lower case. One that has at least ``min_chars`` characters then and stands
    in at least ``min_docs`` documents stays in the smallest ``doc_id`` alone,
    there as often as before. Returns the columns of ``docs`` with the new
    ``text``, ``n_lines`` (before) and ``n_dropped``.

    A NULL or empty text is one empty line. Rows without a ``doc_id`` are
    neither counted nor changed. Rows with the same ``doc_id`` count as one
    document, and each keeps its own text. Columns named as the two counts are
    replaced; all others pass through.

    Only hashes travel to find the shared lines, counted before the shuffle,
    so a line that every document holds is no hot key. Texts are shuffled once,
    to meet the positions that they lose.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64(text).alias("version"), F.posexplode_outer(_line_keys(text)).alias("pos", "key"))
        .where(F.col("key.chars") >= min_chars)
        .select("doc_id", "version", "pos", "key.h1", "key.h2")
    )
    shared = (
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select(F.col("h1").alias("shared"), F.col("h2").alias("check"), "keeper")
    )
    dropped = (
        # Joined on one hash, not the two that lines were counted by: rows are dealt
        # anew then, and Spark can split what belongs to a very common line.
        lines.join(shared, (F.col("h1") == F.col("shared")) & (F.col("h2").bitwiseXOR(F.col("check")) == 0))
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_set("pos")).alias("positions"))
    )
    packed = pack(docs).withColumn("lines", F.split(F.coalesce("row.text", F.lit("")), "\n", -1))
    joined = packed.join(
        # Hash tables of positions are small; sorting whole texts is not needed.
        dropped.hint("shuffle_hash"),
        (F.col("row.doc_id") == F.col("doc_id"))
        & (F.xxhash64(F.coalesce("row.text", F.lit(""))) == F.col("version")),
        "left",
    )
    kept = F.array_join(without_positions(F.col("lines"), F.col("positions")), "\n")
    return unpack(
        joined,
        text=F.when(F.col("positions").isNull(), F.col("row.text")).otherwise(kept),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.coalesce(F.size("positions"), F.lit(0)).cast("long"),
    )
