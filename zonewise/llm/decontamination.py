"""Finding and removing passages of benchmark items in training documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.llm.columns import (
    PLAIN_WORD,
    count_words,
    covered,
    let,
    lower_ascii,
    pack,
    unpack,
    window_hashes,
    without_positions,
    words,
)
from zonewise.session import run_dir

#: Window hashes sent to the tasks at once, as a set of 8-byte numbers.
SET_SIZE = 50_000


def benchmark_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Distinct word windows of all items, with the ids of their items.

    An item shorter than ``size`` words is one window of its own length ``n``.
    ``h`` is the window's hash, and ``inner`` holds those of shorter ones in it.
    Items without words or without an ``item_id`` have none.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select(
        "item_id", words(lower_ascii(F.col("text")), PLAIN_WORD).alias("tokens")
    ).where(F.size("tokens") > 0)
    n = F.least(F.size("tokens"), F.lit(size))
    starts = F.sequence(F.lit(1), F.size("tokens") - n + 1)
    windows = items.select(
        "item_id", n.alias("n"), F.explode(F.transform(starts, lambda i: F.slice("tokens", i, n))).alias("window")
    )
    grouped = windows.groupBy("window", "n").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))

    def hashed(k: int) -> Column:
        inner = window_hashes(F.col("window"), _inner(k))
        return F.when(F.col("n") == k, F.struct(F.get(window_hashes(F.col("window"), k), F.lit(0)).alias("h"), inner.alias("inner")))

    return grouped.select("*", F.coalesce(*[hashed(k) for k in range(1, size + 1)]).alias("hashes")).select(
        "window", "n", "item_ids", "hashes.*"
    )


def _inner(n: int) -> int:
    """Length of the shorter windows that tell whether a text is worth a full search.

    One of them lies in every window of ``n`` words if a text is tried at every
    (n - length + 1)-th word.
    """
    return (n + 1) // 2


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document with benchmark passages: ``spans`` and ``item_ids``.

    Words are compared with A-Z in lower case and without punctuation. The
    hash of every window of a document is looked up in a hash set of the
    benchmark's windows that goes out with the tasks; texts where nothing is
    found for a sparse series of shorter windows are spared that. What passes
    is joined to the benchmark by its words, so that equal hashes alone never
    count. A benchmark of more than ``SET_SIZE`` windows is looked up block by
    block: what one finds is written below the shared folder before the next is
    collected, so that the driver never holds more than one.
    ``spans`` holds (pos, n) structs of word positions from 0, sorted. The result
    is keyed by ``doc_id`` and ``version``, the hash of the text, so that rows
    which share a ``doc_id`` stay apart.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "decontamination")
    benchmark_windows(benchmark, size).write.parquet(os.path.join(folder, "windows"))
    windows = spark.read.parquet(os.path.join(folder, "windows"))
    blocks = -(-windows.count() // SET_SIZE)
    text = F.coalesce(F.col("text"), F.lit(""))
    tokens = docs.select("doc_id", F.xxhash64(text).alias("version"), words(lower_ascii(text), PLAIN_WORD).alias("tokens"))

    def candidates(block: int) -> DataFrame | None:
        part = windows.where(F.pmod(F.xxhash64("h"), F.lit(blocks)) == block)
        rows = part.groupBy("n").agg(
            F.collect_set("h").alias("h"), F.array_distinct(F.flatten(F.collect_list("inner"))).alias("inner")
        ).collect()
        if not rows:
            return None

        def search(words_: Column) -> Column:
            def of_length(n: int, hashes: list[int], inner: list[int]) -> Column:
                at = F.transform(window_hashes(words_, n), lambda h, i: F.when(h.isin(hashes), i))
                found = F.transform(
                    F.array_compact(at),
                    lambda i: F.struct(i.alias("pos"), F.lit(n).alias("n"), F.slice(words_, i + 1, F.lit(n)).alias("window")),
                )
                sparse = window_hashes(words_, _inner(n), step=n - _inner(n) + 1)
                return F.when(F.exists(sparse, lambda h: h.isin(inner)), found).otherwise(F.array())

            return F.concat(*[of_length(*row) for row in rows])

        # An outer generator, as the optimizer tests the array of an inner one
        # for rows first and so computes it twice.
        found = tokens.select("doc_id", "version", F.explode_outer(let(F.col("tokens"), search)).alias("found"))
        return found.where(F.col("found").isNotNull())

    written = []
    for block in range(blocks):
        if (hits := candidates(block)) is not None:
            written.append(os.path.join(folder, f"hits-{block}"))
            hits.write.parquet(written[-1])
    none = tokens.limit(0).selectExpr(
        "doc_id", "version", "named_struct('pos', 0, 'n', 0, 'window', tokens) found"
    )
    return (
        (spark.read.parquet(*written) if written else none)
        .select("doc_id", "version", F.struct("found.pos", "found.n").alias("span"), "found.window")
        .groupBy("doc_id", "version", "window")
        .agg(F.collect_set("span").alias("spans"))
        .join(windows.select("window", "item_ids"), "window")
        .groupBy("doc_id", "version")
        .agg(
            F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, size: int = 10, remove: str | None = None) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` to documents and remove passages.

    ``remove`` is None to report only, "documents" to leave out every document
    that holds a window of the benchmark, or "spans" to cut the hit words out of
    the texts, each with the punctuation before it. NULL texts have no words.
    Columns of ``docs`` pass through, except those named as an added one.
    """
    found = find_contamination(docs, benchmark, size).hint("shuffle_hash")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    packed = pack(docs).withColumn("n_words", count_words(text, PLAIN_WORD))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(text) == F.col("version"))
    if remove == "documents":
        clean = packed.join(found, same, "left_anti")
        return unpack(clean, n_words=F.col("n_words"), n_hit=F.lit(0).cast("long"), item_ids=F.array().cast("array<string>"))
    joined = packed.join(found, same, "left")
    added = {
        "n_words": F.col("n_words"),
        "n_hit": F.coalesce(covered(F.col("spans")), F.lit(0)).cast("long"),
        "item_ids": F.coalesce("item_ids", F.array().cast("array<string>")),
    }
    if remove == "spans":
        added["text"] = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(_cut(text, F.col("spans")))
    return unpack(joined, **added)


def _cut(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans`` and the separators before them."""
    separator = PLAIN_WORD.replace("[", "[^")[:-1] + "*"
    pieces = F.regexp_extract_all(text, F.lit(separator + PLAIN_WORD), F.lit(0))
    tail = F.regexp_extract(text, separator + "$", 0)
    positions = F.array_sort(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["pos"], s["pos"] + s["n"] - 1)))))
    kept = let(F.struct(pieces.alias("pieces"), positions.alias("gone")), lambda x: without_positions(x["pieces"], x["gone"]))
    return F.concat(F.array_join(kept, ""), tail)
