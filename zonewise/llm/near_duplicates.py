"""Near-duplicate documents by b-bit MinHash signatures and a Hamming join."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.llm.columns import SPACED_WORD, let, lower_ascii, pack, unpack, window_hashes, words
from zonewise.session import ensure_checkpoint_dir, ship_package

#: A signature has CHUNKS x SLOTS minimum hashes, of which BITS bits are kept.
#: Two texts share a key if they differ in at most one slot of some chunk, as
#: all do whose signatures differ in fewer than 2 x CHUNKS slots. At a similarity
#: of 0.8 a pair misses every chunk with a probability of 0.000006.
CHUNKS, SLOTS, BITS = 7, 4, 16
#: Texts compared in one task. Larger groups are compared block by block.
BLOCK = 500
#: Shingles hashed at once in a Python worker.
BATCH_SHINGLES = 500_000

SKETCH = "doc_id long, version long, n_shingles long, set1 long, set2 long, keys array<long>"


def shingle_hashes(text: Column, size: int) -> Column:
    """Hashes of the distinct runs of ``size`` words; fewer words are one run."""
    def runs(tokens: Column) -> Column:
        short = F.transform(F.array(F.array_join(tokens, " ")), lambda t: F.xxhash64(t))
        long = let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: F.array_distinct(window_hashes(h, size)))
        return F.when(F.size(tokens) == 0, F.array().cast("array<bigint>")).when(F.size(tokens) < size, short).otherwise(long)

    return let(words(lower_ascii(text), SPACED_WORD), runs)


def _signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set, the low bits of its minimum under CHUNKS x SLOTS hash functions."""
    rng = np.random.default_rng(11)
    out = np.empty((len(starts), CHUNKS * SLOTS), np.int64)
    for k, (factor, shift) in enumerate(rng.integers(1, 2**63, (CHUNKS * SLOTS, 2), np.uint64)):
        mixed = (shingles * (factor | np.uint64(1)) + shift) >> np.uint64(24)
        out[:, k] = np.minimum.reduceat(mixed, starts) & np.uint64(2**BITS - 1)
    return out


def _keys(signatures: np.ndarray) -> np.ndarray:
    """Per chunk and slot, the chunk's other slots: they agree if only that one differs."""
    chunks = signatures.reshape(-1, CHUNKS, SLOTS)
    keys = np.empty(chunks.shape, np.int64)
    for left_out in range(SLOTS):
        number = np.arange(CHUNKS) * SLOTS + left_out
        for slot in range(SLOTS):
            if slot != left_out:
                number = (number << BITS) + chunks[:, :, slot]
        keys[:, :, left_out] = number
    return keys.reshape(len(chunks), -1)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("shingles")
        offsets = column.offsets.to_numpy()
        hashes = column.values.to_numpy().view(np.uint64)
        sizes = np.diff(offsets)
        sets = np.zeros((2, len(sizes)), np.uint64)
        keys = np.zeros((len(sizes), CHUNKS * SLOTS), np.int64)
        filled = np.flatnonzero(sizes)
        blocks = np.cumsum(sizes[filled]) // BATCH_SHINGLES
        for block in np.unique(blocks):
            rows = filled[blocks == block]
            first = offsets[rows[0]]
            part, starts = hashes[first : offsets[rows[-1] + 1]], offsets[rows] - first
            keys[rows] = _keys(_signatures(part, starts))
            # Sums of two different mixes name a set whatever its order.
            sets[0, rows] = np.add.reduceat(part, starts)
            sets[1, rows] = np.add.reduceat((part ^ (part >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15), starts)
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, keys.shape[1], 0))]).astype("i4")), pa.array(keys[filled].ravel())
        )
        columns = [batch.column("doc_id"), batch.column("version"), pa.array(sizes.astype("i8")), *[pa.array(s.view(np.int64)) for s in sets], lists]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "n_shingles", "set1", "set2", "keys"])


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first set of each one's component; links are sets at least that similar."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1  # only these can lie in an intersection
    number = np.cumsum(shared) - 1
    rows, columns = owners[shared[column]], number[column[shared[column]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for at in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(columns, [at, at + width])
        has = np.zeros((len(sets), width), np.float32)
        has[rows[a:b], columns[a:b] - at] = 1
        common += has @ has.T
    links = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(links, True)
    label = np.arange(len(sets))
    while True:
        new = np.where(links, label, len(sets)).min(1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def find(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "version"])
        first = linked(list(group["shingles"]), percent)
        ids, versions = group["doc_id"].to_numpy(), group["version"].to_numpy()
        columns = {"a_id": ids, "a_version": versions, "b_id": ids[first], "b_version": versions[first]}
        return pd.DataFrame(columns)[first != np.arange(len(first))]

    return find


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b): the smallest it reaches.

    Alternates two steps until nothing changes: each node ties its larger, then
    its smaller neighbours to the smallest one that it knows. Rounds grow with
    the logarithm of the longest path. Each is kept in the checkpoint folder.
    """
    def tie(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return pairs.join(least, "a")

    edges, before = edges.where("a != b").distinct().checkpoint(), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = tie(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
        tied = tie(down)
        smaller = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(tied.select("a", F.col("least").alias("b")))
        edges = smaller.where("a != b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def text_version(text: Column) -> Column:
    """Hash that keeps apart the texts of rows which share a ``doc_id``."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def near_duplicate_texts(docs: DataFrame, size: int = 4, percent: int = 80) -> DataFrame:
    """Groups of texts whose word shingles overlap by ``percent`` or more.

    Returns ``doc_id``, ``version`` (the hash of the text), ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` that links reach, and ``kept``, true
    for the first text of each group. A link is 100 * intersection >= percent * union
    of the sets of ``size``-word shingles, counted in full. Texts without words
    have no links, and rows without a ``doc_id`` are left out. Rows with the same
    ``doc_id`` and text count as one; different texts under one ``doc_id`` are
    linked each by its own words.

    1. Equal sets are one from here on, so copies cost nothing more.
    2. Each set gets a signature of b-bit minimum hashes, cut into chunks. By the
       pigeonhole principle, signatures close enough agree in a chunk but for one
       slot, so a key is made of each chunk for each slot left out.
    3. Sets that share a key are compared in full. Of keys with the same members
       one is enough. Groups of more than ``BLOCK`` sets are compared in pairs of
       blocks; each task returns a star per component, never all pairs.
    4. The stars are joined to components.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    known = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_version(F.col("text")).alias("version"), "text"
    )
    shingles = shingle_hashes(F.col("text"), size).alias("shingles")
    sketches = known.select("doc_id", "version", shingles).mapInArrow(_sketched, SKETCH).checkpoint()

    same_set, node = ["set1", "set2", "n_shingles"], F.struct("doc_id", "version")
    # Equal sets have equal keys. One row a set, as members met twice would cancel out below.
    firsts = sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min(node).alias("first"), F.first("keys").alias("keys"))
    keyed = firsts.select("first", F.explode("keys").alias("key"))
    groups = (
        keyed.groupBy("key")
        .agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("first")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "first")).alias("y"))
        .where("members > 1")
        .groupBy("members", "x", "y")
        .agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64(F.lit(2), "first"), F.col("blocks")).cast("int")
    tasks = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.col("key"), F.least(own, other).alias("i"), F.greatest(own, other).alias("j")),
    )
    members = keyed.join(groups, "key").select("first.*", tasks.alias("tasks"))
    wanted = members.groupBy("doc_id", "version").agg(F.flatten(F.collect_list("tasks")).alias("tasks"))
    compared = (
        known.dropDuplicates(["doc_id", "version"])
        .join(wanted, ["doc_id", "version"])
        .select("doc_id", "version", shingles, "tasks")
        .select("doc_id", "version", "shingles", F.explode("tasks").alias("task"))
    )
    links = compared.groupBy("task").applyInPandas(_links(percent), "a_id long, a_version long, b_id long, b_version long")

    def end(side: str) -> Column:
        return F.struct(F.col(f"{side}_id").alias("doc_id"), F.col(f"{side}_version").alias("version")).alias(side)

    found = components(links.select(end("a"), end("b"))).withColumnRenamed("node", "first")
    placed = sketches.join(firsts.select(*same_set, "first"), same_set, "left").join(found, "first", "left")
    component = F.coalesce("component", "first", node)
    return placed.select(
        "doc_id", "version", "n_shingles", component["doc_id"].alias("component_id"), (component == node).alias("kept")
    ).distinct()


def near_duplicates(docs: DataFrame, size: int = 4, percent: int = 80) -> DataFrame:
    """Per ``doc_id``, ``n_shingles`` and ``component_id`` of ``near_duplicate_texts``.

    Where rows with different texts share a ``doc_id``, it gets the largest
    number of shingles and the smallest component of its texts.
    """
    return near_duplicate_texts(docs, size, percent).groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    Rows that share a ``doc_id`` but not the text are judged each by its own text.
    Documents without words and rows without a ``doc_id`` stay. All columns of
    ``docs`` pass through.
    """
    gone = near_duplicate_texts(docs, size, percent).where("not kept").select("doc_id", "version")
    same = (F.col("row.doc_id") == F.col("doc_id")) & (text_version(F.col("row.text")) == F.col("version"))
    return unpack(pack(docs).join(gone.hint("shuffle_hash"), same, "left_anti"))
