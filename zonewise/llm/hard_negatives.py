"""Hard negatives by a vertical scan: dimension after dimension, most telling first.

Scores are inner products. The columns of a block of vectors are read in the
order in which an anchor's own components are largest. After each few columns,
the least and the most that the unread ones can still add bound the score of
every candidate, and candidates that can no longer matter drop out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonewise.session import run_dir, ship_package

#: Anchors searched for in one pass over all vectors.
ANCHORS = 4096
#: Vectors in one task.
BLOCK = 8192
#: Columns read between two looks at the bounds.
STRIDE = 8

POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = f"{POSITIVES}, negative_id long, negative_score long"
Bounds = Callable[[np.ndarray, np.ndarray], np.ndarray]


def prepared_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """One row per ``vec_id`` with components as whole numbers, ``floor(scale * x)``.

    Rows with a NULL label or id, or with a NULL or non-finite component, are
    left out. Of rows that share an id, the least by label and vector counts.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform(x, lambda v: F.floor(F.lit(scale) * v.cast("double")).cast("long"))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
        .select("vec_id", "row.label", "row.vector")
    )


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros, which add nothing to a score."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


class Block:
    """Vectors by column, with the least and the greatest value of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        # Doubles are faster, and exact as long as no sum can pass 2**53.
        self.top = float(np.abs(vectors).max(initial=0))
        self.columns = {np.int64: np.ascontiguousarray(vectors.T)}
        self.columns[np.float64] = self.columns[np.int64].astype(np.float64)
        self.ends = np.stack([vectors.min(0), vectors.max(0)]) if len(ids) else np.zeros((2, vectors.shape[1]), np.int64)

    def scan(self, anchor: np.ndarray, wanted: Bounds) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of the vectors that ``wanted`` keeps to the end.

        It gets the least and the greatest score that each candidate can have.
        """
        width = min(len(anchor), self.ends.shape[1])
        exact = self.top * float(np.abs(anchor).sum()) < 2**53
        kind = np.float64 if exact else np.int64
        columns, anchor = self.columns[kind], anchor[:width].astype(kind)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = (anchor * self.ends[:, :width])[:, order]
        # What the columns from each place in the order on can still add.
        rest = np.zeros((2, width + 1), kind)
        rest[0, :width] = np.cumsum(ends.min(0)[::-1])[::-1]
        rest[1, :width] = np.cumsum(ends.max(0)[::-1])[::-1]
        rows, scores = None, np.zeros(len(self.ids), kind)
        for at in range(0, width, STRIDE):
            read = order[at : at + STRIDE]
            part = columns[read] if rows is None else columns[read[:, None], rows]
            scores = scores + anchor[read] @ part
            low, high = rest[:, min(at + STRIDE, width)]
            kept = np.flatnonzero(wanted(scores + low, scores + high))
            if len(kept) < len(scores):
                rows, scores = (kept if rows is None else rows[kept]), scores[kept]
            if not len(scores):
                break
        return np.arange(len(self.ids)) if rows is None else rows, scores.astype(np.int64)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` by falling score, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _search(anchors, find) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run ``find(anchor, ids, labels, vectors)`` over the batches of a partition."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            rows = list(find(anchors.value, ids, labels, matrix(batch.column("vector"))))
            if rows:
                names = [field.split()[0] for field in (POSITIVES if len(rows[0]) == 3 else NEGATIVES).split(", ")]
                columns = [pa.array(np.concatenate(parts), pa.int64()) for parts in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return search


def _positives(k: int):
    def find(anchors, ids, labels, vectors):
        blocks = {label: Block(ids[labels == label], vectors[labels == label]) for label in np.unique(labels)}
        for anchor_id, label, vector in anchors:
            if label not in blocks:
                continue
            block = blocks[label]
            # One more than wanted, as the anchor may be among them.
            def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                return high >= (np.partition(low, -k - 1)[-k - 1] if len(low) > k + 1 else -np.inf)

            rows, scores = block.scan(vector, wanted)
            found = block.ids[rows]
            rest = found != anchor_id
            found, scores = found[rest], scores[rest]
            first = best(found, scores, k)
            yield np.full(len(first), anchor_id), found[first], scores[first]

    return find


def _negatives(k: int, percent: tuple[int, int]):
    least, most = percent

    def find(anchors, ids, labels, vectors):
        block = Block(ids, vectors)
        for anchor_id, label, vector, positives in anchors:
            # 100 * negative lies between these shares of a positive's score.
            floor = min(min(least * p, most * p) for _, p in positives) / 100
            top = max(max(least * p, most * p) for _, p in positives) / 100

            rows, scores = block.scan(vector, lambda low, high, f=floor, t=top: (high >= f) & (low <= t))
            other = labels[rows] != label
            found, scores = ids[rows[other]], scores[other]
            for positive_id, score in positives:
                inside = np.flatnonzero((100 * scores >= least * score) & (100 * scores <= most * score))
                first = inside[best(found[inside], scores[inside], k)]
                n = len(first)
                yield np.full(n, anchor_id), np.full(n, positive_id), np.full(n, score), found[first], scores[first]

    return find


def _ranked(found: DataFrame, per: list[str], name: str, k: int) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.desc(f"{name}_score"), f"{name}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and positive, the best-scoring vectors of other labels in a window.

    ``vectors`` have ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` tells
    by ``vec_id`` which are anchors. A score is the inner product of components
    taken as ``floor(scale * x)``, and has to fit 64 bits. An anchor's positives
    are its ``positives`` best other vectors of the same label. A negative's score
    lies between the two ``percent`` of the positive's. Higher scores come first,
    ties by smaller id. See ``prepared_vectors`` for NULLs and repeated rows; an
    anchor without positives or negatives has no rows, like an empty table.

    Anchors are taken in blocks of about ``ANCHORS``, whatever their number. For
    each block the vectors are scanned twice: for positives, whose scores then
    set the windows, and for negatives. A task returns its own best few.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    root = run_dir(spark, "hard_negatives")
    tasks = vectors.count() // BLOCK + 1
    prepared_vectors(vectors, scale).repartition(tasks).write.parquet(f"{root}/vectors")
    # As many tasks as above, however Spark would cut the files.
    rows = spark.read.parquet(f"{root}/vectors").repartition(tasks)
    chosen = spark.read.parquet(f"{root}/vectors").where(is_anchor)
    passes = chosen.count() // ANCHORS + 1
    spark.createDataFrame([], f"{NEGATIVES}, rank int").write.parquet(f"{root}/found")
    for part in range(passes):
        block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).collect()
        anchors = [(r.vec_id, r.label, np.array(r.vector, np.int64)) for r in block]
        sent = spark.sparkContext.broadcast(anchors)
        near = _ranked(rows.mapInArrow(_search(sent, _positives(positives)), POSITIVES), ["anchor_id"], "positive", positives)
        windows: dict[int, list[tuple[int, int]]] = {}
        for r in near.collect():
            windows.setdefault(r.anchor_id, []).append((r.positive_id, r.positive_score))
        sent = spark.sparkContext.broadcast([(*anchor, windows[anchor[0]]) for anchor in anchors if anchor[0] in windows])
        hard = rows.mapInArrow(_search(sent, _negatives(negatives, percent)), NEGATIVES)
        ranked = _ranked(hard, ["anchor_id", "positive_id", "positive_score"], "negative", negatives)
        ranked.write.mode("append").parquet(f"{root}/found")
    return spark.read.parquet(f"{root}/found")
