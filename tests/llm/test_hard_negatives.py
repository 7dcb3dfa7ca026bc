"""Hard negatives, against scores of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonewise.llm import hard_negatives, queries


def brute_force(rows, is_anchor):
    """(anchor, positive, rank, negative, both scores) by scoring every pair."""
    kept = {}
    for i, x, label in rows:
        if i is None or label is None or x is None or not all(v is not None and math.isfinite(v) for v in x):
            continue
        row = (label, [math.floor(256 * v) for v in x])
        kept[i] = min(row, kept.get(i, row))
    out = set()
    for a, (label, x) in kept.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in kept.items() if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            inside = [r for r in scored if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s]
            out |= {(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(inside[:5], 1)}
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hard_negatives_of_the_vectors(spark, small_dir, scale):
    folder = small_dir.replace("sf0.001", scale)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    moved = [(i, x, label if label is None or i % 7 else (label + 1) % 10) for i, x, label in rows]
    got = [tuple(r) for r in queries.hard_negatives_of_anchors(spark, folder).collect()]
    assert set(got) == brute_force(moved, lambda i: i % 100 == 0) and len(got) == len(set(got))


SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def test_ties_gaps_and_several_passes(spark, monkeypatch):
    # Made-up vectors: many equal ones, some shorter, incomplete, very large or repeated.
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "BLOCK", 50)
    rng = random.Random(5)
    rows = [(i, [rng.choice([0.1, 0.2, -0.1]) for _ in range(12)], i % 3, "clash") for i in range(150)]
    rows += [(200 + i, [0.2] * 12, i % 2, None) for i in range(40)]
    rows += [(300, None, 1, ""), (301, [0.5], 1, ""), (302, [], 2, ""), (303, [0.1, None], 1, ""), (304, [math.nan] * 12, 1, "")]
    rows += [(305, [math.inf] * 12, 1, ""), (306, [0.2] * 12, None, ""), (307, [2.0**16] * 12, 0, ""), *rows[:30]]
    df = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 5 == 0)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    exact = [(i, None if x is None else [None if v is None else float(np.float32(v)) for v in x], label) for i, x, label, _ in rows]
    found = [tuple(r) for r in got.select(columns).collect()]
    assert set(found) == brute_force(exact, lambda i: i % 5 == 0) and len(found) == len(set(found)) > 100
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 5 == 0).count() == 0
