"""Near duplicates against all pairs, and the whole pipeline."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.brute_force import LOWER, spaced_words
from zonewise.llm import near_duplicates, queries


def brute_force(docs, size=4):
    sets = {}
    for i, text in docs:
        tokens = spaced_words((text or "").translate(LOWER))
        runs = {tuple(tokens[k : k + size]) for k in range(len(tokens) - size + 1)}
        sets[i] = runs or ({tuple(tokens)} if tokens else set())
    component = {i: i for i in sets}
    for i in sorted(sets):
        for j in sets:
            a, b = sets[i], sets[j]
            if i < j and a and 0.8 <= len(a) / max(1, len(b)) <= 1.25 and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = {k: new if c == old else c for k, c in component.items()}
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def groups(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_small_tables(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert groups(queries.near_duplicate_groups(spark, small_dir)) == brute_force(docs)


@pytest.fixture
def edited(spark, odd_docs):
    """A large group of made-up copies with different edits, and odd rows."""
    rng = random.Random(5)
    base = [f"word{rng.randrange(500)}" for _ in range(120)]
    rows = []
    for i in range(300):
        copy = list(base)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
        rows.append((1_000 + i, " ".join(copy)))
    return odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(rows, "doc_id long, text string"))


def test_large_groups_in_blocks(edited, monkeypatch):
    want = brute_force([tuple(r) for r in edited.collect()])
    found = near_duplicates.near_duplicates(edited).withColumn("kept", F.expr("doc_id = component_id"))
    assert groups(found) == want
    monkeypatch.setattr(near_duplicates, "BLOCK", 40)
    found = near_duplicates.near_duplicates(edited).withColumn("kept", F.expr("doc_id = component_id"))
    assert groups(found) == want


def test_repeated_rows_count_once(spark):
    """Made-up pairs of near copies, in tables where all or some rows stand twice."""
    texts = [" ".join(f"w{pair}x{i}" for i in range(60 + late)) for pair in range(20) for late in (0, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = brute_force(list(enumerate(texts)))
    for repeated in (docs.unionAll(docs), docs.unionAll(docs.where("doc_id % 2 = 0"))):
        found = near_duplicates.near_duplicates(repeated).withColumn("kept", F.expr("doc_id = component_id"))
        assert groups(found) == want


def test_unique_text_stays_under_a_shared_id(spark):
    copied, unique = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, unique)], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect()} == {(1, copied), (2, unique)}


def test_components(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    edges = chain + [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    labels = {n: n for e in edges for n in e}
    for _ in labels:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    got = dict(map(tuple, near_duplicates.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert {n: got.get(n, n) for n in labels} == labels


def test_similarity_counts_whole_sets():
    sets = [np.arange(10), np.arange(1, 10), np.arange(100, 110), np.arange(2, 12)]
    assert near_duplicates.linked(sets, 80).tolist() == [0, 0, 2, 3]


def test_null_ids_and_empty_tables(odd_docs, empty_docs):
    nameless = odd_docs.withColumn("doc_id", F.when(F.col("doc_id") != 7, F.col("doc_id"))).withColumn("gone", F.lit(1))
    kept = near_duplicates.drop_near_duplicates(nameless)
    assert kept.where("doc_id is null").count() == 1
    assert kept.columns == nameless.columns
    assert near_duplicates.near_duplicates(empty_docs).count() == 0


def test_pipeline_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir).checkpoint()
        assert after.schema.names == docs.schema.names
        assert count * 0.7 < after.count() <= docs.count(), name
        docs = after
    placed = corpus_pipeline.run(spark, small_dir)
    assert placed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_keeps_one_of_each_group_and_no_scraps(spark, small_dir):
    # Made-up documents in groups of four: a text, an exact copy and two near copies.
    rng = random.Random(3)
    rows = []
    for group in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(240)]
        # Texts of one line are left to the near duplicates, those of many to the shared lines.
        width = 240 if group % 2 else 12
        for copy in range(4):
            changed = [f"new{copy}" if copy > 1 and i == 50 * copy else w for i, w in enumerate(words)]
            text = "\n".join(" ".join(changed[i : i + width]) for i in range(0, 240, width))
            rows.append((4 * group + copy, text, "en", "src", len(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, small_dir).checkpoint()
    kept = {r.doc_id: len(r.text) for r in docs.collect()}
    assert sorted(kept) == list(range(0, 48, 4))
    assert all(size == rows[i][4] for i, size in kept.items())
