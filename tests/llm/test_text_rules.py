"""Line dedup, quality rules, decontamination and licence scans."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from zonewise.llm import decontamination, licenses, line_dedup, quality, queries
from zonewise.llm.columns import PLAIN_WORD, words


@pytest.fixture
def tables(spark, small_dir, odd_docs, tmp_path):
    """Folders to run a query on: the small test tables, and made-up odd rows."""
    items = [(0, " ".join(f"bench{i}" for i in range(12))), (1, "tiny item"), (2, None), (3, ""), (4, "bench3 bench4"),
             (5, " ".join(f"bench{i}" for i in range(12)))]
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return [small_dir, str(tmp_path)]


def rows(spark, folder, name, key, value):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, value).collect()]


def by_id(df, *columns):
    found = df.select("doc_id", *columns).collect()
    out = {r[0]: tuple(r[1:]) for r in found}
    assert len(out) == len(found)
    return out


def test_shared_lines_stay_once(spark, tables):
    for folder in tables:
        want = brute_force.line_dedup(rows(spark, folder, "documents", "doc_id", "text"))
        assert by_id(queries.line_dedup_report(spark, folder), "n_lines", "n_dropped", "kept_sha256") == want


def test_quality_statistics(spark, tables):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for folder in tables:
        want = brute_force.quality(rows(spark, folder, "documents", "doc_id", "text"))
        got = queries.quality_report(spark, folder)
        assert by_id(got, *columns) == want
        assert got.where("base_failed and kept").count() == 0


def test_quality_rules_tell_labelled_junk(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    judged = queries.quality_report(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rates = {r["quality"]: r["rate"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.95
    assert rates[0] < 0.05


def test_benchmark_passages(spark, tables):
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    for folder in tables:
        docs = rows(spark, folder, "documents", "doc_id", "text")
        want = brute_force.contamination(docs, rows(spark, folder, "benchmark", "item_id", "text"))
        assert by_id(queries.contamination_report(spark, folder), *columns) == want


def test_large_benchmarks_are_looked_up_in_blocks(spark, tables, monkeypatch):
    whole = by_id(queries.contamination_report(spark, tables[0]), "n_hit", "items_sha256")
    monkeypatch.setattr(decontamination, "SET_SIZE", 200)
    assert by_id(queries.contamination_report(spark, tables[0]), "n_hit", "items_sha256") == whole


def test_searched_blocks_leave_no_hashes_in_the_plan(spark, tables, monkeypatch):
    monkeypatch.setattr(decontamination, "SET_SIZE", 200)
    docs, items = (spark.read.parquet(f"{tables[0]}/{name}.parquet") for name in ("documents", "benchmark"))
    found = decontamination.find_contamination(docs, items)
    assert " IN (" not in found._jdf.queryExecution().analyzed().toString()


def test_contaminated_documents_or_spans_go(spark, tables, odd_docs):
    items = spark.read.parquet(f"{tables[1]}/benchmark.parquet")
    found = by_id(decontamination.decontaminate(odd_docs, items), "n_hit")
    clean = by_id(decontamination.decontaminate(odd_docs, items, remove="documents"), "text")
    assert set(clean) == {i for i, (n,) in found.items() if not n}
    cut = decontamination.decontaminate(odd_docs, items, remove="spans")
    left = by_id(cut.withColumn("left", F.size(words(F.col("text"), PLAIN_WORD))), "text", "left", "n_words", "n_hit")
    assert all(left_n == n - hit for _, left_n, n, hit in left.values())
    assert left[8][0] == "Before it Bench12 Bench13! After it."
    assert left[0][0] is None


def test_license_phrases(spark, tables):
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    for folder in tables:
        want = brute_force.license_phrases(rows(spark, folder, "documents", "doc_id", "text"), licenses.PHRASES)
        assert by_id(queries.license_report(spark, folder), *columns) == want


def test_license_rules_suppress_inner_matches(spark):
    texts = {
        "Licensed under the CC BY-NC-SA 4.0 license": ["cc-by-nc", "cc-by-nc-sa"],  # the phrase is never suppressed
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
        "GNU Lesser General Public License version 3 license": ["lgpl-3"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy": ["mit"],
        "We stood under a tree": [],
        "BSD 3-clause license, or the ISC license": ["bsd-3-clause", "isc"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(licenses.scan_licenses(docs), "labels", "score")
    assert [got[i][0] for i in range(len(texts))] == list(texts.values())
    assert all((score > 0) == bool(labels) and 0 <= score <= 1 for labels, score in got.values())


def test_licenses_named_without_a_version(spark):
    notice = "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"
    texts = {
        "Licensed under the BSD license": ["bsd"],
        "Licensed under the GPL": ["gpl"],
        "Licensed under the Apache License": ["apache"],
        "GNU Lesser General Public License": ["lgpl"],
        "Mozilla Public License": ["mpl"],
        "Licensed under the GPL, see the GPL version 2 license": ["gpl-2"],
        f"You can redistribute it {notice}": ["gpl-3"],
        "An apache helicopter under a tree": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(licenses.scan_licenses(docs), "labels", "score")
    assert [got[i][0] for i in range(len(texts))] == list(texts.values())
    assert all((score > 0) == bool(labels) for labels, score in got.values())


def test_a_long_text_of_licenses(spark):
    """A made-up text with more matches than one block holds."""
    count = 3 * licenses.BLOCK + 5
    docs = spark.createDataFrame([(1, "Under the MIT license. " * count)], "doc_id long, text string")
    row = licenses.scan_licenses(docs).first()
    assert [x.start for x in row.phrases] == [4 * i for i in range(count)]
    assert [x.start for x in row.detections] == [4 * i + 1 for i in range(count)]  # "the MIT license"


def test_every_license_sentence_has_a_keyword():
    for _, pattern in licenses.NOTICES + licenses.SENTENCES:
        assert set(licenses.KEYWORDS) & set(re.findall("[a-z]+", pattern)), pattern


@pytest.mark.parametrize("operator", [
    line_dedup.dedup_lines, quality.apply_quality_rules, licenses.scan_licenses,
    lambda docs: decontamination.decontaminate(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
])
def test_odd_columns_and_empty_tables(odd_docs, empty_docs, operator):
    clashing = odd_docs.limit(4).selectExpr(
        "*", "1 as row", "2 as lines", "3 as n_words", "4 as version", "5 as positions", "6 as found", "7 as h1", "8 as kept"
    ).unionByName(odd_docs.limit(1).selectExpr("cast(null as long) doc_id", "text"), allowMissingColumns=True)
    out = operator(clashing)
    assert out.count() == 5
    assert {"doc_id", "text", "lang", "source", "row", "h1"} <= set(out.columns)
    assert len({c.lower() for c in out.columns}) == len(out.columns)
    assert operator(empty_docs).count() == 0
