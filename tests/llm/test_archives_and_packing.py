"""Web archives and packed sequences, against exact round trips."""

import base64
import gzip
import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonewise.llm import packing, queries, warc


def check_archives(pages, records):
    """Each page's record equals what its payload calls for."""
    payloads = {i: (h or "").encode() for i, h in pages}
    newest = {}
    for i, p in payloads.items():
        newest[p] = max(i, newest.get(p, i))
    want = {
        i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if newest[p] == i else "revisit",
            None if newest[p] == i else newest[p])
        for i, p in payloads.items()
    }
    assert {r[0]: tuple(r[1:]) for r in records} == want
    assert len(records) == len(pages)


def test_archives_round_trip(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    records = queries.archived_pages(spark, small_dir).collect()
    check_archives([tuple(r) for r in pages.select("page_id", "html").collect()], records)


def test_archives_keep_odd_payloads(spark, tmp_path):
    odd = ["a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", None, "", "é" * 70_000, "same", "same", "\r\n\r\n", "same"]
    rows = [(i, None if i % 2 else f"http://example.org/{i}\r\nX: y", h, "extra") for i, h in enumerate(odd)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    warc.write_archives(pages, str(tmp_path / "some"))
    check_archives([(r[0], r[2]) for r in rows], warc.read_archives(spark, str(tmp_path / "some")).collect())
    name = next(f for f in os.listdir(tmp_path / "some") if f.endswith(".gz"))
    with gzip.open(tmp_path / "some" / name) as file:
        assert all(h["warc-record-id"].startswith("<urn:page:") for h, _ in warc.parse_records(file))
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
    warc.write_archives(pages.withColumn("page_id", F.lit(None).cast("long")), str(tmp_path / "nulls"))
    assert warc.read_archives(spark, str(tmp_path / "nulls")).where("record_type = 'response'").count() == len(rows)


def check_packing(docs, placed, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = set()
    for i, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[at : at + 4096], "<u4")
            want.add((i, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert {tuple(r)[:5] for r in placed} == want
    assert len(placed) == len(want)
    ends = {}
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 4096
    return len(ends) / max(1, -(-sum(ends.values()) // 4096))


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_sequences(spark, small_dir, tokenizer_file):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert check_packing(docs, queries.packed_sequences(spark, small_dir).collect(), tokenizer_file) < 1.02


def test_packing_odd_documents(spark, odd_docs, empty_docs, tokenizer_file):
    extra = [(200, "it's, they'd. <|endoftext|> é, a b\x1cc ΣΣ x.. y,, 'S,  z", "en", "s", 1)]
    odd = odd_docs.unionAll(spark.createDataFrame(extra, odd_docs.schema)).withColumn("part", F.lit(1))
    docs = [tuple(r) for r in odd.select("doc_id", "text").collect()]
    check_packing(docs, packing.pack_documents(odd, tokenizer_file).collect(), tokenizer_file)
    assert packing.pack_documents(empty_docs, tokenizer_file).count() == 0


def test_every_capacity_holds():
    lengths = np.random.default_rng(1).integers(1, 100, 3_000)
    capacity = packing.Capacity(tokens=100, documents=3, attention=5_000 * 2)
    bins = packing.best_fit(lengths, capacity)
    for of, most in ((lengths, 100), (np.ones_like(lengths), 3), (lengths**2, 10_000)):
        assert np.bincount(bins, of).max() <= most


def test_punctuation_after_every_letter():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    letters = [chr(i) for i in range(0x110000) if chr(i).isalpha() and not 0x3400 <= i < 0xAC00 and i < 0x17000]
    texts = [f"x{letter}. b" for letter in letters] + ["TÜRKİYE CUMHURİYETİ. Bu"]
    want = words.tokenizer.encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, w in zip(texts, want, strict=True) if np.frombuffer(words.ids(t), "<u4").tolist() != w.ids]
    assert not wrong
