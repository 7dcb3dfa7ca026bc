"""Token alignment, against whole texts given to both tokenizers."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from zonewise.llm import alignment, queries

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(docs):
    """Every row of the result, with all links of all documents at hand."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = alignment.byte_letters()
    assert all(ByteLevel().decode([letter]) == chr(b) for letter, b in letters.items() if b < 128)
    aligned = []
    for doc_id, text in docs:
        whole, groups = (" " + (text or "")).encode(), []
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text)] if text else []
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a = b = []
        i = j = at = other = 0
        left, right = [], []
        while i < len(a) or j < len(b):
            if at <= other and i < len(a):
                left.append(a[i][0])
                at, i = at + len(a[i][1]), i + 1
            else:
                right.append(b[j][0])
                other, j = other + len(b[j][1]), j + 1
            if at == other:
                groups.append((left, right))
                left, right = [], []
        aligned.append((doc_id, len(a), len(b), groups, Counter((x, y) for g in groups for x in g[0] for y in g[1])))
    counts, highest = Counter(pair for *_, links in aligned for pair in links), defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    return Counter(
        (doc_id, n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if counts[p] == highest[p[0]]),
         sum(n * counts[p] for p, n in links.items()),
         hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups).encode()).hexdigest() if groups else "")
        for doc_id, n_a, n_b, groups, links in aligned
    )


def test_every_document_is_aligned(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    assert Counter(tuple(r) for r in queries.aligned_tokenizers(spark, small_dir).collect()) == brute_force(docs)


@pytest.mark.parametrize("chars", [50, 10**7])
def test_odd_texts_in_blocks_of_any_size(spark, odd_docs, empty_docs, chars):
    # Made-up texts that are hard on tokenizers.
    texts = ["<|endoftext|> </s> <0x0A> <unk>", "a▁b", "  two  blanks  ", "\n\n \tx\r\n y z \x1c q", "日本語\U0001f600\U0001f469‍\U0001f680 é",
             "a" * 5000, "it's 12,345.67% don't", " ", "\x00\x01 b", "x　 y\x85z \r", "नमस्ते دنيا"]
    odd = odd_docs.select("doc_id", "text", "lang").unionByName(
        spark.createDataFrame([(i if i % 3 else None, t, "en") for i, t in enumerate(texts, 200)], "doc_id long, text string, lang string")
    ).withColumnRenamed("lang", "block")
    found = alignment.align_tokenizers(odd, *FILES, chars).collect()
    assert Counter(tuple(r) for r in found) == brute_force([tuple(r)[:2] for r in odd.collect()])
    assert alignment.align_tokenizers(empty_docs, *FILES).count() == 0
