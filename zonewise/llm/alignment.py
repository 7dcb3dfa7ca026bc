"""Aligning the tokens of two tokenizers by the bytes that they cover.

Both tokenizers cut a text at many common places. Between two such places lies
a group: some tokens of the one and some of the other for the same bytes. Each
token of a group is linked with all those of the other side.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonewise.session import run_dir, ship_package

#: Characters of text in one block of documents, which a worker aligns together.
BLOCK_CHARS = 8_000_000
#: Characters given to a tokenizer at once.
CHUNK_CHARS = 50_000
#: An id pair is one number: the first id times this, plus the second.
PAIR = 2**20
#: Links of a group that are written out one by one; longer groups are counted by their ids.
LISTED_LINKS = 1000
#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Neither tokenizer joins a blank or line feed to a character before it, so texts can be cut there.
STRETCH = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")

ALIGNED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<int>, times array<long>, codes array<long>, holders array<long>"
)
SUMMED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Stretches(NamedTuple):
    """Alignments of distinct stretches of text, in the order given.

    ``sizes`` has a row for each: tokens of either side, groups, links. The links
    of stretch i are ``pairs[at[i]:at[i + 1]]``, which point into ``codes``, and
    each stands for ``times`` links.
    """

    lost: np.ndarray
    sizes: np.ndarray
    groups: list[str]
    codes: np.ndarray
    pairs: np.ndarray
    times: np.ndarray
    at: np.ndarray


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes are
    numbered from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Byte offsets at which tokens of both sides end, and how many tokens of each lie before them."""
    def indexed(sizes: np.ndarray) -> dict[int, int]:
        return dict(zip(np.cumsum(sizes).tolist(), range(1, len(sizes) + 1), strict=True))

    a_ends, b_ends = indexed(a), indexed(b)
    common = sorted(a_ends.keys() & b_ends.keys())
    return common, list(map(a_ends.__getitem__, common)), list(map(b_ends.__getitem__, common))


def expanded(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Aligner:
    """Both tokenizers, with the bytes of each token."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        letters, definition = byte_letters(), json.loads(byte_level)
        special = {token["id"] for token in definition["added_tokens"]}
        # Ids number the merges in their order, and so are ranks.
        ranks = {bytes(letters[c] for c in t): i for t, i in definition["model"]["vocab"].items() if i not in special}
        self.first = Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=pieces)
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        ]
        self.first_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_sizes[list(ranks.values())] = list(map(len, ranks))
        self.second_sizes = np.array(list(map(len, self.second_bytes)))
        self.names = list(map(str, range(max(len(self.first_sizes), len(self.second_sizes)))))

    def second_ids(self, text: str) -> list[int]:
        """Ids of a text that starts with a blank or line feed."""
        # A letter in front takes the blank that this tokenizer adds, as one token.
        return self.second.encode("a" + text)[1:]

    def whole_ids(self, stretches: list[str]) -> tuple[list[int], list[int]]:
        """(ids by the second tokenizer, places of stretches that it does not give back byte for byte).

        The first one always does. The ids leave lost stretches out, and halves
        are searched only where something is lost.
        """
        text = "".join(stretches)
        ids = self.second_ids(text)
        if b"".join(map(self.second_bytes.__getitem__, ids)) == text.encode():
            return ids, []
        if len(stretches) == 1:
            return [], [0]
        half = len(stretches) // 2
        (left, left_lost), (right, right_lost) = self.whole_ids(stretches[:half]), self.whole_ids(stretches[half:])
        return left + right, [*left_lost, *(half + i for i in right_lost)]

    def align(self, stretches: list[str]) -> Stretches:
        """Align distinct stretches, joined to longer texts for the tokenizers."""
        n, sizes = len(stretches), np.array([len(s.encode()) for s in stretches], np.int64)
        lost = np.zeros(n, bool)
        # White space at a text's end would run into the next stretch, so it ends its chunk.
        loose = np.array([False, *(s[-1:].isspace() for s in stretches)])[:n]
        chunk = (np.cumsum(sizes) - sizes) // CHUNK_CHARS + np.cumsum(loose)
        starts = np.flatnonzero(np.diff(chunk, prepend=-1)).tolist()
        ids, bounds, owners, tokens = ([], []), ([], []), [], [0, 0]
        for start, end in zip(starts, [*starts[1:], n], strict=True):
            b_ids, missing = self.whole_ids(stretches[start:end])
            lost[[start + i for i in missing]] = True
            kept = start + np.flatnonzero(~lost[start:end])
            if not len(kept):
                continue
            text = "".join([stretches[i] for i in kept])
            a, b = np.array(self.first.encode_ordinary(text)), np.array(b_ids)
            common, *places = common_ends(self.first_sizes[a], self.second_sizes[b])
            # Every stretch ends where tokens of both sides end.
            owners.append(kept[np.searchsorted(np.cumsum(sizes[kept]), common)])
            for side, (new, place) in enumerate(zip((a, b), places, strict=True)):
                ids[side].append(new)
                bounds[side].append(np.array(place) + tokens[side])
                tokens[side] += len(new)
        nothing = [np.zeros(0, np.int64)]
        a, b = (np.concatenate(nothing + side) for side in ids)
        a_ends, b_ends = (np.concatenate([[0], *side]).astype(np.int64) for side in bounds)
        owner = np.concatenate(nothing + owners)
        return self._linked(n, lost, owner, (a, a_ends), (b, b_ends))

    def _linked(self, n: int, lost: np.ndarray, owner: np.ndarray, first: tuple, second: tuple) -> Stretches:
        """Slice both id lists into groups and link the ids within each."""
        (a, a_ends), (b, b_ends) = first, second
        in_a, in_b = np.diff(a_ends), np.diff(b_ends)
        links = in_a * in_b
        few = links <= LISTED_LINKS
        # Each first id of a group, with all second ones.
        each = np.repeat(in_b * few, in_a)
        codes = [np.repeat(a, each) * PAIR + b[expanded(np.repeat(b_ends[:-1], in_a), each)]]
        owners, times = [np.repeat(owner, links * few)], [np.ones(len(codes[0]), np.int64)]
        for g in np.flatnonzero(~few):
            x, x_times = np.unique(a[a_ends[g] : a_ends[g + 1]], return_counts=True)
            y, y_times = np.unique(b[b_ends[g] : b_ends[g + 1]], return_counts=True)
            codes.append((x[:, None] * PAIR + y).ravel())
            times.append((x_times[:, None] * y_times).ravel())
            owners.append(np.full(len(x) * len(y), owner[g]))
        codes, owners, times = map(np.concatenate, (codes, owners, times))
        order = np.argsort(owners, kind="stable")
        codes, pairs = np.unique(codes[order], return_inverse=True)

        a_names, b_names = ([self.names[i] for i in side.tolist()] for side in (a, b))
        i, j = a_ends.tolist(), b_ends.tolist()
        groups = [
            f"{','.join(a_names[p:q])}|{','.join(b_names[r:s])}" for p, q, r, s in zip(i, i[1:], j, j[1:], strict=False)
        ]
        ends = np.searchsorted(owner, np.arange(n + 1)).tolist()
        texts = [";".join(groups[p:q]) for p, q in zip(ends, ends[1:], strict=False)]
        counted = [np.bincount(owner, weights=w, minlength=n).astype(np.int64) for w in (in_a, in_b, None, links)]
        at = np.searchsorted(owners[order], np.arange(n + 1))
        return Stretches(lost, np.stack(counted, 1), texts, codes, pairs, times[order], at)


def _digested(aligner: Aligner, texts: list[str | None]) -> tuple[list[tuple], np.ndarray]:
    """Per text its sizes, digest, id pairs and how often each is linked; and the codes of the pairs."""
    known: defaultdict[str, int] = defaultdict()
    known.default_factory = known.__len__
    numbered = [np.fromiter(map(known.__getitem__, STRETCH.findall(" " + t)), np.int64) if t else np.zeros(0, np.int64) for t in texts]
    found, out = aligner.align(list(known)), []
    for stretches in numbered:
        if found.lost[stretches].any():
            stretches = stretches[:0]
        starts, ends = found.at[stretches], found.at[stretches + 1]
        links = expanded(starts, ends - starts)
        pairs, place = np.unique(found.pairs[links], return_inverse=True)
        times = np.bincount(place, weights=found.times[links], minlength=len(pairs)).astype(np.int64)
        groups = ";".join(map(found.groups.__getitem__, stretches.tolist()))
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        out.append((found.sizes[stretches].sum(0).tolist(), digest, pairs, times))
    return out, found.codes


def _lists(values: np.ndarray, sizes: list[int], kind: pa.DataType, after: int) -> pa.Array:
    """``values`` cut into lists, then ``after`` NULLs."""
    offsets = pa.array([*np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).tolist(), *[len(values)] * after], pa.int32())
    lists = pa.ListArray.from_arrays(offsets, pa.array(values, kind))
    return pa.concat_arrays([lists.slice(0, len(sizes)), pa.nulls(after, lists.type)])


def _block(number: int, ids: list[int | None], aligner: Aligner, texts: list[str | None]) -> pa.RecordBatch:
    """A row for each document, and a last one with the block's id pairs and how many documents hold each."""
    found, codes = _digested(aligner, texts)
    sizes, digests, pairs, times = zip(*found, strict=True)
    each = [len(p) for p in pairs]
    pairs = np.concatenate(pairs)
    holders = np.bincount(pairs, minlength=len(codes))
    directory = [pa.concat_arrays([pa.nulls(len(ids), pa.list_(pa.int64())), pa.array([v], pa.list_(pa.int64()))]) for v in (codes, holders)]
    columns = [
        pa.array([number] * (len(ids) + 1), pa.int64()), pa.array([*ids, None], pa.int64()),
        *(pa.array([*column, None], pa.int64()) for column in zip(*sizes, strict=True)), pa.array([*digests, None], pa.string()),
        _lists(pairs, each, pa.int32(), 1), _lists(np.concatenate(times), each, pa.int64(), 1), *directory,
    ]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in ALIGNED.split(", ")])


_aligners: dict[str, Aligner] = {}


def _aligned(definitions, block_chars: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_level, pieces = definitions.value
        # Loading both takes a while, so a worker keeps them for its later tasks.
        name = hashlib.sha256(byte_level.encode() + pieces).hexdigest()
        aligner = _aligners.setdefault(name, None) or Aligner(byte_level, pieces)
        _aligners[name] = aligner
        number, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids.append(doc_id)
                texts.append(text.as_py())
                held += len(texts[-1] or "")
                if held >= block_chars:
                    yield _block(number, ids, aligner, texts)
                    number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield _block(number, ids, aligner, texts)

    return align


def _summed(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The counts of each document's links, from those of its block's id pairs."""
    values = np.zeros((2, counts.num_rows), np.int64)
    place = counts.column("pos").to_numpy()
    values[0, place] = counts.column("is_best").to_numpy()
    values[1, place] = counts.column("count").to_numpy()
    sizes = np.asarray(docs.column("pairs").combine_chunks().value_lengths(), np.int64)
    pairs = docs.column("pairs").combine_chunks().flatten().to_numpy()
    times = docs.column("times").combine_chunks().flatten().to_numpy()
    # Running sums, read where each document's pairs end.
    ends = np.cumsum(sizes)
    sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(values[:, pairs] * times, axis=1)], axis=1)
    best, total = sums[:, ends] - sums[:, ends - sizes]
    out = docs.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))
    return out.select([field.split()[0] for field in SUMMED.split(", ")])


def align_tokenizers(
    docs: DataFrame, byte_level_file: str, pieces_file: str, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Align the tokens of every document under two tokenizers, and weigh the links.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and
    of links, ``groups_sha256`` of the groups as text (``a1,a2|b1;a3|b2``),
    ``count_sum``, the sum over links of how many documents link the same two
    ids, and ``n_best``, the links whose count is the highest that their first
    id has anywhere. Texts that are NULL, empty or not given back byte for byte
    by both tokenizers have zeros and an empty digest. Every row is a document,
    repeated ones too; other columns are ignored.

    1. Documents are tokenised and aligned once. Each worker keeps them in blocks
       of bounded length, aligns the words that repeat in a block once, and adds one
       list of the block's id pairs and of how many of its documents hold them.
    2. Only these lists are counted over the corpus, and the counts return to them.
    3. Each block looks its documents' pairs up in its own list.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_level_file, encoding="utf-8") as byte_level, open(pieces_file, "rb") as pieces:
        definitions = spark.sparkContext.broadcast((byte_level.read(), pieces.read()))
    path = run_dir(spark, "alignment")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.mapInArrow(_aligned(definitions, block_chars), ALIGNED).write.option("compression", "zstd").parquet(path)
    # Read once for each use, which keeps their columns apart.
    blocks, documents = (spark.read.schema(ALIGNED).parquet(path) for _ in range(2))

    listed = blocks.where(F.col("codes").isNotNull()).select("block", F.posexplode(F.arrays_zip("codes", "holders")).alias("pos", "pair"))
    listed = listed.select("block", "pos", F.col("pair.codes").alias("code"), F.col("pair.holders").alias("holders"))
    # An id has no more partners than the other tokenizer has ids.
    partners = Window.partitionBy(F.floor(F.col("code") / PAIR))
    counts = listed.groupBy("code").agg(F.sum("holders").alias("count"))
    counts = counts.withColumn("is_best", (F.col("count") == F.max("count").over(partners)).cast("int"))
    returned = listed.select("block", "pos", "code").join(counts, "code").select("block", "pos", "count", "is_best")
    documents = documents.where(F.col("codes").isNull()).drop("codes", "holders")
    return documents.groupBy("block").cogroup(returned.groupBy("block")).applyInArrow(_summed, SUMMED)
