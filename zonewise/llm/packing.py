"""Packing tokenised documents into sequences of bounded length."""

from __future__ import annotations

import os
import re
import sys
import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.session import ensure_checkpoint_dir, ship_package

#: Words whose ids a Python worker remembers: about 300 MB.
CACHED_WORDS = 1_500_000
#: Pieces packed together: enough to fill sequences to the end, few enough for one task.
GROUP_PIECES = 10_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"


class Capacity(NamedTuple):
    """What one sequence may hold: tokens, documents and attention cost.

    The attention cost of a piece is the square of its length. ``weights`` say
    how much each unused share counts when sequences compete for a piece.
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096**2
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)


class _Letters(dict):
    """The symbols by which the tokenizer's model knows each letter."""

    def __init__(self, pre_tokenizer):
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = self.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
        return self[code]


def closing_punctuation() -> re.Pattern[str]:
    """ASCII punctuation between a letter and white space.

    The tokenizer parts it from the letter, unless the letter's normal form ends
    in a mark, as that of a capital I with a dot does: then both go together.
    """
    letters = filter(str.isalpha, map(chr, range(0x80, sys.maxunicode + 1)))
    marked = "".join(c for c in letters if not unicodedata.normalize("NFC", c).lower()[-1].isalpha())
    return re.compile(rf"([!-/:-@\[-`{{-~](?<=[^\W\d_{marked}].)[!-/:-@\[-`{{-~]*)(?=[ \n])")


class WordTokenizer(dict):
    """Ids of texts by a tokenizer that never joins text across white space.

    Words repeat, so each is tokenised once and then looked up: this maps words
    to their ids. Only blanks and line feeds part words here; the tokenizer sees
    all other white space itself.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.stops = closing_punctuation()
        self.letters = _Letters(self.tokenizer.pre_tokenizer)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        """Tokenise a new word; a plain one goes straight to the model, which is much faster."""
        # Letters alone are never split before the model sees them.
        if word.isalpha() and word.isascii():
            ids = [token.id for token in self.model.tokenize(word.lower())]
        elif word.isalpha() and (plain := self.normalizer.normalize_str(word)).isalpha():
            ids = [token.id for token in self.model.tokenize(plain.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = array("I", ids).tobytes()
        return found

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if not any(token in text for token in self.special):  # these end in punctuation of their own
            text = self.stops.sub(r" \1", text)
        words = text.replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


_tokenizers: dict[str, WordTokenizer] = {}


def _pieces_of(definition, size: int, end_id: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def tokenized(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text = definition.value
        # One for the life of the worker, whose later tasks find its words known.
        if text not in _tokenizers:
            _tokenizers[text] = WordTokenizer(text)
        tokenizer = _tokenizers[text]
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, content in zip(batch["doc_id"].array, batch["text"], strict=True):
                ids = tokenizer.ids(content) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return tokenized


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Token counts and checksums of every document, cut only where it exceeds ``size``.

    ``end_id`` follows each document. A NULL text is empty and has that id alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(_pieces_of(definition, size, end_id), PIECES)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The sequence of each piece, by vector best fit, longest pieces first.

    Among the open sequences in which a piece stays within every capacity, it
    goes where the weighted norm of what then remains unused is least.
    """
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    needs = np.stack([lengths, np.ones_like(lengths), lengths.astype(float) ** 2], 1) / limits
    if (needs > 1).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    weights = np.array(capacity.weights)[:, None]
    free = np.ones((3, len(lengths)))
    chosen = np.empty(len(lengths), np.int64)
    first = opened = 0
    slack = 1e-12  # sums of shares are rounded
    smallest = needs.min(0) if len(lengths) else None
    for step, i in enumerate(np.argsort(-lengths, kind="stable")):
        if step % 256 == 0 and opened:
            # Full sequences at the front take nothing more, so skip them.
            usable = (free[:, first:opened] + slack >= smallest[:, None]).all(0)
            first += int(usable.argmax()) if usable.any() else opened - first
        left = free[:, first:opened] - needs[i][:, None]
        fits = (left >= -slack).all(0)
        if fits.any():
            unused = np.where(fits, (weights * left * left).sum(0), np.inf)
            at = first + int(unused.argmin())
        else:
            at, opened = opened, opened + 1
        free[:, at] -= needs[i]
        chosen[i] = at
    return chosen


def _packed(capacity: Capacity) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        chosen = best_fit(pieces["length"].to_numpy(), capacity)
        pieces = pieces.assign(sequence_id=chosen + pieces["part"] * 2**32).sort_values("sequence_id", kind="stable")
        before = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
        return pieces.assign(offset=before).drop(columns=["part"])

    return pack


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity(), end_id: int = 1) -> DataFrame:
    """Place every document's pieces in sequences: (sequence_id, offset) per piece.

    Texts are read once. Their pieces, a few numbers each, are kept in the
    checkpoint folder, dealt out at random in groups of about ``GROUP_PIECES``
    and packed group by group, so that no task holds more however many documents
    there are; a group leaves one or two sequences partly empty. An empty table
    gives no pieces. Repeated rows are packed as often as they stand. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = tokenized_pieces(docs, tokenizer_file, capacity.tokens, end_id)
    pieces = pieces.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("number"), F.lit(groups))).drop("number")
    return dealt.groupBy("part").applyInPandas(_packed(capacity), PLACED)
