"""Whole CSV files, stored as text in pieces cut anywhere, read as rows in parallel.

A line end inside a quoted cell ends no row, so where a piece's rows end
depends on all text before it. A file may hold most of the data, so its pieces
are read apart from each other:

1. each piece is scanned once for every state it might begin in, which gives
   the state it would leave and the rows it would end;
2. these small results are chained along the file, first by block of pieces,
   then within each block, which tells every piece its true state and the
   number of rows before it;
3. each piece is cut at its row ends, and the parts of a row are joined.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Collection, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewise.constants import BOM
from zonewise.session import ensure_checkpoint_dir

LINE_ENDS = "\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029"
BLOCK_PIECES = 1000

# What comes next: the file's first character, the header, a row, a cell, more
# of a plain cell, more of a quoted cell, or what follows a quote inside one.
FILE, HEADER, ROW, CELL, PLAIN, QUOTED, AFTER_QUOTE = STATES = range(7)

_QUOTELESS_LINE = re.compile(f'[^"{LINE_ENDS}]*[{LINE_ENDS}]')
_CELL_END = re.compile(f"[,{LINE_ENDS}]")


def scan(text: str, state: int, known: Collection[int] = ()) -> tuple[list[tuple[int, int]], int | None]:
    """Line ends of ``text`` outside quotes, and the state it leaves.

    A line end is the position after it and 1 if it ends a row, 0 if its line
    is empty; the header counts as a row even if empty. The scan stops, with no
    state, at a line end in ``known``, since all goes on alike from there.
    """
    ends, at = [], 0
    while at < len(text):
        if state == FILE:
            at, state = int(text[0] == BOM), HEADER
        elif state == QUOTED:
            quote = text.find('"', at)
            if quote < 0:
                return ends, QUOTED
            at, state = quote + 1, AFTER_QUOTE
        elif state == AFTER_QUOTE:
            at, state = (at + 1, QUOTED) if text[at] == '"' else (at, PLAIN)
        elif state != PLAIN and text[at] == '"':
            at, state = at + 1, QUOTED
        else:
            line = _QUOTELESS_LINE.match(text, at) if state in (HEADER, ROW) else None
            end = line or _CELL_END.search(text, at)
            if not end:
                return ends, PLAIN
            if text[end.end() - 1] == ",":
                state = CELL
            else:
                ends.append((end.end(), int(state != ROW or end.end() - at > 1)))
                if end.end() in known:
                    return ends, None
                state = ROW
            at = end.end()
    return ends, state


def passages(text: str) -> tuple[list[int], list[int]]:
    """For every state ``text`` might begin in: the state it leaves, the rows it ends."""
    ends, last = scan(text, ROW)
    rows_after, count = {}, 0
    for position, filled in reversed(ends):
        rows_after[position] = count
        count += filled
    left, ended = [], []
    for state in STATES:
        found, leaves = scan(text, state, rows_after)
        rows = sum(filled for _, filled in found)
        if leaves is None:
            leaves, rows = last, rows + rows_after[found[-1][0]]
        left.append(leaves)
        ended.append(rows)
    return left, ended


@F.pandas_udf(T.StructType().add("leaves", T.ArrayType(T.IntegerType())).add("ends", T.ArrayType(T.LongType())))
def _passages(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([passages(text) for text in texts], columns=["leaves", "ends"])


def _through_block(pieces: pd.DataFrame) -> pd.DataFrame:
    """A block's pieces taken as one."""
    pieces = pieces.sort_values("piece_no")
    left, ended = list(STATES), [0] * len(STATES)
    for leaves, ends in zip(pieces["leaves"], pieces["ends"]):
        ended = [rows + int(ends[state]) for rows, state in zip(ended, left)]
        left = [int(leaves[state]) for state in left]
    return pd.DataFrame({"file_key": pieces["file_key"].iloc[:1], "block": pieces["block"].iloc[:1],
                         "leaves": [left], "ends": [ended]})


def _chain(parts: pd.DataFrame, order: str, state: int, rows_before: int) -> pd.DataFrame:
    """The state each part begins in and the rows ended before it."""
    parts = parts.sort_values(order)
    begins = []
    for leaves, ends in zip(parts["leaves"], parts["ends"]):
        begins.append((state, rows_before))
        state, rows_before = int(leaves[state]), rows_before + int(ends[state])
    states, rows = zip(*begins)
    return parts[["file_key", order]].assign(state=states, rows_before=rows)


def _chain_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    return _chain(blocks, "block", FILE, 0)


def _chain_pieces(pieces: pd.DataFrame) -> pd.DataFrame:
    return _chain(pieces, "piece_no", int(pieces["state"].iloc[0]), int(pieces["rows_before"].iloc[0]))


def placed_pieces(pieces: DataFrame, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Per piece (``file_key``, ``piece_no``): its ``state`` at the start and ``rows_before``."""
    ensure_checkpoint_dir(pieces.sparkSession)
    block = F.floor(F.col("piece_no") / F.lit(block_pieces)).alias("block")
    scanned = pieces.select("file_key", "piece_no", block, _passages("text").alias("p"))
    scanned = scanned.select("file_key", "piece_no", "block", "p.*").checkpoint()
    blocks = scanned.groupBy("file_key", "block").applyInPandas(
        _through_block, "file_key string, block bigint, leaves array<int>, ends array<bigint>"
    )
    begins = blocks.groupBy("file_key").applyInPandas(
        _chain_blocks, "file_key string, block bigint, state int, rows_before bigint"
    )
    return scanned.join(begins, ["file_key", "block"]).groupBy("file_key", "block").applyInPandas(
        _chain_pieces, "file_key string, piece_no int, state int, rows_before bigint"
    ).checkpoint()


def _row_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces cut at their row ends; ``row_no`` is 0 for the header."""
    for batch in batches:
        for piece in batch.itertuples(index=False):
            row_no, start, parts = piece.rows_before, 0, []
            if piece.state == FILE and piece.text.startswith(BOM):
                start = 1
            for end, filled in scan(piece.text, piece.state)[0]:
                parts.append((row_no, piece.text[start:end - 1]))
                row_no, start = row_no + filled, end
            parts.append((row_no, piece.text[start:]))
            found = pd.DataFrame([part for part in parts if part[1]], columns=["row_no", "part"])
            yield found.assign(file_key=piece.file_key, piece_no=piece.piece_no)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _cells(rows: pd.Series) -> pd.Series:
    csv.field_size_limit(sys.maxsize)
    return rows.map(lambda row: next(csv.reader([row])))


def _row_cells(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """``file_key``, ``row_no`` and ``cells`` of all rows that the placed pieces hold parts of."""
    parts = pieces.select("file_key", "piece_no", "text").join(placed, ["file_key", "piece_no"]).mapInPandas(
        _row_parts, "file_key string, row_no bigint, piece_no int, part string"
    )
    ordered = F.array_sort(F.collect_list(F.struct("piece_no", "part")))
    rows = parts.groupBy("file_key", "row_no").agg(F.array_join(ordered["part"], "").alias("row"))
    # Line ends left in a row stand inside quotes, where they count for nothing.
    return rows.select("file_key", "row_no", _cells(F.translate("row", LINE_ENDS, "")).alias("cells"))


def scan_whole_files(pieces: DataFrame, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """One row per data row of every file: ``file_key``, ``row_no`` and ``data``.

    ``pieces`` are (``file_key``, ``piece_no``, ``text``); a file is its pieces
    joined by rising number, without a leading byte-order mark. ``data`` maps
    each header name to the row's cell: '' if empty, NULL if the row is too
    short, the last one if a name repeats. Cells beyond the header are dropped,
    and empty lines are no rows. An unclosed quote runs to the end of the file.
    """
    placed = placed_pieces(pieces, block_pieces)
    names = F.col("cells")
    headers = _row_cells(pieces, placed.where("rows_before = 0")).where("row_no = 0").select(
        "file_key", F.array_distinct(names).alias("names"), F.reverse(names).alias("backwards")
    )
    columns = headers.select("file_key", "names", F.transform(
        "names", lambda name: (F.size("backwards") + 1 - F.array_position("backwards", name)).cast("int")
    ).alias("places"))
    rows = _row_cells(pieces, placed).where("row_no > 0").join(columns, "file_key", "left")
    bound = F.map_from_arrays("names", F.transform("places", lambda place: F.try_element_at("cells", place)))
    nothing = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>"))
    return rows.select("file_key", "row_no", F.coalesce(bound, nothing).alias("data"))
