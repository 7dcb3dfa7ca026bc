"""Whole uploaded files against Python's own CSV reader."""

import csv
import random
from collections import defaultdict

import pytest

from tests.conftest import table_dir
from zonewise.constants import BOM
from zonewise.operators.whole_files import scan_whole_files
from zonewise.plans import uploads
from zonewise.sources.tables import read_table


def _expected(pieces):
    files = defaultdict(list)
    for key, number, text in pieces:
        files[key].append((number, text))
    found = []
    for key, parts in files.items():
        text = "".join(text for _, text in sorted(parts)).removeprefix(BOM)
        for number, row in enumerate(csv.DictReader(text.splitlines()), 1):
            row.pop(None, None)
            found.append((key, number, row))
    return sorted(found, key=lambda row: row[:2])


def _found(rows):
    return sorted(((r.file_key, r.row_no, r.data) for r in rows.collect()), key=lambda row: row[:2])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_uploads_read_as_by_the_csv_module(spark, scale):
    folder = table_dir(scale)
    pieces = [tuple(r) for r in read_table(spark, folder, "upload_pieces").collect()]
    assert _found(uploads.scan_whole_uploads(spark, folder)) == _expected(pieces)


def test_files_cut_anywhere(spark):
    """Made-up files of the characters that matter, in pieces of 0 to 5 characters."""
    draw = random.Random(5)
    pieces = []
    for number in range(150):
        text = BOM * draw.randint(0, 1) + "".join(draw.choices('"",,\n\r\x85\u2028ab ' + BOM, k=draw.randint(0, 60)))
        at = piece = 0
        while at < len(text):
            piece, size = piece + 1, draw.randint(0, 5)
            pieces.append((f"file-{number}", piece, text[at:at + size]))
            at += size
    draw.shuffle(pieces)
    table = spark.createDataFrame(pieces, "file_key string, piece_no int, text string")
    assert _found(scan_whole_files(table, block_pieces=4)) == _expected(pieces)


def test_no_files(spark):
    table = spark.createDataFrame([], "file_key string, piece_no int, text string")
    assert scan_whole_files(table).count() == 0
