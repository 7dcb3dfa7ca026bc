"""Column functions against hand-worked values and plain-Python versions."""

import csv
import io

from pyspark.sql import functions as F

from zonewise.functions import csv_cells, is_blank, iso_timestamp, lenient_int, name_key, strict_int


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_lenient_int_matches_the_documented_cast(spark):
    cases = {
        " 25 ": 25, "25.": 25, "25.7": 25, "-3.9": -3, "+7": 7, "007": 7, ".5": 0, ".": 0,
        "1e2": None, "1,000": None, "25.7x": None, "-": None, "": None, "NA": None,
        "2147483648": None, "2147483647.9": 2147483647, "-2147483648": -2147483648,
        "２５": None, " -0.9 ": 0, "-.5": 0, None: None, "\t12\t": 12,
    }
    got = _eval(spark, list(cases), lenient_int)
    assert dict(zip(cases, got)) == cases


def test_strict_int_accepts_only_whole_numbers(spark):
    cases = {"33": 33, " 33 ": 33, "+4": 4, "-1": -1, "4 5": None, "45.5": None,
             "fast": None, "": None, None: None, "2147483648": None}
    assert dict(zip(cases, _eval(spark, list(cases), strict_int))) == cases


def test_iso_timestamp_forms(spark):
    values = [
        "2026-05-04T10:00:00", "2026-05-04 10:00:00.123456", "2026-05-04T10:00:00Z",
        "2026-05-04T10:00:00+02:00", "2026-05-04", "not-a-time", "2026-13-04T10:00:00", None,
    ]
    got = _eval(spark, values, lambda c: F.unix_micros(iso_timestamp(c)))
    base = 1777888800000000  # 2026-05-04T10:00:00Z
    assert got == [base, base + 123456, base, base - 7200 * 10**6, None, None, None, None]


def test_csv_cells_match_python_csv(spark):
    # Made-up lines covering quoting, empty cells and commas inside quotes.
    lines = ['a,b,c', '"x, y",2,', ',,', '', 'one', '"say ""hi""",3', 'a, b ,c ', '"",x']
    got = _eval(spark, lines, csv_cells)
    want = [next(csv.reader(io.StringIO(line))) if line else [""] for line in lines]
    assert got == want


def test_is_blank(spark):
    values = ["", " ", "\t", None, "x", " 7 "]
    assert _eval(spark, values, is_blank) == [True, True, True, True, False, False]


def test_name_key_folds_case_spacing_and_unicode_form(spark):
    composed = "José  Martín "
    decomposed = "JOSÉ MARTÍN"
    got = _eval(spark, [composed, decomposed, None], name_key)
    assert got[0] == got[1] == "josé martín"
    assert got[2] is None
