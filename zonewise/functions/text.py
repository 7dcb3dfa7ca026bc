"""Text parsing as Spark column expressions.

Sensor cells arrive as free text. These helpers type them with Spark's
built-in regex and cast functions only, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Patterns end with \z, as $ would also match before a final line end.
# A lenient integer: surrounding ASCII white space, an optional sign, then
# digits with an optional fraction, or a bare fraction such as ".5" or ".".
LENIENT_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)\s*\z"
# The same, capturing the number without the white space around it.
LENIENT_TOKEN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]*))\s*\z"
# A strict integer: optional sign and ASCII digits, spaces around allowed.
STRICT_NUMBER = r"^\s*[+-]?[0-9]+\s*\z"
# One CSV field: a quoted cell (doubled quotes inside) or a run of
# non-commas, each bounded by the line start or end or a comma. Possessive
# repeats never step back, so a cell of any length fits on the stack.
CSV_FIELD = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,]*)(?=,|$)'

_SPACES = re.compile(r"\s+")


def lenient_int(text: Column) -> Column:
    """Integer part of a decimal text, truncated toward zero; NULL otherwise.

    ``' 25 '``, ``'25.'`` and ``'25.7'`` give 25, ``'-3.9'`` gives -3,
    ``'.5'`` and ``'.'`` give 0, ``'+7'`` and ``'007'`` give 7. Exponents,
    thousands separators, non-ASCII digits, junk and values outside the
    32-bit range give NULL. The result does not depend on ANSI mode.

    One regex pass extracts the numeric token ('' when the text is not a
    number); its part before the '.' is then cast.
    """
    token = F.regexp_extract(text, LENIENT_TOKEN, 1)
    whole = F.substring_index(token, ".", 1)
    return (
        F.when(token == "", F.lit(None))
        .when(whole.isin("", "+", "-"), F.lit(0))
        .otherwise(whole.try_cast("int"))
        .cast("int")
    )


def strict_int(text: Column) -> Column:
    """Optional sign and ASCII digits within 32 bits, spaces around allowed."""
    trimmed = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)\s*\z", 1)
    return F.when(text.rlike(STRICT_NUMBER), trimmed.try_cast("int")).cast("int")


def is_blank(text: Column) -> Column:
    """True when the text is NULL or holds no non-space character."""
    return text.isNull() | ~text.rlike(r"\S")


def strip_line_end(line: Column) -> Column:
    """Drop trailing carriage returns left by files with CRLF line ends."""
    return F.regexp_replace(line, "\r+$", "")


def csv_cells(line: Column) -> Column:
    """Split one CSV line into its cells, honouring quotes.

    A quoted cell may hold commas, and a doubled quote inside it stands for
    one quote. An empty line gives one empty cell; a line of only commas
    gives that many plus one empty cells.
    """
    raw = F.regexp_extract_all(line, F.lit(CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda c: F.when(
            c.rlike(r'^"(?:[^"]++|"")*+"\z'),
            F.regexp_replace(F.substring(c, 2, F.length(c) - 2), '""', '"'),
        ).otherwise(c),
    )


@F.pandas_udf(T.StringType())
def _normal_name(names: pd.Series) -> pd.Series:
    def fold(name):
        if not isinstance(name, str):
            return None
        folded = unicodedata.normalize("NFC", name).lower()
        return _SPACES.sub(" ", folded.strip())

    return names.map(fold)


def name_key(name: Column) -> Column:
    """Normal form of a rider name.

    Unicode NFC, then the default lower-case mapping, then outer white space
    removed and each inner run of white space made one space. Spark has no
    Unicode normalisation function, so this is a vectorised pandas UDF; it is
    only applied to registry names, which are few next to readings.
    """
    return _normal_name(name)
