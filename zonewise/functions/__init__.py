"""Column expressions: everything here runs inside Spark's generated code."""

from zonewise.functions.text import (
    csv_cells,
    is_blank,
    lenient_int,
    name_key,
    strict_int,
    strip_line_end,
)
from zonewise.functions.time import iso_timestamp, utc_day, utc_text

__all__ = [
    "csv_cells",
    "is_blank",
    "iso_timestamp",
    "lenient_int",
    "name_key",
    "strict_int",
    "strip_line_end",
    "utc_day",
    "utc_text",
]
