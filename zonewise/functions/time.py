"""Timestamp parsing, rendering and calendar days for UTC readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time: 'T' or a space between them, an optional fraction
# of up to six digits, and an optional 'Z' or numeric offset.
ISO_DATETIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)

MICROS_PER_DAY = 86_400_000_000


def iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 date-and-time text; anything else is NULL.

    Text without a zone is read in the session time zone, which every job
    pins to UTC (``zonewise.session.use_utc``).
    """
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_text(ts: Column, pattern: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") -> Column:
    """Render a timestamp as UTC wall-clock text.

    ``date_format`` renders in the session time zone; every job pins the
    session to UTC first (see ``zonewise.session.use_utc``).
    """
    return F.date_format(ts, pattern)
