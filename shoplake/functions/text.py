"""Parsing raw feed text into typed values.

Every raw field lands as text.  These helpers turn text into numbers and UTC
timestamps without ever raising: text that does not have the expected shape
becomes NULL, and the data-quality rules decide what happens to the row.  The
accepted shapes are fixed by regular expressions so the result does not depend
on the session's ANSI mode, time zone or the lenient parts of Spark's casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
INTEGER_TEXT = r"^[+-]?\d+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces (tabs and line breaks stay)."""
    return F.trim(_col(c))


def normalized(c: str | Column) -> Column:
    """Lower-case text with outer spaces removed; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def parse_double(c: str | Column) -> Column:
    """Decimal text to double; outer spaces ignored, anything else (or too large a number) NULL."""
    s = F.trim(_col(c))
    value = s.try_cast("double")
    return F.when(s.rlike(DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)


def parse_int(c: str | Column) -> Column:
    """Integer text to int; outer spaces ignored, anything else (or overflow) NULL."""
    s = F.trim(_col(c))
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("int"))


def parse_utc_timestamp(c: str | Column) -> Column:
    """Text ``YYYY-MM-DD`` with optional `` HH:MM:SS`` or ``THH:MM:SS`` as a UTC instant.

    Outer spaces are ignored; impossible dates and any other text give NULL.
    The zone is written into the parsed text, so the session time zone does
    not change the instant.
    """
    s = F.trim(_col(c))
    full = F.when(F.length(s) == 10, F.concat(s, F.lit(" 00:00:00"))).otherwise(
        F.regexp_replace(s, "T", " ")
    )
    return F.when(
        s.rlike(TIMESTAMP_TEXT),
        F.try_to_timestamp(F.concat(full, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ")),
    )


def _utc_wall_clock(ts: str | Column) -> Column:
    # Shift the instant so that calendar functions, which read the session
    # time zone, see the UTC wall clock.
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_year(ts: str | Column) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(_utc_wall_clock(ts))


def utc_month(ts: str | Column) -> Column:
    """Calendar month (1-12) of an instant in UTC."""
    return F.month(_utc_wall_clock(ts))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(_utc_wall_clock(ts))
