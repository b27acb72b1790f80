"""Column-level helpers: text parsing, normalisation and validation."""

from shoplake.functions.text import (
    normalized,
    parse_double,
    parse_int,
    parse_utc_timestamp,
    trim_spaces,
    utc_date,
    utc_month,
    utc_year,
)
from shoplake.functions.email import EMAIL_PATTERN, email_is_valid

__all__ = [
    "EMAIL_PATTERN",
    "email_is_valid",
    "normalized",
    "parse_double",
    "parse_int",
    "parse_utc_timestamp",
    "trim_spaces",
    "utc_date",
    "utc_month",
    "utc_year",
]
