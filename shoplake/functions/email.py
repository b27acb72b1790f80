"""E-mail address validation as a native column expression.

A valid address is the whole value matching: one or more ASCII letters, digits
or ``._%+-``; ``@``; one or more ASCII letters, digits, dots or hyphens; a dot;
at least two ASCII letters; optionally one final line feed.  NULL is invalid.
The check is a JVM regular expression, so it stays inside whole-stage codegen
instead of calling Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The address pattern, anchored to the whole value; "\n?\z" admits exactly one
# trailing line feed and nothing else (no carriage return).
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?\z"


def email_is_valid(c: str | Column) -> Column:
    """True when the address matches :data:`EMAIL_PATTERN`, False otherwise (NULL included)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(EMAIL_PATTERN), F.lit(False))
