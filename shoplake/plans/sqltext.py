"""Small builders for the DuckDB reference SQL that tests compare queries with.

They spell the same parsing rules as :mod:`shoplake.functions.text` in DuckDB's
dialect, so a reference query states plainly what its Spark job returns.
"""

from __future__ import annotations

from collections.abc import Sequence

TIMESTAMP_FORMATS = "['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']"


def ts(c: str) -> str:
    """Text to a UTC TIMESTAMPTZ, NULL unless ``YYYY-MM-DD[( |T)HH:MM:SS]``."""
    t = f"trim({c}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN timezone('UTC', try_strptime({t}, {TIMESTAMP_FORMATS})) END)"
    )


def dbl(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def int_(c: str) -> str:
    t = f"trim({c}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?\\d+') THEN TRY_CAST({t} AS INTEGER) END)"


def money(x: str) -> str:
    """Round half up to cents the way Spark rounds a double (by its decimal text)."""
    return f"CAST(round(CAST({x} AS DECIMAL(38, 9)), 2) AS DOUBLE)"


def utc_year(x: str) -> str:
    return f"CAST(year(timezone('UTC', {x})) AS INTEGER)"


def utc_month(x: str) -> str:
    return f"CAST(month(timezone('UTC', {x})) AS INTEGER)"


def winner_order(columns: Sequence[str], keys: Sequence[str], ranking: Sequence[str], desc: bool = True) -> str:
    rest = [c for c in columns if c not in ranking and c not in keys]
    direction = "DESC" if desc else "ASC"
    return ", ".join(f"{c} {direction} NULLS LAST" for c in [*ranking, *rest])


def winner(source: str, columns: Sequence[str], keys: Sequence[str], ranking: Sequence[str], desc: bool = True) -> str:
    """SELECT of the top row per key of ``source``."""
    return (
        f"SELECT {', '.join(columns)} FROM {source} "
        f"QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} "
        f"ORDER BY {winner_order(columns, keys, ranking, desc)}) = 1"
    )
