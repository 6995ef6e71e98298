"""SQL-text helpers for wide projections.

Operators over many columns build each projection as one list of SQL
expression strings: Spark parses them in one call, which keeps plan
construction fast for wide records.
"""

from __future__ import annotations


def q(name: str) -> str:
    """Back-quote a column name (tags may hold dots or spaces)."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null_sql(name: str) -> str:
    """NaN becomes NULL; the value is read as a double, text that is no number as NULL."""
    return f"nanvl(TRY_CAST({q(name)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def clip_sql(value: str, lower: str, upper: str) -> str:
    """Null-safe clip written as a CASE chain (a null value stays null)."""
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"
