"""Scalar column expressions: time parsing, NaN handling, clipping, step counts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of a text record time after trimming surrounding spaces:
# "yyyy-MM-dd HH:mm:ss" or "yyyy-MM-ddTHH:mm:ss".
RECORD_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
RECORD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_record_time(text: Column | str) -> Column:
    """Parse a zone-less text time as UTC; anything else becomes null.

    Surrounding spaces are trimmed. Only the two layouts above are accepted,
    and the date and time must exist in the calendar (``try_to_timestamp``
    returns null for 2024-02-30 or hour 25). The session time zone is UTC.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    normalised = F.regexp_replace(trimmed, "T", " ")
    return F.when(trimmed.rlike(RECORD_TIME_PATTERN),
                  F.try_to_timestamp(normalised, F.lit(RECORD_TIME_FORMAT)))


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes SQL NULL; NaN would otherwise sort above every number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def clip(col: Column, lower: Column, upper: Column) -> Column:
    """Null-safe clip: a null value stays null, a null bound is not applied.

    ``least(greatest(x, lo), hi)`` would turn a null x into lo, so the clip is
    written as a ``when`` chain.
    """
    return F.when(col < lower, lower).when(col > upper, upper).otherwise(col)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Division that yields null for a zero denominator under ANSI mode."""
    return F.try_divide(numerator, denominator)


def hours_to_steps(hours: float, interval_min: float) -> int:
    """Number of rows covering ``hours`` at a sampling interval, half to even.

    0.5 h at 5, 12 and 60 minutes gives 6, 2 and 0 rows.
    """
    exact = Decimal(repr(hours * 60.0 / interval_min))
    return int(exact.quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def steps_column(hours: float, interval_min: Column) -> Column:
    """Per-row step count for a data-dependent interval (``bround`` is half-even)."""
    return F.bround(F.lit(hours * 60.0) / interval_min, 0).cast("int")


def stable_name(hours: float) -> str:
    """Hours as a column-name token without a dot: 0.5 -> '0p5', 4 -> '4'."""
    if float(hours).is_integer():
        return str(int(hours))
    return repr(float(hours)).replace(".", "p")
