"""Sliding windows of consecutive rows for sequence forecasters.

Windows come from ``collect_list`` over a fixed row frame on the blocked
layout, so each task holds one block plus the few look-back rows it needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcast.functions.sql import q
from tagcast.operators import series

MAX_SEQUENCE = 10
MIN_SEQUENCE = 2
SEQUENCE_SHARE = 5


def with_labels(positioned: DataFrame, labels: Mapping[str, tuple[str, int]], keys: Sequence[str] = ("instance_id",)) -> DataFrame:
    """Add every label: the value of its target so many rows later (null near the end)."""
    laid = series.blocked(positioned, keys, lookahead=max(steps for _, steps in labels.values()))
    window = f"PARTITION BY {', '.join([q(k) for k in keys] + [series.BLOCK])} ORDER BY {series.POS}"
    leads = [f"lead({q(target)}, {int(steps)}) OVER ({window}) AS {q(label)}" for label, (target, steps) in labels.items()]
    out = laid.selectExpr(*[q(c) for c in positioned.columns], series.OWNER, *leads)
    return out.where(F.col(series.OWNER)).drop(series.OWNER)


def build_sequences(cleaned: DataFrame, measurements: Sequence[str], target: str, horizon: int,
                    keys: Sequence[str] = ("instance_id",), time_col: str = "timestamp") -> DataFrame:
    """Windows of ``L = max(2, min(10, n // 5))`` consecutive labelled rows per series.

    The label is ``target`` ``horizon`` rows later; rows without it drop,
    leaving ``n`` rows. One window per position ``i >= L - 1``, holding rows
    ``i - L + 1 .. i`` as arrays of the measurements, labelled by row ``i``.
    """
    positioned = series.with_positions(cleaned, keys, time_col)
    labelled = (with_labels(positioned, {"label": (target, horizon)}, keys)
                .where(F.col("label").isNotNull()).drop(series.POS, series.COUNT))
    again = series.with_positions(labelled, keys, time_col)
    laid = series.blocked(again, keys, lookback=MAX_SEQUENCE - 1)
    window = (f"PARTITION BY {', '.join([q(k) for k in keys] + [series.BLOCK])} ORDER BY {series.POS} "
              f"ROWS BETWEEN {MAX_SEQUENCE - 1} PRECEDING AND CURRENT ROW")
    row = "array(" + ", ".join(f"CAST({q(c)} AS DOUBLE)" for c in measurements) + ")"
    framed = laid.selectExpr(*[q(k) for k in keys], q(time_col), "label", series.POS, series.COUNT, series.OWNER,
                             f"collect_list({row}) OVER ({window}) AS _frame")
    length = F.greatest(F.lit(MIN_SEQUENCE), F.least(F.lit(MAX_SEQUENCE),
                                                     F.floor(F.col(series.COUNT) / F.lit(SEQUENCE_SHARE))))
    out = framed.where(F.col(series.OWNER)).withColumn("seq_length", length.cast("int"))
    out = out.where(F.col(series.POS) >= F.col("seq_length") - 1)
    window_rows = F.slice(F.col("_frame"), -F.col("seq_length"), F.col("seq_length"))
    return out.select(*keys, time_col, "seq_length", window_rows.alias("window"),
                      F.col("label").cast("double").alias("label"))
