"""Cleaning of wide sensor series: outlier clipping and gap filling.

Clipping bounds are per-instance statistics, one row per instance, that are
joined back (adaptive execution broadcasts them when they are small). Gap filling is a per-instance scan in time order;
it runs on blocks of rows, as :mod:`tagcast.operators.series` positions them, so a very
long series is split over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcast.functions.sql import clip_sql, q
from tagcast.operators import series
from tagcast.operators.quantiles import ACCURACY, exact_quantiles
from tagcast.session import stage_table

IQR_FENCE = 2.5
SIGMA_FENCE = 3.0
INTERPOLATION_LIMIT = 10
BEFORE, AFTER = "_before", "_after"


def _stat(name: str, kind: str) -> str:
    return f"_{kind}__{name}"


def iqr_bounds(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("instance_id",),
               fence: float = IQR_FENCE, accuracy: int = ACCURACY) -> DataFrame:
    """One row per key with an array ``[Q1 - fence*IQR, Q3 + fence*IQR]`` for each column.

    Quartiles are exact for any ``accuracy``, see :func:`tagcast.operators.quantiles.exact_quantiles`.
    """
    quartiles = exact_quantiles(df, columns, (0.25, 0.75), keys, accuracy)
    reach = [f"array({q(c)}[0] - {fence}D * ({q(c)}[1] - {q(c)}[0]), {q(c)}[1] + {fence}D * ({q(c)}[1] - {q(c)}[0])) AS {q(c)}" for c in columns]
    return quartiles.selectExpr(*[q(k) for k in keys], *reach)


def clip_to(df: DataFrame, bounds: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("instance_id",)) -> DataFrame:
    """Clip each column to its key's bounds, as :func:`iqr_bounds` gives them. Nulls stay null; output columns are doubles."""
    joined = df.join(bounds.select(*keys, *(F.col(q(c)).alias(_stat(c, "bounds")) for c in columns)), list(keys), "left")
    out = []
    for name in df.columns:
        if name in columns:
            reach = q(_stat(name, "bounds"))
            out.append(f"{clip_sql(f'CAST({q(name)} AS DOUBLE)', f'{reach}[0]', f'{reach}[1]')} AS {q(name)}")
        else:
            out.append(q(name))
    return joined.selectExpr(*out)


def clip_iqr(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("instance_id",),
             fence: float = IQR_FENCE, accuracy: int = ACCURACY) -> DataFrame:
    """Clip each column to the fences of :func:`iqr_bounds` of its own rows."""
    return clip_to(df, iqr_bounds(df, columns, keys, fence, accuracy), columns, keys)


def clip_sigma(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("instance_id",),
               fence: float = SIGMA_FENCE) -> DataFrame:
    """Clip each column to mean +- fence sample deviations, only where the deviation is positive."""
    aggs = []
    for c in columns:
        value = f"CAST({q(c)} AS DOUBLE)"
        aggs += [F.expr(f"avg({value}) AS {q(_stat(c, 'mean'))}"),
                 F.expr(f"stddev_samp({value}) AS {q(_stat(c, 'sd'))}")]
    stats = df.groupBy(*keys).agg(*aggs)
    joined = df.join(stats, list(keys), "left")
    out = []
    for name in df.columns:
        if name in columns:
            value = f"CAST({q(name)} AS DOUBLE)"
            mean, sd = q(_stat(name, "mean")), q(_stat(name, "sd"))
            clipped = clip_sql(value, f"({mean} - {fence}D * {sd})", f"({mean} + {fence}D * {sd})")
            out.append(f"CASE WHEN {sd} > 0 THEN {clipped} ELSE {value} END AS {q(name)}")
        else:
            out.append(q(name))
    return joined.selectExpr(*out)


def fill_gaps(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("instance_id",),
              time_col: str = "timestamp", limit: int = INTERPOLATION_LIMIT, block_rows: int = series.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Linear interpolation by row position for up to ``limit`` rows, then ffill/bfill.

    A null ``k`` rows after the last value ``prev`` and before the next value
    ``next`` (``span`` rows apart) becomes ``prev + (next - prev) * min(k, limit) / span``.
    Trailing nulls take the last value and leading nulls the first. A column
    with no values stays null. Output columns are doubles.

    Series are filled in blocks of ``block_rows`` rows. A block also gets each
    column's nearest values outside of it, so gaps may cross any number of blocks.
    """
    cast = df.selectExpr(*[f"CAST({q(c)} AS DOUBLE) AS {q(c)}" if c in columns else q(c)
                           for c in df.columns])
    positioned = series.with_positions(stage_table(cast, "unfilled"), keys, time_col)
    blocks = positioned.withColumn(series.BLOCK, F.floor(F.col(series.POS) / F.lit(block_rows)).cast("long"))
    outside = _values_outside(blocks.where(F.col(series.COUNT) > block_rows), columns, keys)
    names = cast.columns

    def fill(block: pa.Table) -> pa.Table:
        block = block.sort_by(series.POS)
        positions = block[series.POS].to_numpy()
        before, after = (block[side][0].as_py() or [None] * len(columns) for side in (BEFORE, AFTER))
        filled = {c: _filled(block[c], positions, before[i], after[i], limit) for i, c in enumerate(columns)}
        return pa.table([filled.get(c, block[c]) for c in names], names=names)

    return blocks.join(outside, [*keys, series.BLOCK], "left").groupBy(*keys, series.BLOCK).applyInArrow(fill, cast.schema)


def _filled(column: pa.ChunkedArray, positions: np.ndarray, before: dict | None, after: dict | None, limit: int) -> pa.ChunkedArray | pa.Array:
    """A block's column without gaps; ``before`` and ``after`` are the nearest values outside, if there are any."""
    missing, values = column.is_null().to_numpy(), column.to_numpy()
    ends = [[side] if side else [] for side in (before, after)]
    places = np.concatenate([[e["at"] for e in ends[0]], positions[~missing], [e["at"] for e in ends[1]]])
    known = np.concatenate([[e["value"] for e in ends[0]], values[~missing], [e["value"] for e in ends[1]]])
    if not missing.any() or not len(known):
        return column
    gaps = positions[missing]
    right = np.searchsorted(places, gaps)
    between = (right > 0) & (right < len(places))
    left, right = np.maximum(right - 1, 0), np.minimum(right, len(places) - 1)
    span = np.where(between, places[right] - places[left], 1)
    line = known[left] + (known[right] - known[left]) * np.minimum(gaps - places[left], limit) / span
    filled = values.copy()
    filled[missing] = np.where(between, line, known[left])
    return pa.array(filled)


def _values_outside(blocks: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per block, each column's last value before it and first value after it, with their positions."""
    value = [f"CASE WHEN {q(c)} IS NOT NULL THEN named_struct('at', {series.POS}, 'value', {q(c)}) END" for c in columns]
    ends = blocks.groupBy(*keys, series.BLOCK).agg(*(
        F.expr(f"array({', '.join(f'{pick}({v})' for v in value)}) AS {name}") for pick, name in (("max", BEFORE), ("min", AFTER))))

    def carried(own: list[list]) -> list[list]:
        found = [[None] * len(columns)]
        for values in own[:-1]:
            found.append([new or old for new, old in zip(values, found[-1])])
        return found

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by(series.BLOCK)
        before, after = carried(table[BEFORE].to_pylist()), carried(table[AFTER].to_pylist()[::-1])[::-1]
        kept = [table[name] for name in (*keys, series.BLOCK)]
        return pa.table([*kept, pa.array(before, table[BEFORE].type), pa.array(after, table[AFTER].type)], names=table.column_names)

    return ends.groupBy(*keys).applyInArrow(scan, ends.schema)


def forward_back_fill(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("instance_id",),
                      time_col: str = "timestamp") -> DataFrame:
    """Carry the last value forward, then fill the head with the first value."""
    carried = series.carry_neighbours(df, columns, keys, time_col)
    out = []
    for name in df.columns:
        if name in columns:
            out.append(f"coalesce({q(name)}, {q(f'_prev_v__{name}')}, {q(f'_next_v__{name}')}) AS {q(name)}")
        else:
            out.append(q(name))
    return carried.selectExpr(*out)


def clean_series(readings: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("instance_id",),
                 method: str = "iqr", time_col: str = "timestamp", bounds: DataFrame | None = None) -> DataFrame:
    """Clip outliers (``iqr`` or ``sigma``, or to given ``bounds``), then interpolate and fill gaps."""
    if bounds is not None:
        clipped = clip_to(readings, bounds, columns, keys)
    elif method == "iqr":
        clipped = clip_iqr(readings, columns, keys)
    elif method == "sigma":
        clipped = clip_sigma(readings, columns, keys)
    else:
        raise ValueError(f"unknown clipping method: {method}")
    return fill_gaps(clipped, columns, keys, time_col)
