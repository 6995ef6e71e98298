"""Forecasting features: lags, trailing means and sums, differences, EWMA,
row totals and inflow/outflow interactions, compiled from a recipe.

A recipe is a list of :class:`Feature` specs in hours. Hours become row
steps by the series' sampling interval, ``round-half-even(hours*60/interval)``.
Each series may have its own interval.

Windowed features are computed block by block on the layout of
:mod:`tagcast.operators.series`, so a long series is spread over many tasks.
Their cost does not depend on how many rows a window spans. Averages that
reach back to the start of a series carry over from block to block by a scan
over one small row per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tagcast.functions.columns import hours_to_steps, stable_name
from tagcast.functions.sql import q
from tagcast.operators import series
from tagcast.session import stage_table

RATIO_EPSILON = 1e-6
WINDOWED = ("lag", "diff", "mean", "sum", "ewma")
INTERVAL, REACH, ROWS, STARTS = "_interval", "_reach", "_block_rows", "_starts"


@dataclass(frozen=True)
class Feature:
    """One derived column.

    ``kind`` is one of ``lag`` (value ``s`` rows earlier), ``mean`` / ``sum``
    (over the ``s`` rows before the current one, null unless all exist),
    ``diff`` (value minus the value ``s`` rows earlier), ``ewma`` (shifted
    exponentially weighted mean with span ``s``), ``total`` (row sum of
    ``sources``, nulls as 0), ``ratio`` and ``minus`` (of two sources).
    ``steps`` fixes the step count instead of deriving it from ``hours``.
    """

    name: str
    kind: str
    sources: tuple[str, ...]
    hours: float = 0.0
    steps: int | None = None


def _h(hours: float) -> str:
    return stable_name(hours)


def roles(columns: Sequence[str]) -> dict[str, list[str]]:
    """Columns by role, matched on lower-cased substrings; a column may have several."""
    lower = {c: c.lower() for c in columns}
    return {
        "inflow": [c for c in columns if "inflow" in lower[c]],
        "outflow": [c for c in columns if "outflow" in lower[c]],
        "actuator": [c for c in columns if "aeration" in lower[c] or "blower" in lower[c]],
        "do": [c for c in columns if "do" in lower[c]],
        "mlss": [c for c in columns if "mlss" in lower[c]],
    }


def adaptive_recipe(columns: Sequence[str]) -> list[Feature]:
    """The adaptive recipe: features chosen from the role of each measurement."""
    r = roles(columns)
    out: list[Feature] = []
    for c in r["inflow"]:
        out += [Feature(f"{c}_lag{_h(h)}h", "lag", (c,), h) for h in (0.5, 1, 2, 4)]
        out += [Feature(f"{c}_mean_{_h(h)}h", "mean", (c,), h) for h in (8, 12, 24)]
        out += [Feature(f"{c}_ewma_{_h(h)}h", "ewma", (c,), h) for h in (12, 24)]
        out += [Feature(f"{c}_diff{_h(h)}h", "diff", (c,), h) for h in (1, 2)]
    for c in r["outflow"]:
        out += [Feature(f"{c}_lag{_h(h)}h", "lag", (c,), h) for h in (1, 2, 4, 8, 12)]
    if r["actuator"]:
        out.append(Feature("MV_total", "total", tuple(r["actuator"])))
        out += [Feature(f"MV_total_lag{_h(h)}h", "lag", ("MV_total",), h) for h in (0.5, 1, 2)]
        out += [Feature(f"aeration_sum_{_h(h)}h", "sum", ("MV_total",), h) for h in (8, 24)]
    for c in r["do"]:
        out += [Feature(f"{c}_lag{_h(h)}h", "lag", (c,), h) for h in (0.5, 1, 2, 3)]
        out += [Feature(f"{c}_roll_mean_{_h(h)}h", "mean", (c,), h) for h in (3, 6)]
    for c in r["mlss"]:
        out.append(Feature(f"{c}_mean_24h", "mean", (c,), 24))
    for i in r["inflow"][:2]:
        for o in r["outflow"][:2]:
            out.append(Feature(f"{i}_to_{o}_ratio", "ratio", (i, o)))
            out.append(Feature(f"{i}_minus_{o}", "minus", (i, o)))
    return out


def fixed_recipe(interval_min: float = 30.0) -> list[Feature]:
    """The older fixed recipe over the 9-measurement record, with transport delays.

    Delay lags are named by their step count at ``interval_min``.
    """
    out: list[Feature] = []
    delays = [("inflow_cod", 4.5), ("inflow_nh3", 4.5), ("inflow_rate3", 0.05), ("bio3_mlss_meas", 0.0)]
    for c, h in delays:
        steps = hours_to_steps(h, interval_min)
        out.append(Feature(f"{c}_lag{steps}", "lag", (c,), h, steps))
    out.append(Feature("MV_total", "total", ("bio3_front_aeration_flow_meas", "bio3_end_aeration_flow_meas")))
    out += [Feature(f"bio3_end_do_meas_lag{_h(h)}h", "lag", ("bio3_end_do_meas",), h) for h in (0.5, 1, 2, 3)]
    out += [Feature(f"MV_total_lag{_h(h)}h", "lag", ("MV_total",), h) for h in (0.5, 1, 2)]
    out += [Feature(f"do_roll_mean_{_h(h)}h", "mean", ("bio3_end_do_meas",), h) for h in (1, 3, 6)]
    for h in (4, 8, 12, 24):
        out += [Feature(f"{c}_mean_{_h(h)}h", "mean", (c,), h) for c in ("inflow_cod", "inflow_nh3")]
    out += [Feature(f"aeration_sum_{_h(h)}h", "sum", ("MV_total",), h) for h in (8, 24)]
    out += [Feature(f"mlss_mean_{_h(h)}h", "mean", ("bio3_mlss_meas",), h) for h in (8, 24)]
    for h in (2, 4, 8, 12, 24):
        out += [Feature(f"{c}_lag{_h(h)}h", "lag", (c,), h) for c in ("outflow_cod", "outflow_nh3")]
    return out


def _steps(feature: Feature, interval_min: float) -> int:
    if feature.steps is not None:
        return feature.steps
    return hours_to_steps(feature.hours, interval_min)


def _row_level(df: DataFrame, recipe: Sequence[Feature]) -> DataFrame:
    """Add row totals first: windowed features may read them."""
    extra = []
    for f in recipe:
        if f.kind == "total":
            extra.append(" + ".join(f"coalesce(CAST({q(s)} AS DOUBLE), 0D)" for s in f.sources) + f" AS {q(f.name)}")
        elif f.kind == "ratio":
            extra.append(f"try_divide({q(f.sources[0])}, {q(f.sources[1])} + {RATIO_EPSILON!r}) AS {q(f.name)}")
        elif f.kind == "minus":
            extra.append(f"{q(f.sources[0])} - {q(f.sources[1])} AS {q(f.name)}")
    return df.selectExpr("*", *extra) if extra else df


def build_features(cleaned: DataFrame, recipe: Sequence[Feature], interval: float | DataFrame,
                   keys: Sequence[str] = ("instance_id",), time_col: str = "timestamp",
                   block_rows: int = series.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add the recipe's features to a cleaned series with distinct times per key.

    ``interval`` is a sampling interval in minutes, or a DataFrame of
    ``(keys..., interval_min)`` giving each series its own interval.
    Output: the input columns followed by the features in recipe order.
    """
    input_cols = list(cleaned.columns)
    rows = _row_level(cleaned, recipe)
    windowed = [f for f in recipe if f.kind in WINDOWED]
    if windowed:
        if isinstance(interval, DataFrame):
            rows = rows.join(interval.select(*keys, F.col("interval_min").alias(INTERVAL)), list(keys), "left")
        else:
            rows = rows.withColumn(INTERVAL, F.lit(float(interval)))
        # Positions, and the state of averages at block starts, are passes of their own.
        positioned = series.with_positions(stage_table(rows, "feature-rows"), keys, time_col)
        rows = _windowed(positioned, windowed, keys, block_rows)
    names = [f.name for f in recipe if f.name not in input_cols]
    return rows.select(*[F.col(q(c)) for c in input_cols], *[F.col(q(n)) for n in names])


def trailing_sums(values: np.ndarray, steps: int) -> np.ndarray:
    """Sums of every ``steps`` consecutive values, in time that does not depend on ``steps``.

    Each is the end of one stretch of ``steps`` values plus the beginning of the next,
    so that it adds up its own values only and nothing cancels.
    """
    count = len(values) - steps + 1
    if count <= 0:
        return np.empty(0)
    stretches = np.concatenate([values, np.zeros(-len(values) % steps)]).reshape(-1, steps)
    begins = stretches.cumsum(axis=1).ravel()
    ends = stretches[:, ::-1].cumsum(axis=1)[:, ::-1].ravel()
    first = np.arange(count)
    return ends[:count] + np.where(first % steps == 0, 0.0, begins[first + steps - 1])


def _trailing(column: pa.ChunkedArray, steps: int, mean: bool) -> pa.Array:
    """Sum or mean of the ``steps`` values before each row; null unless all exist."""
    count = len(column)
    if steps <= 0 or steps >= count:
        return pa.nulls(count, pa.float64())
    missing = column.is_null().to_numpy()
    sums = trailing_sums(np.where(missing, 0.0, column.cast(pa.float64()).to_numpy()), steps)[:-1]
    holes = np.concatenate([[0], missing.cumsum()])
    empty = np.concatenate([np.ones(steps, bool), holes[steps:count] > holes[:count - steps]])
    return pa.array(np.concatenate([np.zeros(steps), sums / steps if mean else sums]), mask=empty)


def _ewma(column: pa.ChunkedArray, steps: int, start: float | None) -> pa.Array:
    """The average before each row, from its ``start`` before the first; null after a missing value."""
    count = len(column)
    if steps < 1 or not count:
        return pa.nulls(count, pa.float64())
    values = column.cast(pa.float64()).to_numpy()
    state = np.concatenate([[values[0] if start is None else start], values[:-1]])
    found = pd.Series(state).ewm(alpha=2.0 / (steps + 1.0), adjust=False).mean().to_numpy()
    empty = np.isnan(state).cumsum() > 0
    empty[0] |= start is None
    return pa.array(found, mask=empty)


def _windowed(positioned: DataFrame, recipe: Sequence[Feature], keys: Sequence[str], block_rows: int) -> DataFrame:
    """Add the windowed features to positioned rows, which carry their series' interval: one pass over blocks of rows."""
    framed = [f for f in recipe if f.kind != "ewma"]
    ewmas = [f for f in recipe if f.kind == "ewma"]
    fixed = max([0, *(f.steps for f in framed if f.steps is not None)])
    hours = max([0.0, *(f.hours for f in framed if f.steps is None)])
    reach = F.greatest(F.lit(fixed), F.coalesce(F.ceil(F.lit(hours * 60.0) / F.col(INTERVAL)), F.lit(0))).cast("long")
    sized = positioned.withColumn(REACH, reach).withColumn(ROWS, F.greatest(F.lit(block_rows).cast("long"), REACH))
    laid = series.blocked(sized, keys, lookback=F.col(REACH), block_rows=F.col(ROWS))
    if ewmas:
        laid = laid.join(_ewma_starts(laid, ewmas, keys), [*keys, series.BLOCK], "left")
    helpers = {series.COUNT, series.BLOCK, series.OWNER, INTERVAL, REACH, ROWS, STARTS}
    kept = [f for f in laid.schema.fields if f.name not in helpers]
    types = {f.name: f.dataType for f in kept}
    schema = StructType([*kept, *(StructField(f.name, types[f.sources[0]] if f.kind in ("lag", "diff") else DoubleType()) for f in recipe)])

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by(series.POS)
        owned = block.filter(block[series.OWNER])
        first, count = len(block) - len(owned), len(block)
        interval = block[INTERVAL][0].as_py()
        starts = owned[STARTS][0].as_py() if ewmas and len(owned) else None
        out = [owned[f.name] for f in kept]
        for f in recipe:
            column, steps = block[f.sources[0]], None if interval is None else _steps(f, interval)
            if steps is None:
                found = pa.nulls(count, column.type if f.kind in ("lag", "diff") else pa.float64())
            elif f.kind == "ewma":
                out.append(_ewma(owned[f.sources[0]], steps, starts and starts[ewmas.index(f)]))
                continue
            elif f.kind in ("mean", "sum"):
                found = _trailing(column, steps, f.kind == "mean")
            else:
                before = pa.chunked_array([pa.nulls(min(steps, count), column.type), *column.slice(0, max(0, count - steps)).chunks])
                found = before if f.kind == "lag" else pc.subtract(column, before)
            out.append(found.slice(first))
        return pa.table(out, names=schema.names)

    return laid.groupBy(*keys, series.BLOCK).applyInArrow(run, schema)


def _ewma_starts(laid: DataFrame, features: Sequence[Feature], keys: Sequence[str]) -> DataFrame:
    """Per block but the first, the averages that it starts from.

    A block changes an average ``y`` to ``decay * y + end``; these pairs are few, and a scan chains them.
    """
    aggs = [F.max(ROWS).alias(ROWS)]
    for i, f in enumerate(features):
        value, steps = F.col(q(f.sources[0])).cast("double"), F.bround(F.lit(f.hours * 60.0) / F.col(INTERVAL), 0) if f.steps is None else F.lit(float(f.steps))
        alpha = F.when(steps >= 1, F.lit(2.0) / (steps + F.lit(1.0)))
        after = (F.col(series.BLOCK) + 1) * F.col(ROWS) - 1 - F.col(series.POS)
        end = F.sum(alpha * F.pow(F.lit(1.0) - alpha, after) * value)
        aggs += [F.max(alpha).alias(f"_a{i}"), F.when(F.count(value) == F.count(F.lit(1)), end).alias(f"_e{i}"),
                 F.max(F.when(F.col(series.POS) == 0, value)).alias(f"_x{i}")]
    ends = laid.where(F.col(series.OWNER)).groupBy(*keys, series.BLOCK).agg(*aggs)

    def scan(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values(series.BLOCK)
        states = np.full((len(blocks), len(features)), np.nan)
        for i in range(len(features)):
            state = blocks[f"_x{i}"].iloc[0]
            for number, (alpha, rows, end) in enumerate(zip(blocks[f"_a{i}"], blocks[ROWS], blocks[f"_e{i}"])):
                states[number, i] = state
                state = (1.0 - alpha) ** rows * state + end
        return blocks[[*keys, series.BLOCK]].assign(**{STARTS: list(states)})[1:]

    schema = StructType([*(laid.schema[k] for k in keys), StructField(series.BLOCK, LongType()), StructField(STARTS, ArrayType(DoubleType()))])
    return ends.groupBy(*keys).applyInPandas(scan, schema)


def add_ewma(positioned: DataFrame, features: Sequence[Feature], keys: Sequence[str] = ("instance_id",),
             block_rows: int = series.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """EWMA features ``y_1 = x_0``, ``y_t = (1-a) y_(t-1) + a x_(t-1)``, ``a = 2/(s+1)``.

    ``positioned`` carries ``_pos`` and ``interval_min``. The first row of a
    series is null; a null interval or a zero step count gives nulls.
    Returns ``(keys..., _pos, <feature columns>)``.
    """
    rows = positioned.withColumnRenamed("interval_min", INTERVAL)
    return _windowed(rows, features, keys, block_rows).select(*keys, series.POS, *(F.col(q(f.name)) for f in features))
