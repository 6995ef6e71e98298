"""Transport delays: how many rows a plant's inflow takes to show in its outflow."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagcast.functions.sql import q
from tagcast.operators import series

# Variance below this share of the mean square is rounding: the side counts as constant.
CONSTANT = 1e-12
SUMS = ("n", "sx", "sy", "sxx", "syy", "sxy")


def _lagged_sums(block: pd.DataFrame) -> pd.DataFrame:
    """Sums over all pairs of a block's own rows with the row k earlier, for every delay k at once."""
    reach, start = int(block["_reach"].iloc[0]), int(block["_start"].iloc[0])
    block = block.sort_values(series.POS)
    own = block[series.POS].to_numpy() >= start
    x, y = block["x"].to_numpy(float), block["y"].to_numpy(float)[own]
    x = np.concatenate([np.full(reach + len(y) - len(x), np.nan), x])
    has_x, has_y = np.isfinite(x).astype(float), np.isfinite(y).astype(float)
    x, y = np.nan_to_num(x, nan=0.0), np.nan_to_num(y, nan=0.0)
    pairs = {"n": (has_x, has_y), "sx": (x, has_y), "sy": (has_x, y), "sxx": (x * x, has_y), "syy": (has_x, y * y), "sxy": (x, y)}
    sums = {name: np.correlate(a, b, "valid")[::-1] for name, (a, b) in pairs.items()}
    return pd.DataFrame({"instance_id": block["instance_id"].iloc[0], "delay_rows": np.arange(reach + 1), **sums})


def transport_delays(cleaned: DataFrame, intervals: DataFrame, source: str, effect: str, hours: float = 12.0,
                     block_rows: int = series.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Correlation of ``effect`` with ``source`` k rows earlier, for k from 0 to ``hours`` in rows.

    One row per instance and delay; instances whose ``interval_min`` is null have none.
    ``correlation`` is null with fewer than 3 pairs or a constant side. ``best`` marks an
    instance's highest correlation, the shorter delay among equals. A long series is
    summed in blocks of rows, each with copies of the rows that its delays reach back to.
    """
    reach = F.expr(f"CAST(bround({float(hours)!r}D * 60 / interval_min) AS INT)")
    spans = intervals.where("interval_min IS NOT NULL").select("instance_id", "interval_min", reach.alias("_reach"))
    middle = cleaned.groupBy("instance_id").agg(F.avg(source).alias("_mx"), F.avg(effect).alias("_my"))
    placed = (series.with_positions(cleaned.select("instance_id", "timestamp", source, effect))
              .join(spans.join(middle, "instance_id"), "instance_id")
              .selectExpr("instance_id", series.POS, series.COUNT, "_reach", f"{q(source)} - _mx AS x", f"{q(effect)} - _my AS y"))
    blocks = f"sequence({series.POS} div {block_rows}, least({series.POS} + _reach, {series.COUNT} - 1) div {block_rows})"
    laid = placed.withColumn(series.BLOCK, F.explode(F.expr(blocks))).withColumn("_start", F.col(series.BLOCK) * block_rows)
    sums = (laid.groupBy("instance_id", series.BLOCK)
            .applyInPandas(_lagged_sums, "instance_id string, delay_rows int, " + ", ".join(f"{s} double" for s in SUMS))
            .groupBy("instance_id", "delay_rows").agg(*(F.sum(s).alias(s) for s in SUMS)))
    vx, vy = "(sxx - sx * sx / n)", "(syy - sy * sy / n)"
    correlation = (f"CASE WHEN n >= 3 AND {vx} > {CONSTANT}D * sxx AND {vy} > {CONSTANT}D * syy "
                   f"THEN (sxy - sx * sy / n) / sqrt({vx}) / sqrt({vy}) END")
    delays = spans.select("instance_id", "interval_min", F.explode(F.sequence(F.lit(0), "_reach")).alias("delay_rows"))
    found = delays.join(sums, ["instance_id", "delay_rows"], "left").selectExpr(
        "instance_id", "delay_rows", "delay_rows * interval_min AS delay_min",
        "CAST(coalesce(round(n), 0) AS BIGINT) AS n_pairs", f"{correlation} AS correlation")
    order = Window.partitionBy("instance_id").orderBy(F.desc_nulls_last("correlation"), "delay_rows")
    return found.withColumn("best", (F.row_number().over(order) == 1) & F.col("correlation").isNotNull())
