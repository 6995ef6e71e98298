"""Exact quantiles of long series, without one task holding a series' values.

A small sketch gives an interval around each quantile, one count tells how many
values lie below it, and only the values inside are sorted. Where the sketch
missed, the interval is open on that side, so the result is exact for any sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagcast.functions.sql import q
from tagcast.session import stage_table

ACCURACY = 10_000


def _intervals(values: DataFrame, probabilities: Sequence[float], groups: Sequence[str], accuracy: int) -> DataFrame:
    """Per group, an array ``_i`` with one interval for each probability: ``lo`` and ``hi``
    (null: open) and ``at``, the quantile's position among the values inside."""
    edges = [min(max(p + side * 2 / accuracy, 0.0), 1.0) for p in probabilities for side in (-1, 1)]
    wanted = ", ".join(f"{e!r}D" for e in edges)
    # Stored, Spark knows how small it is and joins it without moving the values.
    sketch = stage_table(values.groupBy(*groups).agg(F.count("v").alias("_n"), F.expr(f"percentile_approx(v, array({wanted}), {int(accuracy)}) AS _e")), "sketches")
    counts = ", ".join(f"count_if(v < _e[{2 * i}]), count_if(v <= _e[{2 * i + 1}])" for i in range(len(probabilities)))
    counted = values.join(sketch, list(groups)).groupBy(*groups).agg(F.expr(f"array({counts}) AS _c")).join(sketch, list(groups))
    found = []
    for i, p in enumerate(probabilities):
        position = f"({p!r}D * (_n - 1))"
        inside_lo = f"floor({position}) >= _c[{2 * i}]"
        found.append(f"named_struct('i', {i}, 'lo', CASE WHEN {inside_lo} THEN _e[{2 * i}] END, "
                     f"'hi', CASE WHEN ceil({position}) < _c[{2 * i + 1}] THEN _e[{2 * i + 1}] END, "
                     f"'at', {position} - CASE WHEN {inside_lo} THEN _c[{2 * i}] ELSE 0 END)")
    return stage_table(counted.selectExpr(*[q(g) for g in groups], f"array({', '.join(found)}) AS _i"), "intervals")


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                    keys: Sequence[str] = ("instance_id",), accuracy: int = ACCURACY) -> DataFrame:
    """One row per key with, for each column, an array of its quantiles.

    Quantiles are linear between neighbours: position p(n-1) among the n sorted
    values that are not null. A column without values gives nulls; a key without
    any value, or with a null in its key, has no row. A task sorts about
    ``4 / accuracy`` of a series' distinct values at a time, and can spill them.
    """
    wide = stage_table(df.selectExpr(*[q(k) for k in keys], *[f"CAST({q(c)} AS DOUBLE) AS {q(c)}" for c in columns]), "values")
    values = wide.select(*keys, F.posexplode(F.array(*(F.col(q(c)) for c in columns))).alias("c", "v")).where("v IS NOT NULL")
    inside = [f"((_i[{i}].lo IS NULL OR v >= _i[{i}].lo) AND (_i[{i}].hi IS NULL OR v <= _i[{i}].hi))" for i in range(len(probabilities))]
    near = ", ".join(f"CASE WHEN {test} THEN _i[{i}] END" for i, test in enumerate(inside))
    joined = values.join(_intervals(values, probabilities, [*keys, "c"], accuracy), [*keys, "c"]).where(" OR ".join(inside))
    found = joined.select(*keys, "c", "v", F.explode(F.array_compact(F.expr(f"array({near})"))).alias("_x"))
    distinct = found.select(*keys, "c", "_x.i", "_x.at", "v").groupBy(*keys, "c", "i", "at", "v").agg(F.count(F.lit(1)).alias("_times"))
    upto = F.sum("_times").over(Window.partitionBy(*keys, "c", "i").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    picked = distinct.withColumn("_upto", upto).groupBy(*keys, "c", "i", "at").agg(
        F.expr("min(CASE WHEN _upto > floor(at) THEN v END) AS low"),
        F.expr("min(CASE WHEN _upto > ceil(at) THEN v END) AS high"))
    value = "CASE WHEN low = high THEN low ELSE (ceil(at) - at) * low + (at - floor(at)) * high END"
    size = len(probabilities)
    # One map instead of an aggregate for each column and probability, which take long to plan and compile.
    entries = F.map_from_entries(F.collect_list(F.struct(F.expr(f"c * {size} + i"), F.expr(value))))
    return picked.groupBy(*keys).agg(entries.alias("_found")).selectExpr(*[q(k) for k in keys], *[
        "array(" + ", ".join(f"try_element_at(_found, {number * size + i})" for i in range(size)) + f") AS {q(c)}"
        for number, c in enumerate(columns)])
