"""Feature operators: worked examples, block stitching, recipes and sequences."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tagcast.operators import features, sequences, series
from tagcast.operators.features import Feature
from tagcast.schemas import LEGACY_MEASUREMENTS, SENSOR_MEASUREMENTS

BASE = dt.datetime(2024, 3, 1)


def _frame(spark, values_by_key, cols=("x",)):
    rows = []
    for key, values in values_by_key.items():
        for i, v in enumerate(values):
            rows.append((key, BASE + dt.timedelta(minutes=5 * i), *([v] if len(cols) == 1 else v)))
    schema = "instance_id string, timestamp timestamp, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_trailing_mean_example_across_blocks(spark):
    df = _frame(spark, {"a": [1.0, 2.0, None, 4.0, 5.0, 6.0]})
    recipe = [Feature("x_mean", "mean", ("x",), steps=2), Feature("x_lag", "lag", ("x",), steps=2),
              Feature("x_diff", "diff", ("x",), steps=1)]
    got = features.build_features(df, recipe, 5.0, block_rows=2).orderBy("timestamp").collect()
    assert [r.x_mean for r in got] == [None, None, 1.5, None, None, 4.5]
    assert [r.x_lag for r in got] == [None, None, 1.0, 2.0, None, 4.0]
    assert [r.x_diff for r in got] == [None, 1.0, None, None, 1.0, 1.0]


def test_row_total_nulls_as_zero(spark):
    df = _frame(spark, {"a": [(None, None), (1.0, None)]}, cols=("p", "r"))
    got = features.build_features(df, [Feature("MV_total", "total", ("p", "r"))], 5.0).orderBy(
        "timestamp").collect()
    assert [r.MV_total for r in got] == [0.0, 1.0]


def test_ewma_example(spark):
    df = _frame(spark, {"a": [1.0, 2.0, 3.0, 4.0]})
    from pyspark.sql import functions as F
    positioned = series.with_positions(df).withColumn("interval_min", F.lit(60.0))
    got = features.add_ewma(positioned, [Feature("x_ewma", "ewma", ("x",), 3.0)]).orderBy(series.POS).collect()
    assert [r.x_ewma for r in got] == [None, 1.0, 1.5, 2.25]


def test_ewma_stitches_blocks(spark):
    from pyspark.sql import functions as F
    rng = np.random.default_rng(7)
    values = {"a": [float(v) for v in rng.normal(size=23)], "b": [float(v) for v in rng.normal(size=9)]}
    df = _frame(spark, values)
    positioned = series.with_positions(df).withColumn(
        "interval_min", F.when(F.col("instance_id") == "a", F.lit(30.0)).otherwise(F.lit(60.0)))
    feats = [Feature("x_ewma_2h", "ewma", ("x",), 2.0), Feature("x_ewma_4h", "ewma", ("x",), 4.0)]
    got = features.add_ewma(positioned, feats, block_rows=4).toPandas()
    for key, m in (("a", 30.0), ("b", 60.0)):
        part = got[got.instance_id == key].sort_values(series.POS)
        for f in feats:
            span = round(f.hours * 60 / m)
            expected = pd.Series(values[key]).shift(1).ewm(span=span, adjust=False).mean().to_numpy()
            assert np.allclose(part[f.name].astype(float).to_numpy(), expected, equal_nan=True, atol=1e-12)


def test_recipe_sizes():
    adaptive = features.adaptive_recipe(SENSOR_MEASUREMENTS)
    assert len(adaptive) == 70 and len({f.name for f in adaptive}) == 70
    fixed = features.fixed_recipe(30.0)
    assert len(fixed) == 37
    assert [f.name for f in fixed[:4]] == ["inflow_cod_lag9", "inflow_nh3_lag9", "inflow_rate3_lag0",
                                           "bio3_mlss_meas_lag0"]
    assert set(f.sources[0] for f in fixed if f.kind == "lag") <= set(LEGACY_MEASUREMENTS) | {"MV_total"}


def test_sequences_counts(spark):
    n_rows = 30
    rows = {"a": [(float(i), float(i) * 2) for i in range(n_rows)], "b": [(1.0, 2.0)] * 5}
    df = _frame(spark, rows, cols=("x", "y"))
    out = sequences.build_sequences(df, ["x", "y"], "y", 8).orderBy("timestamp").collect()
    a = [r for r in out if r.instance_id == "a"]
    n = n_rows - 8
    length = max(2, min(10, n // 5))
    assert len(a) == n - length + 1 and all(r.seq_length == length for r in a)
    first = a[0]
    assert first.window == [[float(i), float(i) * 2] for i in range(length)]
    assert first.label == float(length - 1 + 8) * 2
    assert not [r for r in out if r.instance_id == "b"]


@pytest.mark.parametrize("hours,interval,steps", [(0.5, 5, 6), (0.5, 12, 2), (0.5, 60, 0), (4.5, 30, 9)])
def test_hours_to_steps(hours, interval, steps):
    from tagcast.functions.columns import hours_to_steps
    assert hours_to_steps(hours, interval) == steps


def test_windows_longer_than_a_block_and_intervals_of_their_own(spark):
    rng = np.random.default_rng(3)
    values = {"a": [float(v) for v in rng.normal(size=40)], "b": [float(v) for v in rng.normal(size=17)], "c": [1.0]}
    intervals = spark.createDataFrame([("a", 5.0), ("b", 20.0), ("c", None)], "instance_id string, interval_min double")
    recipe = [Feature("mean", "mean", ("x",), 1.0), Feature("sum", "sum", ("x",), 0.5), Feature("lag", "lag", ("x",), 1.0), Feature("ewma", "ewma", ("x",), 1.0)]
    got = features.build_features(_frame(spark, values), recipe, intervals, block_rows=5).toPandas()
    for key, hour in (("a", 12), ("b", 3), ("c", None)):
        part, x = got[got.instance_id == key].sort_values("timestamp"), pd.Series(values[key])
        half = None if hour is None else round(hour / 2)
        expected = {name: [np.nan] for name in ("mean", "sum", "lag", "ewma")} if hour is None else {
            "mean": x.rolling(hour).mean().shift(1), "sum": x.rolling(half).sum().shift(1), "lag": x.shift(hour),
            "ewma": x.shift(1).ewm(span=hour, adjust=False).mean()}
        for name, column in expected.items():
            assert np.allclose(part[name].astype(float), column, equal_nan=True, atol=1e-12), (key, name)


def test_sums_add_up_their_own_values_only():
    values = np.array([1e300, 1.0, 2.0, np.inf, 3.0, 4.0, 5.0])
    assert features.trailing_sums(values, 2).tolist() == [1e300, 3.0, np.inf, np.inf, 7.0, 9.0]
