"""Exact quantiles against numpy, with good and with useless sketches."""

from __future__ import annotations

import numpy as np
import pytest

from tagcast.operators.quantiles import exact_quantiles

QUARTERS = (0.25, 0.5, 0.75)


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    return {"long": rng.lognormal(size=4000), "tied": rng.integers(0, 3, 700).astype(float), "constant": np.full(50, 2.5),
            "two": np.array([1.0, 4.0]), "one": np.array([-7.0])}


@pytest.mark.parametrize("accuracy", [1, 5, 100, 10_000])
def test_quantiles_are_exact_for_any_sketch(spark, groups, accuracy):
    rows = [(key, float(v), None) for key, values in groups.items() for v in values] + [("long", None, 3.0), ("empty", None, None)]
    frame = spark.createDataFrame(rows, "instance_id string, `x y` double, z double").repartition(7)
    found = {r.instance_id: r for r in exact_quantiles(frame, ["x y", "z"], QUARTERS, accuracy=accuracy).collect()}
    assert set(found) == set(groups)
    for key, values in groups.items():
        assert found[key]["x y"] == pytest.approx(np.quantile(values, QUARTERS).tolist(), rel=1e-12), key
        assert found[key]["z"] == ([3.0] * 3 if key == "long" else [None] * 3)


def test_no_rows_give_no_quantiles(spark):
    assert exact_quantiles(spark.createDataFrame([], "instance_id string, x double"), ["x"], QUARTERS).count() == 0
