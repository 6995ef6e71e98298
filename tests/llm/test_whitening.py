"""Whitening against numpy's own eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagcast.llm.whitening import Spectrum, grid_vector, updated, whiten


def test_updates_match_a_full_decomposition():
    rng = np.random.default_rng(1)
    values, vectors, whole = np.zeros(9), np.eye(9), np.zeros((9, 9))
    rows = [*rng.normal(size=(5, 9)), np.zeros(9), *np.eye(9)[:4] * 3, *np.ones((3, 9)) * 1e3, *rng.normal(size=(9, 9)) * 1e-5]
    for row in rows:
        values, vectors = updated(values, vectors, row)
        whole += np.outer(row, row)
        assert np.allclose(values, np.linalg.eigvalsh(whole), atol=1e-12 * max(1, values[-1]))
        assert np.allclose(vectors.T @ vectors, np.eye(9), atol=1e-12)
        assert np.allclose(vectors * values @ vectors.T, whole, atol=1e-12 * max(1, values[-1]))


def test_joined_spectra_equal_one_of_all_rows():
    rows = np.random.default_rng(2).integers(-50, 50, (300, 6)) + 1_000_000
    joined = Spectrum.of_rows(rows[:1]).join(Spectrum.of_rows(rows[1:40])).join(Spectrum.of_rows(rows[40:]))
    assert np.allclose(joined.scatter / 300, np.linalg.eigvalsh(np.cov(rows.T, bias=True)))
    assert joined.n == 300 and (joined.sums == rows.sum(axis=0)).all()


def test_whitened_rows(spark):
    rng = np.random.default_rng(3)
    data = np.floor(rng.normal(size=(500, 8)) @ rng.normal(size=(8, 8)) * 64)
    rows = [(number, row.tolist(), "own") for number, row in enumerate(data)]
    rows += [(-1, None, ""), (-2, [1.0, None] * 4, ""), (-3, [float("nan")] * 8, ""), (-4, [], ""), (-5, [5.0, 7.0], ""), (-5, [5.0, 7.0], "")]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>, white string").repartition(7)
    found = whiten(vectors.withColumn("vector", grid_vector(F.col("vector"), 1, 10)), 3).orderBy("vec_id").collect()
    assert [row["vec_id"] for row in found] == [-5, -5, *range(500)]
    assert found[0]["white"]["parts"] == [None, None] and found[0]["white"]["deviation"] == 0

    covariance = np.cov(data.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    expected = (data - data.mean(axis=0)) @ axes[:, :-4:-1] / np.sqrt(values[:-4:-1])
    parts = np.array([row["white"]["parts"] for row in found[2:]])
    assert np.allclose(np.abs(parts), np.abs(expected), atol=1e-9)
    white = found[5]["white"]
    assert white["n"] == 500 and white["identity_error"] < 1e-9
    assert white["explained"] == pytest.approx(values[:-4:-1] / values.sum())
    assert white["deviation"] == int(((data[3] * 500 - data.sum(axis=0)) ** 2).sum())


def test_empty_table(spark):
    assert whiten(spark.createDataFrame([], "vec_id long, vector array<long>")).collect() == []
