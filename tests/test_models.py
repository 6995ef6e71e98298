"""Model training on a planted signal: scaling, fits, selection, search, refit, bundles."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagcast.operators import bundle as bundles
from tagcast.operators import models, series, splits

BASE = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up series for the test: the label follows x1 with noise; x2..x4 are noise.
    rng = np.random.default_rng(3)
    rows = []
    for inst in ("a", "b", "c"):
        for i in range(200):
            x = rng.normal(size=4)
            rows.append((inst, BASE + dt.timedelta(minutes=5 * i), *map(float, x),
                         float(3.0 * x[0] + 0.1 * rng.normal())))
    df = spark.createDataFrame(rows, "instance_id string, timestamp timestamp, x1 double, x2 double, "
                                     "x3 double, x4 double, y double")
    return splits.chronological_split(series.with_positions(df)).drop(series.POS, series.COUNT).cache()


COLS = ["x1", "x2", "x3", "x4"]


def test_robust_scaler(spark, planted):
    scaler = models.Scaler.fit(planted.where("split = 'train'"), COLS)
    const = spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "z double")
    assert models.Scaler.fit(const, ["z"]).scale["z"] == 1.0
    scaled = scaler.transform(planted, COLS).where("split = 'train'").agg(F.expr("percentile(x1, 0.5)")).first()[0]
    assert abs(scaled) < 1e-9


def test_fit_beats_mean_predictor(planted):
    _, metrics = models.fit_and_score(planted, COLS, "y", "y", "catboost", trees=40)
    got = {r.split: r for r in metrics.collect()}
    assert set(got) == {"train", "validate", "test"}
    train_mean = planted.where("split = 'train'").agg(F.avg("y")).first()[0]
    base = planted.where("split = 'test'").agg(F.sqrt(F.avg((F.col("y") - train_mean) ** 2))).first()[0]
    assert got["test"].rmse < base
    assert got["train"].n_rows == planted.where("split = 'train'").count()


def test_selection_keeps_planted_input(planted):
    chosen = {r.feature: r.selected for r in models.feature_importances(planted, COLS, "y", "y").collect()}
    assert chosen["x1"] and sum(chosen.values()) >= 1


def test_grid_search_and_refit(planted):
    grid = {"depth": [2, 3], "learning_rate": [0.1], "trees": [5, 10], "l2": [3.0, 5.0]}
    scores, winner = models.grid_search(planted, COLS, "y", "y", grid)
    rows = scores.orderBy("grid_point").collect()
    assert len(rows) == 8 and sum(r.chosen for r in rows) == 1
    best = min(rows, key=lambda r: (r.mean_mse, r.grid_point))
    assert best.chosen and (winner.depth, winner.trees, winner.l2) == (best.depth, best.trees, best.l2)
    assert rows[0].mean_mse != rows[1].mean_mse
    settings = models.TreeSettings(trees=30, depth=2, rate=0.3)
    model, info = models.refit_early_stopping(planted, COLS, "y", "y", settings, patience=5)
    assert 1 <= info["best_iteration"] <= info["trees_used"] <= 30 and len(model.features) == info["best_iteration"]
    metrics = models.split_metrics(models.score(planted, COLS, model), "y").where("split = 'validate'").first()
    assert metrics.rmse == pytest.approx(info["validation_rmse"])


def test_failed_search_falls_back_to_the_default_settings(planted):
    scores, settings = models.grid_search(planted.limit(2), COLS, "y", "y", {"depth": [2], "learning_rate": [0.1], "trees": [5], "l2": [3.0]})
    assert [(r.chosen, r.mean_mse) for r in scores.collect()] == [(False, None)] and settings == models.PRESETS["catboost"]


def test_trained_bundle_is_saved_with_its_clip_bounds(spark, planted):
    from tagcast.operators import clean
    from tagcast.plans import training

    folder = tempfile.mkdtemp(prefix="bundle-")
    grid = {"depth": [2], "learning_rate": [0.2], "trees": [20], "l2": [3.0]}
    bounds = clean.iqr_bounds(planted, ["x1"])
    bundle, manifest = training.train_bundle(planted, ["t"], {"t": "y"}, " ", folder, "adaptive", 5.0, 8, grid=grid, clip_bounds=bounds)
    row = manifest.first()
    assert row.model_name.startswith("model_2") and row.n_train == 420 and row.n_test == 90 and row.rmse < 2.0 and "x1" in row.selected_features
    assert bundles.ForecastBundle.load(row.model_path) == bundle
    saved = bundles.saved_clip_bounds(spark, row.model_path)
    assert clean.clip_to(planted, saved, ["x1"]).orderBy("instance_id", "timestamp").collect() == clean.clip_iqr(planted, ["x1"]).orderBy(
        "instance_id", "timestamp").collect()
    _, nothing = training.train_bundle(planted.limit(0), ["t"], {"t": "y"}, "none", folder, "adaptive", 5.0, 8)
    assert [(r.n_train, r.rmse, r.selected_features) for r in nothing.collect()] == [(0, None, [])]
    with pytest.raises(ValueError, match="without data"):
        training.train_bundle(planted, ["t"], {"t": "absent"}, "none", folder, "adaptive", 5.0, 8)


def test_family_selection_rules():
    rows = models.family_metrics([("t", "catboost", "ok", 2.0), ("t", "xgboost", "ok", 1.0),
                                  ("t", "lightgbm", "ok", 1.0), ("t", "rf", "failed", None)])
    assert [r[-1] for r in rows] == [False, True, False, False]
    with pytest.raises(RuntimeError):
        models.family_metrics([("t", "rf", "failed", None)])
    assert models.normalise_family("LightBoost") == "lightgbm"


def test_bundle_roundtrip_and_scoring(spark, planted):
    model, _ = models.fit_and_score(planted, COLS, "y", "y", "rf", trees=5, depth=3)
    folder = tempfile.mkdtemp(prefix="bundle-")
    model.save(spark, os.path.join(folder, "b", "models", "y"))
    b = bundles.ForecastBundle(name="b", recipe="adaptive", interval_min=5.0, predict_steps=8, targets=[
        bundles.TargetModel(target="y", label="y", features=COLS, kind="trees",
                            model_path=os.path.join(folder, "b", "models", "y")),
        bundles.TargetModel(target="lin", label="lin", features=["x1"], intercept=1.0, coefficients={"x1": 2.0})])
    b.save(os.path.join(folder, "b"))
    loaded = bundles.ForecastBundle.load(os.path.join(folder, "b"))
    assert loaded == b
    scored = bundles.score_rows(planted.limit(5), loaded).collect()
    assert len(scored) == 10 and all(r.prediction is not None for r in scored)


def test_sequence_fits_store_their_windows(spark, planted):
    from concurrent.futures import ThreadPoolExecutor

    from tagcast.session import STAGING_SETTINGS

    windows = planted.select("instance_id", "timestamp", "split", F.array(F.array("x1", "x2")).alias("window"), F.col("y").alias("label"))
    settings = lambda: [spark.conf.get(key, None) for key in STAGING_SETTINGS]
    before = settings()
    with ThreadPoolExecutor(2) as pool:
        fits = list(pool.map(models.fit_sequences, [windows, windows]))
    assert settings() == before
    for _, scored in fits:
        assert scored.inputFiles() and scored.where("prediction IS NOT NULL").count() == planted.count()


def test_labels_with_horizons_of_their_own(spark):
    from tagcast.operators import sequences

    rows = [(key, BASE + dt.timedelta(minutes=i), float(i), float(10 * i)) for key in "ab" for i in range(6)]
    frame = series.with_positions(spark.createDataFrame(rows, "instance_id string, timestamp timestamp, x double, y double"))
    found = sequences.with_labels(frame, {"x_ahead": ("x", 2), "y_ahead": ("y", 4)}).orderBy("instance_id", "timestamp").collect()
    assert [(r.x_ahead, r.y_ahead) for r in found] == 2 * [(2, 40), (3, 50), (4, None), (5, None), (None, None), (None, None)]
