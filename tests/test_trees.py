"""Regression trees: the best split by trying all, penalties, leaf limits and inputs without a signal."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from tagcast.operators.trees import FOREST_PART, TreeSettings, fit_ensemble, fit_trees

ONE = TreeSettings(trees=1, depth=1, rate=1.0, l2=2.0)


@pytest.mark.parametrize("settings", [ONE, replace(ONE, l1=0.7), replace(ONE, least_rows=9)])
def test_first_split_is_the_best_of_all(settings):
    rng = np.random.default_rng(4)
    rows, label = rng.integers(0, 9, (40, 3)).astype(float), rng.normal(size=40)
    pull = lambda values: np.sign(values.sum()) * max(abs(values.sum()) - settings.l1, 0)
    slope = label - label.mean()
    gains = {}
    for column in range(3):
        for cut in np.unique(rows[:, column])[:-1]:
            low = rows[:, column] <= cut
            if min(low.sum(), (~low).sum()) >= settings.least_rows:
                gains[column, cut] = sum(pull(slope[side]) ** 2 / (side.sum() + settings.l2) for side in (low, ~low))
    model, _ = fit_trees(rows, label, settings)
    column, cut = max(gains, key=gains.get)
    assert (model.features[0, 0], model.thresholds[0, 0]) == (column, cut)
    low = rows[:, column] <= cut
    expected = [label.mean() + pull(slope[side]) / (side.sum() + settings.l2) for side in (low, ~low)]
    assert np.allclose(model.predict(rows), np.where(low, *expected))


def test_leaf_cap_and_constant_inputs():
    rng = np.random.default_rng(5)
    rows, label = rng.normal(size=(200, 4)), rng.normal(size=200)
    model, _ = fit_trees(rows, label, TreeSettings(trees=3, depth=5, most_leaves=6))
    assert all(np.isfinite(tree).sum() == 5 for tree in model.thresholds)
    model, _ = fit_trees(np.ones((5, 2)), np.arange(5.0), TreeSettings(trees=3, depth=4))
    assert np.allclose(model.predict(np.ones((2, 2))), 2.0)


def test_stops_after_trees_without_a_lower_error():
    rng = np.random.default_rng(6)
    rows, label = rng.normal(size=(120, 3)), rng.normal(size=120)
    model, errors = fit_trees(rows[:60], label[:60], TreeSettings(trees=200, depth=4, rate=0.3), (rows[60:], label[60:]), patience=7)
    best = int(np.argmin(errors))
    assert len(errors) == best + 1 + 7 and len(model.features) == best + 1
    assert np.mean((model.predict(rows[60:]) - label[60:]) ** 2) == pytest.approx(errors[best])


def test_forest_grows_in_several_tasks(spark, monkeypatch):
    from tagcast.operators import trees

    rng = np.random.default_rng(7)
    rows = rng.normal(size=(300, 4))
    label = 5 + 3 * rows[:, 0] + 0.1 * rng.normal(size=300)
    tasks, run = [], trees.run_fits
    monkeypatch.setattr(trees, "run_fits", lambda spark, fits: tasks.append(len(fits)) or run(spark, fits))
    settings = TreeSettings(trees=2 * FOREST_PART + 3, depth=6, l2=0.0, forest=True)
    model = fit_ensemble(spark, rows, label, settings)
    assert tasks == [3] and len(model.features) == settings.trees
    assert len({tuple(tree) for tree in model.thresholds}) == settings.trees
    # Every tree counts the same: together they give the label's mean and follow it.
    found = model.predict(rows)
    assert found.mean() == pytest.approx(label.mean(), abs=0.2) and np.corrcoef(found, label)[0, 1] > 0.9
