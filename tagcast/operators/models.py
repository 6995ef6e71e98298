"""Forecaster training: training frames, robust scaling, boosted and forest
presets, feature selection, time-ordered grid search, early-stopped refits,
family selection and hold-out metrics.

One model per target is trained on rows pooled over all instances; the
training frame is stored once and every fit reads it. A fit reads at most
``trees.FIT_ROWS`` rows; metrics and scores cover all rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcast.functions.sql import q
from tagcast.operators import features as feats
from tagcast.operators import monitor, sequences, series, splits
from tagcast.operators.quantiles import exact_quantiles
from tagcast.operators.trees import FitRows, TreeModel, TreeSettings, fit_ensemble, fit_trees, predicted, run_fits
from tagcast.session import stage_table

log = logging.getLogger(__name__)
FAMILIES = ["catboost", "xgboost", "lightgbm", "rf", "sequence"]

PRESETS = {
    "catboost": TreeSettings(trees=500, depth=6, l2=3.0),
    "xgboost": TreeSettings(trees=400, depth=5, l1=0.1, l2=1.0, row_share=0.9, column_share=0.9),
    "lightgbm": TreeSettings(trees=400, depth=5, l2=0.0, row_share=0.9, column_share=0.9, least_rows=20, most_leaves=50),
    "rf": TreeSettings(trees=400, depth=12, l2=0.0, rows_to_split=5, least_rows=2, forest=True),
}
SEQUENCE_PRESET = TreeSettings(trees=100, depth=8, l2=0.0, forest=True)
SELECTION_PRESET = TreeSettings(trees=50, depth=6, rate=0.1, l2=3.0)

# The default model's search grid, last axis fastest.
DEFAULT_GRID = {"depth": [5, 6, 7], "learning_rate": [0.03, 0.05, 0.1], "trees": [400, 500], "l2": [3.0, 5.0]}
EARLY_STOP_ROUNDS = 50


def normalise_family(name: str) -> str:
    """Family names in any case; 'lightboost' means lightgbm."""
    lowered = name.strip().lower()
    return "lightgbm" if lowered == "lightboost" else lowered


def label_name(target: str, steps: int) -> str:
    return f"{target}_lead{steps}steps"


def training_frame(cleaned: DataFrame, interval: float | DataFrame, targets: Sequence[str], horizon: int,
                   recipe: Sequence[feats.Feature], keys: Sequence[str] = ("instance_id",),
                   horizons: dict[str, int] | None = None, label_names: dict[str, str] | None = None) -> DataFrame:
    """Features, lead labels, complete rows only, and a chronological split.

    Labels are each target ``horizon`` rows later (or its own horizon).
    Rows with any null feature or label drop (warm-up and unlabelled tail);
    positions and the 70/15/15 split are taken over the remaining rows. The
    frame is stored: every fit reads it.
    """
    return labelled_frame(feats.build_features(cleaned, recipe, interval, keys), targets, horizon, keys, horizons, label_names)


def labelled_frame(featured: DataFrame, targets: Sequence[str], horizon: int, keys: Sequence[str] = ("instance_id",),
                   horizons: dict[str, int] | None = None, label_names: dict[str, str] | None = None) -> DataFrame:
    """The training frame of rows that have their features."""
    featured = stage_table(featured, "features")
    names = {t: (label_names or {}).get(t, label_name(t, (horizons or {}).get(t, horizon))) for t in targets}
    # Positions, labels and splits need few columns; the rest joins them once.
    positioned = series.with_positions(featured.select(*keys, "timestamp", *targets), keys)
    labelled = sequences.with_labels(positioned, {names[t]: (t, (horizons or {}).get(t, horizon)) for t in targets}, keys)
    whole = featured.na.drop("any").select(*keys, "timestamp")
    complete = labelled.select(*keys, "timestamp", *names.values()).na.drop("any").join(whole, [*keys, "timestamp"], "left_semi")
    split = splits.chronological_split(series.with_positions(complete, keys)).drop(series.POS, series.COUNT)
    frame = featured.join(split, [*keys, "timestamp"]).select(*featured.columns, *names.values(), "split")
    return stage_table(frame, "training-frame")


@dataclass
class Scaler:
    """Robust scaling ``(x - median) / IQR`` fitted on training rows; zero IQR divides by 1."""

    center: dict[str, float] = field(default_factory=dict)
    scale: dict[str, float] = field(default_factory=dict)

    @staticmethod
    def fit(rows: DataFrame, columns: Sequence[str]) -> "Scaler":
        whole = rows.select(F.lit(0).alias("_all"), *(F.col(q(c)) for c in columns))
        stats = exact_quantiles(whole, columns, (0.25, 0.5, 0.75), ["_all"]).first()
        scaler = Scaler()
        for c in columns:
            values = stats[c] if stats else [None]
            if values[0] is None:
                scaler.center[c], scaler.scale[c] = 0.0, 1.0
                continue
            q1, med, q3 = (float(v) for v in values)
            iqr = q3 - q1
            scaler.center[c], scaler.scale[c] = med, (iqr if iqr != 0 else 1.0)
        return scaler

    def transform(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        scaled = {c: f"(CAST({q(c)} AS DOUBLE) - {self.center[c]!r}) / {self.scale[c]!r} AS {q(c)}"
                  for c in columns}
        return df.selectExpr(*[scaled.get(c, q(c)) for c in df.columns])


def split_metrics(predictions: DataFrame, label: str, by: Sequence[str] = ("split",)) -> DataFrame:
    """Per split: rows, RMSE, MAE and R² of ``prediction`` against the label."""
    metrics = monitor.regression_metrics(predictions, list(by), "prediction", label)
    return metrics.withColumnRenamed("n", "n_rows")


def fit(frame: DataFrame, feature_cols: Sequence[str], label: str, settings: TreeSettings) -> TreeModel:
    """Fit an ensemble on the 'train' rows."""
    rows = FitRows.of(frame.where(F.col("split") == "train"), feature_cols, [label])
    return fit_ensemble(frame.sparkSession, rows.inputs, rows.other[label], settings)


def score(frame: DataFrame, feature_cols: Sequence[str], model: TreeModel) -> DataFrame:
    """Add ``prediction`` to every row."""
    return frame.withColumn("prediction", predicted(model, F.array(*(F.col(q(c)).cast("double") for c in feature_cols))))


def fit_and_score(frame: DataFrame, feature_cols: Sequence[str], target: str, label: str, family: str,
                  **overrides) -> tuple[TreeModel, DataFrame]:
    """Fit a preset, with changed settings if given, on 'train' rows and measure it on every split."""
    model = fit(frame, feature_cols, label, replace(PRESETS[normalise_family(family)], **overrides))
    metrics = split_metrics(score(frame, feature_cols, model), label)
    return model, metrics.select(F.lit(target).alias("target"), "split", F.col("n_rows").cast("bigint").alias("n_rows"), "rmse", "mae", "r2")


def feature_importances(frame: DataFrame, feature_cols: Sequence[str], target: str, label: str) -> DataFrame:
    """Each input's share of what the splits of a boosted ensemble gained; selected at or above the mean."""
    gains = fit(frame, feature_cols, label, SELECTION_PRESET).importances
    values = (gains / (gains.sum() or 1.0)).tolist()
    mean = sum(values) / len(values)
    data = [(target, name, value, value >= mean) for name, value in zip(feature_cols, values)]
    return frame.sparkSession.createDataFrame(data, "target string, feature string, importance double, selected boolean")


def grid_points(grid: dict | None = None) -> list[dict]:
    grid = grid or DEFAULT_GRID
    return [dict(zip(grid, combination)) for combination in product(*grid.values())]


def point_settings(point: dict | None) -> TreeSettings:
    """The default model's settings, changed to those of a grid point."""
    if point is None:
        return PRESETS["catboost"]
    return replace(PRESETS["catboost"], depth=int(point["depth"]), rate=float(point["learning_rate"]), trees=int(point["trees"]), l2=float(point["l2"]))


def _fold_errors(frame: DataFrame, feature_cols: Sequence[str], label: str, points: list[dict], n_folds: int) -> list[float]:
    """Mean squared error of every grid point, averaged over expanding folds of the 'train' rows.

    One fit serves all tree counts, as it is measured after every tree.
    """
    positioned = series.with_positions(frame.where(F.col("split") == "train"))
    rows = FitRows.of(positioned.withColumn("_roles", splits.fold_roles(n_folds)), feature_cols, [label, "_roles"])
    most = max(point["trees"] for point in points)
    shape = lambda point: (point["depth"], point["learning_rate"], point["l2"])
    jobs = [(shape(point), fold) for point in {shape(p): p for p in points}.values() for fold in range(n_folds)]
    settings = {shape(point): replace(point_settings(point), trees=int(most)) for point in points}

    def fit_fold(job: tuple) -> tuple[TreeModel, list[float]]:
        roles, labels = rows.other["_roles"][:, job[1]], rows.other[label]
        train, test = roles == "train", roles == "test"
        return fit_trees(rows.inputs[train], labels[train], settings[job[0]], (rows.inputs[test], labels[test]))

    fits = run_fits(frame.sparkSession, [lambda job=job: fit_fold(job) for job in jobs])
    errors = {job: found for job, (_, found) in zip(jobs, fits)}
    return [float(np.mean([errors[shape(point), fold][int(point["trees"]) - 1] for fold in range(n_folds)])) for point in points]


def grid_search(frame: DataFrame, feature_cols: Sequence[str], target: str, label: str, grid: dict | None = None,
                n_folds: int = 3) -> tuple[DataFrame, TreeSettings]:
    """Score every grid point over expanding time folds; the lowest error wins, ties go to the lower point.

    Folds are built per instance on its 'train' rows and pooled, so no fold
    trains on a row later than one it tests. If the search fails, no point is
    chosen and the default settings are returned.
    """
    points = grid_points(grid)
    try:
        errors = _fold_errors(frame, feature_cols, label, points, n_folds)
        best = int(np.argmin(errors))
    except Exception:
        log.warning("grid search for %s failed; the default settings are used", target, exc_info=True)
        errors, best = [None] * len(points), None
    rows = [(target, number, int(p["depth"]), float(p["learning_rate"]), int(p["trees"]), float(p["l2"]), error, number == best)
            for number, (p, error) in enumerate(zip(points, errors))]
    scores = frame.sparkSession.createDataFrame(
        rows, "target string, grid_point int, depth int, learning_rate double, trees int, l2 double, mean_mse double, chosen boolean")
    return scores, point_settings(None if best is None else points[best])


def refit_early_stopping(frame: DataFrame, feature_cols: Sequence[str], target: str, label: str,
                         settings: TreeSettings, patience: int = EARLY_STOP_ROUNDS) -> tuple[TreeModel, dict]:
    """Fit on 'train' rows, watching the 'validate' rows after every tree.

    Fitting stops after ``patience`` trees without a lower error, or at the
    configured count; the model keeps the trees up to the lowest one. Without
    validation rows it keeps all.
    """
    train, validate = (FitRows.of(frame.where(F.col("split") == part), feature_cols, [label]) for part in ("train", "validate"))

    def watched_fit() -> tuple[TreeModel, list[float]]:
        if not len(validate.inputs):
            return fit_trees(train.inputs, train.other[label], settings)
        return fit_trees(train.inputs, train.other[label], settings, (validate.inputs, validate.other[label]), patience)

    model, errors = run_fits(frame.sparkSession, [watched_fit])[0]
    return model, {"target": target, "trees_used": len(errors) or settings.trees, "best_iteration": len(model.features),
                   "validation_rmse": min(errors) ** 0.5 if errors else None}


def sequence_rows(windows: DataFrame, length: int = sequences.MAX_SEQUENCE) -> DataFrame:
    """Windows as ``features`` of one length: the first row repeated in front up to ``length`` rows."""
    return windows.withColumn("features", F.flatten(F.expr(f"concat(array_repeat(window[0], {length} - size(window)), window)")))


def fit_sequences(windows: DataFrame, label: str = "label") -> tuple[TreeModel, DataFrame]:
    """Fit a forest on whole windows of the 'train' split; also return all rows with their ``prediction``.

    The windows are stored, as both the fit and the scores read them.
    """
    rows = sequence_rows(stage_table(windows, "windows"))
    width = rows.select(F.size("features")).first()
    columns = [f"_{number}" for number in range(width[0] if width else 0)]
    wide = rows.select("instance_id", "timestamp", "split", label, *(F.col("features")[number].alias(name) for number, name in enumerate(columns)))
    return (model := fit(wide, columns, label, SEQUENCE_PRESET)), score(wide, columns, model)


def family_metrics(results: list[tuple[str, str, str, float | None]]) -> list[tuple]:
    """Mark the ok family with the lowest test RMSE per target, earlier family on ties."""
    out = []
    by_target: dict[str, list] = {}
    for row in results:
        by_target.setdefault(row[0], []).append(row)
    for target, rows in by_target.items():
        ok = [r for r in rows if r[2] == "ok" and r[3] is not None]
        if not ok:
            raise RuntimeError(f"every model family failed for target {target}")
        best = min(ok, key=lambda r: (r[3], FAMILIES.index(r[1])))
        out += [(*r, r is best) for r in rows]
    return out
