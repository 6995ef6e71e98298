"""Training jobs: training frames, scaling, feature selection, family fits,
grid search, early-stopped refits, family selection, the end-to-end
forecaster trainers and the older one-call train-and-predict flow.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.operators import bundle as bundles
from tagcast.operators import features as feats
from tagcast.functions.columns import stable_name
from tagcast.operators import clean, models, sequences, series
from tagcast.plans.cleaning import clean_sensor_series, dedupe_readings
from tagcast.plans.features import SEQUENCE_HORIZON, SEQUENCE_TARGET, legacy_cleaned, sensor_intervals
from tagcast.plans.history import history_scan
from tagcast.schemas import SENSOR_MEASUREMENTS
from tagcast.session import materialize, scratch_path, stage_table
from tagcast.sources.tables import read_table

log = logging.getLogger(__name__)
TARGETS = ["outflow_cod", "outflow_nh3"]
HORIZON = 8
# Interval of the end-to-end trainers.
TRAIN_INTERVAL_S = 300
# Older flow: per-target horizons in hours at its fixed 30-minute interval.
LEGACY_INTERVAL_MIN = 30.0
LEGACY_HORIZON_HOURS = {"bio3_end_do_meas": 0.5, "outflow_cod": 8.0, "outflow_nh3": 8.0}
LEGACY_GRID = {"depth": [3, 4, 5], "learning_rate": [0.04, 0.06], "trees": [200, 300], "l2": [3.0]}


def feature_columns(frame: DataFrame, labels: list[str]) -> list[str]:
    skip = {"instance_id", "id", "timestamp", "split", series.POS, series.COUNT, *labels}
    return [c for c in frame.columns if c not in skip]


def labels_for(targets=TARGETS, horizon=HORIZON) -> list[str]:
    return [models.label_name(t, horizon) for t in targets]


def training_frame(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Cleaned landed records with the 89 adaptive inputs, 8-step labels and a split.

    ``cleaned`` is the cleaned series, if the caller has it already.
    """
    recipe = feats.adaptive_recipe(SENSOR_MEASUREMENTS)
    return models.training_frame(clean_sensor_series(spark, data_dir) if cleaned is None else cleaned, sensor_intervals(spark, data_dir),
                                 TARGETS, HORIZON, recipe)


def scaled_frame(frame: DataFrame, labels: list[str]) -> tuple[DataFrame, list[str], models.Scaler]:
    cols = feature_columns(frame, labels)
    scaler = models.Scaler.fit(frame.where(F.col("split") == "train"), cols)
    return scaler.transform(frame, cols), cols, scaler


def robust_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training frame with inputs scaled by training-row medians and interquartile ranges."""
    labels = labels_for()
    scaled, cols, _ = scaled_frame(training_frame(spark, data_dir), labels)
    return scaled.select("instance_id", "timestamp", "split", *cols, *labels)


def _per_target(fn) -> list:
    """Run one independent fit per target concurrently (Spark schedules the jobs side by side)."""
    with ThreadPoolExecutor(max_workers=len(TARGETS)) as pool:
        return list(pool.map(fn, TARGETS))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target, input importances from a boosted ensemble; selected at or above the mean."""
    labels = labels_for()
    scaled, cols, _ = scaled_frame(training_frame(spark, data_dir), labels)
    parts = _per_target(lambda t: models.feature_importances(scaled, cols, t, models.label_name(t, HORIZON)))
    return _stack(parts)


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _fit_family(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    labels = labels_for()
    scaled, cols, _ = scaled_frame(training_frame(spark, data_dir), labels)
    parts = _per_target(lambda t: models.fit_and_score(scaled, cols, t, models.label_name(t, HORIZON), family)[1])
    return _stack(parts)


def fit_boosted_catboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default boosted preset per target: 500 trees, depth 6, rate 0.05, 128 bins."""
    return _fit_family(spark, data_dir, "catboost")


def fit_boosted_xgboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second boosted preset: 400 trees, depth 5, rate 0.05, row and column sampling 0.9."""
    return _fit_family(spark, data_dir, "xgboost")


def fit_boosted_lightgbm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third boosted preset: as the second, with at least 20 rows per leaf and at most 50 leaves instead of penalties."""
    return _fit_family(spark, data_dir, "lightgbm")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest per target: 400 trees, depth 12, 5 rows to split, 2 per leaf, square-root inputs."""
    return _fit_family(spark, data_dir, "rf")


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose last row is in the training frame, with that row's split."""
    cleaned = stage_table(clean_sensor_series(spark, data_dir), "cleaned")
    windows = sequences.build_sequences(cleaned, SENSOR_MEASUREMENTS, SEQUENCE_TARGET, SEQUENCE_HORIZON)
    frame = training_frame(spark, data_dir, cleaned).select("instance_id", "timestamp", "split")
    return windows.join(frame, ["instance_id", "timestamp"], "inner")


def fit_sequence_metrics(windows: DataFrame) -> DataFrame:
    _, predictions = models.fit_sequences(windows)
    return models.split_metrics(predictions, "label").select("split", F.col("n_rows").cast("bigint").alias("n_rows"), "rmse", "mae", "r2")


def fit_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forecaster over the last L cleaned rows of each window, for outflow COD 8 steps ahead."""
    return fit_sequence_metrics(sequence_windows(spark, data_dir))


def grid_search(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """The default model's grid scored by mean squared error over three expanding time folds.

    The winner is refitted on all train rows and saved; if the search fails,
    the default settings are.
    """
    scaled, cols, _ = scaled_frame(training_frame(spark, data_dir), labels_for())
    out_dir = scratch_path(spark, "searched-models")

    def search(target: str) -> DataFrame:
        label = models.label_name(target, HORIZON)
        scores, settings = models.grid_search(scaled, cols, target, label, grid)
        models.fit(scaled, cols, label, settings).save(spark, f"{out_dir}/{target}")
        return scores

    return _stack(_per_target(search))


def refit_early_stopping(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """Refit each target's grid winner watching validation rows, 50 rounds of patience."""
    scaled, cols, _ = scaled_frame(training_frame(spark, data_dir), labels_for())

    def refit(target: str) -> tuple:
        label = models.label_name(target, HORIZON)
        _, settings = models.grid_search(scaled, cols, target, label, grid)
        _, info = models.refit_early_stopping(scaled, cols, target, label, settings)
        return target, info["trees_used"], info["best_iteration"], info["validation_rmse"]

    return spark.createDataFrame(_per_target(refit), "target string, trees_used int, best_iteration int, validation_rmse double")


def auto_select_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all five families per target, log and skip failures, keep the lowest test RMSE."""
    cleaned = stage_table(clean_sensor_series(spark, data_dir), "cleaned")
    frame = training_frame(spark, data_dir, cleaned)
    scaled, cols, _ = scaled_frame(frame, labels_for())

    def test_rmse(job: tuple[str, str]) -> tuple:
        target, family = job
        try:
            if family == "sequence":
                windows = sequences.build_sequences(cleaned, SENSOR_MEASUREMENTS, target, HORIZON)
                metrics = fit_sequence_metrics(windows.join(frame.select("instance_id", "timestamp", "split"), ["instance_id", "timestamp"]))
            else:
                _, metrics = models.fit_and_score(scaled, cols, target, models.label_name(target, HORIZON), family)
            return target, family, "ok", metrics.where(F.col("split") == "test").first()["rmse"]
        except Exception:
            log.warning("family %s failed for %s", family, target, exc_info=True)
            return target, family, "failed", None

    with ThreadPoolExecutor(max_workers=len(models.FAMILIES)) as pool:
        results = list(pool.map(test_rmse, [(target, family) for target in TARGETS for family in models.FAMILIES]))
    return spark.createDataFrame(models.family_metrics(results), "target string, family string, status string, test_rmse double, selected boolean")


MANIFEST = ("model_name string, model_path string, target string, label string, sample_interval_min double, predict_steps int, "
            "selected_features array<string>, n_train bigint, n_test bigint, rmse double, mae double, r2 double")


def train_bundle(frame: DataFrame, targets: list[str], labels: dict[str, str], name: str, out_dir: str,
                 recipe: str, interval_min: float | None, predict_steps: int, family: str = "catboost",
                 grid: dict | None = None, clip_bounds: DataFrame | None = None) -> tuple[bundles.ForecastBundle, DataFrame]:
    """Per target: scale, select, search, refit with early stopping, evaluate, save.

    A blank name becomes ``model_`` and the current time. Without any complete
    training row there is nothing to fit: the manifest then has ``n_train`` 0
    and null metrics, and the bundle has no models.
    """
    spark = frame.sparkSession
    name = name.strip() or f"model_{datetime.now(timezone.utc):%Y%m%d%H%M%S}"
    path = f"{out_dir.rstrip('/')}/{name}"
    if missing := [t for t in targets if labels[t] not in frame.columns]:
        raise ValueError(f"targets without data: {missing}")
    sizes = {row["split"]: row["count"] for row in frame.groupBy("split").count().collect()}
    n_train, n_test = sizes.get("train", 0), sizes.get("test", 0)
    cols = feature_columns(frame, list(labels.values()))
    scaler = models.Scaler.fit(frame.where(F.col("split") == "train"), cols)
    scaled = scaler.transform(frame, cols)

    def train(t: str) -> bundles.TargetModel:
        label = labels[t]
        chosen = [r.feature for r in models.feature_importances(scaled, cols, t, label).where("selected").collect()]
        _, settings = models.grid_search(scaled, chosen, t, label, grid)
        model, _ = models.refit_early_stopping(scaled, chosen, t, label, settings)
        model.save(spark, f"{path}/models/{t}")
        test = models.split_metrics(models.score(scaled, chosen, model), label).where(F.col("split") == "test").first()
        return bundles.TargetModel(
            target=t, label=label, features=chosen, kind="trees", center={c: scaler.center[c] for c in chosen},
            scale={c: scaler.scale[c] for c in chosen}, model_path=f"{path}/models/{t}", family=family,
            metrics={metric: test[metric] if test else None for metric in ("rmse", "mae", "r2")})

    trained: list[bundles.TargetModel] = []
    if n_train:
        with ThreadPoolExecutor(max_workers=len(targets)) as pool:
            trained = list(pool.map(train, targets))
    bundle = bundles.ForecastBundle(name=name, recipe=recipe, interval_min=interval_min, predict_steps=predict_steps, targets=trained)
    bundle.save(path, clip_bounds)
    found = {t.target: t for t in trained}
    rows = [(name, path, t, labels[t], interval_min, predict_steps, found[t].features if t in found else [], n_train, n_test,
             *(found[t].metrics[metric] if t in found else None for metric in ("rmse", "mae", "r2"))) for t in targets]
    return bundle, spark.createDataFrame(rows, MANIFEST)


def train_forecaster(readings: DataFrame, name: str, out_dir: str) -> DataFrame:
    """Train on wide readings at the trainers' interval, save the bundle and return its manifest rows."""
    interval = TRAIN_INTERVAL_S / 60.0
    bounds = clean.iqr_bounds(readings, SENSOR_MEASUREMENTS)
    cleaned = clean.clean_series(readings, SENSOR_MEASUREMENTS, bounds=bounds)
    frame = models.training_frame(cleaned, interval, TARGETS, HORIZON, feats.adaptive_recipe(SENSOR_MEASUREMENTS))
    labels = {t: models.label_name(t, HORIZON) for t in TARGETS}
    _, manifest = train_bundle(frame, TARGETS, labels, name, out_dir, "adaptive", interval, HORIZON, clip_bounds=bounds)
    return manifest.drop("model_path")


def train_forecaster_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end training from landed records, one manifest row per target."""
    return train_forecaster(dedupe_readings(spark, data_dir), "aer_csv_01", scratch_path(spark, "bundles"))


def train_forecaster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end training from historian points resampled to 5 minutes, one manifest row per target."""
    wide = history_scan(read_table(spark, data_dir, "tag_history"), SENSOR_MEASUREMENTS, TRAIN_INTERVAL_S)
    return train_forecaster(wide, "aer_hist_01", scratch_path(spark, "bundles"))


def train_and_predict_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older flow: sigma cleaning, the fixed recipe at 30-minute steps, per-target horizons and the
    small grid, then a forecast from each instance's newest row that has all features."""
    featured = feats.build_features(legacy_cleaned(spark, data_dir), feats.fixed_recipe(LEGACY_INTERVAL_MIN), LEGACY_INTERVAL_MIN)
    featured = materialize(featured)
    targets = list(LEGACY_HORIZON_HOURS)
    horizons = {t: round(h * 60 / LEGACY_INTERVAL_MIN) for t, h in LEGACY_HORIZON_HOURS.items()}
    labels = {t: f"{t}_lead{stable_name(h)}h" for t, h in LEGACY_HORIZON_HOURS.items()}
    frame = models.labelled_frame(featured, targets, HORIZON, horizons=horizons, label_names=labels)
    bundle, _ = train_bundle(frame, targets, labels, "legacy", scratch_path(spark, "bundles"), "fixed", LEGACY_INTERVAL_MIN, HORIZON, grid=LEGACY_GRID)
    if not bundle.targets:
        # No row has all features and labels: the mean of each target is the forecast.
        means = featured.agg(*(F.avg(t).alias(t) for t in targets)).first()
        bundle.targets = [bundles.TargetModel(target=t, label=labels[t], features=[], intercept=means[t] or 0.0) for t in targets]
    newest = featured.na.drop("any").groupBy("instance_id").agg(F.max("timestamp").alias("timestamp"))
    scored = bundles.score_rows(featured.join(newest, ["instance_id", "timestamp"]), bundle)
    names = F.create_map(*(F.lit(text) for pair in labels.items() for text in pair))
    return scored.select("instance_id", "target", names[F.col("target")].alias("label"), "timestamp", "prediction")


RETRAIN_AT = "2024-03-15 00:00:00"


def retrain_on_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the instances whose formal model raised a retraining alert and register the bundle."""
    from tagcast.operators import configs as cfg
    from tagcast.operators import monitor
    from tagcast.sources.stores import ModelCatalog

    resolved = cfg.resolve_configs(read_table(spark, data_dir, "controller_configs"))
    alerts = monitor.retrain_alerts(read_table(spark, data_dir, "performance_log"), resolved)
    flagged = alerts.select("instance_id").distinct()
    frame = training_frame(spark, data_dir).join(flagged, "instance_id", "left_semi")
    catalog = ModelCatalog(scratch_path(spark, "catalog"))
    if frame.isEmpty():
        return catalog.entries(spark)
    labels = {t: models.label_name(t, HORIZON) for t in TARGETS}
    _, manifest = train_bundle(frame, TARGETS, labels, "retrained_on_alert", scratch_path(spark, "bundles"),
                               "adaptive", None, HORIZON)
    return catalog.register(spark, manifest, "catboost", RETRAIN_AT)


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three expanding folds over each instance's 'train' rows of the training frame.

    With ``m = n // 4`` of an instance's ``n`` train rows, fold k tests the
    ``m`` rows from ``n - (3 - k) * m`` and trains on every earlier row.
    """
    from tagcast.operators import splits

    train = training_frame(spark, data_dir).where(F.col("split") == "train").select("instance_id", "timestamp")
    folds = splits.time_series_folds(series.with_positions(train), 3)
    return folds.select("instance_id", "timestamp", F.col("fold").cast("int").alias("fold"), "role")
