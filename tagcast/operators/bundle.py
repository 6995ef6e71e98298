"""Forecaster bundles: the feature recipe, per-target scaling and models, saved together.

A bundle directory holds a ``manifest`` (JSON text: recipe name, interval, horizon,
targets, selected features, scaling statistics, metrics), one folder of trees per
target and the clip bounds of every instance. Bundles are loaded once per job and applied with
``score``, which rebuilds features by the stored recipe, so training and
scoring always see the same columns.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.functions.sql import q
from tagcast.operators import features as feats
from tagcast.operators.trees import TreeModel, predicted
from tagcast.schemas import LEGACY_MEASUREMENTS, SENSOR_MEASUREMENTS

RECIPES = {
    "adaptive": lambda interval: feats.adaptive_recipe(SENSOR_MEASUREMENTS),
    "fixed": lambda interval: feats.fixed_recipe(interval or 30.0),
}
RECIPE_INPUTS = {"adaptive": SENSOR_MEASUREMENTS, "fixed": LEGACY_MEASUREMENTS}


@dataclass
class TargetModel:
    """One target's model: linear coefficients or saved trees, on scaled inputs.

    Scaling is ``(x - center) / scale`` per feature (identity when absent).
    """

    target: str
    label: str
    features: list[str]
    kind: str = "linear"
    intercept: float = 0.0
    coefficients: dict[str, float] = field(default_factory=dict)
    center: dict[str, float] = field(default_factory=dict)
    scale: dict[str, float] = field(default_factory=dict)
    model_path: str | None = None
    family: str | None = None
    metrics: dict[str, float | None] = field(default_factory=dict)

    def scaled(self, name: str) -> str:
        center = self.center.get(name, 0.0)
        scale = self.scale.get(name, 1.0) or 1.0
        return f"((CAST({q(name)} AS DOUBLE) - {center!r}) / {scale!r})"


@dataclass
class ForecastBundle:
    name: str
    recipe: str
    interval_min: float | None
    predict_steps: int
    targets: list[TargetModel]

    def recipe_features(self, needed: Sequence[str] | None = None) -> list[feats.Feature]:
        """The stored recipe, restricted to the features the models read (and their inputs)."""
        recipe = RECIPES[self.recipe](self.interval_min)
        if needed is None:
            return recipe
        wanted = set(needed)
        for f in recipe:
            if f.name in wanted:
                wanted.update(f.sources)
        return [f for f in recipe if f.name in wanted]

    def needed_features(self) -> list[str]:
        out: list[str] = []
        for t in self.targets:
            for name in t.features:
                if name not in out:
                    out.append(name)
        return out

    def look_back_rows(self, interval: float) -> int | None:
        """Rows that the newest row's features read, itself included, or None for the whole series."""
        return _tail_rows(self.recipe_features(self.needed_features()), interval)

    def save(self, path: str, clip_bounds: DataFrame | None = None) -> None:
        """Write the manifest and, if given, the bounds that training clipped each instance's values to."""
        if clip_bounds is not None:
            clip_bounds.write.mode("overwrite").parquet(f"{path.rstrip('/')}/clip_bounds")
        manifest = json.dumps(asdict(self), sort_keys=True)
        rows = SparkSession.active().createDataFrame([(manifest,)], "value string")
        rows.coalesce(1).write.mode("overwrite").text(f"{path.rstrip('/')}/manifest")

    @staticmethod
    def load(path: str) -> "ForecastBundle":
        raw = json.loads(SparkSession.active().read.text(f"{path.rstrip('/')}/manifest").first()["value"])
        raw["targets"] = [TargetModel(**t) for t in raw["targets"]]
        return ForecastBundle(**raw)


def saved_clip_bounds(spark: SparkSession, path: str) -> DataFrame:
    """The clip bounds saved with a bundle; ``clean_series`` takes them, so that new rows are clipped as those in training."""
    return spark.read.parquet(f"{path.rstrip('/')}/clip_bounds")


def score_rows(rows: DataFrame, bundle: ForecastBundle, keys: Sequence[str] = ("instance_id",),
               time_col: str = "timestamp") -> DataFrame:
    """One row per input row and target: ``(keys..., target, timestamp, prediction)``.

    Linear targets score as one column expression; others run their saved
    trees. Rows that lack an input get null.
    """
    parts = []
    for t in bundle.targets:
        if t.kind == "linear":
            terms = [f"{coef!r} * {t.scaled(name)}" for name, coef in t.coefficients.items()]
            expr = " + ".join([repr(float(t.intercept)), *terms])
            parts.append(rows.selectExpr(*[q(k) for k in keys], f"'{t.target}' AS target", q(time_col),
                                         f"CAST({expr} AS DOUBLE) AS prediction"))
        else:
            parts.append(_score_trees(rows, t, keys, time_col))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _score_trees(rows: DataFrame, t: TargetModel, keys: Sequence[str], time_col: str) -> DataFrame:
    model = TreeModel.load(rows.sparkSession, t.model_path)
    inputs = F.array(*(F.expr(t.scaled(name)) for name in t.features))
    return rows.select(*keys, F.lit(t.target).alias("target"), time_col, predicted(model, inputs).alias("prediction"))


def _tail_rows(recipe: Sequence[feats.Feature], interval: float | DataFrame) -> int | None:
    """Rows of history the newest row's features read, or None when the whole series is needed."""
    if any(f.kind == "ewma" for f in recipe):
        return None
    if isinstance(interval, DataFrame):
        smallest = interval.agg(F.min("interval_min")).first()[0]
        if smallest is None or smallest <= 0:
            return None
    else:
        smallest = float(interval)
    steps = [f.steps if f.steps is not None else feats.hours_to_steps(f.hours, float(smallest))
             for f in recipe if f.kind in ("lag", "diff", "mean", "sum")]
    return max([0, *steps]) + 1


def score_latest(cleaned: DataFrame, bundle: ForecastBundle, interval: float | DataFrame,
                 keys: Sequence[str] = ("instance_id",), time_col: str = "timestamp") -> DataFrame:
    """Rebuild the bundle's features and score each series' newest row.

    Unless a feature needs the whole series (EWMA), only each series' last
    look-back rows are featured: scoring cost does not grow with history.
    """
    from tagcast.operators import series

    needed = bundle.needed_features()
    recipe = bundle.recipe_features(needed)
    tail = _tail_rows(recipe, interval)
    if tail is not None:
        positioned = series.with_positions(cleaned, keys, time_col)
        cleaned = positioned.where(F.col(series.POS) >= F.col(series.COUNT) - tail).drop(
            series.POS, series.COUNT)
    featured = feats.build_features(cleaned, recipe, interval, keys, time_col)
    keep = [c for c in needed if c in featured.columns]
    order = F.col(time_col)
    newest = featured.groupBy(*keys).agg(
        F.max(order).alias(time_col),
        F.max_by(F.struct(*[F.col(q(c)).alias(c) for c in keep]), order).alias("_f"))
    flat = newest.select(*keys, time_col, *[F.col(f"_f.{q(c)}").alias(c) for c in keep])
    return score_rows(flat, bundle, keys, time_col)
