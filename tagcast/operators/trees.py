"""Regression trees over binned inputs: boosted ensembles and forests, fitted side by side as Spark tasks.

One fit is a numpy job on a bounded number of rows (``FIT_ROWS``); Spark runs
many fits at once, such as all points and folds of a settings grid. Scoring is
an Arrow function over any number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that one fit reads. Of more rows, those with the least hash of instance and time are taken.
FIT_ROWS = 50_000
SEED = 42
# Numbers that are compared at a time to find a split.
CACHED = 1 << 15
# Trees of a forest that one task grows.
FOREST_PART = 10


@dataclass(frozen=True)
class TreeSettings:
    """How to grow an ensemble. Shares are of rows and inputs drawn for each tree."""

    trees: int
    depth: int
    rate: float = 0.05
    l1: float = 0.0
    l2: float = 1.0
    row_share: float = 1.0
    column_share: float = 1.0
    borders: int = 128
    least_rows: int = 1
    rows_to_split: int = 2
    most_leaves: int | None = None
    # A forest averages trees grown on rows drawn with replacement; each split draws the square root of the inputs.
    forest: bool = False


@dataclass
class TreeModel:
    """Trees as flat arrays: node k goes to 2k+1, or to 2k+2 where its input exceeds the threshold."""

    base: float
    features: np.ndarray    # trees x inner nodes
    thresholds: np.ndarray  # trees x inner nodes
    leaves: np.ndarray      # trees x leaves
    importances: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            total += leaves[_leaf(rows, features, thresholds)]
        return total

    def first(self, trees: int) -> TreeModel:
        return replace(self, features=self.features[:trees], thresholds=self.thresholds[:trees], leaves=self.leaves[:trees])

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(number, self.base, self.features[number].tolist(), self.thresholds[number].tolist(), self.leaves[number].tolist())
                for number in range(len(self.features))]
        spark.createDataFrame(rows, "tree int, base double, features array<int>, thresholds array<double>, leaves array<double>").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        rows = spark.read.parquet(path).orderBy("tree").collect()
        parts = (np.array([row[name] for row in rows]) for name in ("features", "thresholds", "leaves"))
        return cls(rows[0]["base"], *parts, np.empty(0))


def _leaf(rows: np.ndarray, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    node, every = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for _ in range(int(np.log2(len(features) + 1))):
        node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
    return node - len(features)


def _pull(slopes: np.ndarray, l1: float) -> np.ndarray:
    """Sums of slopes less the L1 penalty."""
    return np.sign(slopes) * np.maximum(np.abs(slopes) - l1, 0) if l1 else slopes


class _Grower:
    """Grows trees on one set of rows, whose inputs are sorted into bins once."""

    def __init__(self, rows: np.ndarray, settings: TreeSettings, rng: np.random.Generator):
        self.rows, self.settings, self.rng = rows, settings, rng
        shares = np.arange(1, settings.borders + 1) / (settings.borders + 1)
        self.borders = [np.unique(column) for column in np.quantile(rows, shares, axis=0, method="lower").T]
        self.bins = np.stack([np.searchsorted(borders, column) for borders, column in zip(self.borders, rows.T)]).astype(np.min_scalar_type(settings.borders))
        self.importances = np.zeros(rows.shape[1])

    def _draw(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows and inputs for the next tree, and their bins."""
        s, (count, width) = self.settings, self.rows.shape
        if s.row_share == s.column_share == 1 and not s.forest:
            return np.arange(count), np.arange(width), self.bins
        used = self.rng.integers(0, count, count) if s.forest else np.flatnonzero(self.rng.random(count) < s.row_share)
        columns = np.sort(self.rng.permutation(width)[:max(1, round(s.column_share * width))])
        return used, columns, self.bins[columns].take(used, axis=1)

    def _totals(self, bins: np.ndarray, group: np.ndarray, groups: int, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums of slopes and numbers of rows by input, group of rows and bin."""
        width, size = self.settings.borders + 1, groups * (self.settings.borders + 1)
        sums, counts = np.empty((len(bins), size)), np.empty((len(bins), size))
        start = group * width
        for number, line in enumerate(bins):
            at = start + line
            sums[number], counts[number] = np.bincount(at, slope, size), np.bincount(at, minlength=size)
        return sums.reshape(len(bins), groups, width), counts.reshape(len(bins), groups, width)

    def _level_totals(self, bins: np.ndarray, node: np.ndarray, nodes: int, slope: np.ndarray, parents: tuple | None) -> tuple[np.ndarray, np.ndarray]:
        """Totals of all nodes of a level. Of two siblings only the smaller is counted; the other has the rest of their parent."""
        if parents is None:
            return self._totals(bins, node, nodes, slope)
        sizes = np.bincount(node, minlength=nodes).reshape(-1, 2)
        small = sizes.argmin(axis=1)
        used = np.flatnonzero(small[node >> 1] == (node & 1))
        counted = self._totals(bins.take(used, axis=1), node[used] >> 1, nodes // 2, slope[used])
        found = []
        for parent, part in zip(parents, counted):
            both = np.empty((len(bins), nodes // 2, 2, part.shape[2]))
            pairs = np.arange(nodes // 2)
            both[:, pairs, small], both[:, pairs, 1 - small] = part, parent - part
            found.append(both.reshape(len(bins), nodes, -1))
        return found[0], found[1]

    def _best_splits(self, sums: np.ndarray, counts: np.ndarray, sizes: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per node, the gain of its best split and its place among all inputs and bins; of equal ones the first.

        Few inputs are compared at a time, as their numbers then stay in the processor's cache.
        """
        s, (width, nodes, bins) = self.settings, sums.shape
        found, place, every = np.full(nodes, -1.0), np.zeros(nodes, np.int64), np.arange(nodes)
        part = max(1, CACHED // (nodes * bins))
        for first in range(0, width, part):
            low, below = sums[first:first + part].cumsum(axis=2), counts[first:first + part].cumsum(axis=2)
            above = sizes[:, None] - below
            allowed = (below >= max(1, s.least_rows)) & (above >= max(1, s.least_rows))
            gain = None
            for slopes, count in ((low, below), (whole[:, None] - low, above)):
                slopes = _pull(slopes, s.l1)
                count += s.l2
                share = slopes * slopes
                share /= np.maximum(count, 1, out=count)
                gain = share if gain is None else np.add(gain, share, out=gain)
            gain *= allowed
            gain = gain.transpose(1, 0, 2).reshape(nodes, -1)
            at = gain.argmax(axis=1)
            best = gain[every, at]
            better = best > found
            found[better], place[better] = best[better], first * bins + at[better]
        return found * (sizes >= s.rows_to_split), place

    def grow(self, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features, thresholds and leaf values of a tree that takes a step against ``slope``."""
        s, inner = self.settings, 2 ** self.settings.depth - 1
        features, thresholds = np.zeros(inner, np.int64), np.full(inner, np.inf)
        used, columns, bins = self._draw()
        rows, slope = self.rows[used], slope[used]
        node, every, leaves, totals = np.zeros(len(used), np.int64), np.arange(len(used)), 1, None
        for level in range(s.depth):
            first = 2 ** level - 1
            sizes = np.bincount(node - first, minlength=first + 1)
            whole = np.bincount(node - first, slope, first + 1)
            nodes = np.flatnonzero(sizes)
            sizes, whole = sizes[nodes], whole[nodes]
            if s.forest:
                # Every node has inputs of its own, and only these are counted.
                drawn = self.rng.random((len(columns), len(nodes))).argsort(axis=0) < max(1, int(len(columns) ** 0.5))
                choice = np.nonzero(drawn.T)[1].reshape(len(nodes), -1).T
                group = np.searchsorted(nodes, node - first)
                sums, below = self._totals(np.stack([bins[line[group], every] for line in choice]), group, len(nodes), slope)
            else:
                choice = np.broadcast_to(np.arange(len(columns))[:, None], (len(columns), len(nodes)))
                totals = self._level_totals(bins, node - first, first + 1, slope, totals)
                sums, below = totals if len(nodes) > first else (part[:, nodes] for part in totals)
            best_gain, place = self._best_splits(sums, below, sizes, whole)
            gains = best_gain - _pull(whole, s.l1) ** 2 / (sizes + s.l2)
            # The best leaves split first, up to the most leaves.
            best = np.argsort(-gains, kind="stable")[:None if s.most_leaves is None else max(0, s.most_leaves - leaves)]
            for k in best[gains[best] > 1e-12]:
                line, at = divmod(int(place[k]), s.borders + 1)
                feature = columns[choice[line, k]]
                features[first + nodes[k]], thresholds[first + nodes[k]] = feature, self.borders[feature][at]
                self.importances[feature] += gains[k]
                leaves += 1
            node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
        leaf = node - inner
        sums, sizes = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, minlength=inner + 1)
        return features, thresholds, -_pull(sums, s.l1) / np.maximum(sizes + s.l2, 1e-12)


def fit_trees(rows: np.ndarray, label: np.ndarray, settings: TreeSettings, watched: tuple[np.ndarray, np.ndarray] | None = None,
              patience: int | None = None, seed: int = SEED) -> tuple[TreeModel, list[float]]:
    """Fit an ensemble to the squared error, and measure it on the ``watched`` rows after every tree.

    With ``patience``, boosting stops after so many trees without a lower
    error, and only the trees up to the lowest one are kept.
    """
    grower = _Grower(rows, settings, np.random.default_rng(seed))
    base = 0.0 if settings.forest else float(label.mean())
    score, seen = np.full(len(label), base), None if watched is None else np.full(len(watched[1]), base)
    parts, errors = [], []
    for _ in range(settings.trees):
        features, thresholds, leaves = grower.grow(-label if settings.forest else score - label)
        leaves *= 1 / settings.trees if settings.forest else settings.rate
        parts.append((features, thresholds, leaves))
        if not settings.forest:
            score += leaves[_leaf(rows, features, thresholds)]
        if seen is not None:
            seen += leaves[_leaf(watched[0], features, thresholds)]
            errors.append(float(np.mean((seen - watched[1]) ** 2)))
            if patience and len(errors) - int(np.argmin(errors)) > patience:
                break
    model = TreeModel(base, *(np.stack(part) for part in zip(*parts)), grower.importances)
    return (model.first(int(np.argmin(errors)) + 1) if patience else model), errors


@dataclass
class FitRows:
    """A bounded part of a training frame on the driver: inputs, other columns by name, and the names of the inputs."""

    inputs: np.ndarray
    other: dict[str, np.ndarray]
    names: list[str]

    @classmethod
    def of(cls, frame: DataFrame, names: Sequence[str], other: Sequence[str], most: int = FIT_ROWS) -> FitRows:
        chosen = frame.orderBy(F.xxhash64("instance_id", "timestamp"), "instance_id", "timestamp").limit(most)
        values = chosen.select(F.array(*(F.col(f"`{name}`").cast("double") for name in names)).alias("_inputs"), *other).toArrow()
        inputs = values["_inputs"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(names))
        return cls(inputs, {name: np.array(values[name].to_pylist()) for name in other}, list(names))

    def columns(self, names: Sequence[str]) -> np.ndarray:
        return self.inputs[:, [self.names.index(name) for name in names]]


def run_fits(spark: SparkSession, fits: Sequence[Callable[[], tuple[TreeModel, list[float]]]]) -> list[tuple[TreeModel, list[float]]]:
    """Run every fit as a Spark task of its own. What the fits read must be small, as every executor gets it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("id").to_pylist():
                model, errors = fits[number]()
                yield pa.RecordBatch.from_pydict({
                    "id": [number], "base": [model.base], "trees": pa.array([len(model.features)], pa.int32()), "features": [model.features.ravel()],
                    "thresholds": [model.thresholds.ravel()], "leaves": [model.leaves.ravel()], "importances": [model.importances],
                    "errors": pa.array([errors], pa.list_(pa.float64()))})

    schema = ("id long, base double, trees int, features array<long>, thresholds array<double>, leaves array<double>, "
              "importances array<double>, errors array<double>")
    found = spark.range(0, len(fits), 1, len(fits)).mapInArrow(run, schema).toArrow().sort_by("id")
    results = []
    for row in range(found.num_rows):
        get = lambda name: found[name][row].values.to_numpy()
        shape = (found["trees"][row].as_py(), -1)
        model = TreeModel(found["base"][row].as_py(), *(get(name).reshape(shape) for name in ("features", "thresholds", "leaves")), get("importances"))
        results.append((model, get("errors").tolist()))
    return results


def fit_ensemble(spark: SparkSession, rows: np.ndarray, label: np.ndarray, settings: TreeSettings) -> TreeModel:
    """Fit one ensemble in Spark tasks.

    Boosted trees need those before them and grow in one task. The trees of a forest do not, and grow in many.
    """
    if not settings.forest:
        return run_fits(spark, [lambda: fit_trees(rows, label, settings)])[0][0]
    sizes = [min(FOREST_PART, settings.trees - first) for first in range(0, settings.trees, FOREST_PART)]
    parts = [model for model, _ in run_fits(spark, [
        lambda size=size, number=number: fit_trees(rows, label, replace(settings, trees=size), seed=SEED + number) for number, size in enumerate(sizes)])]
    return TreeModel(0.0, np.concatenate([part.features for part in parts]), np.concatenate([part.thresholds for part in parts]),
                     np.concatenate([part.leaves * (size / settings.trees) for part, size in zip(parts, sizes)]), sum(part.importances for part in parts))


def predicted(model: TreeModel, inputs: Column) -> Column:
    """The model's value for an array of inputs; null if one of them is missing."""
    def predict(rows: pa.Array) -> pa.Array:
        width = len(rows[0]) if len(rows) else 0
        values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)
        return pa.array(model.predict(values), mask=np.isnan(values).any(axis=1))

    return F.arrow_udf(predict, "double")(inputs)
