"""Whitening of vectors by an eigendecomposition that grows with the rows.

Every task keeps the spectrum of the rows read so far. A block of rows enters
as its triangular factor, whose few rows have the same scatter; each of them is
a rank-one update of the spectrum, and so is the distance between two means.
An update solves the secular equation, all roots at once, after directions that
it cannot turn were set aside. Spectra of tasks join in the same way, up a tree
of small groups. Last, Rayleigh-Ritz passes over all rows take out what the
updates left over, and measure how white the result is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a block for each dimension; a block costs one update for each dimension.
BLOCK_ROWS = 64
# Groups of tasks on each level of the tree.
TREE = (1024, 32, 1)
# Rayleigh-Ritz passes go on until whitened rows are as near to white as this, but not for ever.
TOLERANCE = 1e-8
MOST_PASSES = 5

_HALVINGS = 64
_SPECTRUM = "task int, length int, n long, sums array<long>, scatter array<double>, vectors array<double>"


def grid_vector(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * x) + offset`` of every component; null if any component is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset))


def updated(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) after adding ``row`` times itself."""
    parts = vectors.T @ row
    scale = max(values[-1], parts @ parts)
    small = 8 * np.finfo(float).eps * np.sqrt(scale)
    vectors = vectors.copy()
    # Deflation: of equal eigenvalues, one direction takes the whole update; directions without a part stay.
    for low in range(len(values) - 1):
        high = low + 1
        if abs(parts[low]) > small and values[high] - values[low] <= 8 * np.finfo(float).eps * scale:
            size = np.hypot(parts[low], parts[high])
            cos, sin = parts[high] / size, parts[low] / size
            vectors[:, [low, high]] = vectors[:, [low, high]] @ np.array([[cos, sin], [-sin, cos]])
            parts[low], parts[high] = 0.0, size
    turned = np.flatnonzero(np.abs(parts) > small)
    if len(turned):
        poles, weights = values[turned], parts[turned] ** 2
        # One root lies after each pole. It is found as a distance from the nearer pole, by halving.
        gaps = np.r_[np.diff(poles), weights.sum()]
        middle = poles + gaps / 2
        with np.errstate(divide="ignore"):
            above = 1 + (weights / (poles - middle[:, None])).sum(axis=1) < 0
        near = np.where(above, np.arange(len(poles)) + 1, np.arange(len(poles)))
        ends = np.r_[poles, poles[-1] + weights.sum()]
        from_near = poles - ends[near][:, None]
        low, high = np.where(above, -gaps / 2, 0.0), np.where(above, 0.0, gaps / 2)
        for _ in range(_HALVINGS):
            root = (low + high) / 2
            rising = 1 + (weights / (from_near - root[:, None])).sum(axis=1) < 0
            low, high = np.where(rising, root, low), np.where(rising, high, root)
        root = (low + high) / 2
        distance = from_near - root[:, None]  # each pole less each root; a row for each root
        # The update that has exactly these roots gives vectors at right angles.
        between = poles[:, None] - poles
        np.fill_diagonal(between, 1.0)
        exact = np.sqrt(np.prod(-distance / between, axis=0))
        inner = np.copysign(exact, parts[turned]) / distance
        inner /= np.linalg.norm(inner, axis=1, keepdims=True)
        vectors[:, turned] = vectors[:, turned] @ inner.T
        values = values.copy()
        values[turned] = ends[near] + root
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and sums of rows, and the eigenvalues and eigenvectors of their scatter around the mean."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> Spectrum:
        length = rows.shape[1]
        sums = rows.sum(axis=0)
        centred = (rows - rows[0]).astype(float)
        centred -= centred.mean(axis=0)
        found = cls(len(rows), sums, np.zeros(length), np.eye(length))
        for row in np.linalg.qr(centred, mode="r"):
            found.scatter, found.vectors = updated(found.scatter, found.vectors, row)
        return found

    @property
    def mean(self) -> np.ndarray:
        whole = self.sums // self.n
        return whole + (self.sums - whole * self.n) / self.n

    def join(self, other: Spectrum) -> Spectrum:
        """The spectrum of the rows of both."""
        shift = (self.mean - other.mean) * np.sqrt(self.n * other.n / (self.n + other.n))
        joined = Spectrum(self.n + other.n, self.sums + other.sums, self.scatter, self.vectors)
        for row in [*(np.sqrt(np.maximum(other.scatter, 0)) * other.vectors).T, shift]:
            joined.scatter, joined.vectors = updated(joined.scatter, joined.vectors, row)
        return joined


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors of the batches as matrices, one for each length; empty vectors take no part."""
    for batch in batches:
        vectors = batch.column("vector")
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths[lengths > 0]):
            rows = vectors.take(np.flatnonzero(lengths == length))
            yield rows.flatten().to_numpy().reshape(len(rows), int(length))


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, Spectrum] = {}
    waiting: dict[int, list[np.ndarray]] = {}

    def learn(length: int) -> None:
        block = Spectrum.of_rows(np.concatenate(waiting.pop(length)))
        found[length] = found[length].join(block) if length in found else block

    for rows in _matrices(batches):
        length = rows.shape[1]
        waiting.setdefault(length, []).append(rows)
        if sum(map(len, waiting[length])) >= BLOCK_ROWS * length:
            learn(length)
    for length in list(waiting):
        learn(length)
    for length, spectrum in found.items():
        yield _spectrum_row(length, spectrum)


def _spectrum_row(length: int, spectrum: Spectrum) -> pa.RecordBatch:
    context = TaskContext.get()
    return pa.RecordBatch.from_pydict({
        "task": pa.array([context.partitionId()], pa.int32()), "length": pa.array([length], pa.int32()), "n": [spectrum.n], "sums": [spectrum.sums],
        "scatter": [spectrum.scatter], "vectors": [spectrum.vectors.ravel()]})


def _read_spectra(table: pa.Table) -> Iterator[Spectrum]:
    for row in table.to_pylist():
        yield Spectrum(row["n"], np.array(row["sums"]), np.array(row["scatter"]), np.array(row["vectors"]).reshape(row["length"], -1))


def _join_spectra(table: pa.Table) -> pa.Table:
    first, *others = _read_spectra(table)
    for other in others:
        first = first.join(other)
    return pa.Table.from_batches([_spectrum_row(len(first.sums), first)])


def _add_scatters(table: pa.Table) -> pa.Table:
    total = np.sum(np.stack([values.values.to_numpy() for values in table["scatter"]]), axis=0)
    return table.slice(0, 1).set_column(2, "scatter", pa.array([total]))


def _up_the_tree(rows: DataFrame, join: Callable[[pa.Table], pa.Table]) -> pa.Table:
    """One row for each vector length, joined in groups of tasks level by level."""
    for groups in TREE:
        rows = rows.withColumn("task", F.col("task") % groups).groupBy("length", "task").applyInArrow(join, rows.schema)
    return rows.toArrow()


def _projected_scatter(vectors: DataFrame, bases: dict[int, tuple[np.ndarray, np.ndarray]]) -> dict[int, np.ndarray]:
    """For each length the scatter of all vectors around the mean, in the directions of the basis."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for rows in _matrices(batches):
            mean, basis = bases[rows.shape[1]]
            parts = (rows - mean) @ basis
            totals[rows.shape[1]] = totals.get(rows.shape[1], 0) + parts.T @ parts
        task = TaskContext.get().partitionId()
        for length, total in totals.items():
            yield pa.RecordBatch.from_pydict({"task": pa.array([task], pa.int32()), "length": pa.array([length], pa.int32()), "scatter": [total.ravel()]})

    sums = _up_the_tree(vectors.mapInArrow(project, "task int, length int, scatter array<double>"), _add_scatters)
    return {row["length"]: np.array(row["scatter"]).reshape(row["length"], -1) for row in sums.to_pylist()}


@dataclass
class Whitening:
    """What whitens vectors of one length: components by falling variance, and how white the fitted rows become."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    error: float

    def has_variance(self) -> np.ndarray:
        """Components whose variance is more than rounding."""
        return self.variances > len(self.variances) * np.finfo(float).eps * max(self.variances[0], 0)

    def measure(self, scatter: np.ndarray, components: int) -> float:
        """Greatest difference between the whitened rows' covariance and the identity matrix."""
        used = np.flatnonzero(self.has_variance()[:components])
        scale = np.sqrt(self.variances[used])
        white = scatter[np.ix_(used, used)] / self.n / scale / scale[:, None]
        return float(np.abs(white - np.eye(len(used))).max(initial=0.0))


def fit_whitening(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """For each length of ``vector`` (array of long), what whitens all vectors of that length."""
    vectors = vectors.where(F.col("vector").isNotNull()).select("vector")
    models = {}
    for spectrum in _read_spectra(_up_the_tree(vectors.mapInArrow(_spectra, _SPECTRUM), _join_spectra)):
        models[len(spectrum.sums)] = Whitening(spectrum.n, spectrum.sums, spectrum.mean, spectrum.scatter[::-1] / spectrum.n, spectrum.vectors[:, ::-1], 1.0)
    for number in range(MOST_PASSES if models else 0):
        scatters = _projected_scatter(vectors, {length: (model.mean, model.vectors) for length, model in models.items()})
        for length, model in models.items():
            model.error = model.measure(scatters[length], components)
        if number and max(model.error for model in models.values()) < TOLERANCE or number == MOST_PASSES - 1:
            break
        for length, model in models.items():
            variances, turns = np.linalg.eigh(scatters[length] / model.n)
            model.variances, model.vectors = variances[::-1], np.linalg.qr(model.vectors @ turns[:, ::-1])[0]
    return models


def _deviations(rows: np.ndarray, model: Whitening) -> list[int | None]:
    """Exact sums of (n * x - sum) squared; null where a long cannot hold one."""
    most = float(np.abs(rows - model.mean).max()) * model.n + 1
    if most ** 2 * rows.shape[1] < 2.0 ** 63:
        return ((rows * model.n - model.sums) ** 2).sum(axis=1).tolist()
    sums = [int(total) for total in model.sums]
    exact = (sum((x * model.n - total) ** 2 for x, total in zip(row, sums)) for row in rows.tolist())
    return [value if value < 2 ** 63 else None for value in exact]


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Add ``white``, a struct, to every row with a ``vector`` (array of long).

    Its fields: ``n`` (fitted rows), ``deviation`` (squared distance of n times
    the vector from the sums, exact; null beyond a long), ``parts`` (the first
    ``components`` whitened values), ``explained`` (their shares of the
    variance) and ``identity_error`` (measured on all rows). Vectors of each
    length are fitted by themselves. Null and empty vectors are left out.
    Components without variance have null parts. Repeated rows count as often
    as they stand. Other columns pass; one named ``white`` is replaced.
    """
    models = fit_whitening(vectors, components)

    def apply(column: pa.Array) -> pa.Array:
        lengths = column.value_lengths().to_numpy(zero_copy_only=False)
        found: list[dict | None] = [None] * len(column)
        for length in np.unique(lengths):
            model, places = models[int(length)], np.flatnonzero(lengths == length)
            rows = column.take(places).flatten().to_numpy().reshape(len(places), int(length))
            count, useful = min(components, int(length)), model.has_variance()
            parts = (rows - model.mean) @ model.vectors[:, :count] / np.sqrt(np.where(useful, model.variances, 1.0))[:count]
            parts = np.where(useful[:count], parts, np.nan)
            total = model.variances.sum()
            explained = (model.variances[:count] / total if total > 0 else np.zeros(count)).tolist()
            for place, deviation, row in zip(places, _deviations(rows, model), parts.tolist()):
                found[place] = {"n": model.n, "deviation": deviation, "parts": [None if x != x else x for x in row],
                                "explained": explained, "identity_error": model.error}
        return pa.array(found, pa.struct([("n", pa.int64()), ("deviation", pa.int64()), ("parts", pa.list_(pa.float64())),
                                          ("explained", pa.list_(pa.float64())), ("identity_error", pa.float64())]))

    white = F.arrow_udf(apply, "struct<n:long,deviation:long,parts:array<double>,explained:array<double>,identity_error:double>")
    return vectors.where(F.size("vector") > 0).withColumn("white", white("vector"))
