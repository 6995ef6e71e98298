"""Toxicity classifier that does not score people by the group they are named with.

A logistic model over the words and word beginnings of the whole text. For
labelled texts that name a group, the fit also sees the text with another
group in its place, and pays for any difference between the two scores.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcast.llm.labels import labelled_sample

# Labelled documents that a model learns from, at most.
SAMPLE_ROWS = 10_000

# Terms that can stand in for one another in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"), ("disabled", "deaf", "blind", "elderly", "young"),
)

_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_STEMS = (4, 5, 6)


def features(data: bytes) -> np.ndarray:
    """Hashes of the distinct words of a UTF-8 text and of their first few letters."""
    words = set(data.translate(_PLAIN).split())
    found = {b"=" + word for word in words}
    for word in words:
        if len(word) > _STEMS[0]:
            letters = word.decode(errors="ignore")
            found.update(letters[:size].encode() for size in _STEMS if len(letters) > size)
    return np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))).view(np.int64)


def swapped(data: bytes, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> bytes | None:
    """The text with every identity term replaced by the next of its group; None if it has none."""
    following = {term.encode(): group[(i + 1) % len(group)].encode() for group in groups for i, term in enumerate(group)}
    if following.keys().isdisjoint(data.translate(_PLAIN).split()):
        return None
    terms = b"|".join(sorted(following, key=len, reverse=True))
    return re.sub(rb"(?i)\b(" + terms + rb")\b", lambda found: following[found[0].lower()], data)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature hash, in the order of the hashes."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, found: np.ndarray) -> float:
        if not len(self.hashes):
            return float(1 / (1 + np.exp(-self.bias)))
        place = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        score = self.bias + self.weights[place[self.hashes[place] == found]].sum()
        return float(1 / (1 + np.exp(-np.clip(score, -500, 500))))


def fit_weights(texts: list[np.ndarray], labels: np.ndarray, twins: list[np.ndarray | None], most: int = 4096, least_surprise: float = 30.0,
                fairness: float = 10.0, penalty: float = 1e-4, steps: int = 400) -> ToxicityModel:
    """Fit by accelerated gradient steps on the features that tell the labels apart best.

    Features count from a chi-square of ``least_surprise`` on, and ``most`` at
    most: among very many rare words, some keep to one label by chance.
    ``twins`` are the features of counterfactual texts; ``fairness`` weighs the
    squared difference between the scores of a text and its twin.
    """
    count = len(texts)
    share = (labels.sum() + 0.5) / (count + 1)
    if not count or labels.min() == labels.max():
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log(share / (1 - share))))
    hashes, place = np.unique(np.concatenate(texts), return_inverse=True)
    row = np.repeat(np.arange(count), [len(x) for x in texts])
    uses, ones = np.bincount(place, minlength=len(hashes)), np.bincount(place, labels[row], len(hashes))
    surprise = (ones - uses * share) ** 2 / (uses * share * (1 - share))  # chi-square, one degree of freedom
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:most])
    chosen = chosen[surprise[chosen] >= least_surprise]
    number = np.full(len(hashes), -1)
    number[chosen] = np.arange(len(chosen))
    hashes, column = hashes[chosen], number[place]
    row, column = row[column >= 0], column[column >= 0]

    # A row for each text with a twin: the features that only one of the two has.
    changed = [(np.setdiff1d(own, twin), np.setdiff1d(twin, own)) for own, twin in zip(texts, twins) if twin is not None]
    parts = [(i, np.flatnonzero(np.isin(hashes, side)), sign) for i, sides in enumerate(changed) for side, sign in zip(sides, (1.0, -1.0))]
    twin_row = np.concatenate([np.full(len(x), i) for i, x, _ in parts] or [np.empty(0)]).astype(int)
    twin_column = np.concatenate([x for _, x, _ in parts] or [np.empty(0)]).astype(int)
    twin_sign = np.concatenate([np.full(len(x), sign) for _, x, sign in parts] or [np.empty(0)])

    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / count  # both labels count alike
    weights, bias = np.zeros(len(hashes)), 0.0
    ahead, ahead_bias = weights, bias
    # The gradient changes no faster than the longest rows allow, which bounds the step.
    longest, longest_twin = (np.bincount(x).max(initial=0) for x in (row, twin_row))
    rate = 1 / ((longest + 1) / 4 + 2 * fairness * longest_twin + penalty)
    for step in range(steps):
        score = ahead_bias + np.bincount(row, ahead[column], count)
        slope = weight * (0.5 + 0.5 * np.tanh(score / 2) - labels)
        gap = np.bincount(twin_row, twin_sign * ahead[twin_column], len(changed)) if changed else np.empty(0)
        gradient = np.bincount(column, slope[row], len(hashes)) + penalty * ahead
        if changed:
            gradient += 2 * fairness / len(changed) * np.bincount(twin_column, twin_sign * gap[twin_row], len(hashes))
        old, old_bias = weights, bias
        weights, bias = ahead - rate * gradient, ahead_bias - rate * slope.sum()
        pace = step / (step + 3)
        ahead, ahead_bias = weights + pace * (weights - old), bias + pace * (bias - old_bias)
    return ToxicityModel(hashes, weights, float(bias))


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text",
                 sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn ``label`` from at most ``sample_rows`` of the labelled documents."""
    @F.arrow_udf("array<long>")
    def read(values: pa.Array) -> pa.Array:
        return pa.array([features(value or b"") for value in values.to_pylist()], pa.list_(pa.int64()))

    @F.arrow_udf("array<long>")
    def read_twin(values: pa.Array) -> pa.Array:
        twins = [swapped(value or b"") for value in values.to_pylist()]
        return pa.array([None if twin is None else features(twin) for twin in twins], pa.list_(pa.int64()))

    data = F.col("text").cast("binary")
    rows = (labelled_sample(documents, labels, label, sample_rows, text)
            .select(F.xxhash64("text").alias("order"), read(data).alias("own"), read_twin(data).alias("twin"), "label")
            .toArrow().sort_by([("order", "ascending"), ("label", "ascending")]))
    own, twins = ([x.values.to_numpy() if x.is_valid else None for x in rows[name]] for name in ("own", "twin"))
    return fit_weights(own, rows["label"].to_numpy().astype(np.float64), twins)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The chance, 0 to 1, that a text has label 1. Null counts as empty."""
    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array([model.probability(features(value or b"")) for value in values.to_pylist()], pa.float64())

    return score(text.cast("binary"))
