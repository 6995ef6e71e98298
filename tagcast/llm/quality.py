"""Quality classifier: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcast.llm.boosting import BoostedTrees, fit_boosted_trees
from tagcast.llm.labels import labelled_sample

# Labelled documents that a model learns from, at most.
SAMPLE_ROWS = 20_000

_MARKS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])
_DIGITS, _UPPER, _LOWER = (np.arange(ord(a), ord(b) + 1) for a, b in ("09", "AZ", "az"))


def statistics(data: bytes) -> list[float]:
    """Length, word, line and character statistics of one UTF-8 text; zeros for an empty one."""
    seen = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    words, lines = data.lower().split(), data.split(b"\n")
    count, size = max(1, len(words)), max(1, len(data))
    uses = Counter(words)
    return [
        np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(lines)), len(words) / len(lines),
        len(uses) / count, len(uses) / count ** 0.8, max(uses.values(), default=0) / count,
        len(set(lines)) / len(lines), sum(map(len, words)) / count, sum(map(len, uses)) / max(1, len(uses)),
        sum(line[-1:] in b".!?" for line in lines if line) / len(lines),
        seen[_DIGITS].sum() / size, seen[_UPPER].sum() / size, seen[_LOWER].sum() / size, seen[128:].sum() / size,
        *(seen[_MARKS] / count),
    ]


def _table(values: pa.Array) -> np.ndarray:
    return np.array([statistics(value.as_buffer().to_pybytes() if value.is_valid else b"") for value in values], dtype=np.float64)


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Learn ``label`` from at most ``sample_rows`` of the labelled documents."""
    @F.arrow_udf("array<double>")
    def measured(values: pa.Array) -> pa.Array:
        return pa.array(list(_table(values)), pa.list_(pa.float64()))

    sample = labelled_sample(documents, labels, label, sample_rows, text)
    rows = sample.select(measured(F.col("text").cast("binary")).alias("x"), "label").toPandas()
    table = np.stack(rows["x"]) if len(rows) else np.empty((0, len(statistics(b""))))
    order = np.lexsort((rows["label"], *table.T))  # the same model whatever order the rows arrive in
    return fit_boosted_trees(table[order], rows["label"].to_numpy(dtype=np.float64)[order])


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """The chance, 0 to 1, that a text has label 1. Null counts as empty."""
    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(model.probability(_table(values)) if len(values) else [], pa.float64())

    return score(text.cast("binary"))
