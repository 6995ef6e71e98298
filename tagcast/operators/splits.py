"""Chronological splits and expanding time-series folds over positioned rows.

Both work on the ``_pos`` / ``_n`` columns of
:func:`tagcast.operators.series.with_positions`, so no extra shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcast.operators.series import COUNT, POS

TRAIN_SHARE = 0.7
VALIDATE_SHARE = 0.15


def chronological_split(positioned: DataFrame, train: float = TRAIN_SHARE,
                        validate: float = VALIDATE_SHARE) -> DataFrame:
    """Label rows 'train', 'validate' or 'test' by position.

    The first ``floor(train*n)`` rows train, the next ``floor(validate*n)``
    validate, the rest test. Shares are double literals, so n = 90 gives
    62, 13 and 15 rows.
    """
    n = F.col(COUNT).cast("double")
    n_train = F.floor(F.lit(float(train)) * n)
    n_validate = F.floor(F.lit(float(validate)) * n)
    pos = F.col(POS)
    label = (F.when(pos < n_train, F.lit("train"))
             .when(pos < n_train + n_validate, F.lit("validate"))
             .otherwise(F.lit("test")))
    return positioned.withColumn("split", label)


def fold_roles(n_splits: int = 3) -> Column:
    """The role of a positioned row (0-based ``_pos`` of ``_n`` rows) in each expanding fold: train, test or null.

    With ``m = n // (n_splits + 1)``, fold k tests the ``m`` rows starting at
    ``n - (n_splits - k) * m`` and trains on every row before them.
    """
    m = F.floor(F.col(COUNT) / F.lit(n_splits + 1))

    def role(fold: Column) -> Column:
        test_start = F.col(COUNT) - (F.lit(n_splits) - fold) * m
        return F.when(m > 0, F.when(F.col(POS) < test_start, F.lit("train")).when(F.col(POS) < test_start + m, F.lit("test")))

    return F.transform(F.sequence(F.lit(0), F.lit(n_splits - 1)), role)


def time_series_folds(positioned: DataFrame, n_splits: int = 3) -> DataFrame:
    """Positioned rows once for each fold that they take part in, with ``fold`` and ``role``."""
    return positioned.select("*", F.posexplode(fold_roles(n_splits)).alias("fold", "role")).where(F.col("role").isNotNull())
