"""Feature jobs: the adaptive and fixed recipes, EWMA features and sequence windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagcast.operators import clean, delays, features, records, reshape, sequences
from tagcast.plans.cleaning import CLEAN_SENSOR_SERIES_SQL, INFER_SAMPLING_INTERVAL_SQL, clean_sensor_series, dedupe_readings
from tagcast.schemas import LEGACY_MEASUREMENTS, SENSOR_MEASUREMENTS
from tagcast.sources.tables import read_table

FIXED_INTERVAL_MIN = 30.0
SEQUENCE_TARGET = "outflow_cod"
SEQUENCE_HORIZON = 8


def sensor_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instance's inferred sampling interval in minutes."""
    return reshape.infer_interval(dedupe_readings(spark, data_dir))


def build_adaptive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adaptive recipe over each instance's cleaned series at its own interval."""
    recipe = features.adaptive_recipe(SENSOR_MEASUREMENTS)
    return features.build_features(clean_sensor_series(spark, data_dir), recipe,
                                   sensor_intervals(spark, data_dir))


def ewma_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted means of the inflow columns over each instance's whole series."""
    recipe = [f for f in features.adaptive_recipe(SENSOR_MEASUREMENTS) if f.kind == "ewma"]
    built = features.build_features(clean_sensor_series(spark, data_dir), recipe,
                                    sensor_intervals(spark, data_dir))
    return built.select("instance_id", "timestamp", *[f.name for f in recipe])


def legacy_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older records: first stored row per time, sigma clipping, then gap filling."""
    legacy = records.legacy_readings(read_table(spark, data_dir, "legacy_records"))
    clipped = clean.clip_sigma(legacy, LEGACY_MEASUREMENTS)
    return clean.fill_gaps(clipped, LEGACY_MEASUREMENTS)


def build_fixed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older fixed recipe with transport-delay lags over the older record."""
    recipe = features.fixed_recipe(FIXED_INTERVAL_MIN)
    return features.build_features(legacy_cleaned(spark, data_dir), recipe, FIXED_INTERVAL_MIN)


def build_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding windows of consecutive cleaned rows labelled by the value 8 rows later."""
    return sequences.build_sequences(clean_sensor_series(spark, data_dir), SENSOR_MEASUREMENTS,
                                     SEQUENCE_TARGET, SEQUENCE_HORIZON)


def find_transport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each plant's inflow takes to show in its outflow, up to 12 hours."""
    return delays.transport_delays(clean_sensor_series(spark, data_dir), sensor_intervals(spark, data_dir),
                                   "inflow_cod", "outflow_cod")


# --- the same result in DuckDB SQL, checked by the tests ------------------

FIND_TRANSPORT_DELAYS_SQL = f"""
WITH c AS (SELECT instance_id, inflow_cod, outflow_cod, row_number() OVER (PARTITION BY instance_id ORDER BY timestamp) AS pos
  FROM ({CLEAN_SENSOR_SERIES_SQL})),
k AS (SELECT instance_id, interval_min, unnest(range(0, round_even(720 / interval_min, 0)::BIGINT + 1)) AS k
  FROM ({INFER_SAMPLING_INTERVAL_SQL}) WHERE interval_min IS NOT NULL),
pairs AS (SELECT k.instance_id, k, a.inflow_cod AS x, b.outflow_cod AS y
  FROM k JOIN c b USING (instance_id) JOIN c a ON a.instance_id = k.instance_id AND a.pos = b.pos - k.k
  WHERE a.inflow_cod IS NOT NULL AND b.outflow_cod IS NOT NULL),
r AS (SELECT instance_id, k, count(*) AS n,
  CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation FROM pairs GROUP BY ALL)
SELECT instance_id, k::INTEGER AS delay_rows, k * interval_min AS delay_min, coalesce(n, 0) AS n_pairs, correlation,
  correlation IS NOT NULL AND row_number() OVER (PARTITION BY instance_id ORDER BY correlation DESC NULLS LAST, k) = 1 AS best
FROM k LEFT JOIN r USING (instance_id, k)
"""
