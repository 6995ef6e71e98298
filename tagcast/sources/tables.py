"""Reading the stored tables of a data folder.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reads are
lazy; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagcast.session import apply_settings

TABLES = (
    "tag_history", "sensor_records", "legacy_records", "control_ticks",
    "controller_configs", "model_catalog", "control_log", "performance_log",
    "predict_requests",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one stored table.

    Stored and text times are UTC, so the session's SQL settings the
    operators rely on (UTC session time, adaptive execution) are applied
    first.
    """
    apply_settings(spark)
    return spark.read.parquet(table_path(data_dir, name))
