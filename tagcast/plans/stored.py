"""Jobs that also store what they compute: typed records, logs, config versions and served views.

``out_dir`` holds their tables; without it they are new ones under the checkpoint
folder. Tables are only appended to, and a second run on the same folder adds no
row. Views are written anew by each run, as partition ``run_at``; the newest is current.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.operators import configs as cfg
from tagcast.operators import monitor, records
from tagcast.plans import control as control_jobs
from tagcast.plans import monitoring
from tagcast.session import materialize, scratch_path, stage_table
from tagcast.sources.stores import ConfigStore, LogTable, ModelCatalog, formal_path_change
from tagcast.sources.tables import read_table

log = logging.getLogger(__name__)


def _root(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


def write_view(df: DataFrame, path: str) -> None:
    """Write a view as its newest partition; earlier ones stay."""
    df.write.parquet(f"{path}/run_at={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}")


def ingest_sensor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land typed records as a table, and those whose text time does not parse as another, unchanged."""
    typed, bad = records.ingest_sensor_records(read_table(spark, data_dir, "sensor_records"))
    landed, quarantine = stage_table(typed, "sensor-records"), stage_table(bad, "sensor-quarantine")
    log.info("%d records landed, %d in quarantine", landed.count(), quarantine.count())
    return landed


def land_control_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append logged control decisions to a table by date, each record once."""
    rows = materialize(monitoring.land_control_log(spark, data_dir))
    LogTable(f"{_root(spark, out_dir, 'logs')}/control_log").append(spark, rows)
    return rows


def land_performance_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append logged performance records to a table by date, each record once."""
    rows = materialize(monitoring.land_performance_log(spark, data_dir))
    LogTable(f"{_root(spark, out_dir, 'logs')}/performance_log").append(spark, rows)
    return rows


def _config_store(spark: SparkSession, data_dir: str, root: str) -> ConfigStore:
    store = ConfigStore(f"{root}/config_versions")
    store.append_new(spark, read_table(spark, data_dir, "controller_configs"))
    return store


def current_configs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append config versions that the store lacks, and write the current version of each controller as a view."""
    root = _root(spark, out_dir, "configs")
    current = _config_store(spark, data_dir, root).current(spark)
    write_view(current, f"{root}/current_configs")
    return current


def resolve_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective settings per controller; versions whose text does not parse are stored apart and counted in the log."""
    unparsed = stage_table(control_jobs.unparsed_configs(spark, data_dir), "unparsed-configs").count()
    if unparsed:
        log.warning("%d config versions do not parse and are left out", unparsed)
    return control_jobs.resolve_configs(spark, data_dir)


def register_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append registrations that the catalogue lacks, and write the newest version of each model as a view."""
    root = _root(spark, out_dir, "models")
    catalog = ModelCatalog(f"{root}/registrations")
    catalog.append_new(spark, read_table(spark, data_dir, "model_catalog"))
    served = monitor.served_models(catalog.entries(spark))
    write_view(served, f"{root}/served_models")
    return served


def _store_promotions(spark: SparkSession, data_dir: str, promoted: DataFrame, root: str) -> DataFrame:
    """Append a config version with the new formal model of each promoted instance, unless it is current already."""
    rows = materialize(promoted)
    store = _config_store(spark, data_dir, root)
    changes = formal_path_change(rows.where("promoted")).join(
        store.current(spark).select("instance_id", "config_json"), ["instance_id", "config_json"], "left_anti")
    store.append_changes(spark, changes, monitoring.AS_OF)
    return rows


def promote_shadow_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Promote each controller's shadow model to formal by a new config version."""
    return _store_promotions(spark, data_dir, control_jobs.promote_shadow_models(spark, data_dir), _root(spark, out_dir, "configs"))


def auto_switch_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Promote shadow models that have won long enough, where allowed, by a new config version."""
    return _store_promotions(spark, data_dir, monitoring.auto_switch_models(spark, data_dir), _root(spark, out_dir, "configs"))


def control_decisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decide every tick; append both logs, and write each controller's state as a view.

    State holds the last accepted move, the accepted count and the last accepted time.
    """
    root = _root(spark, out_dir, "control")
    decisions = materialize(control_jobs.control_decisions(spark, data_dir))
    control_jobs.log_decisions(spark, decisions, cfg.resolve_configs(read_table(spark, data_dir, "controller_configs")), root)
    state = decisions.where(F.col("accepted")).groupBy("instance_id").agg(
        F.max_by("mv_value", "timestamp").alias("last_mv"), F.count(F.lit(1)).alias("accepted_count"),
        F.max("timestamp").alias("last_ts"))
    write_view(state, f"{root}/state")
    return decisions
