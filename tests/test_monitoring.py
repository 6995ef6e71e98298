"""Monitoring and control-table jobs against the same results stated in DuckDB SQL."""

from __future__ import annotations

import pytest

from tagcast.plans import control, monitoring
from tests.conftest import assert_frames_match

CASES = [
    ("recent_control_records", monitoring.recent_control_records, monitoring.RECENT_CONTROL_RECORDS_SQL,
     ["instance_id", "rank"]),
    ("performance_stats", monitoring.performance_stats, monitoring.PERFORMANCE_STATS_SQL,
     ["instance_id", "model_type"]),
    ("prediction_error_metrics", monitoring.prediction_error_metrics, monitoring.PREDICTION_ERROR_METRICS_SQL,
     ["instance_id", "model_type"]),
    ("model_metric_summary", monitoring.model_metric_summary, monitoring.MODEL_METRIC_SUMMARY_SQL,
     ["model_name", "version"]),
    ("land_control_log", monitoring.land_control_log, monitoring.LAND_CONTROL_LOG_SQL,
     ["instance_id", "timestamp", "mv_value", "model_used", "extra_info"]),
    ("land_performance_log", monitoring.land_performance_log, monitoring.LAND_PERFORMANCE_LOG_SQL,
     ["instance_id", "timestamp", "model_type", "predicted_value", "rmse", "sample_count"]),
    ("latest_tag_values", control.latest_tag_values, control.LATEST_TAG_VALUES_SQL, ["instance_id", "tag"]),
    ("current_configs", control.current_configs, control.CURRENT_CONFIGS_SQL, ["instance_id"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck, sf_dir, name, job, sql, keys):
    actual = job(spark, sf_dir).toPandas()
    expected = duck.sql(sql).df()
    assert_frames_match(actual, expected, keys, rel=1e-9, abs_tol=1e-9)


MORE = [
    ("health_levels", monitoring.health_levels, monitoring.HEALTH_LEVELS_SQL,
     ["instance_id", "timestamp", "health_score"]),
    ("monitor_instances", monitoring.monitor_instances, monitoring.MONITOR_INSTANCES_SQL, ["instance_id"]),
    ("register_models", monitoring.register_models, monitoring.REGISTER_MODELS_SQL, ["model_name"]),
    ("attach_configs", control.attach_configs, control.ATTACH_CONFIGS_SQL, ["tick_id"]),
]


@pytest.mark.parametrize("name,job,sql,keys", MORE, ids=[c[0] for c in MORE])
def test_more_jobs_match_sql(spark, duck, sf_dir, name, job, sql, keys):
    actual = job(spark, sf_dir).toPandas()
    expected = duck.sql(sql).df()
    if name == "register_models":
        actual["targets"] = actual["targets"].map(list)
        expected["targets"] = expected["targets"].map(list)
    assert_frames_match(actual, expected, keys, rel=1e-9, abs_tol=1e-9)


def test_retrain_alert_runs(spark):
    import datetime as dt
    import json
    base = dt.datetime(2024, 3, 1)
    configs = spark.createDataFrame(
        [(1, "p1", None, json.dumps({"autoRetrainCondition": {"metricType": "RMSE", "operator": ">",
                                                               "threshold": 1.0, "consecutiveCount": 3}}),
          base, base, True)],
        "config_id bigint, instance_id string, controller_name string, config_json string, "
        "created_at timestamp, updated_at timestamp, is_active boolean")
    from tagcast.operators import configs as cfg
    from tagcast.operators import monitor
    # Made-up log rows: runs of breaching RMSE separated by calm rows, spread over several hours.
    values = [2.0, 2.0, 2.0, 2.0, 0.5, 2.0, 2.0, 0.5, 3.0, 3.0, 3.0, None, 3.0]
    rows = [("p1", base + dt.timedelta(minutes=50 * i), "FORMAL", None, v, 0.0, 0.0, 1.0, 1.0, 0.0,
             base + dt.timedelta(minutes=50 * i), 1, "{}") for i, v in enumerate(values)]
    from tagcast.schemas import PERFORMANCE_LOG_SCHEMA
    log = spark.createDataFrame(rows, PERFORMANCE_LOG_SCHEMA)
    got = monitor.retrain_alerts(log, cfg.resolve_configs(configs)).orderBy("run_start").collect()
    assert [(r.run_length, r.alert_at) for r in got] == [(4, base + dt.timedelta(minutes=100)),
                                                        (3, base + dt.timedelta(minutes=500))]


def test_shadow_promotions_match_sql(spark, duck, sf_dir):
    actual = monitoring.shadow_promotions(spark, sf_dir).toPandas()
    expected = duck.sql(monitoring.SHADOW_PROMOTIONS_SQL).df()
    assert len(actual) > 0
    assert_frames_match(actual, expected, ["instance_id", "period_start"], rel=1e-9, abs_tol=1e-9)
