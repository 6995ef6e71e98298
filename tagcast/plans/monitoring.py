"""Jobs over the control and performance logs, configs and the model catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.operators import configs as cfg
from tagcast.operators import monitor
from tagcast.plans.control import RESOLVED_SETTINGS_SQL, promoted_configs
from tagcast.sources.tables import read_table

AS_OF = "2024-03-15 00:00:00"
STATS_DAYS = 7
RECENT_LIMIT = 100


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return cfg.resolve_configs(read_table(spark, data_dir, "controller_configs"))


def land_control_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged control decisions, each record once although logged twice."""
    return monitor.land_control_log(read_table(spark, data_dir, "control_log"))


def land_performance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged performance records, each once, with the write defaults."""
    return monitor.land_performance_log(read_table(spark, data_dir, "performance_log"))


def recent_control_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instance's newest 100 control-log rows with extra information decoded."""
    return monitor.recent_control_records(read_table(spark, data_dir, "control_log"), RECENT_LIMIT)


def performance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model performance per instance and role over the seven days before the as-of time."""
    instances = read_table(spark, data_dir, "controller_configs").select("instance_id").distinct()
    roles = instances.select("instance_id", F.explode(F.array(F.lit("FORMAL"), F.lit("SHADOW"))).alias(
        "model_type"))
    since = F.lit(AS_OF).cast("timestamp") - F.make_dt_interval(days=F.lit(STATS_DAYS))
    return monitor.performance_stats(read_table(spark, data_dir, "performance_log"), roles, since)


def prediction_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """True regression metrics of logged predictions against logged actual values."""
    log = read_table(spark, data_dir, "performance_log").where(
        F.col("predicted_value").isNotNull() & F.col("actual_value").isNotNull())
    return monitor.regression_metrics(log, ["instance_id", "model_type"], "predicted_value", "actual_value")


def model_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of per-target metrics per registered model version."""
    return monitor.model_metric_summary(read_table(spark, data_dir, "model_catalog"))


def register_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served catalogue: newest version per model name with summary metrics."""
    return monitor.served_models(read_table(spark, data_dir, "model_catalog"))


def health_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged health score graded GOOD, NORMAL, POOR or NONE."""
    return monitor.health_levels(read_table(spark, data_dir, "control_log"), _resolved(spark, data_dir))


def retrain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive FORMAL records breaching the configured retraining condition."""
    return monitor.retrain_alerts(read_table(spark, data_dir, "performance_log"), _resolved(spark, data_dir))


def shadow_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-by-period judgement of shadow models against formal models."""
    judged = monitor.shadow_promotions(read_table(spark, data_dir, "performance_log"),
                                       _resolved(spark, data_dir))
    return judged.drop("switch_period_s")


def auto_switch_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote shadow models where the controller allows it and the shadow has won long enough."""
    resolved = _resolved(spark, data_dir)
    judged = monitor.shadow_promotions(read_table(spark, data_dir, "performance_log"), resolved)
    first_promote = judged.where(F.col("promote")).groupBy("instance_id").agg(
        F.min(F.col("period_start") + F.make_dt_interval(secs=F.col("switch_period_s"))).alias("_at"))
    allowed = resolved.where(F.col("auto_switch_to_formal"))
    promoted = promoted_configs(allowed).select(
        "instance_id", F.col("formal_model_path").alias("_pf"), F.col("shadow_model_path").alias("_ps"))
    joined = (allowed.select("instance_id", "formal_model_path", "shadow_model_path")
              .join(first_promote, "instance_id", "left").join(promoted, "instance_id", "left"))
    is_promoted = F.col("_at").isNotNull() & F.col("shadow_model_path").isNotNull()
    return joined.select(
        "instance_id", is_promoted.alias("promoted"), F.when(is_promoted, F.col("_at")).alias("promoted_at"),
        F.when(is_promoted, F.col("_pf")).otherwise(F.col("formal_model_path")).alias("formal_model_path"),
        F.when(is_promoted, F.col("_ps")).otherwise(F.col("shadow_model_path")).alias("shadow_model_path"))


def monitor_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest health level, error, prediction, move and target per configured instance."""
    return monitor.monitor_instances(read_table(spark, data_dir, "control_log"),
                                     read_table(spark, data_dir, "performance_log"),
                                     _resolved(spark, data_dir))


# --- the same results in DuckDB SQL, checked by the tests -----------------

RECENT_CONTROL_RECORDS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY timestamp DESC, mv_value, predicted_cv,
    cv_actual) AS rank,
    CASE WHEN json_valid(extra_info) THEN extra_info END AS valid_json
  FROM control_log),
j AS (SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS obj FROM r WHERE rank <= 100)
SELECT instance_id, rank::INTEGER AS rank, timestamp, mv_value, cv_target, cv_actual, predicted_cv,
  control_status, health_score, model_used,
  TRY_CAST(json_extract(obj, '$.prediction_horizon') AS INTEGER) AS prediction_horizon,
  TRY_CAST(json_extract(obj, '$.control_horizon') AS INTEGER) AS control_horizon,
  json_extract_string(obj, '$.prediction_time') AS prediction_time
FROM j
"""

PERFORMANCE_STATS_SQL = """
WITH keys AS (SELECT DISTINCT c.instance_id, t.model_type FROM controller_configs c,
  (VALUES ('FORMAL'), ('SHADOW')) t(model_type)),
s AS (SELECT instance_id, model_type, avg(rmse) AS avg_rmse, avg(mae) AS avg_mae, avg(r2) AS avg_r2,
  count(*) AS sample_count, min(timestamp) AS first_record, max(timestamp) AS last_record
  FROM performance_log WHERE timestamp >= TIMESTAMPTZ '2024-03-08 00:00:00+00'
  GROUP BY instance_id, model_type)
SELECT k.instance_id, k.model_type, s.avg_rmse, s.avg_mae, s.avg_r2,
  coalesce(s.sample_count, 0)::BIGINT AS sample_count, s.first_record, s.last_record
FROM keys k LEFT JOIN s USING (instance_id, model_type)
"""

PREDICTION_ERROR_METRICS_SQL = """
SELECT instance_id, model_type, count(*) AS n,
  sqrt(avg((predicted_value - actual_value) ^ 2)) AS rmse,
  avg(abs(predicted_value - actual_value)) AS mae,
  CASE WHEN min(actual_value) = max(actual_value)
       THEN CASE WHEN max(abs(predicted_value - actual_value)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((predicted_value - actual_value) ^ 2) / (var_pop(actual_value) * count(*)) END AS r2
FROM performance_log WHERE predicted_value IS NOT NULL AND actual_value IS NOT NULL
GROUP BY instance_id, model_type
"""

MODEL_METRIC_SUMMARY_SQL = """
SELECT model_name, version, count(*) AS n_targets, avg(coalesce(rmse, 0)) AS rmse,
  avg(coalesce(mae, 0)) AS mae, avg(coalesce(r2, 0)) AS r2
FROM model_catalog GROUP BY model_name, version
"""

LAND_CONTROL_LOG_SQL = """
WITH o AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY instance_id, controller_name, mv_value, cv_target, cv_actual,
    predicted_cv, control_status, health_score, model_used, mpc_enabled, extra_info ORDER BY timestamp) AS prev
  FROM control_log)
SELECT instance_id, controller_name, timestamp, mv_value, cv_target, cv_actual, predicted_cv, control_status,
  health_score, model_used, mpc_enabled, nullif(extra_info, '') AS extra_info
FROM o WHERE prev IS NULL OR epoch_us(timestamp) - epoch_us(prev) >= 1000
"""

LAND_PERFORMANCE_LOG_SQL = """
WITH o AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY instance_id, model_type, model_path, rmse, mae, r2,
    predicted_value, actual_value, prediction_error, predict_time, sample_count, extra_info
    ORDER BY timestamp) AS prev
  FROM performance_log)
SELECT instance_id, timestamp, model_type, model_path, rmse, mae, r2, predicted_value, actual_value,
  prediction_error, predict_time, coalesce(sample_count, 1)::INTEGER AS sample_count,
  nullif(extra_info, '') AS extra_info
FROM o WHERE prev IS NULL OR epoch_us(timestamp) - epoch_us(prev) >= 1000
"""


HEALTH_LEVELS_SQL = f"""
WITH r AS ({RESOLVED_SETTINGS_SQL})
SELECT l.instance_id, l.timestamp, l.health_score,
  CASE WHEN l.health_score IS NULL THEN 'NONE'
       WHEN l.health_score >= coalesce(r.good_threshold, 0.9) THEN 'GOOD'
       WHEN l.health_score >= coalesce(r.normal_threshold, 0.7) THEN 'NORMAL'
       ELSE 'POOR' END AS health_level
FROM control_log l LEFT JOIN r USING (instance_id)
"""

MONITOR_INSTANCES_SQL = f"""
WITH r AS ({RESOLVED_SETTINGS_SQL}),
c AS (SELECT instance_id, arg_max(mv_value, (timestamp, mv_value)) AS mv_value,
        arg_max(cv_target, (timestamp, mv_value)) AS cv_value,
        arg_max_null(health_score, (timestamp, mv_value)) AS health_score
      FROM control_log GROUP BY instance_id),
p AS (SELECT instance_id, arg_max_null(rmse, (timestamp, predict_time)) AS rmse,
        arg_max_null(predicted_value, (timestamp, predict_time)) AS predicted_value,
        arg_max_null(predict_time, (timestamp, predict_time)) AS predict_time
      FROM performance_log GROUP BY instance_id)
SELECT r.instance_id, r.instance_name,
  CASE WHEN c.health_score IS NULL THEN 'NONE'
       WHEN c.health_score >= r.good_threshold THEN 'GOOD'
       WHEN c.health_score >= r.normal_threshold THEN 'NORMAL'
       ELSE 'POOR' END AS health_level,
  p.rmse, p.predicted_value, p.predict_time, c.mv_value, c.cv_value
FROM r LEFT JOIN c USING (instance_id) LEFT JOIN p USING (instance_id)
"""

REGISTER_MODELS_SQL = """
WITH newest AS (SELECT model_name, max(version) AS version FROM model_catalog GROUP BY model_name),
rows AS (SELECT m.* FROM model_catalog m JOIN newest USING (model_name, version))
SELECT model_name, version,
  arg_max(model_path, (registered_at, model_id)) AS model_path,
  CASE WHEN lower(trim(arg_max(family, (registered_at, model_id)))) = 'lightboost' THEN 'lightgbm'
       ELSE lower(trim(arg_max(family, (registered_at, model_id)))) END AS family,
  list_sort(list_distinct(list(target))) AS targets,
  max(registered_at) AS registered_at,
  avg(coalesce(rmse, 0)) AS rmse, avg(coalesce(mae, 0)) AS mae, avg(coalesce(r2, 0)) AS r2
FROM rows GROUP BY model_name, version
"""

SHADOW_PROMOTIONS_SQL = """
WITH v AS (SELECT instance_id, config_id, updated_at,
             CASE WHEN json_valid(config_json) THEN config_json END AS valid_json FROM controller_configs),
o AS (SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS j FROM v),
k AS (SELECT instance_id, config_id, updated_at,
        CASE WHEN json_type(j, '$.autoSwitchConfig') = 'OBJECT' THEN json_extract(j, '$.autoSwitchConfig') END AS sw
      FROM o WHERE j IS NOT NULL),
s AS (SELECT instance_id, arg_max(sw, (updated_at, config_id)) FILTER (WHERE sw IS NOT NULL) AS sw
      FROM k GROUP BY instance_id),
c AS (SELECT instance_id,
        trunc(TRY_CAST(json_extract_string(sw, '$.observationPeriod') AS DOUBLE))::BIGINT AS period_s,
        trunc(TRY_CAST(json_extract_string(sw, '$.minValidSamples') AS DOUBLE))::INTEGER AS min_n,
        TRY_CAST(json_extract_string(sw, '$.rmseImprovementThreshold') AS DOUBLE) AS min_gain,
        trunc(TRY_CAST(json_extract_string(sw, '$.consecutiveSatisfyCount') AS DOUBLE))::INTEGER AS need
      FROM s WHERE sw IS NOT NULL),
r AS (SELECT l.instance_id, l.model_type, l.rmse, c.*,
        floor(epoch_us(l.timestamp) / (c.period_s * 1000000))::BIGINT AS period
      FROM performance_log l JOIN c USING (instance_id)
      WHERE c.period_s > 0 AND l.model_type IN ('FORMAL', 'SHADOW') AND l.rmse IS NOT NULL),
p AS (SELECT instance_id, period, any_value(period_s) AS period_s, any_value(min_n) AS min_n,
        any_value(min_gain) AS min_gain, any_value(need) AS need,
        count(*) FILTER (WHERE model_type = 'FORMAL') AS formal_n,
        count(*) FILTER (WHERE model_type = 'SHADOW') AS shadow_n,
        avg(rmse) FILTER (WHERE model_type = 'FORMAL') AS formal_rmse,
        avg(rmse) FILTER (WHERE model_type = 'SHADOW') AS shadow_rmse
      FROM r GROUP BY instance_id, period),
g AS (SELECT *, CASE WHEN formal_rmse > 0 THEN (formal_rmse - shadow_rmse) / formal_rmse END AS gain FROM p),
q AS (SELECT *, coalesce(formal_n >= min_n AND shadow_n >= min_n AND gain >= min_gain, false) AS satisfied FROM g),
b AS (SELECT *, CASE WHEN NOT satisfied
            OR lag(period) OVER w IS NULL OR period - lag(period) OVER w <> 1
            OR NOT lag(satisfied) OVER w THEN 1 ELSE 0 END AS brk
      FROM q WINDOW w AS (PARTITION BY instance_id ORDER BY period)),
e AS (SELECT *, sum(brk) OVER (PARTITION BY instance_id ORDER BY period
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg FROM b)
SELECT instance_id, to_timestamp(period * period_s) AS period_start, formal_n::BIGINT AS formal_n,
  shadow_n::BIGINT AS shadow_n, formal_rmse, shadow_rmse, gain, satisfied,
  (CASE WHEN satisfied THEN row_number() OVER (PARTITION BY instance_id, seg ORDER BY period) ELSE 0 END)::INTEGER
    AS run_length,
  (CASE WHEN satisfied THEN row_number() OVER (PARTITION BY instance_id, seg ORDER BY period) ELSE 0 END) >= need
    AS promote
FROM e
"""
