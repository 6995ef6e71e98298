"""Jobs over controller configs, control ticks and the model catalogue:
config resolution, snapshot handling, tick features, candidate moves, control
decisions with and without a model, their log rows, history and status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.operators import configs as cfg
from tagcast.operators import control, records
from tagcast.operators.column_models import LinearResponseTrajectory, MeanOfInputsModel
from tagcast.session import materialize, scratch_path
from tagcast.sources.stores import LogTable
from tagcast.sources.tables import read_table

AS_OF = "2024-03-15 00:00:00"
# A control request reads the last day.
REQUEST_START = "2024-03-14 00:00:00"
LATEST_TAGS = ["bio2_end_do_meas", "inflow_rate2", "inflow_nh3", "bio2_mlss_meas"]
LATEST_DEFAULT = 0.0
REQUIRED_SNAPSHOT_KEYS = ["bio2_end_do_meas", "inflow_rate2"]


def resolved_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cfg.resolve_configs(read_table(spark, data_dir, "controller_configs"))


def resolve_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective settings per instance: newest non-null value per key, defaults for the rest."""
    return resolved_configs(spark, data_dir).select(*cfg.RESOLVED_COLUMNS)


def unparsed_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored config versions whose text is not a JSON object."""
    return cfg.unparsed_versions(read_table(spark, data_dir, "controller_configs"))


def current_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current stored version per instance: greatest updated_at, then config_id."""
    versions = read_table(spark, data_dir, "controller_configs")
    return current_versions(versions)


def current_versions(versions: DataFrame) -> DataFrame:
    newest = F.max(F.struct("updated_at", "config_id", "controller_name", "config_json"))
    return (versions.groupBy("instance_id").agg(newest.alias("_v"))
            .select("instance_id", F.col("_v.config_id").alias("config_id"),
                    F.col("_v.controller_name").alias("controller_name"),
                    F.col("_v.config_json").alias("config_json"),
                    F.col("_v.updated_at").alias("updated_at"), F.lit(True).alias("is_active")))


def attach_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every control tick with its instance's resolved settings and model paths."""
    ticks = read_table(spark, data_dir, "control_ticks")
    attached = cfg.attach_settings(ticks, resolved_configs(spark, data_dir))
    return attached.select("tick_id", "instance_id", "timestamp", "has_config", "controller_name",
                           "target_sp", "mpc_enabled", "use_shadow_model", "formal_model_path",
                           "shadow_model_path")


def bound_tick_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks with a map and their bound feature values and names, in binding order."""
    ticks = read_table(spark, data_dir, "control_ticks").where(F.col("tag_values").isNotNull())
    attached = cfg.attach_settings(ticks, resolved_configs(spark, data_dir))
    features, names = cfg.bound_features(F.col("tag_values"), F.col("feature_bindings"))
    return attached.select("tick_id", "instance_id", "timestamp", names.alias("feature_names"),
                           features.alias("features"))


def bind_tick_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each control tick's bound features: the values its bindings name, in binding order."""
    return bound_tick_features(spark, data_dir)


def normalize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete snapshots: a missing time becomes the as-of time, a missing map empty."""
    return records.complete_snapshots(read_table(spark, data_dir, "control_ticks"), AS_OF)


def _latest_snapshots(ticks: DataFrame) -> DataFrame:
    order = F.struct("timestamp", "tick_id")
    return (ticks.where(F.col("timestamp").isNotNull()).groupBy("instance_id")
            .agg(F.max(order).alias("_s"), F.max_by("tag_values", order).alias("tag_values"))
            .select("instance_id", F.col("_s.tick_id").alias("tick_id"),
                    F.col("_s.timestamp").alias("timestamp"), "tag_values"))


def latest_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen tags from each instance's newest snapshot, a default where absent."""
    latest = _latest_snapshots(read_table(spark, data_dir, "control_ticks"))
    rows = latest.withColumn("tag", F.explode(F.array(*[F.lit(t) for t in LATEST_TAGS])))
    present = F.coalesce(F.map_contains_key(F.col("tag_values"), F.col("tag")), F.lit(False))
    value = F.when(present, F.try_element_at(F.col("tag_values"), F.col("tag"))).otherwise(F.lit(LATEST_DEFAULT))
    return rows.select("instance_id", "tag", value.cast("double").alias("value"), present.alias("present"))


def validate_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instance, whether its latest snapshot carries every required key.

    A snapshot without a map passes. An instance that has no snapshot with a
    time fails and lacks every key. ``missing`` keeps the order of the keys.
    """
    ticks = read_table(spark, data_dir, "control_ticks")
    latest = _latest_snapshots(ticks).select("instance_id", "tick_id", "tag_values")
    required = F.array(*[F.lit(k) for k in REQUIRED_SNAPSHOT_KEYS])
    missing = (F.when(F.col("tick_id").isNull(), required)
               .when(F.col("tag_values").isNull(), F.array().cast("array<string>"))
               .otherwise(F.array_except(required, F.map_keys("tag_values"))))
    return (ticks.select("instance_id").distinct().join(latest, "instance_id", "left")
            .select("instance_id", (F.size(missing) == 0).alias("valid"), missing.alias("missing")))


def promoted_configs(resolved: DataFrame) -> DataFrame:
    """Shadow promoted to formal where a shadow exists; the shadow also stays."""
    has_shadow = F.col("shadow_model_path").isNotNull()
    return resolved.select(
        "instance_id", F.col("formal_model_path").alias("previous_formal_path"),
        F.when(has_shadow, F.col("shadow_model_path")).otherwise(F.col("formal_model_path")).alias(
            "formal_model_path"),
        "shadow_model_path", has_shadow.alias("promoted"))


def promote_shadow_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each controller's shadow model to formal, keeping it as shadow too."""
    return promoted_configs(resolved_configs(spark, data_dir))


# --- control decisions ------------------------------------------------------

def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "control_ticks")


def control_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide every tick in time order with the proportional rule (no model)."""
    return control.decide(_ticks(spark, data_dir), resolved_configs(spark, data_dir))


def _with_model_role(decidable: DataFrame, catalog: DataFrame) -> DataFrame:
    role = F.when(F.col("use_shadow_model"), F.lit("SHADOW")).otherwise(F.lit("FORMAL"))
    path = F.when(F.col("use_shadow_model"), F.col("shadow_model_path")).otherwise(F.col("formal_model_path"))
    known = catalog.select(F.col("model_path").alias("_known_path")).distinct()
    joined = (decidable.withColumn("_role", role).withColumn("_path", path)
              .join(known, F.col("_path") == F.col("_known_path"), "left"))
    return (joined.withColumn("model_role", F.when(F.col("_known_path").isNotNull(), F.col("_role")))
            .withColumn("model_path", F.col("_path")).drop("_role", "_path", "_known_path"))


def _decide_with_model(ticks: DataFrame, resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    decidable = _with_model_role(control.decision_ticks(ticks, resolved), catalog)
    searching = decidable.where(F.col("model_role").isNotNull())
    scored = LinearResponseTrajectory().transform(control.candidate_moves(searching))
    return control.fold_streamed(decidable, control.collect_candidates(scored))


def control_decisions_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide every tick with a 20-candidate model-predictive search where a model is present."""
    return _decide_with_model(_ticks(spark, data_dir), resolved_configs(spark, data_dir),
                              read_table(spark, data_dir, "model_catalog"))


def log_decisions(spark: SparkSession, decisions: DataFrame, resolved: DataFrame, log_dir: str) -> None:
    """Append accepted decisions to the control and performance logs; rows already there are skipped."""
    root = log_dir.rstrip("/")
    LogTable(f"{root}/control_log").append(spark, control.control_log_rows(decisions, resolved))
    LogTable(f"{root}/performance_log").append(spark, control.performance_rows(decisions, resolved))


def log_control_with_model(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Decide every tick with the model search, log the accepted decisions and return what was logged.

    Without ``log_dir`` the logs are new tables under the checkpoint folder. A second run on the same logs adds nothing.
    """
    resolved = resolved_configs(spark, data_dir)
    decisions = materialize(control_decisions_with_model(spark, data_dir))
    log_decisions(spark, decisions, resolved, log_dir or scratch_path(spark, "control-logs"))
    rows = control.performance_rows(decisions, resolved, ("mv_value", "control_status", "health_score", "mpc_enabled"))
    return (rows.withColumn("control_logged", F.coalesce("mpc_enabled", F.lit(False)))
            .drop("predict_time", "sample_count", "extra_info", "mpc_enabled"))


def control_now(spark: SparkSession, data_dir: str, start: str = REQUEST_START, end: str = AS_OF,
                log_dir: str | None = None) -> DataFrame:
    """One decision for every controller from the newest minute of its landed records, logged if accepted.

    Each is decided as the controller's first tick. A controller without a record in the range gets an ERROR row.
    """
    resolved = resolved_configs(spark, data_dir)
    typed, _ = records.ingest_sensor_records(read_table(spark, data_dir, "sensor_records"))
    ticks = records.newest_snapshots(typed, start, end).withColumn("tick_id", F.lit(0).cast("long"))
    decisions = materialize(_decide_with_model(ticks, resolved, read_table(spark, data_dir, "model_catalog")))
    log_decisions(spark, decisions.join(resolved.select("instance_id"), "instance_id", "left_semi"), resolved,
                  log_dir or scratch_path(spark, "control-logs"))
    found = resolved.select("instance_id", "controller_name").join(decisions.drop("tick_id", "controller_name"), "instance_id", "left")
    absent = {"mv_value": 0.0, "predicted_cv": 0.0, "control_status": "ERROR", "health_score": 0.0, "model_used": "ERROR",
              "accepted": False, "success": False}
    return found.select(
        "instance_id", "timestamp", "controller_name", "cv_value",
        *(F.when(F.col("timestamp").isNull(), F.lit(value)).otherwise(F.col(name)).alias(name) for name, value in absent.items()))


def candidate_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 candidate moves and model inputs of every tick that needs a search."""
    decidable = control.decision_ticks(_ticks(spark, data_dir), resolved_configs(spark, data_dir))
    return control.candidate_moves(decidable).select("tick_id", "instance_id", "timestamp",
                                                     F.col("candidate").cast("int").alias("candidate"),
                                                     "mv", "features")


def control_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control-log rows of accepted decisions of controllers with control enabled."""
    resolved = resolved_configs(spark, data_dir)
    decisions = control.decide(_ticks(spark, data_dir), resolved)
    return control.control_log_rows(decisions, resolved)


def performance_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance rows of accepted decisions with the logged error formulas."""
    resolved = resolved_configs(spark, data_dir)
    decisions = control.decide(_ticks(spark, data_dir), resolved)
    return control.performance_rows(decisions, resolved)


def control_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each controller's newest 1,000 accepted moves."""
    return control.control_history(control_decisions(spark, data_dir))


def controller_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per controller: last accepted move, history size and which models it has."""
    resolved = resolved_configs(spark, data_dir)
    decisions = control.decide(_ticks(spark, data_dir), resolved)
    newest = (decisions.where(F.col("accepted")).groupBy("instance_id")
              .agg(F.max(F.struct("timestamp", "tick_id", "mv_value")).alias("_n"),
                   F.count(F.lit(1)).alias("_count")))
    known = read_table(spark, data_dir, "model_catalog").select("model_path").distinct()
    formal_known = known.select(F.col("model_path").alias("_fk"))
    shadow_known = known.select(F.col("model_path").alias("_sk"))
    out = (resolved.join(newest, "instance_id", "left")
           .join(formal_known, F.col("formal_model_path") == F.col("_fk"), "left")
           .join(shadow_known, F.col("shadow_model_path") == F.col("_sk"), "left"))
    return out.select(
        "instance_id",
        F.coalesce(F.col("_n.mv_value"), F.col("target_sp")).alias("last_mv"),
        F.col("_n.timestamp").alias("last_accepted_at"),
        F.least(F.coalesce(F.col("_count"), F.lit(0)), F.lit(control.HISTORY_LIMIT)).cast("int").alias(
            "history_count"),
        "formal_model_path", "shadow_model_path",
        F.col("_fk").isNotNull().alias("formal_loaded"), F.col("_sk").isNotNull().alias("shadow_loaded"))


def score_formal_shadow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick's bound features with its instance's formal or shadow model."""
    ticks = read_table(spark, data_dir, "control_ticks").where(F.col("tag_values").isNotNull())
    attached = cfg.attach_settings(ticks, resolved_configs(spark, data_dir))
    features, _ = cfg.bound_features(F.col("tag_values"), F.col("feature_bindings"))
    rows = attached.withColumn("features", features)
    rows = _with_model_role(rows, read_table(spark, data_dir, "model_catalog"))
    role = F.when(F.col("use_shadow_model"), F.lit("SHADOW")).otherwise(F.lit("FORMAL"))
    scored = MeanOfInputsModel().transform(rows)
    present = F.col("model_role").isNotNull()
    return scored.select("tick_id", "instance_id", role.alias("model_role"), "model_path",
                         present.alias("model_present"),
                         F.when(present, F.col("prediction")).alias("prediction"))


# --- the same results in DuckDB SQL, checked by the tests -----------------

NORMALIZE_SNAPSHOTS_SQL = """
SELECT tick_id, instance_id, coalesce(timestamp, TIMESTAMPTZ '2024-03-15 00:00:00+00') AS timestamp,
  coalesce(tag_values, MAP {}::MAP(VARCHAR, DOUBLE)) AS tag_values
FROM control_ticks
"""

LATEST_TAG_VALUES_SQL = """
WITH latest AS (
  SELECT instance_id, arg_max_null(tag_values, (timestamp, tick_id)) AS m
  FROM control_ticks WHERE timestamp IS NOT NULL GROUP BY instance_id),
tags AS (SELECT unnest(['bio2_end_do_meas', 'inflow_rate2', 'inflow_nh3', 'bio2_mlss_meas']) AS tag)
SELECT instance_id, tag,
  CASE WHEN coalesce(list_contains(map_keys(m), tag), false) THEN m[tag] ELSE 0.0 END AS value,
  coalesce(list_contains(map_keys(m), tag), false) AS present
FROM latest, tags
"""

CURRENT_CONFIGS_SQL = """
SELECT instance_id, arg_max_null(config_id, (updated_at, config_id)) AS config_id,
  arg_max_null(controller_name, (updated_at, config_id)) AS controller_name,
  arg_max_null(config_json, (updated_at, config_id)) AS config_json,
  max(updated_at) AS updated_at, true AS is_active
FROM controller_configs GROUP BY instance_id
"""


# Resolved settings needed by the log queries: newest non-null value per key
# over config versions whose text is a JSON object.
RESOLVED_SETTINGS_SQL = """
WITH v AS (
  SELECT instance_id, config_id, updated_at,
    CASE WHEN json_valid(config_json) THEN config_json END AS valid_json
  FROM controller_configs),
o AS (SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS j FROM v),
k AS (
  SELECT instance_id, config_id, updated_at,
    json_extract_string(j, '$.controllerName') AS controller_name,
    json_extract_string(j, '$.instanceName') AS instance_name,
    TRY_CAST(json_extract_string(j, '$.targetSP') AS DOUBLE) AS target_sp,
    TRY_CAST(json_extract_string(j, '$.mpcEnabled') AS BOOLEAN) AS mpc_enabled,
    TRY_CAST(json_extract_string(j, '$.useShadowModel') AS BOOLEAN) AS use_shadow_model,
    json_extract_string(j, '$.formalModelPath') AS formal_model_path,
    json_extract_string(j, '$.shadowModelPath') AS shadow_model_path,
    CASE WHEN json_type(j, '$.healthThresholdConfig') = 'OBJECT'
      THEN json_extract(j, '$.healthThresholdConfig') END AS health
  FROM o WHERE j IS NOT NULL)
SELECT instance_id,
  coalesce(arg_max(controller_name, (updated_at, config_id)) FILTER (WHERE controller_name IS NOT NULL),
           'mpc-' || instance_id) AS controller_name,
  arg_max(instance_name, (updated_at, config_id)) FILTER (WHERE instance_name IS NOT NULL) AS instance_name,
  coalesce(arg_max(target_sp, (updated_at, config_id)) FILTER (WHERE target_sp IS NOT NULL), 50.0) AS target_sp,
  coalesce(arg_max(mpc_enabled, (updated_at, config_id)) FILTER (WHERE mpc_enabled IS NOT NULL), true)
    AS mpc_enabled,
  coalesce(arg_max(use_shadow_model, (updated_at, config_id)) FILTER (WHERE use_shadow_model IS NOT NULL), false)
    AS use_shadow_model,
  arg_max(formal_model_path, (updated_at, config_id)) FILTER (WHERE formal_model_path IS NOT NULL)
    AS formal_model_path,
  arg_max(shadow_model_path, (updated_at, config_id)) FILTER (WHERE shadow_model_path IS NOT NULL)
    AS shadow_model_path,
  coalesce(TRY_CAST(json_extract_string(arg_max(health, (updated_at, config_id)) FILTER (WHERE health IS NOT NULL),
    '$.goodThreshold') AS DOUBLE), 0.9) AS good_threshold,
  coalesce(TRY_CAST(json_extract_string(arg_max(health, (updated_at, config_id)) FILTER (WHERE health IS NOT NULL),
    '$.normalThreshold') AS DOUBLE), 0.7) AS normal_threshold
FROM k GROUP BY instance_id
"""

ATTACH_CONFIGS_SQL = """
WITH r AS (""" + RESOLVED_SETTINGS_SQL + """)SELECT t.tick_id, t.instance_id, t.timestamp, r.instance_id IS NOT NULL AS has_config,
  coalesce(r.controller_name, 'mpc-' || t.instance_id) AS controller_name,
  coalesce(r.target_sp, 50.0) AS target_sp, coalesce(r.mpc_enabled, true) AS mpc_enabled,
  coalesce(r.use_shadow_model, false) AS use_shadow_model, r.formal_model_path, r.shadow_model_path
FROM control_ticks t LEFT JOIN r USING (instance_id)
"""


def _control_decisions_sql() -> str:
    def num(key: str, default: float) -> str:
        return f"TRY_CAST(json_extract_string(j, '$.{key}') AS DOUBLE) AS {key}"

    keys = {"targetSP": 50.0, "deadbandLower": 49.5, "deadbandUpper": 50.5, "safetyLower": 45.0,
            "safetyUpper": 55.0, "mvPhysicalLower": 0.0, "mvPhysicalUpper": 100.0, "mvMaxChange": 10.0}
    extracted = ",\n    ".join(num(k, v) for k, v in keys.items())
    newest = ",\n  ".join(
        f"coalesce(arg_max({k}, (updated_at, config_id)) FILTER (WHERE {k} IS NOT NULL), {v!r}) AS {k}"
        for k, v in keys.items())
    binding_type = ('[{"type":"VARCHAR","featureName":"VARCHAR","physicalTag":"VARCHAR",'
                    '"tagName":"VARCHAR"}]')
    last = "f.last_after"
    step = ("CASE WHEN 2 * (y.sp - y.cv) < -y.m THEN -y.m WHEN 2 * (y.sp - y.cv) > y.m THEN y.m "
            "ELSE 2 * (y.sp - y.cv) END")
    raw = f"({last} + {step})"
    ranged = f"(CASE WHEN {raw} < y.lo THEN y.lo WHEN {raw} > y.hi THEN y.hi ELSE {raw} END)"
    move = (f"(CASE WHEN {ranged} < {last} - y.m THEN {last} - y.m WHEN {ranged} > {last} + y.m "
            f"THEN {last} + y.m ELSE {ranged} END)")
    return f"""
WITH RECURSIVE
v AS (SELECT instance_id, config_id, updated_at,
        CASE WHEN json_valid(config_json) THEN config_json END AS valid_json FROM controller_configs),
o AS (SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS j FROM v),
k AS (SELECT instance_id, config_id, updated_at,
    json_extract_string(j, '$.controllerName') AS controllerName,
    {extracted},
    CASE WHEN json_type(j, '$.featureBindings') = 'ARRAY' THEN json_extract(j, '$.featureBindings') END
      AS featureBindings
  FROM o WHERE j IS NOT NULL),
s AS (SELECT instance_id,
  arg_max(controllerName, (updated_at, config_id)) FILTER (WHERE controllerName IS NOT NULL) AS controllerName,
  {newest},
  from_json(arg_max(featureBindings, (updated_at, config_id)) FILTER (WHERE featureBindings IS NOT NULL),
    '{binding_type}') AS bindings
  FROM k GROUP BY instance_id),
t AS (SELECT * FROM control_ticks WHERE timestamp IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY instance_id, timestamp ORDER BY tick_id) = 1),
x AS (SELECT t.tick_id, t.instance_id, t.timestamp, t.tag_values AS mp,
    coalesce(s.controllerName, 'mpc-' || t.instance_id) AS controller_name,
    coalesce(s.targetSP, 50.0) AS sp, coalesce(s.deadbandLower, 49.5) AS dlo,
    coalesce(s.deadbandUpper, 50.5) AS dhi, coalesce(s.safetyLower, 45.0) AS slo,
    coalesce(s.safetyUpper, 55.0) AS shi, coalesce(s.mvPhysicalLower, 0.0) AS lo,
    coalesce(s.mvPhysicalUpper, 100.0) AS hi, coalesce(s.mvMaxChange, 10.0) AS m,
    list_filter(coalesce(s.bindings, []), lambda b: b.type = 'CV' AND (
      coalesce(map_contains(t.tag_values, b.featureName), false)
      OR coalesce(map_contains(t.tag_values, b.physicalTag), false)
      OR coalesce(map_contains(t.tag_values, b.tagName), false))) AS cvb
  FROM t LEFT JOIN s USING (instance_id)),
y AS (SELECT *,
    len(cvb) > 0 AS found,
    CASE WHEN len(cvb) = 0 THEN sp
         WHEN coalesce(map_contains(mp, cvb[1].featureName), false) THEN mp[cvb[1].featureName]
         WHEN coalesce(map_contains(mp, cvb[1].physicalTag), false) THEN mp[cvb[1].physicalTag]
         ELSE mp[cvb[1].tagName] END AS cv,
    row_number() OVER (PARTITION BY instance_id ORDER BY timestamp, tick_id) AS rn
  FROM x),
f AS (
  SELECT instance_id, 0::BIGINT AS rn, NULL::BIGINT AS tick_id, NULL::TIMESTAMPTZ AS timestamp,
    NULL::VARCHAR AS controller_name, NULL::DOUBLE AS cv_value, NULL::DOUBLE AS mv_value,
    NULL::DOUBLE AS predicted_cv, NULL::VARCHAR AS control_status, NULL::DOUBLE AS health_score,
    NULL::VARCHAR AS model_used, NULL::BOOLEAN AS accepted, sp AS last_after
  FROM y WHERE rn = 1
  UNION ALL
  SELECT y.instance_id, y.rn, y.tick_id, y.timestamp, y.controller_name, y.cv,
    CASE WHEN y.cv IS NULL THEN 0.0 WHEN y.cv BETWEEN y.dlo AND y.dhi THEN {last} ELSE {move} END,
    CASE WHEN y.cv IS NULL THEN 0.0 ELSE y.cv END,
    CASE WHEN y.cv IS NULL THEN 'ERROR' WHEN y.cv BETWEEN y.dlo AND y.dhi THEN 'DEADBAND'
         WHEN NOT (y.cv BETWEEN y.slo AND y.shi) THEN 'ERROR'
         WHEN {move} >= 0.95 * y.hi OR {move} <= 1.05 * y.lo THEN 'SATURATED' ELSE 'NORMAL' END,
    CASE WHEN y.cv IS NULL OR y.cv BETWEEN y.dlo AND y.dhi OR NOT (y.cv BETWEEN y.slo AND y.shi) THEN 1.0
         WHEN y.shi - y.slo = 0 THEN 1.0
         ELSE greatest(0.0, 1.0 - abs(y.cv - y.sp) / (y.shi - y.slo)) END,
    CASE WHEN y.cv IS NULL THEN 'ERROR' WHEN y.cv BETWEEN y.dlo AND y.dhi THEN 'NONE' ELSE 'SIMPLIFIED' END,
    y.cv IS NOT NULL AND NOT (y.cv BETWEEN y.dlo AND y.dhi) AND y.cv BETWEEN y.slo AND y.shi,
    CASE WHEN y.cv IS NOT NULL AND NOT (y.cv BETWEEN y.dlo AND y.dhi) AND y.cv BETWEEN y.slo AND y.shi
         THEN {move} ELSE {last} END
  FROM f JOIN y ON y.instance_id = f.instance_id AND y.rn = f.rn + 1)
SELECT tick_id, instance_id, timestamp, controller_name, cv_value, mv_value, predicted_cv, control_status,
  health_score, model_used, accepted, control_status <> 'ERROR' AS success
FROM f WHERE rn > 0
"""


CONTROL_DECISIONS_SQL = _control_decisions_sql()

CONTROL_HISTORY_SQL = f"""
SELECT instance_id, rank::INTEGER AS rank, timestamp, cv_value, mv_value, predicted_cv, model_used FROM (
  SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY timestamp DESC, tick_id DESC) AS rank
  FROM ({CONTROL_DECISIONS_SQL}) d WHERE accepted) h WHERE rank <= 1000
"""
