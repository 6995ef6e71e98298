"""Controller configuration: versioned JSON configs resolved to typed settings.

The config store keeps every saved version. A controller's effective
settings take each top-level key from the newest version that holds it
(non-null); keys never set take the defaults below. The result has one row
per instance, so joining it to ticks is a small-side join that adaptive
execution broadcasts after measuring it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, StringType, StructField,
                               StructType)

from tagcast.schemas import BINDING_TYPE

# Keys of a config version as stored (camelCase), with the JSON types read.
# Integer settings are read as numbers and cast after resolution.
CONFIG_JSON_SCHEMA = StructType([
    StructField("controllerName", StringType()),
    StructField("instanceName", StringType()),
    StructField("mpcEnabled", BooleanType()),
    StructField("useShadowModel", BooleanType()),
    StructField("autoSwitchToFormal", BooleanType()),
    StructField("samplingTime", DoubleType()),
    StructField("predictionHorizon", DoubleType()),
    StructField("controlHorizon", DoubleType()),
    StructField("targetSP", DoubleType()),
    StructField("deadbandLower", DoubleType()),
    StructField("deadbandUpper", DoubleType()),
    StructField("safetyLower", DoubleType()),
    StructField("safetyUpper", DoubleType()),
    StructField("mvPhysicalLower", DoubleType()),
    StructField("mvPhysicalUpper", DoubleType()),
    StructField("mvMinChange", DoubleType()),
    StructField("mvMaxChange", DoubleType()),
    StructField("cvTag", StringType()),
    StructField("mvTag", StringType()),
    StructField("formalModelPath", StringType()),
    StructField("shadowModelPath", StringType()),
    StructField("featureBindings", ArrayType(BINDING_TYPE)),
    StructField("healthThresholdConfig", StructType([
        StructField("goodThreshold", DoubleType()), StructField("normalThreshold", DoubleType())])),
    StructField("autoRetrainCondition", StructType([
        StructField("metricType", StringType()), StructField("operator", StringType()),
        StructField("threshold", DoubleType()), StructField("consecutiveCount", DoubleType())])),
    StructField("autoSwitchConfig", StructType([
        StructField("observationPeriod", DoubleType()), StructField("minValidSamples", DoubleType()),
        StructField("rmseImprovementThreshold", DoubleType()),
        StructField("consecutiveSatisfyCount", DoubleType())])),
])

# Controller defaults for keys no version sets.
DEFAULTS = {
    "mpc_enabled": True,
    "use_shadow_model": False,
    "auto_switch_to_formal": False,
    "sampling_time": 300.0,
    "prediction_horizon": 10,
    "control_horizon": 5,
    "target_sp": 50.0,
    "deadband_lower": 49.5,
    "deadband_upper": 50.5,
    "safety_lower": 45.0,
    "safety_upper": 55.0,
    "mv_physical_lower": 0.0,
    "mv_physical_upper": 100.0,
    "mv_min_change": 1.0,
    "mv_max_change": 10.0,
    "cv_tag": "",
    "mv_tag": "",
    "good_threshold": 0.9,
    "normal_threshold": 0.7,
}
CONTROLLER_NAME_PREFIX = "mpc-"

# Output column for each scalar key: (column, JSON key, cast type).
_SCALARS = [
    ("controller_name", "controllerName", "string"),
    ("instance_name", "instanceName", "string"),
    ("mpc_enabled", "mpcEnabled", "boolean"),
    ("use_shadow_model", "useShadowModel", "boolean"),
    ("auto_switch_to_formal", "autoSwitchToFormal", "boolean"),
    ("sampling_time", "samplingTime", "double"),
    ("prediction_horizon", "predictionHorizon", "int"),
    ("control_horizon", "controlHorizon", "int"),
    ("target_sp", "targetSP", "double"),
    ("deadband_lower", "deadbandLower", "double"),
    ("deadband_upper", "deadbandUpper", "double"),
    ("safety_lower", "safetyLower", "double"),
    ("safety_upper", "safetyUpper", "double"),
    ("mv_physical_lower", "mvPhysicalLower", "double"),
    ("mv_physical_upper", "mvPhysicalUpper", "double"),
    ("mv_min_change", "mvMinChange", "double"),
    ("mv_max_change", "mvMaxChange", "double"),
    ("cv_tag", "cvTag", "string"),
    ("mv_tag", "mvTag", "string"),
    ("formal_model_path", "formalModelPath", "string"),
    ("shadow_model_path", "shadowModelPath", "string"),
]
_OBJECTS = ["featureBindings", "healthThresholdConfig", "autoRetrainCondition", "autoSwitchConfig"]

RESOLVED_COLUMNS = [
    "instance_id", "controller_name", "instance_name", "mpc_enabled", "use_shadow_model",
    "auto_switch_to_formal", "sampling_time", "prediction_horizon", "control_horizon", "target_sp",
    "deadband_lower", "deadband_upper", "safety_lower", "safety_upper", "mv_physical_lower",
    "mv_physical_upper", "mv_min_change", "mv_max_change", "cv_tag", "mv_tag", "formal_model_path",
    "shadow_model_path", "feature_bindings", "good_threshold", "normal_threshold", "retrain_metric",
    "retrain_operator", "retrain_threshold", "retrain_count", "switch_period_s", "switch_min_samples",
    "switch_rmse_gain", "switch_count",
]


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object (``json_object_keys`` is null otherwise)."""
    return F.json_object_keys(text).isNotNull()


def parse_versions(configs: DataFrame) -> DataFrame:
    """Config versions whose text is a JSON object, with the parsed struct ``cfg``."""
    return (configs.where(is_json_object(F.col("config_json")))
            .withColumn("cfg", F.from_json("config_json", CONFIG_JSON_SCHEMA)))


def unparsed_versions(configs: DataFrame) -> DataFrame:
    """Config versions whose text is not a JSON object (cut off, empty, not JSON)."""
    return configs.where(~is_json_object(F.col("config_json")) | F.col("config_json").isNull())


def _newest(value: Column) -> Column:
    """The value of the newest version (by updated_at, then config_id) holding it non-null."""
    order = F.struct(F.col("updated_at").alias("u"), F.col("config_id").alias("i"), value.alias("v"))
    return F.max(F.when(value.isNotNull(), order))["v"]


def resolve_configs(configs: DataFrame) -> DataFrame:
    """One row of effective settings per instance with a parsed version."""
    parsed = parse_versions(configs)
    aggs = [_newest(F.col(f"cfg.{key}")).alias(key) for _, key, _ in _SCALARS]
    aggs += [_newest(F.col(f"cfg.{key}")).alias(key) for key in _OBJECTS]
    newest = parsed.groupBy("instance_id").agg(*aggs)
    cols = [F.col("instance_id")]
    for name, key, kind in _SCALARS:
        cols.append(F.col(key).cast(kind).alias(name))
    cols += [
        F.col("featureBindings").alias("feature_bindings"),
        F.col("healthThresholdConfig.goodThreshold").alias("good_threshold"),
        F.col("healthThresholdConfig.normalThreshold").alias("normal_threshold"),
        F.col("autoRetrainCondition.metricType").alias("retrain_metric"),
        F.col("autoRetrainCondition.operator").alias("retrain_operator"),
        F.col("autoRetrainCondition.threshold").alias("retrain_threshold"),
        F.col("autoRetrainCondition.consecutiveCount").cast("int").alias("retrain_count"),
        F.col("autoSwitchConfig.observationPeriod").cast("bigint").alias("switch_period_s"),
        F.col("autoSwitchConfig.minValidSamples").cast("int").alias("switch_min_samples"),
        F.col("autoSwitchConfig.rmseImprovementThreshold").alias("switch_rmse_gain"),
        F.col("autoSwitchConfig.consecutiveSatisfyCount").cast("int").alias("switch_count"),
    ]
    return with_defaults(newest.select(*cols))


def with_defaults(settings: DataFrame, instance_col: str = "instance_id") -> DataFrame:
    """Fill unset settings with the controller defaults (also for rows with no config)."""
    out = []
    for name in settings.columns:
        col = F.col(name)
        if name in DEFAULTS:
            out.append(F.coalesce(col, F.lit(DEFAULTS[name])).alias(name))
        elif name == "controller_name":
            out.append(F.coalesce(col, F.concat(F.lit(CONTROLLER_NAME_PREFIX), F.col(instance_col))).alias(name))
        elif name == "feature_bindings":
            out.append(F.coalesce(col, F.array().cast(ArrayType(BINDING_TYPE))).alias(name))
        else:
            out.append(col)
    return settings.select(*out)


def attach_settings(ticks: DataFrame, resolved: DataFrame) -> DataFrame:
    """Left-join each tick to its instance's resolved settings, defaults where none.

    Adds ``has_config``. The resolved table has one row per instance.
    """
    settings = resolved.withColumn("has_config", F.lit(True))
    joined = ticks.join(settings, "instance_id", "left")
    joined = joined.withColumn("has_config", F.coalesce(F.col("has_config"), F.lit(False)))
    return with_defaults(joined)


def binding_key(binding: Column) -> Column:
    """The map key a binding reads: first non-empty of physicalTag, tagName, featureName."""
    def present(c: Column) -> Column:
        return c.isNotNull() & (c != F.lit(""))
    return (F.when(present(binding["physicalTag"]), binding["physicalTag"])
            .when(present(binding["tagName"]), binding["tagName"])
            .when(present(binding["featureName"]), binding["featureName"]))


def bound_features(values: Column, bindings: Column) -> tuple[Column, Column]:
    """Values and feature names of the bindings whose key is in the map, in binding order."""
    found = F.filter(bindings, lambda b: F.coalesce(F.map_contains_key(values, binding_key(b)), F.lit(False)))
    features = F.transform(found, lambda b: F.try_element_at(values, binding_key(b)))
    names = F.transform(found, lambda b: b["featureName"])
    return features, names


def current_cv(values: Column, bindings: Column, target_sp: Column) -> tuple[Column, Column]:
    """The controlled value of a snapshot and whether its key held a null.

    The first CV binding with a key in the map wins, trying its featureName,
    then its physicalTag or tagName. Without one the value is the set point.
    Returns ``(cv, cv_is_null)``.
    """
    def has(key: Column) -> Column:
        return key.isNotNull() & F.coalesce(F.map_contains_key(values, key), F.lit(False))

    def key_of(b: Column) -> Column:
        return (F.when(has(b["featureName"]), b["featureName"])
                .when(has(b["physicalTag"]), b["physicalTag"])
                .when(has(b["tagName"]), b["tagName"]))

    cv_bindings = F.filter(bindings, lambda b: (b["type"] == F.lit("CV")) & key_of(b).isNotNull())
    first = F.try_element_at(cv_bindings, F.lit(1))
    found = F.size(cv_bindings) > 0
    key = key_of(first)
    value = F.try_element_at(values, key)
    cv = F.when(found, value).otherwise(target_sp)
    return cv, found & value.isNull()
