"""Fixed record shapes and column lists."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               MapType, StringType, StructField, StructType, TimestampType)

KEYS = ["instance_id"]

# The 19 measurements of the fixed 21-field sensor record, in record order.
# The two *_is_running fields are 0/1 integer run flags; the rest are doubles.
SENSOR_MEASUREMENTS = [
    "inflow_rate2", "inflow_cod", "inflow_nh3", "outflow_cod", "outflow_nh3",
    "bio2_front_aeration_flow_meas", "bio2_front_valve_opening_meas",
    "bio2_end_aeration_flow_meas", "bio2_end_valve_opening_meas",
    "bio2_front_do_meas", "bio2_end_do_meas", "bio2_mlss_meas",
    "bio2_aeration_pipe_pressure_meas",
    "bio2_1_blower_opening_meas", "bio2_1_blower_is_running", "bio2_1_blower_pressure_meas",
    "bio2_2_blower_opening_meas", "bio2_2_blower_is_running", "bio2_2_blower_pressure_meas",
]
SENSOR_FLAGS = ["bio2_1_blower_is_running", "bio2_2_blower_is_running"]

# The 9 measurements of the older record, in record order.
LEGACY_MEASUREMENTS = [
    "inflow_cod", "inflow_nh3", "inflow_rate3", "bio3_mlss_meas",
    "bio3_front_aeration_flow_meas", "bio3_end_aeration_flow_meas", "bio3_end_do_meas",
    "outflow_cod", "outflow_nh3",
]


def sensor_record_schema(with_instance: bool = True) -> StructType:
    """The landed wide record: ids, text time and the 19 measurements."""
    fields = [StructField("instance_id", StringType())] if with_instance else []
    fields += [StructField("id", LongType()), StructField("timestamp", StringType())]
    for name in SENSOR_MEASUREMENTS:
        fields.append(StructField(name, IntegerType() if name in SENSOR_FLAGS else DoubleType()))
    return StructType(fields)


def typed_sensor_schema() -> StructType:
    """The typed wide record after time parsing."""
    fields = [StructField("instance_id", StringType()), StructField("id", LongType()),
              StructField("timestamp", TimestampType())]
    for name in SENSOR_MEASUREMENTS:
        fields.append(StructField(name, IntegerType() if name in SENSOR_FLAGS else DoubleType()))
    return StructType(fields)


def legacy_record_schema() -> StructType:
    fields = [StructField("instance_id", StringType()), StructField("timestamp", StringType())]
    fields += [StructField(name, DoubleType()) for name in LEGACY_MEASUREMENTS]
    return StructType(fields)


TAG_POINT_SCHEMA = StructType([
    StructField("instance_id", StringType()), StructField("tag", StringType()),
    StructField("time", TimestampType()), StructField("value", DoubleType()),
    StructField("status", StringType()), StructField("seq", LongType()),
])

CONTROL_TICK_SCHEMA = StructType([
    StructField("tick_id", LongType()), StructField("instance_id", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("tag_values", MapType(StringType(), DoubleType())),
    StructField("received_at", TimestampType()),
])

CONTROLLER_CONFIG_SCHEMA = StructType([
    StructField("config_id", LongType()), StructField("instance_id", StringType()),
    StructField("controller_name", StringType()), StructField("config_json", StringType()),
    StructField("created_at", TimestampType()), StructField("updated_at", TimestampType()),
    StructField("is_active", BooleanType()),
])

CONTROL_LOG_SCHEMA = StructType([
    StructField("instance_id", StringType()), StructField("controller_name", StringType()),
    StructField("timestamp", TimestampType()), StructField("mv_value", DoubleType()),
    StructField("cv_target", DoubleType()), StructField("cv_actual", DoubleType()),
    StructField("predicted_cv", DoubleType()), StructField("control_status", StringType()),
    StructField("health_score", DoubleType()), StructField("model_used", StringType()),
    StructField("mpc_enabled", BooleanType()), StructField("extra_info", StringType()),
])

PERFORMANCE_LOG_SCHEMA = StructType([
    StructField("instance_id", StringType()), StructField("timestamp", TimestampType()),
    StructField("model_type", StringType()), StructField("model_path", StringType()),
    StructField("rmse", DoubleType()), StructField("mae", DoubleType()),
    StructField("r2", DoubleType()), StructField("predicted_value", DoubleType()),
    StructField("actual_value", DoubleType()), StructField("prediction_error", DoubleType()),
    StructField("predict_time", TimestampType()), StructField("sample_count", IntegerType()),
    StructField("extra_info", StringType()),
])

MODEL_CATALOG_SCHEMA = StructType([
    StructField("model_id", LongType()), StructField("model_name", StringType()),
    StructField("version", IntegerType()), StructField("model_path", StringType()),
    StructField("target", StringType()), StructField("label", StringType()),
    StructField("family", StringType()), StructField("sample_interval_min", DoubleType()),
    StructField("predict_steps", IntegerType()),
    StructField("selected_features", ArrayType(StringType())),
    StructField("rmse", DoubleType()), StructField("mae", DoubleType()),
    StructField("r2", DoubleType()), StructField("registered_at", TimestampType()),
])

BINDING_TYPE = StructType([
    StructField("type", StringType()), StructField("featureName", StringType()),
    StructField("physicalTag", StringType()), StructField("tagName", StringType()),
])
