"""Monitoring over the control and performance logs and the model catalogue.

All of these are grouped aggregates or windows keyed by instance (or model
name). Windows that rank rows per instance are written as
``row_number() <= k`` so Spark limits each group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tagcast.operators import configs as cfg

CHAIN_GAP_MICROS = 1000


def collapse_near_copies(log: DataFrame, time_col: str = "timestamp",
                         gap_micros: int = CHAIN_GAP_MICROS) -> DataFrame:
    """Collapse chains of rows equal in every other column, each under ``gap_micros``
    after the previous one, to their earliest row.

    Rows are grouped by all other columns (nulls equal), so the window key is
    as fine as the data and spreads over many tasks.
    """
    others = [c for c in log.columns if c != time_col]
    w = Window.partitionBy(*others).orderBy(time_col)
    gap = F.unix_micros(F.col(time_col)) - F.unix_micros(F.lag(time_col).over(w))
    starts = F.lag(time_col).over(w).isNull() | (gap >= F.lit(gap_micros))
    return log.withColumn("_start", starts).where(F.col("_start")).drop("_start").select(*log.columns)


def empty_text_to_null(col: str) -> Column:
    return F.when(F.col(col) == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(col)).alias(col)


def land_control_log(log: DataFrame) -> DataFrame:
    """Logged control decisions, each record once, empty extra_info as null."""
    once = collapse_near_copies(log)
    return once.select(*[empty_text_to_null(c) if c == "extra_info" else F.col(c) for c in log.columns])


def land_performance_log(log: DataFrame) -> DataFrame:
    """Logged performance records, each once; null sample_count is 1, empty extra_info null."""
    once = collapse_near_copies(log)
    out = []
    for c in log.columns:
        if c == "extra_info":
            out.append(empty_text_to_null(c))
        elif c == "sample_count":
            out.append(F.coalesce(F.col(c), F.lit(1)).cast("int").alias(c))
        else:
            out.append(F.col(c))
    return once.select(*out)


EXTRA_INFO_SCHEMA = StructType([
    StructField("prediction_horizon", IntegerType()), StructField("control_horizon", IntegerType()),
    StructField("prediction_time", StringType()),
])


def recent_control_records(log: DataFrame, limit: int = 100) -> DataFrame:
    """Each instance's newest ``limit`` control-log rows, newest first, extra_info decoded."""
    w = Window.partitionBy("instance_id").orderBy(
        F.col("timestamp").desc(), F.col("mv_value").asc(), F.col("predicted_cv").asc(),
        F.col("cv_actual").asc())
    ranked = log.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    decoded = F.when(F.json_object_keys(F.col("extra_info")).isNotNull(),
                     F.from_json(F.col("extra_info"), EXTRA_INFO_SCHEMA))
    return ranked.withColumn("_x", decoded).select(
        "instance_id", F.col("rank").cast("int").alias("rank"), "timestamp", "mv_value", "cv_target",
        "cv_actual", "predicted_cv", "control_status", "health_score", "model_used",
        F.col("_x.prediction_horizon").alias("prediction_horizon"),
        F.col("_x.control_horizon").alias("control_horizon"),
        F.col("_x.prediction_time").alias("prediction_time"))


def performance_stats(log: DataFrame, requested: DataFrame, since: Column) -> DataFrame:
    """Mean metrics per requested (instance_id, model_type) over rows at or after ``since``.

    Keys with no rows get count 0 and nulls (left join from the request).
    """
    recent = log.where(F.col("timestamp") >= since)
    stats = recent.groupBy("instance_id", "model_type").agg(
        F.avg("rmse").alias("avg_rmse"), F.avg("mae").alias("avg_mae"), F.avg("r2").alias("avg_r2"),
        F.count(F.lit(1)).alias("sample_count"), F.min("timestamp").alias("first_record"),
        F.max("timestamp").alias("last_record"))
    joined = requested.join(stats, ["instance_id", "model_type"], "left")
    return joined.select("instance_id", "model_type", "avg_rmse", "avg_mae", "avg_r2",
                         F.coalesce(F.col("sample_count"), F.lit(0)).cast("bigint").alias("sample_count"),
                         "first_record", "last_record")


def regression_metrics(df: DataFrame, keys: Sequence[str], prediction: str, label: str) -> DataFrame:
    """RMSE, MAE and R² per key. Constant labels give R² 1 when every error is 0, else 0."""
    e = F.col(prediction) - F.col(label)
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("_mse"), F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"), F.var_pop(F.col(label)).alias("_var"),
        F.min(label).alias("_lo"), F.max(label).alias("_hi"), F.max(F.abs(e)).alias("_maxe"))
    constant = F.col("_lo") == F.col("_hi")
    r2 = (F.when(constant, F.when(F.col("_maxe") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("n"))))
    return grouped.select(*keys, "n", F.sqrt("_mse").alias("rmse"), "mae", r2.alias("r2"))


def model_metric_summary(catalog: DataFrame) -> DataFrame:
    """Unweighted mean of per-target metrics per model version; a missing metric counts as 0."""
    return catalog.groupBy("model_name", "version").agg(
        F.count(F.lit(1)).alias("n_targets"),
        *[F.avg(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in ("rmse", "mae", "r2")])


def normalise_family(col: Column) -> Column:
    """Family names in lower case, with the 'lightboost' spelling read as 'lightgbm'."""
    lower = F.lower(F.trim(col))
    return F.when(lower == F.lit("lightboost"), F.lit("lightgbm")).otherwise(lower)


def served_models(catalog: DataFrame) -> DataFrame:
    """Per model name its newest version with path, family, targets and summary metrics."""
    newest = catalog.groupBy("model_name").agg(F.max("version").alias("version"))
    rows = catalog.join(newest, ["model_name", "version"], "inner")
    pick = F.struct("registered_at", "model_id", "model_path", "family")
    return rows.groupBy("model_name", "version").agg(
        F.max(pick).alias("_p"), F.sort_array(F.collect_set("target")).alias("targets"),
        F.max("registered_at").alias("registered_at"),
        *[F.avg(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in ("rmse", "mae", "r2")],
    ).select("model_name", "version", F.col("_p.model_path").alias("model_path"),
             normalise_family(F.col("_p.family")).alias("family"), "targets", "registered_at",
             "rmse", "mae", "r2")


def health_level(score: Column, good: Column, normal: Column) -> Column:
    """'GOOD' at or above the good threshold, 'NORMAL' at or above the normal one,
    else 'POOR'; 'NONE' without a score."""
    return (F.when(score.isNull(), F.lit("NONE")).when(score >= good, F.lit("GOOD"))
            .when(score >= normal, F.lit("NORMAL")).otherwise(F.lit("POOR")))


def breaches(metric: Column, operator: Column, threshold: Column) -> Column:
    """Whether ``metric operator threshold`` holds; a null metric never breaches."""
    return F.coalesce(
        F.when(operator == ">", metric > threshold).when(operator == ">=", metric >= threshold)
        .when(operator == "<", metric < threshold).when(operator == "<=", metric <= threshold),
        F.lit(False))


def retrain_alerts(log: DataFrame, resolved: DataFrame) -> DataFrame:
    """Runs of consecutive breaching FORMAL rows at least ``retrain_count`` long.

    Rows order by timestamp, predict_time and then the remaining values, so
    repeats order deterministically. A row's run id is the running count of
    non-breaching rows before it, computed per time chunk and stitched by
    prefix sums, so one instance's log is spread over many tasks. Runs are
    then plain grouped aggregates.
    """
    from tagcast.operators import series

    conds = resolved.where(F.col("retrain_metric").isNotNull()).select(
        "instance_id", F.lower("retrain_metric").alias("_metric"), "retrain_operator",
        "retrain_threshold", "retrain_count")
    rows = log.where(F.col("model_type") == "FORMAL").join(conds, "instance_id", "inner")
    value = (F.when(F.col("_metric") == "rmse", F.col("rmse")).when(F.col("_metric") == "mae", F.col("mae"))
             .when(F.col("_metric") == "r2", F.col("r2")))
    rows = rows.withColumn("_breach", breaches(value, F.col("retrain_operator"), F.col("retrain_threshold")))
    rows = rows.withColumn("_calm", ~F.col("_breach"))
    order = ["predict_time", "rmse", "mae", "r2", "predicted_value", "actual_value", "prediction_error",
             "model_path", "sample_count", "extra_info"]
    counted = series.running_counts(rows, ["_calm"], order=order)
    breaching = counted.where(F.col("_breach")).withColumn("_run", F.col("_cum__calm"))
    runs = breaching.groupBy("instance_id", "_run", "retrain_count").agg(
        F.min(series.POS).alias("_first"), F.min("timestamp").alias("run_start"),
        F.max("timestamp").alias("run_end"), F.count(F.lit(1)).alias("run_length"))
    long_runs = runs.where(F.col("run_length") >= F.col("retrain_count"))
    # The alert row is the retrain_count-th row of the run: position first + count - 1.
    alert_rows = breaching.select("instance_id", "_run", F.col(series.POS).alias("_p"),
                                  F.col("timestamp").alias("alert_at"))
    with_alert = long_runs.join(alert_rows, ["instance_id", "_run"], "inner").where(
        F.col("_p") == F.col("_first") + F.col("retrain_count") - 1)
    return with_alert.select("instance_id", "run_start", "alert_at", "run_end",
                             F.col("run_length").cast("bigint").alias("run_length"))


def shadow_promotions(log: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per instance and tumbling period: sample counts, mean RMSE per role, gain, and the
    run of consecutive satisfied periods that decides a promotion."""
    conds = resolved.where(F.col("switch_period_s").isNotNull() & (F.col("switch_period_s") > 0)).select(
        "instance_id", "switch_period_s", "switch_min_samples", "switch_rmse_gain", "switch_count")
    rows = (log.where(F.col("model_type").isin("FORMAL", "SHADOW") & F.col("rmse").isNotNull())
            .join(conds, "instance_id", "inner"))
    period_us = F.col("switch_period_s") * F.lit(1_000_000)
    rows = rows.withColumn("_period", F.floor(F.unix_micros("timestamp") / period_us).cast("long"))
    formal, shadow = F.col("model_type") == "FORMAL", F.col("model_type") == "SHADOW"
    per = rows.groupBy("instance_id", "_period", "switch_period_s", "switch_min_samples", "switch_rmse_gain",
                       "switch_count").agg(
        F.count(F.when(formal, 1)).alias("formal_n"), F.count(F.when(shadow, 1)).alias("shadow_n"),
        F.avg(F.when(formal, F.col("rmse"))).alias("formal_rmse"),
        F.avg(F.when(shadow, F.col("rmse"))).alias("shadow_rmse"))
    gain = F.when(F.col("formal_rmse") > 0,
                  (F.col("formal_rmse") - F.col("shadow_rmse")) / F.col("formal_rmse"))
    per = per.withColumn("gain", gain)
    satisfied = F.coalesce((F.col("formal_n") >= F.col("switch_min_samples"))
                           & (F.col("shadow_n") >= F.col("switch_min_samples"))
                           & (F.col("gain") >= F.col("switch_rmse_gain")), F.lit(False))
    per = per.withColumn("satisfied", satisfied)
    w = Window.partitionBy("instance_id").orderBy("_period")
    breaks = (~F.col("satisfied")) | (F.col("_period") - F.lag("_period").over(w) != 1) | \
        F.lag("satisfied").over(w).isNull() | (~F.lag("satisfied").over(w))
    per = per.withColumn("_break", F.when(breaks, 1).otherwise(0))
    per = per.withColumn("_seg", F.sum("_break").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    seg_w = Window.partitionBy("instance_id", "_seg").orderBy("_period")
    run = F.when(F.col("satisfied"), F.row_number().over(seg_w)).otherwise(F.lit(0))
    per = per.withColumn("run_length", run.cast("int"))
    return per.select(
        "instance_id", F.timestamp_micros(F.col("_period") * period_us).alias("period_start"),
        F.col("formal_n").cast("bigint").alias("formal_n"), F.col("shadow_n").cast("bigint").alias("shadow_n"),
        "formal_rmse", "shadow_rmse", "gain", "satisfied", "run_length",
        (F.col("run_length") >= F.col("switch_count")).alias("promote"),
        "switch_period_s")


def monitor_instances(control_log: DataFrame, performance_log: DataFrame, resolved: DataFrame) -> DataFrame:
    """Latest health level, error, prediction, move and target per configured instance."""
    c_order = F.struct("timestamp", "mv_value")
    newest_c = control_log.groupBy("instance_id").agg(
        F.max_by(F.struct("mv_value", "cv_target", "health_score"), c_order).alias("_c"))
    p_order = F.struct("timestamp", "predict_time")
    newest_p = performance_log.groupBy("instance_id").agg(
        F.max_by(F.struct("rmse", "predicted_value", "predict_time"), p_order).alias("_p"))
    out = (resolved.select("instance_id", "instance_name", "good_threshold", "normal_threshold")
           .join(newest_c, "instance_id", "left").join(newest_p, "instance_id", "left"))
    return out.select(
        "instance_id", "instance_name",
        health_level(F.col("_c.health_score"), F.col("good_threshold"), F.col("normal_threshold")).alias(
            "health_level"),
        F.col("_p.rmse").alias("rmse"), F.col("_p.predicted_value").alias("predicted_value"),
        F.col("_p.predict_time").alias("predict_time"), F.col("_c.mv_value").alias("mv_value"),
        F.col("_c.cv_target").alias("cv_value"))


def health_levels(control_log: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every control-log row graded by its instance's thresholds (defaults without a config)."""
    joined = control_log.join(resolved.select("instance_id", "good_threshold", "normal_threshold"),
                              "instance_id", "left")
    good = F.coalesce(F.col("good_threshold"), F.lit(cfg.DEFAULTS["good_threshold"]))
    normal = F.coalesce(F.col("normal_threshold"), F.lit(cfg.DEFAULTS["normal_threshold"]))
    return joined.select("instance_id", "timestamp", "health_score",
                         health_level(F.col("health_score"), good, normal).alias("health_level"))
