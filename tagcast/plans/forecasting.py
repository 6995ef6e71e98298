"""Scoring jobs: newest-row forecasts per instance and per prediction request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagcast.operators import bundle as bundles
from tagcast.operators import clean, records, reshape
from tagcast.plans.cleaning import clean_sensor_series
from tagcast.plans.features import sensor_intervals
from tagcast.schemas import SENSOR_MEASUREMENTS
from tagcast.sources.tables import read_table

REQUEST_KEYS = ("request_id", "instance_id")


def linear_outflow_bundle() -> bundles.ForecastBundle:
    """A fixed linear bundle on the adaptive recipe with identity scaling.

    outflow_cod follows the inflow COD four hours earlier and outflow_nh3 the
    eight-hour inflow NH3 mean; useful as a baseline and for checking that
    scoring rebuilds features exactly.
    """
    return bundles.ForecastBundle(
        name="linear_outflow", recipe="adaptive", interval_min=None, predict_steps=8,
        targets=[
            bundles.TargetModel(target="outflow_cod", label="outflow_cod_lead8steps",
                                features=["inflow_cod_lag4h"], intercept=8.0,
                                coefficients={"inflow_cod_lag4h": 0.11}),
            bundles.TargetModel(target="outflow_nh3", label="outflow_nh3_lead8steps",
                                features=["inflow_nh3_mean_8h"], intercept=0.5,
                                coefficients={"inflow_nh3_mean_8h": 0.05}),
        ])


def predict_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each instance's newest cleaned row with the bundle, one row per target."""
    bundle = linear_outflow_bundle()
    return bundles.score_latest(clean_sensor_series(spark, data_dir), bundle, sensor_intervals(spark, data_dir))


def request_readings(requests: DataFrame) -> DataFrame:
    """Non-empty requests exploded to typed readings, one per request and time (smallest id)."""
    exploded = requests.select("request_id", "instance_id", F.explode("readings").alias("r")).select(
        "request_id", "instance_id", "r.*")
    typed = records.type_sensor_records(exploded, carry=["request_id"]).drop("raw_timestamp")
    return records.dedupe_readings(typed, keys=REQUEST_KEYS)


def predict_requests(requests: DataFrame, bundle: bundles.ForecastBundle) -> DataFrame:
    """One forecast per request and target from that request's own readings.

    Each request is its own series: its own quartiles, median gap and newest row.
    """
    readings = request_readings(requests)
    cleaned = clean.clean_series(readings, SENSOR_MEASUREMENTS, keys=REQUEST_KEYS)
    intervals = reshape.infer_interval(readings, keys=REQUEST_KEYS)
    scored = bundles.score_latest(cleaned, bundle, intervals, keys=REQUEST_KEYS)
    return scored.select("request_id", "instance_id", "target", "timestamp", "prediction")


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for every prediction request (the streaming job's final table)."""
    return predict_requests(read_table(spark, data_dir, "predict_requests"), linear_outflow_bundle())


def newest_per_instance(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """The forecast of each instance's newest scored request, per target."""
    arrival = requests.select("request_id", "received_at")
    ranked = predictions.join(arrival, "request_id", "inner")
    w = Window.partitionBy("instance_id", "target").orderBy(F.col("received_at").desc(),
                                                            F.col("request_id").desc())
    return (ranked.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("request_id", "instance_id", "target", "timestamp", "prediction"))


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest forecast per instance and target from the prediction results."""
    requests = read_table(spark, data_dir, "predict_requests")
    return newest_per_instance(predict_requests(requests, linear_outflow_bundle()), requests)


def _predict_latest_sql() -> str:
    from tagcast.plans.cleaning import CLEAN_SENSOR_SERIES_SQL, INFER_SAMPLING_INTERVAL_SQL
    return f"""
WITH c AS ({CLEAN_SENSOR_SERIES_SQL}),
iv AS ({INFER_SAMPLING_INTERVAL_SQL}),
p AS (SELECT c.instance_id, c.timestamp, c.inflow_cod, c.inflow_nh3,
        row_number() OVER (PARTITION BY c.instance_id ORDER BY c.timestamp) - 1 AS pos,
        count(*) OVER (PARTITION BY c.instance_id) AS n,
        round_even(240.0 / iv.interval_min, 0)::BIGINT AS s4,
        round_even(480.0 / iv.interval_min, 0)::BIGINT AS s8
      FROM c JOIN iv USING (instance_id)),
last AS (SELECT * FROM p WHERE pos = n - 1),
lag4 AS (SELECT l.instance_id, q.inflow_cod AS lag_cod FROM last l JOIN p q
           ON q.instance_id = l.instance_id AND q.pos = l.pos - l.s4),
mean8 AS (SELECT l.instance_id,
            CASE WHEN l.s8 > 0 AND count(q.inflow_nh3) = l.s8 THEN avg(q.inflow_nh3) END AS mean_nh3
          FROM last l LEFT JOIN p q ON q.instance_id = l.instance_id AND q.pos >= l.pos - l.s8 AND q.pos < l.pos
          GROUP BY l.instance_id, l.s8)
SELECT l.instance_id, 'outflow_cod' AS target, l.timestamp, 8.0 + 0.11 * g.lag_cod AS prediction
FROM last l LEFT JOIN lag4 g USING (instance_id)
UNION ALL
SELECT l.instance_id, 'outflow_nh3' AS target, l.timestamp, 0.5 + 0.05 * m.mean_nh3 AS prediction
FROM last l LEFT JOIN mean8 m USING (instance_id)
"""


PREDICT_LATEST_SQL = _predict_latest_sql()
