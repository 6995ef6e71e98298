"""Jobs over landed sensor records: typing, de-duplication, clipping, filling,
resampling, interval inference, snapshots and the chronological split.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The SQL
constants state the same results in DuckDB over the stored tables (views
named after the tables); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.operators import clean, records, reshape, series, splits
from tagcast.schemas import LEGACY_MEASUREMENTS, SENSOR_MEASUREMENTS
from tagcast.sources.tables import read_table

RESAMPLE_INTERVAL_S = 420
# Sketch size of the clipping for very long series.
SMALL_SKETCH = 1_000


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_records")


def ingest_sensor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every landed record whose text time parses."""
    typed, _ = records.ingest_sensor_records(_records(spark, data_dir))
    return typed


def quarantined_sensor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records whose text time does not parse, as they arrived."""
    _, bad = records.ingest_sensor_records(_records(spark, data_dir))
    return bad


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record per instance and time, the smallest id winning."""
    return records.sensor_readings(_records(spark, data_dir))


def clip_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-instance interquartile clipping of all 19 measurements."""
    return clean.clip_iqr(dedupe_readings(spark, data_dir), SENSOR_MEASUREMENTS)


def clip_outliers_iqr_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile clipping for very long series, with smaller sketches.

    They need less memory for each series and column, and leave more values to sort. The quartiles stay exact.
    """
    return clean.clip_iqr(dedupe_readings(spark, data_dir), SENSOR_MEASUREMENTS, accuracy=SMALL_SKETCH)


def clip_outliers_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older records: first stored row per time, then mean +- 3 sd clipping."""
    legacy = records.legacy_readings(read_table(spark, data_dir, "legacy_records"))
    return clean.clip_sigma(legacy, LEGACY_MEASUREMENTS)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate up to ten rows by position, then carry values forward and back."""
    return clean.fill_gaps(dedupe_readings(spark, data_dir), SENSOR_MEASUREMENTS)


def clean_sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard cleaning: parse, one row per time, IQR clipping, interpolation, fill."""
    return clean.clean_series(dedupe_readings(spark, data_dir), SENSOR_MEASUREMENTS)


def resample_sensor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per 420 s bucket from midnight of each instance's first day, empty buckets kept."""
    typed, _ = records.ingest_sensor_records(_records(spark, data_dir))
    return reshape.resample(typed, SENSOR_MEASUREMENTS, RESAMPLE_INTERVAL_S)


def infer_sampling_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median gap between consecutive record times per instance, in minutes."""
    return reshape.infer_interval(dedupe_readings(spark, data_dir))


def records_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed record as a map from measurement name to value."""
    typed, _ = records.ingest_sensor_records(_records(spark, data_dir))
    return records.records_to_snapshots(typed)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validate / test labels by time position, 70 / 15 / 15 percent."""
    positioned = series.with_positions(dedupe_readings(spark, data_dir))
    return splits.chronological_split(positioned).select(
        "instance_id", "timestamp", F.col(series.POS).alias("position"), "split")


# --- the same results in DuckDB SQL, checked by the tests -----------------

PARSED_SENSOR_RECORDS_SQL = """
SELECT instance_id, id,
  timezone('UTC', CASE WHEN regexp_full_match(trim(timestamp, ' '),
      '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(replace(trim(timestamp, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END) AS ts,
""" + ",\n".join(
    f"  CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c not in ("bio2_1_blower_is_running",
                                                                         "bio2_2_blower_is_running")
    else f"  {c}" for c in SENSOR_MEASUREMENTS) + "\nFROM sensor_records"

_MEAS = ", ".join(SENSOR_MEASUREMENTS)

INGEST_SENSOR_RECORDS_SQL = f"""
SELECT instance_id, id, ts AS timestamp, {_MEAS}
FROM ({PARSED_SENSOR_RECORDS_SQL}) WHERE ts IS NOT NULL
"""

DEDUPE_READINGS_SQL = f"""
SELECT instance_id, id, ts AS timestamp, {_MEAS}
FROM ({PARSED_SENSOR_RECORDS_SQL}) WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instance_id, ts ORDER BY id) = 1
"""

CLIP_OUTLIERS_IQR_SQL = f"""
WITH d AS ({DEDUPE_READINGS_SQL}),
q AS (SELECT instance_id, {", ".join(
    f"quantile_cont({c}::DOUBLE, 0.25) AS q1_{c}, quantile_cont({c}::DOUBLE, 0.75) AS q3_{c}"
    for c in SENSOR_MEASUREMENTS)} FROM d GROUP BY instance_id)
SELECT d.instance_id, d.id, d.timestamp, {", ".join(
    f"CASE WHEN {c}::DOUBLE < q1_{c} - 2.5 * (q3_{c} - q1_{c}) THEN q1_{c} - 2.5 * (q3_{c} - q1_{c}) "
    f"WHEN {c}::DOUBLE > q3_{c} + 2.5 * (q3_{c} - q1_{c}) THEN q3_{c} + 2.5 * (q3_{c} - q1_{c}) "
    f"ELSE {c}::DOUBLE END AS {c}" for c in SENSOR_MEASUREMENTS)}
FROM d JOIN q USING (instance_id)
"""

_FILL_TEMPLATE = """
WITH src AS ({source}),
p AS (SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY timestamp) - 1 AS pos FROM src),
n AS (SELECT *, {neighbours} FROM p)
SELECT instance_id, id, timestamp, {filled} FROM n
"""


def _fill_sql(source: str) -> str:
    neighbours = []
    filled = []
    for c in SENSOR_MEASUREMENTS:
        neighbours.append(
            f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY instance_id "
            f"ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_{c}, "
            f"last_value({c}::DOUBLE IGNORE NULLS) OVER (PARTITION BY instance_id "
            f"ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_{c}, "
            f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY instance_id "
            f"ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np_{c}, "
            f"first_value({c}::DOUBLE IGNORE NULLS) OVER (PARTITION BY instance_id "
            f"ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_{c}")
        filled.append(
            f"CASE WHEN {c} IS NOT NULL THEN {c}::DOUBLE "
            f"WHEN pv_{c} IS NOT NULL AND nv_{c} IS NOT NULL THEN "
            f"pv_{c} + (nv_{c} - pv_{c}) * least(pos - pp_{c}, 10)::DOUBLE / (np_{c} - pp_{c})::DOUBLE "
            f"ELSE coalesce(pv_{c}, nv_{c}) END AS {c}")
    return _FILL_TEMPLATE.format(source=source, neighbours=",\n  ".join(neighbours),
                                 filled=",\n  ".join(filled))


FILL_GAPS_SQL = _fill_sql(DEDUPE_READINGS_SQL)

CLEAN_SENSOR_SERIES_SQL = _fill_sql(CLIP_OUTLIERS_IQR_SQL)

CLIP_OUTLIERS_SIGMA_SQL = f"""
WITH raw AS (
  SELECT instance_id, row_number() OVER () AS stored,
    timezone('UTC', CASE WHEN regexp_full_match(trim(timestamp, ' '),
        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN try_strptime(replace(trim(timestamp, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END) AS ts,
    {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in LEGACY_MEASUREMENTS)}
  FROM legacy_records),
d AS (SELECT * FROM raw WHERE ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY instance_id, ts ORDER BY stored) = 1),
s AS (SELECT instance_id, {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}"
                                      for c in LEGACY_MEASUREMENTS)} FROM d GROUP BY instance_id)
SELECT d.instance_id, d.ts AS timestamp, {", ".join(
    f"CASE WHEN s_{c} > 0 AND {c} < m_{c} - 3 * s_{c} THEN m_{c} - 3 * s_{c} "
    f"WHEN s_{c} > 0 AND {c} > m_{c} + 3 * s_{c} THEN m_{c} + 3 * s_{c} ELSE {c} END AS {c}"
    for c in LEGACY_MEASUREMENTS)}
FROM d JOIN s USING (instance_id)
"""

RESAMPLE_SENSOR_RECORDS_SQL = f"""
WITH r AS (SELECT * FROM ({PARSED_SENSOR_RECORDS_SQL}) WHERE ts IS NOT NULL),
b AS (SELECT instance_id, timezone('UTC', date_trunc('day', timezone('UTC', min(ts)))) AS origin, min(ts) AS first_ts, max(ts) AS last_ts
      FROM r GROUP BY instance_id),
rb AS (SELECT r.*, b.origin, floor((epoch_us(ts) - epoch_us(b.origin)) / 420000000)::BIGINT AS bucket
       FROM r JOIN b USING (instance_id)),
agg AS (SELECT instance_id, bucket, {", ".join(f"avg({c}::DOUBLE) AS {c}" for c in SENSOR_MEASUREMENTS)}
        FROM rb GROUP BY instance_id, bucket),
spine AS (SELECT instance_id, origin, unnest(range(floor((epoch_us(first_ts) - epoch_us(origin)) / 420000000)::BIGINT,
                floor((epoch_us(last_ts) - epoch_us(origin)) / 420000000)::BIGINT + 1)) AS bucket FROM b)
SELECT spine.instance_id, spine.origin + to_microseconds(spine.bucket * 420000000) AS timestamp,
  {", ".join(f"agg.{c}" for c in SENSOR_MEASUREMENTS)}
FROM spine LEFT JOIN agg USING (instance_id, bucket)
"""

INFER_SAMPLING_INTERVAL_SQL = f"""
WITH d AS ({DEDUPE_READINGS_SQL}),
g AS (SELECT instance_id, (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY instance_id
      ORDER BY timestamp))) / 1e6 AS gap FROM d)
SELECT instance_id, count(*) AS n_rows, quantile_cont(gap, 0.5) / 60.0 AS interval_min
FROM g GROUP BY instance_id
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH d AS ({DEDUPE_READINGS_SQL}),
p AS (SELECT instance_id, timestamp,
        row_number() OVER (PARTITION BY instance_id ORDER BY timestamp) - 1 AS position,
        count(*) OVER (PARTITION BY instance_id) AS n FROM d)
SELECT instance_id, timestamp, position,
  CASE WHEN position < floor(0.7::DOUBLE * n) THEN 'train'
       WHEN position < floor(0.7::DOUBLE * n) + floor(0.15::DOUBLE * n) THEN 'validate'
       ELSE 'test' END AS split
FROM p
"""


def land_sensor_records(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write typed records and the bad-time quarantine as tables; return their row counts."""
    typed, bad = records.ingest_sensor_records(_records(spark, data_dir))
    typed.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/records")
    bad.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/quarantine")
    landed = spark.read.parquet(f"{out_dir.rstrip('/')}/records").count()
    quarantined = spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine").count()
    return {"landed": landed, "quarantined": quarantined}
