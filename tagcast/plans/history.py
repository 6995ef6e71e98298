"""Jobs over historian points and wide sensor tables answering tag/range/interval
requests: raw alignment, resampled scans, range scans and the routed request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.operators import clean, records, reshape, tag_quality
from tagcast.sources.registry import SourceRegistry
from tagcast.sources.tables import read_table

# Tags of the historian jobs: one per role (inflow, outflow, aeration, do, mlss).
HISTORY_TAGS = ["inflow_cod", "outflow_cod", "bio2_end_aeration_flow_meas", "bio2_end_do_meas", "bio2_mlss_meas"]
HISTORY_INTERVAL_S = 1800

# The request served by scan_sensor_range and query_data.
REQUEST_TAGS = " outflow_cod, inflow_cod,outflow_cod ,"
REQUEST_TARGET = "outflow_nh3"
REQUEST_START = "2024-03-03 00:00:00"
REQUEST_END = "2024-03-10 00:00:00"
REQUEST_INTERVAL_S = 900


def pivot_tag_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online points of the chosen tags aligned on time, latest arrival per point."""
    return reshape.pivot_points(read_table(spark, data_dir, "tag_history"), HISTORY_TAGS)


def tag_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usable every plant's sensors are, before anyone trains on their points."""
    return tag_quality.tag_quality(read_table(spark, data_dir, "tag_history"))


def history_scan(points: DataFrame, tags, interval_s: float, start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """Online points resampled to UTC-aligned buckets, pivoted, then filled forward and back."""
    wide = reshape.resample_points(points, tags, interval_s, start, end)
    return clean.forward_back_fill(wide, list(tags))


def scan_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historian points of the chosen tags as wide 30-minute rows, holes filled."""
    return history_scan(read_table(spark, data_dir, "tag_history"), HISTORY_TAGS, HISTORY_INTERVAL_S)


def sensor_range(records_df: DataFrame, tags, target: str | None, start: str, end: str,
                 interval_s: float) -> DataFrame:
    """Named columns of landed records in ``[start, end]``, resampled from each
    instance's first kept midnight, empty buckets kept."""
    columns = reshape.parse_tag_list(tags, target)
    typed, _ = records.ingest_sensor_records(records_df)
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    kept = typed.where(F.col("timestamp").between(lo, hi)).select("instance_id", "timestamp", *columns)
    return reshape.resample(kept, columns, interval_s)


def scan_sensor_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request's tags of the wide sensor table over its range at 900 s."""
    return sensor_range(read_table(spark, data_dir, "sensor_records"), REQUEST_TAGS, REQUEST_TARGET,
                        REQUEST_START, REQUEST_END, REQUEST_INTERVAL_S)


def default_registry(spark: SparkSession, data_dir: str) -> SourceRegistry:
    """Named sources answering ``(tags, target, start, end, interval_s)`` requests."""
    registry = SourceRegistry()

    def database(tags, target, start, end, interval_s):
        return sensor_range(read_table(spark, data_dir, "sensor_records"), tags, target, start, end, interval_s)

    def history(tags, target, start, end, interval_s):
        names = reshape.parse_tag_list(tags, target)
        return history_scan(read_table(spark, data_dir, "tag_history"), names, interval_s, start, end)

    registry.register("database", database)
    registry.register("history", history)
    registry.register("control_ticks", lambda *_: read_table(spark, data_dir, "control_ticks"))
    return registry


def query_data(spark: SparkSession, data_dir: str, source_type: str = "database") -> DataFrame:
    """One request shape over named sources; an unknown source name raises."""
    registry = default_registry(spark, data_dir)
    return registry.query(source_type, REQUEST_TAGS, REQUEST_TARGET, REQUEST_START, REQUEST_END,
                          REQUEST_INTERVAL_S)


def fetch_as(spark: SparkSession, data_dir: str, source_name: str = "control_ticks", target_format: str = "dict_list") -> DataFrame:
    """A named source in the form that the caller asks for: by default its stored records, unchanged."""
    return default_registry(spark, data_dir).fetch_as(source_name, target_format)


def query_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same request answered from the historian."""
    return query_data(spark, data_dir, "history")


# --- the same results in DuckDB SQL, checked by the tests -----------------

_POINTS_SQL = """
SELECT instance_id, tag, time,
  arg_max_null(CASE WHEN isnan(value) THEN NULL ELSE value END, seq) AS value
FROM tag_history
WHERE status = 'ONLINE' AND tag IN ('inflow_cod', 'outflow_cod', 'bio2_end_aeration_flow_meas',
  'bio2_end_do_meas', 'bio2_mlss_meas')
GROUP BY instance_id, tag, time
"""

PIVOT_TAG_POINTS_SQL = f"""
WITH p AS ({_POINTS_SQL})
SELECT instance_id, time AS timestamp,
""" + ",\n".join(f"  max(value) FILTER (WHERE tag = '{t}') AS {t}" for t in HISTORY_TAGS) + """
FROM p GROUP BY instance_id, time
"""

SCAN_TAG_HISTORY_SQL = f"""
WITH p AS ({_POINTS_SQL}),
b AS (SELECT instance_id, floor(epoch_us(time) / 1800000000)::BIGINT AS bucket,
""" + ",\n".join(f"  avg(value) FILTER (WHERE tag = '{t}') AS {t}" for t in HISTORY_TAGS) + """
  FROM p GROUP BY instance_id, bucket)
SELECT instance_id, to_timestamp(bucket * 1800) AS timestamp,
""" + ",\n".join(
    f"  coalesce(last_value({t} IGNORE NULLS) OVER (PARTITION BY instance_id ORDER BY bucket ROWS BETWEEN "
    f"UNBOUNDED PRECEDING AND CURRENT ROW), first_value({t} IGNORE NULLS) OVER (PARTITION BY instance_id "
    f"ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {t}"
    for t in HISTORY_TAGS) + """
FROM b
"""

SCAN_SENSOR_RANGE_SQL = """
WITH r AS (
  SELECT instance_id,
    timezone('UTC', CASE WHEN regexp_full_match(trim(timestamp, ' '),
        '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(replace(trim(timestamp, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END) AS ts,
    CASE WHEN isnan(outflow_cod) THEN NULL ELSE outflow_cod END AS outflow_cod,
    CASE WHEN isnan(inflow_cod) THEN NULL ELSE inflow_cod END AS inflow_cod,
    CASE WHEN isnan(outflow_nh3) THEN NULL ELSE outflow_nh3 END AS outflow_nh3
  FROM sensor_records),
k AS (SELECT * FROM r WHERE ts BETWEEN TIMESTAMPTZ '2024-03-03 00:00:00+00' AND TIMESTAMPTZ '2024-03-10 00:00:00+00'),
b AS (SELECT instance_id, timezone('UTC', date_trunc('day', timezone('UTC', min(ts)))) AS origin, min(ts) AS first_ts, max(ts) AS last_ts
      FROM k GROUP BY instance_id),
agg AS (SELECT k.instance_id, floor((epoch_us(k.ts) - epoch_us(b.origin)) / 900000000)::BIGINT AS bucket,
          avg(outflow_cod) AS outflow_cod, avg(inflow_cod) AS inflow_cod, avg(outflow_nh3) AS outflow_nh3
        FROM k JOIN b USING (instance_id) GROUP BY k.instance_id, bucket),
spine AS (SELECT instance_id, origin, unnest(range(floor((epoch_us(first_ts) - epoch_us(origin)) / 900000000)::BIGINT,
                floor((epoch_us(last_ts) - epoch_us(origin)) / 900000000)::BIGINT + 1)) AS bucket FROM b)
SELECT spine.instance_id, spine.origin + to_microseconds(spine.bucket * 900000000) AS timestamp,
  agg.outflow_cod, agg.inflow_cod, agg.outflow_nh3
FROM spine LEFT JOIN agg USING (instance_id, bucket)
"""

QUERY_DATA_SQL = SCAN_SENSOR_RANGE_SQL

TAG_QUALITY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT instance_id, tag, time, seq, status, CASE WHEN NOT isnan(value) THEN value END AS value FROM tag_history),
totals AS (SELECT instance_id, tag, count(*) AS n_received, avg((status IS NOT DISTINCT FROM 'ONLINE')::INT) AS online_share,
  count(DISTINCT time) FILTER (WHERE status = 'ONLINE') AS n_points FROM r GROUP BY ALL),
p AS (SELECT * FROM r WHERE status = 'ONLINE'
  QUALIFY row_number() OVER (PARTITION BY instance_id, tag, time ORDER BY seq DESC) = 1),
u AS (SELECT *, lag(time) OVER w AS before, lag(value) OVER w IS DISTINCT FROM value AS starts
  FROM p WHERE value IS NOT NULL WINDOW w AS (PARTITION BY instance_id, tag ORDER BY time)),
f AS (SELECT *, sum(starts::INT) OVER (PARTITION BY instance_id, tag ORDER BY time) AS run FROM u),
flat AS (SELECT instance_id, tag, max(n) AS longest_flat
  FROM (SELECT instance_id, tag, run, count(*) AS n FROM f GROUP BY ALL) GROUP BY ALL),
spans AS (SELECT instance_id, tag, count(*) AS n_usable, min(time) AS first_time, max(time) AS last_time,
  max(epoch_us(time) - epoch_us(before)) / 1e6 AS longest_gap_s FROM u GROUP BY ALL)
SELECT instance_id, tag, n_received, online_share, n_points, coalesce(n_usable, 0) AS n_usable, first_time, last_time,
  longest_gap_s, coalesce(longest_flat, 0) AS longest_flat
FROM totals LEFT JOIN spans USING (instance_id, tag) LEFT JOIN flat USING (instance_id, tag)
"""
