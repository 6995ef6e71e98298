"""Landed wide records: typing, quarantine, one row per time, snapshots.

These operators turn text-timed records into typed rows. They are all narrow
(no shuffle) except the one-row-per-time step, which shuffles on the
fine-grained key ``(instance_id, timestamp)`` and so spreads even the
largest plant over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagcast.functions.columns import parse_record_time
from tagcast.functions.sql import nan_to_null_sql, q
from tagcast.schemas import LEGACY_MEASUREMENTS, SENSOR_FLAGS, SENSOR_MEASUREMENTS


def _typed_measurements(measurements: Sequence[str], flags: Sequence[str]) -> list[str]:
    cols = []
    for name in measurements:
        if name in flags:
            cols.append(f"CAST({q(name)} AS INT) AS {q(name)}")
        else:
            cols.append(f"{nan_to_null_sql(name)} AS {q(name)}")
    return cols


def type_sensor_records(records: DataFrame, measurements: Sequence[str] = SENSOR_MEASUREMENTS,
                        flags: Sequence[str] = SENSOR_FLAGS, carry: Sequence[str] = ()) -> DataFrame:
    """Parse text times and turn NaN into null; rows with bad times keep a null time.

    Output columns: the ``carry`` columns, instance_id, id, timestamp,
    raw_timestamp, then the measurements.
    """
    return records.select(
        *[F.col(c) for c in carry], F.col("instance_id"), F.col("id").cast("bigint").alias("id"),
        parse_record_time("timestamp").alias("timestamp"),
        F.col("timestamp").alias("raw_timestamp"),
        *[F.expr(e) for e in _typed_measurements(measurements, flags)],
    )


def ingest_sensor_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed records into typed rows and a quarantine of bad-time rows.

    Returns ``(typed, quarantine)``. Every input row lands in exactly one of
    them; repeats are kept. The quarantine keeps the raw row as it arrived.
    """
    typed = type_sensor_records(records)
    good = typed.where(F.col("timestamp").isNotNull()).drop("raw_timestamp")
    bad = (records.withColumn("_parsed", parse_record_time("timestamp"))
           .where(F.col("_parsed").isNull()).drop("_parsed"))
    return good, bad


def dedupe_readings(typed: DataFrame, keys: Sequence[str] = ("instance_id",),
                    time_col: str = "timestamp", tiebreak: str = "id") -> DataFrame:
    """One row per key and time: the row with the smallest ``tiebreak``.

    Rows with a null time are dropped. ``row_number() = 1`` lets Spark insert
    a partial group limit before the shuffle, so repeats collapse map-side.
    """
    w = Window.partitionBy(*keys, time_col).orderBy(F.col(tiebreak).asc())
    return (typed.where(F.col(time_col).isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def sensor_readings(records: DataFrame) -> DataFrame:
    """Landed records to typed rows, one per instance and time (smallest id)."""
    typed = type_sensor_records(records).drop("raw_timestamp")
    return dedupe_readings(typed)


def legacy_readings(records: DataFrame) -> DataFrame:
    """Older records to typed rows, one per instance and time, first stored wins.

    The older record has no id, so stored order is read from the Parquet
    file path and row index of each row.
    """
    order = F.struct(F.col("_metadata.file_path").alias("f"),
                     F.col("_metadata.row_index").alias("r"))
    typed = records.select(
        F.col("instance_id"), parse_record_time("timestamp").alias("timestamp"),
        *[F.expr(f"{nan_to_null_sql(c)} AS {q(c)}") for c in LEGACY_MEASUREMENTS],
        order.alias("_stored"),
    )
    return dedupe_readings(typed, tiebreak="_stored").drop("_stored")


def records_to_snapshots(typed: DataFrame, measurements: Sequence[str] = SENSOR_MEASUREMENTS,
                         keep: Sequence[str] = ("instance_id", "id", "timestamp")) -> DataFrame:
    """Each record becomes a map from measurement name to value, missing cells left out."""
    pairs = ", ".join(f"'{name}', {nan_to_null_sql(name)}" for name in measurements)
    values = F.expr(f"map_filter(map({pairs}), (k, v) -> v IS NOT NULL) AS tag_values")
    return typed.select(*keep, values)


def newest_snapshots(typed: DataFrame, start: str, end: str, interval_s: int = 60,
                     measurements: Sequence[str] = SENSOR_MEASUREMENTS) -> DataFrame:
    """Each instance's newest interval that holds a record in ``[start, end]``, as one snapshot.

    Its values are means of that interval's records; a measurement without any is a null value.
    Older intervals never fill it.
    """
    width = int(interval_s) * 1_000_000
    kept = typed.where(F.col("timestamp").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))
    means = kept.groupBy("instance_id", F.expr(f"floor(unix_micros(timestamp) / {width}) * {width}").alias("_us")).agg(
        F.struct(*(F.avg(m).alias(m) for m in measurements)).alias("_means"))
    newest = means.groupBy("instance_id").agg(F.max("_us").alias("_us"), F.max_by("_means", "_us").alias("_means"))
    pairs = [x for m in measurements for x in (F.lit(m), F.col(f"_means.{m}"))]
    return newest.select("instance_id", F.timestamp_micros("_us").alias("timestamp"), F.create_map(*pairs).alias("tag_values"))


def complete_snapshots(ticks: DataFrame, as_of: str | None = None) -> DataFrame:
    """Snapshots whose missing time is ``as_of`` (by default now) and whose missing map is empty."""
    now = F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()
    return ticks.select("tick_id", "instance_id", F.coalesce("timestamp", now).alias("timestamp"),
                        F.coalesce("tag_values", F.create_map().cast("map<string,double>")).alias("tag_values"))


def snapshots_to_records(ticks: DataFrame) -> DataFrame:
    """Snapshots as wide records: a measurement whose key the map lacks is 0, a null value stays null."""
    values = [f"CAST(CASE WHEN map_contains_key(tag_values, '{c}') THEN tag_values['{c}'] ELSE 0 END AS {'INT' if c in SENSOR_FLAGS else 'DOUBLE'}) AS {c}"
              for c in SENSOR_MEASUREMENTS]
    return ticks.selectExpr("instance_id", "tick_id AS id", "timestamp", *values)
