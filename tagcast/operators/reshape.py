"""Reshaping: resampling to buckets, pivoting tag points, tag lists, intervals.

Resampling and pivoting are single grouped aggregates; bucket spines for
empty buckets are generated per instance from its first and last bucket and
unioned into the same aggregate rather than joined, so each resample costs
one shuffle on ``(instance_id, bucket)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcast.functions.columns import nan_to_null
from tagcast.operators import series

ONLINE = "ONLINE"
SPINE_CHUNK = 10_000


def parse_tag_list(tags: str | Sequence[str] | None, target: str | None = None) -> list[str]:
    """Split comma lists, trim the parts, drop empties, de-duplicate in first-seen order,
    and append the target when it is absent."""
    if tags is None:
        parts: list[str] = []
    elif isinstance(tags, str):
        parts = tags.split(",")
    else:
        parts = []
        for item in tags:
            parts += str(item).split(",")
    seen: list[str] = []
    for part in parts:
        name = part.strip()
        if name and name not in seen:
            seen.append(name)
    if target and target.strip() and target.strip() not in seen:
        seen.append(target.strip())
    return seen


def _micros(interval_s: float) -> int:
    return int(round(interval_s * 1_000_000))


def resample(df: DataFrame, columns: Sequence[str], interval_s: float,
             keys: Sequence[str] = ("instance_id",), time_col: str = "timestamp",
             keep_empty: bool = True) -> DataFrame:
    """Mean of each column per left-closed bucket counted from midnight of the key's first day.

    Buckets are labelled by their start. With ``keep_empty`` every bucket
    from the key's first to its last non-empty bucket appears, empty ones
    with nulls. Rows with a null time are ignored.
    """
    width = _micros(interval_s)
    rows = df.where(F.col(time_col).isNotNull())
    bounds = (rows.groupBy(*keys)
              .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
              .withColumn("_origin", F.unix_micros(F.date_trunc("DAY", F.col("_first")))))

    def bucket_of(t):
        return F.floor((F.unix_micros(t) - F.col("_origin")) / F.lit(width)).cast("long")

    data = (rows.join(bounds.select(*keys, "_origin"), list(keys), "inner")
            .select(*keys, "_origin", bucket_of(F.col(time_col)).alias("_bucket"),
                    *[F.col(c).cast("double").alias(c) for c in columns]))
    if keep_empty:
        # Empty buckets come from a spine generated in chunks of SPINE_CHUNK
        # buckets, so no single array holds a whole long series' buckets.
        first, last = bucket_of(F.col("_first")), bucket_of(F.col("_last"))
        chunks = bounds.select(*keys, "_origin", first.alias("_b0"), last.alias("_b1"),
                               F.explode(F.sequence(F.floor(first / SPINE_CHUNK).cast("long"),
                                                    F.floor(last / SPINE_CHUNK).cast("long"))).alias("_c"))
        lo = F.greatest(F.col("_b0"), F.col("_c") * SPINE_CHUNK)
        hi = F.least(F.col("_b1"), F.col("_c") * SPINE_CHUNK + SPINE_CHUNK - 1)
        spine = chunks.select(*keys, "_origin", F.explode(F.sequence(lo, hi)).alias("_bucket"),
                              *[F.lit(None).cast("double").alias(c) for c in columns])
        data = data.unionByName(spine)
    out = (data.groupBy(*keys, "_origin", "_bucket")
           .agg(*[F.avg(c).alias(c) for c in columns]))
    label = F.timestamp_micros(F.col("_origin") + F.col("_bucket") * F.lit(width))
    return out.select(*keys, label.alias(time_col), *columns)


def latest_online_points(points: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Online points of the requested tags, NaN as null, with a struct ``_pick`` for
    highest-arrival selection (``max`` of ``(seq, value)``)."""
    return (points.where((F.col("status") == F.lit(ONLINE)) & F.col("tag").isin(list(tags)))
            .select("instance_id", "tag", "time",
                    F.struct(F.col("seq"), nan_to_null("value").alias("value")).alias("_pick")))


def pivot_points(points: DataFrame, tags: Sequence[str]) -> DataFrame:
    """One row per instance and time seen on any requested online tag.

    Per tag the value of the highest-seq row at exactly that time is used,
    even when it is null. Done as one conditional aggregate: no pivot values
    job, one shuffle on ``(instance_id, time)``.
    """
    picked = latest_online_points(points, tags)
    aggs = [F.max(F.when(F.col("tag") == F.lit(t), F.col("_pick"))).alias(t) for t in tags]
    wide = picked.groupBy("instance_id", "time").agg(*aggs)
    return wide.select("instance_id", F.col("time").alias("timestamp"),
                       *[F.col(f"`{t}`.value").alias(t) for t in tags])


def resample_points(points: DataFrame, tags: Sequence[str], interval_s: float,
                    start=None, end=None) -> DataFrame:
    """Online points to one row per instance and UTC-aligned bucket, mean per tag.

    The highest-seq row per ``(instance_id, tag, time)`` counts. Both
    aggregates are planned over one hash partitioning on
    ``(instance_id, bucket)``: the finer de-duplication key contains it, so
    Spark needs a single shuffle.
    """
    width = _micros(interval_s)
    picked = latest_online_points(points, tags)
    if start is not None:
        picked = picked.where(F.col("time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        picked = picked.where(F.col("time") <= F.lit(end).cast("timestamp"))
    picked = picked.withColumn("_bucket", F.floor(F.unix_micros("time") / F.lit(width)).cast("long"))
    per_point = (picked.repartition("instance_id", "_bucket")
                 .groupBy("instance_id", "_bucket", "tag", "time")
                 .agg(F.max("_pick")["value"].alias("value")))
    aggs = [F.avg(F.when(F.col("tag") == F.lit(t), F.col("value"))).alias(t) for t in tags]
    wide = per_point.groupBy("instance_id", "_bucket").agg(*aggs)
    return wide.select("instance_id", F.timestamp_micros(F.col("_bucket") * F.lit(width)).alias("timestamp"),
                       *tags)


def infer_interval(readings: DataFrame, keys: Sequence[str] = ("instance_id",),
                   time_col: str = "timestamp") -> DataFrame:
    """Median gap between consecutive times per key, in minutes; null with one row.

    Gaps come from the previous row of the chunked scan in
    :func:`tagcast.operators.series.previous_values`; the median is exact and
    buffers only the distinct gap lengths.
    """
    timed = readings.select(*keys, time_col, F.unix_micros(F.col(time_col)).alias("_t"))
    prev = series.previous_values(timed, ["_t"], keys, time_col)
    gaps = prev.select(*keys, (F.col("_t") - F.col("_lag1__t")).alias("_gap"))
    return (gaps.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.median(F.col("_gap") / F.lit(1_000_000.0)) / F.lit(60.0)).alias("interval_min")))
