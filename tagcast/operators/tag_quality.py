"""How usable each sensor's historian points are: online share, holes, outages, stuck values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("instance_id", "tag")
# Sensors report every few minutes: a day of one sensor is a good share for a task.
DAY, DAY_MICROS = "_day", 86_400_000_000
# Stored rows that a task groups and sorts at a time.
TASK_ROWS = 250_000


def stored_points(history: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """One row per sensor and time: rows received and online (exact repeats once), and the
    value of the online row that arrived last.

    Each day of a sensor is in one task, and tasks get more, not larger, as the history grows.
    """
    online = F.coalesce(F.col("status") == "ONLINE", F.lit(False))
    # Texts would make Spark sort the rows to group them.
    rows = history.select(*KEYS, F.floor(F.unix_micros("time") / F.lit(DAY_MICROS)).alias(DAY), "time", "seq",
                          online.alias("online"), F.when(~F.isnan("value"), F.col("value")).alias("value"))
    tasks = max(int(history.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-history.count() // task_rows))
    once = rows.repartition(tasks, *KEYS, DAY).groupBy(*KEYS, DAY, "time", "seq").agg(F.first("online").alias("online"), F.first("value").alias("value"))
    return once.groupBy(*KEYS, DAY, "time").agg(
        F.count(F.lit(1)).alias("received"), F.count_if("online").alias("online"),
        F.max_by("value", F.when(F.col("online"), F.col("seq"))).alias("value"))


def sensor_days(points: DataFrame) -> DataFrame:
    """One row per sensor and day.

    ``n`` counts usable points; ``head`` and ``tail`` are the first and last of their values.
    ``first_start`` and ``last_start`` number the points, from 1, whose value differs from
    the one before on that day; ``run`` is the most points from one of these to the next.
    """
    # Points without a name or time have no place in a series.
    placed = F.col("instance_id").isNotNull() & F.col("tag").isNotNull() & F.col("time").isNotNull()
    usable = placed & (F.col("online") > 0) & F.col("value").isNotNull()
    day = Window.partitionBy(*KEYS, DAY).orderBy("time")
    before = day.rowsBetween(Window.unboundedPreceding, -1)
    marked = points.withColumns({"_value": F.when(usable, F.col("value")), "_time": F.when(usable, F.col("time"))})
    lagged = marked.withColumns({
        "_place": F.count("_value").over(day.rowsBetween(Window.unboundedPreceding, 0)),
        "_last_value": F.last("_value", True).over(before), "_last_time": F.last("_time", True).over(before)})
    starts = lagged.withColumn("_start", F.when(F.col("_value") != F.col("_last_value"), F.col("_place")))
    runs = starts.withColumn("_run", F.col("_start") - F.last("_start", True).over(before))
    return runs.groupBy(*KEYS, DAY).agg(
        F.sum("received").alias("received"), F.sum("online").alias("online"), F.count_if(F.col("online") > 0).alias("n_points"),
        F.count("_value").alias("n"), F.min("_time").alias("first_time"), F.max("_time").alias("last_time"),
        F.max(F.unix_micros("_time") - F.unix_micros("_last_time")).alias("gap"),
        F.min_by("_value", "_time").alias("head"), F.max_by("_value", "_time").alias("tail"),
        F.min("_start").alias("first_start"), F.max("_start").alias("last_start"), F.max("_run").alias("run"))


def tag_quality(history: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """One row per plant and sensor of the historian.

    Gaps and flat runs are those of usable points: online, latest arrival per time, with a number.
    Days are measured apart and then joined where one ends and the next begins.
    """
    before = Window.partitionBy(*KEYS).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    days = sensor_days(stored_points(history, task_rows)).withColumns({
        "_offset": F.coalesce(F.sum("n").over(before), F.lit(0)),
        "_last_tail": F.last("tail", True).over(before), "_last_time": F.last("last_time", True).over(before)})
    # A day's first point starts a run unless it repeats the last value before.
    opens = F.col("head").isNotNull() & (F.col("_last_tail").isNull() | (F.col("head") != F.col("_last_tail")))
    opened = days.withColumn("_open", F.when(opens, F.col("_offset") + 1))
    placed = opened.withColumn("_start", F.coalesce(F.col("_offset") + F.col("last_start"), "_open"))
    linked = placed.withColumn("_last_start", F.last("_start", True).over(before))
    ended = F.greatest("run", F.col("_open") - F.col("_last_start"), F.col("_offset") + F.col("first_start") - F.coalesce("_open", "_last_start"))
    gap = F.greatest("gap", F.unix_micros("first_time") - F.unix_micros("_last_time"))
    return linked.groupBy(*KEYS).agg(
        F.sum("received").alias("n_received"), (F.sum("online") / F.sum("received")).alias("online_share"),
        F.sum("n_points").alias("n_points"), F.sum("n").alias("n_usable"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), (F.max(gap) / 1e6).alias("longest_gap_s"),
        F.coalesce(F.greatest(F.max(ended), F.sum("n") + 1 - F.max("_start")), F.lit(0)).alias("longest_flat"))
