"""Streaming control decisions with state carried across micro-batches and restarts.

Ticks are read in arrival order. A tick whose arrival exceeds its
measurement time by more than ``LATENESS`` is late and never decided. The
stream keeps a clock, the greatest arrival time seen; a tick is decided once
the clock minus ``LATENESS`` has passed its time, because no tick that is not
late can still arrive before it. Ticks not yet safe wait in a pending table.

Each micro-batch (``foreachBatch``) reads the previous state version (per
instance: last accepted move and time, accepted count; plus the clock and
the pending ticks), decides the safe ticks with the same fold as the batch
job, and writes decisions, both log tables and the new state version as
partition ``batch_id``. A replayed batch rewrites the same partitions, so
every tick is decided and logged exactly once. ``drain`` decides what is
still pending once the input has ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tagcast.operators import control
from tagcast.schemas import CONTROL_TICK_SCHEMA
from tagcast.streaming import batches

LATENESS = dt.timedelta(minutes=10)

STATE_SCHEMA = StructType([
    StructField("instance_id", StringType()), StructField("last_mv", DoubleType()),
    StructField("last_ts", TimestampType()), StructField("accepted_count", LongType()),
])
CLOCK_SCHEMA = StructType([StructField("clock", TimestampType())])


class ControlStream:
    """Paths of one streaming control job under an output folder."""

    def __init__(self, out_dir: str, resolved: DataFrame):
        self.out_dir = out_dir.rstrip("/")
        self.resolved = resolved

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def not_late(self, ticks: DataFrame) -> DataFrame:
        lateness_us = int(LATENESS.total_seconds() * 1_000_000)
        return ticks.where(F.col("timestamp").isNotNull() & (
            F.unix_micros("received_at") - F.unix_micros("timestamp") <= F.lit(lateness_us)))

    def process(self, batch: DataFrame, batch_id: int, final: bool = False) -> None:
        spark = batch.sparkSession
        state = batches.read_version_before(spark, self.path("state"), batch_id, STATE_SCHEMA)
        pending = batches.read_version_before(spark, self.path("pending"), batch_id, CONTROL_TICK_SCHEMA)
        clock_prev = batches.read_version_before(spark, self.path("clock"), batch_id, CLOCK_SCHEMA)
        arrived = self.not_late(batch.select(*[f.name for f in CONTROL_TICK_SCHEMA.fields]))
        candidates = pending.unionByName(arrived)
        clock_value = (clock_prev.select("clock").unionByName(arrived.select(F.col("received_at").alias("clock")))
                       .agg(F.max("clock")).first()[0])
        clock = spark.createDataFrame([(clock_value,)], CLOCK_SCHEMA)
        if final or clock_value is None:
            ready_flag = F.lit(bool(final))
        else:
            ready_flag = F.col("timestamp") < F.lit(clock_value - LATENESS).cast("timestamp")
        flagged = candidates.withColumn("_ready", ready_flag)
        # Ticks at or before an instance's last decided time are repeats of decided ticks.
        flagged = flagged.join(state.select("instance_id", "last_ts"), "instance_id", "left").where(
            F.col("last_ts").isNull() | (F.col("timestamp") > F.col("last_ts"))).drop("last_ts")
        ready = flagged.where(F.col("_ready")).select(*[f.name for f in CONTROL_TICK_SCHEMA.fields])
        waiting = flagged.where(~F.col("_ready")).select(*[f.name for f in CONTROL_TICK_SCHEMA.fields])

        decidable = control.decision_ticks(ready, self.resolved).withColumn(
            "model_role", F.lit(None).cast("string"))
        decisions = control.fold_decisions(decidable, initial=state.select("instance_id", "last_mv"))
        decisions = decisions.cache()
        batches.write_batch(decisions, self.path("decisions"), batch_id)
        batches.write_batch(control.control_log_rows(decisions, self.resolved), self.path("control_log"), batch_id)
        batches.write_batch(control.performance_rows(decisions, self.resolved), self.path("performance_log"),
                            batch_id)
        accepted = decisions.where(F.col("accepted")).groupBy("instance_id").agg(
            F.max_by("mv_value", "timestamp").alias("_mv"), F.max("timestamp").alias("_ts"),
            F.count(F.lit(1)).alias("_n"))
        merged = state.join(accepted, "instance_id", "full_outer").select(
            "instance_id", F.coalesce("_mv", "last_mv").alias("last_mv"),
            F.greatest("_ts", "last_ts").alias("last_ts"),
            (F.coalesce("accepted_count", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("long").alias(
                "accepted_count"))
        batches.write_batch(merged, self.path("state"), batch_id)
        batches.write_batch(waiting, self.path("pending"), batch_id)
        batches.write_batch(clock if not final else clock_prev, self.path("clock"), batch_id)
        decisions.unpersist()

    def decisions(self, spark: SparkSession) -> DataFrame:
        return batches.read_all(spark, self.path("decisions"), control.DECISION_SCHEMA)

    def drain(self, spark: SparkSession, after_batch: int) -> None:
        """Decide every pending tick once the input has ended."""
        empty = spark.createDataFrame([], CONTROL_TICK_SCHEMA)
        self.process(empty, after_batch + 1, final=True)


def start(spark: SparkSession, source_dir: str, resolved: DataFrame, out_dir: str, checkpoint: str,
          files_per_trigger: int = 1, available_now: bool = True):
    """Start the control stream over Parquet tick files landing in ``source_dir``."""
    job = ControlStream(out_dir, resolved)
    stream = (spark.readStream.schema(CONTROL_TICK_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return job, writer.start()

