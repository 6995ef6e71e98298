"""Streaming controller monitor over both log streams.

State is tiny: per instance the newest control-log row and the newest
performance-log row seen so far. Each micro-batch merges the batch's newest
rows into the previous state version and rewrites the monitor snapshot, so
after every batch the monitor equals the batch monitor over all rows read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.operators import monitor
from tagcast.schemas import CONTROL_LOG_SCHEMA, PERFORMANCE_LOG_SCHEMA
from tagcast.streaming import batches


class MonitorStream:
    def __init__(self, out_dir: str, resolved: DataFrame):
        self.out_dir = out_dir.rstrip("/")
        self.resolved = resolved

    def _merge(self, spark, name: str, schema, batch: DataFrame, batch_id: int, order: list[str]) -> DataFrame:
        previous = batches.read_version_before(spark, f"{self.out_dir}/{name}", batch_id, schema)
        both = previous.unionByName(batch.select(*[f.name for f in schema.fields]))
        key = F.struct(*[F.col(c) for c in order])
        newest = both.groupBy("instance_id").agg(F.max_by(F.struct(*[F.col(f.name) for f in schema.fields]),
                                                          key).alias("_r")).select("_r.*")
        batches.write_batch(newest, f"{self.out_dir}/{name}", batch_id)
        return newest

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        control = batch.where(F.col("_log") == "control").select("control.*")
        perf = batch.where(F.col("_log") == "performance").select("performance.*")
        newest_c = self._merge(spark, "control_state", CONTROL_LOG_SCHEMA, control, batch_id,
                               ["timestamp", "mv_value"])
        newest_p = self._merge(spark, "performance_state", PERFORMANCE_LOG_SCHEMA, perf, batch_id,
                               ["timestamp", "predict_time"])
        snapshot = monitor.monitor_instances(newest_c, newest_p, self.resolved)
        batches.write_batch(snapshot, f"{self.out_dir}/monitor", batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        versions = spark.read.parquet(f"{self.out_dir}/monitor")
        newest = versions.agg(F.max(batches.BATCH)).first()[0]
        return versions.where(F.col(batches.BATCH) == newest).drop(batches.BATCH)


def start(spark: SparkSession, control_dir: str, performance_dir: str, resolved: DataFrame, out_dir: str,
          checkpoint: str, files_per_trigger: int = 1, available_now: bool = True):
    """One query over both log streams, tagged by source, feeding the monitor."""
    null_perf = F.lit(None).cast(PERFORMANCE_LOG_SCHEMA)
    null_ctrl = F.lit(None).cast(CONTROL_LOG_SCHEMA)
    control = (spark.readStream.schema(CONTROL_LOG_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
               .parquet(control_dir).select(F.lit("control").alias("_log"),
                                            F.struct(*[F.col(f.name) for f in CONTROL_LOG_SCHEMA.fields]).alias(
                                                "control"), null_perf.alias("performance")))
    perf = (spark.readStream.schema(PERFORMANCE_LOG_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(performance_dir).select(F.lit("performance").alias("_log"), null_ctrl.alias("control"),
                                             F.struct(*[F.col(f.name) for f in PERFORMANCE_LOG_SCHEMA.fields])
                                             .alias("performance")))
    job = MonitorStream(out_dir, resolved)
    writer = control.unionByName(perf).writeStream.foreachBatch(job.process).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return job, writer.start()
