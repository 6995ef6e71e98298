"""Streaming ingest: landed sensor record files and historian points.

Both jobs read landed Parquet files with a declared schema (no inference)
and write each micro-batch idempotently:

* records: typed rows and quarantined bad-time rows go to two tables as
  partition ``batch_id``, so a replayed batch replaces its own output;
* historian points: a merged point table partitioned by day, upserted per
  batch by ``(instance_id, tag, time)`` with the highest ``seq`` winning.
  Only the days a batch touches are rewritten (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagcast.functions.columns import nan_to_null
from tagcast.operators import records
from tagcast.operators.reshape import ONLINE
from tagcast.schemas import TAG_POINT_SCHEMA, sensor_record_schema
from tagcast.session import stage_table
from tagcast.streaming import batches

POINT_COLUMNS = ["instance_id", "tag", "time", "value", "seq"]


class RecordIngest:
    """Typed record table and quarantine under one output folder."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        typed, bad = records.ingest_sensor_records(batch)
        batches.write_batch(typed, f"{self.out_dir}/records", batch_id)
        batches.write_batch(bad, f"{self.out_dir}/quarantine", batch_id)
        counts = batch.sparkSession.createDataFrame([(typed.count(), bad.count())],
                                                    "landed long, quarantined long")
        batches.write_batch(counts, f"{self.out_dir}/counts", batch_id)
        batch.unpersist()

    def records(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out_dir}/records").drop(batches.BATCH)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out_dir}/quarantine").drop(batches.BATCH)


def start_record_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        files_per_trigger: int = 1, available_now: bool = True):
    job = RecordIngest(out_dir)
    stream = (spark.readStream.schema(sensor_record_schema()).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return job, writer.start()


def online_points(points: DataFrame) -> DataFrame:
    """Online points only (exact status), NaN values as null."""
    return points.where(F.col("status") == F.lit(ONLINE)).select(
        "instance_id", "tag", "time", nan_to_null("value").alias("value"), "seq")


def latest_arrival(points: DataFrame) -> DataFrame:
    """One row per (instance_id, tag, time): the highest seq, even with a null value."""
    w = Window.partitionBy("instance_id", "tag", "time").orderBy(F.col("seq").desc())
    return points.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


class PointUpsert:
    """Merged historian point table partitioned by ``day``."""

    def __init__(self, table_dir: str):
        self.table_dir = table_dir.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = online_points(batch).withColumn("day", F.to_date("time"))
        days = [r[0] for r in fresh.select("day").distinct().collect()]
        if not days:
            return
        if batches.table_exists(spark, self.table_dir):
            current = spark.read.parquet(self.table_dir).where(F.col("day").isin(days))
            current = current.select(*POINT_COLUMNS, "day")
        else:
            current = spark.createDataFrame([], TAG_POINT_SCHEMA).select(*POINT_COLUMNS).withColumn(
                "day", F.to_date("time"))
        # Stored first, as the days are read from the table that they replace.
        merged = stage_table(latest_arrival(current.unionByName(fresh)), "merged-points")
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self.table_dir))

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.table_dir).select(*POINT_COLUMNS)


def start_point_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                       files_per_trigger: int = 1, available_now: bool = True):
    job = PointUpsert(table_dir)
    stream = (spark.readStream.schema(TAG_POINT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return job, writer.start()
