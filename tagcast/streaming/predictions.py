"""Streaming forecasts: request streams and periodic historian polling.

Requests carry their own history, so each micro-batch is scored on its own
rows and written as partition ``batch_id`` (replays replace, never add).
The periodic job keeps the points of each instance's recent resampled rows as
versioned state, as many rows as the forecast's features look back on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagcast.operators import bundle as bundles
from tagcast.operators import clean, reshape
from tagcast.plans.forecasting import predict_requests
from tagcast.schemas import TAG_POINT_SCHEMA
from tagcast.streaming import batches

PREDICTION_SCHEMA = "request_id bigint, instance_id string, target string, timestamp timestamp, prediction double"


class RequestScoring:
    def __init__(self, out_dir: str, bundle: bundles.ForecastBundle):
        self.out_dir = out_dir.rstrip("/")
        self.bundle = bundle

    def process(self, batch: DataFrame, batch_id: int) -> None:
        nonempty = batch.where(F.size("readings") > 0)
        batches.write_batch(predict_requests(nonempty, self.bundle), self.out_dir, batch_id)

    def predictions(self, spark: SparkSession) -> DataFrame:
        from pyspark.sql.types import _parse_datatype_string
        return batches.read_all(spark, self.out_dir, _parse_datatype_string(PREDICTION_SCHEMA))


def start_request_scoring(spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint: str,
                          bundle: bundles.ForecastBundle, files_per_trigger: int = 1, available_now: bool = True):
    job = RequestScoring(out_dir, bundle)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return job, writer.start()


class PeriodicForecast:
    """Every trigger: new historian points plus a stored tail, resampled, filled and scored."""

    def __init__(self, out_dir: str, bundle: bundles.ForecastBundle, tags, interval_s: float = 1800):
        self.out_dir = out_dir.rstrip("/")
        self.bundle = bundle
        self.tags = list(tags)
        self.interval_s = interval_s

    def _tail_schema(self, spark: SparkSession):
        return (spark.createDataFrame([], TAG_POINT_SCHEMA)
                .select("instance_id", "tag", "time", "value", "status", "seq").schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        tail = batches.read_version_before(spark, f"{self.out_dir}/tail", batch_id, self._tail_schema(spark))
        points = tail.unionByName(batch.select(*[f.name for f in TAG_POINT_SCHEMA.fields]))
        wide = reshape.resample_points(points, self.tags, self.interval_s)
        filled = clean.forward_back_fill(wide, self.tags)
        interval_min = self.interval_s / 60.0
        scored = bundles.score_latest(filled, self.bundle, interval_min)
        batches.write_batch(scored, f"{self.out_dir}/predictions", batch_id)
        batches.write_batch(self._needed_later(points, wide), f"{self.out_dir}/tail", batch_id)

    def _needed_later(self, points: DataFrame, wide: DataFrame) -> DataFrame:
        """Points of the rows that features look back on, and of each tag's last row before them, for filling.

        Rows count, not hours: a sparse series looks back further. Features
        that read the whole series need all points.
        """
        online = points.where((F.col("status") == reshape.ONLINE) & F.col("tag").isin(self.tags))
        rows = self.bundle.look_back_rows(self.interval_s / 60.0)
        if rows is None:
            return online
        place = F.row_number().over(Window.partitionBy("instance_id").orderBy(F.col("timestamp").desc()))
        placed = wide.withColumn("_recent", place <= rows)
        last = [F.max(F.when(~F.col("_recent") & F.col(tag).isNotNull(), F.col("timestamp"))) for tag in self.tags]
        bounds = placed.groupBy("instance_id").agg(
            F.min(F.when(F.col("_recent"), F.col("timestamp"))).alias("_since"),
            F.create_map(*[part for tag, time in zip(self.tags, last) for part in (F.lit(tag), time)]).alias("_last"))
        before = F.col("_last")[F.col("tag")]
        in_last = (F.col("time") >= before) & (F.col("time") < before + F.make_dt_interval(secs=F.lit(self.interval_s)))
        return online.join(bounds, "instance_id").where((F.col("time") >= F.col("_since")) | in_last).drop("_since", "_last")


def start_periodic(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                   bundle: bundles.ForecastBundle, tags, interval_s: float = 1800,
                   trigger_seconds: int = 5, available_now: bool = False):
    job = PeriodicForecast(out_dir, bundle, tags, interval_s)
    stream = spark.readStream.schema(TAG_POINT_SCHEMA).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return job, writer.start()
