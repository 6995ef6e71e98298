"""Idempotent micro-batch outputs and versioned state for ``foreachBatch`` jobs.

Every output of batch ``N`` is written as partition ``batch_id=N`` with
dynamic partition overwrite, so a batch replayed after a failure or restart
replaces exactly what it wrote before and adds nothing. State carried between
batches is written the same way, one full version per batch, and batch ``N``
reads the newest version below ``N``.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace partition ``batch_id`` of the table at ``path`` with ``df``."""
    (df.withColumn(BATCH, F.lit(int(batch_id)).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table (partitioned or not) has been written at ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return False
    names = [entry.getPath().getName() for entry in store.listStatus(folder)]
    return any("=" in name or name.endswith(".parquet") for name in names)


def read_all(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every batch written so far (empty with ``schema`` before the first)."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(StructType(list(schema.fields)).add(BATCH, "long")).parquet(path).drop(BATCH)


def read_version_before(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame:
    """The newest state version written by a batch before ``batch_id``."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    versions = spark.read.schema(StructType(list(schema.fields)).add(BATCH, "long")).parquet(path)
    earlier = versions.where(F.col(BATCH) < batch_id)
    newest = earlier.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return spark.createDataFrame([], schema)
    return earlier.where(F.col(BATCH) == newest).drop(BATCH)
