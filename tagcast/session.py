"""Spark session settings the operators rely on."""

from __future__ import annotations

import tempfile
import uuid
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Python workers get long texts and lists in batches of this size.
ARROW_BYTES = str(4 << 20)

# Settings every job needs: UTC session time (all stored times are UTC),
# adaptive execution for runtime broadcast decisions and skew splitting,
# Arrow batches for the few pandas steps, and no web UI.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": ARROW_BYTES,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# While a table is staged: Spark deletes its shuffle files as soon as it is written.
STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": ARROW_BYTES,
}
# The settings belong to the whole session, so threads stage one after another.
_STAGING = Lock()


def build_session(master: str | None = None, app_name: str = "tagcast",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path set by the
    deployment; an unset value is an error there. Only in local mode (runs
    on one machine and tests) is a fresh temporary folder created when unset.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tagcast-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder; Spark's writers create it.

    The path is only ever opened by Spark, so the folder may be on any file
    system that the cluster knows.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Unlike a checkpoint, the copy is compressed and its readers prune columns
    and know its size. Like checkpoint files, it stays until the folder is
    emptied. The shuffles behind it are deleted as soon as it is written.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    with _STAGING:
        before = {key: spark.conf.get(key, None) for key in STAGING_SETTINGS}
        for key, value in STAGING_SETTINGS.items():
            spark.conf.set(key, value)
        try:
            df.write.parquet(path)
        finally:
            for key, value in before.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the checkpoint folder.

    Used where one intermediate table feeds several branches of a plan, so
    the upstream work runs once and a lost executor recomputes from the
    checkpoint rather than from the sources.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
