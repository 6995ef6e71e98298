"""Landed files: semicolon-separated sensor CSV and JSON sensor records.

Readers never delete or move their input. Both read with a declared schema
when one is given, so no inference pass runs over large inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagcast.operators import records
from tagcast.schemas import SENSOR_MEASUREMENTS, sensor_record_schema


def read_sensor_csv(spark: SparkSession, paths: str | Sequence[str], schema: StructType | None = None,
                    sep: str = ";") -> DataFrame:
    """Read ``;``-separated sensor files, each with a header line.

    With a schema, columns are found by the names in each file's own header,
    in whatever order they stand; a column that a file lacks is null there.
    With no schema, all files must be alike, and types are inferred (one extra
    pass over the files).
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is None:
        return reader.option("inferSchema", True).csv(list(paths) if not isinstance(paths, str) else paths)
    names = ", ".join(f"'{name}'" for name in schema.names)
    # A header has nothing but column names. There are few different ones; Spark lists the files on the driver anyway.
    lines = spark.read.text(list(paths) if not isinstance(paths, str) else paths).select("value", F.col("_metadata.file_path").alias("file"))
    fields = F.split(F.regexp_replace("value", "[\\r\"]", ""), f"[{sep}]")
    headers = (lines.select(fields.alias("fields"), "file").where(F.expr(f"forall(fields, name -> name IN ({names}))"))
               .groupBy("fields").agg(F.collect_set("file").alias("files")).collect())
    found = spark.createDataFrame([], schema)
    for header in headers:
        own = StructType([schema[name] for name in header["fields"]])
        part = reader.schema(own).csv([unquote(file) for file in header["files"]])
        found = found.unionByName(part, allowMissingColumns=True)
    return found


def import_sensor_csv(spark: SparkSession, paths: str | Sequence[str], quarantine: str) -> DataFrame:
    """Typed records of landed files. Rows whose time does not parse go to the ``quarantine`` folder as they arrived."""
    typed, bad = records.ingest_sensor_records(read_sensor_csv(spark, paths, sensor_record_schema()))
    bad.write.mode("append").parquet(quarantine)
    return typed


def read_sensor_json(spark: SparkSession, paths: str | Sequence[str],
                     schema: StructType | None = None) -> DataFrame:
    """Read JSON sensor records (one object per line) with the fixed record schema.

    A measurement that an object lacks is 0, one that is present as null stays
    null. Keys match exactly; others are dropped. With a ``schema``, absent
    and null are both null.
    """
    paths = list(paths) if not isinstance(paths, str) else paths
    if schema is not None:
        return spark.read.schema(schema).json(paths)
    objects = spark.read.option("singleVariantColumn", "record").json(paths)
    columns = []
    for field in sensor_record_schema():
        kind, path = field.dataType.simpleString(), f"'$.{field.name}'"
        value = f"try_variant_get(record, {path}, '{kind}')"
        if field.name in SENSOR_MEASUREMENTS:
            value = f"CASE WHEN variant_get(record, {path}, 'variant') IS NULL THEN CAST(0 AS {kind}) ELSE {value} END"
        columns.append(f"{value} AS {field.name}")
    return objects.selectExpr(*columns)


def import_sensor_json(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Typed records of landed JSON files; a missing time stays null."""
    return read_sensor_json(spark, paths).withColumn("timestamp", F.expr("try_cast(timestamp AS timestamp)"))


def stream_sensor_json(spark: SparkSession, folder: str, schema: StructType | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream JSON sensor records landing in a folder, with the fixed schema."""
    reader = spark.readStream.schema(schema or sensor_record_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(folder)
