"""Landed-file readers and the named-source registry."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from tagcast.plans import history
from tagcast.schemas import sensor_record_schema
from tagcast.sources.files import import_sensor_csv, import_sensor_json, read_sensor_csv, read_sensor_json
from tagcast.sources.registry import SourceRegistry, UnknownSourceError


def test_semicolon_csv_with_inferred_types(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "plant.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("timestamp;inflow_cod;outflow_cod\n2024-03-01 00:00:00;120.5;40\n2024-03-01 00:05:00;;41.5\n")
    df = read_sensor_csv(spark, path)
    assert df.columns == ["timestamp", "inflow_cod", "outflow_cod"]
    rows = df.collect()
    assert rows[0].inflow_cod == 120.5 and rows[1].inflow_cod is None and rows[1].outflow_cod == 41.5


def test_json_records_take_the_fixed_schema(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(folder, "r.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"instance_id": "p1", "id": 7, "timestamp": "2024-03-01 00:00:00",
                             "inflow_cod": 1.5, "unknown_field": 3}) + "\n")
    df = read_sensor_json(spark, folder)
    row = df.collect()[0]
    assert len(df.columns) == 22 and row.inflow_cod == 1.5 and row.outflow_cod == 0


def test_registry_routes_and_adapts(spark):
    registry = SourceRegistry()

    def wide(tags, target, start, end, interval_s):
        return spark.createDataFrame([("p1", 1, None, 2.0, None)],
                                     "instance_id string, id bigint, timestamp timestamp, a double, b double")

    registry.register("custom", wide)
    snaps = registry.fetch_as("custom", "sensor_data", "a,b", None, None, None, 60).collect()
    assert snaps[0].tag_values == {"a": 2.0}
    with pytest.raises(UnknownSourceError):
        registry.fetch_as("other", "dataframe", "a", None, None, None, 60)


def test_csv_columns_are_found_by_each_files_own_header(spark):
    # Made-up records, one file with its columns in reverse order.
    folder, quarantine = tempfile.mkdtemp(prefix="csv-"), os.path.join(tempfile.mkdtemp(prefix="bad-"), "rows")
    names = [field.name for field in sensor_record_schema()]
    values = {"instance_id": "p 1", "id": "7", "timestamp": "2024-03-01 00:00:00", "inflow_cod": "NaN", "outflow_cod": "0.1", "bio2_1_blower_is_running": "1"}
    late = values | {"id": "8", "timestamp": "N/A"}
    for number, order in enumerate((names, names[::-1])):
        lines = [";".join(order), *(";".join(row.get(name, "") for name in order) for row in (values, late))]
        with open(os.path.join(folder, f"part {number}.csv"), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
    rows = import_sensor_csv(spark, folder, quarantine).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert (rows[0].instance_id, rows[0].id, rows[0].inflow_cod, rows[0].outflow_cod, rows[0].bio2_1_blower_is_running) == ("p 1", 7, None, 0.1, 1)
    assert [row.timestamp for row in spark.read.parquet(quarantine).collect()] == ["N/A", "N/A"]
    assert len(os.listdir(folder)) == 2


def test_json_tells_absent_from_null(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    objects = [{"id": 1, "instance_id": "a", "timestamp": "2024-03-01 00:00:00.000001", "inflow_cod": None, "Outflow_cod": 3, "outflow_cod ": 4,
                "bio2_1_blower_is_running": 1.0}, {"outflow_cod": 2.5, "id": 2, "instance_id": "a", "timestamp": None}]
    with open(os.path.join(folder, "records.json"), "w", encoding="utf-8") as out:
        out.write("\n".join(map(json.dumps, objects)))
    first, second = import_sensor_json(spark, folder).orderBy("id").collect()
    assert (first.inflow_cod, first.outflow_cod, first.bio2_1_blower_is_running, first.timestamp.microsecond) == (None, 0.0, 1, 1)
    assert (second.outflow_cod, second.inflow_cod, second.timestamp) == (2.5, 0.0, None)


def test_three_forms_of_a_source(spark, small_dir):
    stored = spark.read.parquet(f"{small_dir}/control_ticks.parquet")
    assert history.fetch_as(spark, small_dir).orderBy("tick_id").collect() == stored.orderBy("tick_id").collect()
    assert history.fetch_as(spark, small_dir, target_format="sensor_data").where("timestamp IS NULL OR tag_values IS NULL").isEmpty()
    wide = history.fetch_as(spark, small_dir, target_format="dataframe")
    row = stored.where("map_contains_key(tag_values, 'inflow_rate2') AND NOT map_contains_key(tag_values, 'inflow_cod')").first()
    found = wide.where(wide.id == row.tick_id).first()
    assert found.inflow_rate2 == row.tag_values["inflow_rate2"] and found.inflow_cod == 0 and found.timestamp == row.timestamp
    with pytest.raises(UnknownSourceError):
        history.fetch_as(spark, small_dir, "Control_ticks")
