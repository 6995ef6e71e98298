"""Historian and range-scan jobs against the same results stated in DuckDB SQL."""

from __future__ import annotations

import pytest

from tagcast.operators import reshape
from tagcast.plans import history
from tagcast.sources.registry import UnknownSourceError
from tests.conftest import assert_frames_match

CASES = [
    ("pivot_tag_points", history.pivot_tag_points, history.PIVOT_TAG_POINTS_SQL, ["instance_id", "timestamp"]),
    ("scan_tag_history", history.scan_tag_history, history.SCAN_TAG_HISTORY_SQL, ["instance_id", "timestamp"]),
    ("scan_sensor_range", history.scan_sensor_range, history.SCAN_SENSOR_RANGE_SQL, ["instance_id", "timestamp"]),
    ("tag_quality_report", history.tag_quality_report, history.TAG_QUALITY_REPORT_SQL, ["instance_id", "tag"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck, sf_dir, name, job, sql, keys):
    actual = job(spark, sf_dir).toPandas()
    expected = duck.sql(sql).df()
    assert_frames_match(actual, expected, keys, rel=1e-9, abs_tol=1e-9)


def test_tag_list_parsing():
    assert reshape.parse_tag_list(" outflow_cod, inflow_cod,outflow_cod ,", "outflow_nh3") == [
        "outflow_cod", "inflow_cod", "outflow_nh3"]
    assert reshape.parse_tag_list("a,b", "a") == ["a", "b"]


def test_query_data_routes_and_fails(spark, sf_dir):
    registry = history.default_registry(spark, sf_dir)
    with pytest.raises(UnknownSourceError):
        registry.query("mqtt", "inflow_cod", None, "2024-03-03 00:00:00", "2024-03-04 00:00:00", 900)
    empty = registry.query("database", "inflow_cod", "outflow_cod", "2030-01-01 00:00:00",
                           "2030-01-02 00:00:00", 900)
    assert empty.columns == ["instance_id", "timestamp", "inflow_cod", "outflow_cod"] and empty.count() == 0
    hist = history.query_history(spark, sf_dir)
    assert hist.columns == ["instance_id", "timestamp", "outflow_cod", "inflow_cod", "outflow_nh3"]
    assert hist.count() > 0


def test_predict_latest_matches_sql(spark, duck, sf_dir):
    from tagcast.plans import forecasting
    actual = forecasting.predict_latest(spark, sf_dir).toPandas()
    expected = duck.sql(forecasting.PREDICT_LATEST_SQL).df()
    assert_frames_match(actual, expected, ["instance_id", "target"], rel=1e-9, abs_tol=1e-9)
