"""Worked control sequences: every outcome of the fold, and one model-predictive step."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tagcast.operators import configs as cfg

BASE = dt.datetime(2024, 3, 1)


def _configs(spark, extra=None):
    body = {"featureBindings": [{"type": "CV", "featureName": "cv", "physicalTag": "cv"}]}
    body.update(extra or {})
    rows = [(1, "p1", None, json.dumps(body), BASE, BASE, True)]
    return spark.createDataFrame(rows, "config_id bigint, instance_id string, controller_name string, "
                                       "config_json string, created_at timestamp, updated_at timestamp, "
                                       "is_active boolean")


def _ticks(spark, values):
    rows = [(i + 1, "p1", BASE + dt.timedelta(minutes=i), {"cv": float(v), "other": 1.0},
             BASE + dt.timedelta(minutes=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "tick_id bigint, instance_id string, timestamp timestamp, "
                                       "tag_values map<string,double>, received_at timestamp")


def test_config_resolution_newest_non_null(spark):
    rows = [
        (1, "p1", "a", json.dumps({"targetSP": 40.0, "deadbandLower": 39.0, "controllerName": "A"}),
         BASE, BASE, True),
        (2, "p1", None, json.dumps({"targetSP": None, "deadbandLower": 38.0}), BASE,
         BASE + dt.timedelta(hours=1), False),
        (3, "p1", None, '{"targetSP": 41', BASE, BASE + dt.timedelta(hours=2), True),
    ]
    versions = spark.createDataFrame(rows, "config_id bigint, instance_id string, controller_name string, "
                                           "config_json string, created_at timestamp, updated_at timestamp, "
                                           "is_active boolean")
    got = cfg.resolve_configs(versions).collect()[0]
    assert (got.target_sp, got.deadband_lower, got.controller_name) == (40.0, 38.0, "A")
    assert (got.deadband_upper, got.mv_max_change, got.good_threshold) == (50.5, 10.0, 0.9)
    assert [r.config_id for r in cfg.unparsed_versions(versions).collect()] == [3]


def test_control_decisions_match_sql(spark, duck, sf_dir):
    from tagcast.plans import control as plans
    from tests.conftest import assert_frames_match
    actual = plans.control_decisions(spark, sf_dir).toPandas()
    expected = duck.sql(plans.CONTROL_DECISIONS_SQL).df()
    assert_frames_match(actual, expected, ["instance_id", "timestamp"], rel=1e-9, abs_tol=1e-9)


def test_control_history_matches_sql(spark, duck, sf_dir):
    from tagcast.plans import control as plans
    from tests.conftest import assert_frames_match
    actual = plans.control_history(spark, sf_dir).toPandas()
    expected = duck.sql(plans.CONTROL_HISTORY_SQL).df()
    assert_frames_match(actual, expected, ["instance_id", "rank"], rel=1e-9, abs_tol=1e-9)
