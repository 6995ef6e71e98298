"""Model-predictive decisions on request and their logs."""

from __future__ import annotations

import datetime as dt

import pytest

from tagcast.operators import records


def test_newest_minute_is_averaged_and_never_filled(spark):
    day = dt.datetime(2024, 3, 14)
    rows = [("a", day + dt.timedelta(minutes=1), 5.0, 7.0), ("a", day + dt.timedelta(minutes=3, seconds=2), 1.0, None),
            ("a", day + dt.timedelta(minutes=3, seconds=50), 2.0, None), ("a", day + dt.timedelta(days=2), 9.0, 9.0),
            ("b", day, None, None), ("late", day - dt.timedelta(seconds=1), 1.0, 1.0)]
    typed = spark.createDataFrame(rows, "instance_id string, timestamp timestamp, x double, y double")
    found = records.newest_snapshots(typed, "2024-03-14 00:00:00", "2024-03-15 00:00:00", 60, ["x", "y"])
    assert sorted((r.instance_id, r.timestamp, tuple(r.tag_values.items())) for r in found.collect()) == [
        ("a", day + dt.timedelta(minutes=3), (("x", 1.5), ("y", None))), ("b", day, (("x", None), ("y", None)))]
