"""Sensor quality and transport delays: worked examples, and the delays against SQL."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagcast.operators import delays, tag_quality
from tagcast.plans import features
from tests.conftest import assert_frames_match

START = dt.datetime(2024, 3, 1)


def test_quality_of_one_sensor(spark):
    # Hours, value, status, arrival; the runs of 2.0 and the gap cross days.
    rows = [(0, 1.0, "ONLINE", 1), (1, 5.0, "ONLINE", 2), (1, 2.0, "ONLINE", 9), (2, 9.0, "online", 3), (23, 2.0, "ONLINE", 4),
            (25, 2.0, "ONLINE", 5), (25, 2.0, "ONLINE", 5), (26, float("nan"), "ONLINE", 6), (80, 3.0, "ONLINE", 7), (81, 3.0, None, 8)]
    stored = [("p", "do", START + dt.timedelta(hours=h), v, s, n) for h, v, s, n in rows]
    stored.append(("p", "dead", START, 1.0, "BAD", 20))
    frame = spark.createDataFrame(stored, "instance_id string, tag string, time timestamp, value double, status string, seq long")
    dead, do = tag_quality.tag_quality(frame).orderBy("tag").collect()
    assert tuple(dead)[2:] == (1, 0.0, 0, 0, None, None, None, 0)
    assert tuple(do)[2:] == (9, 7 / 9, 6, 5, START, START + dt.timedelta(hours=80), 55 * 3600.0, 3)


def test_flat_runs_and_gaps_cross_days(spark):
    # Hours and values; a run may fill whole days, end with one, or begin inside one.
    series = {"long": [(1, 1.0), (5, 2.0), (30, 2.0), (54, 2.0), (78, 2.0), (79, 3.0), (100, 3.0)], "one": [(3, 7.0), (30, 7.0), (31, 7.0)],
              "none": [(0, 1.0), (24, 2.0), (48, 1.0)], "inside": [(0, 1.0), (1, 2.0), (2, 2.0), (3, 2.0), (4, 1.0), (24, 1.0)]}
    rows = [("p", tag, START + dt.timedelta(hours=h), v, "ONLINE", n) for tag, points in series.items() for n, (h, v) in enumerate(points)]
    frame = spark.createDataFrame(rows, "instance_id string, tag string, time timestamp, value double, status string, seq long")
    found = {r.tag: (r.longest_flat, r.longest_gap_s / 3600) for r in tag_quality.tag_quality(frame).collect()}
    assert found == {"long": (4, 25.0), "one": (3, 27.0), "none": (1, 24.0), "inside": (3, 20.0)}


def test_tasks_group_a_bounded_number_of_points(spark):
    times = F.timestamp_seconds(F.lit(1_709_251_200) + F.col("id") * 600)
    history = spark.range(20_000).select(F.concat(F.lit("p"), F.col("id") % 2).alias("instance_id"), F.concat(F.lit("do"), F.col("id") % 3).alias("tag"),
                                         times.alias("time"), F.rand(1).alias("value"), F.lit("ONLINE").alias("status"), F.col("id").alias("seq"))
    points = tag_quality.stored_points(history, task_rows=500)
    sizes = points.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.sum() == 20_000 and sizes.max() <= 5 * 500


@pytest.mark.parametrize("block_rows", [50_000, 7, 2])
def test_planted_delay_is_found_in_blocks_of_any_size(spark, block_rows):
    x = np.random.default_rng(1).normal(100, 5, 40)
    rows = [("a", START + dt.timedelta(hours=i), float(x[i]), float(3 * x[i - 4]) if i >= 4 else None) for i in range(40)]
    rows += [("flat", START + dt.timedelta(hours=i), 0.1, float(i)) for i in range(5)]
    rows += [("once", START, 1.0, 1.0)]
    frame = spark.createDataFrame(rows, "instance_id string, timestamp timestamp, x double, y double")
    intervals = spark.createDataFrame([("a", 60.0), ("flat", 60.0), ("once", None)], "instance_id string, interval_min double")
    found = delays.transport_delays(frame, intervals, "x", "y", hours=6, block_rows=block_rows).collect()
    a = {r.delay_rows: r for r in found if r.instance_id == "a"}
    assert [k for k, r in a.items() if r.best] == [4] and a[4].correlation == pytest.approx(1.0) and a[4].delay_min == 240.0
    for k in range(7):
        pairs = [(x[i - k], 3 * x[i - 4]) for i in range(max(k, 4), 40)]
        assert a[k].n_pairs == len(pairs) and a[k].correlation == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1])
    flat = sorted((r.delay_rows, r.n_pairs, r.correlation, r.best) for r in found if r.instance_id == "flat")
    assert flat == [(k, max(5 - k, 0), None, False) for k in range(7)]
    assert not [r for r in found if r.instance_id == "once"]


def test_transport_delays_match_sql(spark, duck, sf_dir):
    actual = features.find_transport_delays(spark, sf_dir).toPandas()
    expected = duck.sql(features.FIND_TRANSPORT_DELAYS_SQL).df()
    assert_frames_match(actual, expected, ["instance_id", "delay_rows"], rel=1e-7, abs_tol=1e-7)
