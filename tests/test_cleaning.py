"""Cleaning jobs against the same results stated in DuckDB SQL, plus worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagcast.functions.sql import nan_to_null_sql
from tagcast.operators import clean, reshape
from tagcast.plans import cleaning
from tests.conftest import assert_frames_match

CASES = [
    ("ingest_sensor_records", cleaning.ingest_sensor_records, cleaning.INGEST_SENSOR_RECORDS_SQL, []),
    ("dedupe_readings", cleaning.dedupe_readings, cleaning.DEDUPE_READINGS_SQL, ["instance_id", "timestamp"]),
    ("clip_outliers_iqr", cleaning.clip_outliers_iqr, cleaning.CLIP_OUTLIERS_IQR_SQL, ["instance_id", "timestamp"]),
    ("clip_outliers_sigma", cleaning.clip_outliers_sigma, cleaning.CLIP_OUTLIERS_SIGMA_SQL,
     ["instance_id", "timestamp"]),
    ("fill_gaps", cleaning.fill_gaps, cleaning.FILL_GAPS_SQL, ["instance_id", "timestamp"]),
    ("clean_sensor_series", cleaning.clean_sensor_series, cleaning.CLEAN_SENSOR_SERIES_SQL,
     ["instance_id", "timestamp"]),
    ("resample_sensor_records", cleaning.resample_sensor_records, cleaning.RESAMPLE_SENSOR_RECORDS_SQL,
     ["instance_id", "timestamp"]),
    ("infer_sampling_interval", cleaning.infer_sampling_interval, cleaning.INFER_SAMPLING_INTERVAL_SQL,
     ["instance_id"]),
    ("chronological_split", cleaning.chronological_split, cleaning.CHRONOLOGICAL_SPLIT_SQL,
     ["instance_id", "timestamp"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck, sf_dir, name, job, sql, keys):
    actual = job(spark, sf_dir).toPandas()
    expected = duck.sql(sql).df()
    if not keys:
        keys = list(actual.columns[:3])
    assert_frames_match(actual, expected, keys, rel=1e-9, abs_tol=1e-9)


def test_iqr_worked_examples(spark):
    rows = [("a", i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])]
    rows += [("b", i, float(v)) for i, v in enumerate([1] * 9 + [0])]
    df = spark.createDataFrame(rows, "instance_id string, t int, x double")
    out = {(r.instance_id, r.t): r.x for r in clean.clip_iqr(df, ["x"]).collect()}
    assert [out[("a", i)] for i in range(5)] == [1, 2, 3, 4, 9]
    assert [out[("b", i)] for i in range(10)] == [1.0] * 10


def test_fill_worked_example(spark):
    values = [None, 0.0] + [None] * 12 + [13.0, None]
    base = dt.datetime(2024, 3, 1)
    rows = [("a", base + dt.timedelta(minutes=7 * i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "instance_id string, timestamp timestamp, x double")
    got = [r.x for r in clean.fill_gaps(df, ["x"]).orderBy("timestamp").collect()]
    assert got == [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10, 10, 13, 13]


def test_fill_crosses_chunks(spark):
    """A gap spanning several hour chunks still interpolates by position."""
    base = dt.datetime(2024, 3, 1)
    values = [1.0] + [None] * 5 + [7.0] + [None] * 3
    rows = [("a", base + dt.timedelta(hours=2 * i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "instance_id string, timestamp timestamp, x double")
    got = [r.x for r in clean.fill_gaps(df, ["x"]).orderBy("timestamp").collect()]
    assert got == [1, 2, 3, 4, 5, 6, 7, 7, 7, 7]


def test_fill_crosses_blocks(spark):
    """Gaps at the ends of a block, and blocks without any value, use the nearest values of other blocks."""
    base = dt.datetime(2024, 3, 1)
    values = [None, None, None, 3.0, None, None, None, None, None, 9.0, None, None, None]
    rows = [(key, base + dt.timedelta(minutes=i), v, None) for key in "ab" for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "instance_id string, timestamp timestamp, x double, empty double")
    for block_rows in (1, 2, 3, 5, 50):
        got = clean.fill_gaps(df, ["x", "empty"], block_rows=block_rows).orderBy("instance_id", "timestamp").collect()
        assert [r.x for r in got] == 2 * [3, 3, 3, 3, 4, 5, 6, 7, 8, 9, 9, 9, 9]
        assert all(r.empty is None for r in got)


def test_resample_worked_example(spark):
    rows = [("a", dt.datetime(2024, 1, 2, 0, 1), 1.0), ("a", dt.datetime(2024, 1, 2, 0, 15), 2.0)]
    df = spark.createDataFrame(rows, "instance_id string, timestamp timestamp, x double")
    got = [(r.timestamp, r.x) for r in reshape.resample(df, ["x"], 420).orderBy("timestamp").collect()]
    assert got == [(dt.datetime(2024, 1, 2, 0, 0), 1.0), (dt.datetime(2024, 1, 2, 0, 7), None),
                   (dt.datetime(2024, 1, 2, 0, 14), 2.0)]


def test_time_parsing_rules(spark):
    texts = ["2024-03-01 10:00:00", " 2024-03-01T10:00:00  ", "2024/03/01 10:00:00", "2024-02-30 10:00:00",
             "2024-03-01 25:00:00", "03-01-2024 10:00:00", "", "N/A", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from tagcast.functions.columns import parse_record_time
    got = [r.p for r in df.select(parse_record_time("t").alias("p")).collect()]
    assert got[0] == dt.datetime(2024, 3, 1, 10) and got[1] == dt.datetime(2024, 3, 1, 10)
    assert all(g is None for g in got[2:])


def test_split_counts(spark):
    from tagcast.operators import series, splits
    base = dt.datetime(2024, 3, 1)
    df = spark.createDataFrame([("a", base + dt.timedelta(minutes=i)) for i in range(90)],
                               "instance_id string, timestamp timestamp")
    out = splits.chronological_split(series.with_positions(df))
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 62, "validate": 13, "test": 15}
    folds = splits.time_series_folds(series.with_positions(
        spark.createDataFrame([("a", base + dt.timedelta(minutes=i)) for i in range(10)],
                              "instance_id string, timestamp timestamp")))
    per = folds.groupBy("fold", "role").agg(F.count(F.lit(1)).alias("n")).collect()
    got = {(r.fold, r.role): r.n for r in per}
    assert got == {(0, "train"): 4, (0, "test"): 2, (1, "train"): 6, (1, "test"): 2,
                   (2, "train"): 8, (2, "test"): 2}


def test_resample_spine_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(reshape, "SPINE_CHUNK", 3)
    rows = [("a", dt.datetime(2024, 1, 2, 0, 1), 1.0), ("a", dt.datetime(2024, 1, 2, 1, 40), 2.0),
            ("b", dt.datetime(2024, 1, 3, 5, 0), 3.0)]
    df = spark.createDataFrame(rows, "instance_id string, timestamp timestamp, x double")
    got = reshape.resample(df, ["x"], 420).orderBy("instance_id", "timestamp").collect()
    a = [r for r in got if r.instance_id == "a"]
    assert len(a) == 15 and a[0].x == 1.0 and a[-1].x == 2.0 and all(r.x is None for r in a[1:-1])
    assert [(r.timestamp, r.x) for r in got if r.instance_id == "b"] == [(dt.datetime(2024, 1, 3, 4, 54), 3.0)]


def test_measurements_that_are_no_numbers_become_null(spark):
    rows = spark.createDataFrame([(0, "1.5"), (1, "NaN"), (2, "offline"), (3, None)], "id int, x string")
    assert [r.x for r in rows.orderBy("id").selectExpr(f"{nan_to_null_sql('x')} AS x").collect()] == [1.5, None, None, None]
