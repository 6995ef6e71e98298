"""Periodic forecasts: many small batches must give what one batch with all points gives."""

from datetime import datetime, timedelta

import pytest

from tagcast.operators.bundle import ForecastBundle, TargetModel
from tagcast.schemas import TAG_POINT_SCHEMA
from tagcast.streaming.predictions import PeriodicForecast


@pytest.mark.parametrize("features", [["inflow_nh3_mean_8h", "inflow_cod_lag4h"], ["inflow_nh3_ewma_24h"]])
def test_small_batches_of_a_sparse_plant(spark, tmp_path, features):
    start = datetime(2024, 1, 1)
    points = [("a", "inflow_nh3", start + timedelta(hours=5 * i), float(i * i % 17), "ONLINE", i) for i in range(26)]
    # The last COD row is older than the look-back and is the mean of two points.
    points[1:1] = [("a", "inflow_cod", start + timedelta(minutes=m), v, "ONLINE", 100 + m) for m, v in ((1, 10.0), (9, 30.0))]
    bundle = ForecastBundle("test", "adaptive", None, 8, [TargetModel("t", "t", features, coefficients=dict.fromkeys(features, 1.0))])

    def last(name: str, cuts: list[int]) -> float:
        job = PeriodicForecast(str(tmp_path / name), bundle, ["inflow_cod", "inflow_nh3"])
        for number, (low, high) in enumerate(zip([0, *cuts], [*cuts, len(points)])):
            job.process(spark.createDataFrame(points[low:high], TAG_POINT_SCHEMA), number)
        found = spark.read.parquet(str(tmp_path / name / "predictions")).where(f"batch_id = {number}").collect()
        return found[0]["prediction"]

    whole = last("whole", [])
    assert whole is not None
    assert last("parts", [22, 24, 26]) == pytest.approx(whole)
