"""Jobs that store their results: right rows, and nothing more from a second run."""

from __future__ import annotations

import pytest

from tagcast.plans import cleaning, control, monitoring, stored
from tests.conftest import assert_frames_match

# Job, the same rows without storing, the table appended to, and its rows' keys.
CASES = [
    (stored.land_control_log, monitoring.land_control_log, "control_log", ["instance_id", "timestamp"]),
    (stored.land_performance_log, monitoring.land_performance_log, "performance_log", ["instance_id", "timestamp", "model_type"]),
    (stored.current_configs, control.current_configs, "config_versions", ["instance_id"]),
    (stored.register_models, monitoring.register_models, "registrations", None),
    (stored.promote_shadow_models, control.promote_shadow_models, "config_versions", ["instance_id"]),
    (stored.auto_switch_models, monitoring.auto_switch_models, "config_versions", ["instance_id"]),
    (stored.control_decisions, control.control_decisions, "performance_log", ["instance_id", "timestamp"]),
]


@pytest.mark.parametrize("job,plain,table,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_second_run_adds_nothing(spark, small_dir, tmp_path, job, plain, table, keys):
    found, expected = job(spark, small_dir, str(tmp_path)), plain(spark, small_dir)
    if keys is None:
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    else:
        assert_frames_match(found.toPandas(), expected.toPandas(), keys)
    count = spark.read.parquet(f"{tmp_path}/{table}").count()
    job(spark, small_dir, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/{table}").count() == count > 0


def test_promotion_is_in_force_afterwards(spark, small_dir, tmp_path):
    promoted = {r.instance_id: r.formal_model_path for r in stored.promote_shadow_models(spark, small_dir, str(tmp_path)).where("promoted").collect()}
    versions = spark.read.parquet(f"{tmp_path}/config_versions")
    resolved = {r.instance_id: r.formal_model_path for r in control.cfg.resolve_configs(versions).collect()}
    assert promoted and all(resolved[i] == path for i, path in promoted.items())


def test_landed_records_and_settings_stay_the_same(spark, small_dir):
    assert stored.ingest_sensor_records(spark, small_dir).exceptAll(cleaning.ingest_sensor_records(spark, small_dir)).count() == 0
    assert stored.resolve_configs(spark, small_dir).count() == control.resolve_configs(spark, small_dir).count()
