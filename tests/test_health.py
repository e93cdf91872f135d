"""Health jobs against their reference SQL at sf0.01, plus the documented
golden cases on small made-up inputs."""

import os

import pytest
from pyspark.sql import functions as F

from qpulse.operators import health
from qpulse.plans import health as jobs
from tests.oracle import compare, duck

CASES = [
    ("parity_error_rate", ["seq"]),
    ("rolling_error_rate", ["seq"]),
    ("rolling_breaches", ["seq"]),
    ("window_error_rate", ["seq"]),
    ("alert_states", ["seq"]),
    ("threshold_alerts", ["seq"]),
    ("alert_episodes", ["start_seq"]),
    ("drift_zscores", ["seq"]),
    ("drift_alerts", ["seq"]),
    ("baseline_stats", ["backend_name"]),
    ("calibration_summary", None),
    ("calibration_series", ["position"]),
    ("latest_calibration_events", ["rank"]),
    ("recent_transitions", ["rank"]),
    ("daily_backend_health", ["backend_name", "day"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_job_matches_sql(spark, data_dir, name, key):
    root = os.path.join(data_dir, "sf0.01")
    con = duck(root)
    df = getattr(jobs, name)(spark, root)
    problems = compare(df, con, getattr(jobs, name.upper() + "_SQL"), key, tol=1e-9)
    assert not problems, problems[:5]


def _health_rows(spark, values, backend="b1"):
    rows = [(i, backend, 1_780_000_000 + 70 * i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "seq long, backend_name string, t long, error_rate double")
    return df.withColumn("time", F.timestamp_seconds("t")).drop("t").withColumn("shots", F.lit(1024))


def test_rolling_golden(spark):
    got = health.rolling_error_rate(_health_rows(spark, [0.0, 0.02, 0.10])).orderBy("seq").collect()
    assert [round(r.rolling_mean, 12) for r in got] == [0.0, 0.01, 0.04]
    got = health.rolling_error_rate(_health_rows(spark, [0.0, 0.02, 0.10, 0.20]), n=3).orderBy("seq").collect()
    assert got[-1].rolling_count == 3 and abs(got[-1].rolling_mean - 0.32 / 3) < 1e-12


def test_alert_states_golden(spark):
    got = health.alert_states(_health_rows(spark, [0.10, 0.10, 0.10])).orderBy("seq").collect()
    assert [r.level for r in got] == ["ok", "ok", "alert"]
    got = health.alert_states(_health_rows(spark, [0.10, 0.01, 0.10, 0.01, 0.01, 0.01]), breach=1).orderBy("seq").collect()
    assert [r.level for r in got] == ["alert"] * 5 + ["ok"]
    got = health.alert_states(_health_rows(spark, [0.05, 0.0500001]), breach=1, recovery=1).orderBy("seq").collect()
    assert [r.level for r in got] == ["ok", "alert"]


def test_drift_golden(spark):
    vals = [0.02, 0.021, 0.019, 0.020, 0.0205, 0.0195, 0.02, 0.0203, 0.10]
    got = health.drift_zscores(_health_rows(spark, vals)).orderBy("seq").collect()
    assert got[0].zscore is None and got[1].zscore is None
    assert abs(got[-1].zscore - 131.744) < 1e-3
    got = health.drift_zscores(_health_rows(spark, [0.0] * 10 + [0.5])).orderBy("seq").collect()
    assert got[-1].zscore is None


def test_parity_golden(spark):
    df = spark.createDataFrame(
        [(1, "b", {"00": 490, "11": 500, "01": 20, "10": 14}), (2, "b", {}), (3, "b", None)],
        "seq long, backend_name string, counts map<string,bigint>",
    )
    got = {r.seq: r for r in health.parity_error_rate(df).collect()}
    assert got[1].parity_error_rate == 34 / 1024 and got[1].total_count == 1024
    assert got[2].parity_error_rate == 0.0 and got[2].total_count == 0
    assert got[3].parity_error_rate == 0.0 and got[3].total_count == 0


def test_materialized_base_gives_same_alerts(spark, data_dir):
    v = jobs.valid(spark, os.path.join(data_dir, "sf0.001"))
    plain = {tuple(r) for r in health.threshold_alerts(health.prepare(v)).collect()}
    stored = {tuple(r) for r in health.threshold_alerts(health.prepare(v, materialize=True)).collect()}
    assert plain == stored


def test_a_long_history_is_dealt_to_more_tasks(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.01")
    expected = {tuple(r) for r in health.drift_alerts(jobs.valid(spark, root)).collect()}
    monkeypatch.setattr(health, "TASK_ROWS", 500)
    probes = jobs.prepared(spark, root)
    assert probes.rdd.getNumPartitions() >= jobs.probes(spark, root).count() / 500 > 8
    assert {tuple(r)[:4] for r in health.drift_alerts(probes).collect()} == {r[:4] for r in expected}
