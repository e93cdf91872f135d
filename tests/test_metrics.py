"""Operational-metric jobs against reference SQL, and counter resets."""

import datetime as dt
import os

import pytest

from qpulse.operators import metrics
from qpulse.plans import metrics as jobs
from tests.oracle import compare, duck


@pytest.mark.parametrize("name,key", [("counter_rate", ["metric", "series", "time"]), ("queue_depth", ["series", "time"]),
                                      ("latest_gauges", ["metric", "series"])])
def test_job_matches_sql(spark, data_dir, name, key):
    root = os.path.join(data_dir, "sf0.01")
    problems = compare(getattr(jobs, name)(spark, root), duck(root), getattr(jobs, name.upper() + "_SQL"), key, tol=1e-9)
    assert not problems, problems[:5]


def test_counter_reset(spark):
    t0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    rows = [("x_total", "s", t0 + dt.timedelta(seconds=15 * i), v) for i, v in enumerate([10.0, 20.0, 5.0, 8.0, 8.0])]
    rows.append(rows[1])
    df = spark.createDataFrame(rows, "metric string, series string, time timestamp, value double")
    got = [r for r in metrics.counter_rate(df).orderBy("time").collect()]
    assert got[0].increase is None and got[0].samples_in_range == 1
    assert got[2].increase == 15.0
    assert got[4].samples_in_range == 5 and got[4].increase == 10 + 5 + 3 + 0


def test_counter_rate_same_for_any_chunk_size(spark, data_dir):
    samples = jobs.samples(spark, os.path.join(data_dir, "sf0.01"))
    a = {(r.metric, r.series, r.time): (r.samples_in_range, r.increase) for r in metrics.counter_rate(samples, chunk_s=60).collect()}
    b = {(r.metric, r.series, r.time): (r.samples_in_range, r.increase) for r in metrics.counter_rate(samples, chunk_s=86_400).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        assert (a[k][1] is None) == (b[k][1] is None)
        if a[k][1] is not None:
            assert abs(a[k][1] - b[k][1]) < 1e-6
