"""When runs ran and what their backend was like: made-up runs against plain loops, and whole tables against SQL."""

import os
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from qpulse.operators import runs
from qpulse.plans import ledger, telemetry
from tests.oracle import compare, duck

START = datetime(2026, 6, 1, 22, tzinfo=UTC)
PERIOD = "experiment_id string, algorithm string, status string, backend_name string, run_started_at timestamp, completed_at timestamp"


def _periods(seed, n=120):
    """Runs of up to three days, many of which begin where others end."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        a = 600 * rng.randrange(0, 900)
        out.append((f"e{i:03}", "vqe", rng.choice(["completed", "failed"]), rng.choice("xxxy"), a, a + 600 * rng.choice([0, 1, 3, 7, 200, 400])))
    return out


def _frame(spark, rows):
    at = lambda s: START + timedelta(seconds=s)
    return spark.createDataFrame([(*r[:4], at(r[4]), at(r[5])) for r in rows], PERIOD)


def test_backend_load_counts_every_moment(spark):
    rows = _periods(1)
    # All times are multiples of ten minutes, so each slot of that length is busy as a whole or not at all.
    slots, begun, met = defaultdict(list), defaultdict(int), defaultdict(set)
    for i, _, _, backend, a, b in rows:
        for t in range(a, b, 600):
            slots[backend, t // 3600].append(t)
            met[backend, t // 3600].add(i)
        begun[backend, a // 3600] += a < b
    want = {
        k: (len(met[k]), begun[k], 600.0 * len(ts), 600.0 * len(set(ts)), max(ts.count(t) for t in set(ts))) for k, ts in slots.items()
    }
    got = runs.backend_load(_frame(spark, rows)).collect()
    hour = lambda r: int((r.hour - START.replace(tzinfo=None)).total_seconds()) // 3600
    assert {(r.backend_name, hour(r)): (r.runs, r.started_runs, r.run_s, r.busy_s, r.peak_runs) for r in got} == want


def test_runs_meet_alerts_once_however_many_days_they_share(spark):
    rows = _periods(2)
    alerts = [("x", 1, 0, 1_200), ("x", 2, 90_000, 400_000), ("y", 3, 50_000, None), ("z", 4, 0, None), ("x", 5, 600_000, None)]
    at = lambda s: None if s is None else START + timedelta(seconds=s)
    episodes = spark.createDataFrame([(b, q, at(s), at(e)) for b, q, s, e in alerts], "backend_name string, start_seq long, started_at timestamp, ended_at timestamp")
    want = {}
    for i, _, status, backend, a, b in rows:
        for other, seq, s, e in alerts:
            shared = min(b, b if e is None else e) - max(a, s)
            if status == "completed" and backend == other and shared > 0:
                want[i, seq] = (shared, pytest.approx(shared / (b - a)))
    got = runs.alert_affected_runs(_frame(spark, rows), episodes).collect()
    assert len(got) == len(want) > 20
    assert {(r.experiment_id, r.episode_seq): (r.overlap_s, r.overlap_share) for r in got} == want
    assert runs.alert_affected_runs(_frame(spark, rows).limit(0), episodes).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql,key",
    [
        (ledger.run_periods, ledger.RUN_PERIODS_SQL, ["experiment_id"]),
        (ledger.alert_affected_runs, ledger.ALERT_AFFECTED_RUNS_SQL, ["experiment_id", "episode_seq"]),
        (ledger.experiment_timeline, ledger.EXPERIMENT_TIMELINE_SQL, ["experiment_id", "position"]),
        (telemetry.warm_start_parameters, telemetry.WARM_START_PARAMETERS_SQL, ["experiment_id"]),
    ],
)
def test_job_matches_sql(spark, data_dir, folder, job, sql, key):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no tables in {root}")
    problems = compare(job(spark, root), duck(root), sql, key, tol=1e-9)
    assert not problems, problems[:5]
