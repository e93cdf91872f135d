"""Streams equal their batch forms, across micro-batch splits and a restart."""

import json
import os
import random
import statistics
import tempfile
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from qpulse.operators import health, ledger
from qpulse.plans import streams
from qpulse.sources.probes import valid_probes
from qpulse.streaming import jobs


def _split_copy(spark, src_root, dst_root, name, parts, key="seq"):
    """Copy a table into ``parts`` files by ranges of ``key`` (derived input for split tests)."""
    df = spark.read.parquet(os.path.join(src_root, f"{name}.parquet"))
    bounds = df.agg(F.min(key), F.max(key)).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    folder = os.path.join(dst_root, f"{name}.parquet")
    for i in range(parts):
        lo = bounds[0] + i * step
        part = df.filter((F.col(key) >= lo) & (F.col(key) < lo + step))
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    return folder


@pytest.fixture(scope="module")
def split_root(spark, data_dir):
    root = tempfile.mkdtemp(prefix="qpulse-split-")
    src = os.path.join(data_dir, "sf0.001")
    for name in ["probe_results", "iteration_events", "result_messages", "task_messages"]:
        _split_copy(spark, src, root, name, 3)
    for name in ["experiments", "run_vectors", "api_requests"]:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_health_scans_go_on_from_the_state_of_earlier_probes(spark, tmp_path):
    """Made-up probes of two backends, one of them busy, against one plain loop over all of them."""

    def stored(rows, name):
        rows.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    rng = random.Random(9)
    start, rows = datetime(2026, 6, 1, tzinfo=UTC), []
    for seq in range(600):
        rate = rng.choice([0.01, 0.04, 0.05, 0.3]) if seq % 97 < 60 else 0.02
        rows.append((seq, "busy" if seq % 10 else "calm", start, rate, 100, start + timedelta(seconds=7 * seq)))
    schema = "seq long, backend_name string, time timestamp, error_rate double, shots int, received_at timestamp"
    state, got = None, {}
    for lo, hi in ((0, 1), (1, 130), (130, 130), (130, 600)):
        found = stored(health.arrival_health(spark.createDataFrame(rows[lo:hi], schema), state=state, chunk_rows=37), f"rows{lo}-{hi}")
        state = stored(health.next_health_state(found, state), f"state{lo}-{hi}")
        got |= {r.seq: r for r in found.collect()}
    assert set(got) == set(range(600)) and state.count() == 2
    step = lambda level, run, bad, limits: "alert" if bad and run == limits[0] else "ok" if not bad and run == limits[1] else level
    for name in ("busy", "calm"):
        rates, window, alert, drift = [], [], ["ok", 0, None], ["ok", 0, None]
        for seq, backend, _, rate, _, at in rows:
            if backend != name:
                continue
            row, minute = got[seq], int(at.timestamp()) // 60
            z = None
            if len(rates) > 1 and statistics.stdev(rates) > 0:
                z = (rate - statistics.fmean(rates)) / statistics.stdev(rates)
            rates.append(rate)
            window = [x for x in window if x[0] == minute] + [(minute, rate)]
            mean = statistics.fmean(x for _, x in window)
            for track, bad, limits in ((alert, mean > 0.05, (3, 3)), (drift, None if z is None else abs(z) > 3, (2, 2))):
                if bad is not None:
                    track[1:] = [track[1] + 1 if bad == track[2] else 1, bad]
                    track[0] = step(track[0], track[1], bad, limits)
            assert row.rolling_mean == pytest.approx(statistics.fmean(rates[-10:])) and row.rolling_count == min(len(rates), 10)
            assert row.window_mean == pytest.approx(mean) and row.window_count == len(window)
            assert (row.alert_level, row.alert_breaches + row.alert_oks) == (alert[0], alert[1]), seq
            assert (row.zscore is None) == (z is None) and (z is None or row.zscore == pytest.approx(z, abs=1e-9))
            assert z is None or (row.drift_level, row.drift_breaches + row.drift_oks) == (drift[0], drift[1]), seq


def test_ingest_exactly_once(spark, split_root):
    out = tempfile.mkdtemp(prefix="qpulse-ingest-")
    paths = jobs.run_calibration_ingest(spark, split_root, out, max_files=1)
    jobs.run_calibration_ingest(spark, split_root, out, max_files=1)
    events = spark.read.parquet(paths["events"])
    quarantine = spark.read.parquet(paths["quarantine"])
    raw = spark.read.parquet(os.path.join(split_root, "probe_results.parquet"))
    assert events.count() + quarantine.count() == raw.count()
    assert events.select("seq").distinct().count() == events.count()


def test_submissions_without_a_task_fail(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    plain = jobs.run_submission_intake(spark, root, str(tmp_path / "plain"))
    queued = [r.key for r in spark.read.json(plain["tasks"]).select("key").orderBy("key").collect()]
    at = datetime(2026, 6, 1, tzinfo=UTC)
    failures = spark.createDataFrame([(queued[0], at, "broker down"), ("unknown", at, "x")], "request_id string, failed_at timestamp, error string")
    paths = jobs.run_submission_intake(spark, root, str(tmp_path / "out"), failures)
    assert [r.key for r in spark.read.json(paths["tasks"]).select("key").orderBy("key").collect()] == queued[1:]
    before, after = (spark.read.parquet(x["ledger"]) for x in (plain, paths))
    changed = after.exceptAll(before).collect()
    assert [(r.id, r.status, r.result, r.error) for r in changed] == [(queued[0], "failed", None, "failed to enqueue: broker down")]
    assert changed[0].completed_at is not None and before.count() == after.count()
