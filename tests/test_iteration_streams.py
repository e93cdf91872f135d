"""Live optimizer telemetry: repeated and late messages, across micro-batches and restarts. All messages are made up."""

import os
import time
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from qpulse.operators import telemetry
from qpulse.plans import streams
from qpulse.sources.messages import usable_iterations
from qpulse.streaming import jobs
from tests.oracle import compare, duck

START = datetime(2026, 6, 1, 12, tzinfo=UTC)


def _message(seq, at, run="r", energy=-1.0, text=None):
    when = START + timedelta(seconds=at)
    return (seq, when + timedelta(seconds=1), text or when.isoformat(), run, seq, [0.5], energy, 1.0, 0.5, 1, 0)


def _deliver(spark, root, rows):
    """One more file of the topic, newer than those before it."""
    spark.createDataFrame(rows, jobs.SCHEMAS["iteration_events"]).coalesce(1).write.mode("append").parquet(f"{root}/iteration_events.parquet")
    time.sleep(1.1)


def test_windows_are_written_once_at_their_close(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    _deliver(spark, root, [_message(1, 5, energy=-1.0), _message(2, 15, energy=-3.0), _message(2, 15, energy=-3.0), _message(3, 70), _message(4, 2_000)])
    _deliver(spark, root, [_message(5, 4_000), _message(6, 4_010, run="other")])
    got = {(r.experiment_id, r.window_start): r for r in jobs.run_window_totals(spark, root, out, max_files=1).collect()}
    at = lambda seconds: (START + timedelta(seconds=seconds)).replace(tzinfo=None)
    assert set(got) == {("r", at(0)), ("r", at(60)), ("r", at(1_980))}
    assert (got["r", at(0)].iteration_count, got["r", at(0)].avg_energy, got["r", at(0)].best_energy) == (2, -2.0, -3.0)
    # One message for a closed window, one for a window that never opened; then time goes on.
    _deliver(spark, root, [_message(7, 20), _message(8, 200), _message(9, 9_000)])
    closed = jobs.run_window_totals(spark, root, out, max_files=1)
    assert closed.count() == closed.select("experiment_id", "window_start").distinct().count() == 5
    usable = usable_iterations(spark.read.parquet(f"{root}/iteration_events.parquet"))
    seen = {(r.experiment_id, r.window_start): (r.iteration_count, r.is_final, r.late_count) for r in telemetry.compare_totals(closed, usable).collect()}
    assert seen == {
        ("r", at(0)): (3, True, 1),
        ("r", at(60)): (1, True, 0),
        ("r", at(180)): (1, False, None),
        ("r", at(1_980)): (1, True, 0),
        ("r", at(3_960)): (1, True, 0),
        ("other", at(3_960)): (1, True, 0),
        ("r", at(9_000)): (1, False, None),
    }


@pytest.mark.parametrize("max_files", [None, 1])
def test_unlate_topic_has_no_late_messages(spark, tmp_path, max_files):
    root = str(tmp_path / "in")
    rows = [_message(i, 7 * i, run=f"r{i % 3}") for i in range(300)]
    for part in (rows[:120], rows[120:]):
        _deliver(spark, root, part)
    closed = jobs.run_window_totals(spark, root, str(tmp_path / "out"), max_files=max_files)
    want = Counter((f"r{i % 3}", 7 * i // 60) for i in range(300) if (7 * i // 60 + 1) * 60 <= 7 * 299 - 600)
    got = {(r.experiment_id, int((r.window_start - START.replace(tzinfo=None)).total_seconds()) // 60): r.iteration_count for r in closed.collect()}
    assert got == want


@pytest.mark.parametrize("name,key", [("iteration_metrics_ingest", ["seq"]), ("stream_window_totals", ["experiment_id", "window_start"])])
def test_job_matches_sql(spark, data_dir, name, key):
    root = os.path.join(data_dir, "sf0.01")
    problems = compare(getattr(streams, name)(spark, root), duck(root), getattr(streams, name.upper() + "_SQL"), key, tol=1e-9)
    assert not problems, problems[:5]
