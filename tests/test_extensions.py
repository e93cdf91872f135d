"""Documented extensions: convergence transitions, emission policies, the
health-state timeline, iteration costs, topic routing and evolved ledger reads."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from qpulse.operators import health, scan, telemetry
from qpulse.sources.tables import read_ledger

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def test_neighbour_value_across_chunks(spark):
    rows = [("k", t, t) for t in range(20)] + [("j", t, 100 + t) for t in range(0, 20, 3)]
    df = spark.createDataFrame(rows, "key string, t long, seq long").withColumn("_chunk", F.floor(F.col("t") / 4).cast("long"))
    nxt = {r.seq: r.n for r in scan.neighbour_value(df, ["key"], ["t", "seq"], "t", "n", "next").collect()}
    prv = {r.seq: r.p for r in scan.neighbour_value(df, ["key"], ["t", "seq"], "t", "p", "previous").collect()}
    assert nxt[3] == 4 and nxt[19] is None and prv[0] is None and prv[4] == 3
    assert nxt[100] == 3 and prv[103] == 0 and nxt[118] is None


def test_convergence_transitions_debounce(spark):
    energies = [1.0, 0.9, 0.8, 0.7, 0.7, 0.7, 0.7, 0.8, 0.9, 1.0]
    rows = [(i, "r", i + 1, e) for i, e in enumerate(energies)]
    df = spark.createDataFrame(rows, "seq long, experiment_id string, iteration int, energy double")
    got = [(r.iteration, r.previous_state, r.state) for r in telemetry.convergence_transitions(df, unstable_sd=10.0).orderBy("iteration").collect()]
    assert got == [(4, None, "improving"), (7, "improving", "plateau"), (10, "plateau", "regressing")]


def test_window_emission_policies(spark):
    rows = [(1, "r", T0, 1, -1.0, -1.0, 0.0), (2, "r", T0, 2, -1.0, -1.0005, 0.0), (3, "r", T0, 3, -1.2, -1.5, 0.0)]
    snaps = spark.createDataFrame(
        rows, "seq long, experiment_id string, window_start timestamp, iteration_count int, avg_energy double, best_energy double, quantum_classical_ratio double"
    )
    assert telemetry.window_emission(snaps, "every").count() == 3
    assert [r.seq for r in telemetry.window_emission(snaps, "change").orderBy("seq").collect()] == [1, 3]
    close = telemetry.window_emission(snaps, "close").collect()
    assert [(r.seq, r.is_final) for r in close] == [(3, True)]


def test_health_state_timeline(spark):
    rows = [(1, "b", T0, 0.01), (2, "b", T0 + dt.timedelta(seconds=60), 0.07), (3, "b", T0 + dt.timedelta(seconds=2000), 0.2)]
    df = spark.createDataFrame(rows, "seq long, backend_name string, time timestamp, error_rate double")
    got = [(r.state, r.previous_state) for r in health.backend_health_states(df).orderBy("since").collect()]
    assert got == [("healthy", "unknown"), ("degraded", "healthy"), ("stale", "degraded"), ("unhealthy", "stale"), ("stale", "unhealthy")]


def test_iteration_costs(spark):
    # Backend calls made up for the test.
    calls = spark.createDataFrame(
        [("r", 1, 1.0, 1, False), ("r", 1, 0.5, 0, True), ("r", 2, 2.0, 0, False)],
        "experiment_id string, iteration int, wait_s double, retries int, breaker_tripped boolean",
    )
    walls = spark.createDataFrame([("r", 1, 2.0), ("r", 2, 1.5)], "experiment_id string, iteration int, wall_s double")
    got = {r.iteration: r for r in telemetry.iteration_costs(calls, walls).collect()}
    assert got[1].quantum_time_s == 1.5 and got[1].retry_count == 1 and got[1].circuit_breaker_trips == 1
    assert got[1].classical_time_s == 0.5 and got[2].classical_time_s == 0.0


def test_read_ledger_old_files_have_null_parameters(spark):
    out = tempfile.mkdtemp(prefix="qpulse-ledger-gen-")
    old = spark.createDataFrame([("a", "vqe", "queued", T0)], "id string, algorithm string, status string, submitted_at timestamp")
    new = spark.createDataFrame(
        [("b", "vqe", "queued", T0, None, '{"molecule": "h2"}', None, None)],
        "id string, algorithm string, status string, submitted_at timestamp, completed_at timestamp, parameters string, result string, error string",
    )
    old.write.parquet(os.path.join(out, "v1"))
    new.write.parquet(os.path.join(out, "v2"))
    got = {r.id: r for r in read_ledger(spark, [os.path.join(out, "v1"), os.path.join(out, "v2")]).collect()}
    assert got["a"].parameters is None and got["b"].parameters == '{"molecule": "h2"}'
