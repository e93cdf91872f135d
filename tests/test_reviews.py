"""Review groups, run features, enriched messages, calibration effects and the rebuilt index against plain Python."""

import bisect
import json
import os
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from qpulse.operators import search
from qpulse.operators import telemetry as operators
from qpulse.plans import ledger, measurements, streams, telemetry
from qpulse.plans import search as search_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(data_dir, request):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables in {path}")
    return path


def _groups(rows, floor_of):
    """Group id and size per row by union-find over all pairs."""
    parent = {i: i for i, *_ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, kind, a in rows:
        for j, other, b in rows:
            if i < j and kind == other and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= floor_of(kind):
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    sizes = Counter(find(i) for i in parent)
    return {i: (find(i), sizes[find(i)]) for i in parent}


def test_review_groups_follow_chains_across_blocks(spark):
    """Made-up vectors on arcs: each is like the next one only, and blocks hold five of them."""
    rows = []
    for arc in range(3):
        for step in range(30):
            angle = 0.3 * step + (step > 15)
            vector = np.zeros(6)
            vector[2 * arc : 2 * arc + 2] = np.cos(angle / 3), np.sin(angle / 3)
            rows.append((f"{step:02d}-{arc}", ("vqe" if arc else "qpe", "m"), vector))
    data = [(i, alg, None, "", v.tolist(), model) for i, (alg, model), v in rows]
    index = spark.createDataFrame(data, "experiment_id string, algorithm string, molecule string, content string, embedding array<double>, embedding_model string")
    got = {r.experiment_id: (r.group_id, r.group_size) for r in search.review_groups(index, 0.99, 0.999, block_rows=5).collect()}
    assert got == _groups(rows, lambda kind: 0.99 if kind[0] == "vqe" else 0.999)
    assert len({g for g, _ in got.values()}) > 3


def test_review_groups_of_the_index(spark, root):
    index = search_jobs.index(spark, root).collect()
    rows = [(r.experiment_id, (r.algorithm, r.embedding_model), np.array(r.embedding, float)) for r in index]
    got = {r.experiment_id: (r.group_id, r.group_size) for r in search_jobs.review_groups(spark, root).collect()}
    assert got == _groups(rows, lambda kind: 0.75 if kind[0] == "vqe" else 0.9)


def test_run_features(spark, root):
    runs, ledger_rows = defaultdict(list), {r.id: r for r in ledger.experiments(spark, root).collect()}
    molecules = {r.name: r for r in spark.read.parquet(f"{root}/molecules.parquet").collect()}
    for r in telemetry.dedupe_iterations(spark, root).collect():
        runs[r.experiment_id].append(r)
    got = {r.experiment_id: r for r in telemetry.vqe_run_features(spark, root).collect()}
    assert set(got) == set(runs) and runs
    for run, points in runs.items():
        row, points = got[run], sorted(points, key=lambda p: p.iteration)
        entry = ledger_rows.get(run)
        fields = [json.loads(text).get("molecule") for text in (entry.result, entry.parameters) if text] if entry else []
        name = next((x for x in fields if x), None)
        m = molecules.get(name)
        known = m is not None and m.reference_ground_energy is not None
        error = lambda p: abs(p.energy + m.inactive_energy + m.nuclear_repulsion - m.reference_ground_energy)
        best = min(points, key=lambda p: p.energy)
        fine = [p.iteration for p in points if known and error(p) <= 0.0016]
        spent = sum(p.quantum_time_s + p.classical_time_s for p in points if fine and p.iteration <= fine[0])
        assert (row.molecule, row.point_count, row.best_energy, row.accurate_at) == (name, len(points), best.energy, fine[0] if fine else None)
        assert row.energy_error == (pytest.approx(error(best)) if known else None)
        assert row.time_to_accuracy_s == (pytest.approx(spent) if fine else None)
        assert (row.retry_count, row.circuit_breaker_trips) == (sum(p.retry_count for p in points), sum(p.circuit_breaker_trips for p in points))
        last = points[-20:]
        slope = np.polyfit([p.iteration for p in last], [p.energy for p in last], 1)[0] if len(last) > 1 else 0.0
        assert row.final_slope == pytest.approx(slope, abs=1e-9) and row.oscillation >= 0


def test_calibration_effect(spark, root):
    checked = {r.experiment_id: r for r in measurements.check_results(spark, root).collect()}
    probes = [(r.backend_name, r.time, r.seq, r.error_rate) for r in ledger.valid_probes(ledger.probes(spark, root)).collect()]
    started = {}
    for r in ledger.tasks(spark, root).collect():
        if r.experiment_id in checked and r.seq >= started.get(r.experiment_id, r).seq:
            started[r.experiment_id] = r
    want = defaultdict(list)
    for run, task in started.items():
        before = [p[1:] for p in probes if p[0] == task.backend_name and p[1] <= task.received_at]
        probe = max(before) if before else None
        stale = probe is None or (task.received_at - probe[0]).total_seconds() > 600
        decision = "wait_for_calibration" if stale else "reject" if probe[2] >= 0.1 else "allow"
        want[checked[run].algorithm, decision].append((checked[run].passed, probe and probe[2]))
    got = {(r.algorithm, r.decision): r for r in ledger.calibration_effect(spark, root).collect()}
    assert set(got) == set(want) and want
    for key, runs in want.items():
        rates = [x for _, x in runs if x is not None]
        passed = sum(p for p, _ in runs)
        assert (got[key].runs, got[key].passed_runs, got[key].pass_rate) == (len(runs), passed, passed / len(runs))
        assert got[key].mean_error_rate == (pytest.approx(np.mean(rates)) if rates else None)


def test_rebuilt_index_reads_the_fields_that_results_have(spark, root):
    current = {r.id: r for r in ledger.experiments(spark, root).collect()}
    older = {r.id: r for r in spark.read.parquet(f"{root}/experiments_v1.parquet").collect()}
    runs = {i: r for i, r in (older | current).items() if r.status in ("completed", "failed")}
    got = {r.experiment_id: r for r in streams.reindex_experiments(spark, root).collect()}
    assert set(got) == set(runs)
    for i, row in got.items():
        lines = dict(x.split(": ", 1) for x in row.content.split("\n") if ": " in x)
        result = json.loads(runs[i].result, parse_float=str) if runs[i].result else {}
        result = result if isinstance(result, dict) else {}
        if row.algorithm == "vqe":
            energy = result.get("energy") if result.get("energy") is not None else result.get("total_energy")
            assert lines.get("Energy (Ha)") == (None if energy is None else str(energy))
        if row.algorithm == "qpe" and result.get("results"):
            outcomes = result["results"]
            top = min(outcomes, key=lambda bits: (-outcomes[bits]["count"], bits))
            assert lines["Estimated phase"] == str(outcomes[top]["phi_estimate"])
            assert json.loads(lines["Measurement counts"]) == {bits: x["count"] for bits, x in outcomes.items()}
        assert np.linalg.norm(row.embedding) == pytest.approx(1, abs=1e-6)


def test_messages_get_their_runs_metadata_and_calibration(spark, root):
    backends = {}
    for r in sorted(ledger.tasks(spark, root).collect(), key=lambda r: -r.seq):
        backends[r.experiment_id] = r.backend_name
    parameters = {r.id: json.loads(r.parameters) for r in ledger.experiments(spark, root).collect() if r.parameters}
    probes = defaultdict(list)
    for r in ledger.valid_probes(ledger.probes(spark, root)).collect():
        probes[r.backend_name].append((r.time, r.seq, r.error_rate))
    probes = {name: sorted(rows) for name, rows in probes.items()}
    messages = telemetry.usable(spark, root).collect()
    described = {r.seq: r for r in ledger.enrich_with_metadata(spark, root).collect()}
    calibrated = {r.seq: r for r in ledger.enrich_with_calibration(spark, root).collect()}
    assert set(described) == set(calibrated) == {m.seq for m in messages}
    for m in messages:
        fields, backend = parameters.get(m.experiment_id, {}), backends.get(m.experiment_id)
        row = described[m.seq]
        assert (row.molecule, row.shots, row.max_iterations, row.backend_name) == (*map(fields.get, ("molecule", "shots", "max_iterations")), backend)
        rows = probes.get(backend, [])
        at = bisect.bisect_right(rows, (m.time, float("inf")))
        row = calibrated[m.seq]
        assert (row.probe_seq, row.probe_error_rate) == (rows[at - 1][1:] if at else (None, None))
        assert row.calibration_age_s == (pytest.approx((m.time - rows[at - 1][0]).total_seconds()) if at else None)


def test_redelivered_iterations_count_once_in_workloads(spark):
    """Made-up telemetry of one run whose second iteration arrived twice."""
    at = datetime(2026, 6, 1, tzinfo=UTC)
    rows = [(1, at, "r", 1, [0.0], -1.0, 1.0, 1.0, 0, 0), (2, at, "r", 2, [0.0], -2.0, 1.0, 1.0, 3, 0), (3, at, "r", 2, [0.0], -2.0, 1.0, 1.0, 3, 0)]
    schema = "seq long, time timestamp, experiment_id string, iteration int, params array<double>, energy double, quantum_time_s double, "
    usable = spark.createDataFrame(rows, schema + "classical_time_s double, retry_count int, circuit_breaker_trips int")
    runs = spark.createDataFrame([("r", "failed", at, at, None, None)], "id string, status string, submitted_at timestamp, completed_at timestamp, parameters string, result string")
    tasks = spark.createDataFrame([(1, "r", "b")], "seq long, experiment_id string, backend_name string")
    molecules = spark.createDataFrame([("h2", 0.0, 0.5, -1.6)], "name string, inactive_energy double, nuclear_repulsion double, reference_ground_energy double")
    (row,) = operators.workload_metrics(usable, runs, tasks, molecules).collect()
    assert (row.molecule, row.backend_name, row.runs, row.retry_rate, row.mean_slope, row.failure_rate) == ("h2", "b", 1, 1.5, -1.0, 1.0)
    assert row.mean_abs_error == pytest.approx(0.1)
