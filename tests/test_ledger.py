"""Ledger and gate jobs against their reference SQL at sf0.01, plus golden cases."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from qpulse.operators import gate, ledger
from qpulse.plans import ledger as jobs
from tests.oracle import compare, duck

CASES = [
    ("get_experiment", ["id"]),
    ("filter_experiments", ["id"]),
    ("search_experiments", ["id"]),
    ("list_experiments", ["id"]),
    ("apply_results", ["id"]),
    ("ignored_results", ["seq"]),
    ("experiment_stats", ["algorithm", "status"]),
    ("status_totals", ["status", "is_total"]),
    ("lifecycle_durations", ["algorithm"]),
    ("get_backend_calibration", ["backend_name"]),
    ("gate_decision", ["backend_name"]),
    ("gate_history", ["seq"]),
    ("gate_outcome_summary", ["backend_name", "day"]),
    ("gate_wait_outcome", ["seq"]),
    ("task_gate", ["seq"]),
    ("unfinished_experiments", ["id"]),
    ("gate_wait_probe_arrivals", ["seq", "probe_seq"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_job_matches_sql(spark, data_dir, name, key):
    root = os.path.join(data_dir, "sf0.01")
    problems = compare(getattr(jobs, name)(spark, root), duck(root), getattr(jobs, name.upper() + "_SQL"), key, tol=1e-9)
    assert not problems, problems[:5]


T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
LEDGER_SCHEMA = (
    "id string, algorithm string, status string, submitted_at timestamp, completed_at timestamp, "
    "parameters string, result string, error string"
)


def _runs(spark, *runs):
    """Ledger rows from (id, algorithm, status, minutes after the start)."""
    rows = [(i, algorithm, status, T0 + dt.timedelta(minutes=m), None, None, None, None) for i, algorithm, status, m in runs]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_positions_cover_a_table_of_many_ranges(spark):
    """Times repeat, so only the id decides between them; written rows are counted, not the plan."""
    runs = [(f"run-{k:05d}", "qpe", "queued", k * 7919 % 500) for k in range(5000)]
    for direction in ("asc", "desc"):
        rows = ledger.list_experiments(_runs(spark, *runs).repartition(7), direction).collect()
        assert sorted(r.position for r in rows) == list(range(1, 5001))
        times = [r.submitted_at for r in sorted(rows, key=lambda r: r.position)]
        assert times == sorted(times, reverse=direction == "desc")


def test_counts_and_filters_agree_with_each_other(spark):
    runs = [(f"{a}-{s}-{k}", a, s, k) for a, n in (("qpe", 2), ("vqe", 3)) for s in ("queued", "completed") for k in range(n)]
    data = _runs(spark, *runs)
    for row in ledger.experiment_stats(data).collect():
        assert row["count"] == ledger.filter_experiments(data, row.algorithm, row.status).count() == (2 if row.algorithm == "qpe" else 3)
    assert {(r.status, r["count"]) for r in ledger.status_totals(data).collect()} == {("queued", 5), ("completed", 5), (None, 10)}


def test_last_message_of_a_run_decides(spark):
    data = _runs(spark, ("done", "qpe", "queued", 0), ("reopened", "vqe", "queued", 1), ("silent", "vqe", "queued", 2))
    sent = [("done", "failed", "lost"), ("done", "completed", None), ("reopened", "completed", None), ("reopened", "waiting_for_calibration", None), ("nobody", "failed", None), ("silent", "paused", None)]
    rows = [(k, T0 + dt.timedelta(hours=1, seconds=k), i, s, None, e) for k, (i, s, e) in enumerate(sent)]
    messages = spark.createDataFrame(rows, "seq long, received_at timestamp, experiment_id string, status string, result string, error string")
    got = {r.id: (r.status, r.completed_at is not None) for r in ledger.apply_results(data, messages).collect()}
    assert got == {"done": ("completed", True), "reopened": ("waiting_for_calibration", False), "silent": ("queued", False)}
    assert {r.seq: r.reason for r in ledger.ignored_results(data, messages).collect()} == {4: "unknown_experiment", 5: "unknown_status"}


#: Made-up requests: a complete one per algorithm, and per field values just inside and just outside its rule.
COMPLETE = {
    "grover": {"marked_states": ["110"]},
    "sat_grover": {"variables": ["p", "q"], "expression": "p & ~q"},
    "qpe": {"phi": 0.3125},
    "vqe": {},
}
RULES = [
    ("grover", "shots", [1, 100_000, None], [-1, 100_001, 7.0, "7", True, [7], 10**30]),
    ("grover", "marked_states", [["0"], ["x", ""]], [None, [], [None], "0", [0], {"0": 1}]),
    ("sat_grover", "variables", [["p"], list("pqrstuvw")], [None, [], list("pqrstuvwx"), "p", [1]]),
    ("sat_grover", "expression", ["p", ""], [None, 3, ["p"]]),
    ("qpe", "phi", [0, 0.999], [None, 1, -1e-9, "0.3", True]),
    ("qpe", "num_counting_qubits", [1, 10, None], [0, 11, 2.5, "2"]),
    ("vqe", "molecule", ["lih", "beh2", None], ["LiH", "", 2]),
    ("vqe", "max_iterations", [1, 1000, None], [-5, 1001, "9"]),
    ("vqe", "comment", ["ignored", 1, None], []),
]


def test_requests_are_judged_on_both_sides_of_every_rule(spark):
    cases = {}
    for algorithm, field, fine, wrong in RULES:
        for ok, values in ((True, fine), (False, wrong)):
            for value in values:
                cases[f"{algorithm} {field} {value!r}"] = (json.dumps({"algorithm": algorithm, **COMPLETE[algorithm], field: value}), ok)
    cases |= {f"not an object {i}": (body, False) for i, body in enumerate(["", "null", '"vqe"', '[{"algorithm": "vqe"}]', '{"algorithm": "vqe"'])}
    cases |= {f"algorithm {x!r}": (json.dumps({"algorithm": x}), False) for x in (None, 1, "VQE", "annealing")}
    df = spark.createDataFrame([(k, T0, body) for k, (body, _) in cases.items()], "request_id string, received_at timestamp, body string")
    got = {r.request_id: r for r in ledger.validate_requests(df).collect()}
    assert {k: r.accepted for k, r in got.items()} == {k: ok for k, (_, ok) in cases.items()}
    assert all((r.reasons == []) == r.accepted == (r.parameters is not None) for r in got.values())
    assert json.loads(got["vqe comment 1"].parameters) == {"molecule": "h2", "max_iterations": 80, "shots": 8192}
    assert json.loads(got["qpe phi 0"].parameters) == {"phi": 0, "num_counting_qubits": 3, "shots": 1024}
    assert got["algorithm 'annealing'"].algorithm == "annealing" and got["algorithm 1"].algorithm is None


def test_targets_must_be_binary_and_as_long_as_the_first(spark):
    targets = {"fine": ["01", "11"], "mixed": ["01", "1", "0a", "", "10\n", "00"], "first_empty": ["", "1"]}
    rows = [(k, T0, json.dumps({"algorithm": "grover", "marked_states": v})) for k, v in targets.items()] + [("other", T0, '{"algorithm": "vqe"}')]
    checked = ledger.validate_requests(spark.createDataFrame(rows, "request_id string, received_at timestamp, body string"))
    got = {r.request_id: tuple(r)[1:] for r in ledger.validate_marked_states(checked).collect()}
    assert got == {
        "fine": (2, 2, True, []), "mixed": (6, 2, False, ["1", "0a", "", "10\n"]), "first_empty": (2, 0, False, ["", "1"])
    }


def test_calibration_state_keeps_the_last_arrival_per_backend(spark):
    """Made-up probes: the latest to arrive wins, though its own time is older."""
    schema = "seq long, time timestamp, backend_name string, error_rate double, shots int, received_at timestamp, counts map<string,bigint>"
    old = [(1, T0, "a", 0.1, 10, T0, {"00": 1}), (2, T0, "b", 0.2, 10, T0, None)]
    new = [(4, T0 - dt.timedelta(hours=1), "a", 0.4, 20, T0, {}), (3, T0, "a", 0.3, 10, T0, None), (5, T0, "A", 0.5, 10, T0, None)]
    first = gate.refresh_state(None, spark.createDataFrame(old, schema))
    state = {r.backend_name: r for r in gate.refresh_state(first, spark.createDataFrame(new, schema)).collect()}
    assert {k: r.error_rate for k, r in state.items()} == {"a": 0.4, "b": 0.2, "A": 0.5}
    assert state["a"].shots == 20 and state["a"].observed_at < state["b"].observed_at


def test_gate_boundaries(spark):
    now = T0 + dt.timedelta(seconds=1000)
    state = spark.createDataFrame(
        [("fresh_ok", now - dt.timedelta(seconds=600), 0.01), ("stale", now - dt.timedelta(seconds=601), 0.01),
         ("bad", now, 0.10), ("stale_bad", now - dt.timedelta(seconds=700), 0.5)],
        "backend_name string, observed_at timestamp, error_rate double",
    )
    tasks = spark.createDataFrame([("none",)], "backend_name string")
    got = {r.backend_name: r.decision for r in gate.gate_decision(state, tasks, F.lit(now)).collect()}
    assert got == {"fresh_ok": "allow", "stale": "wait_for_calibration", "bad": "reject",
                   "stale_bad": "wait_for_calibration", "none": "wait_for_calibration"}
