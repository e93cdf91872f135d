"""Queries without reference SQL, checked against plain-Python versions over
the sf0.01 tables."""

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from qpulse.operators import health, measurements
from qpulse.plans import health as health_jobs
from qpulse.plans import ledger as ledger_jobs
from qpulse.plans import measurements as jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _experiments(root):
    return pq.read_table(os.path.join(root, "experiments.parquet")).to_pylist()


def _obj(text):
    try:
        v = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _top(counts):
    if not counts:
        return None
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]


def _solutions(e):
    p = _obj(e["parameters"]) or {}
    if e["algorithm"] == "grover":
        sols = p.get("marked_states") or []
        n = len(sols[0]) if sols else None
        return sols, n
    names = p.get("variables")
    ks = measurements.truth_table(p.get("expression"), names) if isinstance(names, list) and isinstance(p.get("expression"), str) else None
    n = len(names) if isinstance(names, list) else None
    return [format(k, "b").zfill(n) for k in (ks or [])], n


def test_verify_search_runs_brute_force(spark, root):
    got = {r.experiment_id: r for r in jobs.verify_search_runs(spark, root).collect()}
    expected = 0
    for e in _experiments(root):
        r = _obj(e["result"])
        if e["algorithm"] not in ("grover", "sat_grover") or r is None:
            continue
        expected += 1
        sols, n = _solutions(e)
        counts = r.get("counts") if isinstance(r.get("counts"), dict) else None
        top = _top(counts)
        g = got[e["id"]]
        assert g.top_outcome == top and g.solution_count == len(sols)
        assert g.valid == (None if top is None else top in sols)
        m = len(sols)
        rounds = 0 if m == 0 else max(1, math.floor(math.pi / 4 * math.sqrt(2 ** n / m)))
        assert g.expected_rounds == rounds
    assert expected == len(got)


def test_top_outcomes_brute_force(spark, root):
    got = {(r.experiment_id, r.rank): r for r in jobs.top_outcomes(spark, root).collect()}
    count = 0
    for e in _experiments(root):
        r = _obj(e["result"])
        if e["algorithm"] not in ("grover", "sat_grover") or r is None or not isinstance(r.get("counts"), dict) or not r["counts"]:
            continue
        sols, _ = _solutions(e)
        total = sum(r["counts"].values())
        ranked = sorted(r["counts"].items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for i, (bits, c) in enumerate(ranked, 1):
            g = got[(e["id"], i)]
            assert (g.bitstring, g["count"], g.is_solution) == (bits, c, bits in sols)
            assert abs(g.share - c / total) < 1e-12
            count += 1
    assert count == len(got)


def test_check_results_brute_force(spark, root):
    got = {r.experiment_id: r for r in jobs.check_results(spark, root).collect()}
    n = 0
    for e in _experiments(root):
        if e["status"] != "completed" or e["algorithm"] not in ("grover", "qpe", "vqe"):
            continue
        n += 1
        p, r = _obj(e["parameters"]) or {}, _obj(e["result"]) or {}
        g = got[e["id"]]
        if e["algorithm"] == "grover":
            counts = r.get("counts") if isinstance(r.get("counts"), dict) else None
            top = _top(counts)
            assert g.top_outcome == top
            assert g.passed == bool(top is not None and top in (p.get("marked_states") or []))
        elif e["algorithm"] == "qpe":
            res = r.get("results") if isinstance(r.get("results"), dict) else None
            top = _top({k: v["count"] for k, v in res.items()}) if res else None
            assert g.top_outcome == top
            ok = top is not None and abs(res[top]["phi_estimate"] - r["true_phi"]) <= r["resolution"]
            assert g.passed == ok
        else:
            hist = r.get("history")
            ok = r.get("molecule") == (p.get("molecule") or "h2") and isinstance(hist, list) and len(hist) > 0
            assert g.top_outcome is None and g.passed == ok
    assert n == len(got)


def test_experiment_report_brute_force(spark, root):
    names = {"h2": "H₂", "lih": "LiH", "beh2": "BeH₂"}
    got = {r.id: r for r in ledger_jobs.experiment_report(spark, root).collect()}
    for e in _experiments(root):
        g = got[e["id"]]
        assert g.short_id == e["id"][:8] + "…" + e["id"][-4:]
        p, r = _obj(e["parameters"]) or {}, _obj(e["result"]) or {}
        mol = (p.get("molecule") or None) or (r.get("molecule") or None)
        label = {"sat_grover": "sat grover"}.get(e["algorithm"], e["algorithm"])
        if e["algorithm"] == "vqe" and mol:
            label += " · " + names.get(mol, mol)
        assert g.label == label
        assert g.status_label == e["status"].replace("_", " ")
        t = e["submitted_at"].astimezone(dt.timezone.utc)
        assert g.submitted_clock == t.strftime("%H:%M:%S.") + f"{t.microsecond // 1000:03d}"
        if e["completed_at"] is None:
            assert g.duration_s is None
        else:
            assert abs(g.duration_s - (e["completed_at"] - e["submitted_at"]).total_seconds()) < 1e-6


def test_health_states_brute_force(spark, root):
    valid = health_jobs.valid(spark, root).select("seq", "backend_name", "time", "error_rate").toPandas()
    got = {(r.backend_name, r.since, r.seq, r.state) for r in health.backend_health_states(health_jobs.valid(spark, root)).collect()}
    expected = set()
    for backend, rows in valid.sort_values(["time", "seq"]).groupby("backend_name", sort=False):
        events = []
        recs = list(rows.itertuples(index=False))
        for i, rec in enumerate(recs):
            state = "unhealthy" if rec.error_rate >= 0.10 else "degraded" if rec.error_rate >= 0.05 else "healthy"
            events.append((rec.time, 0, rec.seq, state))
            stale = rec.time + dt.timedelta(seconds=600)
            if i + 1 == len(recs) or recs[i + 1].time > stale:
                events.append((stale, 1, rec.seq, "stale"))
        prev = "unknown"
        for when, _, seq, state in sorted(events):
            if state != prev:
                expected.add((backend, when.to_pydatetime().replace(tzinfo=None), seq, state))
            prev = state
    got = {(b, t.replace(tzinfo=None), s, st) for b, t, s, st in got}
    assert got == expected
