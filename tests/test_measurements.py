"""Measurement jobs against reference SQL at sf0.01, the truth-table helper
against brute force, and the documented golden cases."""

import itertools
import json
import os

import pytest
from pyspark.sql import functions as F

from qpulse.operators import measurements as m
from qpulse.plans import measurements as jobs
from tests.oracle import compare, duck

CASES = [
    ("hamiltonian_terms", ["molecule", "term_id"]),
    ("validate_hamiltonians", ["name"]),
    ("pauli_expectation", ["experiment_id", "iteration", "term_id"]),
    ("energy_from_counts", ["experiment_id", "iteration"]),
    ("run_summary", ["experiment_id"]),
    ("phase_estimates", ["experiment_id", "bitstring"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_job_matches_sql(spark, data_dir, name, key):
    root = os.path.join(data_dir, "sf0.01")
    problems = compare(getattr(jobs, name)(spark, root), duck(root), getattr(jobs, name.upper() + "_SQL"), key, tol=1e-9)
    assert not problems, problems[:5]


def _brute(expr, names):
    py = expr.replace("~", " not ").replace("&", " and ").replace("|", " or ")
    out = []
    for k in range(1 << len(names)):
        env = {n: bool((k >> i) & 1) for i, n in enumerate(names)}
        if "^" in py:
            return None
        if eval(py, {}, env):
            out.append(k)
    return out


def test_assignments_of_many_variables(spark):
    names = [f"x{i}" for i in range(18)]
    every = " & ".join(names[1:])
    rows = [("a", "sat_grover", json.dumps({"variables": names, "expression": every}))]
    found = m.satisfying_assignments(spark.createDataFrame(rows, "id string, algorithm string, parameters string")).collect()
    assert sorted((r.bitstring, r.variable_count) for r in found) == [("1" * 17 + "0", 18), ("1" * 18, 18)]


def test_truth_table_against_brute_force():
    names = ["x0", "x1", "x2", "x3"]
    exprs = [
        "(x0 or x1) and (not x1 or x2) and (x0 or not x3)",
        "(~x1 | x0)",
        "(~x2 | ~x1 | x0) & (~x0 | ~x1 | x2) & (x2 | x0 | x1)",
        "x0 & ~x0",
        "not (x3 or x2) and x1",
    ]
    for e in exprs:
        assert m.truth_table(e, names) == _brute(e, names), e
    assert len(m.truth_table(exprs[0], names)) == 7
    assert m.truth_table("x0 ^ x1", ["x0", "x1"]) == [1, 2]
    assert m.truth_table("x0 & x1 ^ x1", ["x0", "x1"]) == [2]
    assert m.truth_table("x0 | y9", ["x0"]) is None
    assert m.truth_table("(x0", ["x0"]) is None


def test_sat_rows_and_rounds(spark):
    exps = spark.createDataFrame(
        [
            ("s1", "sat_grover", '{"variables": ["x0","x1","x2","x3"], "expression": "(x0 or x1) and (not x1 or x2) and (x0 or not x3)"}',
             '{"counts": {"0001": 90, "1111": 5}}'),
            ("g1", "grover", '{"marked_states": ["101"]}', '{"counts": {"101": 50, "000": 50}}'),
            ("s2", "sat_grover", '{"variables": ["a"], "expression": "a & ~a"}', '{"counts": null, "note": "unsatisfiable"}'),
        ],
        "id string, algorithm string, parameters string, result string",
    )
    rows = m.satisfying_assignments(exps).collect()
    assert sorted(r.bitstring for r in rows) == ["0001", "0101", "0110", "0111", "1001", "1101", "1111"]
    got = {r.experiment_id: r for r in m.verify_search_runs(exps, m.search_solutions(exps, m.satisfying_assignments(exps))).collect()}
    assert got["g1"].expected_rounds == 2 and got["g1"].top_outcome == "000" and got["g1"].valid is False
    assert got["s1"].solution_count == 7 and got["s1"].valid is True
    assert got["s2"].expected_rounds == 0 and got["s2"].top_outcome is None and got["s2"].valid is None


def test_expectation_and_energy_golden(spark):
    terms = spark.createDataFrame(
        [("h2", 0, "II", -0.4804, 0.0), ("h2", 1, "IZ", 0.3435, 0.0), ("h2", 2, "ZI", -0.4347, 0.0),
         ("h2", 3, "ZZ", 0.5716, 0.0), ("h2", 4, "XX", 0.0910, 0.0), ("h2", 5, "YY", 0.0910, 0.0)],
        "molecule string, term_id int, label string, coeff_real double, coeff_imag double",
    )
    th = m.hamiltonian_terms(terms)
    exps = spark.createDataFrame([("r", '{"molecule": "h2"}', None)], "id string, parameters string, result string")
    uniform = {"00": 1, "01": 1, "10": 1, "11": 1}
    meas = spark.createDataFrame(
        [("r", 1, 1, {"01": 10}), ("r", 1, 2, {"01": 10}), ("r", 1, 3, {"01": 10}), ("r", 1, 4, uniform), ("r", 1, 5, uniform)],
        "experiment_id string, iteration int, term_id int, counts map<string,bigint>",
    )
    ex = m.pauli_expectation(meas, th, exps)
    e = m.energy_from_counts(ex, th, meas, exps).collect()[0]
    assert abs(e.energy - (-1.8302)) < 1e-9 and e.missing_terms == 0
    one = spark.createDataFrame([("r", 1, 9, {"01": 3, "00": 1})], "experiment_id string, iteration int, term_id int, counts map<string,bigint>")
    t2 = spark.createDataFrame(
        [("h2", 9, "IZ", 1.0, 0.0)], "molecule string, term_id int, label string, coeff_real double, coeff_imag double"
    )
    assert m.pauli_expectation(one, m.hamiltonian_terms(t2), exps).collect()[0].expectation == -0.5
    t3 = spark.createDataFrame([("h2", 9, "ZI", 1.0, 0.0)], "molecule string, term_id int, label string, coeff_real double, coeff_imag double")
    assert m.pauli_expectation(one, m.hamiltonian_terms(t3), exps).collect()[0].expectation == 1.0


def test_phase_golden(spark):
    exps = spark.createDataFrame(
        [("q", "qpe", '{"num_counting_qubits": 3}', '{"true_phi": 0.625, "results": {"101": {"count": 900, "phi_estimate": 0.625}}}')],
        "id string, algorithm string, parameters string, result string",
    )
    r = m.phase_estimates(exps).collect()[0]
    assert r.phi_estimate == 0.625 and r.resolution == 0.125 and r.exact_match
