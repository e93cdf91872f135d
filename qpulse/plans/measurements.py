"""Measurement-analytics jobs over the ledger, the per-term histograms and the
molecule tables, with reference SQL (DuckDB) where SQL states the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qpulse.operators import measurements as m
from qpulse.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def terms(spark: SparkSession, root: str) -> DataFrame:
    return m.hamiltonian_terms(_t(spark, root, "pauli_terms"))


def hamiltonian_terms(spark: SparkSession, root: str) -> DataFrame:
    return terms(spark, root)


def validate_hamiltonians(spark: SparkSession, root: str) -> DataFrame:
    return m.validate_hamiltonians(_t(spark, root, "molecules"), terms(spark, root))


def pauli_expectation(spark: SparkSession, root: str) -> DataFrame:
    return m.pauli_expectation(_t(spark, root, "term_measurements"), terms(spark, root), _t(spark, root, "experiments"))


def energy_from_counts(spark: SparkSession, root: str) -> DataFrame:
    meas = _t(spark, root, "term_measurements")
    exps = _t(spark, root, "experiments")
    th = terms(spark, root)
    return m.energy_from_counts(m.pauli_expectation(meas, th, exps), th, meas, exps)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return m.run_summary(_t(spark, root, "experiments"), _t(spark, root, "molecules"))


def phase_estimates(spark: SparkSession, root: str) -> DataFrame:
    return m.phase_estimates(_t(spark, root, "experiments"))


def satisfying_assignments(spark: SparkSession, root: str) -> DataFrame:
    return m.satisfying_assignments(_t(spark, root, "experiments"))


def _solutions(spark, root):
    e = _t(spark, root, "experiments")
    return m.search_solutions(e, m.satisfying_assignments(e))


def verify_search_runs(spark: SparkSession, root: str) -> DataFrame:
    return m.verify_search_runs(_t(spark, root, "experiments"), _solutions(spark, root))


def top_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return m.top_outcomes(_t(spark, root, "experiments"), _solutions(spark, root))


def check_results(spark: SparkSession, root: str) -> DataFrame:
    return m.check_results(_t(spark, root, "experiments"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

HAMILTONIAN_TERMS_SQL = """
WITH t AS (
  SELECT *, length(label) AS n,
         regexp_full_match(label, '[IXYZ]*') AND abs(coeff_imag) <= 1e-10 AS valid,
         [{'k': CAST(length(label) - 1 - i AS INTEGER), 'v': substring(label, i + 1, 1)}
            FOR i IN range(0, length(label)) IF substring(label, i + 1, 1) <> 'I'] AS ents
  FROM pauli_terms)
SELECT molecule, term_id, CAST(n AS INTEGER) AS label_length,
       CASE WHEN valid THEN map_from_entries(ents) END AS qubits,
       CASE WHEN valid THEN coalesce(list_sum([CAST(1 AS BIGINT) << e.k FOR e IN ents]), 0) END AS mask,
       coeff_real AS coefficient, len(ents) = 0 AS identity, valid
FROM t
"""

VALIDATE_HAMILTONIANS_SQL = f"""
WITH h AS ({HAMILTONIAN_TERMS_SQL}),
g AS (SELECT molecule, count(*) AS term_count, bool_or(NOT valid) AS bad,
             max(CASE WHEN valid THEN list_max(map_keys(qubits)) END) AS maxq FROM h GROUP BY molecule)
SELECT name, CAST(coalesce(term_count, 0) AS INTEGER) AS term_count,
       coalesce(bad, false) AS bad_operator,
       coalesce(maxq >= num_qubits, false) AS qubit_out_of_range,
       coalesce(term_count, 0) = 0 AS no_terms,
       coalesce(num_qubits < 1, true) AS no_qubits,
       coalesce(len(initial_state) > 0 AND len(initial_state) <> num_qubits, false) AS bad_initial_state,
       NOT (coalesce(bad, false) OR coalesce(maxq >= num_qubits, false) OR coalesce(term_count, 0) = 0
            OR coalesce(num_qubits < 1, true) OR coalesce(len(initial_state) > 0 AND len(initial_state) <> num_qubits, false)) AS valid
FROM molecules LEFT JOIN g ON g.molecule = molecules.name
"""

_RUN_MOLECULE = """
rm AS (SELECT id AS experiment_id,
              coalesce(nullif(json_extract_string(parameters, '$.molecule'), ''),
                       nullif(json_extract_string(result, '$.molecule'), '')) AS molecule
       FROM experiments)"""

PAULI_EXPECTATION_SQL = f"""
WITH {_RUN_MOLECULE}, h AS ({HAMILTONIAN_TERMS_SQL}),
j AS (SELECT tm.*, h.valid, CASE WHEN h.valid THEN map_keys(h.qubits) END AS qs
      FROM term_measurements tm LEFT JOIN rm USING (experiment_id)
      LEFT JOIN h ON h.molecule = rm.molecule AND h.term_id = tm.term_id),
s AS (SELECT *, coalesce(list_sum(map_values(counts)), 0) AS shots,
             CASE WHEN counts IS NULL OR cardinality(counts) = 0 THEN 'empty_counts'
                  WHEN NOT coalesce(valid, false) THEN 'unknown_term' END AS error
      FROM j)
SELECT experiment_id, iteration, term_id, CAST(shots AS BIGINT) AS shots,
       CASE WHEN error IS NULL THEN
         list_sum([CASE WHEN len(list_filter(qs, lambda q: substring(e.key, length(e.key) - q, 1) = '1')) % 2 = 1
                        THEN -e.value ELSE e.value END FOR e IN map_entries(counts)]) / shots END AS expectation,
       error
FROM s
"""

ENERGY_FROM_COUNTS_SQL = f"""
WITH {_RUN_MOLECULE}, h AS ({HAMILTONIAN_TERMS_SQL}), ex AS ({PAULI_EXPECTATION_SQL}),
p AS (SELECT DISTINCT experiment_id, iteration FROM term_measurements),
j AS (SELECT p.experiment_id, p.iteration, rm.molecule, h.term_id, h.coefficient, h.identity, ex.expectation
      FROM p LEFT JOIN rm USING (experiment_id)
      LEFT JOIN (SELECT * FROM h WHERE valid) h ON h.molecule = rm.molecule
      LEFT JOIN ex ON ex.experiment_id = p.experiment_id AND ex.iteration = p.iteration AND ex.term_id = h.term_id)
SELECT experiment_id, iteration, molecule,
       CASE WHEN count(term_id) > 0 AND coalesce(sum(CASE WHEN NOT identity AND expectation IS NULL THEN 1 ELSE 0 END), 0) = 0
            THEN sum(CASE WHEN identity THEN coefficient ELSE coefficient * expectation END) END AS energy,
       CAST(coalesce(sum(CASE WHEN NOT identity AND expectation IS NULL THEN 1 ELSE 0 END), 0) AS INTEGER) AS missing_terms
FROM j GROUP BY experiment_id, iteration, molecule
"""

RUN_SUMMARY_SQL = """
WITH v AS (
  SELECT id AS experiment_id,
         coalesce(nullif(json_extract_string(result, '$.molecule'), ''), nullif(json_extract_string(parameters, '$.molecule'), '')) AS molecule,
         coalesce(CASE WHEN json_type(result, '$.active_space_energy') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                       THEN CAST(json_extract(result, '$.active_space_energy') AS DOUBLE) END,
                  list_min(list_filter(list_transform(CAST(json_extract(result, '$.history') AS JSON[]),
                                                      lambda x: CAST(x ->> 'energy' AS DOUBLE)), lambda x: x IS NOT NULL))) AS active_energy,
         CAST(CASE WHEN json_type(result, '$.history') = 'ARRAY' THEN json_array_length(result, '$.history') ELSE 0 END AS INTEGER) AS iterations_run
  FROM experiments WHERE algorithm = 'vqe' AND json_valid(result) AND json_type(result) = 'OBJECT')
SELECT experiment_id, v.molecule, active_energy,
       CASE WHEN m.name IS NOT NULL THEN active_energy + coalesce(m.inactive_energy, 0.0) END AS electronic_energy,
       CASE WHEN m.name IS NOT NULL THEN active_energy + coalesce(m.inactive_energy, 0.0) + m.nuclear_repulsion END AS total_energy,
       iterations_run,
       abs(active_energy + coalesce(m.inactive_energy, 0.0) + m.nuclear_repulsion - m.reference_ground_energy) AS abs_error
FROM v LEFT JOIN molecules m ON m.name = v.molecule
"""

PHASE_ESTIMATES_SQL = """
WITH q AS (
  SELECT id AS experiment_id,
         coalesce(CASE WHEN json_type(parameters, '$.num_counting_qubits') IN ('BIGINT', 'UBIGINT')
                       THEN CAST(json_extract(parameters, '$.num_counting_qubits') AS INTEGER) END, 3) AS t,
         CAST(json_extract(result, '$.true_phi') AS DOUBLE) AS true_phi,
         CASE WHEN json_type(result, '$.results') = 'OBJECT' THEN json_keys(result, '$.results') END AS ks,
         result
  FROM experiments WHERE algorithm = 'qpe' AND json_valid(result) AND json_type(result) = 'OBJECT'),
e AS (SELECT q.*, k FROM q, unnest(CASE WHEN len(coalesce(ks, [])) = 0 THEN [NULL] ELSE ks END) u(k))
SELECT experiment_id, k AS bitstring,
       CAST(json_extract(result, '$.results."' || k || '".count') AS BIGINT) AS count,
       CASE WHEN k IS NOT NULL THEN
         list_sum([CASE WHEN substring(k, i + 1, 1) = '1' THEN pow(2, length(k) - 1 - i) ELSE 0 END FOR i IN range(0, length(k))]) / pow(2, t)
       END AS phi_estimate,
       1.0 / pow(2, t) AS resolution,
       CASE WHEN k IS NOT NULL THEN abs(list_sum([CASE WHEN substring(k, i + 1, 1) = '1' THEN pow(2, length(k) - 1 - i) ELSE 0 END
                                                  FOR i IN range(0, length(k))]) / pow(2, t) - true_phi) <= 1e-9 END AS exact_match
FROM e
"""
