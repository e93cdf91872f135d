"""Optimizer-telemetry jobs over ``iteration_events`` (and the ledger for the
nested run history), with reference SQL in the DuckDB dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qpulse.operators import telemetry
from qpulse.session import work_dir
from qpulse.sources.messages import quarantined_iterations, usable_iterations, well_formed_tasks
from qpulse.sources.tables import read_table


def usable(spark: SparkSession, root: str) -> DataFrame:
    return usable_iterations(read_table(spark, root, "iteration_events"))


def iteration_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quarantined_iterations(read_table(spark, root, "iteration_events"))


def vqe_window_metrics(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.vqe_window_metrics(usable(spark, root))


def convergence_samples(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.convergence_samples(usable(spark, root))


def iteration_series(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.iteration_series(usable(spark, root))


def window_series(spark: SparkSession, root: str) -> DataFrame:
    u = usable(spark, root)
    return telemetry.window_series(telemetry.vqe_window_metrics(u), u)


def distinct_experiments(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.distinct_experiments(usable(spark, root))


def metric_row_counts(spark: SparkSession, root: str) -> DataFrame:
    u = usable(spark, root)
    return telemetry.metric_row_counts(u, telemetry.vqe_window_metrics(u))


def explode_history(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.explode_history(read_table(spark, root, "experiments"))


def energy_trajectory(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.energy_trajectory(read_table(spark, root, "experiments"))


def dedupe_iterations(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.dedupe_iterations(usable(spark, root))


def vqe_run_features(spark: SparkSession, root: str) -> DataFrame:
    """How each optimizer run converged: best energy, error, accuracy and its cost, slope, oscillation."""
    return telemetry.vqe_run_features(dedupe_iterations(spark, root), read_table(spark, root, "experiments"), read_table(spark, root, "molecules"))


def warm_start_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Where every optimizer run still to come should start: at the lowest energy measured so far for its molecule."""
    return telemetry.warm_start_parameters(read_table(spark, root, "experiments"), dedupe_iterations(spark, root), read_table(spark, root, "molecules"))


def iteration_costs(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.iteration_costs(read_table(spark, root, "term_calls"), read_table(spark, root, "iteration_walls"))


def failed_run_costs(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.failed_run_costs(*[read_table(spark, root, name) for name in ("experiments", "term_calls", "iteration_walls")])


def backfill_iteration_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The repaired iteration table, written to a fresh folder and read back."""
    path = f"{work_dir(spark, 'backfill_iteration_metrics')}/vqe_iteration_metrics"
    telemetry.backfill_iterations(dedupe_iterations(spark, root), explode_history(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def energy_improvement(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.energy_improvement(usable(spark, root))


def energy_stability(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.energy_stability(usable(spark, root))


def convergence_slope(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.convergence_slope(usable(spark, root))


def hopping_window_metrics(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.hopping_window_metrics(usable(spark, root))


def iteration_late_events(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.iteration_late_events(usable(spark, root))


def convergence_transitions(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.convergence_transitions(usable(spark, root))


def window_emission(spark: SparkSession, root: str) -> DataFrame:
    """All three emission policies over the window snapshots, tagged by policy."""
    snaps = telemetry.vqe_window_metrics(usable(spark, root))
    out = telemetry.window_emission(snaps, "every")
    for policy in ("change", "close"):
        out = out.unionByName(telemetry.window_emission(snaps, policy))
    return out


def workload_metrics(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.workload_metrics(
        usable(spark, root),
        read_table(spark, root, "experiments"),
        well_formed_tasks(read_table(spark, root, "task_messages")),
        read_table(spark, root, "molecules"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

USABLE_ITERATIONS_SQL = r"""
usable AS (
  SELECT * FROM (
    SELECT *, TRY_CAST(CASE WHEN regexp_full_match(timestamp,
          '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
        THEN (CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN timestamp ELSE timestamp || 'Z' END)
        END AS TIMESTAMPTZ) AS time
    FROM (SELECT DISTINCT ON (seq) * FROM iteration_events) e) p
  WHERE time IS NOT NULL AND energy IS NOT NULL AND NOT isnan(energy) AND lower(CAST(energy AS VARCHAR)) NOT LIKE '%nan%'
),
uw AS (SELECT *, to_timestamp(floor(epoch_us(time) / 60000000) * 60) AS window_start FROM usable)"""

VQE_WINDOW_METRICS_SQL = f"""
WITH {USABLE_ITERATIONS_SQL}
SELECT seq, experiment_id, window_start, 60 AS window_size_s,
       CAST(count(*) OVER w AS INTEGER) AS iteration_count, avg(energy) OVER w AS avg_energy, min(energy) OVER w AS best_energy,
       avg(quantum_time_s) OVER w AS avg_quantum_time_s, avg(classical_time_s) OVER w AS avg_classical_time_s,
       CASE WHEN avg(classical_time_s) OVER w > 0 THEN avg(quantum_time_s) OVER w / avg(classical_time_s) OVER w ELSE 0.0 END
         AS quantum_classical_ratio,
       CAST(sum(retry_count) OVER w AS BIGINT) AS retry_count, CAST(sum(circuit_breaker_trips) OVER w AS BIGINT) AS circuit_breaker_trips
FROM uw
WINDOW w AS (PARTITION BY experiment_id, window_start ORDER BY iteration, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CONVERGENCE_SAMPLES_SQL = f"""
WITH {USABLE_ITERATIONS_SQL},
c AS (SELECT experiment_id, iteration, arg_min(energy, seq) AS energy FROM usable GROUP BY ALL),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY iteration) - 1 AS INTEGER) AS position,
             count(*) OVER (PARTITION BY experiment_id) AS n FROM c)
SELECT experiment_id, iteration, position, energy FROM p WHERE position % 10 = 0 OR position = n - 1
"""

_BUSIEST = """busiest AS (SELECT experiment_id FROM usable GROUP BY experiment_id ORDER BY count(*) DESC, experiment_id LIMIT 1)"""

ITERATION_SERIES_SQL = f"""
WITH {USABLE_ITERATIONS_SQL}, {_BUSIEST}
SELECT seq, iteration, CAST(row_number() OVER (ORDER BY iteration, seq) AS INTEGER) AS position,
       energy, quantum_time_s, classical_time_s
FROM usable WHERE experiment_id = (SELECT experiment_id FROM busiest)
"""

WINDOW_SERIES_SQL = f"""
WITH {USABLE_ITERATIONS_SQL}, {_BUSIEST}, s AS ({VQE_WINDOW_METRICS_SQL.replace("WITH " + USABLE_ITERATIONS_SQL, "SELECT * FROM (WITH " + USABLE_ITERATIONS_SQL)}) x)
SELECT seq, CAST(row_number() OVER (ORDER BY window_start, iteration_count, seq) AS INTEGER) AS position,
       window_start, iteration_count, avg_energy, best_energy, avg_quantum_time_s, avg_classical_time_s,
       quantum_classical_ratio, retry_count, circuit_breaker_trips
FROM s WHERE experiment_id = (SELECT experiment_id FROM busiest)
  AND window_start BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""

DISTINCT_EXPERIMENTS_SQL = f"""
WITH {USABLE_ITERATIONS_SQL}
SELECT experiment_id, CAST(row_number() OVER (ORDER BY experiment_id COLLATE C) AS INTEGER) AS position
FROM (SELECT DISTINCT experiment_id FROM usable) d
"""

METRIC_ROW_COUNTS_SQL = f"""
WITH {USABLE_ITERATIONS_SQL}
SELECT experiment_id, count(*) AS raw_rows, count(*) AS window_rows, true AS both_present FROM usable GROUP BY experiment_id
"""

_HISTORY_SQL = """
h AS (
  SELECT id, algorithm, completed_at, CAST(json_extract(result, '$.history') AS JSON[]) AS hist
  FROM experiments
  WHERE json_valid(result) AND json_type(result) = 'OBJECT' AND json_type(result, '$.history') = 'ARRAY'
)"""

EXPLODE_HISTORY_SQL = f"""
WITH {_HISTORY_SQL}
SELECT id AS experiment_id, completed_at AS time,
       CAST(r ->> 'iteration' AS INTEGER) AS iteration,
       CAST(r -> 'params' AS DOUBLE[]) AS params,
       CAST(r ->> 'energy' AS DOUBLE) AS energy,
       CAST(r ->> 'quantum_time_s' AS DOUBLE) AS quantum_time_s,
       CAST(r ->> 'classical_time_s' AS DOUBLE) AS classical_time_s,
       CAST(r ->> 'retry_count' AS INTEGER) AS retry_count,
       CAST(r ->> 'circuit_breaker_trips' AS INTEGER) AS circuit_breaker_trips
FROM (SELECT id, completed_at, unnest(hist) AS r FROM h WHERE algorithm = 'vqe') u
"""

ENERGY_TRAJECTORY_SQL = f"""
WITH {_HISTORY_SQL},
e AS (SELECT id, list_filter(list_transform(hist, lambda x: CAST(x ->> 'energy' AS DOUBLE)), lambda x: x IS NOT NULL) AS energies FROM h)
SELECT id AS experiment_id, energies, energies[1] AS initial_energy, list_min(energies) AS best_energy,
       CAST(len(energies) AS INTEGER) AS point_count
FROM e
"""

DEDUPE_ITERATIONS_SQL = f"""
WITH {USABLE_ITERATIONS_SQL}
SELECT experiment_id, iteration, min(seq) AS seq, arg_min(time, seq) AS time, arg_min(params, seq) AS params,
       arg_min(energy, seq) AS energy, arg_min(quantum_time_s, seq) AS quantum_time_s,
       arg_min(classical_time_s, seq) AS classical_time_s, arg_min(retry_count, seq) AS retry_count,
       arg_min(circuit_breaker_trips, seq) AS circuit_breaker_trips, count(*) - 1 AS duplicates
FROM usable GROUP BY experiment_id, iteration
"""

WARM_START_PARAMETERS_SQL = f"""
WITH t AS ({DEDUPE_ITERATIONS_SQL}),
e AS (SELECT *, nullif(parameters ->> '$.molecule', '') AS own, coalesce(nullif(result ->> '$.molecule', ''), own) AS measured FROM experiments),
p AS (SELECT measured AS molecule, t.*, row_number() OVER (PARTITION BY measured ORDER BY energy, experiment_id, iteration) AS place
      FROM t JOIN e ON e.id = experiment_id JOIN molecules m ON m.name = measured
      WHERE len(params) = 2 * num_qubits AND len(list_filter(params, lambda x: x IS NULL OR isnan(x))) = 0)
SELECT e.id AS experiment_id, own AS molecule,
       coalesce(params, list_transform(range(2 * num_qubits), lambda x: 0.0::DOUBLE)) AS initial_params,
       p.experiment_id AS source_id, iteration AS source_iteration, energy AS source_energy
FROM e LEFT JOIN molecules m ON m.name = own LEFT JOIN p ON p.molecule = own AND place = 1
WHERE algorithm = 'vqe' AND status NOT IN ('completed', 'failed')
"""

FAILED_RUN_COSTS_SQL = """
WITH c AS (SELECT experiment_id, iteration, count(*) AS calls, sum(wait_s) AS wait, sum(retries) AS retries,
                  count(*) FILTER (breaker_tripped) AS trips FROM term_calls GROUP BY ALL),
i AS (SELECT *, coalesce(wait, 0) AS w FROM c FULL JOIN iteration_walls USING (experiment_id, iteration)),
r AS (SELECT experiment_id, count(calls) AS iterations, sum(calls) AS calls, sum(w) AS quantum,
             sum(CASE WHEN wall_s IS NULL THEN 0 ELSE greatest(wall_s - w, 0) END) AS classical, sum(retries) AS retries, sum(trips) AS trips
      FROM i GROUP BY 1)
SELECT e.id AS experiment_id, e.error, coalesce(iterations, 0) AS iterations, CAST(coalesce(calls, 0) AS BIGINT) AS calls,
       coalesce(quantum, 0) AS quantum_time_s, coalesce(classical, 0) AS classical_time_s,
       CAST(coalesce(retries, 0) AS BIGINT) AS retry_count, CAST(coalesce(trips, 0) AS BIGINT) AS circuit_breaker_trips
FROM experiments e LEFT JOIN r ON r.experiment_id = e.id WHERE e.algorithm = 'vqe' AND e.status = 'failed'
"""

BACKFILL_ITERATION_METRICS_SQL = f"""
WITH t AS ({DEDUPE_ITERATIONS_SQL}), h AS ({EXPLODE_HISTORY_SQL})
SELECT experiment_id, iteration, 'telemetry' AS source, time, energy, quantum_time_s, classical_time_s, retry_count, circuit_breaker_trips
FROM t
UNION ALL
SELECT experiment_id, iteration, 'ledger', time, energy, quantum_time_s, classical_time_s, retry_count, circuit_breaker_trips
FROM h ANTI JOIN t USING (experiment_id, iteration) WHERE iteration IS NOT NULL AND energy IS NOT NULL
"""

ENERGY_IMPROVEMENT_SQL = f"""
WITH {USABLE_ITERATIONS_SQL},
g AS (SELECT experiment_id, window_start, arg_min(energy, (iteration, seq)) AS first_energy, min(energy) AS best_energy
      FROM uw GROUP BY ALL)
SELECT experiment_id, window_start, first_energy, best_energy, first_energy - best_energy AS energy_improvement,
       CASE WHEN first_energy <> 0 THEN (first_energy - best_energy) / abs(first_energy) END AS relative_energy_improvement
FROM g
"""

ENERGY_STABILITY_SQL = f"""
WITH {USABLE_ITERATIONS_SQL}
SELECT experiment_id, window_start, count(*) AS iteration_count, var_pop(energy) AS energy_variance,
       stddev_pop(energy) AS energy_stddev
FROM uw GROUP BY ALL
"""

CONVERGENCE_SLOPE_SQL = f"""
WITH {USABLE_ITERATIONS_SQL}
SELECT experiment_id, window_start, count(*) AS point_count,
       CASE WHEN count(*) < 2 OR min(iteration) = max(iteration) THEN 0.0 ELSE regr_slope(energy, iteration) END AS slope
FROM uw GROUP BY ALL
"""

HOPPING_WINDOW_METRICS_SQL = f"""
WITH {USABLE_ITERATIONS_SQL},
x AS (SELECT u.*, to_timestamp((floor(epoch_us(time) / 10000000) - k) * 10) AS window_start
      FROM usable u, range(0, 6) r(k))
SELECT experiment_id, window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS iteration_count,
       avg(energy) AS avg_energy, min(energy) AS best_energy, avg(quantum_time_s) AS avg_quantum_time_s,
       avg(classical_time_s) AS avg_classical_time_s,
       CASE WHEN avg(classical_time_s) > 0 THEN avg(quantum_time_s) / avg(classical_time_s) ELSE 0.0 END AS quantum_classical_ratio,
       CAST(sum(retry_count) AS BIGINT) AS retry_count, CAST(sum(circuit_breaker_trips) AS BIGINT) AS circuit_breaker_trips
FROM x GROUP BY experiment_id, window_start
"""

ITERATION_LATE_EVENTS_SQL = f"""
WITH {USABLE_ITERATIONS_SQL},
m AS (SELECT *, max(time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM usable),
l AS (SELECT *, coalesce(time < mx - INTERVAL 300 SECOND, false) AS late FROM m)
SELECT seq, experiment_id, time AS event_time, received_at AS processing_time,
       (epoch_us(received_at) - epoch_us(time)) / 1e6 AS event_lag_s, late,
       CAST(sum(CAST(late AS BIGINT)) OVER (PARTITION BY experiment_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS late_event_count
FROM l
"""
