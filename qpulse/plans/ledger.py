"""Experiment-ledger and calibration-gate jobs, with reference SQL (DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qpulse.operators import gate, health, ledger, runs, telemetry
from qpulse.operators.measurements import check_results
from qpulse.plans.health import ALERT_EPISODES_SQL, VALID_PROBES_SQL
from qpulse.plans.telemetry import USABLE_ITERATIONS_SQL
from qpulse.sources.messages import usable_iterations, well_formed_tasks
from qpulse.sources.probes import valid_probes
from qpulse.sources.tables import read_ledger, read_table, table_path


def experiments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "experiments")


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "result_messages")


def validated(spark: SparkSession, root: str) -> DataFrame:
    return ledger.validate_requests(read_table(spark, root, "api_requests"))


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    return validated(spark, root).drop("received_at")


def validate_marked_states(spark: SparkSession, root: str) -> DataFrame:
    return ledger.validate_marked_states(validated(spark, root))


def get_experiment(spark: SparkSession, root: str) -> DataFrame:
    return ledger.get_experiment(experiments(spark, root))


def filter_experiments(spark: SparkSession, root: str) -> DataFrame:
    return ledger.filter_experiments(experiments(spark, root))


def search_experiments(spark: SparkSession, root: str) -> DataFrame:
    return ledger.search_experiments(experiments(spark, root))


def list_experiments(spark: SparkSession, root: str) -> DataFrame:
    return ledger.list_experiments(experiments(spark, root))


def apply_results(spark: SparkSession, root: str) -> DataFrame:
    return ledger.apply_results(experiments(spark, root), messages(spark, root))


def ignored_results(spark: SparkSession, root: str) -> DataFrame:
    return ledger.ignored_results(experiments(spark, root), messages(spark, root))


def experiment_stats(spark: SparkSession, root: str) -> DataFrame:
    return ledger.experiment_stats(experiments(spark, root))


def status_totals(spark: SparkSession, root: str) -> DataFrame:
    return ledger.status_totals(experiments(spark, root))


def experiment_report(spark: SparkSession, root: str) -> DataFrame:
    return ledger.experiment_report(experiments(spark, root))


def lifecycle_durations(spark: SparkSession, root: str) -> DataFrame:
    return ledger.lifecycle_durations(experiments(spark, root), messages(spark, root))


def submission_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after upserting the accepted submissions (no writes)."""
    return ledger.upsert_experiments(experiments(spark, root), ledger.register_submissions(validated(spark, root)))


# --- gate ---------------------------------------------------------------------

def probes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "probe_results")


def tasks(spark: SparkSession, root: str) -> DataFrame:
    return well_formed_tasks(read_table(spark, root, "task_messages"))


def calibration_state(spark: SparkSession, root: str) -> DataFrame:
    return gate.refresh_state(None, valid_probes(probes(spark, root), keep_counts=True))


def get_backend_calibration(spark: SparkSession, root: str) -> DataFrame:
    return gate.get_backend_calibration(calibration_state(spark, root))


def gate_decision(spark: SparkSession, root: str) -> DataFrame:
    p = probes(spark, root)
    state = gate.refresh_state(None, valid_probes(p, keep_counts=True))
    backends = read_table(spark, root, "task_messages").select("backend_name")
    now = p.agg(F.max("received_at")).scalar()
    return gate.gate_decision(state, backends, now)


def gate_history(spark: SparkSession, root: str) -> DataFrame:
    vqe = tasks(spark, root).filter(F.col("algorithm") == "vqe")
    return gate.gate_history(vqe, valid_probes(probes(spark, root))).drop("received_at")


def calibration_effect(spark: SparkSession, root: str) -> DataFrame:
    """Pass rates of finished runs by how well their backend was calibrated when they started."""
    return gate.calibration_effect(check_results(experiments(spark, root)), tasks(spark, root), valid_probes(probes(spark, root)))


def run_periods(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_periods(experiments(spark, root), tasks(spark, root))


def alert_affected_runs(spark: SparkSession, root: str) -> DataFrame:
    """Completed runs whose backend was in alert meanwhile, so that people can distrust or repeat them."""
    return runs.alert_affected_runs(run_periods(spark, root), health.alert_episodes(valid_probes(probes(spark, root))))


def backend_load(spark: SparkSession, root: str) -> DataFrame:
    """How busy each backend was, hour by hour, for deciding where workers or backends are short."""
    return runs.backend_load(run_periods(spark, root))


def experiment_timeline(spark: SparkSession, root: str) -> DataFrame:
    """All events of every experiment across ledger, queues, telemetry and index, for tracing slow or lost runs."""
    usable = usable_iterations(read_table(spark, root, "iteration_events"))
    return runs.experiment_timeline(experiments(spark, root), tasks(spark, root), usable, messages(spark, root), read_table(spark, root, "run_vectors"))


def read_evolved_experiments(spark: SparkSession, root: str) -> DataFrame:
    """Both generations of the ledger's files; the first had no ``parameters``."""
    return read_ledger(spark, [table_path(root, "experiments_v1"), table_path(root, "experiments")])


def unfinished_experiments(spark: SparkSession, root: str) -> DataFrame:
    return ledger.unfinished_experiments(experiments(spark, root), tasks(spark, root), messages(spark, root))


def gate_wait_probe_arrivals(spark: SparkSession, root: str) -> DataFrame:
    vqe = tasks(spark, root).filter(F.col("algorithm") == "vqe")
    v = valid_probes(probes(spark, root))
    return gate.gate_wait_probe_arrivals(gate.gate_history(vqe, v), v)


def gate_wait_outcome(spark: SparkSession, root: str) -> DataFrame:
    vqe = tasks(spark, root).filter(F.col("algorithm") == "vqe")
    v = valid_probes(probes(spark, root))
    return gate.gate_wait_outcome(gate.gate_history(vqe, v), v)


def gate_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    vqe = tasks(spark, root).filter(F.col("algorithm") == "vqe")
    return gate.gate_outcome_summary(gate.gate_history(vqe, valid_probes(probes(spark, root))))


def task_gate(spark: SparkSession, root: str) -> DataFrame:
    return gate.task_gate(tasks(spark, root), valid_probes(probes(spark, root)))


# --- enrichment of telemetry with ledger, queue and probes ---------------------

def enrich_with_metadata(spark: SparkSession, root: str) -> DataFrame:
    u = usable_iterations(read_table(spark, root, "iteration_events"))
    return telemetry.enrich_with_metadata(u, experiments(spark, root), tasks(spark, root))


def enrich_with_calibration(spark: SparkSession, root: str) -> DataFrame:
    u = usable_iterations(read_table(spark, root, "iteration_events"))
    return telemetry.enrich_with_calibration(u, tasks(spark, root), valid_probes(probes(spark, root)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

GET_EXPERIMENT_SQL = "SELECT * FROM experiments WHERE id = (SELECT min(id) FROM experiments)"
FILTER_EXPERIMENTS_SQL = "SELECT * FROM experiments"
SEARCH_EXPERIMENTS_SQL = "SELECT id, algorithm, status, submitted_at FROM experiments WHERE contains(lower(id), 'ab')"
LIST_EXPERIMENTS_SQL = """
SELECT row_number() OVER (ORDER BY submitted_at DESC, id COLLATE C DESC) AS position, id, algorithm, status, submitted_at, completed_at
FROM experiments
"""

_APPLIED = """
ap AS (SELECT m.* FROM result_messages m
       WHERE m.status IN ('waiting_for_calibration', 'completed', 'failed')
         AND m.experiment_id IN (SELECT id FROM experiments)),
lastm AS (SELECT experiment_id, arg_max(status, seq) AS l_status, arg_max_null(error, seq) AS l_error,
                 arg_max(received_at, seq) AS l_at, arg_max_null(result, seq) AS l_result,
                 max(CASE WHEN status IN ('completed', 'failed') THEN seq END) AS t_seq
          FROM ap GROUP BY experiment_id),
term AS (SELECT l.experiment_id, a.result AS t_result FROM lastm l JOIN ap a ON a.seq = l.t_seq)"""

APPLY_RESULTS_SQL = f"""
WITH {_APPLIED}
SELECT e.id, e.algorithm,
       CASE WHEN l.experiment_id IS NULL THEN e.status ELSE l.l_status END AS status,
       e.submitted_at,
       CASE WHEN l.experiment_id IS NULL THEN e.completed_at
            WHEN l.l_status IN ('completed', 'failed') THEN l.l_at END AS completed_at,
       e.parameters,
       CASE WHEN l.experiment_id IS NULL THEN e.result
            WHEN l.l_status IN ('completed', 'failed') THEN l.l_result
            WHEN l.t_seq IS NOT NULL THEN t.t_result
            ELSE e.result END AS result,
       CASE WHEN l.experiment_id IS NULL THEN e.error ELSE l.l_error END AS error
FROM experiments e LEFT JOIN lastm l ON l.experiment_id = e.id LEFT JOIN term t ON t.experiment_id = e.id
"""

IGNORED_RESULTS_SQL = """
SELECT seq, experiment_id, status,
       CASE WHEN experiment_id NOT IN (SELECT id FROM experiments) OR experiment_id IS NULL THEN 'unknown_experiment'
            ELSE 'unknown_status' END AS reason
FROM result_messages
WHERE experiment_id NOT IN (SELECT id FROM experiments) OR experiment_id IS NULL
   OR status IS NULL OR status NOT IN ('waiting_for_calibration', 'completed', 'failed')
"""

EXPERIMENT_STATS_SQL = """
SELECT algorithm, status, count(*) AS count,
       CAST(row_number() OVER (ORDER BY algorithm COLLATE C, status COLLATE C) AS INTEGER) AS position
FROM experiments GROUP BY algorithm, status
"""

STATUS_TOTALS_SQL = """
SELECT status, count(*) AS count, false AS is_total FROM experiments GROUP BY status
UNION ALL SELECT NULL, count(*), true FROM experiments
"""

LIFECYCLE_DURATIONS_SQL = """
WITH runs AS (
  SELECT algorithm,
         count(CASE WHEN submitted_at IS NOT NULL AND completed_at IS NOT NULL THEN 1 END) AS finished_runs,
         avg((epoch_us(completed_at) - epoch_us(submitted_at)) / 1e6) AS mean_run_s,
         max((epoch_us(completed_at) - epoch_us(submitted_at)) / 1e6) AS max_run_s
  FROM experiments GROUP BY algorithm),
m AS (SELECT r.*, e.algorithm, lead(r.received_at) OVER (PARTITION BY r.experiment_id ORDER BY r.seq) AS nxt
      FROM result_messages r JOIN experiments e ON e.id = r.experiment_id),
w AS (SELECT algorithm, count(*) AS wait_count, avg((epoch_us(nxt) - epoch_us(received_at)) / 1e6) AS mean_wait_s
      FROM m WHERE status = 'waiting_for_calibration' AND nxt IS NOT NULL GROUP BY algorithm)
SELECT runs.algorithm, finished_runs, mean_run_s, max_run_s, coalesce(wait_count, 0) AS wait_count, mean_wait_s
FROM runs LEFT JOIN w USING (algorithm)
"""

CALIBRATION_STATE_SQL = f"""
WITH {VALID_PROBES_SQL.replace("SELECT seq, backend_name, error_rate, shots, received_at, time FROM", "SELECT seq, backend_name, error_rate, shots, received_at, time, counts FROM")}
SELECT backend_name, arg_max(time, seq) AS observed_at, 'bell_z_parity' AS probe_type, arg_max(shots, seq) AS shots,
       arg_max(error_rate, seq) AS error_rate, arg_max_null(counts, seq) AS counts
FROM valid GROUP BY backend_name
"""

GET_BACKEND_CALIBRATION_SQL = f"SELECT * FROM ({CALIBRATION_STATE_SQL}) s WHERE backend_name = 'shared-sim-00'"

GATE_DECISION_SQL = f"""
WITH s AS ({CALIBRATION_STATE_SQL}),
names AS (SELECT backend_name FROM s UNION SELECT backend_name FROM task_messages),
nw AS (SELECT max(received_at) AS now FROM probe_results),
j AS (SELECT n.backend_name, (epoch_us(nw.now) - epoch_us(s.observed_at)) / 1e6 AS age_s, s.error_rate
      FROM names n CROSS JOIN nw LEFT JOIN s USING (backend_name))
SELECT backend_name, age_s, error_rate,
       CASE WHEN age_s IS NULL OR age_s > 600 THEN 'wait_for_calibration' WHEN error_rate >= 0.10 THEN 'reject' ELSE 'allow' END AS decision
FROM j
"""

WELL_FORMED_TASKS_SQL = """
wf AS (
  SELECT seq, received_at, backend_name, delivery_attempt,
         body ->> 'experiment_id' AS experiment_id, body ->> 'algorithm' AS algorithm
  FROM task_messages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_sort(json_keys(body)) = ['algorithm', 'experiment_id', 'params']
)"""

GATE_HISTORY_SQL = f"""
WITH {VALID_PROBES_SQL}, {WELL_FORMED_TASKS_SQL},
t AS (SELECT * FROM wf WHERE algorithm = 'vqe'),
p AS (SELECT t.seq AS tseq, v.seq AS probe_seq, v.time AS probe_time, v.error_rate,
             row_number() OVER (PARTITION BY t.seq ORDER BY v.time DESC, v.seq DESC) AS rk
      FROM t JOIN valid v ON v.backend_name = t.backend_name AND v.time <= t.received_at),
j AS (SELECT t.*, p.probe_seq, p.probe_time, p.error_rate, (epoch_us(t.received_at) - epoch_us(p.probe_time)) / 1e6 AS age_s
      FROM t LEFT JOIN (SELECT * FROM p WHERE rk = 1) p ON p.tseq = t.seq)
SELECT seq, experiment_id, backend_name, delivery_attempt, probe_seq, probe_time, age_s, error_rate,
       CASE WHEN age_s IS NULL OR age_s > 600 THEN 'wait_for_calibration' WHEN error_rate >= 0.10 THEN 'reject' ELSE 'allow' END AS decision
FROM j
"""

GATE_OUTCOME_SUMMARY_SQL = f"""
WITH h AS ({GATE_HISTORY_SQL}), hh AS (SELECT h.*, t.received_at FROM h JOIN task_messages t USING (seq))
SELECT backend_name, CAST(timezone('UTC', received_at) AS DATE) AS day,
       count(CASE WHEN decision = 'allow' THEN 1 END) AS allow_count,
       count(CASE WHEN decision = 'reject' THEN 1 END) AS reject_count,
       count(CASE WHEN decision = 'wait_for_calibration' THEN 1 END) AS wait_count,
       count(*) AS tasks, count(DISTINCT experiment_id) AS distinct_experiments
FROM hh GROUP BY ALL
"""

GATE_WAIT_OUTCOME_SQL = f"""
WITH {VALID_PROBES_SQL}, h AS ({GATE_HISTORY_SQL}),
w AS (SELECT h.seq, h.experiment_id, h.backend_name, t.received_at FROM h JOIN task_messages t USING (seq)
      WHERE h.delivery_attempt = 0 AND h.decision = 'wait_for_calibration'),
ticks AS (SELECT w.*, k, w.received_at + k * INTERVAL 5 SECOND AS tick FROM w, range(1, 13) r(k)),
p AS (SELECT ticks.seq, ticks.k, ticks.tick, v.seq AS probe_seq, v.time AS probe_time, v.error_rate,
             row_number() OVER (PARTITION BY ticks.seq, ticks.k ORDER BY v.time DESC, v.seq DESC) AS rk
      FROM ticks JOIN valid v ON v.backend_name = ticks.backend_name AND v.time <= ticks.tick),
d AS (SELECT seq, k, probe_seq, error_rate,
             CASE WHEN (epoch_us(tick) - epoch_us(probe_time)) / 1e6 > 600 THEN 'wait_for_calibration'
                  WHEN error_rate >= 0.10 THEN 'reject' ELSE 'allow' END AS dec
      FROM p WHERE rk = 1),
f AS (SELECT seq, arg_min(dec, k) AS dec, min(k) AS k, arg_min(probe_seq, k) AS probe_seq, arg_min(error_rate, k) AS error_rate
      FROM d WHERE dec <> 'wait_for_calibration' GROUP BY seq)
SELECT w.seq, w.experiment_id, w.backend_name, coalesce(f.dec, 'timeout') AS outcome,
       CAST(f.k * 5 AS INTEGER) AS resolved_after_s, f.probe_seq, f.error_rate
FROM w LEFT JOIN f USING (seq)
"""

GATE_WAIT_PROBE_ARRIVALS_SQL = f"""
WITH {VALID_PROBES_SQL}, o AS ({GATE_WAIT_OUTCOME_SQL}),
a AS (SELECT o.seq, o.experiment_id, o.backend_name, v.seq AS probe_seq, v.time AS probe_time, v.error_rate,
             (epoch_us(v.time) - epoch_us(t.received_at)) / 1e6 AS arrived_after_s, coalesce(v.seq = o.probe_seq, false) AS deciding
      FROM o JOIN task_messages t USING (seq) JOIN valid v ON v.backend_name = o.backend_name
       AND v.time > t.received_at AND v.time <= t.received_at + INTERVAL 60 SECOND)
SELECT seq, experiment_id, backend_name, probe_seq, probe_time, arrived_after_s, CAST(ceil(arrived_after_s / 5) * 5 AS INTEGER) AS tick_s,
       error_rate, CASE WHEN error_rate >= 0.10 THEN 'reject' ELSE 'allow' END AS decision, deciding
FROM a
"""

UNFINISHED_EXPERIMENTS_SQL = f"""
WITH {WELL_FORMED_TASKS_SQL},
s AS (SELECT experiment_id AS id, count(*) AS deliveries, arg_max(backend_name, seq) AS backend_name, max_by(received_at, seq) AS last_delivery_at
      FROM wf GROUP BY 1),
r AS (SELECT experiment_id AS id, arg_max(status, seq) AS last_result_status FROM result_messages
      WHERE status IN ('waiting_for_calibration', 'completed', 'failed') GROUP BY 1)
SELECT e.id, e.algorithm, e.status, e.submitted_at, coalesce(s.deliveries, 0) AS deliveries, s.backend_name, s.last_delivery_at,
       r.last_result_status,
       CASE WHEN r.last_result_status IN ('completed', 'failed') THEN 'result_not_applied'
            WHEN coalesce(r.last_result_status, e.status) = 'waiting_for_calibration' THEN 'waiting_for_calibration'
            WHEN s.deliveries IS NULL THEN 'never_enqueued' ELSE 'no_answer' END AS reason
FROM experiments e LEFT JOIN s USING (id) LEFT JOIN r USING (id) WHERE e.status NOT IN ('completed', 'failed')
"""

TASK_GATE_SQL = f"""
WITH {VALID_PROBES_SQL}, {WELL_FORMED_TASKS_SQL},
p AS (SELECT t.seq AS tseq, v.time AS probe_time, v.error_rate,
             row_number() OVER (PARTITION BY t.seq ORDER BY v.seq DESC) AS rk
      FROM wf t JOIN valid v ON v.backend_name = t.backend_name AND v.received_at <= t.received_at
      WHERE t.algorithm = 'vqe'),
j AS (SELECT wf.*, p.error_rate AS rate, (epoch_us(wf.received_at) - epoch_us(p.probe_time)) / 1e6 AS age_s
      FROM wf LEFT JOIN (SELECT * FROM p WHERE rk = 1) p ON p.tseq = wf.seq),
d AS (SELECT *, CASE WHEN algorithm IS DISTINCT FROM 'vqe' THEN 'bypass'
                     WHEN age_s IS NULL OR age_s > 600 THEN 'wait_for_calibration'
                     WHEN rate >= 0.10 THEN 'reject' ELSE 'allow' END AS decision FROM j)
SELECT seq, experiment_id, algorithm, backend_name, decision, CASE WHEN algorithm = 'vqe' THEN rate END AS error_rate,
       CASE WHEN decision = 'reject' THEN 'failed' WHEN decision = 'wait_for_calibration' THEN 'waiting_for_calibration' END AS result_status,
       CASE WHEN decision = 'reject' THEN 'backend calibration rejected execution: bell parity error_rate=' || printf('%.4f', rate) END AS error
FROM d
"""

_RUN_BACKEND_SQL = f"""{WELL_FORMED_TASKS_SQL},
rb AS (SELECT experiment_id, arg_min(backend_name, seq) AS backend_name FROM wf GROUP BY experiment_id)"""

ENRICH_WITH_METADATA_SQL = f"""
WITH {USABLE_ITERATIONS_SQL}, {_RUN_BACKEND_SQL}
SELECT u.seq, u.experiment_id, u.iteration, u.energy,
       CASE WHEN json_type(e.parameters, '$.molecule') = 'VARCHAR' THEN e.parameters ->> '$.molecule' END AS molecule,
       CASE WHEN json_type(e.parameters, '$.shots') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e.parameters, '$.shots') AS INTEGER) END AS shots,
       CASE WHEN json_type(e.parameters, '$.max_iterations') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(e.parameters, '$.max_iterations') AS INTEGER) END AS max_iterations,
       rb.backend_name
FROM usable u LEFT JOIN experiments e ON e.id = u.experiment_id LEFT JOIN rb ON rb.experiment_id = u.experiment_id
"""

ENRICH_WITH_CALIBRATION_SQL = f"""
WITH {VALID_PROBES_SQL}, {USABLE_ITERATIONS_SQL}, {_RUN_BACKEND_SQL},
m AS (SELECT u.seq, u.experiment_id, u.time, rb.backend_name FROM usable u LEFT JOIN rb ON rb.experiment_id = u.experiment_id),
p AS (SELECT m.seq AS mseq, v.seq AS probe_seq, v.time AS probe_time, v.error_rate,
             row_number() OVER (PARTITION BY m.seq ORDER BY v.time DESC, v.seq DESC) AS rk
      FROM m JOIN valid v ON v.backend_name = m.backend_name AND v.time <= m.time)
SELECT m.seq, m.experiment_id, m.backend_name, p.probe_seq, p.error_rate AS probe_error_rate,
       (epoch_us(m.time) - epoch_us(p.probe_time)) / 1e6 AS calibration_age_s
FROM m LEFT JOIN (SELECT * FROM p WHERE rk = 1) p ON p.mseq = m.seq
"""

RUN_PERIODS_SQL = f"""
WITH {WELL_FORMED_TASKS_SQL}
SELECT e.id AS experiment_id, any_value(e.algorithm) AS algorithm, any_value(e.status) AS status, arg_max(t.backend_name, t.seq) AS backend_name,
       arg_max(t.received_at, t.seq) AS run_started_at, any_value(e.completed_at) AS completed_at
FROM experiments e JOIN wf t ON t.experiment_id = e.id AND t.received_at <= e.completed_at
WHERE e.status IN ('completed', 'failed') GROUP BY e.id
"""

ALERT_AFFECTED_RUNS_SQL = f"""
WITH r AS ({RUN_PERIODS_SQL}), a AS ({ALERT_EPISODES_SQL}),
b AS (SELECT r.*, start_seq AS episode_seq, epoch_us(completed_at) - epoch_us(run_started_at) AS length,
             least(epoch_us(completed_at), coalesce(epoch_us(ended_at), epoch_us(completed_at)))
               - greatest(epoch_us(run_started_at), epoch_us(started_at)) AS shared
      FROM r JOIN a USING (backend_name) WHERE status = 'completed')
SELECT experiment_id, algorithm, backend_name, run_started_at, completed_at, episode_seq, shared / 1e6 AS overlap_s, shared / length AS overlap_share
FROM b WHERE shared > 0
"""

EXPERIMENT_TIMELINE_SQL = f"""
WITH {USABLE_ITERATIONS_SQL}, {WELL_FORMED_TASKS_SQL},
ev AS (
  SELECT id AS experiment_id, 1 AS kind, 'submitted' AS event, 0 AS seq, submitted_at AS time, algorithm AS detail FROM experiments
  UNION ALL SELECT experiment_id, 2, 'delivered', seq, received_at, backend_name FROM wf
  UNION ALL SELECT experiment_id, 3, 'telemetry_began', 0, min(received_at), NULL FROM usable GROUP BY experiment_id
  UNION ALL SELECT experiment_id, 4, 'telemetry_ended', 0, max(received_at), NULL FROM usable GROUP BY experiment_id
  UNION ALL SELECT experiment_id, 5, 'result', seq, received_at, status FROM result_messages
  UNION ALL SELECT id, 6, 'finished', 0, completed_at, status FROM experiments
  UNION ALL SELECT experiment_id, 7, 'indexed', 0, created_at, embedding_model FROM run_vectors)
SELECT experiment_id, CAST(row_number() OVER w AS INTEGER) AS position, event, time, detail,
       (epoch_us(time) - epoch_us(lag(time) OVER w)) / 1e6 AS since_previous_s
FROM ev WHERE experiment_id IS NOT NULL AND time IS NOT NULL
WINDOW w AS (PARTITION BY experiment_id ORDER BY time, kind, seq)
"""
