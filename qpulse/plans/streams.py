"""Streaming jobs run to completion over the stored topics.

Each job drains its input with an ``availableNow`` trigger into a fresh folder
under the session's checkpoint folder (see ``qpulse.session.work_dir``) and
returns the written result, read back as a batch DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qpulse.operators import health as batch_health
from qpulse.operators import ledger, search, telemetry
from qpulse.plans.health import VALID_PROBES_SQL, hysteresis_sql
from qpulse.plans.ledger import APPLY_RESULTS_SQL, CALIBRATION_STATE_SQL
from qpulse.plans.telemetry import USABLE_ITERATIONS_SQL
from qpulse.session import work_dir
from qpulse.sources import topics
from qpulse.sources.messages import usable_iterations
from qpulse.sources.probes import valid_probes
from qpulse.sources.tables import LEDGER_SCHEMA, read_table
from qpulse.streaming import health as live
from qpulse.streaming import batches, jobs


def calibration_ingest(spark: SparkSession, root: str) -> DataFrame:
    paths = jobs.run_calibration_ingest(spark, root, work_dir(spark, "calibration_ingest"))
    return spark.read.parquet(paths["events"]).select("seq", "time", "backend_name", "error_rate", "shots")


def _health(spark: SparkSession, root: str, job: str) -> dict[str, str]:
    return jobs.run_health(spark, root, work_dir(spark, job))


def stream_rolling_error_rate(spark: SparkSession, root: str) -> DataFrame:
    return live.rolling_rows(batches.read_batches(spark, _health(spark, root, "stream_rolling_error_rate")["health"]))


def stream_window_error_rate(spark: SparkSession, root: str) -> DataFrame:
    return live.window_rows(batches.read_batches(spark, _health(spark, root, "stream_window_error_rate")["health"]))


def stream_threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    return batches.read_batches(spark, _health(spark, root, "stream_threshold_alerts")["alerts"])


def stream_drift_alerts(spark: SparkSession, root: str) -> DataFrame:
    return batches.read_batches(spark, _health(spark, root, "stream_drift_alerts")["drifts"])


def stream_backend_state(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's row per backend, from the state in the health stream's checkpoint; stored probes are not read again."""
    paths = _health(spark, root, "stream_backend_state")
    return batch_health.state_snapshot(spark.read.parquet(batches.previous_snapshot(spark, paths["state"])))


def backend_state(spark: SparkSession, root: str) -> DataFrame:
    return batch_health.backend_state(valid_probes(read_table(spark, root, "probe_results")))


def calibration_state_refresh(spark: SparkSession, root: str) -> DataFrame:
    path = jobs.run_calibration_state_refresh(spark, root, work_dir(spark, "calibration_state_refresh"))
    return spark.read.parquet(path)


def iteration_metrics_ingest(spark: SparkSession, root: str) -> DataFrame:
    folder = jobs.run_iteration_ingest(spark, root, work_dir(spark, "iteration_metrics_ingest"))
    return batches.read_tables(spark, folder)["metrics"].drop("date")


def stream_window_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per optimizer run and minute, written once when the minute is over, and how many messages came too late."""
    closed = jobs.run_window_totals(spark, root, work_dir(spark, "stream_window_totals"))
    return telemetry.compare_totals(closed, usable_iterations(read_table(spark, root, "iteration_events")))


def stream_vqe_window_metrics(spark: SparkSession, root: str) -> DataFrame:
    return batches.read_batches(spark, jobs.run_vqe_window_metrics(spark, root, work_dir(spark, "stream_vqe_window_metrics"))["snapshots"])


def stream_apply_results(spark: SparkSession, root: str) -> DataFrame:
    paths = jobs.run_apply_results(spark, root, work_dir(spark, "stream_apply_results"))
    return batches.read_buckets(spark, paths["ledger"], LEDGER_SCHEMA).select(*ledger.LEDGER_COLUMNS)


def stream_index_experiments(spark: SparkSession, root: str) -> DataFrame:
    paths = jobs.run_index_experiments(spark, root, work_dir(spark, "stream_index_experiments"))
    schema = read_table(spark, root, "run_vectors").select(*search.INDEX_COLUMNS).schema
    return batches.read_buckets(spark, paths["index"], schema).drop("updated_at")


def reindex_experiments(spark: SparkSession, root: str) -> DataFrame:
    """The similarity index built anew from both generations of the ledger."""
    folder = jobs.run_reindex(spark, root, work_dir(spark, "reindex_experiments"), version=1)
    index = spark.read.parquet(batches.previous_snapshot(spark, folder))
    return index.select("experiment_id", "algorithm", "molecule", "content", "embedding", "embedding_model")


def telemetry_sink(spark: SparkSession, root: str) -> DataFrame:
    """Where every message of the mixed subscription was stored, and what it measured."""
    stored = batches.read_tables(spark, jobs.run_telemetry_sink(spark, root, work_dir(spark, "telemetry_sink")))
    lost = stored["quarantine"].select("seq", F.lit("quarantine").alias("destination"))
    for table, subject, measure in topics.DESTINATIONS.values():
        rows = stored[table].select("seq", F.lit(table).alias("destination"), "time", F.col(subject).alias("subject"), F.col(measure).alias("measure"))
        lost = rows.unionByName(lost, allowMissingColumns=True)
    return lost


def route_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """All messages of one mixed subscription, each decoded by its topic's schema."""
    return topics.route_by_topic(read_table(spark, root, "topic_messages"))


def submission_intake(spark: SparkSession, root: str) -> DataFrame:
    paths = jobs.run_submission_intake(spark, root, work_dir(spark, "submission_intake"))
    return spark.read.parquet(paths["ledger"])


def submission_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after intake when some tasks could not be published."""
    failures = read_table(spark, root, "enqueue_failures")
    paths = jobs.run_submission_intake(spark, root, work_dir(spark, "submission_outcomes"), failures)
    return spark.read.parquet(paths["ledger"])


def task_gate(spark: SparkSession, root: str) -> DataFrame:
    """Decisions on all task messages; malformed ones are quarantined, rejects and waits published."""
    paths = jobs.run_task_gate(spark, root, work_dir(spark, "task_gate"))
    return batches.read_batches(spark, paths["decisions"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): what the drained streams must contain.

CALIBRATION_INGEST_SQL = f"WITH {VALID_PROBES_SQL} SELECT seq, time, backend_name, error_rate, shots FROM valid"

CALIBRATION_STATE_REFRESH_SQL = CALIBRATION_STATE_SQL

STREAM_ROLLING_ERROR_RATE_SQL = f"""
WITH {VALID_PROBES_SQL}
SELECT seq, backend_name, time, avg(error_rate) OVER w AS rolling_mean, CAST(count(*) OVER w AS INTEGER) AS rolling_count,
       avg(error_rate) OVER w > 0.05 AS breach
FROM valid WINDOW w AS (PARTITION BY backend_name ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

_ARRIVAL_WINDOWS = f"""
WITH {VALID_PROBES_SQL}, aw AS (
  SELECT *, avg(error_rate) OVER w AS window_mean, CAST(count(*) OVER w AS INTEGER) AS window_count
  FROM (SELECT *, to_timestamp(floor(epoch_us(received_at) / 60000000) * 60) AS window_start FROM valid) x
  WINDOW w AS (PARTITION BY backend_name, window_start ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

STREAM_WINDOW_ERROR_RATE_SQL = f"""{_ARRIVAL_WINDOWS}
SELECT seq, backend_name, received_at, window_start, window_mean, window_count FROM aw
"""

STREAM_THRESHOLD_ALERTS_SQL = f"""{_ARRIVAL_WINDOWS}{hysteresis_sql("aw", "window_mean", 0.05, 3, 3, order="seq")}
SELECT backend_name, seq, received_at, level, window_mean AS window_avg, 0.05 AS threshold FROM aw_h4 WHERE level <> prev_level
"""

STREAM_DRIFT_ALERTS_SQL = f"""
WITH {VALID_PROBES_SQL}, dz AS (
  SELECT *, count(*) OVER wp AS prior_count, avg(error_rate) OVER wp AS prior_mean, stddev_samp(error_rate) OVER wp AS prior_sd,
         avg(error_rate) OVER wi AS baseline_mean, coalesce(stddev_samp(error_rate) OVER wi, 0.0) AS baseline_stddev
  FROM valid
  WINDOW wp AS (PARTITION BY backend_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         wi AS (PARTITION BY backend_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
dn AS (SELECT *, (error_rate - prior_mean) / prior_sd AS zscore FROM dz WHERE prior_count >= 2 AND prior_sd > 0)
{hysteresis_sql("dn", "abs(zscore)", 3.0, 2, 2, order="seq")}
SELECT backend_name, seq, level, zscore, error_rate, baseline_mean, baseline_stddev FROM dn_h4 WHERE level <> prev_level
"""

ITERATION_METRICS_INGEST_SQL = f"""
WITH {USABLE_ITERATIONS_SQL}
SELECT seq, time, experiment_id, iteration, params, energy, quantum_time_s, classical_time_s, retry_count, circuit_breaker_trips
FROM usable
"""

#: Of a topic that one micro-batch reads, so that no message is late.
STREAM_WINDOW_TOTALS_SQL = f"""
WITH {USABLE_ITERATIONS_SQL}, tw AS (SELECT *, to_timestamp(floor(epoch_us(time) / 60000000) * 60) AS window_start FROM usable)
SELECT experiment_id, window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS iteration_count,
       avg(energy) AS avg_energy, min(energy) AS best_energy, CAST(sum(retry_count) AS BIGINT) AS retry_count,
       CAST(sum(circuit_breaker_trips) AS BIGINT) AS circuit_breaker_trips,
       window_start + INTERVAL 660 SECOND <= (SELECT max(time) FROM usable) AS is_final,
       CASE WHEN window_start + INTERVAL 660 SECOND <= (SELECT max(time) FROM usable) THEN 0 END AS late_count
FROM tw GROUP BY experiment_id, window_start
"""

STREAM_VQE_WINDOW_METRICS_SQL = f"""
WITH {USABLE_ITERATIONS_SQL}, ar AS (SELECT *, to_timestamp(floor(epoch_us(received_at) / 60000000) * 60) AS aw FROM usable)
SELECT seq, experiment_id, aw AS window_start, 60 AS window_size_s,
       CAST(count(*) OVER w AS INTEGER) AS iteration_count, avg(energy) OVER w AS avg_energy, min(energy) OVER w AS best_energy,
       avg(quantum_time_s) OVER w AS avg_quantum_time_s, avg(classical_time_s) OVER w AS avg_classical_time_s,
       CASE WHEN avg(classical_time_s) OVER w > 0 THEN avg(quantum_time_s) OVER w / avg(classical_time_s) OVER w ELSE 0.0 END
         AS quantum_classical_ratio,
       CAST(sum(retry_count) OVER w AS BIGINT) AS retry_count, CAST(sum(circuit_breaker_trips) OVER w AS BIGINT) AS circuit_breaker_trips
FROM ar WINDOW w AS (PARTITION BY experiment_id, aw ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

STREAM_APPLY_RESULTS_SQL = APPLY_RESULTS_SQL

BACKEND_STATE_SQL = f"""{_ARRIVAL_WINDOWS}{hysteresis_sql("aw", "window_mean", 0.05, 3, 3, order="seq")},
dz AS (SELECT *, count(*) OVER wp AS prior_count, avg(error_rate) OVER wp AS prior_mean, stddev_samp(error_rate) OVER wp AS prior_sd
       FROM valid WINDOW wp AS (PARTITION BY backend_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
dn AS (SELECT *, (error_rate - prior_mean) / prior_sd AS zscore FROM dz WHERE prior_count >= 2 AND prior_sd > 0)
{hysteresis_sql("dn", "abs(zscore)", 3.0, 2, 2, order="seq")},
la AS (SELECT backend_name, arg_max(level, seq) AS alert_level,
              arg_max(CASE WHEN b THEN streak ELSE 0 END, seq) AS alert_consecutive_breaches,
              arg_max(CASE WHEN b THEN 0 ELSE streak END, seq) AS alert_consecutive_ok
       FROM aw_h4 GROUP BY backend_name),
ld AS (SELECT backend_name, arg_max(level, seq) AS drift_level,
              arg_max(CASE WHEN b THEN streak ELSE 0 END, seq) AS drift_consecutive_breaches,
              arg_max(CASE WHEN b THEN 0 ELSE streak END, seq) AS drift_consecutive_ok
       FROM dn_h4 GROUP BY backend_name),
bs AS (SELECT backend_name, avg(error_rate) AS baseline_mean,
              CASE WHEN count(*) < 2 THEN 0.0 ELSE stddev_samp(error_rate) END AS baseline_stddev, count(*) AS baseline_count
       FROM valid GROUP BY backend_name),
nw AS (SELECT floor(epoch_us(max(received_at)) / 60000000) AS w FROM valid),
cur AS (SELECT backend_name, avg(error_rate) AS wavg, count(*) AS wcnt FROM valid, nw
        WHERE floor(epoch_us(received_at) / 60000000) = nw.w GROUP BY backend_name)
SELECT bs.backend_name, coalesce(cur.wavg, 0.0) AS window_avg, coalesce(cur.wcnt, 0) AS window_sample_count,
       la.alert_level, la.alert_consecutive_breaches, la.alert_consecutive_ok,
       bs.baseline_mean, bs.baseline_stddev, bs.baseline_count,
       coalesce(ld.drift_level, 'ok') AS drift_level, coalesce(ld.drift_consecutive_breaches, 0) AS drift_consecutive_breaches,
       coalesce(ld.drift_consecutive_ok, 0) AS drift_consecutive_ok,
       la.alert_level = 'alert' OR coalesce(ld.drift_level, 'ok') = 'alert' AS alerting
FROM bs JOIN la USING (backend_name) LEFT JOIN ld USING (backend_name) LEFT JOIN cur USING (backend_name)
"""

STREAM_BACKEND_STATE_SQL = BACKEND_STATE_SQL
