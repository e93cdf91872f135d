"""Backend-health jobs over the stored probe table.

Each job reads ``probe_results`` under ``root``, keeps the valid probes and runs
one health operator. The ``*_SQL`` constants state the same results in plain
SQL over tables registered under their names; the test suite runs them in
DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qpulse.operators import health
from qpulse.sources.probes import quarantined_probes, valid_probes
from qpulse.sources.tables import read_table


def probes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "probe_results")


def valid(spark: SparkSession, root: str) -> DataFrame:
    return valid_probes(probes(spark, root))


def prepared(spark: SparkSession, root: str) -> DataFrame:
    """Valid probes dealt out for scans; the number of stored probes comes from the files' metadata."""
    return health.prepare(valid(spark, root), rows=probes(spark, root).count())


def parity_error_rate(spark: SparkSession, root: str) -> DataFrame:
    return health.parity_error_rate(probes(spark, root))


def rolling_error_rate(spark: SparkSession, root: str) -> DataFrame:
    return health.rolling_error_rate(prepared(spark, root))


def rolling_breaches(spark: SparkSession, root: str) -> DataFrame:
    return health.rolling_breaches(health.rolling_error_rate(prepared(spark, root)))


def window_error_rate(spark: SparkSession, root: str) -> DataFrame:
    return health.window_error_rate(valid(spark, root)).select(
        "seq", "backend_name", "time", "window_start", "window_mean", "window_count"
    )


def alert_states(spark: SparkSession, root: str) -> DataFrame:
    return health.alert_states(prepared(spark, root))


def threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    return health.threshold_alerts(prepared(spark, root))


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    return health.alert_episodes(prepared(spark, root))


def drift_zscores(spark: SparkSession, root: str) -> DataFrame:
    return health.drift_zscores(prepared(spark, root))


def drift_alerts(spark: SparkSession, root: str) -> DataFrame:
    return health.drift_alerts(prepared(spark, root))


def baseline_stats(spark: SparkSession, root: str) -> DataFrame:
    return health.baseline_stats(valid(spark, root))


def calibration_summary(spark: SparkSession, root: str) -> DataFrame:
    return health.calibration_summary(valid(spark, root))


def calibration_series(spark: SparkSession, root: str) -> DataFrame:
    return health.calibration_series(valid(spark, root))


def latest_calibration_events(spark: SparkSession, root: str) -> DataFrame:
    return health.latest_calibration_events(valid(spark, root))


def recent_transitions(spark: SparkSession, root: str) -> DataFrame:
    v = prepared(spark, root)
    return health.recent_transitions(health.threshold_alerts(v), health.drift_alerts(v))


def daily_backend_health(spark: SparkSession, root: str) -> DataFrame:
    v = prepared(spark, root)
    return health.daily_backend_health(
        v,
        health.rolling_breaches(health.rolling_error_rate(v)),
        health.threshold_alerts(v),
        health.drift_alerts(v),
    )


def backend_health_states(spark: SparkSession, root: str) -> DataFrame:
    return health.backend_health_states(prepared(spark, root))


def probe_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quarantined_probes(probes(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.

VALID_PROBES_SQL = r"""
valid AS (
  SELECT seq, backend_name, error_rate, shots, received_at, time FROM (
    SELECT *, TRY_CAST(CASE WHEN regexp_full_match(timestamp,
          '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
        THEN (CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN timestamp ELSE timestamp || 'Z' END)
        END AS TIMESTAMPTZ) AS time
    FROM probe_results) p
  WHERE time IS NOT NULL AND shots > 0 AND error_rate IS NOT NULL AND NOT isnan(error_rate) AND lower(CAST(error_rate AS VARCHAR)) NOT LIKE '%nan%'
    AND error_rate >= 0 AND error_rate <= 1
)"""


def hysteresis_sql(src: str, value: str, threshold: float, breach: int, recovery: int, order: str = "time, seq") -> str:
    """CTEs ``{src}_h1 .. {src}_h4`` adding streak, level and prev_level to ``src``."""
    w = f"PARTITION BY backend_name ORDER BY {order}"
    return f""",
{src}_h1 AS (SELECT *, ({value} > {threshold}) AS b, row_number() OVER ({w}) AS rn,
                   lag({value} > {threshold}) OVER ({w}) AS pb FROM {src}),
{src}_h2 AS (SELECT *, rn - max(CASE WHEN pb IS NULL OR b <> pb THEN rn END)
                   OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 1 AS streak FROM {src}_h1),
{src}_h3 AS (SELECT *, coalesce(last_value(CASE WHEN b AND streak = {breach} THEN 'alert'
                                           WHEN NOT b AND streak = {recovery} THEN 'ok' END IGNORE NULLS)
                   OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'ok') AS level FROM {src}_h2),
{src}_h4 AS (SELECT *, coalesce(lag(level) OVER ({w}), 'ok') AS prev_level FROM {src}_h3)"""


PARITY_ERROR_RATE_SQL = """
SELECT seq, backend_name, total_count, parity_count,
       CASE WHEN total_count > 0 THEN parity_count / total_count ELSE 0.0 END AS parity_error_rate
FROM (
  SELECT seq, backend_name,
         CAST(coalesce(list_sum(map_values(counts)), 0) AS BIGINT) AS total_count,
         CAST(coalesce(counts['01'], 0) + coalesce(counts['10'], 0) AS BIGINT) AS parity_count
  FROM probe_results) t
"""

ROLLING_ERROR_RATE_SQL = f"""
WITH {VALID_PROBES_SQL}
SELECT seq, backend_name, time, error_rate,
       avg(error_rate) OVER w AS rolling_mean, CAST(count(*) OVER w AS INTEGER) AS rolling_count
FROM valid
WINDOW w AS (PARTITION BY backend_name ORDER BY time, seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

ROLLING_BREACHES_SQL = f"""
SELECT seq, backend_name, time, rolling_mean, rolling_count, 0.05 AS threshold
FROM ({ROLLING_ERROR_RATE_SQL}) r WHERE rolling_mean > 0.05
"""

WINDOW_ERROR_RATE_SQL = f"""
WITH {VALID_PROBES_SQL}, ww AS (
  SELECT *, to_timestamp(floor(epoch_us(time) / 60000000) * 60) AS window_start FROM valid)
SELECT seq, backend_name, time, window_start,
       avg(error_rate) OVER w AS window_mean, CAST(count(*) OVER w AS INTEGER) AS window_count
FROM ww
WINDOW w AS (PARTITION BY backend_name, window_start ORDER BY time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ALERT_STATES_SQL = f"""
WITH {VALID_PROBES_SQL}{hysteresis_sql("valid", "error_rate", 0.05, 3, 3)}
SELECT seq, backend_name, time, error_rate AS value, level,
       CAST(CASE WHEN b THEN streak ELSE 0 END AS INTEGER) AS breach_streak,
       CAST(CASE WHEN b THEN 0 ELSE streak END AS INTEGER) AS recovery_streak
FROM valid_h4
"""

_THRESHOLD_CTE = f"""
WITH {VALID_PROBES_SQL}, win AS (
  SELECT *, avg(error_rate) OVER (PARTITION BY backend_name, window_start ORDER BY time, seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS window_mean
  FROM (SELECT *, to_timestamp(floor(epoch_us(time) / 60000000) * 60) AS window_start FROM valid) x
){hysteresis_sql("win", "window_mean", 0.05, 3, 3)}"""

THRESHOLD_ALERTS_SQL = f"""{_THRESHOLD_CTE}
SELECT backend_name, seq, time, level, window_mean AS window_avg, 0.05 AS threshold
FROM win_h4 WHERE level <> prev_level
"""

ALERT_EPISODES_SQL = f"""{_THRESHOLD_CTE},
tr AS (SELECT backend_name, seq, time, level,
              sum(CASE WHEN level = 'alert' AND prev_level <> 'alert' THEN 1 ELSE 0 END)
                OVER (PARTITION BY backend_name ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS episode,
              window_mean, prev_level
       FROM win_h4),
s AS (SELECT backend_name, episode, seq AS start_seq, time AS started_at FROM tr WHERE level = 'alert' AND prev_level <> 'alert'),
e AS (SELECT backend_name, episode, seq AS end_seq, time AS ended_at FROM tr WHERE level = 'ok' AND prev_level = 'alert'),
p AS (SELECT backend_name, episode, max(window_mean) AS peak_window_avg FROM tr WHERE level = 'alert' GROUP BY ALL)
SELECT s.backend_name, start_seq, started_at, end_seq, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s, peak_window_avg
FROM s LEFT JOIN e USING (backend_name, episode) LEFT JOIN p USING (backend_name, episode)
"""

_DRIFT_CTE = f"""
WITH {VALID_PROBES_SQL}, dz AS (
  SELECT *,
         count(*) OVER wp AS prior_count,
         avg(error_rate) OVER wp AS prior_mean,
         stddev_samp(error_rate) OVER wp AS prior_sd,
         avg(error_rate) OVER wi AS baseline_mean,
         coalesce(stddev_samp(error_rate) OVER wi, 0.0) AS baseline_stddev
  FROM valid
  WINDOW wp AS (PARTITION BY backend_name ORDER BY time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         wi AS (PARTITION BY backend_name ORDER BY time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), dzz AS (
  SELECT *, CASE WHEN prior_count >= 2 AND prior_sd > 0 THEN (error_rate - prior_mean) / prior_sd END AS zscore FROM dz
)"""

DRIFT_ZSCORES_SQL = f"""{_DRIFT_CTE}
SELECT seq, backend_name, time, error_rate, prior_count, zscore FROM dzz
"""

DRIFT_ALERTS_SQL = f"""{_DRIFT_CTE}, dn AS (SELECT * FROM dzz WHERE zscore IS NOT NULL){hysteresis_sql("dn", "abs(zscore)", 3.0, 2, 2)}
SELECT backend_name, seq, time, level, zscore, error_rate, baseline_mean, baseline_stddev
FROM dn_h4 WHERE level <> prev_level
"""

BASELINE_STATS_SQL = f"""
WITH {VALID_PROBES_SQL}
SELECT backend_name, count(*) AS sample_count, avg(error_rate) AS mean,
       var_pop(error_rate) * count(*) AS m2,
       CASE WHEN count(*) < 2 THEN 0.0 ELSE stddev_samp(error_rate) END AS stddev
FROM valid GROUP BY backend_name
"""

CALIBRATION_SUMMARY_SQL = f"""
WITH {VALID_PROBES_SQL}
SELECT count(*) AS event_count, avg(error_rate) AS mean_error_rate FROM valid
"""

CALIBRATION_SERIES_SQL = f"""
WITH {VALID_PROBES_SQL}
SELECT row_number() OVER (ORDER BY time, seq) AS position, seq, time, error_rate, backend_name FROM valid
"""

LATEST_CALIBRATION_EVENTS_SQL = f"""
WITH {VALID_PROBES_SQL}
SELECT CAST(row_number() OVER (ORDER BY time DESC, seq DESC) AS INTEGER) AS rank, seq, time, backend_name, error_rate, shots
FROM valid ORDER BY time DESC, seq DESC LIMIT 10
"""

RECENT_TRANSITIONS_SQL = f"""
WITH a AS ({THRESHOLD_ALERTS_SQL}), d AS ({DRIFT_ALERTS_SQL}),
u AS (
  SELECT 'alert' AS kind, backend_name, seq, time, level, window_avg, threshold,
         NULL::DOUBLE AS zscore, NULL::DOUBLE AS error_rate, NULL::DOUBLE AS baseline_mean, NULL::DOUBLE AS baseline_stddev, 1 AS k FROM a
  UNION ALL
  SELECT 'drift', backend_name, seq, time, level, NULL, NULL, zscore, error_rate, baseline_mean, baseline_stddev, 0 FROM d)
SELECT CAST(row_number() OVER (ORDER BY time DESC, seq DESC, k) AS INTEGER) AS rank, kind, backend_name, seq, time, level,
       window_avg, threshold, zscore, error_rate, baseline_mean, baseline_stddev
FROM u ORDER BY time DESC, seq DESC, k LIMIT 50
"""

DAILY_BACKEND_HEALTH_SQL = f"""
WITH {VALID_PROBES_SQL},
base AS (SELECT backend_name, CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS probe_count,
                avg(error_rate) AS mean_error_rate, max(error_rate) AS max_error_rate FROM valid GROUP BY ALL),
br AS (SELECT backend_name, CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS n FROM ({ROLLING_BREACHES_SQL}) x GROUP BY ALL),
al AS (SELECT backend_name, CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS n FROM ({THRESHOLD_ALERTS_SQL}) x WHERE level = 'alert' GROUP BY ALL),
dr AS (SELECT backend_name, CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS n FROM ({DRIFT_ALERTS_SQL}) x WHERE level = 'alert' GROUP BY ALL)
SELECT base.backend_name, base.day, probe_count, mean_error_rate, max_error_rate,
       coalesce(br.n, 0) AS breach_count, coalesce(al.n, 0) AS alert_entries, coalesce(dr.n, 0) AS drift_entries
FROM base LEFT JOIN br USING (backend_name, day) LEFT JOIN al USING (backend_name, day) LEFT JOIN dr USING (backend_name, day)
"""
