"""Operational-metric jobs over ``metric_samples``, with reference SQL (DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qpulse.operators import metrics
from qpulse.sources.tables import read_table


def samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_samples")


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.counter_rate(samples(spark, root))


def queue_depth(spark: SparkSession, root: str) -> DataFrame:
    return metrics.queue_depth(samples(spark, root))


def latest_gauges(spark: SparkSession, root: str) -> DataFrame:
    return metrics.latest_gauges(samples(spark, root))


_CLEAN = """clean AS (SELECT DISTINCT ON (metric, series, time) * FROM metric_samples
                      WHERE NOT isnan(value) AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%')"""

COUNTER_RATE_SQL = f"""
WITH {_CLEAN}, c AS (SELECT * FROM clean WHERE metric LIKE '%\\_total' ESCAPE '\\'),
s AS (SELECT *, lag(value) OVER (PARTITION BY metric, series ORDER BY time) AS prev FROM c),
st AS (SELECT *, CASE WHEN prev IS NULL THEN 0.0 WHEN value >= prev THEN value - prev ELSE value END AS step FROM s),
r AS (SELECT a.metric, a.series, a.time, a.value, count(*) AS n,
             sum(CASE WHEN b.time > min_t THEN b.step ELSE 0 END) AS inc
      FROM (SELECT *, (SELECT min(x.time) FROM st x WHERE x.metric = st.metric AND x.series = st.series
                       AND x.time >= st.time - INTERVAL 60 SECOND) AS min_t FROM st) a
      JOIN st b ON b.metric = a.metric AND b.series = a.series AND b.time BETWEEN a.time - INTERVAL 60 SECOND AND a.time
      GROUP BY a.metric, a.series, a.time, a.value)
SELECT metric, series, time, value, CAST(n AS INTEGER) AS samples_in_range,
       CASE WHEN n >= 2 THEN inc END AS increase, CASE WHEN n >= 2 THEN inc / 60.0 END AS rate
FROM r
"""

QUEUE_DEPTH_SQL = f"""
WITH {_CLEAN}
SELECT r.series, r.time, r.value AS ready, u.value AS unacked, r.value + u.value AS depth
FROM clean r JOIN clean u ON u.series = r.series AND u.time = r.time
WHERE r.metric = 'broker_queue_messages_ready' AND u.metric = 'broker_queue_messages_unacked'
"""

LATEST_GAUGES_SQL = f"""
WITH {_CLEAN}
SELECT metric, series, max(time) AS time, arg_max(value, time) AS value
FROM clean WHERE metric NOT LIKE '%\\_total' ESCAPE '\\' AND time <= (SELECT max(time) FROM metric_samples)
GROUP BY metric, series
"""
