"""Live backend health: what the stream publishes of each probe.

Every micro-batch of valid probes goes through ``arrival_health``, which splits a
busy backend over many tasks, together with the state that the micro-batch before
left: one row of fixed size per backend (``next_health_state``), kept in the
stream's checkpoint. No probe is filtered out, however late its file comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qpulse.operators.health import ALERT_THRESHOLD

#: Columns of the stored health table; the last two serve the next state only.
HEALTH_COLUMNS = (
    "seq backend_name time received_at error_rate rolling_mean rolling_count breach window_start window_mean window_count "
    "alert_level alert_prev_level alert_breaches alert_oks zscore drift_level drift_prev_level drift_breaches drift_oks "
    "baseline_mean baseline_stddev baseline_count baseline_m2 window_sum"
).split()


def rolling_rows(health: DataFrame) -> DataFrame:
    return health.select("seq", "backend_name", "time", "rolling_mean", "rolling_count", "breach")


def window_rows(health: DataFrame) -> DataFrame:
    return health.select("seq", "backend_name", "received_at", "window_start", "window_mean", "window_count")


def alert_transitions(health: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    return health.filter(F.col("alert_level") != F.col("alert_prev_level")).select(
        "backend_name", "seq", "received_at", F.col("alert_level").alias("level"),
        F.col("window_mean").alias("window_avg"), F.lit(threshold).alias("threshold"),
    )


def drift_transitions(health: DataFrame) -> DataFrame:
    return health.filter(F.col("drift_level") != F.col("drift_prev_level")).select(
        "backend_name", "seq", F.col("drift_level").alias("level"), "zscore", "error_rate", "baseline_mean", "baseline_stddev"
    )
