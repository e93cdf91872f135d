"""Calibration probe messages: validation and quarantine.

A probe message is valid when its ``timestamp`` text is an ISO-8601 date-time,
``shots > 0`` and ``error_rate`` is a number in [0, 1]. Every message lands in
exactly one of the two outputs. Redelivered copies keep their own ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qpulse.functions.columns import iso_instant

PROBE_SCHEMA = (
    "seq bigint, received_at timestamp, timestamp string, backend_name string, "
    "shots int, error_rate double, counts map<string,bigint>"
)


def _probe_reason(df: DataFrame) -> DataFrame:
    t = iso_instant("timestamp")
    rate = F.col("error_rate")
    return df.withColumn("time", t).withColumn(
        "reason",
        F.when(F.col("time").isNull(), F.lit("bad_timestamp"))
        .when(F.col("shots").isNull() | (F.col("shots") <= 0), F.lit("bad_shots"))
        .when(rate.isNull() | F.isnan(rate), F.lit("missing_error_rate"))
        .when((rate < 0) | (rate > 1), F.lit("error_rate_out_of_range")),
    )


def valid_probes(probes: DataFrame, keep_counts: bool = False) -> DataFrame:
    """Valid probes: seq, time, backend_name, error_rate, shots, received_at (and counts)."""
    cols = ["seq", "time", "backend_name", "error_rate", "shots", "received_at"]
    if keep_counts:
        cols.append("counts")
    return _probe_reason(probes).filter(F.col("reason").isNull()).select(*cols)


def quarantined_probes(probes: DataFrame) -> DataFrame:
    """Invalid probes with their raw fields and the first failed rule."""
    return _probe_reason(probes).filter(F.col("reason").isNotNull()).select(
        "seq", "received_at", "timestamp", "backend_name", "shots", "error_rate", "counts", "reason"
    )
