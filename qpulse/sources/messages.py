"""Optimizer iteration messages and experiment task messages.

Iteration messages arrive at least once: rows repeating a ``seq`` are one
message. A message is usable when its timestamp text is ISO-8601 and its
energy is a number. Task bodies are well-formed when they are a JSON object
with exactly the keys ``experiment_id``, ``algorithm`` and ``params``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qpulse.functions.columns import iso_instant, json_field

TASK_SCHEMA = "seq bigint, received_at timestamp, backend_name string, delivery_attempt int, body string"
RESULT_SCHEMA = "seq bigint, received_at timestamp, experiment_id string, status string, result string, error string"
ITERATION_COLUMNS = [
    "seq",
    "time",
    "experiment_id",
    "iteration",
    "params",
    "energy",
    "quantum_time_s",
    "classical_time_s",
    "retry_count",
    "circuit_breaker_trips",
]


def _iteration_reason(events: DataFrame, dedupe: bool = True) -> DataFrame:
    e = F.col("energy")
    if dedupe:
        events = events.dropDuplicates(["seq"])
    return events.withColumn("time", iso_instant("timestamp")).withColumn(
        "reason",
        F.when(F.col("time").isNull(), F.lit("bad_timestamp")).when(e.isNull() | F.isnan(e), F.lit("missing_energy")),
    )


def usable_iterations(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per usable message (seq), with the parsed ``time`` and ``received_at``.

    ``dedupe=False`` is for inputs already made unique by ``seq`` (a stream
    deduplicated within its watermark).
    """
    return _iteration_reason(events, dedupe).filter(F.col("reason").isNull()).select(*ITERATION_COLUMNS, "received_at")


def quarantined_iterations(events: DataFrame, dedupe: bool = True) -> DataFrame:
    return _iteration_reason(events, dedupe).filter(F.col("reason").isNotNull()).select(
        "seq", "received_at", "timestamp", "experiment_id", "iteration", "energy", "reason"
    )


TASK_KEYS = ["algorithm", "experiment_id", "params"]


def _task_shape(tasks: DataFrame) -> DataFrame:
    keys = F.array_sort(F.json_object_keys("body"))
    # JSON functions overlook text after the object, but not inside a list.
    alone = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    ok = alone & keys.isNotNull() & (keys == F.array(*[F.lit(k) for k in TASK_KEYS]))
    return tasks.withColumn("_ok", F.coalesce(ok, F.lit(False)))


def well_formed_tasks(tasks: DataFrame) -> DataFrame:
    """Parsed task messages: seq, received_at, backend_name, delivery_attempt,
    experiment_id, algorithm, params (JSON text)."""
    return _task_shape(tasks).filter("_ok").select(
        "seq",
        "received_at",
        "backend_name",
        "delivery_attempt",
        json_field("body", "$.experiment_id", "string").alias("experiment_id"),
        json_field("body", "$.algorithm", "string").alias("algorithm"),
        F.get_json_object("body", "$.params").alias("params"),
    )


def malformed_tasks(tasks: DataFrame) -> DataFrame:
    """Task messages that are not JSON objects with exactly the three keys, raw body kept."""
    return _task_shape(tasks).filter(~F.col("_ok")).select(
        "seq",
        "received_at",
        "backend_name",
        "body",
        F.when(F.json_object_keys("body").isNull(), F.lit("not_a_json_object")).otherwise(F.lit("unexpected_keys")).alias("reason"),
    )
