"""Load the stored tables of a deployment from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "probe_results",
    "iteration_events",
    "experiments",
    "result_messages",
    "api_requests",
    "task_messages",
    "term_measurements",
    "molecules",
    "pauli_terms",
    "run_vectors",
    "metric_samples",
    "enqueue_failures",
    "experiments_v1",
    "term_calls",
    "iteration_walls",
    "topic_messages",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


LEDGER_SCHEMA = (
    "id string, algorithm string, status string, submitted_at timestamp, completed_at timestamp, "
    "parameters string, result string, error string"
)


def read_ledger(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read ledger files written before and after columns were added.

    Files are read with the current ledger schema, so a file without a newer
    column (``parameters`` was added later) reads it as null; columns are
    matched by name, never by position.
    """
    return spark.read.schema(LEDGER_SCHEMA).parquet(*paths)
