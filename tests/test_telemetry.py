"""Telemetry jobs against their reference SQL at sf0.01, plus golden cases."""

import os

import pytest
from pyspark.sql import functions as F

from qpulse.operators import telemetry
from qpulse.plans import ledger, streams
from qpulse.plans import telemetry as jobs
from tests.oracle import compare, duck

CASES = [
    ("vqe_window_metrics", ["seq"]),
    ("convergence_samples", ["experiment_id", "iteration"]),
    ("iteration_series", ["seq"]),
    ("window_series", ["seq"]),
    ("distinct_experiments", ["experiment_id"]),
    ("metric_row_counts", ["experiment_id"]),
    ("explode_history", ["experiment_id", "iteration"]),
    ("energy_trajectory", ["experiment_id"]),
    ("dedupe_iterations", ["experiment_id", "iteration"]),
    ("energy_improvement", ["experiment_id", "window_start"]),
    ("energy_stability", ["experiment_id", "window_start"]),
    ("convergence_slope", ["experiment_id", "window_start"]),
    ("hopping_window_metrics", ["experiment_id", "window_start"]),
    ("iteration_late_events", ["seq"]),
    ("failed_run_costs", ["experiment_id"]),
    ("backfill_iteration_metrics", ["experiment_id", "iteration"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_job_matches_sql(spark, data_dir, name, key):
    root = os.path.join(data_dir, "sf0.01")
    problems = compare(getattr(jobs, name)(spark, root), duck(root), getattr(jobs, name.upper() + "_SQL"), key, tol=1e-9)
    assert not problems, problems[:5]


def test_window_metrics_golden(spark):
    df = spark.createDataFrame(
        [(1, "r", 1, 0.5, 1.0, 0.0), (2, "r", 2, -1.5, 3.0, 0.5)],
        "seq long, experiment_id string, iteration int, energy double, quantum_time_s double, classical_time_s double",
    ).withColumn("time", F.timestamp_seconds(F.lit(1_780_000_020))).withColumn("retry_count", F.lit(0)).withColumn(
        "circuit_breaker_trips", F.lit(0)
    )
    got = telemetry.vqe_window_metrics(df).orderBy("seq").collect()
    assert [(r.iteration_count, r.avg_energy, r.best_energy, r.quantum_classical_ratio) for r in got] == [
        (1, 0.5, 0.5, 0.0),
        (2, -0.5, -1.5, 8.0),
    ]


def test_routes_and_costs_keep_every_message(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    messages, calls = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("topic_messages", "term_calls"))
    routed = {r.route: r["count"] for r in streams.route_by_topic(spark, root).groupBy("route").count().collect()}
    assert sum(routed.values()) == messages.count()
    assert routed["window"] == messages.where("topic = 'vqe-window-metrics'").count()
    assert jobs.iteration_costs(spark, root).agg(F.sum("calls")).first()[0] == calls.count()


def test_both_ledger_generations_are_read(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    old, new = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("experiments_v1", "experiments"))
    got = ledger.read_evolved_experiments(spark, root)
    assert got.count() == old.count() + new.count()
    assert got.join(old.select("id"), "id", "left_semi").where("parameters is not null").isEmpty()
    assert got.where("parameters is not null").count() == new.where("parameters is not null").count()
