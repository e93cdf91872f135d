"""Calibration gate: the current probe per backend, and allow / reject / wait
decisions for optimizer tasks, now and replayed over history.

Rule: no probe, or a probe older than ``freshness_s`` -> ``wait_for_calibration``
(exactly ``freshness_s`` is still fresh); else ``error_rate >= reject_rate`` ->
``reject``; else ``allow``. A stale bad probe waits.

Replays use an as-of join: tasks and probes are unioned per backend, ordered by
time (probes first on ties) and each task reads the newest probe so far. The
scan is split into time chunks so a busy backend does not become one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qpulse.functions.columns import add_seconds, seconds_between, utc_day
from qpulse.operators import scan

FRESHNESS_S = 600
REJECT_RATE = 0.10
PROBE_TYPE = "bell_z_parity"
WAIT = "wait_for_calibration"
REJECT_MESSAGE = "backend calibration rejected execution: bell parity error_rate="


def decide(age_s: Column, error_rate: Column, freshness_s: int = FRESHNESS_S, reject_rate: float = REJECT_RATE) -> Column:
    return (
        F.when(age_s.isNull() | (age_s > freshness_s), F.lit(WAIT))
        .when(error_rate >= reject_rate, F.lit("reject"))
        .otherwise(F.lit("allow"))
    )


def refresh_state(previous: DataFrame | None, valid_probes: DataFrame, order: str = "seq") -> DataFrame:
    """Keep one probe per backend - the one with the highest ``order`` value (last
    write wins, no time guard) - merged onto the previous state."""
    latest = valid_probes.groupBy("backend_name").agg(
        F.max_by(F.struct("time", "shots", "error_rate", "counts"), order).alias("_p")
    )
    new = latest.select(
        "backend_name",
        F.col("_p.time").alias("observed_at"),
        F.lit(PROBE_TYPE).alias("probe_type"),
        F.col("_p.shots").alias("shots"),
        F.col("_p.error_rate").alias("error_rate"),
        F.col("_p.counts").alias("counts"),
    )
    if previous is None:
        return new
    kept = previous.join(new.select("backend_name"), "backend_name", "left_anti")
    return kept.unionByName(new)


def get_backend_calibration(state: DataFrame, backend: str = "shared-sim-00") -> DataFrame:
    return state.filter(F.col("backend_name") == backend)


def gate_decision(
    state: DataFrame, task_backends: DataFrame, now: Column, freshness_s: int = FRESHNESS_S, reject_rate: float = REJECT_RATE
) -> DataFrame:
    """Decision per backend in the state or among the task backends at ``now``
    (a literal or a scalar subquery such as ``df.agg(F.max(t)).scalar()``)."""
    names = state.select("backend_name").unionByName(task_backends.select("backend_name")).distinct()
    j = names.join(state.select("backend_name", "observed_at", "error_rate"), "backend_name", "left")
    age = seconds_between(now, F.col("observed_at"))
    return j.select(
        "backend_name",
        age.alias("age_s"),
        "error_rate",
        decide(age, F.col("error_rate"), freshness_s, reject_rate).alias("decision"),
    )


def asof_probe(tasks: DataFrame, probes: DataFrame, task_time: str, probe_time: str, pick: str, chunk_s: int) -> DataFrame:
    """Attach to each task the newest valid probe of its backend at or before ``task_time``.

    ``pick='last'`` takes the probe latest in (time, seq); ``pick='max_seq'``
    takes the highest seq among the probes so far.
    """
    probe_rows = probes.select(
        "backend_name",
        F.col(probe_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("seq").alias("_s"),
        F.struct(F.col("seq").alias("probe_seq"), F.col("time").alias("probe_time"), F.col("error_rate").alias("probe_rate")).alias("_probe"),
        F.lit(None).cast("long").alias("_task"),
    )
    task_rows = tasks.select(
        "backend_name",
        F.col(task_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.col("_tid").alias("_s"),
        F.lit(None).cast(probe_rows.schema["_probe"].dataType).alias("_probe"),
        F.col("_tid").alias("_task"),
    )
    u = scan.time_chunks(probe_rows.unionByName(task_rows), "_t", chunk_s)
    order = ["_t", "_kind", "_s"]
    if pick == "last":
        u = scan.last_non_null(u, ["backend_name"], order, "_probe", "_found")
    else:
        u = scan.running_max(u, ["backend_name"], order, "_probe", "_found", inclusive=True)
    found = u.filter(F.col("_kind") == 1).select(F.col("_task").alias("_tid"), "_found")
    return tasks.join(found, "_tid", "left")


def gate_history(
    vqe_tasks: DataFrame,
    valid_probes: DataFrame,
    freshness_s: int = FRESHNESS_S,
    reject_rate: float = REJECT_RATE,
    chunk_s: int = scan.DEFAULT_CHUNK_S,
) -> DataFrame:
    """Replay the gate for every task message with the newest probe (by probe
    time, ties to the higher seq) at or before the message's arrival."""
    t = vqe_tasks.withColumn("_tid", F.col("seq"))
    j = asof_probe(t, valid_probes, "received_at", "time", "last", chunk_s)
    age = seconds_between("received_at", F.col("_found.probe_time"))
    return j.select(
        "seq",
        "experiment_id",
        "backend_name",
        "delivery_attempt",
        F.col("_found.probe_seq").alias("probe_seq"),
        F.col("_found.probe_time").alias("probe_time"),
        age.alias("age_s"),
        F.col("_found.probe_rate").alias("error_rate"),
        decide(age, F.col("_found.probe_rate"), freshness_s, reject_rate).alias("decision"),
        "received_at",
    )


def calibration_effect(checked: DataFrame, tasks: DataFrame, valid_probes: DataFrame, **limits) -> DataFrame:
    """Whether runs started on badly or stale calibrated backends give worse results.

    ``checked`` has ``experiment_id, algorithm, passed`` of finished runs. A run started
    with its newest task message, and the gate's rule is applied to that message for
    every algorithm, also where no gate stood. Returns per ``algorithm`` and
    ``decision``: ``runs``, ``passed_runs``, ``pass_rate`` and ``mean_error_rate`` of the
    probes found. Runs without a task message are left out.
    """
    latest = F.max_by(F.struct("seq", "backend_name", "delivery_attempt", "received_at"), "seq").alias("_m")
    started = tasks.join(checked.select("experiment_id"), "experiment_id", "left_semi").groupBy("experiment_id").agg(latest)
    decided = gate_history(started.select("experiment_id", "_m.*"), valid_probes, **limits).select("experiment_id", "decision", "error_rate")
    return (
        checked.join(decided, "experiment_id")
        .groupBy("algorithm", "decision")
        .agg(F.count(F.lit(1)).alias("runs"), F.count_if("passed").alias("passed_runs"), F.avg("error_rate").alias("mean_error_rate"))
        .select("algorithm", "decision", "runs", "passed_runs", F.try_divide("passed_runs", "runs").alias("pass_rate"), "mean_error_rate")
    )


def _arriving(waiting: DataFrame, valid_probes: DataFrame, budget_us: int) -> DataFrame:
    """Probes of each waiting task's backend within the budget after it: ``seq``, ``_r``, ``_p``.

    An equi-join on (backend, budget-sized time bucket) plus a range check, so no
    task scans the backend's whole history.
    """
    r_us = F.unix_micros("received_at")
    task_buckets = waiting.select(
        "seq", "backend_name", r_us.alias("_r"),
        F.explode(F.sequence(F.floor(r_us / budget_us), F.floor((r_us + budget_us) / budget_us))).alias("_bucket"),
    )
    probe_buckets = valid_probes.select(
        "backend_name",
        F.floor(F.unix_micros("time") / budget_us).alias("_bucket"),
        F.unix_micros("time").alias("_pt"),
        F.struct(F.col("time").alias("t"), F.col("seq").alias("s"), F.col("error_rate").alias("rate")).alias("_p"),
    )
    return task_buckets.join(probe_buckets, ["backend_name", "_bucket"]).filter(
        (F.col("_pt") > F.col("_r")) & (F.col("_pt") <= F.col("_r") + F.lit(budget_us))
    ).select("seq", "_r", "_p")


def _waiting(history: DataFrame) -> DataFrame:
    return history.filter((F.col("delivery_attempt") == 0) & (F.col("decision") == WAIT))


def gate_wait_probe_arrivals(
    history: DataFrame, valid_probes: DataFrame, delay_s: int = 5, attempts: int = 12, reject_rate: float = REJECT_RATE
) -> DataFrame:
    """Every probe that arrived while a task waited, with the decision it would give.

    ``tick_s`` is when the gate looks next, and ``deciding`` marks the probe that
    settled the task (see ``gate_wait_outcome``). Tasks without rows timed out.
    """
    waiting = _waiting(history)
    outcome = gate_wait_outcome(history, valid_probes, delay_s, attempts, reject_rate=reject_rate)
    settled = outcome.filter("probe_seq is not null").select("seq", "probe_seq", F.lit(True).alias("_settled"))
    after = F.unix_micros("_p.t") - F.col("_r")
    rows = _arriving(waiting, valid_probes, delay_s * attempts * 1_000_000).select(
        "seq",
        F.col("_p.s").alias("probe_seq"),
        F.col("_p.t").alias("probe_time"),
        (after / 1_000_000).alias("arrived_after_s"),
        (F.ceil(after / (delay_s * 1_000_000)) * delay_s).cast("int").alias("tick_s"),
        F.col("_p.rate").alias("error_rate"),
        F.when(F.col("_p.rate") >= reject_rate, "reject").otherwise("allow").alias("decision"),
    )
    return (
        waiting.select("seq", "experiment_id", "backend_name")
        .join(rows, "seq")
        .join(settled, ["seq", "probe_seq"], "left")
        .withColumn("deciding", F.coalesce("_settled", F.lit(False)))
        .drop("_settled")
    )


def gate_wait_outcome(
    history: DataFrame,
    valid_probes: DataFrame,
    delay_s: int = 5,
    attempts: int = 12,
    freshness_s: int = FRESHNESS_S,
    reject_rate: float = REJECT_RATE,
) -> DataFrame:
    """For first deliveries told to wait: the first of ``attempts`` ticks,
    ``delay_s`` apart, whose newest probe allows or rejects; else ``timeout``.

    Only two kinds of probe can decide a tick: the one the task already saw
    (from the replay) and probes that arrive within the budget after it.
    """
    waiting = _waiting(history)
    r_us = F.unix_micros("received_at")
    arriving = _arriving(waiting, valid_probes, delay_s * attempts * 1_000_000)
    seen = waiting.filter(F.col("probe_seq").isNotNull()).select(
        "seq", r_us.alias("_r"),
        F.struct(F.col("probe_time").alias("t"), F.col("probe_seq").alias("s"), F.col("error_rate").alias("rate")).alias("_p"),
    )
    candidates = arriving.unionByName(seen)
    ticks = candidates.select("seq", "_r", "_p", F.explode(F.sequence(F.lit(1), F.lit(attempts))).alias("k"))
    ticks = ticks.filter(F.unix_micros(F.col("_p.t")) <= F.col("_r") + F.col("k") * F.lit(delay_s * 1_000_000))
    newest = ticks.groupBy("seq", "k", "_r").agg(F.max_by("_p", F.struct(F.col("_p.t"), F.col("_p.s"))).alias("_p"))
    age = (F.col("_r") + F.col("k") * F.lit(delay_s * 1_000_000) - F.unix_micros(F.col("_p.t"))) / F.lit(1_000_000.0)
    decided = newest.withColumn("_d", decide(age, F.col("_p.rate"), freshness_s, reject_rate)).filter(F.col("_d") != WAIT)
    first = decided.groupBy("seq").agg(
        F.min_by(F.struct("k", "_d", F.col("_p.s").alias("probe_seq"), F.col("_p.rate").alias("rate")), "k").alias("_f")
    )
    out = waiting.join(first, "seq", "left")
    return out.select(
        "seq",
        "experiment_id",
        "backend_name",
        F.coalesce(F.col("_f._d"), F.lit("timeout")).alias("outcome"),
        (F.col("_f.k") * delay_s).cast("int").alias("resolved_after_s"),
        F.col("_f.probe_seq").alias("probe_seq"),
        F.col("_f.rate").alias("error_rate"),
    )


def gate_outcome_summary(history: DataFrame) -> DataFrame:
    return history.groupBy("backend_name", utc_day("received_at").alias("day")).agg(
        F.count(F.when(F.col("decision") == "allow", 1)).alias("allow_count"),
        F.count(F.when(F.col("decision") == "reject", 1)).alias("reject_count"),
        F.count(F.when(F.col("decision") == WAIT, 1)).alias("wait_count"),
        F.count(F.lit(1)).alias("tasks"),
        F.countDistinct("experiment_id").alias("distinct_experiments"),
    )


def task_gate(
    tasks: DataFrame,
    valid_probes: DataFrame,
    freshness_s: int = FRESHNESS_S,
    reject_rate: float = REJECT_RATE,
    chunk_s: int = scan.DEFAULT_CHUNK_S,
) -> DataFrame:
    """Decide each well-formed task as the worker does at receipt.

    Non-vqe tasks bypass the gate. A vqe task reads the probe with the highest
    seq among those received at or before it.
    """
    vqe = tasks.filter(F.col("algorithm") == "vqe").withColumn("_tid", F.col("seq"))
    j = asof_probe(vqe, valid_probes, "received_at", "received_at", "max_seq", chunk_s)
    age = seconds_between("received_at", F.col("_found.probe_time"))
    decided = j.select(
        "seq",
        decide(age, F.col("_found.probe_rate"), freshness_s, reject_rate).alias("_decision"),
        F.col("_found.probe_rate").alias("_rate"),
    )
    out = tasks.join(decided, "seq", "left")
    decision = F.when(F.col("algorithm") == "vqe", F.col("_decision")).otherwise(F.lit("bypass"))
    return out.select(
        "seq",
        "experiment_id",
        "algorithm",
        "backend_name",
        decision.alias("decision"),
        F.col("_rate").alias("error_rate"),
        F.when(decision == "reject", F.lit("failed")).when(decision == WAIT, F.lit("waiting_for_calibration")).alias("result_status"),
        F.when(decision == "reject", F.concat(F.lit(REJECT_MESSAGE), F.format_string("%.4f", F.col("_rate")))).alias("error"),
    )
