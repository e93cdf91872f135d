"""Optimizer telemetry: progressive window aggregates, convergence and
lateness over per-iteration messages.

Inputs are usable iteration messages (``qpulse.sources.messages``):
``seq, time, experiment_id, iteration, params, energy, quantum_time_s,
classical_time_s, retry_count, circuit_breaker_trips, received_at``. Groups
are runs (a run has at most about a thousand iterations), so per-run windows
are bounded; the global lateness scan is chunked by ``seq``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qpulse.functions.columns import json_field, seconds_between, window_start
from qpulse.functions.joins import small_dimension
from qpulse.operators import scan
from qpulse.operators.gate import asof_probe
from qpulse.operators.ledger import molecule_of

RUN = "experiment_id"
HISTORY_SCHEMA = (
    "struct<history: array<struct<iteration: int, params: array<double>, energy: double, quantum_time_s: double, "
    "classical_time_s: double, retry_count: int, circuit_breaker_trips: int>>>"
)


def _ratio(q, c):
    return F.when(c > 0, F.try_divide(q, c)).otherwise(F.lit(0.0))


def vqe_window_metrics(usable: DataFrame, size_s: int = 60, time_col: str = "time", order=("iteration", "seq")) -> DataFrame:
    """One snapshot per message of its run's window so far (count, mean and best
    energy, mean timings, their ratio, retry and trip sums)."""
    d = usable.withColumn("window_start", window_start(time_col, size_s))
    w = Window.partitionBy(RUN, "window_start").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return d.select(
        "seq",
        RUN,
        "window_start",
        F.lit(size_s).alias("window_size_s"),
        F.count(F.lit(1)).over(w).cast("int").alias("iteration_count"),
        F.avg("energy").over(w).alias("avg_energy"),
        F.min("energy").over(w).alias("best_energy"),
        F.avg("quantum_time_s").over(w).alias("avg_quantum_time_s"),
        F.avg("classical_time_s").over(w).alias("avg_classical_time_s"),
        F.sum("retry_count").over(w).cast("long").alias("retry_count"),
        F.sum("circuit_breaker_trips").over(w).cast("long").alias("circuit_breaker_trips"),
    ).withColumn("quantum_classical_ratio", _ratio(F.col("avg_quantum_time_s"), F.col("avg_classical_time_s"))).select(
        "seq",
        RUN,
        "window_start",
        "window_size_s",
        "iteration_count",
        "avg_energy",
        "best_energy",
        "avg_quantum_time_s",
        "avg_classical_time_s",
        "quantum_classical_ratio",
        "retry_count",
        "circuit_breaker_trips",
    )


def _curve(usable: DataFrame) -> DataFrame:
    """One point per (run, iteration): the message with the lowest seq."""
    return usable.groupBy(RUN, "iteration").agg(F.min_by("energy", "seq").alias("energy"))


def convergence_samples(usable: DataFrame, every: int = 10) -> DataFrame:
    """Every ``every``-th point of each run's curve (0-based), plus the last point."""
    w = Window.partitionBy(RUN).orderBy("iteration")
    d = _curve(usable).withColumn("position", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "_last", F.lead("iteration").over(w).isNull()
    )
    return d.filter((F.col("position") % every == 0) | F.col("_last")).select(RUN, "iteration", "position", "energy")


def busiest_run(usable: DataFrame) -> DataFrame:
    """The run with the most messages, ties to the smallest id (one row)."""
    return (
        usable.groupBy(RUN)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col(RUN).asc())
        .limit(1)
        .select(RUN)
    )


def _pick_run(usable: DataFrame, run_id: str | None) -> DataFrame:
    if run_id is None:
        return usable.join(F.broadcast(busiest_run(usable)), RUN, "left_semi")
    return usable.filter(F.col(RUN) == run_id)


def iteration_series(usable: DataFrame, run_id: str | None = None) -> DataFrame:
    """Energy and timings of one run by iteration (default: the busiest run)."""
    d = _pick_run(usable, run_id)
    w = Window.partitionBy(RUN).orderBy("iteration", "seq")
    return d.select(
        "seq",
        "iteration",
        F.row_number().over(w).cast("int").alias("position"),
        "energy",
        "quantum_time_s",
        "classical_time_s",
    )


def window_series(
    snapshots: DataFrame,
    usable: DataFrame,
    run_id: str | None = None,
    start: dt.datetime = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc),
    desc: bool = False,
) -> DataFrame:
    """Snapshots of one run with ``window_start`` in [start, end], in time order or reversed."""
    if run_id is None:
        d = snapshots.join(F.broadcast(busiest_run(usable)), RUN, "left_semi")
    else:
        d = snapshots.filter(F.col(RUN) == run_id)
    def micros(t: dt.datetime) -> int:
        t = t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
        delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds

    d = d.filter(F.unix_micros("window_start").between(micros(start), micros(end)))
    order = [F.col("window_start"), F.col("iteration_count"), F.col("seq")]
    if desc:
        order = [c.desc() for c in order]
    w = Window.partitionBy(RUN).orderBy(*order)
    return d.withColumn("position", F.row_number().over(w).cast("int")).select(
        "seq",
        "position",
        "window_start",
        "iteration_count",
        "avg_energy",
        "best_energy",
        "avg_quantum_time_s",
        "avg_classical_time_s",
        "quantum_classical_ratio",
        "retry_count",
        "circuit_breaker_trips",
    )


def distinct_experiments(usable: DataFrame) -> DataFrame:
    """Distinct run ids with their 1-based place in byte order."""
    d = usable.select(RUN).distinct()
    return scan.global_position(d, [RUN]).select(RUN, F.col("position").cast("int").alias("position"))


def metric_row_counts(usable: DataFrame, snapshots: DataFrame) -> DataFrame:
    raw = usable.groupBy(RUN).agg(F.count(F.lit(1)).alias("raw_rows"))
    win = snapshots.groupBy(RUN).agg(F.count(F.lit(1)).alias("window_rows"))
    return raw.join(win, RUN, "full").select(
        RUN,
        F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce("window_rows", F.lit(0)).cast("long").alias("window_rows"),
    ).withColumn("both_present", (F.col("raw_rows") > 0) & (F.col("window_rows") > 0))


def _history(experiments: DataFrame) -> DataFrame:
    parsed = F.try_parse_json("result")
    is_obj = F.schema_of_variant(parsed).startswith("OBJECT")
    has_list = F.schema_of_variant(F.try_variant_get(parsed, "$.history", "variant")).startswith("ARRAY")
    return experiments.filter(is_obj & has_list).withColumn("_h", F.from_json("result", HISTORY_SCHEMA).getField("history"))


def explode_history(experiments: DataFrame) -> DataFrame:
    """One telemetry row per history record of each vqe run, stamped with completed_at."""
    d = _history(experiments.filter(F.col("algorithm") == "vqe"))
    return d.select(F.col("id").alias(RUN), F.col("completed_at").alias("time"), F.inline("_h")).select(
        RUN,
        "time",
        "iteration",
        "params",
        "energy",
        "quantum_time_s",
        "classical_time_s",
        "retry_count",
        "circuit_breaker_trips",
    )


def energy_trajectory(experiments: DataFrame) -> DataFrame:
    """Non-null history energies per run with the first and the lowest."""
    d = _history(experiments)
    energies = F.filter(F.transform("_h", lambda h: h["energy"]), lambda e: e.isNotNull())
    return d.select(F.col("id").alias(RUN), F.coalesce(energies, F.array().cast("array<double>")).alias("energies")).select(
        RUN,
        "energies",
        F.try_element_at("energies", F.lit(1)).alias("initial_energy"),
        F.array_min("energies").alias("best_energy"),
        F.size("energies").cast("int").alias("point_count"),
    )


def dedupe_iterations(usable: DataFrame) -> DataFrame:
    """One row per (run, iteration) from the lowest-seq message, with the duplicate count."""
    fields = ["seq", "time", "params", "energy", "quantum_time_s", "classical_time_s", "retry_count", "circuit_breaker_trips"]
    d = usable.groupBy(RUN, "iteration").agg(
        F.min_by(F.struct(*fields), "seq").alias("_m"), (F.count(F.lit(1)) - 1).cast("long").alias("duplicates")
    )
    return d.select(RUN, "iteration", *[F.col("_m." + f).alias(f) for f in fields], "duplicates")


def vqe_run_features(points: DataFrame, experiments: DataFrame, molecules: DataFrame, accuracy: float = 0.0016, tail: int = 20) -> DataFrame:
    """How each optimizer run converged, for comparing runs.

    ``points`` are the rows of ``dedupe_iterations``. A point's error is the distance
    of its total energy from the molecule's reference energy; ``accurate_at`` is the
    first iteration with an error of at most ``accuracy`` (chemical accuracy), and
    ``time_to_accuracy_s`` the time spent up to it. ``final_slope`` is the change of
    energy per iteration over the last ``tail`` points (least squares).
    ``oscillation`` is how far the energy moved per step beyond its net change: 0
    for a run that only fell. Errors are null without a known molecule and reference.
    """
    run = Window.partitionBy(RUN)
    ledger = experiments.select(F.col("id").alias(RUN), molecule_of("result", "parameters").alias("molecule"))
    offset = F.col("inactive_energy") + F.col("nuclear_repulsion") - F.col("reference_ground_energy")
    known = small_dimension(molecules.select(F.col("name").alias("molecule"), offset.alias("_offset")))
    d = points.join(ledger, RUN, "left").join(known, "molecule", "left").withColumn("_error", F.abs(F.col("energy") + F.col("_offset")))
    d = d.withColumn("accurate_at", F.min(F.when(F.col("_error") <= accuracy, F.col("iteration"))).over(run))
    d = d.withColumn("_step", F.col("energy") - F.lag("energy").over(run.orderBy("iteration")))
    d = d.withColumn("_last", F.row_number().over(run.orderBy(F.desc("iteration"))) <= tail)
    moved = F.coalesce(F.avg(F.abs("_step")) - F.abs(F.avg("_step")), F.lit(0.0))
    slope = F.regr_slope(F.when(F.col("_last"), F.col("energy")), F.when(F.col("_last"), F.col("iteration")))
    level = F.min("energy") == F.max("energy")
    return d.groupBy(RUN).agg(
        F.first("molecule").alias("molecule"),
        F.count(F.lit(1)).alias("point_count"),
        F.min("energy").alias("best_energy"),
        F.min_by("_error", "energy").alias("energy_error"),
        F.first("accurate_at").alias("accurate_at"),
        F.sum(F.when(F.col("iteration") <= F.col("accurate_at"), F.col("quantum_time_s") + F.col("classical_time_s"))).alias("time_to_accuracy_s"),
        F.sum("retry_count").alias("retry_count"),
        F.sum("circuit_breaker_trips").alias("circuit_breaker_trips"),
        F.when(level, 0.0).otherwise(F.coalesce(slope, F.lit(0.0))).alias("final_slope"),
        F.when(level, 0.0).otherwise(F.greatest(moved, F.lit(0.0))).alias("oscillation"),
    )


def warm_start_parameters(experiments: DataFrame, points: DataFrame, molecules: DataFrame) -> DataFrame:
    """Starting parameters for every optimizer run that has not finished.

    They are those of the lowest energy among ``points`` (rows of ``dedupe_iterations``)
    of the same molecule, ties to the smallest run id and iteration. Only points with two
    numbers per qubit count, as the optimizer takes no others. A molecule without such a
    point starts from zeros; without a known molecule the parameters are null.
    """
    sizes = molecules.select(F.col("name").alias("molecule"), (2 * F.col("num_qubits")).alias("_size"))
    runs = experiments.select(F.col("id").alias(RUN), molecule_of("result", "parameters").alias("molecule"))
    fits = (F.size("params") == F.col("_size")) & ~F.exists("params", lambda p: p.isNull() | F.isnan(p))
    source = F.struct("params", F.col(RUN).alias("id"), "iteration", "energy")
    best = points.join(runs, RUN).join(small_dimension(sizes), "molecule").where(fits).groupBy("molecule").agg(
        F.min_by(source, F.struct("energy", RUN, "iteration")).alias("_best")
    )
    own = F.get_json_object("parameters", "$.molecule")
    waiting = experiments.where("algorithm = 'vqe' AND status NOT IN ('completed', 'failed')")
    waiting = waiting.select(F.col("id").alias(RUN), F.when(own != "", own).alias("molecule"))
    return waiting.join(sizes.join(best, "molecule", "left"), "molecule", "left").select(
        RUN,
        "molecule",
        F.coalesce("_best.params", F.when(F.col("_size").isNotNull(), F.array_repeat(F.lit(0.0), F.col("_size")))).alias("initial_params"),
        F.col("_best.id").alias("source_id"),
        F.col("_best.iteration").alias("source_iteration"),
        F.col("_best.energy").alias("source_energy"),
    )


def failed_run_costs(experiments: DataFrame, calls: DataFrame, walls: DataFrame) -> DataFrame:
    """What each failed optimizer run had cost when it broke off.

    ``calls`` has a row per backend call, ``walls`` the wall time per iteration.
    Time that an iteration did not wait for the backend is classical. A run
    without calls never reached the backend and has zeros.
    """
    waits = calls.groupBy(RUN, "iteration").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("wait_s").alias("_wait"),
        F.sum("retries").alias("_retries"),
        F.count_if("breaker_tripped").alias("_trips"),
    )
    wait = F.coalesce("_wait", F.lit(0.0))
    costs = waits.join(walls, [RUN, "iteration"], "full").groupBy(RUN).agg(
        F.count("calls").alias("iterations"),
        F.sum("calls").alias("calls"),
        F.sum(wait).alias("quantum_time_s"),
        F.sum(F.greatest(F.col("wall_s") - wait, F.lit(0.0))).alias("classical_time_s"),
        F.sum("_retries").alias("retry_count"),
        F.sum("_trips").alias("circuit_breaker_trips"),
    )
    failed = experiments.filter("algorithm = 'vqe' and status = 'failed'").select(F.col("id").alias(RUN), "error")
    return failed.join(costs, RUN, "left").fillna(0, costs.columns[1:])


def backfill_iterations(deduped: DataFrame, history: DataFrame) -> DataFrame:
    """Telemetry rows, and the iterations that only the ledger's histories hold.

    ``deduped`` comes from ``dedupe_iterations`` and ``history`` from
    ``explode_history``. Telemetry wins where both know an iteration.
    """
    fields = ["time", "energy", "quantum_time_s", "classical_time_s", "retry_count", "circuit_breaker_trips"]
    # explode_history keeps list order within a run, which sits in one row of the ledger.
    known = history.withColumn("_at", F.monotonically_increasing_id()).filter("iteration is not null and energy is not null")
    first = known.groupBy(RUN, "iteration").agg(F.min_by(F.struct(*fields), "_at").alias("_r"))
    lost = first.join(deduped.select(RUN, "iteration"), [RUN, "iteration"], "left_anti")
    told = deduped.select(RUN, "iteration", F.lit("telemetry").alias("source"), *fields)
    return told.unionByName(lost.select(RUN, "iteration", F.lit("ledger").alias("source"), *[F.col(f"_r.{f}").alias(f) for f in fields]))


def _windowed(usable: DataFrame, size_s: int) -> DataFrame:
    return usable.withColumn("window_start", window_start("time", size_s))


def energy_improvement(usable: DataFrame, size_s: int = 60) -> DataFrame:
    d = _windowed(usable, size_s).groupBy(RUN, "window_start").agg(
        F.min_by("energy", F.struct("iteration", "seq")).alias("first_energy"), F.min("energy").alias("best_energy")
    )
    imp = F.col("first_energy") - F.col("best_energy")
    return d.select(
        RUN,
        "window_start",
        "first_energy",
        "best_energy",
        imp.alias("energy_improvement"),
        F.when(F.col("first_energy") != 0, F.try_divide(imp, F.abs("first_energy"))).alias("relative_energy_improvement"),
    )


def energy_stability(usable: DataFrame, size_s: int = 60) -> DataFrame:
    return _windowed(usable, size_s).groupBy(RUN, "window_start").agg(
        F.count(F.lit(1)).alias("iteration_count"),
        F.var_pop("energy").alias("energy_variance"),
        F.stddev_pop("energy").alias("energy_stddev"),
    )


def convergence_slope(usable: DataFrame, size_s: int = 60) -> DataFrame:
    return _windowed(usable, size_s).groupBy(RUN, "window_start").agg(
        F.count(F.lit(1)).alias("point_count"),
        F.coalesce(F.regr_slope("energy", F.col("iteration").cast("double")), F.lit(0.0)).alias("slope"),
    )


def hopping_window_metrics(usable: DataFrame, size_s: int = 60, step_s: int = 10) -> DataFrame:
    """Overlapping windows of ``size_s`` advancing by ``step_s``, with explicit bounds."""
    d = usable.withColumn("_w", F.window("time", f"{size_s} seconds", f"{step_s} seconds"))
    return d.groupBy(RUN, "_w").agg(
        F.count(F.lit(1)).alias("iteration_count"),
        F.avg("energy").alias("avg_energy"),
        F.min("energy").alias("best_energy"),
        F.avg("quantum_time_s").alias("avg_quantum_time_s"),
        F.avg("classical_time_s").alias("avg_classical_time_s"),
        F.sum("retry_count").cast("long").alias("retry_count"),
        F.sum("circuit_breaker_trips").cast("long").alias("circuit_breaker_trips"),
    ).select(
        RUN,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "iteration_count",
        "avg_energy",
        "best_energy",
        "avg_quantum_time_s",
        "avg_classical_time_s",
        _ratio(F.col("avg_quantum_time_s"), F.col("avg_classical_time_s")).alias("quantum_classical_ratio"),
        "retry_count",
        "circuit_breaker_trips",
    )


def window_totals(usable: DataFrame, size_s: int = 60) -> DataFrame:
    """One row per run and tumbling event-time window. ``usable`` may be a stream with a watermark on ``time``."""
    return usable.groupBy(RUN, F.window("time", f"{size_s} seconds").alias("_w")).agg(
        F.count(F.lit(1)).alias("iteration_count"),
        F.avg("energy").alias("avg_energy"),
        F.min("energy").alias("best_energy"),
        F.sum("retry_count").alias("retry_count"),
        F.sum("circuit_breaker_trips").alias("circuit_breaker_trips"),
    ).select(
        RUN, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        "iteration_count", "avg_energy", "best_energy", "retry_count", "circuit_breaker_trips",
    )


def compare_totals(closed: DataFrame, usable: DataFrame, size_s: int = 60) -> DataFrame:
    """Every window with its totals over all stored messages, beside what was written at its close.

    ``closed`` are ``window_totals`` that a stream wrote once, ``usable`` the messages
    stored since. ``is_final`` tells whether the window was written, and ``late_count``
    how many of its messages came too late for that. It is null for a window not
    written: one still open, or one whose messages were all late.
    """
    written = closed.select(RUN, "window_start", F.col("iteration_count").alias("_written"))
    return window_totals(usable, size_s).join(written, [RUN, "window_start"], "left").select(
        RUN, "window_start", "window_end", "iteration_count", "avg_energy", "best_energy", "retry_count", "circuit_breaker_trips",
        F.col("_written").isNotNull().alias("is_final"),
        (F.col("iteration_count") - F.col("_written")).alias("late_count"),
    )


def iteration_late_events(usable: DataFrame, delay_s: int = 300, chunk_rows: int = scan.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Event lag per message and whether it fell behind the watermark of all
    earlier-arrived messages (largest event time so far minus ``delay_s``)."""
    d = scan.seq_chunks(usable.withColumn("_g", F.lit(0)), "seq", chunk_rows)
    d = scan.running_max_before(d, ["_g"], ["seq"], "time", "_max_before")
    late = F.coalesce(
        F.col("time") < F.timestamp_micros(F.unix_micros("_max_before") - F.lit(delay_s * 1_000_000)), F.lit(False)
    )
    d = d.withColumn("late", late)
    w = Window.partitionBy(RUN).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return d.select(
        "seq",
        RUN,
        F.col("time").alias("event_time"),
        F.col("received_at").alias("processing_time"),
        seconds_between("received_at", "time").alias("event_lag_s"),
        "late",
        F.sum(F.col("late").cast("long")).over(w).alias("late_event_count"),
    )


def run_backends(tasks: DataFrame) -> DataFrame:
    """Backend of each run: that of its well-formed task message with the lowest seq."""
    return tasks.groupBy(RUN).agg(F.min_by("backend_name", "seq").alias("backend_name"))


def enrich_with_metadata(usable: DataFrame, experiments: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add molecule, shots and iteration limit from the ledger and the run's backend."""
    meta = experiments.select(
        F.col("id").alias(RUN),
        json_field("parameters", "$.molecule", "string").alias("molecule"),
        json_field("parameters", "$.shots", "int").alias("shots"),
        json_field("parameters", "$.max_iterations", "int").alias("max_iterations"),
    )
    return (
        usable.select("seq", RUN, "iteration", "energy")
        .join(meta, RUN, "left")
        .join(run_backends(tasks), RUN, "left")
        .select("seq", RUN, "iteration", "energy", "molecule", "shots", "max_iterations", "backend_name")
    )


def enrich_with_calibration(usable: DataFrame, tasks: DataFrame, valid_probes: DataFrame, chunk_s: int = scan.DEFAULT_CHUNK_S) -> DataFrame:
    """Add the newest probe (by time, ties to the higher seq) of the run's backend
    at or before each message's time, with its age."""
    m = usable.select("seq", RUN, "time").join(run_backends(tasks), RUN, "left").withColumn("_tid", F.col("seq"))
    j = asof_probe(m, valid_probes, "time", "time", "last", chunk_s)
    return j.select(
        "seq",
        RUN,
        "backend_name",
        F.col("_found.probe_seq").alias("probe_seq"),
        F.col("_found.probe_rate").alias("probe_error_rate"),
        seconds_between("time", F.col("_found.probe_time")).alias("calibration_age_s"),
    )


# --- documented extensions ------------------------------------------------------------

CONVERGENCE_STATES = ("unstable", "improving", "regressing", "plateau")


def convergence_transitions(
    usable: DataFrame, epsilon: float = 1e-4, unstable_sd: float = 0.05, window: int = 5, streak: int = 3
) -> DataFrame:
    """Debounced changes among unstable, improving, regressing and plateau per run.

    Each curve point (one per iteration) is labelled by the first test that
    holds: the standard deviation of the last ``window`` energies above
    ``unstable_sd``; a drop of more than ``epsilon``; a rise of more than
    ``epsilon``; otherwise plateau. A label takes over once it holds for
    ``streak`` consecutive points; one row per change of the debounced state.
    """
    w = Window.partitionBy(RUN).orderBy("iteration")
    c = _curve(usable)
    delta = F.col("energy") - F.lag("energy").over(w)
    sd = F.stddev_samp("energy").over(w.rowsBetween(1 - window, 0))
    raw = (
        F.when(F.coalesce(sd > unstable_sd, F.lit(False)), F.lit("unstable"))
        .when(F.coalesce(delta < -epsilon, F.lit(False)), F.lit("improving"))
        .when(F.coalesce(delta > epsilon, F.lit(False)), F.lit("regressing"))
        .otherwise(F.lit("plateau"))
    )
    c = c.withColumn("raw_state", raw).withColumn("_rn", F.row_number().over(w))
    c = c.withColumn("_start", F.when(F.lag("raw_state").over(w).isNull() | (F.lag("raw_state").over(w) != F.col("raw_state")), F.col("_rn")))
    c = c.withColumn("_streak", F.col("_rn") - F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)) + 1)
    c = c.withColumn("_mark", F.when(F.col("_streak") == streak, F.col("raw_state")))
    c = c.withColumn("state", F.last("_mark", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    c = c.withColumn("previous_state", F.lag("state").over(w))
    return c.filter(F.col("state").isNotNull() & (F.col("previous_state").isNull() | (F.col("state") != F.col("previous_state")))).select(
        RUN, "iteration", "energy", "previous_state", "state"
    )


def window_emission(snapshots: DataFrame, policy: str = "every", min_change: float = 1e-3) -> DataFrame:
    """Window aggregates under an emission policy, with ``is_final`` on each
    window's last snapshot: ``every`` update, significant ``change`` of the best
    energy (or a window's first and last snapshot), or once at ``close``."""
    w = Window.partitionBy(RUN, "window_start").orderBy("iteration_count", "seq")
    last = Window.partitionBy(RUN, "window_start")
    d = snapshots.withColumn("is_final", F.col("iteration_count") == F.max("iteration_count").over(last))
    if policy == "change":
        d = d.withColumn("_prev", F.lag("best_energy").over(w))
        d = d.filter(F.col("_prev").isNull() | (F.abs(F.col("best_energy") - F.col("_prev")) > min_change) | F.col("is_final"))
    elif policy == "close":
        d = d.filter("is_final")
    elif policy != "every":
        raise ValueError("policy must be 'every', 'change' or 'close'")
    return d.select(
        F.lit(policy).alias("policy"), "seq", RUN, "window_start", "iteration_count", "avg_energy", "best_energy",
        "quantum_classical_ratio", "is_final",
    )


def workload_metrics(
    usable: DataFrame, experiments: DataFrame, tasks: DataFrame, molecules: DataFrame, window_s: int = 86_400
) -> DataFrame:
    """Per molecule, backend and time window: runs, mean final energy, mean
    absolute error of the total energy against the reference, mean slope, mean
    duration, retry rate per iteration and failure rate. Redelivered iterations count once."""
    per_run = dedupe_iterations(usable).groupBy(RUN).agg(
        F.min("time").alias("_first"),
        F.max_by("energy", "iteration").alias("final_energy"),
        F.coalesce(F.regr_slope("energy", F.col("iteration").cast("double")), F.lit(0.0)).alias("slope"),
        F.count(F.lit(1)).alias("iterations"),
        F.sum("retry_count").alias("retries"),
    )
    ledger_rows = experiments.select(
        F.col("id").alias(RUN), F.coalesce(molecule_of(), F.lit("h2")).alias("molecule"), "status",
        seconds_between("completed_at", "submitted_at").alias("duration_s"),
    )
    mol = molecules.select(F.col("name").alias("molecule"), "inactive_energy", "nuclear_repulsion", "reference_ground_energy")
    j = per_run.join(ledger_rows, RUN, "left").join(run_backends(tasks), RUN, "left").join(small_dimension(mol), "molecule", "left")
    total = F.col("final_energy") + F.coalesce(F.col("inactive_energy"), F.lit(0.0)) + F.col("nuclear_repulsion")
    j = j.withColumn("window_start", window_start("_first", window_s)).withColumn("_err", F.abs(total - F.col("reference_ground_energy")))
    return j.groupBy("molecule", "backend_name", "window_start").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("final_energy").alias("mean_final_energy"),
        F.avg("_err").alias("mean_abs_error"),
        F.avg("slope").alias("mean_slope"),
        F.avg("duration_s").alias("mean_duration_s"),
        F.try_divide(F.sum("retries"), F.sum("iterations")).alias("retry_rate"),
        F.avg((F.col("status") == "failed").cast("double")).alias("failure_rate"),
    )


def iteration_costs(calls: DataFrame, walls: DataFrame) -> DataFrame:
    """Per optimizer iteration: summed backend wait, retries and breaker trips over
    its backend calls, and classical time as ``max(0, wall - quantum)``."""
    per = calls.groupBy(RUN, "iteration").agg(
        F.sum("wait_s").alias("quantum_time_s"),
        F.sum("retries").cast("long").alias("retry_count"),
        F.count_if(F.col("breaker_tripped")).alias("circuit_breaker_trips"),
        F.count(F.lit(1)).alias("calls"),
    )
    return per.join(walls, [RUN, "iteration"], "left").select(
        RUN, "iteration", "calls", "quantum_time_s", "retry_count", "circuit_breaker_trips", "wall_s",
        F.greatest(F.lit(0.0), F.col("wall_s") - F.col("quantum_time_s")).alias("classical_time_s"),
    )
