"""Backend health: probe error rates, rolling and windowed means, debounced
alerts and drift detection over stored probe history.

Inputs are *valid probes* (see ``qpulse.sources.probes.valid_probes``) with
columns ``seq, time, backend_name, error_rate, shots, received_at``. Within a
backend, history is read in ``(time, seq)`` order. Per-backend scans are split
into time chunks (``chunk_s``) so a dominant backend is spread over many tasks;
``chunk_s`` must be a multiple of any window size used with it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qpulse.functions.columns import seconds_between, utc_day, window_start
from qpulse.operators import scan
from qpulse.operators.tables import latest_rows
from qpulse.session import ensure_checkpoint_dir

KEY = "backend_name"
TIME_ORDER = ["time", "seq"]
ALERT_THRESHOLD = 0.05
ALERT_BREACH = 3
ALERT_RECOVERY = 3
DRIFT_Z = 3.0
DRIFT_BREACH = 2
DRIFT_RECOVERY = 2
#: Probes that one task of a scan sorts at a time, about 200 MB of memory.
TASK_ROWS = 500_000


def _check_chunk(chunk_s: int, size_s: int) -> None:
    if chunk_s % size_s:
        raise ValueError(f"chunk_s={chunk_s} must be a multiple of the window size {size_s}")


def prepare(
    valid: DataFrame, chunk_s: int = scan.DEFAULT_CHUNK_S, materialize: bool = False, rows: int | None = None
) -> DataFrame:
    """Valid probes chunked by time and hash-partitioned on (backend, chunk).

    With ``rows``, about how many probes there are, the number of partitions grows
    with them, so that a task holds about ``TASK_ROWS`` however long the history is.

    Operators given a prepared frame reuse its partitioning. A two-level scan
    reads its base twice (for the chunk summaries and for the rows they are
    joined back to); with ``materialize`` the prepared probes are written once
    to the session's checkpoint folder (an eager, reliable checkpoint that
    keeps the partitioning), so the scan, parse and shuffle are not repeated
    by each branch and lineage is cut.
    """
    if "_chunk" in valid.columns:
        return valid
    d = scan.time_chunks(valid, "time", chunk_s)
    if rows is None:
        d = d.repartition(KEY, "_chunk")
    else:
        d = d.repartition(max(d.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS)), KEY, "_chunk")
    if materialize:
        ensure_checkpoint_dir(d.sparkSession)
        d = d.checkpoint(eager=True)
    return d


def parity_error_rate(probes: DataFrame) -> DataFrame:
    """Recompute each probe's parity error rate from its two-bit histogram.

    ``total_count`` sums every value of ``counts`` (0 when null or empty);
    ``parity_count`` sums the ``01`` and ``10`` outcomes; the rate is their ratio,
    0.0 for an empty histogram, so ``total_count`` tells a failed probe apart.
    """
    counts = F.col("counts")
    total = F.coalesce(F.aggregate(F.map_values(counts), F.lit(0).cast("long"), lambda a, v: a + F.coalesce(v, F.lit(0))), F.lit(0))
    parity = F.coalesce(F.try_element_at(counts, F.lit("01")), F.lit(0)) + F.coalesce(
        F.try_element_at(counts, F.lit("10")), F.lit(0)
    )
    return probes.select(
        "seq",
        "backend_name",
        total.cast("long").alias("total_count"),
        F.coalesce(parity, F.lit(0)).cast("long").alias("parity_count"),
    ).withColumn(
        "parity_error_rate",
        F.when(F.col("total_count") > 0, F.try_divide(F.col("parity_count"), F.col("total_count"))).otherwise(F.lit(0.0)),
    )


def rolling_error_rate(valid: DataFrame, n: int = 10, chunk_s: int = scan.DEFAULT_CHUNK_S) -> DataFrame:
    """Mean and count of the last ``n`` error rates per backend, current one included."""
    d = prepare(valid, chunk_s)
    d = scan.rolling_last_n(d, [KEY], TIME_ORDER, "error_rate", n)
    return d.select("seq", KEY, "time", "error_rate", "rolling_mean", "rolling_count")


def rolling_breaches(rolling: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Every rolling row whose mean is strictly above ``threshold`` (no debounce)."""
    return rolling.filter(F.col("rolling_mean") > threshold).select(
        "seq", KEY, "time", "rolling_mean", "rolling_count", F.lit(threshold).alias("threshold")
    )


def window_error_rate(valid: DataFrame, size_s: int = 60, chunk: str | None = None) -> DataFrame:
    """Running mean and count so far within each backend's tumbling event-time window."""
    d = valid.withColumn("window_start", window_start("time", size_s))
    parts = [KEY, "window_start"] if chunk is None else [KEY, chunk, "window_start"]
    w = Window.partitionBy(*parts).orderBy(*TIME_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    return d.withColumn("window_mean", F.avg("error_rate").over(w)).withColumn(
        "window_count", F.count(F.lit(1)).over(w).cast("int")
    )


def alert_states(
    valid: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    breach: int = ALERT_BREACH,
    recovery: int = ALERT_RECOVERY,
    chunk_s: int = scan.DEFAULT_CHUNK_S,
) -> DataFrame:
    """Hysteresis level and both streaks for every probe on its raw error rate."""
    d = prepare(valid, chunk_s).withColumn("value", F.col("error_rate"))
    d = scan.hysteresis(d, [KEY], TIME_ORDER, F.col("value") > threshold, breach, recovery)
    return d.select("seq", KEY, "time", "value", "level", "breach_streak", "recovery_streak")


def _threshold_scan(valid, size_s, threshold, breach, recovery, chunk_s):
    _check_chunk(chunk_s, size_s)
    # One exchange on (backend, chunk) serves both the window means (nested in
    # chunks) and the hysteresis scan.
    d = prepare(valid, chunk_s)
    d = window_error_rate(d, size_s, chunk="_chunk")
    return scan.hysteresis(d, [KEY], TIME_ORDER, F.col("window_mean") > threshold, breach, recovery)


def threshold_alerts(
    valid: DataFrame,
    size_s: int = 60,
    threshold: float = ALERT_THRESHOLD,
    breach: int = ALERT_BREACH,
    recovery: int = ALERT_RECOVERY,
    chunk_s: int = scan.DEFAULT_CHUNK_S,
) -> DataFrame:
    """When did each backend enter and leave alert: debounced transitions of the
    running window mean, one row per level change."""
    d = _threshold_scan(valid, size_s, threshold, breach, recovery, chunk_s)
    return d.filter(F.col("level") != F.col("prev_level")).select(
        KEY, "seq", "time", "level", F.col("window_mean").alias("window_avg"), F.lit(threshold).alias("threshold")
    )


def alert_episodes(
    valid: DataFrame,
    size_s: int = 60,
    threshold: float = ALERT_THRESHOLD,
    breach: int = ALERT_BREACH,
    recovery: int = ALERT_RECOVERY,
    chunk_s: int = scan.DEFAULT_CHUNK_S,
) -> DataFrame:
    """Each alert episode: start and end transition, duration and peak window mean.

    Episodes are numbered by a running count of alert entries per backend, so
    the start, the closing transition and the rows in between meet on equi-joins
    of ``(backend, episode)`` instead of a per-backend window.
    """
    d = _threshold_scan(valid, size_s, threshold, breach, recovery, chunk_s)
    entry = (F.col("level") == "alert") & (F.col("prev_level") != "alert")
    d = scan.running_sum(d, [KEY], TIME_ORDER, entry.cast("int"), "episode")
    starts = d.filter(entry).select(KEY, "episode", F.col("seq").alias("start_seq"), F.col("time").alias("started_at"))
    ends = d.filter((F.col("level") == "ok") & (F.col("prev_level") == "alert")).select(
        KEY, "episode", F.col("seq").alias("end_seq"), F.col("time").alias("ended_at")
    )
    peaks = d.filter(F.col("level") == "alert").groupBy(KEY, "episode").agg(F.max("window_mean").alias("peak_window_avg"))
    return (
        starts.join(ends, [KEY, "episode"], "left")
        .join(peaks, [KEY, "episode"], "left")
        .select(
            KEY,
            "start_seq",
            "started_at",
            "end_seq",
            "ended_at",
            seconds_between("ended_at", "started_at").alias("duration_s"),
            "peak_window_avg",
        )
    )


def baseline_stats(valid: DataFrame) -> DataFrame:
    """All-time count, mean, M2 and sample deviation per backend (partial aggregation)."""
    return valid.groupBy(KEY).agg(
        F.count("error_rate").alias("sample_count"),
        F.avg("error_rate").alias("mean"),
        (F.var_pop("error_rate") * F.count("error_rate")).alias("m2"),
        F.coalesce(F.stddev_samp("error_rate"), F.lit(0.0)).alias("stddev"),
    ).withColumn("stddev", F.when(F.col("sample_count") < 2, F.lit(0.0)).otherwise(F.col("stddev")))


def _drift_scan(valid: DataFrame, order, chunked: DataFrame | None = None, before: DataFrame | None = None) -> DataFrame:
    d = chunked if chunked is not None else valid
    d = scan.running_moments(d, [KEY], order, "error_rate", prefix="prior", before=before)
    sd = F.sqrt(F.try_divide(F.col("prior_m2"), F.col("prior_count") - 1))
    z = F.when((F.col("prior_count") >= 2) & (sd > 0), F.try_divide(F.col("error_rate") - F.col("prior_mean"), sd))
    n1 = F.col("prior_count") + 1
    delta = F.col("error_rate") - F.coalesce(F.col("prior_mean"), F.lit(0.0))
    new_mean = F.coalesce(F.col("prior_mean"), F.lit(0.0)) + F.try_divide(delta, n1)
    new_m2 = F.col("prior_m2") + delta * (F.col("error_rate") - new_mean)
    return (
        d.withColumn("zscore", z)
        .withColumn("baseline_count", n1)
        .withColumn("baseline_mean", new_mean)
        .withColumn("baseline_m2", F.greatest(new_m2, F.lit(0.0)))
        .withColumn("baseline_stddev", F.when(n1 >= 2, F.sqrt(F.try_divide(F.greatest(new_m2, F.lit(0.0)), n1 - 1))).otherwise(F.lit(0.0)))
    )


def drift_zscores(valid: DataFrame, chunk_s: int = scan.DEFAULT_CHUNK_S) -> DataFrame:
    """Z-score of each probe's rate against all earlier probes of its backend."""
    d = _drift_scan(valid, TIME_ORDER, prepare(valid, chunk_s))
    return d.select("seq", KEY, "time", "error_rate", "prior_count", "zscore")


def drift_alerts(
    valid: DataFrame,
    z: float = DRIFT_Z,
    breach: int = DRIFT_BREACH,
    recovery: int = DRIFT_RECOVERY,
    chunk_s: int = scan.DEFAULT_CHUNK_S,
) -> DataFrame:
    """Debounced drift transitions from |z| above ``z``; null z-scores are skipped."""
    d = _drift_scan(valid, TIME_ORDER, prepare(valid, chunk_s)).filter(F.col("zscore").isNotNull())
    d = scan.hysteresis(d, [KEY], TIME_ORDER, F.abs("zscore") > z, breach, recovery)
    return d.filter(F.col("level") != F.col("prev_level")).select(
        KEY, "seq", "time", "level", "zscore", "error_rate", "baseline_mean", "baseline_stddev"
    )


def calibration_summary(valid: DataFrame) -> DataFrame:
    """Global count and mean error rate; (0, null) on empty input."""
    return valid.agg(F.count(F.lit(1)).alias("event_count"), F.avg("error_rate").alias("mean_error_rate"))


def calibration_series(valid: DataFrame) -> DataFrame:
    """Every stored event in (time, seq) order with its 1-based global position.

    The position comes from range partitioning on (time, seq) with per-range
    offsets, so no single task sorts the whole table however busy a minute is.
    """
    d = scan.global_position(valid.select("seq", "time", "error_rate", KEY), ["time", "seq"])
    return d.select("position", "seq", "time", "error_rate", KEY)


def latest_calibration_events(valid: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest events, newest first (a top-k, no full sort)."""
    return latest_rows(valid, "time", n, "seq").select("rank", "seq", "time", KEY, "error_rate", "shots")


def recent_transitions(alerts: DataFrame, drifts: DataFrame, n: int = 50) -> DataFrame:
    """Newest ``n`` alert and drift transitions in one feed; drift first on a shared probe."""
    a = alerts.select(
        F.lit("alert").alias("kind"), KEY, "seq", "time", "level", "window_avg", "threshold", F.lit(1).alias("_k")
    )
    d = drifts.select(
        F.lit("drift").alias("kind"),
        KEY,
        "seq",
        "time",
        "level",
        "zscore",
        "error_rate",
        "baseline_mean",
        "baseline_stddev",
        F.lit(0).alias("_k"),
    )
    order = [F.col("time").desc(), F.col("seq").desc(), F.col("_k").asc()]
    top = a.unionByName(d, allowMissingColumns=True).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "kind",
        KEY,
        "seq",
        "time",
        "level",
        "window_avg",
        "threshold",
        "zscore",
        "error_rate",
        "baseline_mean",
        "baseline_stddev",
    )


def daily_backend_health(
    valid: DataFrame, breaches: DataFrame, alerts: DataFrame, drifts: DataFrame
) -> DataFrame:
    """Per backend and UTC day: volume, mean and max rate, breaches, alert and drift entries."""
    base = valid.groupBy(KEY, utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("probe_count"),
        F.avg("error_rate").alias("mean_error_rate"),
        F.max("error_rate").alias("max_error_rate"),
    )
    b = breaches.groupBy(KEY, utc_day("time").alias("day")).agg(F.count(F.lit(1)).alias("breach_count"))
    a = alerts.filter(F.col("level") == "alert").groupBy(KEY, utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("alert_entries")
    )
    dr = drifts.filter(F.col("level") == "alert").groupBy(KEY, utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("drift_entries")
    )
    out = base.join(b, [KEY, "day"], "left").join(a, [KEY, "day"], "left").join(dr, [KEY, "day"], "left")
    return out.select(
        KEY,
        "day",
        "probe_count",
        "mean_error_rate",
        "max_error_rate",
        F.coalesce("breach_count", F.lit(0)).cast("long").alias("breach_count"),
        F.coalesce("alert_entries", F.lit(0)).cast("long").alias("alert_entries"),
        F.coalesce("drift_entries", F.lit(0)).cast("long").alias("drift_entries"),
    )


# --- arrival-order semantics of the live health stream -------------------------------
#
# The live stream takes each backend in seq (arrival) order with windows on
# received_at. These forms compute the same values over stored history or over one
# micro-batch, chunked by blocks of seq. What a micro-batch must know of the probes
# before it is one row of fixed size per backend (``next_health_state``).

ARRIVAL_ORDER = ["seq"]


def arrival_health(
    valid: DataFrame,
    n: int = 10,
    size_s: int = 60,
    threshold: float = ALERT_THRESHOLD,
    breach: int = ALERT_BREACH,
    recovery: int = ALERT_RECOVERY,
    z: float = DRIFT_Z,
    z_breach: int = DRIFT_BREACH,
    z_recovery: int = DRIFT_RECOVERY,
    chunk_rows: int = scan.DEFAULT_CHUNK_ROWS,
    rolling: bool = True,
    state: DataFrame | None = None,
) -> DataFrame:
    """Per probe, in arrival order: rolling mean (when ``rolling``), arrival-window
    mean, alert hysteresis on it, drift z-score and drift hysteresis, and the
    baseline. ``state`` is what ``next_health_state`` gave after all earlier probes."""
    known = lambda *columns: None if state is None else state.select(KEY, *columns)
    d = scan.seq_chunks(valid, "seq", chunk_rows).repartition(KEY, "_chunk")
    if rolling:
        d = scan.rolling_last_n(d, [KEY], ARRIVAL_ORDER, "error_rate", n, before=known("recent"))
    d = d.withColumn("window_start", window_start("received_at", size_s))
    d = d.withColumn("_sum", F.col("error_rate")).withColumn("_count", F.lit(1).cast("long"))
    if state is not None:  # the open window of earlier probes comes as one row without seq, which sorts first
        d = d.unionByName(known("window_start", F.col("window_sum").alias("_sum"), F.col("window_count").alias("_count")), allowMissingColumns=True)
    w = Window.partitionBy(KEY, "window_start").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("window_count", F.sum("_count").over(w).cast("int")).withColumn("window_sum", F.sum("_sum").over(w))
    d = d.withColumn("window_mean", F.try_divide("window_sum", "window_count")).where("seq is not null").drop("_sum", "_count")
    alerts = known(F.col("alert_level").alias("level"), F.col("alert_breaches").alias("breaches"), F.col("alert_oks").alias("oks"))
    d = scan.hysteresis(d, [KEY], ARRIVAL_ORDER, F.col("window_mean") > threshold, breach, recovery, before=alerts)
    d = d.withColumnsRenamed(
        {"level": "alert_level", "prev_level": "alert_prev_level", "breach_streak": "alert_breaches", "recovery_streak": "alert_oks"}
    )
    d = _drift_scan(d, ARRIVAL_ORDER, d, known("count", "mean", "m2", "low", "high"))
    stepped = d.filter(F.col("zscore").isNotNull())
    drifts = known(F.col("drift_level").alias("level"), F.col("drift_breaches").alias("breaches"), F.col("drift_oks").alias("oks"))
    stepped = scan.hysteresis(stepped, [KEY], ARRIVAL_ORDER, F.abs("zscore") > z, z_breach, z_recovery, before=drifts).select(
        "seq",
        F.col("level").alias("drift_level"),
        F.col("prev_level").alias("drift_prev_level"),
        F.col("breach_streak").alias("drift_breaches"),
        F.col("recovery_streak").alias("drift_oks"),
    )
    d = d.join(stepped, "seq", "left")
    return d.withColumn("breach", F.col("rolling_mean") > threshold) if rolling else d


def next_health_state(rows: DataFrame, state: DataFrame | None = None, n: int = 10) -> DataFrame:
    """What later probes need to know of all probes so far: one row of fixed size per backend.

    ``rows`` are those that ``arrival_health`` gave for the newest probes, and
    ``state`` is the state before them. Each backend's latest row holds most of it;
    grouping picks that row before the shuffle, so a busy backend costs no more.
    """
    last = ["received_at", "window_start", "window_sum", "window_count", "alert_level", "alert_breaches", "alert_oks"]
    moments = [F.col("baseline_count").alias("count"), F.col("baseline_mean").alias("mean"), F.col("baseline_m2").alias("m2")]
    drift = ["drift_level", "drift_breaches", "drift_oks"]
    new = rows.groupBy(KEY).agg(
        F.max_by(F.struct(*last, *moments), "seq").alias("last"),
        F.max_by(F.when(F.col("drift_level").isNotNull(), F.struct(*drift)), F.when(F.col("drift_level").isNotNull(), F.col("seq"))).alias("drift"),
        F.min("error_rate").alias("new_low"),
        F.max("error_rate").alias("new_high"),
    )
    newest = Window.partitionBy(KEY).orderBy(F.desc("seq"))
    tail = rows.select(KEY, "seq", "error_rate", F.row_number().over(newest).alias("place")).where(F.col("place") < n)
    tail = tail.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("seq", "error_rate")))["error_rate"].alias("new_recent"))
    new = new.join(tail, KEY)
    if state is None:
        state = rows.sparkSession.createDataFrame([], HEALTH_STATE)
    names = [x for x in state.columns if x != KEY]
    both = new.join(state.select(KEY, F.struct(*names).alias("old")), KEY, "full")
    recent = F.concat(F.coalesce("old.recent", F.array().cast("array<double>")), F.coalesce("new_recent", F.array().cast("array<double>")))
    kept = {x: F.coalesce(F.col(f"last.{x}"), F.col(f"old.{x}")) for x in [*last, "count", "mean", "m2"]}
    kept |= {
        "drift_level": F.coalesce("drift.drift_level", "old.drift_level", F.lit("ok")),
        "drift_breaches": F.coalesce("drift.drift_breaches", "old.drift_breaches", F.lit(0)),
        "drift_oks": F.coalesce("drift.drift_oks", "old.drift_oks", F.lit(0)),
        "low": F.least("new_low", "old.low"),
        "high": F.greatest("new_high", "old.high"),
        "recent": F.slice(recent, F.greatest(F.size(recent) - n + 2, F.lit(1)), n),
    }
    return both.select(KEY, *[kept[x].alias(x) for x in names])


HEALTH_STATE = (
    "backend_name string, received_at timestamp, recent array<double>, window_start timestamp, window_sum double, window_count long, "
    "alert_level string, alert_breaches int, alert_oks int, drift_level string, drift_breaches int, drift_oks int, "
    "count long, mean double, m2 double, low double, high double"
)


def state_snapshot(state: DataFrame, now=None, size_s: int = 60) -> DataFrame:
    """The rows of ``backend_state``, read from the state after the latest probe alone."""
    latest = F.lit(now) if now is not None else F.lit(state.agg(F.max("received_at")).scalar())
    current = F.coalesce(F.col("window_start") == window_start(latest, size_s), F.lit(False))
    return state.select(
        KEY,
        F.when(current, F.try_divide("window_sum", "window_count")).otherwise(0.0).alias("window_avg"),
        F.when(current, F.col("window_count")).otherwise(0).cast("long").alias("window_sample_count"),
        "alert_level",
        F.col("alert_breaches").alias("alert_consecutive_breaches"),
        F.col("alert_oks").alias("alert_consecutive_ok"),
        F.col("mean").alias("baseline_mean"),
        F.when(F.col("count") < 2, 0.0).otherwise(F.sqrt(F.try_divide("m2", F.col("count") - 1))).alias("baseline_stddev"),
        F.col("count").alias("baseline_count"),
        "drift_level",
        F.col("drift_breaches").alias("drift_consecutive_breaches"),
        F.col("drift_oks").alias("drift_consecutive_ok"),
        ((F.col("alert_level") == "alert") | (F.col("drift_level") == "alert")).alias("alerting"),
    )


def backend_state(valid: DataFrame, now=None, size_s: int = 60, **limits) -> DataFrame:
    """Dashboard snapshot per backend after the live stream: current arrival-window
    mean and count at ``now`` (default: the latest arrival), both levels, four
    streaks and the baseline."""
    if now is None:
        now = valid.agg(F.max("received_at")).scalar()
    h = arrival_health(valid, size_s=size_s, rolling=False, **limits)
    last_alert = h.groupBy(KEY).agg(
        F.max_by(F.struct("alert_level", "alert_breaches", "alert_oks"), "seq").alias("_a"),
        F.count(F.lit(1)).alias("baseline_count"),
        F.avg("error_rate").alias("baseline_mean"),
        F.coalesce(F.stddev_samp("error_rate"), F.lit(0.0)).alias("baseline_stddev"),
    )
    last_drift = h.filter(F.col("drift_level").isNotNull()).groupBy(KEY).agg(
        F.max_by(F.struct("drift_level", "drift_breaches", "drift_oks"), "seq").alias("_d")
    )
    ws_now = window_start(now if isinstance(now, Column) else F.lit(now), size_s)
    current = valid.filter(window_start("received_at", size_s) == ws_now).groupBy(KEY).agg(
        F.avg("error_rate").alias("_wavg"), F.count(F.lit(1)).alias("_wcnt")
    )
    j = last_alert.join(last_drift, KEY, "left").join(current, KEY, "left")
    alert_level = F.col("_a.alert_level")
    drift_level = F.coalesce(F.col("_d.drift_level"), F.lit("ok"))
    return j.select(
        KEY,
        F.coalesce("_wavg", F.lit(0.0)).alias("window_avg"),
        F.coalesce("_wcnt", F.lit(0)).cast("long").alias("window_sample_count"),
        alert_level.alias("alert_level"),
        F.col("_a.alert_breaches").alias("alert_consecutive_breaches"),
        F.col("_a.alert_oks").alias("alert_consecutive_ok"),
        "baseline_mean",
        F.when(F.col("baseline_count") < 2, F.lit(0.0)).otherwise(F.col("baseline_stddev")).alias("baseline_stddev"),
        F.col("baseline_count").cast("long").alias("baseline_count"),
        drift_level.alias("drift_level"),
        F.coalesce(F.col("_d.drift_breaches"), F.lit(0)).cast("int").alias("drift_consecutive_breaches"),
        F.coalesce(F.col("_d.drift_oks"), F.lit(0)).cast("int").alias("drift_consecutive_ok"),
        ((alert_level == "alert") | (drift_level == "alert")).alias("alerting"),
    )


HEALTH_STATES = ("unknown", "healthy", "degraded", "unhealthy", "stale")


def backend_health_states(
    valid: DataFrame,
    warn_rate: float = ALERT_THRESHOLD,
    reject_rate: float = 0.10,
    freshness_s: int = 600,
    chunk_s: int = scan.DEFAULT_CHUNK_S,
) -> DataFrame:
    """Timeline of health states per backend.

    Each probe sets the state from its rate (``unhealthy`` at or above
    ``reject_rate``, ``degraded`` at or above ``warn_rate``, else ``healthy``);
    when no newer probe arrives within ``freshness_s`` the backend turns
    ``stale`` at probe time + ``freshness_s``. A backend is ``unknown`` before its
    first probe. One row per change: backend, since, state, previous_state and
    the seq of the probe behind it.
    """
    d = prepare(valid, chunk_s)
    d = scan.neighbour_value(d, [KEY], TIME_ORDER, "time", "_next_time", "next")
    rated = F.when(F.col("error_rate") >= reject_rate, F.lit("unhealthy")).when(
        F.col("error_rate") >= warn_rate, F.lit("degraded")
    ).otherwise(F.lit("healthy"))
    probe_events = d.select(KEY, F.col("time").alias("since"), F.lit(0).alias("_k"), "seq", rated.alias("state"))
    stale_at = F.timestamp_micros(F.unix_micros("time") + F.lit(freshness_s * 1_000_000))
    stale_events = d.filter(F.col("_next_time").isNull() | (F.col("_next_time") > stale_at)).select(
        KEY, stale_at.alias("since"), F.lit(1).alias("_k"), "seq", F.lit("stale").alias("state")
    )
    e = scan.time_chunks(probe_events.unionByName(stale_events), "since", chunk_s)
    order = ["since", "_k", "seq"]
    e = scan.neighbour_value(e, [KEY], order, "state", "previous_state", "previous")
    e = e.withColumn("previous_state", F.coalesce("previous_state", F.lit("unknown")))
    return e.filter(F.col("state") != F.col("previous_state")).select(KEY, "since", "state", "previous_state", "seq")
