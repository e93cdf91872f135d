"""Experiment ledger: request validation, submissions, result folding,
listings and counts.

The ledger has one row per experiment: ``id, algorithm, status, submitted_at,
completed_at, parameters, result, error`` (payloads are JSON text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qpulse.functions.columns import MICROS_PER_SECOND, epoch_micros, seconds_between
from qpulse.operators import scan

LEDGER_COLUMNS = ["id", "algorithm", "status", "submitted_at", "completed_at", "parameters", "result", "error"]
APPLIED_STATUSES = ["waiting_for_calibration", "completed", "failed"]
TERMINAL_STATUSES = ["completed", "failed"]
ALGORITHMS = ["grover", "sat_grover", "qpe", "vqe"]
MOLECULES = ["h2", "lih", "beh2"]
MAX_SHOTS = 100_000

# Display names of the algorithms and molecules on the dashboard.
ALGORITHM_LABELS = {"grover": "grover", "sat_grover": "sat grover", "qpe": "qpe", "vqe": "vqe"}
MOLECULE_LABELS = {"h2": "H₂", "lih": "LiH", "beh2": "BeH₂"}


# --- request validation -------------------------------------------------------

def _kind(v):
    return F.schema_of_variant(v)


def _is_int(v, raw):
    """An integer literal: integral variant type and no fraction or exponent in
    the JSON text (the variant form alone reads 1024.0 as an integral decimal)."""
    k = _kind(v)
    integral = k.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | k.rlike(r"^DECIMAL\([0-9]+,0\)$")
    return integral & ~F.coalesce(raw.rlike("[.eE]"), F.lit(False))


def _is_number(v):
    k = _kind(v)
    return k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def _present(v):
    return v.isNotNull() & (_kind(v) != "VOID")


def _string_list(v):
    items = F.coalesce(F.try_variant_get(v, "$", "array<string>"), F.array().cast("array<string>"))
    return _kind(v).isin("ARRAY<STRING>") & ~F.exists(items, lambda item: item.isNull())


def validate_requests(requests: DataFrame) -> DataFrame:
    """Judge each request body by its algorithm's rules, apply defaults, label rejects.

    Types are strict (the text "5" is not an integer); a null field counts as
    absent; unknown fields are ignored. Returns ``request_id, algorithm,
    accepted, parameters (JSON, accepted only), reasons``.
    """
    doc = F.try_parse_json("body")
    is_obj = F.coalesce(_kind(doc).startswith("OBJECT"), F.lit(False))

    def field(name):
        return F.try_variant_get(doc, f"$.{name}", "variant")

    d = requests.select(
        "request_id",
        "received_at",
        "body",
        is_obj.alias("_obj"),
        field("algorithm").alias("_alg"),
        field("shots").alias("_shots"),
        field("marked_states").alias("_ms"),
        field("variables").alias("_vars"),
        field("expression").alias("_expr"),
        field("phi").alias("_phi"),
        field("num_counting_qubits").alias("_ncq"),
        field("molecule").alias("_mol"),
        field("max_iterations").alias("_maxit"),
    )
    alg = F.when(_kind("_alg") == "STRING", F.variant_get("_alg", "$", "string"))
    d = d.withColumn("algorithm", F.when(F.col("_obj"), alg))

    def int_rule(c, lo, hi, default, name):
        v = F.col(c)
        raw = F.get_json_object("body", "$." + name)
        value = F.when(~_present(v), F.lit(default)).when(_is_int(v, raw), F.try_variant_get(v, "$", "bigint"))
        bad = F.when(_present(v) & ~_is_int(v, raw), F.lit(f"{name}_not_an_integer")).when(
            value.isNull() | (value < lo) | (value > hi), F.lit(f"{name}_out_of_range")
        )
        return value, bad

    a = F.col("algorithm")
    shots_default = F.when(a == "vqe", F.lit(8192)).otherwise(F.lit(1024))
    shots_v = F.col("_shots")
    shots_raw = F.get_json_object("body", "$.shots")
    shots = F.when(~_present(shots_v), shots_default).when(_is_int(shots_v, shots_raw), F.try_variant_get(shots_v, "$", "bigint"))
    shots_bad = F.when(_present(shots_v) & ~_is_int(shots_v, shots_raw), F.lit("shots_not_an_integer")).when(
        shots.isNull() | (shots < 1) | (shots > MAX_SHOTS), F.lit("shots_out_of_range")
    )
    ncq, ncq_bad = int_rule("_ncq", 1, 10, 3, "num_counting_qubits")
    maxit, maxit_bad = int_rule("_maxit", 1, 1000, 80, "max_iterations")

    ms = F.col("_ms")
    ms_bad = F.when(~_present(ms), F.lit("marked_states_missing")).when(
        ~_string_list(ms), F.when(_kind(ms) == "ARRAY<VOID>", F.lit("marked_states_empty")).otherwise(F.lit("marked_states_not_a_string_list"))
    )
    vs = F.col("_vars")
    vs_list = F.try_variant_get(vs, "$", "array<string>")
    vars_bad = F.when(~_present(vs), F.lit("variables_missing")).when(
        ~_string_list(vs), F.when(_kind(vs) == "ARRAY<VOID>", F.lit("variables_empty")).otherwise(F.lit("variables_not_a_string_list"))
    ).when(F.size(vs_list) > 8, F.lit("too_many_variables"))
    ex = F.col("_expr")
    expr_bad = F.when(~_present(ex), F.lit("expression_missing")).when(_kind(ex) != "STRING", F.lit("expression_not_a_string"))
    phi = F.col("_phi")
    phi_val = F.when(_is_number(phi), F.try_variant_get(phi, "$", "double"))
    phi_bad = F.when(~_present(phi), F.lit("phi_missing")).when(~_is_number(phi), F.lit("phi_not_a_number")).when(
        (phi_val < 0) | (phi_val >= 1), F.lit("phi_out_of_range")
    )
    mol = F.col("_mol")
    mol_val = F.when(~_present(mol), F.lit("h2")).when(_kind(mol) == "STRING", F.variant_get(mol, "$", "string"))
    mol_bad = F.when(_present(mol) & (_kind(mol) != "STRING"), F.lit("molecule_not_a_string")).when(
        ~mol_val.isin(*MOLECULES), F.lit("unknown_molecule")
    )

    reasons = F.when(~F.col("_obj"), F.array(F.lit("body_not_a_json_object"))).when(
        a.isNull() | ~a.isin(*ALGORITHMS), F.array(F.lit("unknown_algorithm"))
    ).otherwise(
        F.array_compact(
            F.array(
                shots_bad,
                F.when(a == "grover", ms_bad),
                F.when(a == "sat_grover", vars_bad),
                F.when(a == "sat_grover", expr_bad),
                F.when(a == "qpe", phi_bad),
                F.when(a == "qpe", ncq_bad),
                F.when(a == "vqe", mol_bad),
                F.when(a == "vqe", maxit_bad),
            )
        )
    )
    d = d.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)
    params = (
        F.when(a == "grover", F.to_json(F.struct(F.try_variant_get(ms, "$", "array<string>").alias("marked_states"), shots.cast("int").alias("shots"))))
        .when(
            a == "sat_grover",
            F.to_json(F.struct(vs_list.alias("variables"), F.variant_get(ex, "$", "string").alias("expression"), shots.cast("int").alias("shots"))),
        )
        .when(a == "qpe", F.to_json(F.struct(phi_val.alias("phi"), ncq.cast("int").alias("num_counting_qubits"), shots.cast("int").alias("shots"))))
        .when(a == "vqe", F.to_json(F.struct(mol_val.alias("molecule"), maxit.cast("int").alias("max_iterations"), shots.cast("int").alias("shots"))))
    )
    return d.select(
        "request_id",
        "received_at",
        "algorithm",
        "accepted",
        F.when(F.col("accepted"), params).alias("parameters"),
        "reasons",
    )


def validate_marked_states(validated: DataFrame) -> DataFrame:
    """Check accepted grover targets: non-empty, binary and as long as the first."""
    g = validated.filter(F.col("accepted") & (F.col("algorithm") == "grover"))
    targets = F.from_json(F.get_json_object("parameters", "$.marked_states"), "array<string>")
    g = g.withColumn("_t", targets).withColumn("_len", F.length(F.get(F.col("_t"), 0)))
    bad = F.filter("_t", lambda t: (F.length(t) == 0) | ~t.rlike(r"^[01]+\z") | (F.length(t) != F.col("_len")))
    return g.select(
        "request_id",
        F.size("_t").cast("int").alias("target_count"),
        F.col("_len").cast("int").alias("bit_length"),
        (F.size(bad) == 0).alias("valid"),
        bad.alias("bad_targets"),
    )


def register_submissions(validated: DataFrame) -> DataFrame:
    """Accepted requests as queued ledger rows; the latest ``received_at`` wins per id."""
    acc = validated.filter("accepted")
    latest = acc.groupBy(F.col("request_id").alias("id")).agg(
        F.max_by(F.struct("algorithm", "received_at", "parameters"), F.struct("received_at")).alias("_r")
    )
    return latest.select(
        "id",
        F.col("_r.algorithm").alias("algorithm"),
        F.lit("queued").alias("status"),
        F.col("_r.received_at").alias("submitted_at"),
        F.lit(None).cast("timestamp").alias("completed_at"),
        F.col("_r.parameters").alias("parameters"),
        F.lit(None).cast("string").alias("result"),
        F.lit(None).cast("string").alias("error"),
    )


def upsert_experiments(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert by id, or replace every column of an existing row (nulls included)."""
    kept = current.select(*LEDGER_COLUMNS).join(changes.select("id"), "id", "left_anti")
    return kept.unionByName(changes.select(*LEDGER_COLUMNS))


def fail_unqueued(registered: DataFrame, failures: DataFrame) -> DataFrame:
    """Registered experiments, failed at once where their task could not be published.

    ``failures`` has ``request_id``, ``failed_at`` and the broker's ``error``; the
    first failure of a request counts. Without this the run would stay queued forever.
    """
    first = failures.groupBy(F.col("request_id").alias("id")).agg(F.min(F.struct("failed_at", "error")).alias("_failure"))
    failed = F.col("_failure").isNotNull()
    error = F.concat(F.lit("failed to enqueue: "), F.coalesce("_failure.error", F.lit("")))
    return (
        registered.join(first, "id", "left")
        .withColumn("status", F.when(failed, "failed").otherwise(F.col("status")))
        .withColumn("completed_at", F.when(failed, F.col("_failure.failed_at")).otherwise(F.col("completed_at")))
        .withColumn("error", F.when(failed, error).otherwise(F.col("error")))
        .select(*LEDGER_COLUMNS)
    )


def task_messages_for(registered: DataFrame) -> DataFrame:
    """One task message per registered experiment: ``{experiment_id, algorithm, params}``."""
    return registered.select(
        F.col("id").alias("key"),
        F.to_json(
            F.struct(F.col("id").alias("experiment_id"), "algorithm", F.parse_json("parameters").alias("params"))
        ).alias("value"),
    )


# --- result folding -----------------------------------------------------------

def _applicable(experiments: DataFrame, messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("status").isin(*APPLIED_STATUSES)).join(
        experiments.select(F.col("id").alias("experiment_id")), "experiment_id", "left_semi"
    )


def apply_results(experiments: DataFrame, messages: DataFrame) -> DataFrame:
    """Fold result messages into the ledger in ``seq`` order.

    Status and error come from the last applied message; ``completed_at`` is its
    arrival when it is terminal, else null (a waiting message reopens a row);
    the result is the last terminal message's result, else the ledger's own.
    """
    m = _applicable(experiments, messages)
    terminal = F.col("status").isin(*TERMINAL_STATUSES)
    folded = m.groupBy("experiment_id").agg(
        F.max_by(F.struct("status", "error", "received_at", "result"), "seq").alias("_last"),
        F.max_by(F.struct("result"), F.when(terminal, F.col("seq"))).alias("_term"),
        F.max(terminal.cast("int")).alias("_has_term"),
    )
    j = experiments.join(folded.withColumnRenamed("experiment_id", "id"), "id", "left")
    has = F.col("_last").isNotNull()
    last_terminal = F.col("_last.status").isin(*TERMINAL_STATUSES)
    return j.select(
        "id",
        "algorithm",
        F.when(has, F.col("_last.status")).otherwise(F.col("status")).alias("status"),
        "submitted_at",
        F.when(has, F.when(last_terminal, F.col("_last.received_at"))).otherwise(F.col("completed_at")).alias("completed_at"),
        "parameters",
        F.when(has & last_terminal, F.col("_last.result"))
        .when(has & (F.col("_has_term") == 1), F.col("_term.result"))
        .otherwise(F.col("result"))
        .alias("result"),
        F.when(has, F.col("_last.error")).otherwise(F.col("error")).alias("error"),
    )


def ignored_results(experiments: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages the fold ignores: unknown experiment first, then unknown status."""
    ids = experiments.select(F.col("id").alias("experiment_id"), F.lit(True).alias("_known")).distinct()
    j = messages.join(ids, "experiment_id", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_experiment")).when(
        ~F.coalesce(F.col("status").isin(*APPLIED_STATUSES), F.lit(False)), F.lit("unknown_status")
    )
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select("seq", "experiment_id", "status", "reason")


def terminal_experiments(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("status").isin(*TERMINAL_STATUSES))


# --- reads --------------------------------------------------------------------

def get_experiment(experiments: DataFrame, exp_id: str | None = None) -> DataFrame:
    """Zero or one ledger row by exact id (default: the smallest id)."""
    if exp_id is None:
        first = experiments.agg(F.min("id").alias("id"))
        return experiments.join(first, "id", "left_semi").select(*LEDGER_COLUMNS)
    return experiments.filter(F.col("id") == exp_id).select(*LEDGER_COLUMNS)


def filter_experiments(experiments: DataFrame, algorithm: str | None = None, status: str | None = None) -> DataFrame:
    d = experiments
    if algorithm is not None:
        d = d.filter(F.col("algorithm") == algorithm)
    if status is not None:
        d = d.filter(F.col("status") == status)
    return d.select(*LEDGER_COLUMNS)


def search_experiments(experiments: DataFrame, text: str = "ab") -> DataFrame:
    """Rows whose id contains ``text`` as a literal substring, ignoring case."""
    return experiments.filter(F.lower("id").contains(text.lower())).select("id", "algorithm", "status", "submitted_at")


def list_experiments(experiments: DataFrame, sort: str = "desc") -> DataFrame:
    """The whole ledger by submission time (ties by id) with its position."""
    if sort not in ("asc", "desc"):
        raise ValueError(f"sort must be 'asc' or 'desc', not {sort!r}")
    order = [F.col("submitted_at"), F.col("id")]
    if sort == "desc":
        order = [c.desc() for c in order]
    d = scan.global_position(experiments, order)
    return d.select("position", "id", "algorithm", "status", "submitted_at", "completed_at")


def unfinished_experiments(experiments: DataFrame, tasks: DataFrame, messages: DataFrame) -> DataFrame:
    """Why each experiment that neither completed nor failed is unfinished.

    ``tasks`` are well-formed task messages. In order: a terminal result arrived
    but the ledger missed it, the run waits for calibration, its task was never
    enqueued, or no answer came. Both message tables are folded to a row per
    experiment before the joins.
    """
    sent = tasks.groupBy(F.col("experiment_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_deliveries"), F.max_by(F.struct("backend_name", "received_at"), "seq").alias("_sent")
    )
    answered = (
        messages.filter(F.col("status").isin(*APPLIED_STATUSES))
        .groupBy(F.col("experiment_id").alias("id"))
        .agg(F.max_by("status", "seq").alias("last_result_status"))
    )
    reason = (
        F.when(F.col("last_result_status").isin(*TERMINAL_STATUSES), "result_not_applied")
        .when(F.coalesce("last_result_status", "status") == "waiting_for_calibration", "waiting_for_calibration")
        .when(F.col("_deliveries").isNull(), "never_enqueued")
        .otherwise("no_answer")
    )
    open_runs = experiments.filter(~F.col("status").isin(*TERMINAL_STATUSES))
    return open_runs.join(sent, "id", "left").join(answered, "id", "left").select(
        "id",
        "algorithm",
        "status",
        "submitted_at",
        F.coalesce("_deliveries", F.lit(0).cast("long")).alias("deliveries"),
        F.col("_sent.backend_name").alias("backend_name"),
        F.col("_sent.received_at").alias("last_delivery_at"),
        "last_result_status",
        reason.alias("reason"),
    )


def experiment_stats(experiments: DataFrame) -> DataFrame:
    """Count per (algorithm, status) with its place in ascending order."""
    counts = experiments.groupBy("algorithm", "status").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn(
        "position", F.row_number().over(Window.orderBy("algorithm", "status")).cast("int")
    ).select("algorithm", "status", "count", "position")


def status_totals(experiments: DataFrame) -> DataFrame:
    """Count per status plus a grand-total row (status null, is_total true)."""
    per = experiments.groupBy("status").agg(F.count(F.lit(1)).alias("count")).withColumn("is_total", F.lit(False))
    total = experiments.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(None).cast("string").alias("status"), "count", F.lit(True).alias("is_total")
    )
    return per.unionByName(total)


def molecule_of(parameters: str = "parameters", result: str = "result"):
    """parameters.molecule, else result.molecule; empty text counts as missing."""
    p = F.get_json_object(F.col(parameters), "$.molecule")
    r = F.get_json_object(F.col(result), "$.molecule")
    return F.coalesce(F.when(p != "", p), F.when(r != "", r))


def _clock(ts):
    us = epoch_micros(ts)
    day_us = F.pmod(us, F.lit(86_400 * MICROS_PER_SECOND))
    h = F.floor(day_us / F.lit(3_600 * MICROS_PER_SECOND))
    m = F.floor(F.pmod(day_us, F.lit(3_600 * MICROS_PER_SECOND)) / F.lit(60 * MICROS_PER_SECOND))
    s = F.floor(F.pmod(day_us, F.lit(60 * MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND))
    ms = F.floor(F.pmod(day_us, F.lit(MICROS_PER_SECOND)) / F.lit(1000))
    def pad(c, n):
        return F.lpad(c.cast("string"), n, "0")

    return F.concat(pad(h, 2), F.lit(":"), pad(m, 2), F.lit(":"), pad(s, 2), F.lit("."), pad(ms, 3))


def experiment_report(experiments: DataFrame) -> DataFrame:
    """Dashboard rows: short id, algorithm and molecule label, clock time, duration."""
    alg_label = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in ALGORITHM_LABELS.items() for x in kv]), F.col("algorithm")), F.col("algorithm"))
    mol = molecule_of()
    mol_label = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in MOLECULE_LABELS.items() for x in kv]), mol), mol)
    label = F.when((F.col("algorithm") == "vqe") & mol.isNotNull(), F.concat(alg_label, F.lit(" · "), mol_label)).otherwise(alg_label)
    return experiments.select(
        "id",
        F.concat(F.substring("id", 1, 8), F.lit("…"), F.expr("substring(id, -4)")).alias("short_id"),
        label.alias("label"),
        F.regexp_replace("status", "_", " ").alias("status_label"),
        _clock("submitted_at").alias("submitted_clock"),
        seconds_between("completed_at", "submitted_at").alias("duration_s"),
    )


def lifecycle_durations(experiments: DataFrame, messages: DataFrame) -> DataFrame:
    """Per algorithm: finished-run durations and calibration waits."""
    runs = experiments.groupBy("algorithm").agg(
        F.count(F.when(F.col("submitted_at").isNotNull() & F.col("completed_at").isNotNull(), 1)).alias("finished_runs"),
        F.avg(seconds_between("completed_at", "submitted_at")).alias("mean_run_s"),
        F.max(seconds_between("completed_at", "submitted_at")).alias("max_run_s"),
    )
    known = messages.join(experiments.select(F.col("id").alias("experiment_id"), "algorithm"), "experiment_id")
    # The next message of the same experiment, found with a chunked scan so an
    # experiment with very many messages is not one task.
    nxt = scan.neighbour_value(scan.seq_chunks(known), ["experiment_id"], ["seq"], "received_at", "_next", "next")
    waits = (
        nxt.filter((F.col("status") == "waiting_for_calibration") & F.col("_next").isNotNull())
        .groupBy("algorithm")
        .agg(F.count(F.lit(1)).alias("wait_count"), F.avg(seconds_between("_next", "received_at")).alias("mean_wait_s"))
    )
    return runs.join(waits, "algorithm", "left").select(
        "algorithm",
        "finished_runs",
        "mean_run_s",
        "max_run_s",
        F.coalesce("wait_count", F.lit(0)).cast("long").alias("wait_count"),
        "mean_wait_s",
    )
