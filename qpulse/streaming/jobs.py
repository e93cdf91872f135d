"""Structured Streaming jobs over stored topics.

Every job reads a table folder as a file stream, keeps its progress in a
checkpoint, and writes idempotently: file sinks are exactly-once through their
commit log, and ``foreachBatch`` writers write each micro-batch once (see
``qpulse.streaming.batches``). Nothing is overwritten or deleted.

Each ``run_*`` function starts the query with an ``availableNow`` trigger,
waits for it to drain the input, and returns the output folder(s).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qpulse.functions.columns import utc_day
from qpulse.operators import gate, health, ledger, search, telemetry
from qpulse.sources.messages import RESULT_SCHEMA, TASK_SCHEMA, malformed_tasks, quarantined_iterations, usable_iterations, well_formed_tasks
from qpulse.sources.probes import PROBE_SCHEMA, quarantined_probes, valid_probes
from qpulse.sources.tables import read_ledger, table_path
from qpulse.session import ensure_checkpoint_dir
from qpulse.sources import topics
from qpulse.streaming import health as live
from qpulse.streaming.batches import (
    complete_batches,
    previous_snapshot,
    read_tables,
    unseen_rows,
    update_buckets,
    write_batch_once,
    write_buckets_once,
    write_tables_once,
)
from qpulse.streaming.windows import vqe_window_stream


def stream_glob(root: str, name: str) -> str:
    """A path pattern that a file stream accepts for a table stored as one file or a folder."""
    return f"{root.rstrip('/')}/{name}[.]parquet"


#: Files that one micro-batch reads at most, so that a backlog is worked off in bounded steps.
MAX_FILES = 1_000

#: How long after the end of a window its last messages are waited for.
LATENESS = "10 minutes"

#: What each topic's messages hold, whatever else a stored file may have.
SCHEMAS = {
    "probe_results": PROBE_SCHEMA,
    "iteration_events": f"seq bigint, received_at timestamp, {topics.ITERATION_SCHEMA}",
    "task_messages": TASK_SCHEMA,
    "topic_messages": topics.MESSAGE_SCHEMA,
    "result_messages": RESULT_SCHEMA,
    "experiments": "id string, algorithm string, status string, submitted_at timestamp, completed_at timestamp, "
    "parameters string, result string, error string",
}


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table ``name`` under ``root`` as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_glob(root, name))


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None, fmt: str = "parquet"):
    w = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start(path)


def _batch_writer(spark: SparkSession, outputs):
    """foreachBatch writer: each output ``(folder, fn, fmt)`` is written once per batch id."""

    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for path, fn, fmt in outputs:
                write_batch_once(spark, fn(batch_df), path, batch_id, fmt)
        finally:
            batch_df.unpersist()

    return write


def publish(df: DataFrame, key: str) -> DataFrame:
    """Messages keyed by ``key`` with the row as a JSON value."""
    return df.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))


# --- calibration -----------------------------------------------------------------

def run_calibration_ingest(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> dict[str, str]:
    """Validate the probe stream; append valid events partitioned by event date and
    quarantine the rest with a reason. Two exactly-once file sinks."""
    raw = read_stream(spark, root, "probe_results", max_files)
    events = valid_probes(raw).select("seq", "time", "backend_name", "error_rate", "shots").withColumn("date", utc_day("time"))
    paths = {"events": os.path.join(out, "calibration_events"), "quarantine": os.path.join(out, "probe_quarantine")}
    q1 = _file_sink(events, paths["events"], os.path.join(out, "_cp", "events"), ["date"])
    q2 = _file_sink(quarantined_probes(raw), paths["quarantine"], os.path.join(out, "_cp", "quarantine"))
    _drain(q1)
    _drain(q2)
    return paths


def run_health(spark: SparkSession, root: str, out: str, max_files: int | None = MAX_FILES, **limits) -> dict[str, str]:
    """The live health stream: rolling, window, alert and drift outputs, with
    alert and drift transitions published as messages keyed by backend.

    The state of every backend after a micro-batch is written into the stream's
    checkpoint folder and read by the next one. A micro-batch repeated after a
    failure starts from the same state, so it writes the same rows."""
    checkpoint = os.path.join(out, "_cp", "health")
    paths = {
        "health": os.path.join(out, "health"),
        "state": os.path.join(checkpoint, "backends"),
        "alerts": os.path.join(out, "calibration_alerts"),
        "drifts": os.path.join(out, "calibration_drift_alerts"),
        "alert_messages": os.path.join(out, "topics", "calibration-alerts"),
        "drift_messages": os.path.join(out, "topics", "calibration-drift-alerts"),
    }

    def write(batch_df: DataFrame, batch_id: int) -> None:
        earlier = previous_snapshot(spark, paths["state"], batch_id)
        state = spark.read.parquet(earlier) if earlier else None
        write_batch_once(spark, health.arrival_health(batch_df, state=state, **limits).select(*live.HEALTH_COLUMNS), paths["health"], batch_id)
        rows = spark.read.parquet(dict(complete_batches(spark, paths["health"]))[batch_id])
        alerts, drifts = live.alert_transitions(rows), live.drift_transitions(rows)
        write_batch_once(spark, alerts, paths["alerts"], batch_id)
        write_batch_once(spark, drifts, paths["drifts"], batch_id)
        write_batch_once(spark, publish(alerts, "backend_name"), paths["alert_messages"], batch_id, "json")
        write_batch_once(spark, publish(drifts, "backend_name"), paths["drift_messages"], batch_id, "json")
        write_batch_once(spark, health.next_health_state(rows, state), paths["state"], batch_id)

    valid = valid_probes(read_stream(spark, root, "probe_results", max_files))
    _drain(valid.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return paths


def run_calibration_state_refresh(spark: SparkSession, root: str, out: str, previous: str | None = None) -> str:
    """Merge the valid probes onto the previous state snapshot (if any) and write a new snapshot."""
    probes = valid_probes(spark.read.parquet(table_path(root, "probe_results")), keep_counts=True)
    prev = spark.read.parquet(previous) if previous else None
    state = gate.refresh_state(prev, probes)
    path = os.path.join(out, "backend_calibration_state")
    state.write.mode("errorifexists").parquet(path)
    return path


# --- optimizer telemetry ---------------------------------------------------------------

def _dedupe_stream(raw: DataFrame) -> DataFrame:
    """Drop exact replays, which share ``seq``, however late they or other messages come.

    The state keeps the ``seq`` of every message: a watermark would bound it but
    lose late messages. Large deployments keep it on disk with the RocksDB state store.
    """
    return raw.dropDuplicates(["seq"])


def run_iteration_ingest(spark: SparkSession, root: str, out: str, max_files: int | None = MAX_FILES) -> str:
    """Append usable iteration messages to the table ``metrics`` and the others to
    ``quarantine``, both by day and committed together (see ``read_tables``).

    A message delivered again is found in the stored tables, so the stream keeps no
    state and neither loses nor repeats a message, however late it comes."""
    folder = os.path.join(out, "iterations")

    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            tables = {
                "metrics": usable_iterations(batch_df).withColumn("date", utc_day("time")).drop("received_at"),
                "quarantine": quarantined_iterations(batch_df).withColumn("date", utc_day("received_at")),
            }
            earlier = read_tables(spark, folder, before=batch_id)
            fresh = {name: unseen_rows(rows, earlier.get(name), "seq", "date") for name, rows in tables.items()}
            write_tables_once(spark, fresh, folder, batch_id, partition_by=("date",))
        finally:
            batch_df.unpersist()

    stream = read_stream(spark, root, "iteration_events", max_files)
    _drain(stream.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(out, "_cp", "iterations")).trigger(availableNow=True).start())
    return folder


def run_window_totals(spark: SparkSession, root: str, out: str, max_files: int | None = MAX_FILES, lateness: str = LATENESS) -> DataFrame:
    """Totals per run and event-time window, written once: when no message of the
    window is expected any more, ``lateness`` after its end. Returns what is written so far.

    Messages that come later still are not in them; ``telemetry.compare_totals`` counts them."""
    usable = usable_iterations(read_stream(spark, root, "iteration_events", max_files), dedupe=False)
    once = usable.withWatermark("time", lateness).dropDuplicatesWithinWatermark(["seq"])
    totals = telemetry.window_totals(once)
    path = os.path.join(out, "vqe_window_totals")
    _drain(_file_sink(totals, path, os.path.join(out, "_cp", "totals")))
    return spark.read.schema(totals.schema).parquet(path)


def run_vqe_window_metrics(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> dict[str, str]:
    """Progressive per-run window snapshots over arrival windows, appended to the
    window table and published keyed by experiment."""
    usable = usable_iterations(_dedupe_stream(read_stream(spark, root, "iteration_events", max_files)), dedupe=False)
    snaps = vqe_window_stream(usable)
    paths = {"snapshots": os.path.join(out, "vqe_window_metrics"), "messages": os.path.join(out, "topics", "vqe-window-metrics")}
    writer = _batch_writer(
        spark,
        [(paths["snapshots"], lambda b: b, "parquet"), (paths["messages"], lambda b: publish(b, "experiment_id"), "json")]
    )
    q = snaps.writeStream.foreachBatch(writer).option("checkpointLocation", os.path.join(out, "_cp", "windows")).trigger(availableNow=True).start()
    _drain(q)
    return paths


# --- ledger ------------------------------------------------------------------------------

def run_apply_results(spark: SparkSession, root: str, out: str, max_files: int | None = MAX_FILES) -> dict[str, str]:
    """Fold the result-message stream into the ledger, publishing the full record of
    every completed or failed update.

    The ledger is kept in buckets by id; a micro-batch writes only those anew that
    hold experiments it names. Messages that change nothing touch no bucket."""
    paths = {"ledger": os.path.join(out, "ledger"), "published": os.path.join(out, "topics", "experiment-completed")}
    initial = spark.read.parquet(table_path(root, "experiments")).select(*ledger.LEDGER_COLUMNS)
    write_buckets_once(spark, initial, "id", paths["ledger"], -1)

    def write(batch_df: DataFrame, batch_id: int) -> None:
        msgs = batch_df.select("seq", "received_at", "experiment_id", "status", "result", "error")
        keys = msgs.where(F.col("status").isin(*ledger.APPLIED_STATUSES)).select("experiment_id")
        current = update_buckets(spark, paths["ledger"], batch_id, initial.schema, "id", keys, lambda rows: ledger.apply_results(rows, msgs))
        applied = msgs.filter(F.col("status").isin(*ledger.TERMINAL_STATUSES)).join(
            current.select(F.col("id").alias("experiment_id"), "algorithm", "submitted_at", "parameters"), "experiment_id"
        )
        records = applied.select(
            F.col("experiment_id").alias("id"), "algorithm", "status", "submitted_at",
            F.col("received_at").alias("completed_at"), "parameters", "result", "error",
        )
        write_batch_once(spark, publish(records, "id"), paths["published"], batch_id, "json")

    stream = read_stream(spark, root, "result_messages", max_files)
    _drain(stream.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(out, "_cp", "results")).trigger(availableNow=True).start())
    return paths


def run_index_experiments(spark: SparkSession, root: str, out: str, encoder=None, max_files: int | None = MAX_FILES) -> dict[str, str]:
    """Keep the similarity index current from the stream of finished experiment
    records: canonical text, embedding, upsert into the buckets they fall into."""
    paths = {"index": os.path.join(out, "experiment_embeddings")}
    initial = spark.read.parquet(table_path(root, "run_vectors")).select(*search.INDEX_COLUMNS)
    write_buckets_once(spark, initial, "experiment_id", paths["index"], -1)

    def write(batch_df: DataFrame, batch_id: int) -> None:
        done = batch_df.filter(F.col("status").isin(*ledger.TERMINAL_STATUSES))
        canon = search.canonical_text(done)
        rows = search.index_rows(done, search.embed_text(canon, encoder), canon)
        upsert = lambda current: search.upsert_embeddings(current, rows, F.current_timestamp())
        update_buckets(spark, paths["index"], batch_id, initial.schema, "experiment_id", done.select("id"), upsert)

    stream = read_stream(spark, root, "experiments", max_files)
    _drain(stream.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(out, "_cp", "index")).trigger(availableNow=True).start())
    return paths


def run_reindex(spark: SparkSession, root: str, out: str, version: int, encoder=None) -> str:
    """Build version ``version`` of the whole index from both ledger generations; returns the index folder.

    Readers take ``previous_snapshot`` of that folder, the newest complete version,
    so they keep the old index until the last file of the new one is written."""
    folder = os.path.join(out, "index_versions")
    current = read_ledger(spark, [table_path(root, "experiments")])
    older = read_ledger(spark, [table_path(root, "experiments_v1")]).join(current.select("id"), "id", "left_anti")
    runs = ledger.terminal_experiments(current.unionByName(older))
    ensure_checkpoint_dir(spark)
    canon = search.canonical_text(runs, stored_results=True).checkpoint()
    write_batch_once(spark, search.index_rows(runs, search.embed_text(canon, encoder), canon), folder, version)
    return folder


# --- mixed subscription -------------------------------------------------------------------

def run_telemetry_sink(spark: SparkSession, root: str, out: str, max_files: int | None = MAX_FILES) -> str:
    """Store one subscription of several topics: a table per topic and a quarantine,
    committed together for every micro-batch (see ``read_tables``)."""
    folder = os.path.join(out, "telemetry")

    def write(batch_df: DataFrame, batch_id: int) -> None:
        judged = topics.judge_messages(batch_df).persist()
        try:
            write_tables_once(spark, topics.destination_tables(judged), folder, batch_id)
        finally:
            judged.unpersist()

    stream = read_stream(spark, root, "topic_messages", max_files)
    _drain(stream.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(out, "_cp", "telemetry")).trigger(availableNow=True).start())
    return folder


# --- submissions and the task queue ---------------------------------------------------------

def run_submission_intake(spark: SparkSession, root: str, out: str, failures: DataFrame | None = None) -> dict[str, str]:
    """Validate request bodies, write rejects with reasons, upsert accepted ones into
    a new ledger snapshot and publish one task message per accepted request.

    Requests named in ``failures`` (see ``ledger.fail_unqueued``) enter the ledger
    as failed and get no task message."""
    checked = ledger.validate_requests(spark.read.parquet(table_path(root, "api_requests"))).persist()
    try:
        registered = ledger.register_submissions(checked)
        if failures is not None:
            registered = ledger.fail_unqueued(registered, failures)
        new_ledger = ledger.upsert_experiments(spark.read.parquet(table_path(root, "experiments")), registered)
        paths = {
            "rejected": os.path.join(out, "rejected_requests"),
            "ledger": os.path.join(out, "ledger"),
            "tasks": os.path.join(out, "topics", "experiments"),
        }
        checked.filter(~F.col("accepted")).write.mode("errorifexists").parquet(paths["rejected"])
        new_ledger.write.mode("errorifexists").parquet(paths["ledger"])
        ledger.task_messages_for(registered.where("status = 'queued'")).write.mode("errorifexists").json(paths["tasks"])
    finally:
        checked.unpersist()
    return paths


def run_task_gate(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> dict[str, str]:
    """Consume task messages: quarantine malformed ones with the raw body, decide vqe
    tasks against the probes received so far, and publish a result message for
    every reject and wait."""
    probes = valid_probes(spark.read.parquet(table_path(root, "probe_results")))
    paths = {
        "decisions": os.path.join(out, "task_decisions"),
        "quarantine": os.path.join(out, "task_quarantine"),
        "results": os.path.join(out, "topics", "experiment-results"),
    }

    def results(decided: DataFrame) -> DataFrame:
        r = decided.filter(F.col("result_status").isNotNull()).select(
            "experiment_id", F.col("result_status").alias("status"), F.lit(None).cast("string").alias("result"), "error"
        )
        return publish(r, "experiment_id")

    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            decided = gate.task_gate(well_formed_tasks(batch_df), probes).persist()
            write_batch_once(spark, decided, paths["decisions"], batch_id)
            write_batch_once(spark, malformed_tasks(batch_df), paths["quarantine"], batch_id)
            write_batch_once(spark, results(decided), paths["results"], batch_id, "json")
            decided.unpersist()
        finally:
            batch_df.unpersist()

    q = (
        read_stream(spark, root, "task_messages", max_files)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(out, "_cp", "tasks"))
        .trigger(availableNow=True)
        .start()
    )
    _drain(q)
    return paths
