"""When experiments ran, on which backend, what that backend was like meanwhile, and all that happened to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qpulse.functions.columns import MICROS_PER_SECOND, epoch_micros, seconds_between, time_bucket

RUN = "experiment_id"
DAY_S = 86_400


def run_periods(experiments: DataFrame, tasks: DataFrame) -> DataFrame:
    """Start, end and backend of every finished run.

    The task message with the highest ``seq`` among those received up to the run's end
    started it, as earlier ones were delivered in vain. Runs without one are left out.
    """
    done = experiments.where("status IN ('completed', 'failed') AND completed_at IS NOT NULL").select(
        F.col("id").alias(RUN), "algorithm", "status", "completed_at"
    )
    delivered = done.join(tasks.select(RUN, "seq", "received_at", "backend_name"), RUN).where("received_at <= completed_at")
    return delivered.groupBy(RUN, "algorithm", "status", "completed_at").agg(
        F.max_by(F.struct("backend_name", "received_at"), "seq").alias("_start")
    ).select(RUN, "algorithm", "status", F.col("_start.backend_name"), F.col("_start.received_at").alias("run_started_at"), "completed_at")


def alert_affected_runs(periods: DataFrame, episodes: DataFrame) -> DataFrame:
    """Completed runs and the alert episodes of their backend that they share time with.

    Runs and episodes meet on the days they touch, so a busy backend is spread over
    its days. The day on which the shared time begins gives the row. An episode
    without end lasts as long as there are runs.
    """
    runs = periods.where("status = 'completed' AND run_started_at < completed_at")
    last = F.lit(runs.agg(F.max("completed_at")).first()[0]).cast("timestamp")
    days = lambda start, end: F.explode(F.sequence(time_bucket(start, DAY_S), time_bucket(end, DAY_S))).alias("_day")
    alerts = episodes.select("backend_name", "start_seq", "started_at", F.least(F.coalesce("ended_at", last), last).alias("_until"))
    alerts = alerts.where("started_at < _until").select("*", days("started_at", "_until"))
    both = runs.select("*", days("run_started_at", "completed_at")).join(alerts, ["backend_name", "_day"])
    begin, end = F.greatest("run_started_at", "started_at"), F.least("completed_at", "_until")
    return both.where((begin < end) & (time_bucket(begin, DAY_S) == F.col("_day"))).select(
        RUN,
        "algorithm",
        "backend_name",
        "run_started_at",
        "completed_at",
        F.col("start_seq").alias("episode_seq"),
        seconds_between(end, begin).alias("overlap_s"),
        (seconds_between(end, begin) / seconds_between("completed_at", "run_started_at")).alias("overlap_share"),
    )


def backend_load(periods: DataFrame, size_s: int = 3_600) -> DataFrame:
    """How busy every backend was in each hour: runs, their time, and the most at once.

    Runs are cut at full hours. Within an hour, the number of runs under way changes
    only where one begins or ends, so a running sum over these moments gives both the
    busy time and the peak. Runs that end and begin at the same moment cancel out.
    """
    size = size_s * MICROS_PER_SECOND
    d = periods.select("backend_name", epoch_micros("run_started_at").alias("_a"), epoch_micros("completed_at").alias("_b")).where("_a < _b")
    d = d.select("*", F.explode(F.sequence(F.floor(F.col("_a") / size), F.floor((F.col("_b") - 1) / size))).alias("_hour"))
    d = d.withColumn("_from", F.greatest("_a", F.col("_hour") * size)).withColumn("_to", F.least("_b", (F.col("_hour") + 1) * size))
    none = F.lit(0).cast("long")
    begins = F.struct(
        F.col("_from").alias("at"), F.lit(1).alias("step"), F.lit(1).cast("long").alias("runs"),
        (F.col("_a") == F.col("_from")).cast("long").alias("started"), (F.col("_to") - F.col("_from")).alias("length"),
    )
    ends = F.struct(F.col("_to").alias("at"), F.lit(-1).alias("step"), none.alias("runs"), none.alias("started"), none.alias("length"))
    moments = d.select("backend_name", "_hour", F.explode(F.array(begins, ends)).alias("m")).groupBy("backend_name", "_hour", "m.at").agg(
        *[F.sum(f"m.{name}").alias(name) for name in ("step", "runs", "started", "length")]
    )
    hour = Window.partitionBy("backend_name", "_hour").orderBy("at")
    moments = moments.withColumn("_now", F.sum("step").over(hour)).withColumn("_next", F.lead("at").over(hour))
    seconds = lambda micros: F.sum(micros) / F.lit(float(MICROS_PER_SECOND))
    return moments.groupBy("backend_name", "_hour").agg(
        F.sum("runs").alias("runs"),
        F.sum("started").alias("started_runs"),
        seconds(F.col("length")).alias("run_s"),
        seconds(F.when(F.col("_now") > 0, F.col("_next") - F.col("at")).otherwise(0)).alias("busy_s"),
        F.max("_now").alias("peak_runs"),
    ).select("backend_name", F.timestamp_micros(F.col("_hour") * size).alias("hour"), "runs", "started_runs", "run_s", "busy_s", "peak_runs")


#: What can happen to an experiment, in the order that events of the same moment are listed.
EVENTS = ("submitted", "delivered", "telemetry_began", "telemetry_ended", "result", "finished", "indexed")


def experiment_timeline(
    experiments: DataFrame, tasks: DataFrame, usable: DataFrame, messages: DataFrame, index: DataFrame, chunk_s: int = DAY_S
) -> DataFrame:
    """Everything known to have happened to each experiment, in time order.

    Ids that only a queue, the telemetry or the index knows are listed too. Messages
    delivered again are events of their own; rows without an id or a time are none.
    Events are numbered within a day first and then moved on by what the days before
    hold, so an experiment with very many messages is not sorted in one task.
    """

    def events(rows: DataFrame, event: str, run: str, time: str, detail: str | None = None, seq: str | None = None) -> DataFrame:
        return rows.select(
            F.col(run).alias(RUN),
            F.lit(EVENTS.index(event)).alias("_kind"),
            (F.col(seq) if seq else F.lit(0)).cast("long").alias("_seq"),
            F.col(time).alias("time"),
            (F.col(detail) if detail else F.lit(None)).cast("string").alias("detail"),
        )

    telemetry = usable.groupBy(RUN).agg(F.min("received_at").alias("began"), F.max("received_at").alias("ended"))
    parts = [
        events(experiments, "submitted", "id", "submitted_at", "algorithm"),
        events(tasks, "delivered", RUN, "received_at", "backend_name", "seq"),
        events(telemetry, "telemetry_began", RUN, "began"),
        events(telemetry, "telemetry_ended", RUN, "ended"),
        events(messages, "result", RUN, "received_at", "status", "seq"),
        events(experiments, "finished", "id", "completed_at", "status"),
        events(index, "indexed", RUN, "created_at", "embedding_model"),
    ]
    d = reduce(DataFrame.unionAll, parts).where(F.col(RUN).isNotNull() & F.col("time").isNotNull())
    d = d.withColumn("_chunk", time_bucket("time", chunk_s))
    chunks = Window.partitionBy(RUN).orderBy("_chunk")
    before = d.groupBy(RUN, "_chunk").agg(F.count(F.lit(1)).alias("_n"), F.max("time").alias("_last")).select(
        RUN,
        "_chunk",
        (F.sum("_n").over(chunks) - F.col("_n")).alias("_earlier"),
        F.lag("_last").over(chunks).alias("_previous"),
    )
    own = Window.partitionBy(RUN, "_chunk").orderBy("time", "_kind", "_seq")
    d = d.withColumn("_place", F.row_number().over(own)).withColumn("_lag", F.lag("time").over(own)).join(before, [RUN, "_chunk"])
    return d.select(
        RUN,
        (F.col("_earlier") + F.col("_place")).cast("int").alias("position"),
        F.element_at(F.array(*[F.lit(e) for e in EVENTS]), F.col("_kind") + 1).alias("event"),
        "time",
        "detail",
        seconds_between("time", F.coalesce("_lag", "_previous")).alias("since_previous_s"),
    )
