"""Operational metrics over scraped service samples ``(metric, series, time, value)``:
counter rates with resets, queue depth and latest gauge values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qpulse.functions.columns import epoch_micros
from qpulse.operators import scan

READY = "broker_queue_messages_ready"
UNACKED = "broker_queue_messages_unacked"


def clean_samples(samples: DataFrame) -> DataFrame:
    """One sample per (metric, series, time); NaN (stale) values dropped."""
    return samples.filter(~F.isnan("value")).dropDuplicates(["metric", "series", "time"])


def counter_rate(samples: DataFrame, range_s: int = 60, chunk_s: int = 3600) -> DataFrame:
    """Per-second increase of each counter over a trailing range, allowing for
    resets (a drop counts the new value as the increase), without edge
    extrapolation.

    Each sample's step from its predecessor is computed once; the increase over
    a range is the sum of the steps inside it minus the step into its first
    sample. Series are split into ``chunk_s`` time chunks so a long series is
    not one task: the predecessor comes from a chunked neighbour scan, and the
    last ``range_s`` of each chunk is copied into the next chunk as a halo for
    the range frame.
    """
    if chunk_s < range_s:
        raise ValueError("chunk_s must be at least range_s")
    keys = ["metric", "series"]
    c = scan.time_chunks(clean_samples(samples.filter(F.col("metric").endswith("_total"))), "time", chunk_s)
    c = scan.neighbour_value(c, keys, ["time"], "value", "_prev", "previous")
    prev = F.col("_prev")
    c = c.withColumn("_step", F.when(prev.isNull(), F.lit(0.0)).when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value")))
    c = c.withColumn("_t", epoch_micros("time")).withColumn("_halo", F.lit(False))
    chunk_end = (F.col("_chunk") + 1) * F.lit(chunk_s * 1_000_000)
    halo = c.filter(F.col("_t") >= chunk_end - F.lit(range_s * 1_000_000)).withColumn("_chunk", F.col("_chunk") + 1).withColumn(
        "_halo", F.lit(True)
    )
    u = c.unionByName(halo)
    frame = Window.partitionBy(*keys, "_chunk").orderBy("_t").rangeBetween(-range_s * 1_000_000, 0)
    u = u.withColumn("samples_in_range", F.count(F.lit(1)).over(frame).cast("int")).withColumn(
        "_inc", F.sum("_step").over(frame) - F.first("_step").over(frame)
    )
    return u.filter(~F.col("_halo")).select(
        "metric",
        "series",
        "time",
        "value",
        "samples_in_range",
        F.when(F.col("samples_in_range") >= 2, F.col("_inc")).alias("increase"),
        F.when(F.col("samples_in_range") >= 2, F.col("_inc") / F.lit(float(range_s))).alias("rate"),
    )


def queue_depth(samples: DataFrame) -> DataFrame:
    """Ready plus unacknowledged messages per queue series and scrape time."""
    c = clean_samples(samples.filter(F.col("metric").isin(READY, UNACKED)))
    ready = c.filter(F.col("metric") == READY).select("series", "time", F.col("value").alias("ready"))
    unacked = c.filter(F.col("metric") == UNACKED).select("series", "time", F.col("value").alias("unacked"))
    return ready.join(unacked, ["series", "time"]).select("series", "time", "ready", "unacked", (F.col("ready") + F.col("unacked")).alias("depth"))


def latest_gauges(samples: DataFrame, at: Column | None = None) -> DataFrame:
    """Newest value of every gauge series at or before ``at`` (default: the
    latest sample time in the table, as a scalar subquery)."""
    if at is None:
        at = samples.agg(F.max("time")).scalar()
    g = clean_samples(samples.filter(~F.col("metric").endswith("_total"))).filter(F.col("time") <= at)
    return g.groupBy("metric", "series").agg(F.max_by(F.struct("time", "value"), "time").alias("_l")).select(
        "metric", "series", F.col("_l.time").alias("time"), F.col("_l.value").alias("value")
    )
