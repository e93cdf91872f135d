"""Ordered scans per key that stay parallel when one key holds most of the rows.

A per-key analytic window (``Window.partitionBy(key)``) puts every row of a key
into one task. Health and telemetry keys are skewed (one shared simulator takes
a large share of all probes), so the scans here split each key into *chunks* -
a column whose value never decreases along the scan order, such as an hourly
time bucket or a block of ``seq`` - and run in two levels:

1. a window per ``(key, chunk)`` computes the chunk-local part, and a grouped
   aggregate reduces each chunk to a one-row summary;
2. a window over the summaries (a few rows per key and chunk, so small) carries
   state from earlier chunks, and an equi-join on ``(key, chunk)`` brings the
   carried state back to the rows.

The big side is shuffled once, on ``(key, chunk)``; every later window and join
on the same columns reuses that partitioning.

A scan can also go on where an earlier one stopped: what it needs to know of all
earlier rows is one more summary (``before``), which takes the place of a first chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qpulse.functions.columns import col, time_bucket
from qpulse.session import ensure_checkpoint_dir

DEFAULT_CHUNK_S = 3600
DEFAULT_CHUNK_ROWS = 1 << 20
#: The chunk that stands for all rows of earlier scans; it precedes every other.
EARLIER = -(1 << 62)


def time_chunks(df: DataFrame, time_col: str, chunk_s: int = DEFAULT_CHUNK_S, name: str = "_chunk") -> DataFrame:
    """Chunk rows by an epoch-aligned time bucket (for scans ordered by time first)."""
    return df.withColumn(name, time_bucket(time_col, chunk_s))


def seq_chunks(df: DataFrame, seq_col: str = "seq", chunk_rows: int = DEFAULT_CHUNK_ROWS, name: str = "_chunk") -> DataFrame:
    """Chunk rows by blocks of an arrival sequence number (for scans ordered by seq)."""
    return df.withColumn(name, F.floor(F.col(seq_col) / F.lit(chunk_rows)).cast("long"))


def _win(keys: Sequence[str], chunk: str, order: Sequence[str | Column]):
    return Window.partitionBy(*keys, chunk).orderBy(*[col(o) for o in order])


def _chunk_win(keys: Sequence[str], chunk: str):
    return Window.partitionBy(*keys).orderBy(chunk)


def running_moments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    chunk: str = "_chunk",
    prefix: str = "prior",
    before: DataFrame | None = None,
) -> DataFrame:
    """Count, mean and M2 of ``value`` over all *earlier* rows of the key.

    ``before`` has one row per key with the ``count``, ``mean``, ``m2``, ``low`` and
    ``high`` of all rows of earlier scans.

    Adds ``{prefix}_count`` (bigint), ``{prefix}_mean`` and ``{prefix}_m2`` (null
    mean and 0.0 M2 when there is no earlier row). Chunk summaries are merged
    with the pairwise update of Chan, Golub and LeVeque.
    """
    w = _win(keys, chunk, order)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    x = F.col(value)
    local = (
        df.withColumn("_lc", F.count(x).over(prior))
        .withColumn("_lmean", F.avg(x).over(prior))
        .withColumn("_lm2", F.coalesce(F.var_pop(x).over(prior) * F.col("_lc"), F.lit(0.0)))
        .withColumn("_llow", F.min(x).over(prior))
        .withColumn("_lhigh", F.max(x).over(prior))
    )
    summary = df.groupBy(*keys, chunk).agg(
        F.count(x).alias("_n"), F.avg(x).alias("_mean"), F.coalesce(F.var_pop(x) * F.count(x), F.lit(0.0)).alias("_m2"),
        F.min(x).alias("_low"), F.max(x).alias("_high"),
    )
    if before is not None:
        known = [F.col(c).alias(f"_{c}") for c in ("mean", "m2", "low", "high")]
        summary = summary.unionByName(before.select(*keys, F.lit(EARLIER).alias(chunk), F.col("count").alias("_n"), *known))
    earlier = _chunk_win(keys, chunk).rowsBetween(Window.unboundedPreceding, -1)
    whole = _chunk_win(keys, chunk).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sums run over distances from one mean of the key, so that close values do not cancel out.
    summary = summary.withColumn("_c0", F.first("_mean", ignorenulls=True).over(whole)).withColumn("_d", F.col("_mean") - F.col("_c0"))
    carried = (
        summary.withColumn("_cn", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .withColumn("_cs", F.sum(F.col("_n") * F.col("_d")).over(earlier))
        .withColumn("_cq", F.sum(F.col("_m2") + F.col("_n") * F.col("_d") * F.col("_d")).over(earlier))
        .withColumn("_clow", F.min("_low").over(earlier))
        .withColumn("_chigh", F.max("_high").over(earlier))
        .select(
            *keys,
            chunk,
            "_cn",
            "_clow",
            "_chigh",
            F.when(F.col("_cn") > 0, F.col("_c0") + F.try_divide(F.col("_cs"), F.col("_cn"))).alias("_cmean"),
            F.when(F.col("_cn") > 0, F.greatest(F.col("_cq") - F.try_divide(F.col("_cs") * F.col("_cs"), F.col("_cn")), F.lit(0.0)))
            .otherwise(F.lit(0.0))
            .alias("_cm2"),
        )
    )
    j = local.join(carried, [*keys, chunk], "left")
    n = F.col("_cn") + F.col("_lc")
    delta = F.col("_lmean") - F.col("_cmean")
    mean = (
        F.when(F.col("_lc") == 0, F.col("_cmean"))
        .when(F.col("_cn") == 0, F.col("_lmean"))
        .otherwise(F.col("_cmean") + F.try_divide(delta * F.col("_lc"), n))
    )
    m2 = (
        F.when(F.col("_lc") == 0, F.col("_cm2"))
        .when(F.col("_cn") == 0, F.col("_lm2"))
        .otherwise(F.col("_cm2") + F.col("_lm2") + F.try_divide(delta * delta * F.col("_cn") * F.col("_lc"), n))
    )
    # Equal values have no spread, whatever the rounding of their sums.
    low, high = F.least("_llow", "_clow"), F.greatest("_lhigh", "_chigh")
    m2, mean = F.when(low == high, F.lit(0.0)).otherwise(m2), F.when(low == high, low).otherwise(mean)
    return j.withColumn(f"{prefix}_count", n.cast("long")).withColumn(f"{prefix}_mean", mean).withColumn(
        f"{prefix}_m2", m2
    ).drop("_lc", "_lmean", "_lm2", "_cn", "_cmean", "_cm2", "_llow", "_lhigh", "_clow", "_chigh")


def rolling_last_n(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    n: int,
    chunk: str = "_chunk",
    mean_col: str = "rolling_mean",
    count_col: str = "rolling_count",
    before: DataFrame | None = None,
) -> DataFrame:
    """Mean and count of ``value`` over the row and the up to ``n - 1`` rows before it.

    Rows near a chunk start read the tail of earlier chunks from a small halo
    table: the last ``n - 1`` rows before every chunk, found among the last
    ``n - 1`` rows of each chunk. ``before`` has one row per key with the ``recent``
    values of earlier scans, the latest last.
    """
    w = _win(keys, chunk, order)
    x = F.col(value)
    d = (
        df.withColumn("_rn", F.row_number().over(w))
        .withColumn("_lsum", F.sum(x).over(w.rowsBetween(1 - n, 0)))
        .withColumn("_lcnt", F.count(x).over(w.rowsBetween(1 - n, 0)))
        .withColumn("_csize", F.count(F.lit(1)).over(Window.partitionBy(*keys, chunk)))
    )
    if n > 1:
        tails = d.filter(F.col("_rn") > F.col("_csize") - (n - 1)).select(*keys, chunk, "_rn", value)
        if before is not None:
            known = before.select(*keys, F.lit(EARLIER).alias(chunk), F.posexplode("recent").alias("_rn", value))
            tails = tails.unionByName(known)
        wt = Window.partitionBy(*keys).orderBy(chunk, "_rn")
        halo = (
            tails.withColumn("_halo", F.collect_list(x).over(wt.rowsBetween(2 - n, 0)))
            .withColumn("_next", F.lead(chunk).over(wt))
            .filter(F.col("_next").isNotNull() & (F.col("_next") != F.col(chunk)))
            .select(*keys, F.col("_next").alias(chunk), "_halo")
        )
        d = d.join(halo, [*keys, chunk], "left")
        m = F.when(
            F.col("_rn") < n, F.least(F.lit(n) - F.col("_rn"), F.coalesce(F.size("_halo"), F.lit(0)))
        ).otherwise(F.lit(0))
        hsum = F.when(
            m > 0, F.aggregate(F.slice("_halo", -m, m), F.lit(0.0), lambda acc, v: acc + v.cast("double"))
        ).otherwise(F.lit(0.0))
        d = d.withColumn("_m", m).withColumn("_hsum", hsum)
    else:
        d = d.withColumn("_m", F.lit(0)).withColumn("_hsum", F.lit(0.0))
    cnt = F.col("_lcnt") + F.col("_m")
    return (
        d.withColumn(count_col, cnt.cast("int"))
        .withColumn(mean_col, F.try_divide(F.col("_lsum") + F.col("_hsum"), cnt))
        .drop("_rn", "_lsum", "_lcnt", "_csize", "_halo", "_m", "_hsum")
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: str | Column,
    out: str,
    chunk: str = "_chunk",
) -> DataFrame:
    """Inclusive running sum of an integer expression per key, across chunks."""
    w = _win(keys, chunk, order)
    d = df.withColumn("_v", col(value).cast("long")).withColumn("_ls", F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    totals = d.groupBy(*keys, chunk).agg(F.sum("_v").alias("_t"))
    carried = totals.withColumn(
        "_carry", F.coalesce(F.sum("_t").over(_chunk_win(keys, chunk).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_t")
    return d.join(carried, [*keys, chunk], "left").withColumn(out, F.col("_ls") + F.col("_carry")).drop("_v", "_ls", "_carry")


def hysteresis(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    breach: Column,
    breach_limit: int,
    recovery_limit: int,
    chunk: str = "_chunk",
    high: str = "alert",
    low: str = "ok",
    before: DataFrame | None = None,
) -> DataFrame:
    """Debounced two-level state per key: ``low`` -> ``high`` after ``breach_limit``
    consecutive breaches, back after ``recovery_limit`` consecutive non-breaches.

    Adds ``breach_streak`` and ``recovery_streak`` (consecutive breaches or
    non-breaches ending at the row, never capped), ``level`` (after the row) and
    ``prev_level`` (before the row; ``low`` before the first row). ``breach``
    must be non-null.

    Closed form: a streak is the distance to the latest run start; a row marks
    ``high``/``low`` where a streak equals its limit; the level is the latest
    mark. Chunk summaries carry the open run and the latest mark forward. ``before``
    has one row per key with the ``level``, ``breaches`` and ``oks`` after the last row
    of earlier scans.
    """
    w = _win(keys, chunk, order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    d = (
        df.withColumn("_b", breach)
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("_pb", F.lag("_b").over(w))
    )
    d = d.withColumn("_st", F.when(F.col("_pb").isNotNull() & (F.col("_b") != F.col("_pb")), F.col("_rn")))
    d = d.withColumn("_ls", F.col("_rn") - F.max("_st").over(upto) + 1)
    d = d.withColumn(
        "_im",
        F.when(F.col("_b") & (F.col("_ls") == breach_limit), F.lit(high)).when(
            ~F.col("_b") & (F.col("_ls") == recovery_limit), F.lit(low)
        ),
    )
    s = d.groupBy(*keys, chunk).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("_b", "_rn").alias("_fb"),
        F.max_by("_b", "_rn").alias("_lb"),
        F.min("_st").alias("_fst"),
        F.max("_st").alias("_lst"),
        F.max(F.when(F.col("_im").isNotNull(), F.struct("_rn", "_im"))).alias("_lim"),
    )
    if before is not None:
        breached = F.col("breaches") > 0
        known = before.where("breaches + oks > 0").select(
            *keys,
            F.lit(EARLIER).alias(chunk),
            F.greatest("breaches", "oks").cast("long").alias("_n"),
            breached.alias("_fb"),
            breached.alias("_lb"),
            F.struct(F.lit(0).alias("_rn"), F.col("level").alias("_im")).alias("_lim"),
        )
        s = s.unionByName(known, allowMissingColumns=True)
    cw = _chunk_win(keys, chunk)
    ccum = cw.rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_plb", F.lag("_lb").over(cw)).withColumn("_cumn", F.sum("_n").over(ccum))
    anchor = F.col("_plb").isNull() | (F.col("_fb") != F.col("_plb")) | F.col("_lst").isNotNull()
    base = F.when(F.col("_lst").isNotNull(), F.col("_n") - F.col("_lst") + 1).otherwise(F.col("_n"))
    s = s.withColumn("_av", F.when(anchor, base - F.col("_cumn")))
    s = s.withColumn("_end", F.last("_av", ignorenulls=True).over(ccum) + F.col("_cumn"))
    s = s.withColumn(
        "_carry", F.when(F.col("_plb").isNotNull() & (F.col("_fb") == F.col("_plb")), F.lag("_end").over(cw)).otherwise(F.lit(0))
    )
    first_len = F.coalesce(F.col("_fst") - 1, F.col("_n"))
    first_mark = F.when(
        F.col("_fb") & (F.col("_carry") < breach_limit) & (F.col("_carry") + first_len >= breach_limit), F.lit(high)
    ).when(~F.col("_fb") & (F.col("_carry") < recovery_limit) & (F.col("_carry") + first_len >= recovery_limit), F.lit(low))
    s = s.withColumn("_cmark", F.coalesce(F.col("_lim._im"), first_mark))
    s = s.withColumn(
        "_lvl_in",
        F.coalesce(F.last("_cmark", ignorenulls=True).over(cw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(low)),
    ).select(*keys, chunk, "_carry", "_lvl_in")

    j = d.join(s, [*keys, chunk], "left")
    streak = F.coalesce(F.col("_ls"), F.col("_carry") + F.col("_rn"))
    j = (
        j.withColumn("breach_streak", F.when(F.col("_b"), streak).otherwise(F.lit(0)).cast("int"))
        .withColumn("recovery_streak", F.when(~F.col("_b"), streak).otherwise(F.lit(0)).cast("int"))
        .withColumn(
            "_mark",
            F.when(F.col("_b") & (streak == breach_limit), F.lit(high)).when(
                ~F.col("_b") & (streak == recovery_limit), F.lit(low)
            ),
        )
    )
    j = j.withColumn("level", F.coalesce(F.last("_mark", ignorenulls=True).over(upto), F.col("_lvl_in")))
    j = j.withColumn("prev_level", F.coalesce(F.lag("level").over(w), F.col("_lvl_in")))
    return j.drop("_b", "_rn", "_pb", "_st", "_ls", "_im", "_carry", "_lvl_in", "_mark")


def last_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: str | Column,
    out: str,
    chunk: str = "_chunk",
) -> DataFrame:
    """The latest non-null ``value`` at or before each row of a key, across chunks.

    This is the as-of lookup: union the facts (non-null ``value``) with the rows
    that ask (null ``value``), order them, and read the last fact so far.
    """
    w = _win(keys, chunk, order)
    d = df.withColumn("_v", col(value)).withColumn(
        "_local", F.last("_v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    ordered = F.struct(*[col(o).alias(f"_o{i}") for i, o in enumerate(order)])
    tails = d.groupBy(*keys, chunk).agg(
        F.max(F.when(F.col("_v").isNotNull(), F.struct(ordered.alias("o"), F.col("_v").alias("v")))).alias("_t")
    )
    carried = tails.withColumn(
        "_carry", F.last(F.col("_t.v"), ignorenulls=True).over(_chunk_win(keys, chunk).rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_t")
    return (
        d.join(carried, [*keys, chunk], "left")
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_v", "_local", "_carry")
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: str | Column,
    out: str,
    chunk: str = "_chunk",
    inclusive: bool = False,
) -> DataFrame:
    """Maximum of ``value`` (any orderable type, structs included) over the
    earlier rows of a key, or up to and including the row when ``inclusive``;
    null when there is none. Carried across chunks."""
    w = _win(keys, chunk, order)
    upper = 0 if inclusive else -1
    d = df.withColumn("_v", col(value)).withColumn("_local", F.max("_v").over(w.rowsBetween(Window.unboundedPreceding, upper)))
    tops = d.groupBy(*keys, chunk).agg(F.max("_v").alias("_top"))
    carried = tops.withColumn(
        "_carry", F.max("_top").over(_chunk_win(keys, chunk).rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_top")
    return (
        d.join(carried, [*keys, chunk], "left")
        .withColumn(out, F.greatest(F.col("_local"), F.col("_carry")))
        .drop("_v", "_local", "_carry")
    )


def running_max_before(df, keys, order, value, out, chunk="_chunk"):
    """Maximum of ``value`` over all earlier rows of a key (null for the first)."""
    return running_max(df, keys, order, value, out, chunk, inclusive=False)


def global_position(df: DataFrame, order: Sequence[str | Column], out: str = "position") -> DataFrame:
    """1-based position of each row in a total order over the whole table.

    The table is range-partitioned on the order (sampled bounds, so partitions
    are balanced), numbered within each range, and offset by the sizes of the
    earlier ranges; only the per-range sizes meet in one place. The ranges are
    written to the checkpoint folder first: sampling again would draw other bounds.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = [col(o) for o in order]
    d = df.repartitionByRange(*cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    d = d.withColumn("_rn", F.row_number().over(Window.partitionBy("_part").orderBy(*cols)))
    sizes = d.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    return d.join(offsets, "_part").withColumn(out, (F.col("_off") + F.col("_rn")).cast("long")).drop("_part", "_rn", "_off")


def neighbour_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: str | Column,
    out: str,
    direction: str = "next",
    chunk: str = "_chunk",
) -> DataFrame:
    """``value`` of the next (or previous) row of the key, across chunks.

    Inside a chunk it is a ``lead``/``lag``; at a chunk edge it comes from the
    first (last) row of the neighbouring non-empty chunk via the chunk summaries.
    """
    w = _win(keys, chunk, order)
    nxt = direction == "next"
    d = df.withColumn("_v", col(value))
    d = d.withColumn("_local", F.lead("_v").over(w) if nxt else F.lag("_v").over(w))
    d = d.withColumn("_edge", (F.lead(F.lit(1)).over(w) if nxt else F.lag(F.lit(1)).over(w)).isNull())
    ordered = F.struct(*[col(o).alias(f"_o{i}") for i, o in enumerate(order)])
    ends = d.groupBy(*keys, chunk).agg(
        (F.min if nxt else F.max)(F.struct(ordered.alias("o"), F.col("_v").alias("v"))).alias("_e")
    )
    cw = _chunk_win(keys, chunk)
    carried = ends.withColumn("_carry", (F.lead if nxt else F.lag)(F.col("_e.v")).over(cw)).drop("_e")
    return (
        d.join(carried, [*keys, chunk], "left")
        .withColumn(out, F.when(F.col("_edge"), F.col("_carry")).otherwise(F.col("_local")))
        .drop("_v", "_local", "_edge", "_carry")
    )
