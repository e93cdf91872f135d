"""Two-level scans against small sequential models, with tiny chunks so that
state has to be carried across many chunk boundaries."""

import math
import random

from pyspark.sql import functions as F

from qpulse.operators import scan


def _rows(seed, n_keys=3, n=120):
    rnd = random.Random(seed)
    rows = []
    seq = 0
    for k in range(n_keys):
        t = 0
        for _ in range(n):
            t += rnd.choice([0, 1, 1, 2, 5])
            rows.append((f"k{k}", t, seq, rnd.choice([0.01, 0.02, 0.04, 0.06, 0.2, 0.0])))
            seq += 1
    return rows


def _frame(spark, rows, chunk):
    df = spark.createDataFrame(rows, "key string, t long, seq long, v double")
    return df.withColumn("_chunk", F.floor(F.col("t") / chunk).cast("long"))


def _by_key(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        out.setdefault(r[0], []).append(r)
    return out


def _model_hyst(vals, thr, b_lim, r_lim):
    level, bs, rs, out = "ok", 0, 0, []
    for v in vals:
        prev = level
        if v > thr:
            bs, rs = bs + 1, 0
            if level == "ok" and bs >= b_lim:
                level = "alert"
        else:
            rs, bs = rs + 1, 0
            if level == "alert" and rs >= r_lim:
                level = "ok"
        out.append((level, bs, rs, prev))
    return out


def test_hysteresis_matches_sequential_model(spark):
    for seed, (b_lim, r_lim), chunk in [(1, (3, 3), 7), (2, (1, 3), 3), (3, (2, 2), 1), (4, (4, 1), 50)]:
        rows = _rows(seed)
        df = _frame(spark, rows, chunk)
        got = scan.hysteresis(df, ["key"], ["t", "seq"], F.col("v") > 0.05, b_lim, r_lim)
        got = {r.seq: (r.level, r.breach_streak, r.recovery_streak, r.prev_level) for r in got.collect()}
        for key, rs in _by_key(rows).items():
            exp = _model_hyst([r[3] for r in rs], 0.05, b_lim, r_lim)
            for r, e in zip(rs, exp):
                assert got[r[2]] == e, (seed, key, r)


def test_rolling_last_n_matches_model(spark):
    for seed, n, chunk in [(5, 10, 3), (6, 3, 1), (7, 10, 40), (8, 1, 2)]:
        rows = _rows(seed)
        df = _frame(spark, rows, chunk)
        got = {r.seq: (r.rolling_mean, r.rolling_count) for r in scan.rolling_last_n(df, ["key"], ["t", "seq"], "v", n).collect()}
        for rs in _by_key(rows).values():
            for i, r in enumerate(rs):
                window = [x[3] for x in rs[max(0, i - n + 1) : i + 1]]
                m, c = got[r[2]]
                assert c == len(window)
                assert math.isclose(m, sum(window) / len(window), abs_tol=1e-12)


def test_running_moments_matches_two_pass(spark):
    rows = _rows(9)
    df = _frame(spark, rows, 4)
    got = {r.seq: r for r in scan.running_moments(df, ["key"], ["t", "seq"], "v").collect()}
    for rs in _by_key(rows).values():
        for i, r in enumerate(rs):
            prior = [x[3] for x in rs[:i]]
            g = got[r[2]]
            assert g.prior_count == len(prior)
            if prior:
                mean = sum(prior) / len(prior)
                assert math.isclose(g.prior_mean, mean, abs_tol=1e-12)
                assert math.isclose(g.prior_m2, sum((x - mean) ** 2 for x in prior), abs_tol=1e-12)
            else:
                assert g.prior_mean is None


def test_running_sum_across_chunks(spark):
    rows = _rows(11)
    df = _frame(spark, rows, 2).withColumn("one", F.lit(1))
    got = {r.seq: r.total for r in scan.running_sum(df, ["key"], ["t", "seq"], "one", "total").collect()}
    for rs in _by_key(rows).values():
        for i, r in enumerate(rs):
            assert got[r[2]] == i + 1
