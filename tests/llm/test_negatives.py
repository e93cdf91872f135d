"""Hard negatives against a scan of all rows for every anchor."""

import numpy as np
from pyspark.sql import functions as F

from qpulse.llm import negatives


def _expected(rows, anchor, share=80):
    usable = [(i, label, [int(np.floor(x * 256)) for x in v]) for i, label, v in rows if None not in (i, label) and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, label, query in usable:
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(query, v, strict=True)), i, own) for i, own, v in usable if len(v) == len(query))
        for p, positive, _ in [x for x in scored if x[2] == label and x[1] != a][:5]:
            fits = [(s, i) for s, i, own in scored if own != label and share * -p <= 100 * -s <= 100 * -p]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits[:5], 1)]
    return sorted(out)


def test_negatives_match_a_scan_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(negatives, "CANDIDATE_BLOCK", 90)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 8))
    vectors = [(centres[rng.integers(6)] + 0.3 * rng.standard_normal(8)).round(1).tolist() for _ in range(400)]
    odd = [None, [], [1.0, None], [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], [2.0, 1.0], [0.0] * 8, [3e8] * 8, [-3e8] * 8]
    rows = [(i, int(rng.integers(3)) if i % 3 else 0, v) for i, v in enumerate([*odd, *vectors, *vectors[:40]])]
    rows += [(1000, None, vectors[0]), (None, 1, vectors[0])]
    data = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", "vec_id as id", "1 as size", "'x' as anchor")
    got = negatives.mine_hard_negatives(data, F.col("vec_id") % 10 < 2)
    assert sorted(map(tuple, got.collect())) == _expected(rows, lambda i: i % 10 < 2)


def test_bounds_leave_rows_out_without_losing_any():
    rng = np.random.default_rng(5)
    queries = np.round(rng.standard_normal(6) * 100 + rng.standard_normal((40, 6)) * 4)
    rows = np.round(rng.standard_normal((500, 6)) * 50)
    exact = rows @ queries.T
    low, high = np.full(40, 4000.0), np.full(40, 6000.0)
    scored = 0
    for query, close, scores in negatives.window_scores(queries, low, high, rows):
        inside = np.flatnonzero((exact[:, query] >= 4000) & (exact[:, query] <= 6000))
        assert np.isin(inside, close).all() and (scores == exact[close, query]).all()
        scored += len(close)
    assert scored < 0.6 * exact.size


def test_tables_without_anchors_or_rows(spark):
    data = spark.createDataFrame([(1, 0, [1.0]), (2, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    for rows, anchors in ((data, F.lit(None).cast("boolean")), (data, F.lit(True)), (data.limit(0), F.lit(True))):
        assert negatives.mine_hard_negatives(rows, anchors).count() == 0
