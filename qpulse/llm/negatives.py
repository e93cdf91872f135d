"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Scores are inner products of whole-number vectors, so equal scores are equal
exactly. The anchors of a block are joined into a spanning tree of short edges.
A candidate's score at an anchor differs from its score at the parent anchor by
at most edge length times candidate length, so going down the tree, only those
candidates are scored again whose bounds reach the score window of the anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qpulse.session import ensure_checkpoint_dir

#: Anchors and candidates that meet in one task; larger tables are cut into blocks of these sizes.
ANCHOR_BLOCK = 1_024
CANDIDATE_BLOCK = 8_192


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows; doubles hold their products exactly unless the values are huge."""
    lists = column.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
    largest = int(np.abs(values).max(initial=0))
    return values.astype(np.float64) if largest**2 * values.shape[1] < 1 << 52 else values


def _scores(rows: np.ndarray, one: np.ndarray) -> np.ndarray:
    if rows.dtype == one.dtype:
        return (rows @ one).astype(np.int64)
    return rows.astype(np.int64) @ one.astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, of equal ones those with the smallest ids."""
    if len(scores) > 4 * k:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return some[np.lexsort([ids[some], -scores[some]])[:k]]
    return np.lexsort([ids, -scores])[:k]


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """Edges (parent, child, length) of a shortest spanning tree from point 0, each parent before its children."""
    n = len(points)
    points = points.astype(np.float64)
    near, parent, out = np.full(n, np.inf), np.zeros(n, np.int64), np.zeros(n, bool)
    edges, last = [], 0
    for _ in range(n - 1):
        out[last] = True
        gap = np.linalg.norm(points - points[last], axis=1)
        closer = gap < near
        near[closer], parent[closer] = gap[closer], last
        last = int(np.argmin(np.where(out, np.inf, near)))
        edges.append((int(parent[last]), last, float(near[last])))
    return edges


def _positives(k: int):
    """Arrow function: the best rows of each anchor's own label within one block of candidates."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if anchors.num_rows and rows.num_rows:
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
            queries = _matrix(anchors["vector"])
            members = {x: np.flatnonzero(labels == x) for x in np.unique(labels)}
            for anchor, label, query in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), queries, strict=True):
                own = members.get(label, np.zeros(0, np.int64))
                own = own[ids[own] != anchor]
                scores = _scores(vectors[own], query)
                found += [(anchor, int(ids[own[i]]), int(scores[i])) for i in _best(scores, ids[own], k)]
        return pa.Table.from_pylist(
            [dict(zip(("anchor_id", "positive_id", "positive_score"), x, strict=True)) for x in found],
            pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())]),
        )

    return run


def window_scores(queries: np.ndarray, low: np.ndarray, high: np.ndarray, rows: np.ndarray):
    """For each query its number, the rows that may score from ``low`` to ``high``, and their exact scores.

    Rows left out are proven to lie outside. A query's bounds are dropped as soon as its children have them.
    """
    lengths = np.linalg.norm(rows.astype(np.float64), axis=1)
    exact = _scores(rows, queries[0])
    yield 0, np.arange(len(rows)), exact
    edges = spanning_tree(queries)
    waiting = np.bincount([parent for parent, _, _ in edges], minlength=len(queries))
    bounds = {0: (exact.astype(np.float64), exact.astype(np.float64))}
    for parent, child, edge in edges:
        reach = edge * lengths * (1 + 1e-9) + 1e-6
        lower, upper = bounds[parent][0] - reach, bounds[parent][1] + reach
        waiting[parent] -= 1
        if not waiting[parent]:
            del bounds[parent]
        close = np.flatnonzero((upper >= low[child]) & (lower <= high[child]))
        exact = _scores(rows[close], queries[child])
        if waiting[child]:
            lower[close] = upper[close] = exact
            bounds[child] = lower, upper
        yield child, close, exact


def _negatives(k: int, share: int):
    """Arrow function: per anchor and positive, the best rows of other labels within the positive's score window."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[dict] = []
        if anchors.num_rows and rows.num_rows:
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
            names, own = anchors["id"].to_pylist(), anchors["label"].to_pylist()
            positives = anchors["positives"].to_pylist()
            low = np.array([min(share * p["positive_score"] / 100 for p in each) for each in positives]) - 1
            high = np.array([max(p["positive_score"] for p in each) for each in positives], np.float64) + 1
            for anchor, close, scores in window_scores(_matrix(anchors["vector"]), low, high, vectors):
                other = labels[close] != own[anchor]
                close, scores = close[other], scores[other]
                for positive in positives[anchor]:
                    bound = positive["positive_score"]
                    fits = np.flatnonzero((scores <= bound) & (scores >= -(-share * bound // 100)))
                    for i in _best(scores[fits], ids[close[fits]], k):
                        row = {"anchor_id": names[anchor], **positive, "negative_id": int(ids[close[fits[i]]]), "negative_score": int(scores[fits[i]])}
                        found.append(row)
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.Table.from_pylist(found, pa.schema([(x, pa.int64()) for x in names]))

    return run


def _first(rows: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest scores per key, numbered from 1; ties go to the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    share: int = 80,
    scale: int = 256,
) -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, the hardest rows of other labels.

    ``anchors`` is a condition on ``vectors`` that says which rows are anchors.
    Components are first rounded down to multiples of ``1 / scale``. A hard
    negative scores from ``share`` percent of the positive's score up to that
    score. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1, best first,
    ties by smaller id), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id or label, a null or empty vector, or a null or non-finite
    component take no part; vectors of different lengths never meet. Ids should be
    unique: rows that share one are all candidates, and an anchor never has its own
    id as a positive. Other columns are ignored, whatever their names.

    Anchors and candidates meet in blocks of bounded size, so no label, however
    common, ends up in one task.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    parts = F.col(vector_col).cast("array<double>")
    usable = F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (F.size(parts) > 0)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.when(usable, F.transform(parts, lambda x: F.floor(x * scale).cast("long"))).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).where("id is not null and label is not null and vector is not null")
    rows = rows.withColumn("size", F.size("vector")).checkpoint()
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    columns, anchor_blocks = -(-n_rows // CANDIDATE_BLOCK), -(-n_anchors // ANCHOR_BLOCK)
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(1, n))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))

    def met(asking: DataFrame, function, schema: str) -> DataFrame:
        """``function`` over all block pairs of anchors and candidates."""
        keys = ["size", "across", "down"]
        left = asking.withColumn("down", part(anchor_blocks)).withColumn("across", every(columns)).groupBy(*keys)
        # Columns named anew, as the same columns on both sides of a cogroup are mixed up.
        right = rows.select(*[F.col(x).alias(x) for x in rows.columns]).withColumn("across", part(columns)).withColumn("down", every(anchor_blocks)).groupBy(*keys)
        return left.cogroup(right).applyInArrow(function, schema)

    near = met(rows.where("anchor"), _positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = rows.where("anchor").join(windows, "id").checkpoint()
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = met(asking, _negatives(negatives, share), schema)
    hard = _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
