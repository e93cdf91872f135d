"""Near-identical embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random
projection; vectors close to a split go to both sides. Vectors are compared
only within leaves, with exact cosines, over many trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qpulse.operators.components import connected_components, matrix_groups
from qpulse.session import ensure_checkpoint_dir

LEAF = 1_500
#: Share of a leaf's vectors that, over all levels of a tree, may stand in other leaves too.
OVERLAP = 0.7
#: Doubles in the sample that the trees are fitted to; vectors of 64 numbers give 50,000 of them.
SAMPLE = 3_200_000
BLOCK = 4_000
#: Share of pairs at the cosine bound that may be parted by all trees.
MISSED = 0.001
MOST_TREES = 200


@dataclass(frozen=True)
class Forest:
    """Directions (tree, level, dimension), split points of the upper nodes in heap order, and of each lower level as a whole."""

    directions: np.ndarray
    splits: np.ndarray
    level_splits: np.ndarray
    spill: np.ndarray

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and leaves, one pair for every leaf that a vector belongs to."""
        n_trees, depth = self.directions.shape[:2]
        rows, leaves = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for tree in range(n_trees):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            shadows = vectors @ self.directions[tree].T
            for level in range(depth):
                upper = (1 << level) <= self.splits.shape[1]
                gap = shadows[row, level] - (self.splits[tree, node] if upper else self.level_splits[tree, level])
                left, right = gap < self.spill[tree, level], gap >= -self.spill[tree, level]
                row = np.concatenate([row[left], row[right]])
                node = np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
            rows.append(row)
            leaves.append(tree * (2 << depth) + node)
        return np.concatenate(rows), np.concatenate(leaves)

    def joined(self, other: Forest) -> Forest:
        """The trees of both forests."""
        fields = ("directions", "splits", "level_splits", "spill")
        return Forest(*(np.concatenate([getattr(self, x), getattr(other, x)]) for x in fields))


def _grow_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Forest:
    """A forest of one tree, split at the sample's medians; with few samples left in a node, at those of the whole level."""
    directions = rng.standard_normal((depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    shadows = sample @ directions.T
    upper = min(depth, max(0, (len(sample) // 16).bit_length() - 1))
    splits, node = np.zeros((1 << upper) - 1), np.zeros(len(sample), np.int64)
    for level in range(upper):
        order = np.lexsort([shadows[:, level], node])
        for lo, hi in zip(*_runs(node[order]), strict=True):
            splits[node[order[lo]]] = np.median(shadows[order[lo:hi], level])
        node = 2 * node + 1 + (shadows[:, level] >= splits[node])
    middle = np.median(shadows, axis=0)
    spill = np.quantile(np.abs(shadows - middle), min(1.0, OVERLAP / max(1, depth)), axis=0)
    return Forest(directions[None], splits[None], middle[None], spill[None])


def grow_forest(sample: np.ndarray, n_vectors: int, min_cosine: float = 0.9, seed: int = 11) -> Forest:
    """Trees deep enough for leaves of about ``LEAF`` of ``n_vectors``, and as many as it takes to keep near vectors together.

    Every sampled vector gets a made-up partner at the cosine bound, in a random
    direction. Trees are added until at most ``MISSED`` of these pairs are parted
    by all of them. The overlap of leaves is shared out over the levels, so a
    vector's copies per tree don't grow with the table.
    """
    rng = np.random.default_rng(seed)
    depth = max(0, int(np.ceil(np.log2(max(1, n_vectors) / LEAF))))
    probes = sample[:10_000]
    aside = rng.standard_normal(probes.shape)
    aside -= (aside * probes).sum(axis=1, keepdims=True) * probes
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    partners = min_cosine * probes + np.sqrt(max(0.0, 1 - min_cosine**2)) * np.divide(aside, length, out=np.zeros_like(aside), where=length > 1e-9)
    forest, parted = None, np.ones(len(probes), bool)
    while forest is None or (parted.mean() > MISSED and len(forest.directions) < MOST_TREES):
        tree = _grow_tree(sample, depth, rng)
        forest = tree if forest is None else forest.joined(tree)
        places = [np.stack(tree.leaves(x[parted])) for x in (probes, partners)]
        met = np.intersect1d(*[row << 40 | leaf for row, leaf in places]) >> 40
        parted[np.flatnonzero(parted)[met]] = False
    return forest


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.concatenate([[0], cuts]), np.append(cuts, len(values))


def _unit(raw: list[bytes]) -> np.ndarray:
    vectors = np.array([np.frombuffer(x, "<f8") for x in raw])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: vectors as bytes of doubles; null if they have no direction."""
    for batch in batches:
        packed = []
        for values in batch.column("vector").to_pylist():
            ok = values and None not in values
            vector = np.array(values if ok else [], "<f8")
            with np.errstate(over="ignore", invalid="ignore"):
                length = np.linalg.norm(vector)
                if ok and not np.isfinite(length) and np.isfinite(vector).all():
                    vector = vector / np.abs(vector).max()
                    length = np.linalg.norm(vector)
            packed.append(vector.tobytes() if ok and np.isfinite(length) and length > 0 else None)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], ["id", "vector"])


def _leaf_sizes(forest: Forest):
    """Arrow function: how many vectors each leaf gets from this task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5_000):
                leaves, counts = np.unique(forest.leaves(_unit(batch.column("vector")[at : at + 5_000].to_pylist()))[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(leaves), pa.array(counts)], ["leaf", "n"])

    return run


def _place(forest: Forest):
    """Arrow function: a copy of each vector for every leaf it belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                rows, leaves = forest.leaves(_unit(part.column("vector").to_pylist()))
                columns = [part.column(x).take(pa.array(rows)) for x in ("id", "copies", "vector")]
                yield pa.RecordBatch.from_arrays([pa.array(leaves), *columns], ["leaf", "id", "copies", "vector"])

    return run


def _met_before(forest: Forest, leaf: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which vectors of ``a`` and ``b`` (as a matrix) share a leaf with a smaller number than ``leaf``."""
    (row_a, leaf_a), (row_b, leaf_b) = forest.leaves(a), forest.leaves(b)
    common = np.intersect1d(leaf_a, leaf_b)
    common = common[common < leaf]
    sides = []
    for rows, leaves, n in ((row_a, leaf_a, len(a)), (row_b, leaf_b, len(b))):
        known = np.isin(leaves, common)
        side = np.zeros((n, len(common)), np.float32)
        side[rows[known], np.searchsorted(common, leaves[known])] = 1
        sides.append(side)
    return sides[0] @ sides[1].T > 0


def _compare(forest: Forest, min_cosine: float):
    """Arrow function: links within one block pair of a leaf, each pair counted in its first common leaf only."""

    def run(table: pa.Table) -> pa.Table:
        leaf, right = table["leaf"][0].as_py(), table["right"].to_numpy()
        units = _unit(table["vector"].to_pylist())
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        two_blocks = right.any()
        here, there = np.flatnonzero(~right), np.flatnonzero(right) if two_blocks else np.arange(len(ids))
        near = np.zeros((len(here), len(there)), bool)
        for at in range(0, len(here), 500):
            near[at : at + 500] = units[here[at : at + 500]] @ units[there].T >= min_cosine
        if not two_blocks:
            near |= near.T
            np.fill_diagonal(near, False)
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        near, here, there = near[np.ix_(rows, columns)], here[rows], there[columns]
        counted = near.copy()
        for at in range(0, len(here), 500):
            counted[at : at + 500] &= ~_met_before(forest, leaf, units[here[at : at + 500]], units[there])
        row_links = np.array([copies[there[x]].sum() for x in counted], np.int64)
        column_links = np.array([copies[here[x]].sum() for x in counted.T], np.int64)
        if not two_blocks:  # the matrix is symmetric, and a row is joined to the column that is itself
            np.fill_diagonal(near, True)
        row_roots, column_roots = matrix_groups(near)
        found = [ids[here], ids[here[row_roots]], row_links]
        if two_blocks:
            found = [np.concatenate(x) for x in zip(found, (ids[there], ids[here[column_roots]], column_links), strict=True)]
        return pa.table(dict(zip(("id", "root", "links"), found, strict=True)))

    return run


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.9
) -> DataFrame:
    """Link vectors with a cosine of at least ``min_cosine`` and group what is linked.

    Returns one row per input row: ``id_col``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (whether the row is that one). Vectors that are null, empty, all zero, or hold
    a null or non-finite component link with nothing; so do vectors of different
    lengths. Rows with a null id are left out. Other columns are ignored.

    No pair below the bound is linked. A pair above it is missed only if every
    tree parts it (see ``grow_forest``). The trees are fitted on vectors with about
    ``SAMPLE`` numbers in all, and all vectors are indexed. Equal vectors are folded into one first, so copies are
    never compared with each other; a leaf that stays large is compared as pairs
    of blocks in separate tasks.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    packed = rows.where("id is not null").mapInArrow(_pack, "id long, vector binary").checkpoint()
    classes = packed.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    firsts = classes.select("vector", F.col("id").alias("first"), "copies")
    counted = []
    for size, n in classes.groupBy(F.length("vector")).count().collect():
        own = classes.where(F.length("vector") == size)
        share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / (size // 8) / n) * (1 << 30))
        sample = own.where(share).select("vector").toArrow()["vector"].to_pylist() or [own.first().vector]
        forest = grow_forest(_unit(sample), n, min_cosine)
        crowd = own.select("vector").mapInArrow(_leaf_sizes(forest), "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("count"))
        placed = own.mapInArrow(_place(forest), "leaf long, id long, copies long, vector binary")
        placed = placed.join(crowd, "leaf").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
        placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
            "leaf",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            (F.col("block") > F.col("other")).alias("right"),
            *["id", "copies", "vector"],
        )
        counted.append(placed.groupBy("leaf", "low", "high").applyInArrow(_compare(forest, min_cosine), "id long, root long, links long"))
    if not counted:
        return packed.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = counted[0]
    for more in counted[1:]:
        found = found.unionByName(more)
    found = found.checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    groups = connected_components(found, "id", "root").withColumnRenamed("node", "first")
    joined = packed.join(firsts, "vector", "left").join(links, "first", "left").join(groups, "first", "left")
    component = F.coalesce("component", "first", "id")
    return joined.select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
