"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qpulse.session import ensure_checkpoint_dir


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node points at one root and no root points on."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("root"))
    )
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("root").alias("root"))
    return nodes.where("out > 1 or (out = 1 and root = 1)").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Columns ``node`` and ``component``: the smallest node reachable, for every node with a link.

    Alternates the large-star and small-star steps of Kiveris et al. (2014),
    which need a number of steps that grows with the logarithm of the node
    count. Minima are combined before the shuffle, so a node with very many
    links stays spread over tasks. The edges are written to the session's
    checkpoint folder after every step: lineage stays short and a lost executor
    costs no recomputation. Edges with a null end and self-links are ignored;
    nodes without any link are absent from the result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )


def matrix_groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of a matrix of links, the first row of their group; -1 for columns without links.

    Joining every member to that row keeps all connections of a block of links
    with one edge per member instead of one per link.
    """
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for first in range(len(rows)):
        waiting = [first] if rows[first] < 0 else []
        while waiting:
            row = waiting.pop()
            rows[row] = first
            new = np.flatnonzero(linked[row] & (columns < 0))
            columns[new] = first
            if len(new):
                more = np.flatnonzero(linked[:, new].any(axis=1) & (rows < 0))
                rows[more] = first
                waiting += more.tolist()
    return rows, columns
