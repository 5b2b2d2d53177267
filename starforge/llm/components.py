"""Connected components of links, within numpy arrays and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that links lead to."""
    roots = np.arange(size)
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while True:
            further = roots[roots]
            if np.array_equal(further, roots):
                break
            roots = further


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links(a, b)`` to the smallest node of its component.

    Returns ``(node, component)`` for every node that differs from its component's
    smallest; nodes without links, and links from a node to itself, give no row. Nulls
    link nothing. Each round first links larger neighbours of a node to its smallest one,
    then the smaller ones; the links shrink to a star per component within a few
    rounds. A node's neighbours are never gathered: the minimum is pre-aggregated and
    joined back, and Spark splits the join where one node has many links.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def sign(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())

    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct().checkpoint())
    seen = sign(edges)
    while seen[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                             F.col("m").alias("b"))
                 .distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
            .where("a <> b").distinct().checkpoint())
        before, seen = seen, sign(edges)
        if seen == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
