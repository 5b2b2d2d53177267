"""Centroid clustering in exact integers, with distances ruled out by Ptolemy's inequality.

For any vector x, centroid c and pivots p and q, d(x,c) d(p,q) >= |d(x,p) d(c,q) - d(x,q) d(c,p)|.
The distances of all vectors to a few fixed pairs of pivots are computed once and stored beside
the vectors. In each round they bound the distance to every centroid from below; only centroids
whose bound does not exceed the best distance so far are compared component by component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import bound_batches
from starforge.llm.vectors import distances, is_finite, matrix, packed, whole_numbers
from starforge.session import ensure_checkpoint_dir

#: Pairs of pivots whose bounds are combined.
PIVOT_PAIRS = 4
#: Share by which a bound is lowered: far above the rounding error of the doubles behind it.
SLACK = 1e-9


def _squared(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    gap = rows.astype(np.int64) - point.astype(np.int64)
    return np.einsum("ij,ij->i", gap, gap)


def choose_pivots(candidates: np.ndarray, pairs: int = PIVOT_PAIRS) -> np.ndarray:
    """Pairs of far-apart rows, ``[pair, side, component]``; equal rows make no pair."""
    apart = distances(candidates, candidates)
    chosen = []
    for _ in range(min(pairs, len(candidates) // 2)):
        p, q = np.unravel_index(np.argmax(apart), apart.shape)
        if apart[p, q] <= 0:
            break
        chosen.append((candidates[p], candidates[q]))
        apart[[p, q]] = apart[:, [p, q]] = -1
    return np.array(chosen, np.int64).reshape(-1, 2, candidates.shape[1])


def lower_bounds(rows: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared lower bounds ``[row, centroid]`` from the rows' distances ``[row, pair * 2]``."""
    bounds = np.zeros((len(rows), len(centroids)))
    for k, (p, q) in enumerate(pivots):
        across = distances(centroids, np.stack((p, q)))
        to_p, to_q = rows[:, 2 * k, None], rows[:, 2 * k + 1, None]
        left, right = to_p * across[:, 1], to_q * across[:, 0]
        # The difference of two rounded products may be off by a share of the larger one.
        gap = np.abs(left - right) - SLACK * np.maximum(left, right)
        np.maximum(bounds, gap / np.sqrt(float(_squared(p[None], q)[0])), out=bounds)
    return np.maximum(bounds * (1 - SLACK), 0) ** 2


def nearest(rows: np.ndarray, reach: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid, the smallest of equally near ones, and the squared
    distance."""
    bounds = lower_bounds(reach, centroids, pivots)
    best = bounds.argmin(axis=1)
    distance = np.empty(len(rows), np.int64)
    for k in range(len(centroids)):
        own = np.flatnonzero(best == k)
        distance[own] = _squared(rows[own], centroids[k])
    for k in range(len(centroids)):
        left = np.flatnonzero(bounds[:, k] <= distance)
        found = _squared(rows[left], centroids[k])
        better = (found < distance[left]) | ((found == distance[left]) & (k < best[left]))
        best[left[better]], distance[left[better]] = k, found[better]
    return best, distance


def cluster(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
            clusters: int = 8, width: int = 64, rounds: int = 10, scale: int = 1024,
            seed: str = "3") -> DataFrame:
    """Group vectors around ``clusters`` centroids by ``rounds`` of Lloyd's method.

    A component x counts as floor(scale * x). The first centroids are the vectors with the smallest
    SHA-256 of ``seed:id``. In each round every vector goes to the nearest centroid (the smaller number
    if two are equally near), and a centroid with vectors moves to the floor of their mean. Returns the
    id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over
    the cluster and over all) and ``centroid`` (array of long).

    Vectors that are null, have another length than ``width``, or hold a null, NaN or infinite component
    are left out. Repeated rows each count and get a row; a null id stays and comes last among the first
    centroids. With fewer vectors than ``clusters`` there are as many centroids; an empty table gives no
    rows. Other columns are not read. The driver gets sums and counts per cluster, never vectors beyond
    the first centroids and the pivots.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_column).alias("id"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    numbers = whole_numbers(rows.where(is_finite(F.col("vector")) & (F.size("vector") == width)), scale, width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = (numbers.orderBy(order.asc_nulls_last(), "vector").limit(max(clusters, 4 * PIVOT_PAIRS))
             .collect())
    schema = f"id {rows.schema['id'].dataType.simpleString()}, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid array<long>"
                                     ).withColumnRenamed("id", id_column)
    start = np.stack([np.frombuffer(row["vector"], "<i4") for row in first]).astype(np.int64)
    pivots, centroids = choose_pivots(start), start[:clusters]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = distances(matrix(batch.column("vector"), width), pivots.reshape(-1, width)) if len(
                pivots) else np.zeros((len(batch), 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, packed(reach)], ["id", "vector", "reach"])

    stored = numbers.mapInArrow(measure, schema.split(",")[0] + ", vector binary, reach binary").checkpoint()

    def placed(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
        own = matrix(batch.column("vector"), width)
        reach = matrix(batch.column("reach"), 2 * len(pivots), "<f8") if len(pivots) else np.zeros((len(own), 0))
        return own, *nearest(own, reach, centroids, pivots)

    def sums(centroids: np.ndarray):
        """Count, summed distance and summed components per cluster, one row for each from every task."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), width + 2), np.int64)
            for batch in batches:
                own, best, distance = placed(batch, centroids)
                for k in np.unique(best):
                    mine = best == k
                    total[k] += [mine.sum(), distance[mine].sum(), *own[mine].sum(axis=0, dtype=np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(centroids))), pa.array(total.tolist(), pa.list_(pa.int64()))],
                ["cluster", "total"])

        parts = stored.mapInArrow(add, "cluster long, total array<long>")
        whole = parts.groupBy("cluster").agg(*[F.sum(F.col("total")[k]).alias(f"t{k}") for k in range(width + 2)])
        return {row[0]: [int(x) for x in row[1:]] for row in whole.collect()}

    for _ in range(rounds):
        totals = sums(centroids)
        centroids = np.array([[x // totals[k][0] for x in totals[k][2:]] if totals[k][0] else centroids[k]
                              for k in range(len(centroids))], np.int64)
    totals = sums(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, distance = placed(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(best, pa.int32()), pa.array(distance, pa.int64())],
                ["id", "cluster", "distance"])

    inertia = sum(total[1] for total in totals.values())
    # One row per centroid.
    final = spark.createDataFrame([(k, totals[k][1], inertia, centroids[k].tolist()) for k in totals],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (stored.mapInArrow(place, schema).join(F.broadcast(final), "cluster")
            .select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
