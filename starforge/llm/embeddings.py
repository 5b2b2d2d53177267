"""Near-duplicate vectors by cross-polytope hashing, with exact verification.

A vector is turned at random by sign flips and fast Hadamard transforms; the coordinate of
largest size, with its sign, is its nearest corner of the cross-polytope. Two corners from
three independent turns make a bucket. Each vector also enters the bucket that it misses most
narrowly, where the runner-up replaces the least certain corner. Vectors that meet in a bucket are
compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import connected_components, local_components
from starforge.llm.texts import bound_batches, whole_runs
from starforge.session import ensure_checkpoint_dir

#: Tables of buckets, and buckets per table that a vector enters.
TABLES = 8
PROBES = 2
TURNS = 3
#: Vectors per side of one comparison; larger buckets are compared in blocks of this size.
BLOCK = 2048


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the rows, whose length is a power of two."""
    width = 1
    while width < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, width)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]),
                     axis=2).reshape(x.shape)
        width *= 2
    return x / np.sqrt(x.shape[1])


def buckets(vectors: np.ndarray, tables: int = TABLES, seed: int = 11) -> np.ndarray:
    """Bucket numbers of unit vectors, ``[vector, table, probe]``; all tables differ."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    random = np.random.default_rng(seed)
    result = np.empty((len(vectors), tables, PROBES), np.int64)
    rows = np.arange(len(vectors))
    for table in range(tables):
        first, second, gaps = [], [], []
        for _ in range(TURNS):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], size))
            reach = np.abs(turned)
            best = reach.argmax(axis=1)
            top = reach[rows, best]
            reach[rows, best] = -1
            next_best = reach.argmax(axis=1)
            gaps.append(top - reach[rows, next_best])
            first.append(2 * best + (turned[rows, best] > 0))
            second.append(2 * next_best + (turned[rows, next_best] > 0))
        close = np.argmin(gaps, axis=0)
        for probe in range(PROBES):
            number = np.full(len(vectors), table)
            for turn in range(TURNS):
                step = (close == turn) & (probe == 1)
                number = number * 2 * size + np.where(step, second[turn], first[turn])
            result[:, table, probe] = number
    return result


def _links(threshold: float, width: int):
    """Compares the two sides of each block; counts a pair only in its first common bucket."""
    def compare(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        low = np.flatnonzero(rows["side"] == 0)
        one_part = rows["low"][0] == rows["high"][0]
        high = low if one_part else np.flatnonzero(rows["side"] == 1)
        left, right = np.nonzero(rows["vector"][low] @ rows["vector"][high].T >= threshold)
        left, right = low[left], high[right]
        if one_part:
            left, right = left[left < right], right[left < right]
        own, other = rows["buckets"][left], rows["buckets"][right]
        met = (own[:, :, :, None] == other[:, :, None, :]) & (own < rows["bucket"][0])[..., None]
        fresh = ~met.any(axis=(1, 2, 3))
        return left[fresh], right[fresh]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "block", BLOCK):
            rows = {name: np.asarray(table[name]) for name in table.column_names
                    if name not in ("vector", "buckets")}
            rows["vector"] = _matrix(table["vector"], width)
            rows["buckets"] = _matrix(table["buckets"], TABLES * PROBES).reshape(-1, TABLES, PROBES)
            heads = np.flatnonzero(np.concatenate(([True], rows["block"][1:] != rows["block"][:-1])))
            pairs = []
            for start, end in zip(heads, [*heads[1:], len(table)], strict=True):
                if end - start > 1:
                    left, right = compare({name: x[start:end] for name, x in rows.items()})
                    pairs.append((left + start, right + start))
            left, right = (np.concatenate([pair[k] for pair in pairs]) if pairs
                           else np.zeros(0, np.int64) for k in (0, 1))
            if not len(left):
                continue
            # Rows of one vector stand for one node, the smaller ids first.
            nodes, number = np.unique(rows["node"], return_inverse=True)
            links = (np.bincount(number[left], rows["copies"][right], len(nodes))
                     + np.bincount(number[right], rows["copies"][left], len(nodes)))
            roots = local_components(len(nodes), number[left], number[right])
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[some]), pa.array(links[some].astype(np.int64)),
                 pa.array(nodes[roots[some]])], ["node", "links", "root"])
    return link


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.concatenate([np.asarray(chunk.flatten()) for chunk in column.chunks]).reshape(-1, width)


def _is_usable(vector: Column) -> Column:
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def cosine_groups(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                  label_column: str = "label", threshold: float = 0.98) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of at least ``threshold``.

    Returns the id, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id that
    links lead to, the vector's own included) and ``kept`` (whether that is its own).
    Vectors that are null, zero or hold a null, NaN or infinite component link with nothing, nor do
    those without a label. Equal vectors are compared once and counted with their copies. Only vectors of
    one length are compared. A null id stays, and is never the smallest. Other columns are not read.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    # Minus zero equals zero, but not as part of a grouping key.
    tidy = F.transform("vector", lambda x: x + F.lit(0.0))
    usable = rows.where(_is_usable(F.col("vector")) & F.col("label").isNotNull())
    distinct = (usable.groupBy("label", tidy.alias("vector"))
                .agg(F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint())
    widths = [row[0] for row in distinct.select(F.size("vector")).distinct().collect()]
    found = spark.createDataFrame([], "node long, links long, root long")
    for width in widths:
        part = distinct.where(F.size("vector") == width)

        def hash_rows(batches: Iterator[pa.RecordBatch], width=width) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = _matrix(pa.chunked_array([batch.column("vector")]), width)
                # Dividing by the largest component first keeps squares within range.
                matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
                matrix = matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
                numbers = buckets(matrix).reshape(len(matrix), TABLES * PROBES)
                ends = np.arange(len(matrix) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label"), batch.column("node"), batch.column("copies"),
                     pa.ListArray.from_arrays(ends * width, matrix.ravel()),
                     pa.ListArray.from_arrays(ends * numbers.shape[1], numbers.ravel())],
                    ["label", "node", "copies", "vector", "buckets"])

        kind = part.schema["label"].dataType.simpleString()
        schema = f"label {kind}, node long, copies long, vector array<double>, buckets array<long>"
        hashed = part.mapInArrow(hash_rows, schema).checkpoint()
        entries = hashed.select("label", "node", F.explode(F.array_distinct("buckets")).alias("bucket"))
        blocks = (entries.groupBy("label", "bucket").agg(F.count("*").alias("size")).where("size > 1")
                  .select("label", "bucket", F.ceil(F.col("size") / BLOCK).alias("parts")))
        # A row goes to one block for each part of its bucket, as the first or second side.
        own = F.pmod(F.xxhash64("node"), F.col("parts"))
        placed = (entries.join(blocks, ["label", "bucket"])
                  .select("node", "label", "bucket", own.alias("own"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
                  .select("node", "label", "bucket", F.least("own", "other").alias("low"),
                          F.greatest("own", "other").alias("high"),
                          F.when(F.col("own") <= F.col("other"), 0).otherwise(1).alias("side")))
        compared = (placed.withColumn("block", F.xxhash64("label", "bucket", "low", "high")).drop("label")
                    .join(hashed.drop("label"), "node").repartition("block").sortWithinPartitions("block")
                    .mapInArrow(_links(threshold, width), "node long, links long, root long"))
        found = found.union(compared)
    found = found.checkpoint()
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (distinct.join(counts, "node", "left").join(roots, "node", "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    keyed = rows.select("id", "label", F.when(_is_usable(F.col("vector")), tidy).alias("vector"))
    result = keyed.join(groups, ["label", "vector"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return result.withColumn("kept", F.col(id_column) == F.col("component_id"))
