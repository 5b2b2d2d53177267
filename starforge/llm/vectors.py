"""Vectors as rows of integers, so that distances and products of them are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest size of a component after scaling. Sums over 4,096 components then fit 64 bits.
LARGEST = 1 << 24


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and no component is null, NaN or infinite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, width: int, kind: str = "<i4") -> np.ndarray:
    """Rows of a binary column that holds ``width`` numbers each."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    rows = [np.frombuffer(b"".join(part.to_pylist()), kind) for part in parts]
    return (np.concatenate(rows) if rows else np.zeros(0, kind)).reshape(-1, width)


def packed(rows: np.ndarray) -> pa.Array:
    """The rows as a binary column."""
    return pa.array([row.tobytes() for row in rows], pa.binary())


def whole_numbers(vectors: DataFrame, scale: int, width: int) -> DataFrame:
    """The column ``vector`` as ``width`` 32-bit integers in binary: floor(scale * x), x as double.

    Numbers beyond ``LARGEST`` become that; no embedding of usual length comes near it.
    """
    names = vectors.columns
    place = names.index("vector")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.asarray(batch.column(place).flatten(), np.float64).reshape(len(batch), width)
            with np.errstate(over="ignore"):
                numbers = np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype("<i4")
            columns = [packed(numbers) if k == place else x for k, x in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(f"`{name}` {'binary' if name == 'vector' else kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(convert, schema)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of one side with all of the other, as 64-bit integers."""
    if not len(left) or not len(right) or not left.shape[1]:
        return np.zeros((len(left), len(right)), np.int64)
    reach = float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1]
    if reach < 2 ** 53:  # every partial sum is a whole number that a double holds
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances of all rows to all points: square roots, rounded to doubles, of exact numbers."""
    own = np.einsum("ij,ij->i", rows, rows, dtype=np.int64)
    other = np.einsum("ij,ij->i", points, points, dtype=np.int64)
    return np.sqrt((own[:, None] + other - 2 * products(rows, points)).astype(np.float64))
