"""Access to the texts of an Arrow batch as flat numpy arrays.

The operators that run inside Python workers look at a few megabytes of text at a
time, whatever the number of rows Spark puts into a batch. A text is never cut: one
that is longer than the limit makes a piece of its own.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that a worker handles at once.
PIECE_BYTES = 2_000_000


def bound_batches(spark: SparkSession, megabytes: int = 16) -> None:
    """Limit the bytes of an Arrow batch, so that long texts don't fill a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))


def pieces(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes in a text column.

    After the last one, memory that the worker no longer uses goes back to the system.
    """
    yield from _slices(batches, column, limit)
    release_memory()


def release_memory() -> None:
    """Give free memory back. Workers are reused, and other workers on the machine may need it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _slices(batches: Iterable[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a column, and the n + 1 offsets of its texts; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(ends):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def whole_runs(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that hold all rows of their keys, for rows in key order."""
    waiting: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        waiting.append(batch)
        count += len(batch)
        if count < rows:
            continue
        table = pa.Table.from_batches(waiting)
        keys = np.asarray(table[key])
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut)
        waiting, count = table.slice(cut).to_batches(), len(table) - cut
    if count:
        yield pa.Table.from_batches(waiting)


def id_share(id_column: str, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``: a fixed split of rows into folds."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(parts))


def row_key(id_column: str, text_column: str) -> Column:
    """Tells rows apart by id and text, in the order of their ids; those without an id come last."""
    return F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"),
                    F.xxhash64(text_column).alias("text"))


def free_name(columns: list[str], name: str = "row_key") -> str:
    """A name for a further column that none of the columns has, whatever the letter case."""
    taken = {column.lower() for column in columns}
    while name in taken:
        name += "_"
    return name


def drawn(share: float, *columns: str) -> Column:
    """Whether a row belongs to a fixed sample of this share of the rows, by a hash of the columns.

    The whole hash counts, so that tiny shares of huge tables still draw their rows.
    """
    if share >= 1:
        return F.lit(True)
    return F.xxhash64(F.lit(17), *columns) < F.lit(int(share * 2 ** 64) - 2 ** 63)


def bounded_sample(rows: DataFrame, group: str, id_column: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of each group at most, picked by a hash of their id.

    One counting pass gives each group's share; the same rows are picked every time.
    The groups are class labels, of which there are few.
    """
    picked = F.lit(False)
    for row in rows.groupBy(group).count().collect():
        share = per_group / row["count"]
        picked = picked | ((F.col(group) == F.lit(row[group])) & drawn(share, id_column))
    return rows.where(picked)
