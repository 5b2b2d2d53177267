"""Surrogate keys.

New members of a dimension get dense keys continuing after the largest stored key, in
ascending business-code order, so that keys are reproducible and independent of how
the input happens to be partitioned.

A window ``row_number() OVER (ORDER BY code)`` would give those numbers, but without a
PARTITION BY it moves every row into a single task. ``number_rows`` instead sorts the
rows across the cluster (range partitioning), tags each row with its partition and
position, and stores that table once. It then counts the rows of each partition (one
small number per partition and group, the same bookkeeping ``RDD.zipWithIndex`` does)
and adds the resulting offset of its partition to each row; no row leaves its partition.
Storing the sorted rows first matters: range boundaries are sampled, so two evaluations of
the sort could split the rows differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.session import scratch_path

_POS = "_sf_pos"
_PART = "_sf_part"
_LOCAL = "_sf_local"
_LOW_BITS = (1 << 33) - 1


def next_key(dim: DataFrame, key: str, by: list[str] | None = None) -> DataFrame:
    """First free key: the largest stored key plus 1, or 1 for an empty table.

    Returned as a small DataFrame (one row, or one row per ``by`` group). Gaps below
    the maximum are never reused.
    """
    by = by or []
    return dim.groupBy(*by).agg(
        (F.coalesce(F.max(F.col(key)), F.lit(0)) + 1).cast("long").alias("next_key"))


def number_rows(df: DataFrame, order_by: list[str], key: str,
                start: int | dict[str, int] | DataFrame = 1, by: list[str] | None = None,
                label: str = "numbered") -> DataFrame:
    """Add ``key`` numbering the rows densely in ``order_by`` order (within each ``by``
    group), starting at ``start``.

    ``start`` is an integer for every group, a dict from group value (single ``by``
    column) to its first key, or a one-row DataFrame with ``next_key`` (as
    :func:`next_key` returns, without groups). The order columns must identify a row
    within its group, so the numbering is unique.
    """
    spark: SparkSession = df.sparkSession
    by = by or []
    if isinstance(start, DataFrame):
        start = int(start.collect()[0]["next_key"])
    ordered = (df.orderBy(*[F.col(c).asc_nulls_first() for c in by + order_by])
               .withColumn(_POS, F.monotonically_increasing_id()))
    path = scratch_path(spark, label)
    ordered.write.parquet(path)
    stored = spark.read.parquet(path)
    located = (stored
               .withColumn(_PART, F.shiftright(F.col(_POS), 33))
               .withColumn(_LOCAL, F.col(_POS).bitwiseAND(F.lit(_LOW_BITS))))

    # One row per (group, partition): bounded by #partitions + #groups, never by rows.
    spans = (located.groupBy(*by, _PART)
             .agg(F.count(F.lit(1)).alias("n"), F.min(_LOCAL).alias("first"))
             .collect())
    spans.sort(key=lambda r: (tuple((r[c] is not None, r[c]) for c in by), r[_PART]))
    offsets = []
    running: dict[tuple, int] = {}
    for r in spans:
        group = tuple(r[c] for c in by)
        first_key = start.get(group[0], 1) if isinstance(start, dict) else int(start)
        offset = running.get(group, 0)
        offsets.append((*group, r[_PART], first_key + offset - r["first"]))
        running[group] = offset + r["n"]

    if not by:  # one offset per partition: looked up in place, without a join
        known = dict(offsets)
        lookup = F.array(*[F.lit(known.get(part, 0)).cast("long") for part in range(max(known, default=0) + 1)])
        return located.select(*df.columns, (F.get(lookup, F.col(_PART).cast("int")) + F.col(_LOCAL)).alias(key))

    schema = T.StructType([T.StructField(f"{c}_of_group", stored.schema[c].dataType) for c in by]
                          + [T.StructField("_sf_in", T.LongType()), T.StructField("_sf_offset", T.LongType())])
    match = F.col(_PART) == F.col("_sf_in")
    for c in by:
        match = match & F.col(c).eqNullSafe(F.col(f"{c}_of_group"))
    return (located.join(F.broadcast(spark.createDataFrame(offsets, schema)), match)
            .select(*df.columns, (F.col("_sf_offset") + F.col(_LOCAL)).alias(key)))


def assign_keys(members: DataFrame, code: str | list[str], key: str,
                stored: DataFrame | None = None, label: str = "keys") -> DataFrame:
    """Number new members after the largest key of ``stored`` (from 1 when there is
    none or it is empty), in ascending order of ``code``."""
    order = [code] if isinstance(code, str) else code
    return number_rows(members, order, key, 1 if stored is None else next_key(stored, key), label=label)
