"""Data-quality operators: they report, they never remove rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """One row with, per column of ``df`` and under the same name, the number of rows
    whose value is NULL. One pass; an empty input gives zeros. NaN is not NULL."""
    return df.agg(*[
        F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns
    ]).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in df.columns])


def filter_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value in ``column`` is missing."""
    return df.where(F.col(column).isNull())


def filter_equal_columns(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where two columns are equal exactly; a NULL on either side excludes the row."""
    return df.where(F.col(a) == F.col(b))


def exact_duplicates(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct full rows occurring more than once, with their number of occurrences.

    Grouping by every column treats NULL as equal to NULL. Rows whose hash occurs once can't have a
    copy and are left out before, as most of a table would otherwise fill the memory of the tasks.
    """
    hashed = df.withColumn("_sf_hash", F.xxhash64(*df.columns))
    repeated = hashed.groupBy("_sf_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_sf_hash")
    return (hashed.join(repeated, "_sf_hash", "left_semi").groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))
