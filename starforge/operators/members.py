"""Dimension members: extracting them from rows and matching them to a stored dimension.

Members are extracted with ``groupBy`` rather than ``distinct`` plus a sort so that
Spark aggregates map-side first: a dealer that owns a third of all rows still sends
only one partial row per input partition across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import latest_value


def distinct_members(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct tuples over all the given columns (key and attributes together)."""
    return df.select(*columns).distinct()


def latest_members(df: DataFrame, code: str, attribute: str | None,
                   recency: str | list[str] = "ingested_at", by: list[str] | None = None) -> DataFrame:
    """One row per non-NULL code (and ``by`` group); its attribute comes from its most recent row.

    ``recency`` may list several columns compared in order (for instance a load
    number, then the landing time). Ties go to the greatest attribute value, and the
    attribute is NULL only when every tied value is NULL.
    """
    rows, by = df.where(F.col(code).isNotNull()), by or []
    if attribute is None:
        return rows.select(*by, code).distinct()
    *first, last = [recency] if isinstance(recency, str) else recency
    # One row per name a code ever had: this step hashes, so only its few rows get sorted.
    names = rows.groupBy(*by, code, attribute, *first).agg(F.max(last).alias(last))
    return names.groupBy(*by, code).agg(latest_value(attribute, F.struct(*first, last)).alias(attribute))


def lookup_keys(members: DataFrame, dim: DataFrame, code: str, key: str) -> DataFrame:
    """Attach each member's stored key, or NULL when the dimension lacks it."""
    return members.join(dim.select(code, key), code, "left")


def existing_members(looked_up: DataFrame, key: str) -> DataFrame:
    """Looked-up members that found a key (they keep the source's attributes)."""
    return looked_up.where(F.col(key).isNotNull())


def new_members(members: DataFrame, dim: DataFrame, code: str) -> DataFrame:
    """Members the dimension does not hold yet, as an anti join."""
    return members.join(dim.select(code), code, "left_anti")


def union_members(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Recombine new and existing members by column name, keeping duplicates."""
    return new.unionByName(existing)
