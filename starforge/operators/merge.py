"""Upserts without a table format: anti join plus union.

Parquet tables have no MERGE, so an upsert builds the complete new table: the stored
rows the source does not match, plus the source rows. That equals a MERGE with
"update all / insert all" when keys are unique on both sides. The caller stores the
result as a new table version, so the stored table is replaced only once the merged
one is fully written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: str, right: str, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        term = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = term if cond is None else cond & term
    return cond


def upsert_scd1(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Type 1 merge on one business key: matched rows take every source value (NULLs
    included), unmatched source rows are inserted, unmatched target rows are kept."""
    kept = target.join(source.select(key), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def reject_duplicate_keys(source: DataFrame, keys: list[str]) -> DataFrame:
    """``source`` unchanged, but evaluating it fails if two rows share all keys
    (NULL matching NULL), as a MERGE would when several source rows hit one target row.

    The check rides along in the job that consumes the rows; it adds no extra pass.
    """
    counted = source.withColumn(
        "_sf_dups", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    # A filter predicate is always evaluated; a dropped column would be pruned away.
    checked = counted.where(
        F.when(F.col("_sf_dups") > 1,
               F.raise_error(F.lit("upsert source holds duplicate keys"))).otherwise(F.lit(True)))
    return checked.drop("_sf_dups")


def upsert_composite(target: DataFrame, source: DataFrame, keys: list[str],
                     check_unique: bool = False) -> DataFrame:
    """Merge on several keys matched NULL-safely; measures are replaced, not added."""
    if check_unique:
        source = reject_duplicate_keys(source, keys)
    kept = target.alias("t").join(source.select(*keys).alias("s"), _null_safe_on("t", "s", keys),
                                  "left_anti")
    return kept.unionByName(source.select(*target.columns))


HISTORY_COLUMNS = ["valid_from", "valid_to", "is_current"]


def apply_scd2(history: DataFrame, snapshot: DataFrame, code: str, attribute: str,
               effective_at) -> DataFrame:
    """Type 2 merge of one batch snapshot (one row per code) into a history.

    A code seen for the first time opens a version at ``effective_at``. A code whose
    attribute differs (NULL-safely) from its open version closes that version at
    ``effective_at`` and opens a new one; an equal attribute changes nothing. Codes
    absent from the snapshot stay open. Ranges are [valid_from, valid_to), valid_to
    NULL while open. A change dated at or before the start of the open version is
    rejected: the job fails and nothing is stored.
    """
    eff = F.lit(effective_at).cast("timestamp_ntz") if not isinstance(
        effective_at, Column) else effective_at
    closed = history.where(~F.col("is_current"))
    open_rows = history.where(F.col("is_current")).select(
        code, F.col(attribute).alias("_sf_old"), "valid_from",
        F.lit(True).alias("_sf_open"))
    snap = snapshot.select(code, F.col(attribute).alias("_sf_new"),
                           F.lit(True).alias("_sf_seen"))
    # Both sides grow with the members and meet in every batch, so neither is broadcast.
    joined = open_rows.join(snap.hint("merge"), code, "full")
    differs = ~F.col("_sf_old").eqNullSafe(F.col("_sf_new"))
    has_open = F.col("_sf_open").isNotNull()
    seen = F.col("_sf_seen").isNotNull()

    kept = joined.where(has_open & (~seen | ~differs)).select(
        code, F.col("_sf_old").alias(attribute), "valid_from",
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(True).alias("is_current"))
    closing = joined.where(has_open & seen & differs).select(
        code, F.col("_sf_old").alias(attribute), "valid_from",
        F.when(eff > F.col("valid_from"), eff).otherwise(
            F.raise_error(F.lit("type 2 change dated at or before the open version"))
        ).cast("timestamp_ntz").alias("valid_to"),
        F.lit(False).alias("is_current"))
    opening = joined.where(seen & (~has_open | differs)).select(
        code, F.col("_sf_new").alias(attribute), eff.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(True).alias("is_current"))
    cols = [code, attribute] + HISTORY_COLUMNS
    return (closed.select(*cols).unionByName(kept).unionByName(closing)
            .unionByName(opening))


def history_from_snapshots(snapshots: DataFrame, code: str, attribute: str,
                           order: str, effective: str) -> DataFrame:
    """Type 2 history rebuilt in one pass from a series of snapshots.

    ``snapshots`` holds one row per (code, batch) with the batch's attribute, its
    ``order`` (batch number) and ``effective`` time. A version starts at a code's
    first batch and at every batch whose attribute differs NULL-safely from the
    previous batch the code appeared in. Windows are partitioned by code and hold at
    most one row per batch, so no task sees more than one code's batches.
    """
    by_code = Window.partitionBy(code).orderBy(order)
    marked = snapshots.withColumn("_sf_prev", F.lag(attribute).over(by_code)).withColumn(
        "_sf_first", F.row_number().over(by_code) == 1)
    starts = marked.where(F.col("_sf_first") | ~F.col("_sf_prev").eqNullSafe(F.col(attribute)))
    versions = starts.withColumn("valid_to", F.lead(effective).over(by_code))
    return versions.select(
        code, attribute, F.col(effective).alias("valid_from"),
        F.col("valid_to").cast("timestamp_ntz").alias("valid_to"),
        F.col("valid_to").isNull().alias("is_current"))
