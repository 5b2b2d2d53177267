"""Dealer names over time: type 2 history, point-in-time lookup, per-load changes.

Each monthly load gives every dealer in it one name (its most recently landed one in
that load). The history is kept incrementally, one load at a time, with the load's
landing time as the effective time. The same versions can also be derived in one
pass from the per-load names (a window per dealer over at most one row per load),
which is how the point-in-time lookup and the per-load change counts are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.members import latest_members
from starforge.operators.merge import apply_scd2, history_from_snapshots
from starforge.plans.dimensions import DIM_DEALER, DimensionSpec
from starforge.sources.tables import TableStore

def history_schema(spec: DimensionSpec) -> T.StructType:
    """Versions of one dimension's names."""
    return T.StructType([
        T.StructField(spec.code, T.StringType()),
        T.StructField(spec.attribute, T.StringType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
    ])


HISTORY_SCHEMA = history_schema(DIM_DEALER)
HISTORY_COLUMNS = HISTORY_SCHEMA.fieldNames()


def load_names(landing: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per (dealer, load): the dealer's name in that load and the load's
    effective time (its landing time in the load calendar)."""
    per_load = (landing.where(F.col("dealer_id").isNotNull())
                .groupBy("dealer_id", "load_id")
                .agg(F.max(F.struct("ingested_at", "dealer_name")).alias("_v"))
                .select("dealer_id", "load_id", F.col("_v.dealer_name").alias("dealer_name")))
    return per_load.join(F.broadcast(batches.select("load_id", "landed_at")), "load_id", "inner")


def history_in_one_pass(landing: DataFrame, batches: DataFrame) -> DataFrame:
    """The type 2 history of dealer names, derived in one pass from per-load names."""
    return history_from_snapshots(load_names(landing, batches), "dealer_id", "dealer_name",
                                  "load_id", "landed_at").select(*HISTORY_COLUMNS)


def apply_history_load(store: TableStore, batch: DataFrame, effective_at,
                       table: str = "dealer_history", spec: DimensionSpec = DIM_DEALER) -> None:
    """Merge one load's names of dealers, or of another dimension, into the stored history.

    A load is known by its effective time. Merging one again changes nothing; a new load
    dated before the open versions is rejected.
    """
    step = f"{table}-{effective_at:%Y%m%dT%H%M%S%f}"
    if store.is_applied(step):
        return
    history = store.read_or_empty(table, history_schema(spec))
    snapshot = latest_members(batch, spec.code, spec.attribute, "ingested_at")
    store.write(apply_scd2(history, snapshot, spec.code, spec.attribute, effective_at)
                .select(*history_schema(spec).fieldNames()), table)
    store.mark_applied(step)


def name_as_of(history: DataFrame, as_of) -> DataFrame:
    """Each dealer's name at ``as_of``: the version with the latest start not after it.

    Dealers whose first version starts after ``as_of`` are absent.
    """
    ts = F.lit(as_of).cast("timestamp_ntz")
    started = history.where(F.col("valid_from") <= ts)
    picked = started.groupBy("dealer_id").agg(
        F.max(F.struct("valid_from", "dealer_name")).alias("_v"))
    return picked.select("dealer_id", F.col("_v.dealer_name").alias("dealer_name"),
                         F.col("_v.valid_from").alias("valid_from"))


def changes_per_load(landing: DataFrame, batches: DataFrame) -> DataFrame:
    """Per load: dealers new, renamed, unchanged and absent against the state before.

    The state before a load holds each dealer seen earlier with its name from the
    latest such load, so a dealer's status follows from its previous appearance
    (a window per dealer, at most one row per load). Absent dealers are those seen
    before and missing now: everyone seen before the load minus those who came back.
    """
    names = (landing.where(F.col("dealer_id").isNotNull())
             .groupBy("dealer_id", "load_id")
             .agg(F.max(F.struct("ingested_at", "dealer_name")).alias("_v"))
             .select("dealer_id", "load_id", F.col("_v.dealer_name").alias("dealer_name")))
    by_dealer = Window.partitionBy("dealer_id").orderBy("load_id")
    marked = (names.withColumn("_prev", F.lag("dealer_name").over(by_dealer))
              .withColumn("_seen", F.row_number().over(by_dealer) > 1))
    per_load = marked.groupBy("load_id").agg(
        F.count_if(~F.col("_seen")).alias("new_dealers"),
        F.count_if(F.col("_seen") & ~F.col("_prev").eqNullSafe(F.col("dealer_name")))
        .alias("renamed_dealers"),
        F.count_if(F.col("_seen") & F.col("_prev").eqNullSafe(F.col("dealer_name")))
        .alias("unchanged_dealers"))
    # One row per calendar load; the calendar does not grow with the sales.
    loads = batches.select("load_id").join(per_load, "load_id", "left").na.fill(
        0, ["new_dealers", "renamed_dealers", "unchanged_dealers"])
    before = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    seen_before = F.coalesce(F.sum("new_dealers").over(before), F.lit(0))
    return loads.select(
        "load_id",
        F.col("new_dealers").cast("long").alias("new_dealers"),
        F.col("renamed_dealers").cast("long").alias("renamed_dealers"),
        F.col("unchanged_dealers").cast("long").alias("unchanged_dealers"),
        (seen_before - F.col("renamed_dealers") - F.col("unchanged_dealers"))
        .cast("long").alias("absent_dealers"))


_LOAD_NAMES_SQL = """
SELECT dealer_id, load_id, dealer_name, landed_at FROM (
  SELECT s.dealer_id, s.load_id, s.dealer_name, b.landed_at,
         row_number() OVER (PARTITION BY s.dealer_id, s.load_id
                            ORDER BY s.ingested_at DESC, s.dealer_name DESC NULLS LAST) AS rn
  FROM sales_landing s JOIN load_batches b USING (load_id) WHERE s.dealer_id IS NOT NULL)
WHERE rn = 1
"""

DEALER_SCD2_HISTORY_SQL = f"""
WITH n AS ({_LOAD_NAMES_SQL}),
m AS (SELECT *, lag(dealer_name) OVER (PARTITION BY dealer_id ORDER BY load_id) AS prev,
             row_number() OVER (PARTITION BY dealer_id ORDER BY load_id) AS k FROM n),
v AS (SELECT dealer_id, dealer_name, landed_at AS valid_from, load_id FROM m
      WHERE k = 1 OR prev IS DISTINCT FROM dealer_name)
SELECT dealer_id, dealer_name, valid_from,
       lead(valid_from) OVER (PARTITION BY dealer_id ORDER BY load_id) AS valid_to,
       lead(valid_from) OVER (PARTITION BY dealer_id ORDER BY load_id) IS NULL AS is_current
FROM v
"""

DEALER_NAME_AS_OF_SQL = f"""
WITH h AS ({DEALER_SCD2_HISTORY_SQL})
SELECT dealer_id, dealer_name, valid_from FROM (
  SELECT *, row_number() OVER (PARTITION BY dealer_id ORDER BY valid_from DESC) AS rn
  FROM h WHERE valid_from <= TIMESTAMP '2022-07-01 00:00:00') WHERE rn = 1
"""

DEALER_CHANGES_PER_LOAD_SQL = """
WITH n AS (
  SELECT dealer_id, load_id, dealer_name FROM (
    SELECT dealer_id, load_id, dealer_name,
           row_number() OVER (PARTITION BY dealer_id, load_id
                              ORDER BY ingested_at DESC, dealer_name DESC NULLS LAST) AS rn
    FROM sales_landing WHERE dealer_id IS NOT NULL) WHERE rn = 1),
m AS (SELECT *, lag(dealer_name) OVER (PARTITION BY dealer_id ORDER BY load_id) AS prev,
             row_number() OVER (PARTITION BY dealer_id ORDER BY load_id) > 1 AS seen FROM n),
p AS (SELECT load_id, count(*) FILTER (WHERE NOT seen) AS new_dealers,
             count(*) FILTER (WHERE seen AND prev IS DISTINCT FROM dealer_name) AS renamed_dealers,
             count(*) FILTER (WHERE seen AND prev IS NOT DISTINCT FROM dealer_name) AS unchanged_dealers
      FROM m GROUP BY 1),
l AS (SELECT b.load_id, coalesce(new_dealers, 0) AS new_dealers,
             coalesce(renamed_dealers, 0) AS renamed_dealers,
             coalesce(unchanged_dealers, 0) AS unchanged_dealers
      FROM load_batches b LEFT JOIN p USING (load_id))
SELECT load_id, new_dealers, renamed_dealers, unchanged_dealers,
       coalesce(sum(new_dealers) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         - renamed_dealers - unchanged_dealers AS absent_dealers
FROM l
"""

BRANCH_HISTORY_SQL = DEALER_SCD2_HISTORY_SQL.replace("dealer_", "branch_")
