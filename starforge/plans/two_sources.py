"""One star from the dealer system and the web portal, with the source of each total.

Every load stores the four dimensions, then its own totals per source and key group, once. What
they hold is worked out for all waiting loads together, so a load itself only has to be written.
A group's current totals are those of its source's latest load that holds it, so a load
writes nothing but its own rows and neither system replaces what the other reported.
Portal records that came in after the last load are stored and read with the next one, and so
are records that the portal delivers only after the load they belong to was finished.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.columns import rev_per_unit
from starforge.plans import portal
from starforge.plans.dimensions import DIMENSIONS, DimensionSpec, after_load, merge_loads
from starforge.plans.facts import grain_totals, resolve_keys
from starforge.plans.star import load_batch, load_ids
from starforge.session import side_by_side
from starforge.sources.schemas import FACT_KEYS, SALE_CODES
from starforge.sources.tables import TableStore

#: Current versions of the portal's records.
CURRENT = "portal_current"
#: Sales that only the portal reports, in the landing's shape.
PORTAL_SALES = "portal_landed"
#: Totals of all loads that a run applies, partitioned by load.
WAITING_TOTALS = "waiting_totals"
PENDING = "portal_pending"
QUARANTINE = "portal_quarantine"
#: The load that each version of a portal record was given to.
GIVEN = "portal_given"
#: Folder of the totals, one table for each load.
LOAD_TOTALS = "source_totals"

MEASURES = ["revenue", "units_sold"]
GIVEN_SCHEMA = T.StructType([T.StructField("record_id", T.LongType()),
                             T.StructField("received_at", T.TimestampNTZType()),
                             T.StructField("load_id", T.LongType())])


def give_loads(store: TableStore, conformed: DataFrame, batches: DataFrame) -> DataFrame:
    """Give each portal record its load, for good, and remember it.

    That is the first load that landed at or after the record's receipt. If that one is finished
    and never had the record, the next open load takes it; without one, ``load_id`` is NULL and the
    record has to wait.
    """
    loads = load_ids(batches)
    waiting = [load for load in loads if not store.is_applied(f"sources-{load}")]
    turns = store.spark.createDataFrame(
        [(load, min((later for later in waiting if later >= load), default=None)) for load in loads],
        "load_id long, next_open long")
    due = portal.assign_to_loads(conformed, batches).join(F.broadcast(turns), "load_id")
    version = ["record_id", "received_at"]
    before = store.read_or_empty(GIVEN, GIVEN_SCHEMA)
    placed = due.drop("load_id").join(before, version, "left").withColumn(
        "is_new", F.col("load_id").isNull()).withColumn("load_id", F.coalesce("load_id", "next_open"))
    new = placed.where(F.col("is_new") & F.col("load_id").isNotNull()).select(*GIVEN_SCHEMA.fieldNames())
    store.write(before.unionByName(new), GIVEN)
    return placed.drop("next_open", "is_new")


def load_sources(store: TableStore, landing: DataFrame, portal_rows: DataFrame,
                 batches: DataFrame) -> None:
    """Apply every load that the store lacks, in ascending order, from both systems.

    ``portal_rows`` are raw portal records; those that an earlier run left pending are added.
    Records that do not parse are stored in the quarantine. A load that was interrupted runs
    again; a finished one changes nothing.
    """
    waiting = store.read(PENDING)
    if waiting is not None:
        portal_rows = portal_rows.unionByName(waiting)
    store.write(portal.latest_versions(portal_rows), CURRENT)
    current = store.read(CURRENT)
    store.write(portal.quarantine(current), QUARANTINE)
    placed = give_loads(store, portal.conform(current), batches)
    late = current.join(placed.where(F.col("load_id").isNull()).select("record_id"), "record_id", "left_semi")
    pending = portal.received_after(current, batches).unionByName(late)
    store.write(portal.only_in_portal(landing, placed.where(F.col("load_id").isNotNull())), PORTAL_SALES)
    rows = portal.label_sources(landing, store.read(PORTAL_SALES))
    loads = [load for load in load_ids(rows) if not store.is_applied(f"sources-{load}")]
    if loads:
        apply_loads(store, rows.where(F.col("load_id").isin(loads)), loads)
    store.write(pending, PENDING)


def apply_loads(store: TableStore, rows: DataFrame, loads: list[int]) -> None:
    """Apply the given loads in order: for each, store the dimensions, then its totals, then its mark."""
    def merged(spec: DimensionSpec) -> DataFrame:
        store.write(merge_loads(store.read(spec.table), rows, spec), f"{spec.table}_by_load")
        return store.read(f"{spec.table}_by_load")

    members = dict(zip(DIMENSIONS, side_by_side([partial(merged, spec) for spec in DIMENSIONS]), strict=True))
    # A member keeps its key, so the last load's dimensions have the keys of all loads.
    dims = {spec.table: after_load(table, spec, loads[-1]) for spec, table in members.items()}
    totals = resolve_keys(grain_totals(rows, ["load_id", "source", *SALE_CODES]), dims)
    store.write(totals.select("source", *FACT_KEYS, *MEASURES, "load_id"), WAITING_TOTALS, partition_by=["load_id"])
    waiting = store.read(WAITING_TOTALS).withColumn("load_id", F.col("load_id").cast("long"))
    for load in loads:
        side_by_side([partial(store.write, after_load(table, spec, load), spec.table)
                      for spec, table in members.items()])
        store.write(load_batch(waiting, load), f"{LOAD_TOTALS}/load-{load}")
        store.mark_applied(f"sources-{load}")


def totals_by_source(store: TableStore, loads: list[int]) -> DataFrame:
    """Current totals per source and key group, from the stored totals of ``loads``."""
    paths = [store.current_path(f"{LOAD_TOTALS}/load-{load}") for load in loads]
    stored = store.spark.read.parquet(*[path for path in paths if path])
    return (stored.groupBy("source", *FACT_KEYS).agg(*[F.max_by(m, "load_id").alias(m) for m in MEASURES])
            .withColumn("rev_per_unit", rev_per_unit()))


def totals_of_both(by_source: DataFrame) -> DataFrame:
    """Totals per key group over both systems."""
    return (by_source.groupBy(*FACT_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])
            .withColumn("rev_per_unit", rev_per_unit()))


def _keys_sql(code: str) -> str:
    return (f"(SELECT {code}, row_number() OVER (ORDER BY min(load_id), {code}) AS k FROM combined "
            f"WHERE {code} IS NOT NULL GROUP BY {code})")


# Totals by source in closed form (DuckDB): keys number the codes by first load and code.
TOTALS_BY_SOURCE_SQL = f"""
WITH portal_loads AS (
  SELECT c.*, (SELECT min(load_id) FROM load_batches WHERE landed_at >= c.received_at) AS load_id
  FROM ({portal.CONFORM_PORTAL_SALES_SQL}) c),
combined AS (
  SELECT 'dms' AS source, model_id, dealer_id, branch_id, date_id, revenue, units_sold, load_id
  FROM sales_landing
  UNION ALL
  SELECT 'portal', model_id, dealer_id, branch_id, date_id, revenue, units_sold, load_id
  FROM portal_loads p WHERE load_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM sales_landing l WHERE l.load_id <= p.load_id
      AND l.model_id IS NOT DISTINCT FROM p.model_id AND l.dealer_id IS NOT DISTINCT FROM p.dealer_id
      AND l.branch_id IS NOT DISTINCT FROM p.branch_id AND l.date_id IS NOT DISTINCT FROM p.date_id
      AND l.units_sold IS NOT DISTINCT FROM p.units_sold AND l.revenue IS NOT DISTINCT FROM p.revenue)),
latest AS (
  SELECT source, model_id, dealer_id, branch_id, date_id, sum(revenue)::BIGINT AS revenue,
         sum(units_sold)::BIGINT AS units_sold
  FROM combined GROUP BY source, model_id, dealer_id, branch_id, date_id, load_id
  QUALIFY row_number() OVER (PARTITION BY source, model_id, dealer_id, branch_id, date_id
                             ORDER BY load_id DESC) = 1)
SELECT source, m.k AS model_key, d.k AS dealer_key, b.k AS branch_key, t.k AS date_key, revenue, units_sold,
       CASE WHEN units_sold <> 0 THEN revenue::DOUBLE / units_sold END AS rev_per_unit
FROM latest
LEFT JOIN {_keys_sql("model_id")} m USING (model_id)
LEFT JOIN {_keys_sql("dealer_id")} d USING (dealer_id)
LEFT JOIN {_keys_sql("branch_id")} b USING (branch_id)
LEFT JOIN {_keys_sql("date_id")} t USING (date_id)
"""
