"""Facts on dated dimensions: each sale keeps the dealer and branch names valid when it landed.

Dealers and branches have one row and one key per version. A version opens in the load in which a
code first appears or changes its name, and closes when the next one opens. A sale points to the
versions open once its load is applied, so later renames change no stored fact row.

Every code of a load has a name in it, so the version of each code and load can be worked out from
the names alone. The fact then joins on code and load, with plain equality and no ranges.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.columns import rev_per_unit
from starforge.plans.dimensions import DIMENSIONS, DimensionSpec
from starforge.plans.star import (applied_loads, load_ids, mark_loads, part_name, read_dimensions, store_codes,
                                  store_names, stored_parts)
from starforge.operators.keys import assign_keys
from starforge.session import side_by_side
from starforge.sources.tables import TableStore

#: Folder of the fact rows, one table for each load or backlog of loads.
DATED_FACT = "fact_sales_dated"
FACT_SCHEMA = T.StructType([T.StructField(c, T.DoubleType() if c == "rev_per_unit" else T.LongType()) for c in (
    "load_id", "revenue", "units_sold", "rev_per_unit", "branch_key", "dealer_key", "date_key", "model_key")])


def versions_schema(spec: DimensionSpec) -> T.StructType:
    return T.StructType([
        T.StructField(spec.code, T.StringType()), T.StructField(spec.attribute, T.StringType()),
        T.StructField(spec.key, T.LongType()), T.StructField("opened_in", T.LongType()),
        T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType())])


def read_versions(store: TableStore, spec: DimensionSpec) -> DataFrame:
    """All versions of a dimension's members: key, name, validity range, current flag."""
    return store.read_or_empty(f"{spec.table}_versions", versions_schema(spec))


def _store_versions(store: TableStore, rows: DataFrame, spec: DimensionSpec, part: str, first_load: int,
                    calendar: DataFrame) -> None:
    """Open a version for each code of the loads that is new or renamed, and close the one before."""
    # Versions of these loads are left from an interrupted run. No sale points to them yet.
    stored = read_versions(store, spec).where(F.col("opened_in") < first_load)
    names = store_names(store, rows, spec, part)
    known = stored.groupBy(spec.code).agg(F.max(F.struct("opened_in", spec.attribute)).alias("last")).select(
        F.col("last.opened_in").alias("load_id"), spec.code, f"last.{spec.attribute}", F.lit(True).alias("known"))
    # At most one row per load and the last version for each code.
    by_load = Window.partitionBy(spec.code).orderBy(F.col("known").desc_nulls_last(), "load_id")
    changes = (names.withColumn("known", F.lit(None).cast("boolean")).unionByName(known)
               .withColumn("before", F.lag(F.struct(spec.attribute)).over(by_load))
               .where(F.col("known").isNull() & ~F.col("before").eqNullSafe(F.struct(spec.attribute))))
    opened = assign_keys(changes.select("load_id", spec.code, spec.attribute), ["load_id", spec.code], spec.key,
                         stored, label=f"{spec.table}-versions")
    dated = opened.join(calendar.select("load_id", F.col("landed_at").alias("valid_from")), "load_id")
    both = stored.drop("valid_to", "is_current").unionByName(dated.withColumnRenamed("load_id", "opened_in"))
    closed = both.withColumn("valid_to", F.lead("valid_from").over(
        Window.partitionBy(spec.code).orderBy("opened_in")))
    store.write(closed.withColumn("is_current", F.col("valid_to").isNull())
                .select(*versions_schema(spec).fieldNames()), f"{spec.table}_versions")


def _version_of_load(store: TableStore, spec: DimensionSpec, part: str) -> DataFrame:
    """Key of the version that each code of the loads had once its load was applied."""
    names = store.read(f"{spec.table}_names/{part}").select(
        "load_id", spec.code, F.lit(None).cast("long").alias(spec.key))
    versions = read_versions(store, spec).select(F.col("opened_in").alias("load_id"), spec.code, spec.key)
    so_far = Window.partitionBy(spec.code).orderBy("load_id", F.col(spec.key).asc_nulls_last())
    filled = names.withColumn("asked", F.lit(True)).unionByName(versions.withColumn("asked", F.lit(False)))
    return (filled.withColumn(spec.key, F.last(spec.key, ignorenulls=True).over(
        so_far.rowsBetween(Window.unboundedPreceding, 0))).where("asked").drop("asked"))


def apply_dated_loads(store: TableStore, landing: DataFrame, calendar: DataFrame) -> None:
    """Apply the loads of ``landing`` that the store lacks: versions and codes first, then the fact.

    ``calendar`` gives each load's ``landed_at``, from which its versions are valid. Loads come in
    ascending order; one before a load already applied is rejected, as it would have to change the
    versions that stored sales point to. Applying a load again changes nothing.
    """
    done = applied_loads(store, "dated-star")
    loads = [load for load in load_ids(landing) if load not in done]
    if not loads:
        return
    if done and loads[0] < max(done):
        raise ValueError(f"load {loads[0]} comes before load {max(done)}, which is applied already")
    rows = landing.where(F.col("load_id").isin(loads))
    part = part_name(loads)
    dated = [spec for spec in DIMENSIONS if spec.rule == "latest"]
    plain = [spec for spec in DIMENSIONS if spec.rule != "latest"]
    side_by_side([*[partial(_store_versions, store, rows, spec, part, loads[0], calendar) for spec in dated],
                  *[partial(store_codes, store, rows, spec) for spec in plain]])
    fact = rows
    for spec in dated:
        fact = fact.join(_version_of_load(store, spec, part), ["load_id", spec.code], "left")
    for spec, dimension in zip(plain, read_dimensions(store, tuple(plain)).values(), strict=True):
        fact = fact.join(dimension.select(spec.code, spec.key), spec.code, "left")
    store.write(fact.withColumn("rev_per_unit", rev_per_unit()).select(*FACT_SCHEMA.fieldNames()),
                f"{DATED_FACT}/{part}")
    mark_loads(store, "dated-star", "applied", loads, part)


def dated_fact(store: TableStore) -> DataFrame:
    """One row per sale, with the keys of the versions valid when it landed."""
    return stored_parts(store, DATED_FACT, applied_loads(store, "dated-star"), FACT_SCHEMA)


def _versions_sql(code: str, name: str) -> str:
    """Key of the version valid for each code and load (DuckDB)."""
    return f"""(
WITH names AS (
  SELECT {code}, load_id, {name} FROM sales_landing WHERE {code} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {code}, load_id ORDER BY ingested_at DESC, {name} DESC NULLS LAST) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR lag({name}) OVER w IS DISTINCT FROM {name} AS opens
  FROM names WINDOW w AS (PARTITION BY {code} ORDER BY load_id)),
keyed AS (
  SELECT *, CASE WHEN opens THEN row_number() OVER (PARTITION BY opens ORDER BY load_id, {code}) END AS own
  FROM marked)
SELECT {code}, load_id, max(own) OVER (PARTITION BY {code} ORDER BY load_id) AS k FROM keyed)"""


def _codes_sql(code: str) -> str:
    return (f"(SELECT {code}, row_number() OVER (ORDER BY min(load_id), {code}) AS k FROM sales_landing "
            f"WHERE {code} IS NOT NULL GROUP BY {code})")


DATED_FACT_SQL = f"""
SELECT s.load_id, s.revenue, s.units_sold,
       CASE WHEN s.units_sold <> 0 THEN s.revenue::DOUBLE / s.units_sold END AS rev_per_unit,
       b.k AS branch_key, d.k AS dealer_key, t.k AS date_key, m.k AS model_key
FROM sales_landing s
LEFT JOIN {_versions_sql("branch_id", "branch_name")} b ON s.branch_id = b.branch_id AND s.load_id = b.load_id
LEFT JOIN {_versions_sql("dealer_id", "dealer_name")} d ON s.dealer_id = d.dealer_id AND s.load_id = d.load_id
LEFT JOIN {_codes_sql("date_id")} t ON s.date_id = t.date_id
LEFT JOIN {_codes_sql("model_id")} m ON s.model_id = m.model_id
"""
