"""The dealer dimension against the one an earlier run stored.

The stored table may hold a dealer code twice (left by an earlier defective load).
Upserts keep both rows: every stored row of a code takes the new name and keeps its
key, and no stored row is ever deleted. ``repair_duplicates`` shows how to collapse
them, keeping the oldest key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import next_key, number_rows
from starforge.operators.members import latest_members
from starforge.plans.dimensions import DIM_DEALER, DIMENSIONS, merge_dimension
from starforge.plans.facts import FACT_COLUMNS, fact_rows
from starforge.plans.star import FACT, read_dimensions, store_dimensions
from starforge.sources.tables import TableStore


def landed_dealers(landing: DataFrame) -> DataFrame:
    """One candidate per non-NULL dealer code with its most recently landed name."""
    return latest_members(landing, "dealer_id", "dealer_name", "ingested_at")


def new_dealers(landing: DataFrame, prior: DataFrame) -> DataFrame:
    """Landed dealers the stored dimension lacks, with the keys they would receive."""
    new = landed_dealers(landing).join(prior.select("dealer_id"), "dealer_id", "left_anti")
    return number_rows(new, ["dealer_id"], "dealer_key", next_key(prior, "dealer_key"),
                       label="new-dealers").select("dealer_id", "dealer_name", "dealer_key")


NEW_DEALERS_VS_PRIOR_SQL = """
WITH latest AS (
  SELECT dealer_id, dealer_name FROM (
    SELECT dealer_id, dealer_name, row_number() OVER (
      PARTITION BY dealer_id ORDER BY ingested_at DESC, dealer_name DESC NULLS LAST) AS rn
    FROM sales_landing WHERE dealer_id IS NOT NULL) WHERE rn = 1)
SELECT dealer_id, dealer_name,
       (SELECT coalesce(max(dealer_key), 0) FROM dealer_dim_prior)
         + row_number() OVER (ORDER BY dealer_id) AS dealer_key
FROM latest WHERE dealer_id NOT IN (SELECT dealer_id FROM dealer_dim_prior)
"""


def existing_dealers(landing: DataFrame, prior: DataFrame) -> DataFrame:
    """Stored rows whose dealer landed again, with the stored and latest names."""
    latest = landed_dealers(landing).withColumnRenamed("dealer_name", "latest_name")
    matched = prior.join(latest, "dealer_id", "inner")
    return matched.select(
        "dealer_key", "dealer_id", F.col("dealer_name").alias("prior_name"), "latest_name",
        (~F.col("dealer_name").eqNullSafe(F.col("latest_name"))).alias("changed"))


EXISTING_DEALERS_VS_PRIOR_SQL = """
WITH latest AS (
  SELECT dealer_id, dealer_name FROM (
    SELECT dealer_id, dealer_name, row_number() OVER (
      PARTITION BY dealer_id ORDER BY ingested_at DESC, dealer_name DESC NULLS LAST) AS rn
    FROM sales_landing WHERE dealer_id IS NOT NULL) WHERE rn = 1)
SELECT p.dealer_key, p.dealer_id, p.dealer_name AS prior_name, l.dealer_name AS latest_name,
       p.dealer_name IS DISTINCT FROM l.dealer_name AS changed
FROM dealer_dim_prior p JOIN latest l ON p.dealer_id = l.dealer_id
"""


def next_dealer_key(prior: DataFrame) -> DataFrame:
    """First free key of the stored dealer dimension."""
    return next_key(prior, "dealer_key")


NEXT_DEALER_KEY_SQL = "SELECT coalesce(max(dealer_key), 0) + 1 AS next_key FROM dealer_dim_prior"


def upsert_once(landing: DataFrame, prior: DataFrame, store: TableStore,
                table: str = "dim_dealer") -> DataFrame:
    """Type 1 upsert of the whole landing into the stored dealer dimension.

    The merged table is written as a new version; the stored one is replaced only once
    that write has committed.
    """
    merged = merge_dimension(prior, landed_dealers(landing), DIM_DEALER)
    store.write(merged, table)
    return store.read(table).select(*DIM_DEALER.columns)


DEALER_DIM_UPSERT_ONCE_SQL = """
WITH latest AS (
  SELECT dealer_id, dealer_name FROM (
    SELECT dealer_id, dealer_name, row_number() OVER (
      PARTITION BY dealer_id ORDER BY ingested_at DESC, dealer_name DESC NULLS LAST) AS rn
    FROM sales_landing WHERE dealer_id IS NOT NULL) WHERE rn = 1)
SELECT p.dealer_id, CASE WHEN l.dealer_id IS NOT NULL THEN l.dealer_name ELSE p.dealer_name END AS dealer_name,
       p.dealer_key
FROM dealer_dim_prior p LEFT JOIN latest l ON p.dealer_id = l.dealer_id
UNION ALL
SELECT dealer_id, dealer_name,
       (SELECT coalesce(max(dealer_key), 0) FROM dealer_dim_prior)
         + row_number() OVER (ORDER BY dealer_id) AS dealer_key
FROM latest WHERE dealer_id NOT IN (SELECT dealer_id FROM dealer_dim_prior)
"""


def repair_duplicates(prior: DataFrame) -> DataFrame:
    """One row per stored dealer code: the row with the smallest key, and the other
    keys of that code (ascending) that a repair would drop."""
    per = prior.groupBy("dealer_id").agg(
        F.min(F.struct("dealer_key", "dealer_name")).alias("_kept"),
        F.sort_array(F.collect_list("dealer_key")).alias("_keys"))
    kept_key = F.col("_kept.dealer_key")
    return per.select(
        "dealer_id", F.col("_kept.dealer_name").alias("dealer_name"),
        kept_key.alias("dealer_key"),
        F.filter("_keys", lambda k: k != kept_key).alias("dropped_keys"))


PRIOR_DIM_REPAIR_SQL = """
SELECT dealer_id, arg_min(dealer_name, dealer_key) AS dealer_name, min(dealer_key) AS dealer_key,
       coalesce(list_sort(list(dealer_key) FILTER (WHERE dealer_key <> (SELECT min(p2.dealer_key)
         FROM dealer_dim_prior p2 WHERE p2.dealer_id = p.dealer_id))), []) AS dropped_keys
FROM dealer_dim_prior p GROUP BY dealer_id
"""


#: Table of surrogate keys that a repair dropped, each with the kept key that replaces it.
REPLACED_KEYS = "replaced_dealer_keys"


def replaced_keys(prior: DataFrame) -> DataFrame:
    """Each stored key that a repair drops, and the smallest key of its dealer, which stays."""
    kept = prior.groupBy("dealer_id").agg(F.min("dealer_key").alias("kept_key"))
    return prior.join(kept, "dealer_id").where("dealer_key <> kept_key").select(
        F.col("dealer_key").alias("dropped_key"), "kept_key")


def replace_keys(fact: DataFrame, replaced: DataFrame, key: str = "dealer_key") -> DataFrame:
    """Fact rows with kept keys in place of dropped ones; no row is lost or doubled."""
    moved = fact.join(replaced, fact[key] == replaced["dropped_key"], "left")
    return moved.withColumn(key, F.coalesce("kept_key", key)).select(*fact.columns)


def take_over(landing: DataFrame, prior: DataFrame, store: TableStore,
              earlier_fact: DataFrame | None = None) -> DataFrame:
    """Start a star from the dealer dimension that an earlier system left; returns its fact.

    Dealers stored more than once keep their smallest key; what replaces the dropped keys is stored,
    and ``earlier_fact``, rows that the earlier system keyed, is moved to the kept ones. Retired dealers
    stay. New dealers get keys after the largest ever given, dropped ones included. The dimensions are
    stored before the fact, which has one row per sale.
    """
    store.write(replaced_keys(prior), REPLACED_KEYS)
    repaired = repair_duplicates(prior).select(*DIM_DEALER.columns)
    store.write(merge_dimension(repaired, landed_dealers(landing), DIM_DEALER, given=prior), DIM_DEALER.table)
    store_dimensions(store, landing, tuple(spec for spec in DIMENSIONS if spec != DIM_DEALER))
    fact = fact_rows(landing, read_dimensions(store)).select(*FACT_COLUMNS)
    if earlier_fact is not None:
        fact = fact.unionByName(replace_keys(earlier_fact, store.read(REPLACED_KEYS)).select(*FACT_COLUMNS))
    store.write(fact, FACT)
    return store.read(FACT).select(*FACT_COLUMNS)


def _first_keys_sql(code: str) -> str:
    return (f"(SELECT {code}, row_number() OVER (ORDER BY {code}) AS k FROM sales_landing "
            f"WHERE {code} IS NOT NULL GROUP BY 1)")


TAKEN_OVER_FACT_SQL = f"""
WITH dealers AS (
  SELECT dealer_id, min(dealer_key) AS k FROM dealer_dim_prior GROUP BY 1
  UNION ALL
  SELECT dealer_id, (SELECT coalesce(max(dealer_key), 0) FROM dealer_dim_prior) + row_number() OVER (ORDER BY dealer_id)
  FROM (SELECT DISTINCT dealer_id FROM sales_landing WHERE dealer_id IS NOT NULL)
  WHERE dealer_id NOT IN (SELECT dealer_id FROM dealer_dim_prior))
SELECT s.revenue, s.units_sold,
       CASE WHEN s.units_sold <> 0 THEN s.revenue::DOUBLE / s.units_sold END AS rev_per_unit,
       b.k AS branch_key, d.k AS dealer_key, t.k AS date_key, m.k AS model_key
FROM sales_landing s LEFT JOIN dealers d ON s.dealer_id = d.dealer_id
LEFT JOIN {_first_keys_sql("branch_id")} b ON s.branch_id = b.branch_id
LEFT JOIN {_first_keys_sql("date_id")} t ON s.date_id = t.date_id
LEFT JOIN {_first_keys_sql("model_id")} m ON s.model_id = m.model_id
"""
