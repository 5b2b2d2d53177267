"""Audits of the landed sales: names, repeats, resends, loads.

They find what the star load would merge, reject or double count, so a data team can
fix it at the source. Each is an aggregation over the landing; lists (names,
spellings) are collected per small group (one dealer in one load, one dealer's
spellings of one name) and never per large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import sale_day
from starforge.operators.quality import exact_duplicates
from starforge.plans.reports import SALE_DAY_SQL
from starforge.plans.silver import SILVER_SQL
from starforge.sources.schemas import LANDING_COLUMNS, SALE_CODES


def dealer_members(landing: DataFrame) -> DataFrame:
    """Distinct (dealer code, dealer name) pairs, NULL a value on either side, with the
    number of rows carrying each."""
    return landing.groupBy("dealer_id", "dealer_name").agg(F.count(F.lit(1)).alias("rows"))


DEALER_MEMBERS_SQL = """
SELECT dealer_id, dealer_name, count(*) AS rows FROM sales_landing GROUP BY 1, 2
"""


def landing_exact_duplicates(landing: DataFrame) -> DataFrame:
    """Full landing rows that arrived more than once, with their number of copies."""
    return exact_duplicates(landing.select(*LANDING_COLUMNS), "copies")


LANDING_EXACT_DUPLICATES_SQL = f"""
SELECT {', '.join(LANDING_COLUMNS)}, count(*) AS copies FROM sales_landing
GROUP BY ALL HAVING count(*) > 1
"""


def dealer_name_conflicts(landing: DataFrame) -> DataFrame:
    """Dealers sent under more than one name (NULL counting) within one load."""
    per = (landing.where(F.col("dealer_id").isNotNull())
           .groupBy("load_id", "dealer_id")
           .agg(F.sort_array(F.collect_set("dealer_name")).alias("names"),
                F.max(F.col("dealer_name").isNull()).alias("has_null")))
    counted = per.withColumn(
        "name_count", (F.size("names") + F.col("has_null").cast("int")).cast("long"))
    return counted.where(F.col("name_count") > 1).select(
        "load_id", "dealer_id", "name_count", "has_null", "names")


DEALER_NAME_CONFLICTS_SQL = """
SELECT load_id, dealer_id,
       count(DISTINCT dealer_name) + max(CASE WHEN dealer_name IS NULL THEN 1 ELSE 0 END) AS name_count,
       bool_or(dealer_name IS NULL) AS has_null,
       coalesce(list_sort(list(DISTINCT dealer_name) FILTER (WHERE dealer_name IS NOT NULL)), []) AS names
FROM sales_landing WHERE dealer_id IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT dealer_name) + max(CASE WHEN dealer_name IS NULL THEN 1 ELSE 0 END) > 1
"""


def fact_grain_collisions(landing: DataFrame) -> DataFrame:
    """Four-code groups (NULL matching NULL) holding more than one row."""
    return (landing.groupBy(*SALE_CODES)
            .agg(F.count(F.lit(1)).alias("sale_rows"),
                 F.countDistinct("load_id").alias("loads"),
                 F.sum("revenue").alias("revenue"))
            .where(F.col("sale_rows") > 1))


FACT_GRAIN_COLLISIONS_SQL = """
SELECT model_id, dealer_id, branch_id, date_id, count(*) AS sale_rows,
       count(DISTINCT load_id) AS loads, sum(revenue)::BIGINT AS revenue
FROM sales_landing GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""


def load_reconciliation(landing: DataFrame, batches: DataFrame) -> DataFrame:
    """Per monthly load: rows, revenue, late, future and undated rows, rows missing a
    code, and distinct dealers. Loads without rows report zeros.

    The load calendar has one row per month and does not grow with the sales, so it
    is broadcast to the landing scan.
    """
    periods = batches.select("load_id", "period_start", "period_end")
    day = sale_day()
    rows = landing.join(F.broadcast(periods), "load_id", "left").withColumn("_day", day)
    any_code_null = None
    for c in SALE_CODES:
        term = F.col(c).isNull()
        any_code_null = term if any_code_null is None else any_code_null | term
    per = rows.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("revenue").alias("revenue"),
        F.count_if(F.col("_day") < F.col("period_start")).alias("late_rows"),
        F.count_if(F.col("_day") > F.col("period_end")).alias("future_rows"),
        F.count_if(F.col("_day").isNull()).alias("bad_date_rows"),
        F.count_if(any_code_null).alias("null_code_rows"),
        F.countDistinct("dealer_id").alias("dealers"))
    out = batches.select("load_id", "landed_at").join(per, "load_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "load_id", "landed_at",
        F.coalesce("row_count", zero).alias("row_count"), "revenue",
        *[F.coalesce(c, zero).cast("long").alias(c) for c in
          ("late_rows", "future_rows", "bad_date_rows", "null_code_rows", "dealers")])


LOAD_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT s.*, {SALE_DAY_SQL} AS d, b.period_start, b.period_end
  FROM sales_landing s LEFT JOIN load_batches b USING (load_id)),
a AS (
  SELECT load_id, count(*) AS row_count, sum(revenue)::BIGINT AS revenue,
         count(*) FILTER (WHERE d < period_start) AS late_rows,
         count(*) FILTER (WHERE d > period_end) AS future_rows,
         count(*) FILTER (WHERE d IS NULL) AS bad_date_rows,
         count(*) FILTER (WHERE model_id IS NULL OR dealer_id IS NULL OR branch_id IS NULL OR date_id IS NULL) AS null_code_rows,
         count(DISTINCT dealer_id) AS dealers
  FROM r GROUP BY 1)
SELECT b.load_id, b.landed_at, coalesce(a.row_count, 0) AS row_count, a.revenue,
       coalesce(a.late_rows, 0) AS late_rows, coalesce(a.future_rows, 0) AS future_rows,
       coalesce(a.bad_date_rows, 0) AS bad_date_rows, coalesce(a.null_code_rows, 0) AS null_code_rows,
       coalesce(a.dealers, 0) AS dealers
FROM load_batches b LEFT JOIN a USING (load_id)
"""


def dealer_name_variants(landing: DataFrame) -> DataFrame:
    """Spellings of one dealer name that differ only in case or surrounding spaces."""
    named = landing.where(F.col("dealer_id").isNotNull() & F.col("dealer_name").isNotNull())
    per = (named.groupBy("dealer_id", F.lower(F.trim("dealer_name")).alias("normalized_name"))
           .agg(F.sort_array(F.collect_set("dealer_name")).alias("spellings"),
                F.count(F.lit(1)).alias("rows")))
    return per.where(F.size("spellings") > 1)


DEALER_NAME_VARIANTS_SQL = """
SELECT dealer_id, lower(trim(dealer_name, ' ')) AS normalized_name,
       list_sort(list(DISTINCT dealer_name)) AS spellings, count(*) AS rows
FROM sales_landing WHERE dealer_id IS NOT NULL AND dealer_name IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT dealer_name) > 1
"""

_SALE_FIELDS = ["model_id", "dealer_id", "branch_id", "date_id", "units_sold"]


def resent_sales_corrections(landing: DataFrame) -> DataFrame:
    """Sales (all descriptive fields equal, NULL matching NULL) sent in several loads
    with different revenue; revenue of the first and of the last load.

    The landing is read once and summed up per sale and load, so a sale repeated a billion
    times costs one row per load. A sale has different revenues if their smallest and largest
    differ, or if only some are NULL.
    """
    per_load = landing.groupBy(*_SALE_FIELDS, "load_id").agg(
        F.sum("revenue").alias("rs"), F.min("revenue").alias("low"), F.max("revenue").alias("high"),
        F.max(F.col("revenue").isNull()).alias("some_null"))
    per_sale = per_load.groupBy(*_SALE_FIELDS).agg(
        F.min("load_id").alias("first_load"), F.max("load_id").alias("last_load"),
        F.min(F.struct("load_id", "rs"))["rs"].alias("first_revenue"),
        F.max(F.struct("load_id", "rs"))["rs"].alias("last_revenue"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.max("some_null").alias("some_null"))
    changed = (F.col("low") != F.col("high")) | (F.col("some_null") & F.col("low").isNotNull())
    return per_sale.where((F.col("first_load") < F.col("last_load")) & changed).select(
        *_SALE_FIELDS, "first_load", "last_load", "first_revenue", "last_revenue")


RESENT_SALES_CORRECTIONS_SQL = """
WITH pl AS (
  SELECT model_id, dealer_id, branch_id, date_id, units_sold, load_id, sum(revenue)::BIGINT AS rs
  FROM sales_landing GROUP BY ALL),
g AS (
  SELECT model_id, dealer_id, branch_id, date_id, units_sold,
         count(DISTINCT load_id) AS loads,
         count(DISTINCT revenue) + max(CASE WHEN revenue IS NULL THEN 1 ELSE 0 END) AS vals,
         min(load_id) AS first_load, max(load_id) AS last_load
  FROM sales_landing GROUP BY ALL)
SELECT g.model_id, g.dealer_id, g.branch_id, g.date_id, g.units_sold, g.first_load, g.last_load,
       f.rs AS first_revenue, l.rs AS last_revenue
FROM g
JOIN pl f ON f.model_id IS NOT DISTINCT FROM g.model_id AND f.dealer_id IS NOT DISTINCT FROM g.dealer_id
  AND f.branch_id IS NOT DISTINCT FROM g.branch_id AND f.date_id IS NOT DISTINCT FROM g.date_id
  AND f.units_sold IS NOT DISTINCT FROM g.units_sold AND f.load_id = g.first_load
JOIN pl l ON l.model_id IS NOT DISTINCT FROM g.model_id AND l.dealer_id IS NOT DISTINCT FROM g.dealer_id
  AND l.branch_id IS NOT DISTINCT FROM g.branch_id AND l.date_id IS NOT DISTINCT FROM g.date_id
  AND l.units_sold IS NOT DISTINCT FROM g.units_sold AND l.load_id = g.last_load
WHERE g.loads >= 2 AND g.vals >= 2
"""


def month_revenue_restatements(landing: DataFrame, batches: DataFrame) -> DataFrame:
    """Per sale month: revenue landed on time (in its load's period) and late, the
    late rows, and the last load that touched the month."""
    periods = batches.select("load_id", "period_start", "period_end")
    rows = (landing.withColumn("_day", sale_day()).where(F.col("_day").isNotNull())
            .join(F.broadcast(periods), "load_id", "left"))
    on_time = F.col("_day").between(F.col("period_start"), F.col("period_end"))
    on_time = F.coalesce(on_time, F.lit(False))
    agg = rows.groupBy(F.date_format("_day", "yyyy-MM").alias("month")).agg(
        F.coalesce(F.sum(F.when(on_time, F.col("revenue"))), F.lit(0)).cast("long")
        .alias("on_time_revenue"),
        F.coalesce(F.sum(F.when(~on_time, F.col("revenue"))), F.lit(0)).cast("long")
        .alias("late_revenue"),
        F.count_if(~on_time).alias("late_rows"),
        F.max("load_id").alias("last_load"))
    return agg.select("month", "on_time_revenue", "late_revenue",
                      (F.col("on_time_revenue") + F.col("late_revenue")).alias("final_revenue"),
                      "late_rows", "last_load")


MONTH_REVENUE_RESTATEMENTS_SQL = f"""
WITH r AS (
  SELECT s.load_id, s.revenue, {SALE_DAY_SQL} AS d, b.period_start, b.period_end
  FROM sales_landing s LEFT JOIN load_batches b USING (load_id)),
t AS (SELECT *, coalesce(d BETWEEN period_start AND period_end, false) AS on_time FROM r WHERE d IS NOT NULL)
SELECT strftime(d, '%Y-%m') AS month,
       coalesce(sum(revenue) FILTER (WHERE on_time), 0)::BIGINT AS on_time_revenue,
       coalesce(sum(revenue) FILTER (WHERE NOT on_time), 0)::BIGINT AS late_revenue,
       (coalesce(sum(revenue) FILTER (WHERE on_time), 0) + coalesce(sum(revenue) FILTER (WHERE NOT on_time), 0))::BIGINT AS final_revenue,
       count(*) FILTER (WHERE NOT on_time) AS late_rows, max(load_id) AS last_load
FROM t GROUP BY 1
"""


def fact_orphan_key_counts(landing: DataFrame) -> DataFrame:
    """Rows whose code is NULL (so whose fact key is NULL), per key column; one pass."""
    keys = {"model_key": "model_id", "dealer_key": "dealer_id",
            "branch_key": "branch_id", "date_key": "date_id"}
    counts = landing.agg(*[F.count_if(F.col(code).isNull()).cast("long").alias(key)
                           for key, code in keys.items()])
    return counts.unpivot([], list(keys), "key_column", "null_rows")


FACT_ORPHAN_KEY_COUNTS_SQL = """
SELECT 'model_key' AS key_column, count(*) FILTER (WHERE model_id IS NULL) AS null_rows FROM sales_landing
UNION ALL SELECT 'dealer_key', count(*) FILTER (WHERE dealer_id IS NULL) FROM sales_landing
UNION ALL SELECT 'branch_key', count(*) FILTER (WHERE branch_id IS NULL) FROM sales_landing
UNION ALL SELECT 'date_key', count(*) FILTER (WHERE date_id IS NULL) FROM sales_landing
"""

SILVER_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}"
    for c in LANDING_COLUMNS + ["model_category", "rev_per_unit"]) + f" FROM ({SILVER_SQL})"

DEALER_NAME_MISSING_SQL = f"SELECT * FROM ({SILVER_SQL}) WHERE dealer_name IS NULL"

BRANCH_NAMED_AS_DEALER_SQL = f"SELECT * FROM ({SILVER_SQL}) WHERE branch_name = dealer_name"



def late_rows_by_dealer(landing: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows per dealer and load whose sale day lies before the load's period, with their revenue
    and the months that they restate. Combined per day first, so a busy dealer stays small."""
    periods = F.broadcast(batches.select("load_id", "period_start"))  # one row per month
    late = landing.withColumn("day", sale_day()).join(periods, "load_id").where("day < period_start")
    per_day = late.groupBy("dealer_id", "load_id", "day").agg(
        F.count(F.lit(1)).alias("late_rows"), F.sum("revenue").alias("late_revenue"))
    return per_day.groupBy("dealer_id", "load_id").agg(
        F.sum("late_rows").alias("late_rows"), F.sum("late_revenue").alias("late_revenue"),
        F.countDistinct(F.trunc("day", "month")).alias("restated_months"))


LATE_ROWS_BY_DEALER_SQL = f"""
SELECT dealer_id, load_id, count(*) AS late_rows, sum(revenue)::BIGINT AS late_revenue,
       count(DISTINCT date_trunc('month', day)) AS restated_months
FROM (SELECT *, {SALE_DAY_SQL} AS day FROM sales_landing) JOIN load_batches USING (load_id)
WHERE day < period_start GROUP BY 1, 2
"""
