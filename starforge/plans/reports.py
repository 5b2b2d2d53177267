"""Gold reports over the landed sales.

Every report is one or two aggregations with built-in functions; Spark combines them
map-side, so a dealer holding a third of the rows costs one partial row per input
partition. The SQL constants state each report's result in plain SQL over a table
named ``sales_landing``; the tests run them on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.columns import (latest_value, model_category, rev_per_unit,
                                         sale_day, sale_month, unit_ratio)
from starforge.operators.ranking import top_k, top_k_per_group
from starforge.plans.dimensions import DIMENSIONS, first_load_dimensions
from starforge.plans.facts import grain_totals, resolve_keys

# SQL building blocks (DuckDB dialect) shared by the statements below.
CATEGORY_SQL = "split_part(model_id, '-', 1)"
SALE_DAY_SQL = ("CASE WHEN regexp_full_match(date_id, 'DT[0-9]{8}') "
                "AND substr(date_id, 3, 4) <> '0000' "
                "THEN CAST(try_strptime(substr(date_id, 3, 8), '%Y%m%d') AS DATE) END")
SALE_MONTH_SQL = f"strftime({SALE_DAY_SQL}, '%Y-%m')"


def _totals(df: DataFrame, by: list) -> DataFrame:
    return (df.groupBy(*by)
            .agg(F.sum("revenue").alias("revenue"),
                 F.sum("units_sold").alias("units_sold"),
                 F.count(F.lit(1)).alias("sale_rows"))
            .withColumn("rev_per_unit", rev_per_unit()))


def revenue_by_category(landing: DataFrame) -> DataFrame:
    """Revenue, units, rows and revenue per unit (from the sums) per model category."""
    return _totals(landing.withColumn("model_category", model_category()),
                   ["model_category"])


REVENUE_BY_CATEGORY_SQL = f"""
SELECT {CATEGORY_SQL} AS model_category, sum(revenue)::BIGINT AS revenue,
       sum(units_sold)::BIGINT AS units_sold, count(*) AS sale_rows,
       CASE WHEN sum(units_sold) <> 0 THEN sum(revenue)::DOUBLE / sum(units_sold) END AS rev_per_unit
FROM sales_landing GROUP BY 1
"""


def _revenue_by_member(landing: DataFrame, code: str, name: str) -> DataFrame:
    agg = (landing.groupBy(code)
           .agg(latest_value(name, "ingested_at").alias("_latest"),
                F.sum("revenue").alias("revenue"),
                F.sum("units_sold").alias("units_sold"),
                F.count(F.lit(1)).alias("sale_rows")))
    return agg.select(code, F.when(F.col(code).isNotNull(), F.col("_latest")).alias(name),
                      "revenue", "units_sold", "sale_rows", rev_per_unit().alias("rev_per_unit"))


def revenue_by_dealer(landing: DataFrame) -> DataFrame:
    """Totals per dealer code, labelled with the dealer's most recently landed name."""
    return _revenue_by_member(landing, "dealer_id", "dealer_name")


def revenue_by_branch(landing: DataFrame) -> DataFrame:
    """Totals per branch code, labelled with the branch's most recently landed name."""
    return _revenue_by_member(landing, "branch_id", "branch_name")


def _revenue_by_member_sql(code: str, name: str) -> str:
    return f"""
WITH named AS (
  SELECT {code}, {name} AS latest FROM (
    SELECT {code}, {name}, row_number() OVER (
      PARTITION BY {code} ORDER BY ingested_at DESC, {name} DESC NULLS LAST) AS rn
    FROM sales_landing WHERE {code} IS NOT NULL) WHERE rn = 1)
SELECT s.{code}, n.latest AS {name}, sum(revenue)::BIGINT AS revenue,
       sum(units_sold)::BIGINT AS units_sold, count(*) AS sale_rows,
       CASE WHEN sum(units_sold) <> 0 THEN sum(revenue)::DOUBLE / sum(units_sold) END AS rev_per_unit
FROM sales_landing s LEFT JOIN named n ON s.{code} = n.{code}
GROUP BY s.{code}, n.latest
"""


REVENUE_BY_DEALER_SQL = _revenue_by_member_sql("dealer_id", "dealer_name")
REVENUE_BY_BRANCH_SQL = _revenue_by_member_sql("branch_id", "branch_name")


def monthly_category_revenue(landing: DataFrame) -> DataFrame:
    """Totals per sale month and model category; NULL month or category are groups."""
    return _totals(landing.select(sale_month().alias("month"),
                                  model_category().alias("model_category"),
                                  "revenue", "units_sold"),
                   ["month", "model_category"])


MONTHLY_CATEGORY_REVENUE_SQL = f"""
SELECT {SALE_MONTH_SQL} AS month, {CATEGORY_SQL} AS model_category,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       count(*) AS sale_rows,
       CASE WHEN sum(units_sold) <> 0 THEN sum(revenue)::DOUBLE / sum(units_sold) END AS rev_per_unit
FROM sales_landing GROUP BY 1, 2
"""


def top_dealers_by_month(landing: DataFrame, k: int = 10) -> DataFrame:
    """The k dealers with the highest revenue per sale month (ties by dealer code)."""
    monthly = (landing.select(sale_month().alias("month"), "dealer_id", "revenue")
               .where(F.col("month").isNotNull() & F.col("dealer_id").isNotNull()
                      & F.col("revenue").isNotNull())
               .groupBy("month", "dealer_id").agg(F.sum("revenue").alias("revenue")))
    ranked = top_k_per_group(monthly, ["month"],
                             [F.col("revenue").desc(), F.col("dealer_id").asc()], k)
    return ranked.select("month", "rank", "dealer_id", "revenue")


TOP_DEALERS_BY_MONTH_SQL = f"""
SELECT month, rank, dealer_id, revenue FROM (
  SELECT month, dealer_id, revenue,
         row_number() OVER (PARTITION BY month ORDER BY revenue DESC, dealer_id) AS rank
  FROM (SELECT {SALE_MONTH_SQL} AS month, dealer_id, sum(revenue)::BIGINT AS revenue
        FROM sales_landing
        WHERE dealer_id IS NOT NULL AND revenue IS NOT NULL AND {SALE_MONTH_SQL} IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 10
"""


def dealer_month_over_month(landing: DataFrame) -> DataFrame:
    """Each dealer's monthly revenue against the calendar month before.

    The previous row of a dealer counts only if it is the calendar month before, so a month
    without sales is never mistaken for the previous one. A dealer has one row per month.
    """
    monthly = (landing.select("dealer_id", sale_day().alias("day"), "revenue")
               .where(F.col("dealer_id").isNotNull() & F.col("day").isNotNull())
               .groupBy("dealer_id", F.trunc("day", "month").alias("month_start"))
               .agg(F.sum("revenue").alias("revenue")))
    by_month = Window.partitionBy("dealer_id").orderBy("month_start")
    follows = F.lag("month_start").over(by_month) == F.add_months("month_start", -1)
    joined = monthly.withColumn("prev_revenue", F.when(follows, F.lag("revenue").over(by_month)))
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")).cast("double")
                    / F.col("prev_revenue").cast("double"))
    return joined.select("dealer_id", F.date_format("month_start", "yyyy-MM").alias("month"),
                         "revenue", "prev_revenue", growth.alias("growth"))


DEALER_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (
  SELECT dealer_id, date_trunc('month', {SALE_DAY_SQL}) AS ms, sum(revenue)::BIGINT AS revenue
  FROM sales_landing WHERE dealer_id IS NOT NULL AND {SALE_DAY_SQL} IS NOT NULL
  GROUP BY 1, 2)
SELECT a.dealer_id, strftime(a.ms, '%Y-%m') AS month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue)::DOUBLE / b.revenue END AS growth
FROM m a LEFT JOIN m b ON a.dealer_id = b.dealer_id AND b.ms = a.ms - INTERVAL 1 MONTH
"""


def dealer_running_revenue(landing: DataFrame) -> DataFrame:
    """Each dealer's revenue per valid sale day and the running total to that day.

    The window is partitioned by dealer over its daily totals, so a task holds at
    most one dealer's days, never its raw rows.
    """
    daily = (landing.where(F.col("dealer_id").isNotNull() & sale_day().isNotNull())
             .groupBy("dealer_id", "date_id")
             .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("day_revenue")))
    upto = Window.partitionBy("dealer_id").orderBy("date_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_revenue", F.sum("day_revenue").over(upto).cast("long"))


DEALER_RUNNING_REVENUE_SQL = f"""
SELECT dealer_id, date_id, day_revenue,
       sum(day_revenue) OVER (PARTITION BY dealer_id ORDER BY date_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_revenue
FROM (SELECT dealer_id, date_id, coalesce(sum(revenue), 0)::BIGINT AS day_revenue
      FROM sales_landing WHERE dealer_id IS NOT NULL AND {SALE_DAY_SQL} IS NOT NULL
      GROUP BY 1, 2)
"""


def revenue_rollup_category_dealer(landing: DataFrame) -> DataFrame:
    """Revenue per (category, dealer), per category, and in total, in one aggregation.

    ``level`` tells the rows apart (0 detail, 1 category subtotal, 2 grand total), so a
    NULL category or dealer that is a real value is never confused with a subtotal.
    """
    agg = (landing.withColumn("model_category", model_category())
           .rollup("model_category", "dealer_id")
           .agg(F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold"),
                F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
             .cast("int"))
    return agg.select(level.alias("level"), "model_category", "dealer_id", "revenue",
                      "units_sold")


REVENUE_ROLLUP_CATEGORY_DEALER_SQL = f"""
SELECT CAST(CASE grouping(model_category, dealer_id) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       model_category, dealer_id, sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM (SELECT {CATEGORY_SQL} AS model_category, dealer_id, revenue, units_sold FROM sales_landing)
GROUP BY ROLLUP (model_category, dealer_id)
"""


def category_share_by_branch(landing: DataFrame) -> DataFrame:
    """Each model category's share of a branch's revenue."""
    per = (landing.withColumn("model_category", model_category())
           .groupBy("branch_id", "model_category").agg(F.sum("revenue").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("branch_id"))
    return per.withColumn("share", unit_ratio(F.col("revenue"), total))


CATEGORY_SHARE_BY_BRANCH_SQL = f"""
SELECT branch_id, model_category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY branch_id) <> 0
            THEN revenue::DOUBLE / sum(revenue) OVER (PARTITION BY branch_id) END AS share
FROM (SELECT branch_id, {CATEGORY_SQL} AS model_category, sum(revenue)::BIGINT AS revenue
      FROM sales_landing GROUP BY 1, 2)
"""


def top_models_by_category(landing: DataFrame, k: int = 5) -> DataFrame:
    """The k models with the most units per category (ties by model code)."""
    per = (landing.where(F.col("model_id").isNotNull() & F.col("units_sold").isNotNull())
           .groupBy(model_category().alias("model_category"), "model_id")
           .agg(F.sum("units_sold").alias("units")))
    ranked = top_k_per_group(per, ["model_category"],
                             [F.col("units").desc(), F.col("model_id").asc()], k)
    return ranked.select("model_category", "rank", "model_id", "units")


TOP_MODELS_BY_CATEGORY_SQL = f"""
SELECT model_category, rank, model_id, units FROM (
  SELECT model_category, model_id, units,
         row_number() OVER (PARTITION BY model_category ORDER BY units DESC, model_id) AS rank
  FROM (SELECT {CATEGORY_SQL} AS model_category, model_id, sum(units_sold)::BIGINT AS units
        FROM sales_landing WHERE model_id IS NOT NULL AND units_sold IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""


def model_category_catalog(landing: DataFrame) -> DataFrame:
    """Model categories with their number of distinct models and of sale rows."""
    return (landing.where(F.col("model_id").isNotNull())
            .groupBy(model_category().alias("model_category"))
            .agg(F.countDistinct("model_id").alias("models"),
                 F.count(F.lit(1)).alias("sale_rows")))


MODEL_CATEGORY_CATALOG_SQL = f"""
SELECT {CATEGORY_SQL} AS model_category, count(DISTINCT model_id) AS models, count(*) AS sale_rows
FROM sales_landing WHERE model_id IS NOT NULL GROUP BY 1
"""


def dealer_activity_span(landing: DataFrame) -> DataFrame:
    """Each dealer's first and last valid sale day, active days and rows."""
    return (landing.where(F.col("dealer_id").isNotNull())
            .withColumn("day", sale_day())
            .groupBy("dealer_id")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.countDistinct("day").alias("active_days"),
                 F.count(F.lit(1)).alias("sale_rows")))


DEALER_ACTIVITY_SPAN_SQL = f"""
SELECT dealer_id, min(d) AS first_day, max(d) AS last_day, count(DISTINCT d) AS active_days,
       count(*) AS sale_rows
FROM (SELECT dealer_id, {SALE_DAY_SQL} AS d FROM sales_landing WHERE dealer_id IS NOT NULL)
GROUP BY 1
"""


def dealer_skew_report(landing: DataFrame, k: int = 20) -> DataFrame:
    """The k dealers with the most rows and their share of all rows.

    Only the dealer codes are read; the overall count needs no column, just the row numbers that
    Parquet files state.
    """
    counts = landing.where(F.col("dealer_id").isNotNull()).groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("sale_rows"))
    ranked = top_k(counts, [F.col("sale_rows").desc(), F.col("dealer_id").asc()], k)
    total = landing.agg(F.count(F.lit(1))).scalar()
    return ranked.select(F.col("rank").cast("int").alias("rank"), "dealer_id", "sale_rows",
                         (F.col("sale_rows") / total).cast("double").alias("share"))


DEALER_SKEW_REPORT_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, dealer_id, sale_rows,
       sale_rows::DOUBLE / (SELECT count(*) FROM sales_landing) AS share
FROM (SELECT dealer_id, count(*) AS sale_rows,
             row_number() OVER (ORDER BY count(*) DESC, dealer_id) AS rank
      FROM sales_landing WHERE dealer_id IS NOT NULL GROUP BY 1)
WHERE rank <= 20
"""


def fact_sales_grain(landing: DataFrame) -> DataFrame:
    """Sales summed to the four-code grain (NULL matching NULL), ratio from the sums."""
    return grain_totals(landing).select(
        "model_id", "dealer_id", "branch_id", "date_id", "revenue", "units_sold",
        "sale_rows", "rev_per_unit")


FACT_SALES_GRAIN_SQL = """
SELECT model_id, dealer_id, branch_id, date_id, sum(revenue)::BIGINT AS revenue,
       sum(units_sold)::BIGINT AS units_sold, count(*) AS sale_rows,
       CASE WHEN sum(units_sold) <> 0 THEN sum(revenue)::DOUBLE / sum(units_sold) END AS rev_per_unit
FROM sales_landing GROUP BY 1, 2, 3, 4
"""


def date_calendar(landing: DataFrame) -> DataFrame:
    """Each observed date code described as a calendar day (NULLs when not a valid day)."""
    codes = landing.where(F.col("date_id").isNotNull()).select("date_id").distinct()
    day = sale_day()
    return codes.select(
        "date_id", day.alias("sale_date"), F.year(day).alias("year"),
        F.month(day).alias("month"), F.dayofmonth(day).alias("day"),
        F.quarter(day).alias("quarter"), (F.weekday(day) + 1).alias("iso_weekday"))


DIM_DATE_CALENDAR_SQL = f"""
SELECT date_id, d AS sale_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(isodow(d) AS INTEGER) AS iso_weekday
FROM (SELECT DISTINCT date_id, {SALE_DAY_SQL} AS d FROM sales_landing WHERE date_id IS NOT NULL)
"""


def denormalized_sales(landing: DataFrame) -> DataFrame:
    """The first-load fact joined back to its dimensions: one wide row per sale.

    Names come from the dimensions (the latest landed name of each code), not from
    the sale row itself. Each dimension is joined once, bringing its key and name.
    """
    dims = first_load_dimensions(landing)
    wide = landing.select("model_id", "dealer_id", "branch_id", "date_id", "revenue",
                          "units_sold")
    for spec in DIMENSIONS:
        cols = [spec.code, spec.key] + ([spec.attribute] if spec.rule == "latest" else [])
        wide = wide.join(dims[spec.table].select(*cols), spec.code, "left")
    return wide.select(
        "model_id", model_category().alias("model_category"), "dealer_id", "dealer_name",
        "branch_id", "branch_name", "date_id", "revenue", "units_sold",
        rev_per_unit().alias("rev_per_unit"), "model_key", "dealer_key", "branch_key",
        "date_key")


def _dense_key_sql(code: str) -> str:
    return (f"(SELECT {code}, row_number() OVER (ORDER BY {code}) AS k "
            f"FROM (SELECT DISTINCT {code} FROM sales_landing WHERE {code} IS NOT NULL))")


def _latest_name_sql(code: str, name: str) -> str:
    return (f"(SELECT {code}, {name} FROM (SELECT {code}, {name}, row_number() OVER ("
            f"PARTITION BY {code} ORDER BY ingested_at DESC, {name} DESC NULLS LAST) AS rn "
            f"FROM sales_landing WHERE {code} IS NOT NULL) WHERE rn = 1)")


DENORMALIZED_SALES_SQL = f"""
SELECT s.model_id, split_part(s.model_id, '-', 1) AS model_category, s.dealer_id, dn.dealer_name,
       s.branch_id, bn.branch_name, s.date_id, s.revenue, s.units_sold,
       CASE WHEN s.units_sold <> 0 THEN s.revenue::DOUBLE / s.units_sold END AS rev_per_unit,
       mk.k AS model_key, dk.k AS dealer_key, bk.k AS branch_key, tk.k AS date_key
FROM sales_landing s
LEFT JOIN {_dense_key_sql('model_id')} mk ON s.model_id = mk.model_id
LEFT JOIN {_dense_key_sql('dealer_id')} dk ON s.dealer_id = dk.dealer_id
LEFT JOIN {_dense_key_sql('branch_id')} bk ON s.branch_id = bk.branch_id
LEFT JOIN {_dense_key_sql('date_id')} tk ON s.date_id = tk.date_id
LEFT JOIN {_latest_name_sql('dealer_id', 'dealer_name')} dn ON s.dealer_id = dn.dealer_id
LEFT JOIN {_latest_name_sql('branch_id', 'branch_name')} bn ON s.branch_id = bn.branch_id
"""


def category_from_star(fact: DataFrame, dim_model: DataFrame) -> DataFrame:
    """Revenue by model category over the grain fact, as a reporting tool reads the star:
    the fact joined to the model dimension on its key (NULL key: NULL category)."""
    joined = fact.join(dim_model.select("model_key", "model_category"), "model_key", "left")
    return (joined.groupBy("model_category")
            .agg(F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold"),
                 F.count(F.lit(1)).alias("groups"))
            .withColumn("rev_per_unit", rev_per_unit()))


def gold_summary(fact: DataFrame, dims: dict[str, DataFrame], by: list[str]) -> DataFrame:
    """Revenue and units of a row-level fact by dimension attributes.

    Each dimension holding one of ``by`` is joined on its key; the ratio is recomputed
    from the sums.
    """
    out = fact
    for spec in DIMENSIONS:
        wanted = [c for c in by if c in (spec.code, spec.attribute)]
        if wanted:
            out = out.join(dims[spec.table].select(spec.key, *wanted), spec.key, "left")
    return (out.groupBy(*by)
            .agg(F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold"),
                 F.count(F.lit(1)).alias("sale_rows"))
            .withColumn("rev_per_unit", rev_per_unit()))

MODEL_PREFIX_SQL = f"SELECT model_id, {CATEGORY_SQL} AS model_category FROM sales_landing"

UNIT_RATIO_SQL = """
SELECT revenue, units_sold, CASE WHEN units_sold <> 0 THEN revenue::DOUBLE / units_sold END AS rev_per_unit
FROM sales_landing
"""

DISTINCT_DEALER_PAIRS_SQL = "SELECT DISTINCT dealer_id, dealer_name FROM sales_landing"
