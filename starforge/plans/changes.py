"""What each load changed in the fact, and the reports as they stood after each load.

Both follow from the totals that every load stored: a group's measures before a load are those of
the latest earlier load that holds it. Each group has at most one row per load, so a window over
a group never grows with the sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.columns import sale_month
from starforge.plans.dimensions import DIM_BRANCH, DIM_DATE, DIM_DEALER, DIM_MODEL
from starforge.plans.reports import SALE_MONTH_SQL
from starforge.plans.star import applied_loads, load_totals, mark_loads, part_name, read_dimensions, stored_parts
from starforge.sources.schemas import FACT_KEYS, SALE_CODES
from starforge.sources.tables import TableStore

CHANGES = "fact_changes"
CHANGE_SCHEMA = T.StructType(
    [T.StructField("load_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in [*SALE_CODES, "change"]]
    + [T.StructField(c, T.LongType()) for c in ("revenue_before", "revenue_after", "units_before", "units_after")])


def _with_before(totals: DataFrame) -> DataFrame:
    """Totals per load and group, with ``before``: the group's totals until then, NULL if it is new."""
    by_load = Window.partitionBy(*FACT_KEYS).orderBy("load_id")
    return totals.withColumn("before", F.lag(F.struct("revenue", "units_sold")).over(by_load))


def store_changes(store: TableStore) -> None:
    """Store what each load of the star inserted or altered, for the loads not covered yet."""
    covered = applied_loads(store, CHANGES)
    loads = sorted(load for load in applied_loads(store) if load not in covered)
    if not loads:
        return
    changed = (_with_before(load_totals(store)).where(F.col("load_id").isin(loads))
               .where(~F.col("before").eqNullSafe(F.struct("revenue", "units_sold"))))
    for spec in (DIM_MODEL, DIM_DEALER, DIM_BRANCH, DIM_DATE):
        dimension = read_dimensions(store, (spec,))[spec.table]
        changed = changed.join(dimension.select(spec.key, spec.code), spec.key, "left")
    part = part_name(loads)
    store.write(changed.select(
        "load_id", *SALE_CODES, F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"),
        F.col("before.revenue").alias("revenue_before"), F.col("revenue").alias("revenue_after"),
        F.col("before.units_sold").alias("units_before"), F.col("units_sold").alias("units_after")),
        f"{CHANGES}/{part}")
    mark_loads(store, CHANGES, "applied", loads, part)


def changes_after(store: TableStore, load: int = 0) -> DataFrame:
    """The changes of all loads after the given one. Applied in load order, they give the fact."""
    later = {number: part for number, part in applied_loads(store, CHANGES).items() if number > load}
    return stored_parts(store, CHANGES, later, CHANGE_SCHEMA)


def reports_after_each_load(store: TableStore) -> DataFrame:
    """Monthly revenue as the star reported it after each load, beside all that had landed by then.

    A load moves a month's report by the difference that it makes to its groups, so the report after
    a load is a running sum over months and loads.
    """
    dates = read_dimensions(store, (DIM_DATE,))[DIM_DATE.table]
    dated = _with_before(load_totals(store)).join(dates, "date_key", "left").withColumn("month", sale_month())

    def step(after: Column, before: Column) -> list[Column]:
        """Change of the sum, and of the number of groups that have a value."""
        return [F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0)),
                after.isNotNull().cast("long") - before.isNotNull().cast("long")]

    nothing = F.lit(None).cast("long")
    measures = {"reported_revenue": step(F.col("revenue"), F.col("before.revenue")),
                "reported_units": step(F.col("units_sold"), F.col("before.units_sold")),
                "landed_revenue": step(F.col("revenue"), nothing)}
    steps = dated.groupBy("load_id", "month").agg(*[
        F.sum(part).alias(f"{name}_{k}") for name, parts in measures.items() for k, part in enumerate(parts)])
    # One row per month and load from here on.
    loads = F.array(*[F.lit(load).cast("long") for load in sorted(applied_loads(store))])
    months = steps.groupBy("month").agg(F.min("load_id").alias("first"))
    every = months.select("month", F.explode(F.filter(loads, lambda load: load >= F.col("first"))).alias("load_id"))
    found = steps.withColumnRenamed("month", "own").withColumnRenamed("load_id", "own_load")
    joined = every.join(found, F.col("month").eqNullSafe(F.col("own")) & (F.col("load_id") == F.col("own_load")), "left")
    so_far = Window.partitionBy("month").orderBy("load_id").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select("load_id", "month", *[
        F.when(F.sum(f"{name}_1").over(so_far) > 0, F.sum(f"{name}_0").over(so_far)).alias(name) for name in measures])


_GROUPS_SQL = f"""
SELECT load_id, {", ".join(SALE_CODES)}, sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM sales_landing GROUP BY ALL
"""

CHANGES_SQL = f"""
WITH steps AS (
  SELECT *, row_number() OVER w AS n, lag(revenue) OVER w AS revenue_before, lag(units_sold) OVER w AS units_before
  FROM ({_GROUPS_SQL}) WINDOW w AS (PARTITION BY {", ".join(SALE_CODES)} ORDER BY load_id))
SELECT load_id, {", ".join(SALE_CODES)}, CASE WHEN n = 1 THEN 'insert' ELSE 'update' END AS change,
       revenue_before, revenue AS revenue_after, units_before, units_sold AS units_after
FROM steps WHERE n = 1 OR revenue IS DISTINCT FROM revenue_before OR units_sold IS DISTINCT FROM units_before
"""

REPORTS_AFTER_EACH_LOAD_SQL = f"""
WITH groups AS (SELECT *, {SALE_MONTH_SQL} AS month FROM ({_GROUPS_SQL})),
loads AS (SELECT DISTINCT load_id AS l FROM sales_landing),
held AS (SELECT l, g.* FROM loads JOIN groups g ON g.load_id <= l),
latest AS (SELECT * FROM held QUALIFY row_number() OVER (PARTITION BY l, {", ".join(SALE_CODES)} ORDER BY load_id DESC) = 1),
landed AS (SELECT l, month, sum(revenue)::BIGINT AS landed_revenue FROM held GROUP BY 1, 2)
SELECT n.l AS load_id, n.month, sum(revenue)::BIGINT AS reported_revenue, sum(units_sold)::BIGINT AS reported_units,
       any_value(landed_revenue) AS landed_revenue
FROM latest n JOIN landed d ON n.l = d.l AND n.month IS NOT DISTINCT FROM d.month GROUP BY 1, 2
"""
