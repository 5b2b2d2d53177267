"""The sales fact: measures plus the four surrogate keys.

Keys are resolved with one left join per dimension on the business code, so a sale
whose code is NULL (or unknown) keeps its row with a NULL key. No join is forced to
broadcast: the dimensions are read back from storage, Spark knows their size, and it
broadcasts them only below ``spark.sql.autoBroadcastJoinThreshold``; above that it
shuffles, and adaptive execution splits the partition of a hot dealer. Loads that follow
each other shuffle at any size, as each would broadcast the whole dimensions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import rev_per_unit
from starforge.plans.dimensions import DIM_BRANCH, DIM_DATE, DIM_DEALER, DIM_MODEL, DimensionSpec
from starforge.sources.schemas import SALE_CODES

#: Fact columns in stored order.
FACT_COLUMNS = ["revenue", "units_sold", "rev_per_unit",
                "branch_key", "dealer_key", "date_key", "model_key"]
#: Incremental (grain) fact columns: keys first.
GRAIN_FACT_COLUMNS = ["model_key", "dealer_key", "branch_key", "date_key",
                      "revenue", "units_sold", "rev_per_unit"]

_JOIN_ORDER = (DIM_MODEL, DIM_DEALER, DIM_DATE, DIM_BRANCH)


def resolve_keys(rows: DataFrame, dims: dict[str, DataFrame],
                 specs: tuple[DimensionSpec, ...] = _JOIN_ORDER, one_of_many: bool = False) -> DataFrame:
    """Attach the surrogate key of each code, NULL when a code has no member.

    ``one_of_many`` tells that the rows are one load in a series: no dimension is broadcast then.
    """
    out = rows
    for spec in specs:
        dim = dims[spec.table].select(spec.code, spec.key)
        out = out.join(dim.hint("shuffle_hash") if one_of_many else dim, spec.code, "left")
    return out


def fact_rows(rows: DataFrame, dims: dict[str, DataFrame], one_of_many: bool = False) -> DataFrame:
    """One fact row per sale row (repeats kept): three measures and four keys."""
    resolved = resolve_keys(rows.select(*SALE_CODES, "revenue", "units_sold"), dims, one_of_many=one_of_many)
    return resolved.select(
        "revenue", "units_sold", rev_per_unit().alias("rev_per_unit"),
        "branch_key", "dealer_key", "date_key", "model_key")


def grain_totals(rows: DataFrame, codes: list[str] = SALE_CODES) -> DataFrame:
    """Sums per distinct code combination (NULL matching NULL), ratio from the sums."""
    return (rows.groupBy(*codes)
            .agg(F.sum("revenue").alias("revenue"),
                 F.sum("units_sold").alias("units_sold"),
                 F.count(F.lit(1)).alias("sale_rows"))
            .withColumn("rev_per_unit", rev_per_unit()))


def grain_fact(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """A batch summed to the four-key grain, keyed with the given dimensions."""
    totals = grain_totals(rows)
    return resolve_keys(totals, dims).select(*GRAIN_FACT_COLUMNS)


def _dense_key_sql(code: str) -> str:
    return (f"(SELECT {code}, row_number() OVER (ORDER BY {code}) AS k "
            f"FROM (SELECT DISTINCT {code} FROM sales_landing WHERE {code} IS NOT NULL))")


# First-load fact in SQL (DuckDB): one row per landed sale, keys from dense numbering.
FACT_SALES_SQL = f"""
SELECT s.revenue, s.units_sold,
       CASE WHEN s.units_sold <> 0 THEN s.revenue::DOUBLE / s.units_sold END AS rev_per_unit,
       bk.k AS branch_key, dk.k AS dealer_key, tk.k AS date_key, mk.k AS model_key
FROM sales_landing s
LEFT JOIN {_dense_key_sql('model_id')} mk ON s.model_id = mk.model_id
LEFT JOIN {_dense_key_sql('dealer_id')} dk ON s.dealer_id = dk.dealer_id
LEFT JOIN {_dense_key_sql('branch_id')} bk ON s.branch_id = bk.branch_id
LEFT JOIN {_dense_key_sql('date_id')} tk ON s.date_id = tk.date_id
"""
