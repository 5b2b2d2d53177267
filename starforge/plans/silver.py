"""Bronze to silver: enrich every landed sale, check it, store it.

Silver keeps every landed row (repeats included) and adds two columns: the model
category (text of the model code before its first '-') and revenue per unit. The
data checks only report; they never remove rows, so silver always reconciles with the
landing row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import model_category, rev_per_unit
from starforge.operators.quality import filter_equal_columns, filter_null, null_profile
from starforge.sources import schemas
from starforge.sources.tables import TableStore, sink_parquet

#: Columns a sale needs to enter the star.
REQUIRED_FOR_STAR = ["model_id", "dealer_id", "branch_id", "date_id", "revenue"]


def enrich(landing: DataFrame) -> DataFrame:
    """Landing rows plus model_category and rev_per_unit; no row removed."""
    return landing.select(
        *schemas.LANDING_COLUMNS,
        model_category("model_id").alias("model_category"),
        rev_per_unit("revenue", "units_sold").alias("rev_per_unit"),
    )


def silver_checks(silver: DataFrame) -> dict[str, DataFrame]:
    """The three data checks on silver, each as a DataFrame to inspect or store."""
    return {
        "null_profile": null_profile(silver),
        "dealer_name_missing": filter_null(silver, "dealer_name"),
        "branch_named_as_dealer": filter_equal_columns(silver, "branch_name", "dealer_name"),
    }


def write_silver(landing: DataFrame, path: str) -> DataFrame:
    """Replace the silver folder with the enriched landing and return it read back."""
    silver = enrich(landing)
    sink_parquet(silver, path)
    return silver.sparkSession.read.schema(schemas.SILVER).parquet(path)


def write_silver_partitioned(landing: DataFrame, path: str,
                             replace_only_present: bool = True) -> None:
    """Write silver partitioned by load, so a load can be read or replaced alone.

    With ``replace_only_present`` only the loads present in ``landing`` are rewritten
    (dynamic partition overwrite); other stored loads stay untouched.

    Rows are brought together by load in parts of bounded size first, so that no task has to sort
    a whole input file by load, and a load has few files.
    """
    sink_parquet(enrich(landing).hint("rebalance", "load_id"), path, partition_by=["load_id"],
                 dynamic=replace_only_present)


def partition_summary(spark, path: str) -> DataFrame:
    """Rows and revenue per stored load partition, read back from the folder."""
    stored = spark.read.schema(schemas.SILVER).parquet(path)
    return stored.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("revenue").alias("revenue"))


def missing_required(columns: list[str] = REQUIRED_FOR_STAR):
    """Array of the names of required columns that are NULL on a row."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull())


def split_valid(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows fit for the star, and the quarantine with the list of failed columns.

    '' and values with spaces count as present; only NULL fails.
    """
    flagged = silver.withColumn("missing_columns", missing_required())
    valid = flagged.where(F.size("missing_columns") == 0).drop("missing_columns")
    quarantine = flagged.where(F.size("missing_columns") > 0)
    return valid, quarantine


def store_validated(silver: DataFrame, store: TableStore) -> DataFrame:
    """Store valid rows and the quarantine; return the stored valid rows."""
    valid, quarantine = split_valid(silver)
    store.write(quarantine, "silver_quarantine")
    store.write(valid, "silver_valid")
    return store.read("silver_valid")


# Silver in SQL (DuckDB): the landing plus the two derived columns.
SILVER_SQL = """
SELECT *, split_part(model_id, '-', 1) AS model_category,
       CASE WHEN units_sold <> 0 THEN revenue::DOUBLE / units_sold END AS rev_per_unit
FROM sales_landing
"""

SILVER_VALID_SQL = f"""
SELECT * FROM ({SILVER_SQL})
WHERE model_id IS NOT NULL AND dealer_id IS NOT NULL AND branch_id IS NOT NULL
  AND date_id IS NOT NULL AND revenue IS NOT NULL
"""

PARTITION_SUMMARY_SQL = """
SELECT load_id, count(*) AS row_count, sum(revenue)::BIGINT AS revenue FROM sales_landing GROUP BY 1
"""
