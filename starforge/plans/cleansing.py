"""Cleansed silver: tidy text, each delivery once, and corrections in place of what they correct.

Raw silver keeps every landed row. For figures that count revenue once, three steps follow each
other: text is trimmed and empty text becomes NULL; rows that landed more than once become one; and
of the deliveries of one sale, only those of the latest load stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.plans.silver import enrich
from starforge.sources import schemas
from starforge.sources.tables import TableStore

CLEANSED = "silver_cleansed"
REMOVED = "silver_removed"

TEXTS = ["model_id", "dealer_id", "dealer_name", "branch_id", "branch_name", "date_id"]
#: Deliveries that agree in these columns report one sale.
SALE = ["model_id", "dealer_id", "branch_id", "date_id", "units_sold"]


def tidy(landing: DataFrame) -> DataFrame:
    """Codes and names without surrounding spaces; empty ones are NULL. Case stays."""
    return landing.select(*[F.nullif(F.trim(c), F.lit("")).alias(c) if c in TEXTS else F.col(c)
                            for c in schemas.LANDING_COLUMNS])


def judge_deliveries(landing: DataFrame) -> DataFrame:
    """Each distinct tidied row with ``copies``, how often it landed, and ``is_latest``, whether no
    later load delivered the same sale.

    Whole rows are shuffled once, by sale: copies and the sale's latest load are both found there.
    """
    distinct = tidy(landing).repartition(*SALE).groupBy(*schemas.LANDING_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))
    latest_load = F.max("load_id").over(Window.partitionBy(*SALE))
    return distinct.select(*schemas.LANDING_COLUMNS, "copies", (F.col("load_id") == latest_load).alias("is_latest"))


def removed_rows(judged: DataFrame) -> DataFrame:
    """What cleansing takes out: the row, the ``reason`` and the number of ``copies`` taken out.

    A row that landed n times loses n - 1 copies as 'repeated'; if a later load delivered the sale
    again, the last copy goes too, as 'replaced'.
    """
    reasons = F.array(F.struct(F.lit("repeated").alias("reason"), (F.col("copies") - 1).alias("copies")),
                      F.struct(F.lit("replaced").alias("reason"),
                               F.when(F.col("is_latest"), 0).otherwise(1).cast("long").alias("copies")))
    return (judged.select(*schemas.LANDING_COLUMNS, F.explode(reasons).alias("out"))
            .select(*schemas.LANDING_COLUMNS, "out.reason", "out.copies").where("copies > 0"))


def store_cleansed(landing: DataFrame, store: TableStore) -> DataFrame:
    """Store cleansed silver and the removed rows; returns cleansed silver read back.

    The rows of the one and the copies of the other add up to the landing. Cleansing the result again
    changes nothing.
    """
    store.write(judge_deliveries(landing), "silver_judged")
    judged = store.read("silver_judged")
    store.write(removed_rows(judged), REMOVED)
    store.write(enrich(judged.where("is_latest")), CLEANSED)
    return store.read(CLEANSED).select(*schemas.SILVER_COLUMNS)


CLEANSED_SQL = f"""
WITH tidy AS (
  SELECT DISTINCT {", ".join(f"nullif(trim({c}, ' '), '') AS {c}" if c in TEXTS else c
                             for c in schemas.LANDING_COLUMNS)} FROM sales_landing)
SELECT *, split_part(model_id, '-', 1) AS model_category,
       CASE WHEN units_sold <> 0 THEN revenue::DOUBLE / units_sold END AS rev_per_unit
FROM tidy QUALIFY load_id = max(load_id) OVER (PARTITION BY {", ".join(SALE)})
"""
