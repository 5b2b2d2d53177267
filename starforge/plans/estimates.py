"""Cheap estimates for very large landings: distinct counts, quantiles, heavy hitters.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summary behind
``percentile_approx`` keep a fixed-size sketch per group and merge sketches map-side,
so memory per group does not grow with its rows and a hot dealer costs no more than a
cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import model_category, rev_per_unit, sale_month

#: Relative standard deviation of the distinct-count sketches. With the register count
#: it implies, estimates stay well inside 10% (per dealer) and 5% (per month).
MODELS_PER_DEALER_RSD = 0.02
DEALERS_PER_MONTH_RSD = 0.01
#: Rank accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def distinct_models_per_dealer(landing: DataFrame) -> DataFrame:
    """Estimated distinct model codes per dealer."""
    return (landing.where(F.col("dealer_id").isNotNull())
            .groupBy("dealer_id")
            .agg(F.approx_count_distinct("model_id", MODELS_PER_DEALER_RSD).cast("long")
                 .alias("models")))


def distinct_dealers_by_month(landing: DataFrame) -> DataFrame:
    """Estimated distinct active dealers per valid sale month."""
    return (landing.select(sale_month().alias("month"), "dealer_id")
            .where(F.col("month").isNotNull())
            .groupBy("month")
            .agg(F.approx_count_distinct("dealer_id", DEALERS_PER_MONTH_RSD).cast("long")
                 .alias("dealers")))


def rev_per_unit_quantiles(landing: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of revenue per unit within each category."""
    values = landing.select(model_category().alias("model_category"),
                            rev_per_unit().alias("v")).where(F.col("v").isNotNull())
    agg = values.groupBy("model_category").agg(
        F.count("v").alias("n"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return agg.select("model_category", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_models(landing: DataFrame, share: float = 0.01) -> DataFrame:
    """Models holding at least ``share`` of the rows that carry a model code.

    The rows per model, combined map-side, are shuffled once; both the list and the overall count,
    a single row, are read from them. The counts are exact, so the listed models and their row
    numbers are too.
    """
    models = landing.where(F.col("model_id").isNotNull()).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("est_rows"))
    total = models.agg(F.sum("est_rows")).scalar()
    return models.where(F.col("est_rows") >= F.lit(share) * total).select(
        "model_id", "est_rows")
