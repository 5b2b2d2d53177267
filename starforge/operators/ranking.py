"""Top-k per group.

``row_number() <= k`` over a window partitioned by the group is planned by Spark with
a partial per-partition group limit before the shuffle, so each group ships at most k
rows per input partition instead of all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_by: list[str], order_by: list[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order_by`` (which must break ties)."""
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked.where(F.col(rank_name) <= k)


def top_k(df: DataFrame, order_by: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows in ``order_by`` order with their rank 1..k.

    ``orderBy().limit()`` keeps k rows per partition before anything meets in one
    place; only those k rows are ranked in a single task.
    """
    head = df.orderBy(*order_by).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)))
