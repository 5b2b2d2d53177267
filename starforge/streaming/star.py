"""The whole star kept current from the landing stream.

Every micro-batch first merges its members into the four stored dimensions, then stores the totals
of its own sales per load and group of four keys, in a table named after the batch's number. A batch
that Spark repeats after a crash replaces that table, so no sale counts twice. Files may come in any
order and a load may be spread over many batches: what the star shows for a group is the sum over
all batches for the latest load that holds it.

So that readers never face a long list of small tables, every ``FOLD``-th batch also stores the sum
of everything so far, from which later readers start.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.columns import rev_per_unit
from starforge.plans.dimensions import DIM_BRANCH, DIM_DEALER, DIM_DATE, DIM_MODEL, DIMENSIONS
from starforge.plans.facts import resolve_keys
from starforge.plans.star import LOAD_TOTALS_SCHEMA, MEASURES, read_dimensions, store_codes
from starforge.session import side_by_side
from starforge.sources.schemas import FACT_KEYS, SALE_CODES
from starforge.sources.tables import TableStore
from starforge.streaming.landing import landing_stream, merge_named

BATCH_TOTALS = "stream_fact_totals"
FOLD = 64


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy("load_id", *FACT_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])


def _totals_so_far(store: TableStore, batches: list[int]) -> DataFrame:
    """Totals of the given batches: the newest folded sum, and the tables of the batches after it."""
    folded = max((batch for batch in batches if (batch + 1) % FOLD == 0), default=-1)
    names = [f"batch-{batch}" for batch in batches if batch > folded]
    if folded >= 0:
        names.append(f"up-to-{folded}")
    paths = [store.current_path(f"{BATCH_TOTALS}/{name}") for name in names]
    if not paths:
        return store.spark.createDataFrame([], LOAD_TOTALS_SCHEMA)
    return store.spark.read.schema(LOAD_TOTALS_SCHEMA).parquet(*paths)


def _finished(store: TableStore) -> list[int]:
    return [int(mark) for mark in store.marks(BATCH_TOTALS)]


def merge_batch(store: TableStore, batch: DataFrame, number: int) -> None:
    """Bring the stored star up to one micro-batch. Repeating it changes nothing."""
    batch = batch.persist()
    try:
        side_by_side([partial(merge_named, store, spec.table, batch, spec) if spec.rule == "latest"
                      else partial(store_codes, store, batch, spec) for spec in DIMENSIONS])
        totals = batch.groupBy("load_id", *SALE_CODES).agg(*[F.sum(m).alias(m) for m in MEASURES])
        store.write(resolve_keys(totals, read_dimensions(store)).select(*LOAD_TOTALS_SCHEMA.fieldNames()),
                    f"{BATCH_TOTALS}/batch-{number}")
    finally:
        batch.unpersist()
    if (number + 1) % FOLD == 0:
        earlier = [done for done in _finished(store) if done < number]
        own = store.read(f"{BATCH_TOTALS}/batch-{number}")
        store.write(_summed(_totals_so_far(store, earlier).unionByName(own)), f"{BATCH_TOTALS}/up-to-{number}")
    store.mark_applied(f"{BATCH_TOTALS}/{number:012d}")


def stream_star(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all landed files that the checkpoint doesn't know yet; returns the star's sales."""
    query = (landing_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, number: merge_batch(store, batch, number))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return star_sales(store)


def star_sales(store: TableStore) -> DataFrame:
    """The stored fact with the codes and names of its members, one row per group."""
    latest = _summed(_totals_so_far(store, _finished(store))).groupBy(*FACT_KEYS).agg(
        *[F.max_by(m, "load_id").alias(m) for m in MEASURES])
    dims = read_dimensions(store)
    for spec in (DIM_MODEL, DIM_DEALER, DIM_BRANCH, DIM_DATE):
        latest = latest.join(dims[spec.table], spec.key, "left")
    return latest.select("model_id", "model_category", "dealer_id", "dealer_name", "branch_id", "branch_name",
                         "date_id", *MEASURES, rev_per_unit().alias("rev_per_unit"))


def _latest_name_sql(code: str, name: str) -> str:
    return (f"(SELECT {code}, {name} FROM sales_landing WHERE {code} IS NOT NULL QUALIFY row_number() OVER "
            f"(PARTITION BY {code} ORDER BY ingested_at DESC, {name} DESC NULLS LAST) = 1)")


STAR_SALES_SQL = f"""
SELECT g.model_id, split_part(g.model_id, '-', 1) AS model_category, g.dealer_id, d.dealer_name, g.branch_id,
       b.branch_name, g.date_id, g.revenue, g.units_sold,
       CASE WHEN g.units_sold <> 0 THEN g.revenue::DOUBLE / g.units_sold END AS rev_per_unit
FROM (SELECT * FROM (SELECT load_id, model_id, dealer_id, branch_id, date_id, sum(revenue)::BIGINT AS revenue,
                           sum(units_sold)::BIGINT AS units_sold FROM sales_landing GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY model_id, dealer_id, branch_id, date_id ORDER BY load_id DESC) = 1) g
LEFT JOIN {_latest_name_sql("dealer_id", "dealer_name")} d ON g.dealer_id = d.dealer_id
LEFT JOIN {_latest_name_sql("branch_id", "branch_name")} b ON g.branch_id = b.branch_id
"""
