"""Continuous processing of landed files with Structured Streaming.

Each query reads the landing folder as a file stream with the declared schema, keeps
its progress in a checkpoint folder, and writes to an exactly-once sink: the file
sink (its commit log ignores a replayed batch) or an idempotent upsert of a stored
table from ``foreachBatch`` (replaying a batch writes the same rows again). A restart
resumes from the checkpoint with no row lost or counted twice.

Streaming aggregations keep one state row per group in the state store; the upserts
replace a group's stored totals with the state's totals, so a replay cannot add twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.keys import assign_keys
from starforge.operators.merge import upsert_composite
from starforge.plans.dimensions import DIM_DEALER, DimensionSpec
from starforge.plans.silver import enrich
from starforge.sources import schemas
from starforge.sources.tables import TableStore

STREAM_KEYS = ["model_id", "dealer_id", "branch_id", "date_id"]


def landing_stream(spark: SparkSession, source: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet files (a folder or a glob) as a stream, with the declared schema."""
    reader = spark.readStream.schema(schemas.SALES_LANDING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_silver(spark: SparkSession, source: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Enrich each newly landed file and append it to the silver folder."""
    silver = enrich(landing_stream(spark, source, max_files_per_trigger))
    _run(silver.writeStream.format("parquet").outputMode("append").option("path", out),
         checkpoint)
    return spark.read.schema(schemas.SILVER).parquet(out)


def row_fingerprint(columns: list[str]):
    """A 256-bit digest of a whole row, NULL-safe and unambiguous.

    Each value is written as its text length, ':' and the text (NULL as '-'), so no two
    different rows share the digest input. Deduplicating on the digest keeps 32 bytes
    of state per distinct row instead of the row itself.
    """
    parts = []
    for c in columns:
        text = F.col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text),
                                F.lit("-")))
    return F.sha2(F.concat_ws("|", *parts), 256)


def stream_dedup_landing(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct landed row once, whatever order the files arrive in.

    No watermark is used: a copy of a file may land long after the original, so the
    state must remember every row seen. On a large landing configure the RocksDB state
    store provider, which keeps that state on local disk instead of the heap.
    """
    rows = landing_stream(spark, source, max_files_per_trigger)
    keyed = rows.withColumn("_row", row_fingerprint(schemas.LANDING_COLUMNS))
    distinct = keyed.dropDuplicates(["_row"]).drop("_row")
    _run(distinct.writeStream.format("parquet").outputMode("append").option("path", out),
         checkpoint)
    return spark.read.schema(schemas.SALES_LANDING).parquet(out)


def named_schema(spec: DimensionSpec) -> T.StructType:
    """A dimension as a stream keeps it: with the landing time of each name."""
    return T.StructType([*spec.schema.fields, T.StructField("name_landed_at", T.TimestampNTZType())])


def merge_named(store: TableStore, table: str, batch: DataFrame, spec: DimensionSpec) -> None:
    """Upsert one micro-batch into a stored dimension (type 1).

    The stored name changes only when the batch holds a more recently landed row
    (ties to the greater name), so a late file never overrides a newer name. New
    members get keys after the largest stored key. Replaying a batch changes nothing.
    """
    stored = store.read_or_empty(table, named_schema(spec))
    names = (batch.where(F.col(spec.code).isNotNull()).groupBy(spec.code, spec.attribute)
             .agg(F.max("ingested_at").alias("at")))
    cands = names.groupBy(spec.code).agg(F.max(F.struct("at", F.col(spec.attribute).alias("name"))).alias("_c"))
    joined = stored.join(cands, spec.code, "full")
    old = F.struct(F.col("name_landed_at").alias("at"), F.col(spec.attribute).alias("name"))
    best = (F.when(F.col("_c").isNull(), old)
            .when(F.col(spec.key).isNull(), F.col("_c"))
            .when(F.col("_c") > old, F.col("_c")).otherwise(old))
    merged = joined.select(spec.code, spec.key, best.alias("_b"))
    known = merged.where(F.col(spec.key).isNotNull())
    new = merged.where(F.col(spec.key).isNull()).drop(spec.key)
    numbered = assign_keys(new, spec.code, spec.key, stored, label=f"stream-{spec.table}")
    result = known.unionByName(numbered).select(
        spec.code, F.col("_b.name").alias(spec.attribute), spec.key, F.col("_b.at").alias("name_landed_at"))
    store.write(result, table)


def stream_dealer_latest(spark: SparkSession, source: str, store: TableStore,
                         checkpoint: str, table: str = "stream_dim_dealer",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a dealer dimension current from the landing stream; latest landed name wins."""
    rows = landing_stream(spark, source, max_files_per_trigger)
    _run(rows.writeStream.foreachBatch(lambda df, _id: merge_named(store, table, df, DIM_DEALER)),
         checkpoint)
    return store.read_or_empty(table, named_schema(DIM_DEALER)).select(*DIM_DEALER.columns)


def _upsert_totals(store: TableStore, table: str, keys: list[str], schema: T.StructType,
                   updated: DataFrame) -> None:
    stored = store.read_or_empty(table, schema)
    store.write(upsert_composite(stored, updated.select(*schema.fieldNames()), keys), table)


GRAIN_TOTALS = T.StructType(
    [T.StructField(c, T.StringType()) for c in STREAM_KEYS]
    + [T.StructField("revenue", T.LongType()), T.StructField("units_sold", T.LongType()),
       T.StructField("sale_rows", T.LongType())])


def stream_fact_grain_totals(spark: SparkSession, source: str, store: TableStore,
                             checkpoint: str, table: str = "stream_grain_totals",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals per four-code group (NULL matching NULL), stored after each batch.

    The running sums live in the state store; each batch's changed groups replace
    their stored rows, so a replayed batch rewrites the same totals.
    """
    rows = landing_stream(spark, source, max_files_per_trigger)
    totals = rows.groupBy(*STREAM_KEYS).agg(
        F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold"),
        F.count(F.lit(1)).alias("sale_rows"))
    _run(totals.writeStream.outputMode("update").foreachBatch(
        lambda df, _id: _upsert_totals(store, table, STREAM_KEYS, GRAIN_TOTALS, df)),
        checkpoint)
    return store.read_or_empty(table, GRAIN_TOTALS)


LOAD_PROGRESS = T.StructType([
    T.StructField("load_id", T.LongType()), T.StructField("sale_rows", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("last_ingested_at", T.TimestampNTZType())])


def stream_rows_per_load(spark: SparkSession, source: str, store: TableStore,
                         checkpoint: str, table: str = "stream_load_progress",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows, revenue and latest landing time per load, kept current from the stream."""
    rows = landing_stream(spark, source, max_files_per_trigger)
    progress = rows.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("sale_rows"), F.sum("revenue").alias("revenue"),
        F.max("ingested_at").alias("last_ingested_at"))
    _run(progress.writeStream.outputMode("update").foreachBatch(
        lambda df, _id: _upsert_totals(store, table, ["load_id"], LOAD_PROGRESS, df)),
        checkpoint)
    return store.read_or_empty(table, LOAD_PROGRESS)


def stream_dealer_daily_revenue(spark: SparkSession, source: str, out: str,
                                checkpoint: str, watermark: str = "2 days",
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily revenue per dealer in landing-time windows.

    A window is emitted once the watermark (latest landing time seen minus
    ``watermark``) passes its end; rows landing behind the watermark are dropped, which
    bounds the state to the open windows.
    """
    # Watermarks need an instant type; landing times are read as UTC wall-clock times.
    rows = landing_stream(spark, source, max_files_per_trigger).withColumn(
        "_landed", F.to_utc_timestamp(F.col("ingested_at").cast("timestamp"), "UTC"))
    daily = (rows.withWatermark("_landed", watermark)
             .groupBy(F.window("_landed", "1 day"), "dealer_id")
             .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("sale_rows")))
    flat = daily.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
                        "dealer_id", "revenue", "sale_rows")
    _run(flat.writeStream.format("parquet").outputMode("append").option("path", out),
         checkpoint)
    return spark.read.parquet(out)


# Final results of the stream queries in SQL (DuckDB), once every file is processed.
STREAM_DEDUP_LANDING_SQL = """
SELECT DISTINCT model_id, dealer_id, dealer_name, branch_id, branch_name, date_id, revenue,
       units_sold, load_id, source_file, ingested_at FROM sales_landing
"""

STREAM_FACT_GRAIN_TOTALS_SQL = """
SELECT model_id, dealer_id, branch_id, date_id, sum(revenue)::BIGINT AS revenue,
       sum(units_sold)::BIGINT AS units_sold, count(*) AS sale_rows
FROM sales_landing GROUP BY 1, 2, 3, 4
"""

STREAM_ROWS_PER_LOAD_SQL = """
SELECT load_id, count(*) AS sale_rows, sum(revenue)::BIGINT AS revenue,
       max(ingested_at) AS last_ingested_at
FROM sales_landing GROUP BY 1
"""
