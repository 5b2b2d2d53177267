"""Conforming the portal feed continuously.

Every micro-batch keeps each record's newest version (by receipt time), merges it
with the stored versions so an older version arriving later never overrides a newer
one, and stores the result. The stored table keeps the newest version of every
record, parsed or not, so a newer unparseable version still hides an older parseable
one; the conformed view shows only the versions that parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.portal import CONFORMED_COLUMNS, conform, latest_versions
from starforge.sources import schemas
from starforge.sources.tables import TableStore


def portal_stream(spark: SparkSession, source: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PORTAL_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _merge_versions(store: TableStore, table: str, batch: DataFrame) -> None:
    stored = store.read_or_empty(table, schemas.PORTAL_SALES)
    newest = latest_versions(stored.unionByName(batch.select(*schemas.PORTAL_SALES.fieldNames())))
    store.write(newest, table)


def stream_portal_conform(spark: SparkSession, source: str, store: TableStore,
                          checkpoint: str, table: str = "stream_portal_current",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the newest version of each portal record, conformed when it parses."""
    rows = portal_stream(spark, source, max_files_per_trigger)
    query = (rows.writeStream
             .foreachBatch(lambda df, _id: _merge_versions(store, table, df))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    current = store.read_or_empty(table, schemas.PORTAL_SALES)
    return conform(current).select(*CONFORMED_COLUMNS)
