"""Landing files in bronze exactly once, however often they are delivered.

Every row in bronze carries its file and a digest of its content. A file that comes again with the
same content is known by sums over its rows. Any other is compared, row by row, with what bronze
holds of its share of the files, as equal rows come from the same file. Bronze is partitioned by
source and by those shares, so that most of it isn't read. If a write stops half way, delivering the
file again adds just the rows that are missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.session import scratch_path
from starforge.sources import schemas
from starforge.sources.tables import TableStore, append_parquet

BRONZE = "bronze_files"
#: Rows and content per file of each delivery.
DELIVERIES = "bronze_deliveries"

#: Partitions per source; a file lies in one of them.
SHARES = 64
#: Tasks that the rows of one share are dealt to.
PARTS = 16

_PLACE = [T.StructField("source", T.StringType()), T.StructField("file", T.StringType())]
BRONZE_SCHEMA = T.StructType([*schemas.SALES_LANDING.fields, *schemas.PORTAL_SALES.fields,
                              T.StructField("row_digest", T.BinaryType()), _PLACE[1], _PLACE[0],
                              T.StructField("share", T.IntegerType())])
_DELIVERY_SCHEMA = T.StructType([*_PLACE, T.StructField("delivered_rows", T.LongType()),
                                T.StructField("content", T.StringType())])


def _row_hashes(columns: list[str]) -> list[Column]:
    """Two independent 64-bit hashes over each value and whether it is NULL."""
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *parts) for seed in (1, 2)]


def row_digest(columns: list[str]) -> Column:
    """128 bits that tell rows apart by all their columns; NULL differs from any value."""
    return F.concat(*[F.to_binary(F.lpad(F.hex(row_hash), 16, "0"), F.lit("hex"))
                      for row_hash in _row_hashes(columns)])


def _content(columns: list[str]) -> Column:
    """Aggregate: tells files apart by their rows, repeats counted, in whatever order they come.

    Sums of the halves of each row's hashes, which don't overflow.
    """
    halves = [half for row_hash in _row_hashes(columns)
              for half in (row_hash.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(row_hash, 32))]
    return F.concat_ws(":", *[F.sum(half).cast("string") for half in halves])


def _share(file: Column) -> Column:
    return F.pmod(F.crc32(F.coalesce(file, F.lit("")).cast("binary")), F.lit(SHARES)).cast("int")


def read_bronze(store: TableStore) -> DataFrame:
    """All landed rows of all sources; columns that a source lacks are NULL."""
    path = store.location(BRONZE)
    if not store.has_files(BRONZE):
        return store.spark.createDataFrame([], BRONZE_SCHEMA)
    return store.spark.read.schema(BRONZE_SCHEMA).parquet(path)


def land_files(store: TableStore, rows: DataFrame, source: str, file: Column) -> None:
    """Append the rows of a delivery that bronze lacks; ``file`` tells which file a row is from.

    Values land unchanged. Rows repeated within the delivery land once. Files whose very content was
    delivered before are left alone. A delivery is recorded once its rows have landed, so one that
    was interrupted is compared row by row when it comes again.
    """
    path = scratch_path(store.spark, "delivery")
    (rows.groupBy(file.alias("file")).agg(F.count(F.lit(1)).alias("delivered_rows"), _content(rows.columns)
                                          .alias("content"))
     .select(F.lit(source).alias("source"), "file", "delivered_rows", "content").write.parquet(path))
    delivered = store.spark.read.schema(_DELIVERY_SCHEMA).parquet(path)
    changed = delivered
    if store.has_files(DELIVERIES):
        changed = delivered.join(_deliveries(store), ["source", "file", "delivered_rows", "content"], "left_anti")
    shares = [row["share"] for row in changed.select(_share(F.col("file")).alias("share")).distinct().collect()]
    if shares:
        _land_rows(store, rows.where(_share(file).isin(shares)), source, file, shares)
    append_parquet(delivered, store.location(DELIVERIES))


def _land_rows(store: TableStore, rows: DataFrame, source: str, file: Column, shares: list[int]) -> None:
    """Append the distinct rows that bronze lacks.

    Whole rows are shuffled once, to where they are written; what can be told from them is added
    afterwards.
    """
    place = _share(file) * PARTS + F.pmod(_row_hashes(rows.columns)[0], F.lit(PARTS)).cast("int")
    distinct = rows.withColumn("_sf_place", place).repartition("_sf_place").distinct()
    fresh = distinct.withColumns({
        "source": F.lit(source), "file": file, "row_digest": row_digest(rows.columns),
        "share": F.floor(F.col("_sf_place") / PARTS).cast("int")}).drop("_sf_place")
    held = read_bronze(store).where((F.col("source") == source) & F.col("share").isin(shares)).select("row_digest")
    if not held.isEmpty():
        fresh = fresh.join(held, "row_digest", "left_anti").hint("rebalance", "source", "share")
    missing = [field for field in BRONZE_SCHEMA if field.name not in fresh.columns]
    whole = fresh.withColumns({field.name: F.lit(None).cast(field.dataType) for field in missing})
    (whole.select(*BRONZE_SCHEMA.fieldNames())
     .write.mode("append").partitionBy("source", "share").parquet(store.location(BRONZE)))


def _deliveries(store: TableStore) -> DataFrame:
    return store.spark.read.schema(_DELIVERY_SCHEMA).parquet(store.location(DELIVERIES))


def account_for_files(store: TableStore) -> DataFrame:
    """Rows per file in one delivery, repeats included, and in bronze."""
    delivered = _deliveries(store).groupBy("source", "file").agg(F.max("delivered_rows").alias("delivered_rows"))
    landed = read_bronze(store).groupBy("source", "file").agg(F.count(F.lit(1)).alias("bronze_rows"))
    return delivered.join(landed, ["source", "file"], "left").na.fill(0, ["bronze_rows"])


FILES_SQL = f"""
SELECT 'dms' AS source, source_file AS file, count(*) AS delivered_rows,
       count(DISTINCT ({", ".join(schemas.LANDING_COLUMNS)})) AS bronze_rows
FROM sales_landing GROUP BY 2
UNION ALL
SELECT 'portal', strftime(received_at, '%Y-%m-%d'), count(*),
       count(DISTINCT ({", ".join(schemas.PORTAL_SALES.fieldNames())}))
FROM portal_sales GROUP BY 2
"""
