"""Reading sources and storing tables.

Stored tables are folders of Parquet versions: ``<root>/<name>/v000001``, ... A version
becomes visible only when Spark's job commit has written its ``_SUCCESS`` marker, so a
write that dies part way leaves the previous version readable and a rerun simply
writes the next version. Readers always take the newest committed version. Writing a
new folder (instead of overwriting the one being read) is also what lets a merge read
the stored table and replace it in the same plan.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources import schemas

_VERSION = re.compile(r"^v(\d{6,})$")


def read_parquet(spark: SparkSession, path: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def source_table(source_dir: str, name: str) -> str:
    """Path of a named source table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw dealer-system sales (bronze), read with their declared schema."""
    return read_parquet(spark, source_table(source_dir, "sales_landing"),
                        schemas.SALES_LANDING)


def read_portal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw web-portal sales records, read with their declared schema."""
    return read_parquet(spark, source_table(source_dir, "portal_sales"), schemas.PORTAL_SALES)


def read_dealer_prior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dealer dimension as an earlier run stored it."""
    return read_parquet(spark, source_table(source_dir, "dealer_dim_prior"), schemas.DEALER_DIM)


def read_load_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load calendar: one row per monthly load."""
    return read_parquet(spark, source_table(source_dir, "load_batches"), schemas.LOAD_BATCHES)


def scan_path_sql(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Query Parquet files by path in SQL, without registering a table."""
    cols = ", ".join(f"`{c}`" for c in columns)
    return spark.sql(f"SELECT {cols} FROM parquet.`{path}`")


def scan_table(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read all or some columns of a catalog table."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 dynamic: bool = False) -> None:
    """Replace a folder with the rows of ``df`` as Parquet.

    With ``dynamic`` only the partitions present in ``df`` are replaced, so one load can
    be rewritten without touching the others.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet folder, creating it when missing."""
    df.write.mode("append").parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


@dataclass(frozen=True)
class TableStore:
    """Versioned Parquet tables under one root folder on shared storage."""

    spark: SparkSession
    root: str

    def location(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        fs, hpath, jvm = _hadoop_fs(self.spark, self.location(name))
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            if not status.isDirectory():
                continue
            match = _VERSION.match(status.getPath().getName())
            if match:
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                found.append((int(match.group(1)), bool(done)))
        return sorted(found)

    def current_path(self, name: str) -> str | None:
        """Folder of the newest committed version, or None when there is none."""
        committed = [v for v, done in self._versions(name) if done]
        if not committed:
            return None
        return f"{self.location(name)}/v{committed[-1]:06d}"

    def has_files(self, name: str) -> bool:
        """Whether anything lies in a table's folder, for tables that are appended to."""
        fs, hpath, _ = _hadoop_fs(self.spark, self.location(name))
        return bool(fs.exists(hpath)) and len(fs.listStatus(hpath)) > 0

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return None if path is None else self.spark.read.parquet(path)

    def read_or_empty(self, name: str, like: T.StructType) -> DataFrame:
        """The stored table, or zero rows of the given shape when it does not exist yet."""
        df = self.read(name)
        if df is None:
            return self.spark.createDataFrame([], like)
        return df

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Store ``df`` as the next version of ``name`` and return its folder.

        The new version is complete before readers can see it; the old one stays.
        """
        versions = self._versions(name)
        nxt = (versions[-1][0] + 1) if versions else 1
        path = f"{self.location(name)}/v{nxt:06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def _mark(self, name: str):
        fs, hpath, _ = _hadoop_fs(self.spark, self.location(f"_applied/{name}"))
        return fs, hpath

    def is_applied(self, name: str) -> bool:
        """Whether a step of that name was marked as finished in this warehouse."""
        fs, hpath = self._mark(name)
        return bool(fs.exists(hpath))

    def mark_applied(self, name: str) -> None:
        """Remember a finished step by an empty file, which a crash can't leave half written."""
        fs, hpath = self._mark(name)
        fs.createNewFile(hpath)

    def marks(self, folder: str) -> list[str]:
        """Names marked as finished under a folder of marks, in ascending order."""
        fs, hpath = self._mark(folder)
        return sorted(x.getPath().getName() for x in fs.listStatus(hpath)) if fs.exists(hpath) else []

    def register(self, name: str, qualified_name: str) -> None:
        """Point a catalog table at the current version (creating schema and table)."""
        path = self.current_path(name)
        if path is None:
            raise ValueError(f"table {name} has no committed version")
        if "." in qualified_name:
            schema = qualified_name.rsplit(".", 1)[0]
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{self.location(f'{schema}.db')}'")
        self._point(qualified_name, path)

    def _point(self, qualified_name: str, path: str) -> None:
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(qualified_name)
        else:
            self.spark.sql(f"CREATE TABLE {qualified_name} USING parquet LOCATION '{path}'")

    def write_bucketed(self, df: DataFrame, qualified_name: str, key: str, buckets: int) -> DataFrame:
        """Store ``df`` as a catalog table whose files are dealt out by ``key`` and sorted by it.

        Tables with equal buckets join on the key without a shuffle, however often they are read.
        The table takes the place of an older one of its name; the older files stay.
        """
        path = f"{self.location('bucketed')}/{qualified_name}/{uuid.uuid4().hex}"
        (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).mode("overwrite")
         .option("path", path).saveAsTable(qualified_name))
        return self.spark.table(qualified_name)

    def publish(self, names: list[str], schema: str) -> dict[str, str]:
        """Point several catalog tables of a schema at their current versions, all or none.

        All versions are complete before the first table moves. If one can't be moved, those moved
        before it go back to what they showed. Returns each table's qualified name.
        """
        if missing := [name for name in names if not self.exists(name)]:
            raise ValueError(f"tables without a committed version: {', '.join(missing)}")
        tables = {name: f"{schema}.{name}" for name in names}
        before = {table: self._shown_by(table) for table in tables.values()}
        try:
            for name, table in tables.items():
                self.register(name, table)
        except Exception:
            for table, path in before.items():
                if path and self._shown_by(table) != path:
                    self._point(table, path)
            raise
        return tables

    def _shown_by(self, qualified_name: str) -> str | None:
        """The folder that a catalog table shows, None when there is no such table."""
        if not self.spark.catalog.tableExists(qualified_name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"]


def describe_columns(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """What SQL users see: one row per column of each named table, with its place, type and number
    of NULLs. Each table is read once."""
    result = None
    for name, qualified_name in tables.items():
        table = spark.table(qualified_name)
        counts = table.agg(F.count(F.lit(1)).alias("row_count"),
                           F.array(*[F.count_if(F.col(c).isNull()) for c in table.columns]).alias("nulls"))
        columns = F.array(*[F.struct(F.lit(c).alias("name"), F.lit(kind).alias("type")) for c, kind in table.dtypes])
        rows = counts.select("row_count", "nulls", F.posexplode(columns).alias("place", "column")).select(
            F.lit(name).alias("table_name"), (F.col("place") + 1).alias("position"),
            F.col("column.name").alias("column_name"), F.col("column.type").alias("data_type"), "row_count",
            F.col("nulls")[F.col("place")].alias("null_count"))
        result = rows if result is None else result.unionByName(rows)
    return result


def sink_table(df: DataFrame, store: TableStore, name: str,
               qualified_name: str | None = None) -> DataFrame:
    """Store ``df`` as a new table version, optionally expose it in the catalog, and
    return the stored rows read back."""
    store.write(df, name)
    if qualified_name:
        store.register(name, qualified_name)
    return store.read(name)


def union_sources(frames: dict[str, DataFrame], label: str = "source") -> DataFrame:
    """Stack sources by column name; a column a source lacks becomes NULL.

    Each row is labelled with the name of the source it came from.
    """
    result = None
    for source_name, df in frames.items():
        tagged = df.select(F.lit(source_name).alias(label), *df.columns)
        result = tagged if result is None else result.unionByName(tagged, allowMissingColumns=True)
    if result is None:
        raise ValueError("no sources given")
    return result


# Source reads in SQL (DuckDB), for checking the readers.
LANDING_SQL = "SELECT * FROM sales_landing"
DEALER_PAIRS_SQL = "SELECT dealer_id, dealer_name FROM sales_landing"
LANDING_MEASURES_SQL = "SELECT model_id, revenue, units_sold FROM sales_landing"
