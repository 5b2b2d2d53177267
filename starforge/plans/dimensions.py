"""Dimension loading: one generic loader driven by a small spec per dimension.

Type 1 semantics: a member present in a batch takes the batch's attribute (even NULL)
and keeps its stored key; a member new in the batch gets the next key after the
largest stored key, in ascending code order; a stored member missing from the batch
stays unchanged. NULL codes never become members.

In ``overwrite`` mode the table holds only the batch's members afterwards, and members
already stored keep their keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.columns import model_category
from starforge.operators.keys import assign_keys
from starforge.operators.members import latest_members
from starforge.session import scratch_path, side_by_side


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is derived from sale rows."""

    table: str
    code: str
    key: str
    attribute: str | None = None
    # "latest": the attribute column of the most recent row; "category": derived from
    # the code; None: key-only dimension.
    rule: str | None = None

    @property
    def columns(self) -> list[str]:
        return [self.code] + ([self.attribute] if self.attribute else []) + [self.key]

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(self.code, T.StringType())]
        if self.attribute:
            fields.append(T.StructField(self.attribute, T.StringType()))
        fields.append(T.StructField(self.key, T.LongType()))
        return T.StructType(fields)


DIM_MODEL = DimensionSpec("dim_model", "model_id", "model_key", "model_category", "category")
DIM_BRANCH = DimensionSpec("dim_branch", "branch_id", "branch_key", "branch_name", "latest")
DIM_DEALER = DimensionSpec("dim_dealer", "dealer_id", "dealer_key", "dealer_name", "latest")
DIM_DATE = DimensionSpec("dim_date", "date_id", "date_key")

#: Dimensions in the order they are stored (all before the fact).
DIMENSIONS = (DIM_MODEL, DIM_BRANCH, DIM_DEALER, DIM_DATE)


def candidates(rows: DataFrame, spec: DimensionSpec,
               recency: str | list[str] = "ingested_at") -> DataFrame:
    """One candidate per distinct non-NULL code of ``rows``, with its attribute."""
    if spec.rule == "latest":
        return latest_members(rows, spec.code, spec.attribute, recency)
    members = latest_members(rows, spec.code, None)
    if spec.rule == "category":
        members = members.withColumn(spec.attribute, model_category(spec.code))
    return members


def merge_dimension(stored: DataFrame | None, cands: DataFrame, spec: DimensionSpec,
                    mode: str = "merge", order: list[str] | None = None,
                    given: DataFrame | None = None) -> DataFrame:
    """The new table after a batch's candidates meet the stored dimension.

    ``merge`` (type 1): every stored row of a candidate's code takes the candidate's attribute
    (so a code stored twice keeps both rows and keys), and stored members missing from the batch
    stay. ``overwrite``: the table holds only the candidates; stored members among them keep their
    keys. In both modes new members get keys after the largest stored key, in ``order`` (columns of
    the candidates, by default the code). ``given`` holds all keys ever given, if the stored table
    lacks some.

    Both sides grow with the business and meet again in every load, so they are joined where they
    lie: neither is ever collected to be broadcast.
    """
    if stored is None:
        stored = cands.sparkSession.createDataFrame([], spec.schema)
    if mode == "overwrite":
        kept = cands.join(stored.select(spec.code, spec.key).hint("merge"), spec.code)
    elif spec.attribute:
        hits = cands.select(spec.code, F.struct(F.col(spec.attribute).alias("new")).alias("_sf_hit"))
        kept = stored.join(hits.hint("merge"), spec.code, "left").withColumn(
            spec.attribute, F.when(F.col("_sf_hit").isNotNull(), F.col("_sf_hit.new"))
            .otherwise(F.col(spec.attribute)))
    else:
        kept = stored
    new = assign_keys(cands.join(stored.select(spec.code).hint("merge"), spec.code, "left_anti"),
                      order or spec.code, spec.key, stored if given is None else given, label=spec.table)
    return kept.select(*spec.columns).unionByName(new.select(*spec.columns))


def merge_loads(stored: DataFrame | None, rows: DataFrame, spec: DimensionSpec,
                recency: str = "ingested_at") -> DataFrame:
    """Merge several loads, which follow each other by ``load_id``, into a dimension in one pass.

    Gives each member as it stands from load ``since`` (NULL: as stored before) until, not including,
    load ``until`` (NULL: the last one). :func:`after_load` picks the table that merging the loads one
    by one would leave after any of them: stored keys stay, and members new in an earlier load get
    smaller keys.
    """
    spark = rows.sparkSession
    if stored is None:
        stored = spark.createDataFrame([], spec.schema)
    by_code = Window.partitionBy(spec.code).orderBy("since")
    if spec.rule == "latest":
        named = latest_members(rows, spec.code, spec.attribute, recency, ["load_id"]).withColumnRenamed("load_id", "since")
        changes = named.withColumn("_sf_old", F.lag(F.struct(spec.attribute)).over(by_code)).where(
            F.col("_sf_old").isNull() | ~F.col(f"_sf_old.{spec.attribute}").eqNullSafe(F.col(spec.attribute))).drop("_sf_old")
    else:
        changes = rows.where(F.col(spec.code).isNotNull()).groupBy(spec.code).agg(F.min("load_id").alias("since"))
        if spec.rule == "category":
            changes = changes.withColumn(spec.attribute, model_category(spec.code))
    path = scratch_path(spark, f"{spec.table}-changes")
    changes.withColumn("until", F.lead("since").over(by_code)).write.parquet(path)
    changes = spark.read.parquet(path)

    firsts = changes.groupBy(spec.code).agg(F.min("since").alias("_sf_first"))
    new = assign_keys(firsts.join(stored.select(spec.code), spec.code, "left_anti"), ["_sf_first", spec.code],
                      spec.key, stored, label=spec.table)
    keys = stored.select(spec.code, spec.key).unionByName(new.select(spec.code, spec.key))
    before = stored.join(firsts, spec.code, "left").select(
        *spec.columns, F.lit(None).cast("long").alias("since"), F.col("_sf_first").alias("until"))
    return before.unionByName(changes.join(keys, spec.code).select(*spec.columns, "since", "until"))


def after_load(merged: DataFrame, spec: DimensionSpec, load: int) -> DataFrame:
    """The dimension after one of the loads that :func:`merge_loads` merged."""
    return merged.where((F.col("since").isNull() | (F.col("since") <= load))
                        & (F.col("until").isNull() | (F.col("until") > load))).select(*spec.columns)


def overwrite_dimension(stored: DataFrame | None, cands: DataFrame,
                        spec: DimensionSpec) -> DataFrame:
    """Replace the dimension by the batch's members, reusing keys of stored members."""
    return merge_dimension(stored, cands, spec, "overwrite")


def first_load_dimension(rows: DataFrame, spec: DimensionSpec,
                         recency: str | list[str] = "ingested_at") -> DataFrame:
    """Dimension built from all rows with nothing stored: keys 1..n in code order."""
    return merge_dimension(None, candidates(rows, spec, recency), spec)


# First-load dimensions in SQL (DuckDB): keys 1..n in ascending code order; a named
# dimension takes the name of the code's latest landed row (ties: greatest name).
def _latest_dimension_sql(code: str, name: str, key: str) -> str:
    return f"""
SELECT {code}, {name}, row_number() OVER (ORDER BY {code}) AS {key} FROM (
  SELECT {code}, {name}, row_number() OVER (
    PARTITION BY {code} ORDER BY ingested_at DESC, {name} DESC NULLS LAST) AS rn
  FROM sales_landing WHERE {code} IS NOT NULL) WHERE rn = 1
"""


DIM_MODEL_SQL = """
SELECT model_id, split_part(model_id, '-', 1) AS model_category,
       row_number() OVER (ORDER BY model_id) AS model_key
FROM (SELECT DISTINCT model_id FROM sales_landing WHERE model_id IS NOT NULL)
"""
DIM_BRANCH_SQL = _latest_dimension_sql("branch_id", "branch_name", "branch_key")
DIM_DEALER_SQL = _latest_dimension_sql("dealer_id", "dealer_name", "dealer_key")
DIM_DATE_SQL = """
SELECT date_id, row_number() OVER (ORDER BY date_id) AS date_key
FROM (SELECT DISTINCT date_id FROM sales_landing WHERE date_id IS NOT NULL)
"""


def first_load_dimensions(rows: DataFrame, specs: tuple[DimensionSpec, ...] = DIMENSIONS,
                          recency: str | list[str] = "ingested_at") -> dict[str, DataFrame]:
    """All dimensions built from ``rows`` with nothing stored (keys 1..n in code order)."""
    built = side_by_side([partial(first_load_dimension, rows, spec, recency) for spec in specs])
    return {spec.table: dim for spec, dim in zip(specs, built, strict=True)}
