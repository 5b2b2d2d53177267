"""Loading the star: silver, four dimensions and the fact, and taking a load back out.

Each dimension is a table of its own. Loads merge their members into it; stored keys never
change, and a code's key is fixed by the load in which it first appears.

The fact is kept by load: each load stores the totals of its own sales per group of four keys, and
the names it gives to members, once. What the star shows for a group are the totals of the latest
load that holds it. So a load writes nothing but its own rows, any load can be taken out or put
back, and the star can be read as it was after any load.

A load is finished when its mark is written, after the dimensions and the fact. A run that stops
part way is simply started again; the stored tables are the state, and no flag tells first from
later loads.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.columns import model_category, rev_per_unit
from starforge.plans.dimensions import (DIMENSIONS, DimensionSpec, candidates, merge_dimension)
from starforge.plans.facts import (FACT_COLUMNS, GRAIN_FACT_COLUMNS, fact_rows, resolve_keys)
from starforge.plans.silver import enrich
from starforge.session import side_by_side
from starforge.sources.schemas import FACT_KEYS, SALE_CODES
from starforge.sources.tables import TableStore

SILVER = "silver"
#: One row per sale, from a first load.
FACT = "fact_sales"
#: Folder of the totals per group of four keys, one table for each load or backlog of loads.
FACT_TOTALS = "fact_sales_totals"
#: The landing, partitioned by load.
LANDED = "landing_by_load"

MEASURES = ["revenue", "units_sold"]
LOAD_TOTALS_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ["load_id", *FACT_KEYS, *MEASURES]])


# --- Dimensions ---------------------------------------------------------------------

def read_dimension(store: TableStore, spec: DimensionSpec) -> DataFrame | None:
    """A stored dimension, or None when never stored."""
    return store.read(spec.table)


def read_dimensions(store: TableStore,
                    specs: tuple[DimensionSpec, ...] = DIMENSIONS) -> dict[str, DataFrame]:
    """The stored dimensions by table name, empty ones when never stored."""
    return {spec.table: store.read_or_empty(spec.table, spec.schema).select(*spec.columns) for spec in specs}


def store_dimensions(store: TableStore, rows: DataFrame,
                     specs: tuple[DimensionSpec, ...] = DIMENSIONS,
                     mode: str = "merge",
                     recency: str | list[str] = "ingested_at") -> dict[str, DataFrame]:
    """Merge (or, in ``overwrite`` mode, replace) each dimension with the members of
    ``rows`` and store them; returns the stored dimensions read back."""
    def one(spec: DimensionSpec) -> None:
        store.write(merge_dimension(store.read(spec.table), candidates(rows, spec, recency), spec, mode),
                    spec.table)

    side_by_side([partial(one, spec) for spec in specs])
    return read_dimensions(store, specs)


def seed_dimension(store: TableStore, spec: DimensionSpec, table: DataFrame) -> None:
    """Store an existing dimension (for instance one an earlier system kept) as the starting
    state of later loads. A dimension that already has members is left as it is."""
    stored = store.read(spec.table)
    if stored is None or stored.isEmpty():
        store.write(table.select(*spec.columns), spec.table)


# --- Loads ----------------------------------------------------------------------------

def load_ids(landing: DataFrame) -> list[int]:
    """Load numbers present in the landing, ascending: one value per load, not rows."""
    return sorted(r["load_id"] for r in
                  landing.where(F.col("load_id").isNotNull()).select("load_id").distinct().collect())


def load_batch(landing: DataFrame, load_id: int) -> DataFrame:
    """The rows of one load."""
    return landing.where(F.col("load_id") == F.lit(load_id))


def _star_name(specs: tuple[DimensionSpec, ...], with_fact: bool) -> str:
    return "star" if with_fact else "-".join(spec.table for spec in specs)


def applied_loads(store: TableStore, star: str = "star") -> dict[int, str]:
    """The loads that the star holds, each with the part that its rows are stored in.

    Marks are numbered in the order written; the last one about a load counts.
    """
    found: dict[int, str] = {}
    for mark in store.marks(star):
        _, status, load, part = mark.split("_", 3)
        if status == "applied":
            found[int(load)] = part
        else:
            found.pop(int(load), None)
    return found


def mark_loads(store: TableStore, star: str, status: str, loads: list[int], part: str = "") -> None:
    number = len(store.marks(star))
    for k, load in enumerate(loads):
        store.mark_applied(f"{star}/{number + k:08d}_{status}_{load}_{part}")


def stored_parts(store: TableStore, name: str, loads: dict[int, str], schema: T.StructType) -> DataFrame:
    """The rows that the given loads stored under a name."""
    single = [part for load, part in loads.items() if part == f"load-{load}"]
    paths = [store.current_path(f"{name}/{part}") for part in single]
    frames = [store.spark.read.schema(schema).parquet(*paths)] if paths else []
    for part in sorted({*loads.values()} - {*single}):
        own = [load for load, where in loads.items() if where == part]
        frames.append(store.spark.read.schema(schema).parquet(store.current_path(f"{name}/{part}"))
                      .where(F.col("load_id").isin(own)))
    result = frames[0] if frames else store.spark.createDataFrame([], schema)
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def _names_schema(spec: DimensionSpec) -> T.StructType:
    return T.StructType([T.StructField("load_id", T.LongType()), T.StructField(spec.code, T.StringType()),
                         T.StructField(spec.attribute, T.StringType())])


def _latest_names(names: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Each code's name in the latest load that has it."""
    return names.groupBy(spec.code).agg(
        F.min("load_id").alias("_sf_first"), F.max_by(spec.attribute, "load_id").alias(spec.attribute))


def part_name(loads: list[int]) -> str:
    return f"load-{loads[0]}" if len(loads) == 1 else f"loads-{loads[0]}-to-{loads[-1]}"


def store_names(store: TableStore, rows: DataFrame, spec: DimensionSpec, part: str) -> DataFrame:
    """Store and return one name per code and load: the one that landed last."""
    named = (rows.where(F.col(spec.code).isNotNull()).groupBy("load_id", spec.code, spec.attribute)
             .agg(F.max("ingested_at").alias("at")))  # one row per name: only these few get sorted
    store.write(named.groupBy("load_id", spec.code).agg(
        F.max(F.struct("at", spec.attribute))[spec.attribute].alias(spec.attribute)), f"{spec.table}_names/{part}")
    return store.read(f"{spec.table}_names/{part}")


def store_codes(store: TableStore, rows: DataFrame, spec: DimensionSpec) -> None:
    """Merge the codes of a dimension without names; those new in an earlier load get smaller keys."""
    found = rows.where(F.col(spec.code).isNotNull()).groupBy(spec.code).agg(F.min("load_id").alias("_sf_first"))
    if spec.rule == "category":
        found = found.withColumn(spec.attribute, model_category(spec.code))
    store.write(merge_dimension(store.read(spec.table), found, spec, order=["_sf_first", spec.code]), spec.table)


def _store_totals(store: TableStore, rows: DataFrame, part: str) -> None:
    """Store the totals per load and group, with the keys of the stored dimensions."""
    totals = rows.groupBy("load_id", *SALE_CODES).agg(*[F.sum(m).alias(m) for m in MEASURES])
    store.write(resolve_keys(totals, read_dimensions(store), one_of_many=True).select(*LOAD_TOTALS_SCHEMA.fieldNames()),
                f"{FACT_TOTALS}/{part}")


def _apply(store: TableStore, rows: DataFrame, loads: list[int], specs: tuple[DimensionSpec, ...],
           with_fact: bool = True, stop_before_fact: bool = False) -> None:
    """Store what the given loads bring: dimensions first, then the fact, then the marks."""
    star, part = _star_name(specs, with_fact), part_name(loads)
    later = {load: where for load, where in applied_loads(store, star).items() if load > loads[0]}

    def members(spec: DimensionSpec) -> None:
        if spec.rule == "latest":
            own = store_names(store, rows, spec, part)
            found = _latest_names(own, spec)
            if later:  # a load that comes late gives no name where a later one did
                newer = stored_parts(store, f"{spec.table}_names", later, _names_schema(spec))
                both = own.unionByName(newer.join(own.select(spec.code).distinct(), spec.code, "left_semi"))
                found = _latest_names(both, spec)
            store.write(merge_dimension(store.read(spec.table), found, spec, order=["_sf_first", spec.code]),
                        spec.table)
        else:
            store_codes(store, rows, spec)

    side_by_side([partial(members, spec) for spec in specs])
    if stop_before_fact:
        return
    if with_fact:
        _store_totals(store, rows, part)
    mark_loads(store, star, "applied", loads, part)


def apply_load(store: TableStore, batch: DataFrame) -> None:
    """Apply the loads of a batch that the star lacks, in one pass. Applying one again, whenever
    that is, changes nothing."""
    done = applied_loads(store)
    loads = [load for load in load_ids(batch) if load not in done]
    if loads:
        _apply(store, batch.where(F.col("load_id").isin(loads)), loads, DIMENSIONS)


def incremental_load(landing: DataFrame, store: TableStore,
                     specs: tuple[DimensionSpec, ...] = DIMENSIONS,
                     with_fact: bool = True, replay: bool = False) -> None:
    """Apply every load of ``landing`` that the store lacks, one by one in ascending order.

    With ``replay`` each load runs twice: first stopping after the dimensions (as a run
    interrupted before the fact), then again in full, as a restart would.
    """
    done = applied_loads(store, _star_name(specs, with_fact))
    waiting = [load for load in load_ids(landing) if load not in done]
    if not waiting:
        return
    # Each load is read from its own partition, which few tasks write.
    store.write(landing.where(F.col("load_id").isin(waiting)).hint("rebalance", "load_id"), LANDED,
                partition_by=["load_id"])
    rows = store.read(LANDED).withColumn("load_id", F.col("load_id").cast("long"))
    for load in waiting:
        batch = load_batch(rows, load)
        if replay:
            _apply(store, batch, [load], specs, with_fact, stop_before_fact=True)
        _apply(store, batch, [load], specs, with_fact)


def withdraw_load(store: TableStore, load: int) -> None:
    """Take a load back out of the star.

    Groups that it had replaced show their earlier totals again, groups that only it held
    disappear, and members take back the name from the latest load that remains. Members stay, with
    their keys; one that no other load names keeps its name. Taking out a load that the star doesn't
    hold changes nothing. ``apply_load`` puts it back, corrected or not.
    """
    loads = applied_loads(store)
    if load not in loads:
        return
    remaining = {other: part for other, part in loads.items() if other != load}

    def rename(spec: DimensionSpec) -> None:
        names = stored_parts(store, f"{spec.table}_names", remaining, _names_schema(spec))
        store.write(merge_dimension(store.read(spec.table), _latest_names(names, spec), spec), spec.table)

    side_by_side([partial(rename, spec) for spec in DIMENSIONS if spec.rule == "latest"])
    mark_loads(store, "star", "withdrawn", [load])


def load_totals(store: TableStore) -> DataFrame:
    """Totals per load and group of four keys, as every load in the star reported them."""
    return stored_parts(store, FACT_TOTALS, applied_loads(store), LOAD_TOTALS_SCHEMA)


def final_fact(store: TableStore, as_of: int | None = None) -> DataFrame:
    """The fact: each group's totals from the latest load that holds it (up to load ``as_of``)."""
    totals = load_totals(store)
    if as_of is not None:
        totals = totals.where(F.col("load_id") <= as_of)
    return (totals.groupBy(*FACT_KEYS).agg(*[F.max_by(m, "load_id").alias(m) for m in MEASURES])
            .withColumn("rev_per_unit", rev_per_unit()).select(*GRAIN_FACT_COLUMNS))


def written_by(store: TableStore, load: int) -> DataFrame:
    """The fact rows that a load wrote; ``is_new`` tells those of groups that no earlier load holds
    from those that replaced stored totals."""
    totals = load_totals(store)
    own = totals.where(F.col("load_id") == load)
    earlier = totals.where(F.col("load_id") < load).select(
        *[F.col(key).alias(f"old_{key}") for key in FACT_KEYS]).distinct().withColumn("old", F.lit(True))
    match = F.lit(True)
    for key in FACT_KEYS:
        match = match & F.col(key).eqNullSafe(F.col(f"old_{key}"))
    return own.join(earlier, match, "left").select(
        *FACT_KEYS, *MEASURES, rev_per_unit().alias("rev_per_unit"), F.col("old").isNull().alias("is_new"))


# --- First loads and overwrite mode ---------------------------------------------------

def first_load(landing: DataFrame, store: TableStore) -> DataFrame:
    """Landing to silver, four dimensions and the row-level fact, all stored.

    The totals of its loads are stored as well, so that monthly loads can follow. Returns the rows
    each stored table holds afterwards, one row per table.
    """
    store.write(enrich(landing), SILVER)
    silver = store.read(SILVER)
    dims = store_dimensions(store, silver)
    loads = load_ids(silver)
    steps = [partial(store.write, fact_rows(silver, dims).select(*FACT_COLUMNS), FACT)]
    if loads:
        steps += [partial(_store_totals, store, silver, part_name(loads)),
                  *[partial(store_names, store, silver, spec, part_name(loads))
                    for spec in DIMENSIONS if spec.rule == "latest"]]
    side_by_side(steps)
    mark_loads(store, "star", "applied", loads, part_name(loads) if loads else "")
    return stored_row_counts(store, [SILVER] + [s.table for s in DIMENSIONS] + [FACT])


def stored_row_counts(store: TableStore, names: list[str]) -> DataFrame:
    """Rows held by each stored table, one row per table."""
    result = None
    for name in names:
        count = store.read(name).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        result = count if result is None else result.unionByName(count)
    return result


def overwrite_loads(landing: DataFrame, store: TableStore, spec: DimensionSpec) -> DataFrame:
    """Run one dimension in overwrite mode over every load; return the final table."""
    for load in load_ids(landing):
        store_dimensions(store, load_batch(landing, load), (spec,), mode="overwrite")
    return read_dimensions(store, (spec,))[spec.table]


def overwrite_star(landing: DataFrame, store: TableStore) -> DataFrame:
    """Run the whole star in overwrite mode over every load; return the final fact.

    Each load replaces the four dimensions, then the fact by one row per sale of the load. Members
    still present keep their keys. The fact is written with the keys of the dimensions just stored,
    so none of its rows lacks its member.
    """
    store.write(landing.where(F.col("load_id").isNotNull()).hint("rebalance", "load_id"), LANDED,
                partition_by=["load_id"])
    rows = store.read(LANDED)
    for load in load_ids(landing):
        batch = load_batch(rows, load)
        dims = store_dimensions(store, batch, mode="overwrite")
        store.write(fact_rows(batch, dims, one_of_many=True).select(*FACT_COLUMNS), FACT)
    return store.read_or_empty(FACT, FACT_SCHEMA).select(*FACT_COLUMNS)


FACT_SCHEMA = T.StructType([T.StructField(c, T.DoubleType() if c == "rev_per_unit" else T.LongType())
                            for c in FACT_COLUMNS])


def publish_star(store: TableStore, schema: str = "gold") -> dict[str, str]:
    """Offer the five stored tables to SQL users as tables of a catalog schema."""
    return store.publish([*[spec.table for spec in DIMENSIONS], FACT], schema)


# --- Proof of equality ----------------------------------------------------------------

def compare_stars(loadwise: TableStore, one_pass: TableStore) -> DataFrame:
    """Rows of each table in two stars, and the rows that only one of them holds.

    Rows are compared in every column, NULL equal to NULL and repeats counted.
    """
    result = None
    for name in [*[spec.table for spec in DIMENSIONS], FACT]:
        sides = [final_fact(store) if name == FACT else store.read(name) for store in (loadwise, one_pass)]
        columns = sides[0].columns
        signed = [side.select(*columns, F.lit(sign).alias("sign")) for side, sign in zip(sides, (1, -1), strict=True)]
        rows = signed[0].unionByName(signed[1]).groupBy(*columns).agg(
            F.count_if(F.col("sign") > 0).alias("left"), F.count_if(F.col("sign") < 0).alias("right"))
        counted = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(alias) for c, alias in (
            (F.col("left"), "loadwise_rows"), (F.col("right"), "one_pass_rows"),
            (F.abs(F.col("left") - F.col("right")), "differing_rows"))]).select(F.lit(name).alias("table_name"), "*")
        result = counted if result is None else result.unionByName(counted)
    return result


# Rows per stored table after a first load, in SQL (DuckDB).
STAR_FIRST_LOAD_SQL = """
SELECT 'silver' AS table_name, count(*) AS row_count FROM sales_landing
UNION ALL SELECT 'dim_model', count(DISTINCT model_id) FROM sales_landing
UNION ALL SELECT 'dim_branch', count(DISTINCT branch_id) FROM sales_landing
UNION ALL SELECT 'dim_dealer', count(DISTINCT dealer_id) FROM sales_landing
UNION ALL SELECT 'dim_date', count(DISTINCT date_id) FROM sales_landing
UNION ALL SELECT 'fact_sales', count(*) FROM sales_landing
"""


# Incremental loads in closed form (DuckDB): a code's key is its position in
# (first load, code) order; a dimension attribute comes from the latest load holding
# the code; a fact group's measures are its totals in the latest load holding it.
def _first_seen_keys_sql(code: str) -> str:
    return (f"(SELECT {code}, row_number() OVER (ORDER BY first_load, {code}) AS k FROM "
            f"(SELECT {code}, min(load_id) AS first_load FROM sales_landing "
            f"WHERE {code} IS NOT NULL GROUP BY 1))")


def _latest_load_name_sql(code: str, name: str) -> str:
    return (f"(SELECT {code}, {name} FROM (SELECT {code}, {name}, row_number() OVER ("
            f"PARTITION BY {code} ORDER BY load_id DESC, ingested_at DESC, {name} DESC NULLS LAST) AS rn "
            f"FROM sales_landing WHERE {code} IS NOT NULL) WHERE rn = 1)")


INCREMENTAL_DIM_MODEL_SQL = f"""
SELECT model_id, split_part(model_id, '-', 1) AS model_category, k AS model_key
FROM {_first_seen_keys_sql('model_id')}
"""

INCREMENTAL_DIM_BRANCH_SQL = f"""
SELECT k.branch_id, n.branch_name, k.k AS branch_key
FROM {_first_seen_keys_sql('branch_id')} k JOIN {_latest_load_name_sql('branch_id', 'branch_name')} n
  ON k.branch_id = n.branch_id
"""

INCREMENTAL_DIM_DATE_SQL = f"""
SELECT date_id, k AS date_key FROM {_first_seen_keys_sql('date_id')}
"""

INCREMENTAL_DIM_DEALER_SQL = f"""
WITH latest AS {_latest_load_name_sql('dealer_id', 'dealer_name')},
firsts AS (SELECT dealer_id, min(load_id) AS first_load FROM sales_landing
           WHERE dealer_id IS NOT NULL GROUP BY 1)
SELECT p.dealer_id, CASE WHEN l.dealer_id IS NOT NULL THEN l.dealer_name ELSE p.dealer_name END AS dealer_name,
       p.dealer_key
FROM dealer_dim_prior p LEFT JOIN latest l ON p.dealer_id = l.dealer_id
UNION ALL
SELECT f.dealer_id, l.dealer_name,
       (SELECT coalesce(max(dealer_key), 0) FROM dealer_dim_prior)
         + row_number() OVER (ORDER BY f.first_load, f.dealer_id) AS dealer_key
FROM firsts f JOIN latest l ON f.dealer_id = l.dealer_id
WHERE f.dealer_id NOT IN (SELECT dealer_id FROM dealer_dim_prior)
"""

_LATEST_GROUPS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id, dealer_id, branch_id, date_id
                               ORDER BY load_id DESC) AS rn
  FROM (SELECT model_id, dealer_id, branch_id, date_id, load_id,
               sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
        FROM sales_landing GROUP BY ALL)) WHERE rn = 1
"""

INCREMENTAL_STAR_LOAD_SQL = f"""
SELECT mk.k AS model_key, dk.k AS dealer_key, bk.k AS branch_key, tk.k AS date_key,
       g.revenue, g.units_sold,
       CASE WHEN g.units_sold <> 0 THEN g.revenue::DOUBLE / g.units_sold END AS rev_per_unit
FROM ({_LATEST_GROUPS_SQL}) g
LEFT JOIN {_first_seen_keys_sql('model_id')} mk ON g.model_id = mk.model_id
LEFT JOIN {_first_seen_keys_sql('dealer_id')} dk ON g.dealer_id = dk.dealer_id
LEFT JOIN {_first_seen_keys_sql('branch_id')} bk ON g.branch_id = bk.branch_id
LEFT JOIN {_first_seen_keys_sql('date_id')} tk ON g.date_id = tk.date_id
"""

GOLD_CATEGORY_FROM_INCREMENTAL_STAR_SQL = f"""
SELECT split_part(model_id, '-', 1) AS model_category, sum(revenue)::BIGINT AS revenue,
       sum(units_sold)::BIGINT AS units_sold, count(*) AS groups,
       CASE WHEN sum(units_sold) <> 0 THEN sum(revenue)::DOUBLE / sum(units_sold) END AS rev_per_unit
FROM ({_LATEST_GROUPS_SQL}) GROUP BY 1
"""

_LANDED_GROUPS = f"""
SELECT load_id, {", ".join(SALE_CODES)}, sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM sales_landing GROUP BY ALL
"""


def _keyed_sql(groups: str, columns: str) -> str:
    return f"""
SELECT mk.k AS model_key, dk.k AS dealer_key, bk.k AS branch_key, tk.k AS date_key, {columns}
FROM ({groups}) g
LEFT JOIN {_first_seen_keys_sql('model_id')} mk ON g.model_id = mk.model_id
LEFT JOIN {_first_seen_keys_sql('dealer_id')} dk ON g.dealer_id = dk.dealer_id
LEFT JOIN {_first_seen_keys_sql('branch_id')} bk ON g.branch_id = bk.branch_id
LEFT JOIN {_first_seen_keys_sql('date_id')} tk ON g.date_id = tk.date_id
"""


_RATIO = "CASE WHEN g.units_sold <> 0 THEN g.revenue::DOUBLE / g.units_sold END AS rev_per_unit"


def withdrawn_load_sql(load: int) -> str:
    """The fact after taking out a load, with the keys that all loads gave (DuckDB)."""
    return _keyed_sql(f"""
SELECT * FROM ({_LANDED_GROUPS}) WHERE load_id <> {load}
QUALIFY row_number() OVER (PARTITION BY {", ".join(SALE_CODES)} ORDER BY load_id DESC) = 1
""", f"g.revenue, g.units_sold, {_RATIO}")


# What the last load writes into a star that holds all others (DuckDB).
NEW_LOAD_SQL = _keyed_sql(f"""
SELECT *, row_number() OVER (PARTITION BY {", ".join(SALE_CODES)} ORDER BY load_id) = 1 AS is_new
FROM ({_LANDED_GROUPS}) QUALIFY load_id = max(load_id) OVER ()
""", f"g.revenue, g.units_sold, {_RATIO}, g.is_new")


# The columns of the published tables of a first load (DuckDB).
PUBLISHED_COLUMNS_SQL = """
WITH codes AS (SELECT 'dim_model' AS t, count(DISTINCT model_id) AS n, 0 AS unnamed FROM sales_landing
  UNION ALL SELECT 'dim_date', count(DISTINCT date_id), 0 FROM sales_landing
  UNION ALL SELECT 'dim_branch', count(*), count(*) - count(branch_name) FROM (
    SELECT branch_name FROM sales_landing WHERE branch_id IS NOT NULL QUALIFY row_number() OVER (
      PARTITION BY branch_id ORDER BY ingested_at DESC, branch_name DESC NULLS LAST) = 1)
  UNION ALL SELECT 'dim_dealer', count(*), count(*) - count(dealer_name) FROM (
    SELECT dealer_name FROM sales_landing WHERE dealer_id IS NOT NULL QUALIFY row_number() OVER (
      PARTITION BY dealer_id ORDER BY ingested_at DESC, dealer_name DESC NULLS LAST) = 1)),
columns AS (SELECT * FROM (VALUES
  ('dim_model', 1, 'model_id', 'string', false), ('dim_model', 2, 'model_category', 'string', false),
  ('dim_model', 3, 'model_key', 'bigint', false), ('dim_branch', 1, 'branch_id', 'string', false),
  ('dim_branch', 2, 'branch_name', 'string', true), ('dim_branch', 3, 'branch_key', 'bigint', false),
  ('dim_dealer', 1, 'dealer_id', 'string', false), ('dim_dealer', 2, 'dealer_name', 'string', true),
  ('dim_dealer', 3, 'dealer_key', 'bigint', false), ('dim_date', 1, 'date_id', 'string', false),
  ('dim_date', 2, 'date_key', 'bigint', false)) v(table_name, position, column_name, data_type, is_name))
SELECT table_name, position, column_name, data_type, n AS row_count,
       CASE WHEN is_name THEN unnamed ELSE 0 END AS null_count
FROM columns JOIN codes ON t = table_name
UNION ALL
SELECT 'fact_sales', position, column_name, data_type, n, nulls[position] FROM (
  SELECT count(*) AS n, [count(*) - count(revenue), count(*) - count(units_sold),
         count(*) - count(CASE WHEN units_sold <> 0 THEN revenue END), count(*) - count(branch_id),
         count(*) - count(dealer_id), count(*) - count(date_id), count(*) - count(model_id)] AS nulls
  FROM sales_landing) CROSS JOIN (VALUES
  (1, 'revenue', 'bigint'), (2, 'units_sold', 'bigint'), (3, 'rev_per_unit', 'double'), (4, 'branch_key', 'bigint'),
  (5, 'dealer_key', 'bigint'), (6, 'date_key', 'bigint'), (7, 'model_key', 'bigint')) v(position, column_name, data_type)
"""

# What comparing two equal stars over the landing gives (DuckDB).
STARS_AGREE_SQL = f"""
SELECT 'fact_sales' AS table_name, count(*) AS loadwise_rows, count(*) AS one_pass_rows, 0 AS differing_rows
FROM (SELECT DISTINCT {", ".join(SALE_CODES)} FROM sales_landing)
{"".join(f"UNION ALL SELECT '{spec.table}', count(DISTINCT {spec.code}), count(DISTINCT {spec.code}), 0 FROM sales_landing "
         for spec in DIMENSIONS)}
"""
