"""Runnable jobs: each takes a session and the folder holding the source tables and
returns its result as a DataFrame.

Jobs that store tables write them under :func:`starforge.session.warehouse_dir`, a
fresh folder on shared storage per run unless ``starforge.warehouse.dir`` names one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.columns import conform_entity as conform_entity_op
from starforge.functions.columns import (amount_to_units, date_code, parse_sold_on, split_prefix,
                                         unit_ratio)
from starforge.operators import keys, members, merge, quality
from starforge.plans import (audits, changes, cleansing, dated_star, estimates, history, masters, order_star,
                             portal, prior, reports, silver, star, two_sources)
from starforge.plans import dimensions as dimplans
from starforge.plans.facts import FACT_COLUMNS, fact_rows, grain_fact
from starforge.plans.silver import enrich, silver_checks
from starforge.session import warehouse_dir
from starforge.streaming import landing as streaming
from starforge.streaming import portal as portal_streaming
from starforge.streaming import star as star_streaming
from starforge.sources import bronze, schemas
from starforge.sources.tables import (TableStore, append_parquet, describe_columns, read_dealer_prior,
                                      read_landing, read_load_batches, read_portal,
                                      source_table)
from starforge.sources.tables import scan_path_sql as scan_path_sql_op
from starforge.sources.tables import scan_table as scan_table_op


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, warehouse_dir(spark))


# --- Bronze to silver -----------------------------------------------------------

def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich every landed sale and replace the silver folder; returns stored silver.

    The three data checks (NULL profile, rows without a dealer name, branch named as
    the dealer) are stored beside silver as reports; they remove nothing.
    """
    store = _store(spark)
    store.write(enrich(read_landing(spark, source_dir)), star.SILVER)
    silver = store.read(star.SILVER)
    for name, report in silver_checks(silver).items():
        store.write(report, f"silver_check_{name}")
    return store.read(star.SILVER).select(*schemas.SILVER_COLUMNS)


# --- First-load dimensions and fact ---------------------------------------------

def _first_load_dimension(spark: SparkSession, source_dir: str,
                          spec: dimplans.DimensionSpec) -> DataFrame:
    store = _store(spark)
    dims = star.store_dimensions(store, read_landing(spark, source_dir), (spec,))
    return dims[spec.table].select(*spec.columns)


def dim_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model dimension from all landed sales: category from the code, keys 1..n."""
    return _first_load_dimension(spark, source_dir, dimplans.DIM_MODEL)


def dim_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Branch dimension from all landed sales: latest landed name, keys 1..n."""
    return _first_load_dimension(spark, source_dir, dimplans.DIM_BRANCH)


def dim_dealer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dealer dimension from all landed sales: latest landed name, keys 1..n."""
    return _first_load_dimension(spark, source_dir, dimplans.DIM_DEALER)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key-only date dimension of the observed date codes, keys 1..n."""
    return _first_load_dimension(spark, source_dir, dimplans.DIM_DATE)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One fact row per landed sale with the keys of the first-load dimensions.

    The dimensions are stored first; the fact is stored after them and read back.
    """
    store = _store(spark)
    landing = read_landing(spark, source_dir)
    dims = star.store_dimensions(store, landing)
    store.write(fact_rows(landing, dims), star.FACT)
    return store.read(star.FACT).select(*FACT_COLUMNS)


def star_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing to silver, four dimensions and fact in one run; rows per stored table."""
    return star.first_load(read_landing(spark, source_dir), _store(spark))


# --- Silver checks and variants -------------------------------------------------

def silver_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every silver column, in one pass."""
    return quality.null_profile(enrich(read_landing(spark, source_dir)))


def dealer_name_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows whose dealer has no name."""
    return quality.filter_null(enrich(read_landing(spark, source_dir)), "dealer_name")


def branch_named_as_dealer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows whose branch name equals the dealer name exactly."""
    return quality.filter_equal_columns(enrich(read_landing(spark, source_dir)),
                                        "branch_name", "dealer_name")


def silver_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write silver partitioned by load; rows and revenue per stored partition."""
    path = f"{warehouse_dir(spark)}/silver_by_load"
    silver.write_silver_partitioned(read_landing(spark, source_dir), path)
    return silver.partition_summary(spark, path)


def silver_cleansed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver with tidy text, each delivery once and corrections in place of originals; what was
    removed is stored with the reason."""
    return cleansing.store_cleansed(read_landing(spark, source_dir), _store(spark))


def silver_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows fit for the star; the rest is stored as a quarantine with reasons."""
    return silver.store_validated(enrich(read_landing(spark, source_dir)),
                                  _store(spark)).select(*schemas.SILVER_COLUMNS)


# --- Reports ----------------------------------------------------------------------

def gold_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units, rows and revenue per unit (from the sums) per model category."""
    return reports.revenue_by_category(read_landing(spark, source_dir))


def gold_revenue_by_dealer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per dealer code, labelled with the dealer's most recently landed name."""
    return reports.revenue_by_dealer(read_landing(spark, source_dir))


def gold_revenue_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per branch code, labelled with the branch's most recently landed name."""
    return reports.revenue_by_branch(read_landing(spark, source_dir))


def gold_monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per sale month and model category; NULL month or category are groups."""
    return reports.monthly_category_revenue(read_landing(spark, source_dir))


def top_dealers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k dealers with the highest revenue per sale month (ties by dealer code)."""
    return reports.top_dealers_by_month(read_landing(spark, source_dir))


def dealer_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dealer's monthly revenue against the calendar month before."""
    return reports.dealer_month_over_month(read_landing(spark, source_dir))


def dealer_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dealer's revenue per valid sale day and the running total to that day."""
    return reports.dealer_running_revenue(read_landing(spark, source_dir))


def revenue_rollup_category_dealer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per (category, dealer), per category, and in total, in one aggregation."""
    return reports.revenue_rollup_category_dealer(read_landing(spark, source_dir))


def category_share_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each model category's share of a branch's revenue."""
    return reports.category_share_by_branch(read_landing(spark, source_dir))


def top_models_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k models with the most units per category (ties by model code)."""
    return reports.top_models_by_category(read_landing(spark, source_dir))


def model_category_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model categories with their number of distinct models and of sale rows."""
    return reports.model_category_catalog(read_landing(spark, source_dir))


def dealer_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dealer's first and last valid sale day, active days and rows."""
    return reports.dealer_activity_span(read_landing(spark, source_dir))


def dealer_skew_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k dealers with the most rows and their share of all rows."""
    return reports.dealer_skew_report(read_landing(spark, source_dir))


def fact_sales_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales summed to the four-code grain (NULL matching NULL), ratio from the sums."""
    return reports.fact_sales_grain(read_landing(spark, source_dir))


def dim_date_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each observed date code described as a calendar day (NULLs when not a valid day)."""
    return reports.date_calendar(read_landing(spark, source_dir))


def denormalized_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first-load fact joined back to its dimensions: one wide row per sale."""
    return reports.denormalized_sales(read_landing(spark, source_dir))


# --- Audits -----------------------------------------------------------------------

def dealer_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (dealer code, dealer name) pairs, NULL a value on either side, with the
    number of rows carrying each."""
    return audits.dealer_members(read_landing(spark, source_dir))


def landing_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full landing rows that arrived more than once, with their number of copies."""
    return audits.landing_exact_duplicates(read_landing(spark, source_dir))


def dealer_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dealers sent under more than one name (NULL counting) within one load."""
    return audits.dealer_name_conflicts(read_landing(spark, source_dir))


def fact_grain_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-code groups (NULL matching NULL) holding more than one row."""
    return audits.fact_grain_collisions(read_landing(spark, source_dir))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per monthly load: rows, revenue, late, future and undated rows, rows missing a
    code, and distinct dealers. Loads without rows report zeros."""
    return audits.load_reconciliation(read_landing(spark, source_dir),
                                      read_load_batches(spark, source_dir))


def dealer_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spellings of one dealer name that differ only in case or surrounding spaces."""
    return audits.dealer_name_variants(read_landing(spark, source_dir))


def resent_sales_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales (all descriptive fields equal, NULL matching NULL) sent in several loads
    with different revenue; revenue of the first and of the last load."""
    return audits.resent_sales_corrections(read_landing(spark, source_dir))


def late_rows_by_dealer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-arriving rows and their revenue per dealer and load."""
    return audits.late_rows_by_dealer(read_landing(spark, source_dir), read_load_batches(spark, source_dir))


def month_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale month: revenue landed on time (in its load's period) and late, the late
    rows, and the last load that touched the month."""
    return audits.month_revenue_restatements(read_landing(spark, source_dir),
                                             read_load_batches(spark, source_dir))


def fact_orphan_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose code is NULL (so whose fact key is NULL), per key column; one pass."""
    return audits.fact_orphan_key_counts(read_landing(spark, source_dir))


# --- Estimates --------------------------------------------------------------------

def approx_distinct_models_per_dealer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct model codes per dealer."""
    return estimates.distinct_models_per_dealer(read_landing(spark, source_dir))


def approx_distinct_dealers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active dealers per valid sale month."""
    return estimates.distinct_dealers_by_month(read_landing(spark, source_dir))


def approx_rev_per_unit_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of revenue per unit within each category."""
    return estimates.rev_per_unit_quantiles(read_landing(spark, source_dir))


def approx_heavy_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Models holding at least ``share`` of the rows that carry a model code."""
    return estimates.heavy_models(read_landing(spark, source_dir))


# --- Stored dealer dimension --------------------------------------------------------

def new_dealers_vs_prior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed dealers the stored dimension lacks, with the keys they would receive."""
    return prior.new_dealers(read_landing(spark, source_dir),
                             read_dealer_prior(spark, source_dir))


def existing_dealers_vs_prior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rows whose dealer landed again, with the stored and latest names."""
    return prior.existing_dealers(read_landing(spark, source_dir),
                                  read_dealer_prior(spark, source_dir))


def next_dealer_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """First free key of the stored dealer dimension."""
    return prior.next_dealer_key(read_dealer_prior(spark, source_dir))


def dealer_dim_upsert_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 upsert of the whole landing into the stored dealer dimension."""
    return prior.upsert_once(read_landing(spark, source_dir),
                             read_dealer_prior(spark, source_dir), _store(spark))


def prior_dim_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per stored dealer code: the row with the smallest key, and the other keys
    of that code (ascending) that a repair would drop."""
    return prior.repair_duplicates(read_dealer_prior(spark, source_dir))


# --- Portal -----------------------------------------------------------------------

def portal_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per record number: its version with the latest receipt time."""
    return portal.latest_versions(read_portal(spark, source_dir))


def conform_portal_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current portal records in the landing shape; failures are stored as quarantine."""
    store = _store(spark)
    current = portal.latest_versions(read_portal(spark, source_dir))
    store.write(portal.quarantine(current), "portal_quarantine")
    store.write(portal.conform(current), "portal_conformed")
    return store.read("portal_conformed").select(*portal.CONFORMED_COLUMNS)


def portal_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current versions whose amount or sale day does not parse, with the reasons."""
    return portal.quarantine(portal.latest_versions(read_portal(spark, source_dir)))


def portal_record_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records received in several versions and whether the amount text changed between
    the first and the last version."""
    return portal.record_revisions(read_portal(spark, source_dir))


def portal_landing_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-code groups (no NULL part) reported by both sources, with each side's rows
    and revenue, to catch double counting before the sources are combined."""
    conformed = portal.conform(portal.latest_versions(read_portal(spark, source_dir)))
    return portal.landing_overlap(read_landing(spark, source_dir), conformed)


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land both sources unchanged into one bronze table (appending, created if missing)."""
    path = f"{warehouse_dir(spark)}/bronze"
    rows = portal.bronze_rows(read_landing(spark, source_dir), read_portal(spark, source_dir))
    append_parquet(rows, path)
    return spark.read.parquet(path)


# --- Incremental loads ------------------------------------------------------------

def bronze_land_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the files of both systems in bronze, each delivered twice; rows per file delivered and
    landed."""
    store = _store(spark)
    for _ in range(2):
        bronze.land_files(store, read_landing(spark, source_dir), "dms", F.col("source_file"))
        bronze.land_files(store, read_portal(spark, source_dir), "portal", F.date_format("received_at", "yyyy-MM-dd"))
    return bronze.account_for_files(store)


def conformed_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """One master list of dealers, branches and models from both source systems."""
    return masters.conformed_entities(read_landing(spark, source_dir), read_portal(spark, source_dir))


def silver_record_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated history of conformed portal records, so that every correction stays traceable."""
    return masters.record_history(_store(spark), read_portal(spark, source_dir))


def _incremental_dimension(spark: SparkSession, source_dir: str,
                           spec: dimplans.DimensionSpec) -> DataFrame:
    store = _store(spark)
    star.incremental_load(read_landing(spark, source_dir), store, (spec,), with_fact=False)
    return star.read_dimensions(store, (spec,))[spec.table].select(*spec.columns)


def incremental_dim_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model dimension kept current load by load; stored keys never change."""
    return _incremental_dimension(spark, source_dir, dimplans.DIM_MODEL)


def incremental_dim_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Branch dimension kept current load by load (type 1 names)."""
    return _incremental_dimension(spark, source_dir, dimplans.DIM_BRANCH)


def incremental_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension kept current load by load."""
    return _incremental_dimension(spark, source_dir, dimplans.DIM_DATE)


def incremental_dim_dealer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every load merged in order into the previously stored dealer dimension."""
    store = _store(spark)
    star.seed_dimension(store, dimplans.DIM_DEALER, read_dealer_prior(spark, source_dir))
    star.incremental_load(read_landing(spark, source_dir), store, (dimplans.DIM_DEALER,),
                          with_fact=False)
    return star.read_dimensions(store, (dimplans.DIM_DEALER,))[
        dimplans.DIM_DEALER.table].select(*dimplans.DIM_DEALER.columns)


def dim_dealer_overwrite_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dealer dimension replaced by each load's dealers, reusing keys still present."""
    return star.overwrite_loads(read_landing(spark, source_dir), _store(spark),
                                dimplans.DIM_DEALER).select(*dimplans.DIM_DEALER.columns)


def incremental_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """All monthly loads applied in order to the stored star; the final grain fact."""
    store = _store(spark)
    star.incremental_load(read_landing(spark, source_dir), store)
    return star.final_fact(store)


def star_load_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each load interrupted after the dimensions and rerun; equals an uninterrupted run."""
    store = _store(spark)
    star.incremental_load(read_landing(spark, source_dir), store, replay=True)
    return star.final_fact(store)


def gold_category_from_incremental_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by model category read from the star that the monthly loads build.

    The star is caught up over all loads in one pass and read back the way a reporting tool
    reads it: the fact joined to the model dimension.
    """
    store = _store(spark)
    star.apply_load(store, read_landing(spark, source_dir))
    return reports.category_from_star(star.final_fact(store), store.read(dimplans.DIM_MODEL.table))


def apply_new_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly job: bring the stored star up to the newest load and return the fact rows that
    this load wrote.

    With a fixed warehouse the star usually lacks the newest load only. Older loads that it lacks
    too are caught up first, in one pass. Running the job again writes nothing.
    """
    store = _store(spark)
    landing = read_landing(spark, source_dir)
    *_, newest = star.load_ids(landing) or [0]
    star.apply_load(store, landing.where(F.col("load_id") < newest))
    star.apply_load(store, star.load_batch(landing, newest))
    return star.written_by(store, newest)


def withdraw_load(spark: SparkSession, source_dir: str, load: int = 18) -> DataFrame:
    """Take a faulty load back out of the stored star; returns the fact that remains."""
    store = _store(spark)
    star.apply_load(store, read_landing(spark, source_dir))
    star.withdraw_load(store, load)
    return star.final_fact(store)


def star_overwrite_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole star in overwrite mode over every load; the final fact, one row per sale."""
    return star.overwrite_star(read_landing(spark, source_dir), _store(spark))


def fact_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each load inserted into or altered in the stored fact, with the measures before."""
    store = _store(spark)
    star.apply_load(store, read_landing(spark, source_dir))
    changes.store_changes(store)
    return changes.changes_after(store)


def monthly_report_as_of_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue as the star reported it after each load, beside what had landed by then."""
    store = _store(spark)
    star.apply_load(store, read_landing(spark, source_dir))
    return changes.reports_after_each_load(store)


def fact_sales_type2(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact on dated dimensions: each sale keeps the dealer and branch names valid when it
    landed."""
    store = _store(spark)
    dated_star.apply_dated_loads(store, read_landing(spark, source_dir), read_load_batches(spark, source_dir))
    return dated_star.dated_fact(store)


def star_takeover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take over the dealer dimension that an earlier system left, repair its doubled dealers and
    load the fact on it."""
    return prior.take_over(read_landing(spark, source_dir), read_dealer_prior(spark, source_dir), _store(spark))


def order_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load order lines into a star of orders, customers, parts and suppliers, and read every line back
    with its members' attributes."""
    def table(name: str, **columns: str) -> DataFrame:
        return spark.read.parquet(source_table(source_dir, name)).select(
            *[F.col(source).alias(target) for target, source in columns.items()])

    store = _store(spark)
    order_star.load_order_lines(
        store,
        table("lineitem", order_id="l_orderkey", part_id="l_partkey", supplier_id="l_suppkey",
              revenue="l_extendedprice", units_sold="l_quantity"),
        table("orders", order_id="o_orderkey", customer_id="o_custkey", order_date="o_orderdate"),
        table("customer", customer_id="c_custkey", customer_name="c_name"),
        table("part", part_id="p_partkey", part_brand="p_brand"),
        table("supplier", supplier_id="s_suppkey", supplier_name="s_name"))
    return order_star.described_lines(store)


def revenue_by_dealer_bucketed(spark: SparkSession, source_dir: str, buckets: int = 64) -> DataFrame:
    """Revenue by dealer from a stored fact and dealer dimension that are both bucketed by dealer key,
    for dimensions too large to broadcast: reports join them without shuffling the fact."""
    store = _store(spark)
    landing = read_landing(spark, source_dir)
    dims = star.store_dimensions(store, landing)
    spec = dimplans.DIM_DEALER
    fact = store.write_bucketed(fact_rows(landing, dims), "fact_sales_by_dealer", spec.key, buckets)
    dealers = store.write_bucketed(dims[spec.table], "dim_dealer_by_key", spec.key, buckets)
    return reports.gold_summary(fact, {spec.table: dealers}, [spec.code, spec.attribute])


def gold_star_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star of a first load as five tables of the schema ``gold``; returns what SQL
    users see of each column."""
    store = _store(spark)
    star.first_load(read_landing(spark, source_dir), store)
    return describe_columns(spark, star.publish_star(store))


def incremental_star_load_backfill_equivalence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star built load by load and in one pass, compared in every column of all five tables."""
    landing = read_landing(spark, source_dir)
    root = warehouse_dir(spark)
    stores = [TableStore(spark, f"{root}/{name}") for name in ("load_by_load", "one_pass")]
    star.incremental_load(landing, stores[0])
    star.apply_load(stores[1], landing)
    return star.compare_stars(*stores)


# --- Dealer history -----------------------------------------------------------------

def dealer_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated history of dealer names (type 2), stored after each load."""
    store = _store(spark)
    landing = read_landing(spark, source_dir)
    calendar = {r.load_id: r.landed_at for r in
                read_load_batches(spark, source_dir).select("load_id", "landed_at").collect()}
    for lid in star.load_ids(landing):
        history.apply_history_load(store, star.load_batch(landing, lid), calendar[lid])
    return store.read_or_empty("dealer_history", history.HISTORY_SCHEMA)


def dim_branch_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated history of branch names (type 2), stored after each load."""
    store, spec = _store(spark), dimplans.DIM_BRANCH
    landing = read_landing(spark, source_dir)
    calendar = {r["load_id"]: r["landed_at"] for r in read_load_batches(spark, source_dir).collect()}
    for load in star.load_ids(landing):
        history.apply_history_load(store, star.load_batch(landing, load), calendar[load], "branch_history", spec)
    return store.read_or_empty("branch_history", history.history_schema(spec))


def dealer_name_as_of(spark: SparkSession, source_dir: str,
                      as_of: str = "2022-07-01 00:00:00") -> DataFrame:
    """Each dealer's name as it stood at ``as_of``, from the type 2 history."""
    full = history.history_in_one_pass(read_landing(spark, source_dir),
                                       read_load_batches(spark, source_dir))
    return history.name_as_of(full, as_of)


def dealer_changes_per_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dealers new, renamed, unchanged and absent in each load."""
    return history.changes_per_load(read_landing(spark, source_dir),
                                    read_load_batches(spark, source_dir))


# --- Streaming ------------------------------------------------------------------------

def _landing_files(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/sales_landing*.parquet"


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str, TableStore]:
    root = f"{warehouse_dir(spark)}/streams/{name}"
    return f"{root}/out", f"{root}/checkpoint", TableStore(spark, f"{root}/tables")


def stream_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver kept current from the landing stream, appended file by file."""
    out, ck, _ = _stream_paths(spark, "silver")
    return streaming.stream_silver(spark, _landing_files(source_dir), out, ck).select(
        *schemas.SILVER_COLUMNS)


def stream_dedup_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows with exact repeats dropped before they reach silver."""
    out, ck, _ = _stream_paths(spark, "dedup")
    return streaming.stream_dedup_landing(spark, _landing_files(source_dir), out, ck).select(
        *schemas.LANDING_COLUMNS)


def stream_dealer_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dealer dimension upserted from each micro-batch; the latest landed name wins."""
    _, ck, store = _stream_paths(spark, "dealer_latest")
    return streaming.stream_dealer_latest(spark, _landing_files(source_dir), store, ck)


def stream_fact_grain_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running totals per four-code group, stored after each micro-batch."""
    _, ck, store = _stream_paths(spark, "grain_totals")
    return streaming.stream_fact_grain_totals(spark, _landing_files(source_dir), store, ck)


def stream_rows_per_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing progress per load: rows, revenue, latest landing time."""
    _, ck, store = _stream_paths(spark, "rows_per_load")
    return streaming.stream_rows_per_load(spark, _landing_files(source_dir), store, ck)


def stream_dealer_daily_revenue_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue per dealer in landing-time windows closed by a watermark."""
    out, ck, _ = _stream_paths(spark, "dealer_daily")
    return streaming.stream_dealer_daily_revenue(spark, _landing_files(source_dir), out, ck)


def stream_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole star kept current from the landing stream, read back with its members' names."""
    _, ck, store = _stream_paths(spark, "star")
    return star_streaming.stream_star(spark, _landing_files(source_dir), store, ck)


def stream_portal_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portal feed conformed continuously; newer record versions replace older ones."""
    _, ck, store = _stream_paths(spark, "portal_conform")
    return portal_streaming.stream_portal_conform(
        spark, f"{source_dir.rstrip('/')}/portal_sales*.parquet", store, ck)


def star_with_portal_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """One star from both systems, every monthly load applied in order: the current totals
    per source and key group, to report what each system contributes."""
    store = _store(spark)
    batches = read_load_batches(spark, source_dir)
    landing = read_landing(spark, source_dir)
    two_sources.load_sources(store, landing, read_portal(spark, source_dir), batches)
    return two_sources.totals_by_source(store, star.load_ids(batches))


def two_source_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One star from both systems, as above, with their totals added up per key group."""
    return two_sources.totals_of_both(star_with_portal_by_source(spark, source_dir))


# --- Backfills ------------------------------------------------------------------------

def star_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star after every load, caught up in one pass and stored (dimensions first);
    equal to applying the loads one by one. Returns the grain fact."""
    store = _store(spark)
    star.apply_load(store, read_landing(spark, source_dir))
    return star.final_fact(store)


def dealer_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type 2 dealer history after every load, derived in one pass and stored;
    equal to merging the loads one by one."""
    store = _store(spark)
    store.write(history.history_in_one_pass(read_landing(spark, source_dir),
                                            read_load_batches(spark, source_dir)),
                "dealer_history_backfill")
    return store.read("dealer_history_backfill").select(*history.HISTORY_COLUMNS)


# --- Building blocks, each run over the source tables -------------------------------
# One job per building block of the pipeline, so each can be run and checked alone.

def scan_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole landing folder with its declared schema."""
    return read_landing(spark, source_dir)


def scan_path_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dealer codes and names queried by path in SQL, with no table registered."""
    return scan_path_sql_op(spark, source_table(source_dir, "sales_landing"),
                            ["dealer_id", "dealer_name"])


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Some columns of the landing read through the session catalog."""
    read_landing(spark, source_dir).createOrReplaceTempView("sales_landing")
    return scan_table_op(spark, "sales_landing", ["model_id", "revenue", "units_sold"])


def scan_or_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored dealer dimension, or zero rows of its shape when none is stored."""
    store = _store(spark)
    missing = store.read_or_empty("dim_dealer", dimplans.DIM_DEALER.schema)
    store.write(read_dealer_prior(spark, source_dir), "dim_dealer")
    return store.read_or_empty("dim_dealer", dimplans.DIM_DEALER.schema).unionByName(missing)


def sink_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver written over a Parquet folder and read back."""
    return silver.write_silver(read_landing(spark, source_dir),
                               f"{warehouse_dir(spark)}/silver_folder")


def sink_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver stored as a table version, exposed under a catalog name, read back."""
    store = _store(spark)
    store.write(enrich(read_landing(spark, source_dir)), star.SILVER)
    store.register(star.SILVER, "silver_sales_table")
    return spark.table("silver_sales_table").select(*schemas.SILVER_COLUMNS)


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver's derived columns added in place, then the fact's measure projection."""
    silver_rows = read_landing(spark, source_dir).withColumns({
        "model_category": split_prefix("model_id"),
        "rev_per_unit": unit_ratio("revenue", "units_sold")})
    return silver_rows.select("revenue", "units_sold", "rev_per_unit", "model_category",
                              F.lit("dms").alias("source"))


def _dealer_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return prior.landed_dealers(read_landing(spark, source_dir))


def lookup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landed dealer with its key in the stored dimension, or NULL."""
    return members.lookup_keys(_dealer_candidates(spark, source_dir),
                               read_dealer_prior(spark, source_dir), "dealer_id", "dealer_key")


def existing_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed dealers that found a stored key, with the landing's names."""
    return members.existing_members(lookup_keys(spark, source_dir), "dealer_key")


def new_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed dealers the stored dimension lacks."""
    return members.new_members(_dealer_candidates(spark, source_dir),
                               read_dealer_prior(spark, source_dir), "dealer_id")


def union_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """New dealers (numbered after the stored maximum) together with the existing ones."""
    prior_dim = read_dealer_prior(spark, source_dir)
    new = keys.assign_keys(new_members(spark, source_dir), "dealer_id", "dealer_key",
                           prior_dim, label="union-members")
    return members.union_members(new.select("dealer_id", "dealer_name", "dealer_key"),
                                 existing_members(spark, source_dir))


def distinct_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (dealer code, dealer name) tuples of the landing."""
    return members.distinct_members(read_landing(spark, source_dir), ["dealer_id", "dealer_name"])


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with the keys of the four first-load dimensions (nothing stored)."""
    landing = read_landing(spark, source_dir)
    dims = dimplans.first_load_dimensions(landing)
    return fact_rows(landing, dims)


def split_prefix_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landed model code with the text before its first '-'."""
    return read_landing(spark, source_dir).select(
        "model_id", split_prefix("model_id").alias("model_category"))


def unit_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and their ratio for every landed sale."""
    return read_landing(spark, source_dir).select(
        "revenue", "units_sold", unit_ratio("revenue", "units_sold").alias("rev_per_unit"))


def upsert_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 merge on the dealer code: the repaired stored dimension takes every
    landed dealer's latest name; new dealers get keys after the largest ever stored, which
    the repair may have dropped."""
    stored = read_dealer_prior(spark, source_dir)
    target = prior.repair_duplicates(stored).select(*dimplans.DIM_DEALER.columns)
    latest = _dealer_candidates(spark, source_dir)
    looked_up = members.lookup_keys(latest, target, "dealer_id", "dealer_key")
    found = members.existing_members(looked_up, "dealer_key")
    new = keys.assign_keys(looked_up.where(F.col("dealer_key").isNull()).drop("dealer_key"),
                           "dealer_id", "dealer_key", stored, label="scd1")
    source = found.unionByName(new.select(*dimplans.DIM_DEALER.columns))
    return merge.upsert_scd1(target, source.select(*dimplans.DIM_DEALER.columns), "dealer_id")


def upsert_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grain fact of the first 18 loads upserted with the grain fact of the later loads,
    matched on all four keys NULL-safely: later totals replace earlier ones."""
    landing = read_landing(spark, source_dir)
    dims = dimplans.first_load_dimensions(landing)
    early = grain_fact(landing.where(F.col("load_id") <= 18), dims)
    late = grain_fact(landing.where(F.col("load_id") > 18), dims)
    return merge.upsert_composite(early, late, schemas.FACT_KEYS, check_unique=True)


def create_or_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimensions created on the first run and merged on the second; returns the
    dealer dimension, unchanged by the second run."""
    store = _store(spark)
    landing = read_landing(spark, source_dir)
    star.store_dimensions(store, landing)
    return star.store_dimensions(store, landing)[dimplans.DIM_DEALER.table]


def conform_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current portal records mapped onto the sales entity by a column mapping."""
    current = portal.latest_versions(read_portal(spark, source_dir))
    mapping = {"model_id": F.upper(F.trim("model_code")), "dealer_id": F.upper(F.trim("dealer_code")),
               "dealer_name": "dealer_label", "branch_id": F.upper(F.trim("branch_code")),
               "branch_name": "branch_label", "units_sold": "qty", "ingested_at": "received_at",
               "revenue": amount_to_units("amount"), "date_id": date_code(parse_sold_on("sold_on"))}
    return conform_entity_op(current, mapping, schemas.SALES_LANDING)


def gold_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-load fact summarised by model category and dealer name."""
    landing = read_landing(spark, source_dir)
    dims = dimplans.first_load_dimensions(landing)
    return reports.gold_summary(fact_rows(landing, dims), dims,
                                ["model_category", "dealer_name"])
