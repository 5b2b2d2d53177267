"""The web-portal feed: current versions, conforming to the sales entity, quarantine.

The portal resends a record under the same record number with a later receipt time;
the current version is the latest one. It is conformed to the landing's shape (the
common sales entity) so both sources can feed one star: codes trimmed and
upper-cased, the sale day parsed from 'yyyy-mm-dd' or 'dd/mm/yyyy', the amount text
parsed to whole currency units. A current version that does not parse goes to the
quarantine; an older version is never used in its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.columns import (amount_parses, amount_to_units, date_code,
                                         normalize_code, parse_sold_on)
from starforge.sources import schemas
from starforge.sources.tables import union_sources

PORTAL_COLUMNS = schemas.PORTAL_SALES.fieldNames()
CONFORMED_COLUMNS = ["record_id", "model_id", "dealer_id", "dealer_name", "branch_id",
                     "branch_name", "date_id", "revenue", "units_sold", "received_at"]


def latest_versions(portal: DataFrame) -> DataFrame:
    """One row per record number: its version with the latest receipt time.

    ``max`` over a struct led by the receipt time picks that version; rows equal in
    record number and receipt time are copies, so ties are harmless. The aggregate
    is combined map-side.
    """
    rest = [c for c in PORTAL_COLUMNS if c not in ("record_id", "received_at")]
    picked = portal.groupBy("record_id").agg(
        F.max(F.struct("received_at", *rest)).alias("_v"))
    return picked.select("record_id", *[F.col(f"_v.{c}").alias(c) for c in rest],
                         F.col("_v.received_at").alias("received_at"))


def with_parse_status(current: DataFrame) -> DataFrame:
    day = parse_sold_on("sold_on")
    return current.withColumn("_day", day).withColumn(
        "bad_amount", ~amount_parses("amount")).withColumn(
        "bad_sold_on", F.col("_day").isNull())


def conform(current: DataFrame) -> DataFrame:
    """Current versions that parse, in the shape of the sales landing."""
    checked = with_parse_status(current)
    ok = checked.where(~F.col("bad_amount") & ~F.col("bad_sold_on"))
    return ok.select(
        "record_id",
        normalize_code("model_code").alias("model_id"),
        normalize_code("dealer_code").alias("dealer_id"),
        F.col("dealer_label").alias("dealer_name"),
        normalize_code("branch_code").alias("branch_id"),
        F.col("branch_label").alias("branch_name"),
        date_code("_day").alias("date_id"),
        amount_to_units("amount").alias("revenue"),
        F.col("qty").cast("long").alias("units_sold"),
        "received_at")


def quarantine(current: DataFrame) -> DataFrame:
    """Current versions whose amount or sale day does not parse, with the reasons."""
    checked = with_parse_status(current)
    return checked.where(F.col("bad_amount") | F.col("bad_sold_on")).select(
        "record_id", "received_at", "amount", "sold_on", "bad_amount", "bad_sold_on")


def record_revisions(portal: DataFrame) -> DataFrame:
    """Records received in several versions and whether the amount text changed
    between the first and the last version."""
    per = portal.groupBy("record_id").agg(
        F.countDistinct("received_at").alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min(F.struct("received_at", "amount")).alias("_first"),
        F.max(F.struct("received_at", "amount")).alias("_last"))
    out = per.where(F.col("versions") >= 2).select(
        "record_id", "versions", "first_received_at", "last_received_at",
        F.col("_first.amount").alias("first_amount"),
        F.col("_last.amount").alias("last_amount"))
    return out.withColumn("amount_changed",
                          ~F.col("first_amount").eqNullSafe(F.col("last_amount")))


def landing_overlap(landing: DataFrame, conformed: DataFrame) -> DataFrame:
    """Four-code groups (no NULL part) reported by both sources, with each side's rows
    and revenue, to catch double counting before the sources are combined."""
    codes = ["model_id", "dealer_id", "branch_id", "date_id"]
    present = None
    for c in codes:
        term = F.col(c).isNotNull()
        present = term if present is None else present & term
    land = landing.where(present).groupBy(*codes).agg(
        F.count(F.lit(1)).alias("landing_rows"), F.sum("revenue").alias("landing_revenue"))
    port = conformed.where(present).groupBy(*codes).agg(
        F.count(F.lit(1)).alias("portal_rows"), F.sum("revenue").alias("portal_revenue"))
    return land.join(port, codes, "inner").select(
        *codes, "landing_rows", "landing_revenue", "portal_rows", "portal_revenue")


def bronze_rows(landing: DataFrame, portal: DataFrame) -> DataFrame:
    """Rows of both sources, unchanged, stacked by column name and labelled by source."""
    return union_sources({"dms": landing, "portal": portal}, "source")


# SQL (DuckDB) statements of the portal results.
_LATEST_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) AS rn
               FROM portal_sales) WHERE rn = 1
"""
_PARSED_SQL = f"""
SELECT *,
  coalesce(regexp_full_match(amount, '-?([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)\\.[0-9]{{2}}'), false) AS amount_ok,
  coalesce(
    CASE WHEN regexp_full_match(sold_on, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND NOT starts_with(sold_on, '0000')
         THEN CAST(try_strptime(sold_on, '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(sold_on, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND NOT ends_with(sold_on, '/0000')
         THEN CAST(try_strptime(sold_on, '%d/%m/%Y') AS DATE) END) AS day
FROM ({_LATEST_SQL})
"""

PORTAL_LATEST_VERSION_SQL = f"""
SELECT record_id, model_code, dealer_code, dealer_label, branch_code, branch_label, sold_on,
       amount, qty, received_at FROM ({_LATEST_SQL})
"""

CONFORM_PORTAL_SALES_SQL = f"""
SELECT record_id, upper(trim(model_code, ' ')) AS model_id, upper(trim(dealer_code, ' ')) AS dealer_id,
       dealer_label AS dealer_name, upper(trim(branch_code, ' ')) AS branch_id,
       branch_label AS branch_name, 'DT' || strftime(day, '%Y%m%d') AS date_id,
       CAST(round(CAST(replace(amount, ',', '') AS DECIMAL(38, 2)), 0) AS BIGINT) AS revenue,
       CAST(qty AS BIGINT) AS units_sold, received_at
FROM ({_PARSED_SQL}) WHERE amount_ok AND day IS NOT NULL
"""

PORTAL_QUARANTINE_SQL = f"""
SELECT record_id, received_at, amount, sold_on, NOT amount_ok AS bad_amount, day IS NULL AS bad_sold_on
FROM ({_PARSED_SQL}) WHERE NOT amount_ok OR day IS NULL
"""

PORTAL_RECORD_REVISIONS_SQL = """
SELECT record_id, count(DISTINCT received_at) AS versions, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, arg_min_null(amount, received_at) AS first_amount,
       arg_max_null(amount, received_at) AS last_amount,
       arg_min_null(amount, received_at) IS DISTINCT FROM arg_max_null(amount, received_at) AS amount_changed
FROM portal_sales GROUP BY record_id HAVING count(DISTINCT received_at) >= 2
"""

PORTAL_LANDING_OVERLAP_SQL = f"""
WITH p AS ({CONFORM_PORTAL_SALES_SQL}),
l AS (SELECT model_id, dealer_id, branch_id, date_id, count(*) AS landing_rows,
             sum(revenue)::BIGINT AS landing_revenue FROM sales_landing
      WHERE model_id IS NOT NULL AND dealer_id IS NOT NULL AND branch_id IS NOT NULL AND date_id IS NOT NULL
      GROUP BY ALL),
q AS (SELECT model_id, dealer_id, branch_id, date_id, count(*) AS portal_rows,
             sum(revenue)::BIGINT AS portal_revenue FROM p
      WHERE model_id IS NOT NULL AND dealer_id IS NOT NULL AND branch_id IS NOT NULL AND date_id IS NOT NULL
      GROUP BY ALL)
SELECT l.model_id, l.dealer_id, l.branch_id, l.date_id, landing_rows, landing_revenue, portal_rows, portal_revenue
FROM l JOIN q USING (model_id, dealer_id, branch_id, date_id)
"""


def assign_to_loads(conformed: DataFrame, batches: DataFrame) -> DataFrame:
    """Give each portal record the load that carries it: the first load landing at or
    after the record's receipt. Records received after the last load have no row here;
    ``received_after`` finds them.

    The load calendar has one row per month and does not grow with the sales; each
    record finds its load by a range lookup against it, broadcast to the records.
    """
    order = Window.orderBy("landed_at")
    bounds = batches.select(
        F.min("load_id").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("load_id"),
        F.lag("landed_at").over(order).alias("_after"), F.col("landed_at").alias("_until"))
    cond = ((F.col("received_at") <= F.col("_until"))
            & (F.col("_after").isNull() | (F.col("received_at") > F.col("_after"))))
    return conformed.join(F.broadcast(bounds), cond, "inner").drop("_after", "_until")


def received_after(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Records that came in after the last load and wait for the next one."""
    last = batches.agg(F.max("landed_at").alias("_last"))
    return (records.join(F.broadcast(last), F.col("_last").isNull()
                         | (F.col("received_at") > F.col("_last"))).drop("_last"))


#: Columns on which a portal sale duplicates a landed one.
SAME_SALE = ["model_id", "dealer_id", "branch_id", "date_id", "units_sold", "revenue"]


def only_in_portal(landing: DataFrame, loaded: DataFrame) -> DataFrame:
    """The portal sales the landing does not already hold, in the landing's shape, each in the load
    that carries it.

    A portal sale equal to a landed one of the same or an earlier load on codes, day,
    units and revenue (NULL matching NULL) is the same sale reported twice; the landing's
    row is kept. ``loaded`` are conformed portal records with their ``load_id``.
    """
    # Both systems' sales meet in one grouping, so only those that both report get joined.
    sales = landing.select(*SAME_SALE, "load_id", F.lit(False).alias("sent")).unionByName(
        loaded.select(*SAME_SALE, F.lit(None).cast("long").alias("load_id"), F.lit(True).alias("sent")))
    landed = sales.groupBy(*SAME_SALE).agg(F.min("load_id").alias("first_load"), F.max("sent").alias("sent")).where(
        F.col("sent") & F.col("first_load").isNotNull())
    cond = F.col("l.first_load") <= F.col("p.load_id")
    for c in SAME_SALE:
        cond = cond & F.col(f"p.{c}").eqNullSafe(F.col(f"l.{c}"))
    fresh = loaded.alias("p").join(landed.alias("l"), cond, "left_anti")
    return fresh.select(
        *[c for c in schemas.LANDING_COLUMNS if c not in ("source_file", "ingested_at")],
        F.concat(F.lit("portal/"), F.col("record_id").cast("string")).alias("source_file"),
        F.col("received_at").alias("ingested_at")).select(*schemas.LANDING_COLUMNS)


def label_sources(landing: DataFrame, portal_rows: DataFrame) -> DataFrame:
    """Sales of both systems in the landing's shape, with their ``source`` ('dms' for the dealer
    system, 'portal')."""
    return (landing.select(*schemas.LANDING_COLUMNS, F.lit("dms").alias("source"))
            .unionByName(portal_rows.withColumn("source", F.lit("portal"))))


def combine_sources(landing: DataFrame, loaded: DataFrame) -> DataFrame:
    """Landing rows plus the portal sales that only the portal reports, with their ``source``."""
    return label_sources(landing, only_in_portal(landing, loaded))
