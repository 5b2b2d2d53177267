"""Master data from both source systems: one list of entities, and the history of portal records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.columns import (amount_to_units, date_code, model_category, normalize_code,
                                         parse_sold_on)
from starforge.sources import schemas
from starforge.sources.tables import TableStore

STATES = "portal_record_states"
HISTORY = "portal_record_history"

#: Per entity its code and name in the dealer system's and in the portal's columns.
ENTITIES = {"dealer": ("dealer_id", "dealer_name", "dealer_code", "dealer_label"),
            "branch": ("branch_id", "branch_name", "branch_code", "branch_label"),
            "model": ("model_id", None, "model_code", None)}


def conformed_entities(landing: DataFrame, portal: DataFrame) -> DataFrame:
    """Each dealer, branch and model once, with its latest name and the systems that know it.

    Codes count as equal without regard to case and surrounding spaces. A model's name is its category.
    """
    def mentions(rows: DataFrame, at: str, columns: int, system: str) -> DataFrame:
        each = F.array(*[F.struct(
            F.lit(entity).alias("entity"), normalize_code(names[columns]).alias("code"),
            (F.col(names[columns + 1]) if names[columns + 1] else F.lit(None).cast("string")).alias("name"))
            for entity, names in ENTITIES.items()])
        found = rows.select(F.explode(each).alias("m"), F.col(at).alias("at")).select("m.*", "at")
        # One row per name that a code ever had, so that a busy dealer is combined early.
        return found.where("code <> ''").groupBy("entity", "code", "name").agg(
            F.min("at").alias("first_at"), F.max("at").alias("last_at")).withColumn("system", F.lit(system))

    both = mentions(landing, "ingested_at", 0, "dms").unionByName(mentions(portal, "received_at", 2, "portal"))
    named = F.when(F.col("name").isNotNull(), F.struct("last_at", "name"))
    merged = both.groupBy("entity", "code").agg(
        F.max(named)["name"].alias("latest"), F.bool_or(F.col("system") == "dms").alias("in_dms"),
        F.bool_or(F.col("system") == "portal").alias("in_portal"), F.min("first_at").alias("first_seen"),
        F.max("last_at").alias("last_seen"))
    return merged.select(
        "entity", "code", F.when(F.col("entity") == "model", model_category("code")).otherwise(F.col("latest")).alias("name"),
        "in_dms", "in_portal", "first_seen", "last_seen")


def _entity_sql(entity: str) -> str:
    code, name, portal_code, label = ENTITIES[entity]
    return f"""
SELECT '{entity}' AS entity, upper(trim({code}, ' ')) AS code, {name or "NULL::VARCHAR"} AS name, ingested_at AS t, true AS dms
FROM sales_landing UNION ALL
SELECT '{entity}', upper(trim({portal_code}, ' ')), {label or "NULL::VARCHAR"}, received_at, false FROM portal_sales"""


CONFORMED_ENTITIES_SQL = f"""
WITH mentions AS ({" UNION ALL ".join(map(_entity_sql, ENTITIES))})
SELECT entity, code, CASE WHEN entity = 'model' THEN split_part(code, '-', 1) ELSE
         (max({{'t': t, 'name': name}}) FILTER (WHERE name IS NOT NULL)).name END AS name,
       bool_or(dms) AS in_dms, bool_or(NOT dms) AS in_portal, min(t) AS first_seen, max(t) AS last_seen
FROM mentions WHERE code <> '' GROUP BY 1, 2
"""


CONFORMED = ["model_id", "dealer_id", "dealer_name", "branch_id", "branch_name", "date_id", "revenue", "units_sold"]


def record_history(store: TableStore, portal: DataFrame) -> DataFrame:
    """Keep every state of each portal record, and its dated versions in conformed form.

    A version opens with a record's first state and with each state that differs from the one before.
    States may come late or again: all distinct ones are stored, and a late one takes its place between
    the others. A record has as many states as it was sent, which is few.
    """
    stored = store.read_or_empty(STATES, schemas.PORTAL_SALES)
    columns = schemas.PORTAL_SALES.fieldNames()
    store.write(stored.select(*columns).unionByName(portal.select(*columns)).dropDuplicates(["record_id", "received_at"]),
                STATES)
    conformed = store.read(STATES).select(
        "record_id", "received_at", normalize_code("model_code").alias("model_id"),
        normalize_code("dealer_code").alias("dealer_id"), F.col("dealer_label").alias("dealer_name"),
        normalize_code("branch_code").alias("branch_id"), F.col("branch_label").alias("branch_name"),
        date_code(parse_sold_on("sold_on")).alias("date_id"), amount_to_units("amount").alias("revenue"),
        F.col("qty").cast("long").alias("units_sold"))
    in_order = Window.partitionBy("record_id").orderBy("received_at")
    opened = (conformed.withColumn("before", F.lag(F.struct(*CONFORMED)).over(in_order))
              .where(~F.col("before").eqNullSafe(F.struct(*CONFORMED))))
    versions = opened.withColumn("valid_to", F.lead("received_at").over(in_order))
    store.write(versions.select("record_id", *CONFORMED, F.col("received_at").alias("valid_from"), "valid_to",
                                F.col("valid_to").isNull().alias("is_current")), HISTORY)
    return store.read(HISTORY)


RECORD_HISTORY_SQL = f"""
WITH amounts AS (
  SELECT *, regexp_full_match(amount, '-?([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)\\.[0-9]{{2}}') AS good,
         coalesce(CASE WHEN regexp_full_match(sold_on, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(sold_on, '%Y-%m-%d') END,
                  CASE WHEN regexp_full_match(sold_on, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(sold_on, '%d/%m/%Y') END) AS day
  FROM (SELECT DISTINCT * FROM portal_sales)),
states AS (
  SELECT record_id, received_at, upper(trim(model_code, ' ')) AS model_id, upper(trim(dealer_code, ' ')) AS dealer_id,
         dealer_label AS dealer_name, upper(trim(branch_code, ' ')) AS branch_id, branch_label AS branch_name,
         'DT' || strftime(day, '%Y%m%d') AS date_id,
         CASE WHEN good THEN round(replace(amount, ',', '')::DECIMAL(38, 2))::BIGINT END AS revenue, qty::BIGINT AS units_sold
  FROM amounts),
marked AS (
  SELECT *, row_number() OVER w AS n, lag(({", ".join(CONFORMED)})) OVER w AS before
  FROM states WINDOW w AS (PARTITION BY record_id ORDER BY received_at))
SELECT record_id, {", ".join(CONFORMED)}, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY record_id ORDER BY received_at) AS valid_to, valid_to IS NULL AS is_current
FROM marked WHERE n = 1 OR before IS DISTINCT FROM ({", ".join(CONFORMED)})
"""
