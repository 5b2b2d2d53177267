"""Single steps of the pipeline on rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from starforge.functions.columns import conform_entity
from starforge.operators import members
from starforge.plans import portal, reports
from starforge.plans.dimensions import DIM_DEALER
from starforge.plans.star import FACT_SCHEMA
from starforge.sources import bronze, schemas

from test_star import GOLDEN, _landing


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_a_missing_table_reads_as_no_rows_of_its_shape(spark, store):
    assert store.read("dim_dealer") is None
    empty = store.read_or_empty("dim_dealer", DIM_DEALER.schema)
    assert empty.schema == DIM_DEALER.schema and empty.count() == 0
    store.write(spark.createDataFrame([("D1", None, 4)], DIM_DEALER.schema), "dim_dealer")
    assert _rows(store.read_or_empty("dim_dealer", DIM_DEALER.schema)) == [("D1", None, 4)]


def test_looked_up_members_split_into_existing_and_new(spark):
    stored = spark.createDataFrame([("D1", "Old", 4), ("D7", "Gone", 9)], DIM_DEALER.schema)
    landed = spark.createDataFrame([("D1", "North"), ("D2", None)], "dealer_id string, dealer_name string")
    looked_up = members.lookup_keys(landed, stored, "dealer_id", "dealer_key")
    assert _rows(looked_up) == [("D1", "North", 4), ("D2", None, None)]
    existing = members.existing_members(looked_up, "dealer_key")
    assert _rows(existing) == [("D1", "North", 4)]
    new = members.new_members(landed, stored, "dealer_id")
    assert _rows(new) == [("D2", None)]
    keyed = new.withColumn("dealer_key", F.lit(10).cast("long")).select("dealer_key", "dealer_name", "dealer_id")
    both = members.union_members(keyed, existing.unionByName(existing))
    assert _rows(both.select("dealer_id", "dealer_key")) == [("D1", 4), ("D1", 4), ("D2", 10)]


def test_columns_are_mapped_cast_and_filled(spark):
    rows = spark.createDataFrame([("x-1", 3, "9")], "code string, qty int, spare string")
    found = conform_entity(rows, {"model_id": F.upper("code"), "units_sold": "qty"}, schemas.SALES_LANDING)
    assert found.schema.fieldNames() == schemas.LANDING_COLUMNS
    row = found.first()
    assert (row["model_id"], row["units_sold"], row["revenue"]) == ("X-1", 3, None)
    assert dict(found.dtypes)["units_sold"] == "bigint"


def test_summary_recomputes_the_ratio_and_keeps_unknown_members(spark):
    fact = spark.createDataFrame([(10, 1, 10.0, 1, 1, 1, 1), (20, 4, 5.0, 1, 1, 1, 1), (7, 0, None, 1, None, 1, 1)],
                                 FACT_SCHEMA)
    dealers = spark.createDataFrame([("D1", "North", 1)], DIM_DEALER.schema)
    assert _rows(reports.gold_summary(fact, {"dim_dealer": dealers}, ["dealer_name"])) == [
        ("North", 30, 5, 2, 6.0), (None, 7, 0, 1, None)]


def _portal(spark, rows):
    return spark.createDataFrame([(k, "m", "d", None, "b", None, "2024-01-05", "1.00", 1, day) for k, day in rows],
                                 schemas.PORTAL_SALES)


def test_both_sources_land_unchanged_in_one_table(spark):
    feed = _portal(spark, [(1, dt.datetime(2024, 1, 5)), (1, dt.datetime(2024, 1, 5))])
    landed = portal.bronze_rows(_landing(spark, GOLDEN[:2]), feed)
    assert _rows(landed.groupBy("source").count()) == [("dms", 2), ("portal", 2)]
    assert landed.where("source = 'portal' AND model_id IS NULL AND model_code = 'm'").count() == 2


def test_files_land_once_however_often_they_come(spark, store):
    landing = _landing(spark, [*GOLDEN, GOLDEN[0]])
    feed = _portal(spark, [(1, dt.datetime(2024, 1, 5, 1)), (2, dt.datetime(2024, 1, 5, 9)), (3, dt.datetime(2024, 1, 6))])
    day = F.date_format("received_at", "yyyy-MM-dd")
    bronze.land_files(store, landing.where("load_id = 2"), "dms", F.col("source_file"))
    bronze.land_files(store, feed, "portal", day)
    for _ in range(2):
        bronze.land_files(store, landing, "dms", F.col("source_file"))
        bronze.land_files(store, feed.where("record_id > 1"), "portal", day)
        assert _rows(bronze.account_for_files(store)) == [
            ("dms", "file-1", 5, 4), ("dms", "file-2", 3, 3), ("portal", "2024-01-05", 2, 2), ("portal", "2024-01-06", 1, 1)]
    landed = bronze.read_bronze(store).where("source = 'dms'").select(*schemas.LANDING_COLUMNS)
    assert _rows(landed) == _rows(landing.distinct())


def test_only_changed_files_are_compared_row_by_row(spark, store, monkeypatch):
    compared, land_rows = [], bronze._land_rows

    def seen(store, rows, *args):
        compared.append(rows.count())
        land_rows(store, rows, *args)

    monkeypatch.setattr(bronze, "_land_rows", seen)
    landing = _landing(spark, [GOLDEN[0], GOLDEN[0], GOLDEN[1]])
    for delivery in (landing, landing.repartition(3), landing.distinct(), landing.unionByName(landing.limit(1))):
        bronze.land_files(store, delivery, "dms", F.col("source_file"))
    assert compared == [3, 2, 4]
    assert _rows(bronze.account_for_files(store)) == [("dms", "file-1", 4, 2)]


def test_rows_that_differ_only_in_null_have_other_digests(spark):
    rows = spark.createDataFrame([(None, "a"), ("a", None), (None, None), ("", "a")], "x string, y string")
    assert rows.select(bronze.row_digest(["x", "y"])).distinct().count() == 4


def test_bucketed_tables_join_without_a_shuffle(spark, store):
    fact = store.write_bucketed(spark.range(1000).selectExpr("id", "id % 50 AS k"), "made_up_fact", "k", 4)
    dim = store.write_bucketed(spark.range(50).selectExpr("id AS k", "id * 2 AS name"), "made_up_dim", "k", 4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = fact.join(dim, "k", "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Join" in plan and "Exchange" not in plan
        assert joined.where("name = 2 * k").count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
