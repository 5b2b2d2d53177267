"""Cases that once gave wrong rows: line ends in codes, dropped keys, reseeding, late history."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.functions.columns import amount_to_units, parse_sold_on, sale_day
from starforge.plans import history, star
from starforge.plans.dimensions import DIM_DEALER, DIM_MODEL


def test_codes_and_amounts_end_where_the_text_ends(spark):
    row = spark.range(1).select(
        sale_day(F.lit("DT20210101\n")), amount_to_units(F.lit("12.00\n")),
        parse_sold_on(F.lit("2021-01-01\n")), parse_sold_on(F.lit("01/01/2021\n")),
        amount_to_units(F.lit("12.00"))).first()
    assert tuple(row) == (None, None, None, None, 12)


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_new_dealers_never_get_a_dropped_key(spark, tmp_path):
    _write(spark, tmp_path, "dealer_dim_prior", [("A", "a", 1), ("A", "b", 9), ("B", "b", 3)],
           "dealer_id string, dealer_name string, dealer_key long")
    _write(spark, tmp_path, "sales_landing",
           [("M", dealer, "x", "R", "r", "DT20210101", 1, 1, 1, "f", datetime.datetime(2021, 1, 1))
            for dealer in ("A", "C")],
           "model_id string, dealer_id string, dealer_name string, branch_id string, branch_name string,"
           "date_id string, revenue long, units_sold long, load_id long, source_file string,"
           "ingested_at timestamp_ntz")
    keys = {row["dealer_id"]: row["dealer_key"] for row in
            jobs.upsert_scd1(spark, str(tmp_path)).collect()}
    assert keys == {"A": 1, "B": 3, "C": 10}


def test_conformed_portal_records_keep_revenue_and_day(spark, data_dir):
    found = jobs.conform_entity(spark, f"{data_dir}/sf0.001").agg(
        F.count("revenue"), F.count("date_id"), F.count("*")).first()
    assert found[0] > 0.8 * found[2] and found[1] > 0.8 * found[2]


def test_seeding_one_dimension_keeps_the_others(spark, store):
    star.seed_dimension(store, DIM_MODEL, spark.createDataFrame([("M-1", "M", 4)], DIM_MODEL.schema))
    for name in ("first", "second"):
        star.seed_dimension(store, DIM_DEALER, spark.createDataFrame([("D", name, 7)], DIM_DEALER.schema))
    dims = star.read_dimensions(store)
    assert [tuple(r) for r in dims["dim_model"].collect()] == [("M-1", "M", 4)]
    assert [tuple(r) for r in dims["dim_dealer"].collect()] == [("D", "first", 7)]


def test_history_ignores_a_load_it_has_and_rejects_an_early_one(spark, store):
    def load(name: str, day: int) -> None:
        when = datetime.datetime(2021, 1, day)
        rows = spark.createDataFrame([("D", name, when)], "dealer_id string, dealer_name string,"
                                                          "ingested_at timestamp_ntz")
        history.apply_history_load(store, rows, when)

    load("North", 5)
    load("North Star", 9)
    before = sorted(map(str, store.read("dealer_history").collect()))
    load("North", 5)
    assert sorted(map(str, store.read("dealer_history").collect())) == before
    with pytest.raises(Exception, match="dated at or before"):
        load("South", 7)
