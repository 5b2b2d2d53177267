"""Column expressions on hand-built edge cases."""

import datetime as dt


from starforge.functions.columns import (amount_parses, amount_to_units, model_category,
                                         normalize_code, parse_sold_on, rev_per_unit,
                                         sale_day, sale_month)


def test_model_category_edge_cases(spark):
    df = spark.createDataFrame(
        [("AX-M1",), ("BZ-M1-X",), ("SOLO",), ("",), ("-x",), (None,), ("ab -c",), ("A- ",)],
        "model_id string")
    got = {r.model_id: r.c for r in df.select("model_id", model_category().alias("c")).collect()}
    assert got == {"AX-M1": "AX", "BZ-M1-X": "BZ", "SOLO": "SOLO", "": "", "-x": "",
                   None: None, "ab -c": "ab ", "A- ": "A"}


def test_rev_per_unit_guards_zero_and_null(spark):
    df = spark.createDataFrame([(100, 4), (900, 0), (None, 2), (5, None), (-300, -1)],
                               "revenue long, units_sold long")
    got = [r.r for r in df.select(rev_per_unit().alias("r")).collect()]
    assert got == [25.0, None, None, None, 300.0]


def test_sale_day_accepts_only_real_dates(spark):
    codes = ["DT20210228", "DT20210230", "DT20240229", "DT20230229", "DT00000101",
             "DT2021013", "dt20210101", "DT20211301", " DT20210101", "DT2021010a", None]
    df = spark.createDataFrame([(c,) for c in codes], "date_id string")
    got = [(r.date_id, r.d, r.m) for r in
           df.select("date_id", sale_day().alias("d"), sale_month().alias("m")).collect()]
    assert got == [
        ("DT20210228", dt.date(2021, 2, 28), "2021-02"), ("DT20210230", None, None),
        ("DT20240229", dt.date(2024, 2, 29), "2024-02"), ("DT20230229", None, None),
        ("DT00000101", None, None), ("DT2021013", None, None), ("dt20210101", None, None),
        ("DT20211301", None, None), (" DT20210101", None, None), ("DT2021010a", None, None),
        (None, None, None)]


def test_amount_parsing_rounds_half_away_from_zero(spark):
    amounts = ["1234.50", "-1234.50", "1,234.49", "12,345,678.99", "0.00", "1234.5",
               "1,23.00", "1234,567.00", "N/A", "", None, " 12.00", "-0.50"]
    df = spark.createDataFrame([(a,) for a in amounts], "amount string")
    got = [(r.amount, r.ok, r.v) for r in df.select(
        "amount", amount_parses("amount").alias("ok"), amount_to_units("amount").alias("v")).collect()]
    assert got == [
        ("1234.50", True, 1235), ("-1234.50", True, -1235), ("1,234.49", True, 1234),
        ("12,345,678.99", True, 12345679), ("0.00", True, 0), ("1234.5", False, None),
        ("1,23.00", False, None), ("1234,567.00", False, None), ("N/A", False, None),
        ("", False, None), (None, False, None), (" 12.00", False, None), ("-0.50", True, -1)]


def test_sold_on_formats(spark):
    days = ["2023-02-19", "19/02/2023", "2023-02-30", "30/02/2023", "2023-2-19", "", None,
            "2023/02/19", "0000-01-01"]
    df = spark.createDataFrame([(d,) for d in days], "sold_on string")
    got = [r.d for r in df.select(parse_sold_on("sold_on").alias("d")).collect()]
    assert got == [dt.date(2023, 2, 19), dt.date(2023, 2, 19), None, None, None, None, None,
                   None, None]


def test_normalize_code(spark):
    df = spark.createDataFrame([(" d000000017 ",), ("Br00000001",), (None,)], "c string")
    assert [r.n for r in df.select(normalize_code("c").alias("n")).collect()] == [
        "D000000017", "BR00000001", None]
