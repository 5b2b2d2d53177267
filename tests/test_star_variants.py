"""Dated dimensions, takeover, cleansing, publishing and the streamed star on small made-up sales."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.plans import cleansing, dated_star, prior, star
from starforge.plans.dimensions import DIM_BRANCH, DIM_DEALER
from starforge.sources import schemas
from starforge.sources.tables import describe_columns
from starforge.streaming import star as streamed

from test_star import EXPECTED_DIMS, GOLDEN, _dims, _landing


def _calendar(spark, loads=4):
    return spark.createDataFrame(
        [(k, dt.date(2024, k, 1), dt.date(2024, k, 28), dt.datetime(2024, k + 1, 1), "dms") for k in range(1, loads)],
        schemas.LOAD_BATCHES)


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_sales_keep_the_names_valid_when_they_landed(spark, store):
    renamed = [(3, "AX-M1", "D1", "North", "B1", "Hill", "T1", 10, 1, 120),
               (3, "AX-M1", "D2", "South", "B1", None, "T1", 20, 1, 121)]
    landing, calendar = _landing(spark, [*GOLDEN, *renamed]), _calendar(spark)
    dated_star.apply_dated_loads(store, star.load_batch(landing, 1), calendar)
    first = _rows(dated_star.dated_fact(store))
    dated_star.apply_dated_loads(store, landing, calendar)
    fact = _rows(dated_star.dated_fact(store))
    assert set(first) < set(fact) and len(fact) == 9
    feb, march, april = (dt.datetime(2024, m, 1) for m in (2, 3, 4))
    versions = {tuple(row) for row in dated_star.read_versions(store, DIM_DEALER).drop("opened_in").collect()}
    assert versions == {("D1", "North", 1, feb, march, False), ("D2", "South", 2, feb, None, True),
                        ("D3", None, 3, feb, None, True), ("D0", "East", 4, march, None, True),
                        ("D1", "North Star", 5, march, april, False), ("D1", "North", 6, april, None, True)}
    named = {(row["load_id"], row["revenue"]): (row["dealer_name"], row["branch_name"]) for row in
             dated_star.dated_fact(store)
             .join(dated_star.read_versions(store, DIM_DEALER).select("dealer_key", "dealer_name"), "dealer_key")
             .join(dated_star.read_versions(store, DIM_BRANCH).select("branch_key", "branch_name"), "branch_key").collect()}
    assert named == {(1, 1000): ("North", "Hill"), (1, 700): ("South", "South"), (1, 900): (None, "Hill"),
                     (1, 400): ("North", "South"), (2, 1200): ("North Star", "Hill"), (2, 300): ("East", "Lake"),
                     (2, 500): ("South", "South"), (3, 10): ("North", None), (3, 20): ("South", None)}
    with pytest.raises(ValueError, match="comes before"):
        dated_star.apply_dated_loads(store, _landing(spark, [(0, *GOLDEN[0][1:])]), calendar)


def test_versions_of_an_interrupted_load_are_made_again(spark, store, monkeypatch):
    landing, calendar = _landing(spark, GOLDEN), _calendar(spark)
    monkeypatch.setattr(dated_star, "_version_of_load", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        dated_star.apply_dated_loads(store, landing, calendar)
    left = _rows(dated_star.read_versions(store, DIM_DEALER))
    monkeypatch.undo()
    dated_star.apply_dated_loads(store, landing, calendar)
    assert _rows(dated_star.read_versions(store, DIM_DEALER)) == left
    assert dated_star.dated_fact(store).count() == 7


def test_takeover_repairs_dealers_and_moves_earlier_facts(spark, store):
    stored = spark.createDataFrame([("D1", "Old", 5), ("D1", "Older", 9), ("D1", "Oldest", 2), ("D8", "Retired", 3)],
                                   DIM_DEALER.schema)
    earlier = spark.createDataFrame([(70, 1, 70.0, 1, key, 1, 1) for key in (9, 5, 2, 3, None)], star.FACT_SCHEMA)
    fact = prior.take_over(_landing(spark, GOLDEN[:4]), stored, store, earlier)
    assert _dims(store)["dim_dealer"] == {("D1", "North", 2), ("D8", "Retired", 3), ("D2", "South", 10), ("D3", None, 11)}
    assert _rows(store.read(prior.REPLACED_KEYS)) == [(5, 2), (9, 2)]
    keys = sorted((row["revenue"], row["dealer_key"] or 0) for row in fact.collect())
    assert keys == [(70, 0), (70, 2), (70, 2), (70, 2), (70, 3), (400, 2), (700, 10), (900, 11), (1000, 2)]


def test_cleansing_accounts_for_every_row_and_is_final(spark, store):
    sale = (1, "AX-M1", "D1", "North", "B1", "Hill", "T1", 1000, 2, 1)
    rows = [sale, sale, (1, "AX-M1 ", " D1", "North", "B1", "Hill ", "T1", 1000, 2, 1),
            (2, "AX-M1", "D1", "North", "B1", "Hill", "T1", 900, 2, 60), (2, "AX-M1", "D1", "N", "B1", "Hill", "T1", 800, 2, 61),
            (1, " ", None, "", "B1", "Hill", None, 5, None, 3), (3, None, None, None, "B1", "Hill", "", 6, None, 120)]
    landing = _landing(spark, rows)
    clean = cleansing.store_cleansed(landing, store)
    assert sorted((row["revenue"], row["model_id"]) for row in clean.collect()) == [(6, None), (800, "AX-M1"), (900, "AX-M1")]
    removed = store.read(cleansing.REMOVED)
    assert sorted((row["revenue"], row["reason"], row["copies"]) for row in removed.collect()) == [
        (5, "replaced", 1), (1000, "repeated", 2), (1000, "replaced", 1)]
    assert clean.count() + removed.agg(F.sum("copies")).first()[0] == landing.count()
    before = _rows(clean)
    again = cleansing.store_cleansed(clean.select(*schemas.LANDING_COLUMNS), store)
    assert _rows(again) == before and store.read(cleansing.REMOVED).isEmpty()


def test_published_tables_move_together_or_not_at_all(spark, store, monkeypatch):
    landing = _landing(spark, GOLDEN)
    star.first_load(star.load_batch(landing, 1), store)
    tables = star.publish_star(store, "made_up_gold")
    shown = {name: spark.table(table).count() for name, table in tables.items()}
    assert shown == {"dim_model": 4, "dim_branch": 2, "dim_dealer": 3, "dim_date": 2, "fact_sales": 4}
    columns = {(row["table_name"], row["column_name"]): (row["position"], row["data_type"], row["null_count"])
               for row in describe_columns(spark, tables).collect()}
    assert len(columns) == 18 and columns["dim_dealer", "dealer_name"] == (2, "string", 1)
    assert columns["fact_sales", "rev_per_unit"] == (3, "double", 1)

    star.first_load(landing, store)
    point = type(store)._point

    def fail_at_the_fact(self, table, path):
        if table.endswith("fact_sales"):
            raise OSError("no access")
        point(self, table, path)

    monkeypatch.setattr(type(store), "_point", fail_at_the_fact)
    with pytest.raises(OSError):
        star.publish_star(store, "made_up_gold")
    assert {name: spark.table(table).count() for name, table in tables.items()} == shown
    monkeypatch.undo()
    star.publish_star(store, "made_up_gold")
    assert spark.table("made_up_gold.fact_sales").count() == 7
    with pytest.raises(ValueError, match="without a committed version"):
        store.publish(["dim_dealer", "nothing"], "made_up_gold")


@pytest.mark.parametrize("fold", [2, 64])
def test_streamed_star_counts_no_batch_twice(spark, store, tmp_path, monkeypatch, fold):
    monkeypatch.setattr(streamed, "FOLD", fold)
    # The later load lands first, and load 1 is spread over several files.
    late = (1, "AX-M1", "D1", "Too old", "B1", "Hill", "T2", 1, 1, 2)
    for k, rows in enumerate([GOLDEN[4:], GOLDEN[:2], [*GOLDEN[2:4], late], [late]]):
        _landing(spark, rows).coalesce(1).write.parquet(str(tmp_path / "landing" / f"part={k}"))
        found = streamed.stream_star(spark, str(tmp_path / "landing" / "part=*"), store, str(tmp_path / "checkpoint"))
    streamed.merge_batch(store, _landing(spark, [late]), 3)  # as Spark repeats the last batch after a crash
    assert {(r["model_id"], r["dealer_id"], r["date_id"], r["revenue"], r["units_sold"]) for r in found.collect()} == {
        ("AX-M1", "D1", "T1", 1200, 2), ("AX-M2", "D2", "T1", 700, 2), ("BZ-M1-X", "D3", "T2", 900, 0),
        ("SOLO", "D1", "T2", 400, 1), ("AX-M2", "D0", "T3", 300, 3), ("AX-M2", "D2", "T3", 500, 1),
        ("AX-M1", "D1", "T2", 2, 2)}
    assert found.where("dealer_id = 'D1'").select("dealer_name").distinct().collect() == [("North Star",)]
    assert {row[:2] for row in _dims(store)["dim_dealer"]} == {row[:2] for row in EXPECTED_DIMS["dim_dealer"]}
