"""Star loads on a small hand-written example whose result was worked out by hand."""

import datetime as dt

from starforge.plans import star
from starforge.plans.dimensions import (DIM_DEALER, candidates, merge_dimension,
                                        overwrite_dimension)
from starforge.sources import schemas
from starforge.sources.tables import TableStore

T0 = dt.datetime(2024, 1, 1, 8, 0)


def _landing(spark, rows):
    """Rows: (load, model, dealer, dealer name, branch, branch name, date, revenue, units,
    minutes after T0 at which the row landed). Names and codes are made up."""
    full = [(m, d, dn, b, bn, t, rev, u, load, f"file-{load}", T0 + dt.timedelta(minutes=mins))
            for (load, m, d, dn, b, bn, t, rev, u, mins) in rows]
    return spark.createDataFrame(full, schemas.SALES_LANDING)


GOLDEN = [
    (1, "AX-M1", "D1", "North", "B1", "Hill", "T1", 1000, 2, 1),
    (1, "AX-M2", "D2", "South", "B2", "South", "T1", 700, 2, 2),
    (1, "BZ-M1-X", "D3", None, "B1", "Hill", "T2", 900, 0, 3),
    (1, "SOLO", "D1", "North", "B2", "South", "T2", 400, 1, 4),
    (2, "AX-M1", "D1", "North Star", "B1", "Hill", "T1", 1200, 2, 60),
    (2, "AX-M2", "D0", "East", "B3", "Lake", "T3", 300, 3, 61),
    (2, "AX-M2", "D2", "South", "B2", "South", "T3", 500, 1, 62),
]

EXPECTED_DIMS = {
    "dim_model": {("AX-M1", "AX", 1), ("AX-M2", "AX", 2), ("BZ-M1-X", "BZ", 3),
                  ("SOLO", "SOLO", 4)},
    "dim_branch": {("B1", "Hill", 1), ("B2", "South", 2), ("B3", "Lake", 3)},
    "dim_dealer": {("D1", "North Star", 1), ("D2", "South", 2), ("D3", None, 3),
                   ("D0", "East", 4)},
    "dim_date": {("T1", 1), ("T2", 2), ("T3", 3)},
}
# (model_key, dealer_key, branch_key, date_key, revenue, units_sold, rev_per_unit)
EXPECTED_FACT = {
    (1, 1, 1, 1, 1200, 2, 600.0), (2, 2, 2, 1, 700, 2, 350.0), (3, 3, 1, 2, 900, 0, None),
    (4, 1, 2, 2, 400, 1, 400.0), (2, 4, 3, 3, 300, 3, 100.0), (2, 2, 2, 3, 500, 1, 500.0),
}


def _dims(store):
    return {name: {tuple(r) for r in df.collect()}
            for name, df in star.read_dimensions(store).items()}


def _fact(store):
    return {tuple(r) for r in star.final_fact(store).collect()}


def test_golden_incremental_load(spark, store):
    star.incremental_load(_landing(spark, GOLDEN), store)
    assert _dims(store) == EXPECTED_DIMS
    assert _fact(store) == EXPECTED_FACT


def test_replaying_a_load_changes_nothing(spark, store):
    landing = _landing(spark, GOLDEN)
    star.incremental_load(landing, store)
    star.apply_load(store, star.load_batch(landing, 2))
    for load in star.load_ids(landing):
        star.incremental_load(star.load_batch(landing, load), store)
    assert _dims(store) == EXPECTED_DIMS
    assert _fact(store) == EXPECTED_FACT


def test_interrupted_loads_rerun_to_the_same_star(spark, store):
    star.incremental_load(_landing(spark, GOLDEN), store, replay=True)
    assert _dims(store) == EXPECTED_DIMS
    assert _fact(store) == EXPECTED_FACT


def test_backlog_in_one_pass_equals_load_by_load(spark, store):
    star.apply_load(store, _landing(spark, GOLDEN))
    assert _dims(store) == EXPECTED_DIMS
    assert _fact(store) == EXPECTED_FACT


def test_monthly_load_after_a_first_load_keeps_all_sales(spark, store):
    landing = _landing(spark, GOLDEN)
    star.first_load(star.load_batch(landing, 1), store)
    star.apply_load(store, landing)
    assert _dims(store) == EXPECTED_DIMS
    assert _fact(store) == EXPECTED_FACT


def test_a_withdrawn_load_leaves_what_the_others_report(spark, store):
    landing = _landing(spark, GOLDEN)
    star.incremental_load(landing, store)
    for _ in range(2):
        star.withdraw_load(store, 2)
        assert _fact(store) == {(1, 1, 1, 1, 1000, 2, 500.0), (2, 2, 2, 1, 700, 2, 350.0),
                                (3, 3, 1, 2, 900, 0, None), (4, 1, 2, 2, 400, 1, 400.0)}
        assert _dims(store) == EXPECTED_DIMS | {
            "dim_dealer": {("D1", "North", 1), ("D2", "South", 2), ("D3", None, 3), ("D0", "East", 4)}}
    star.apply_load(store, star.load_batch(landing, 2))
    assert _dims(store) == EXPECTED_DIMS
    assert _fact(store) == EXPECTED_FACT
    # The older load comes back last, but its names and totals stay behind those of load 2.
    star.withdraw_load(store, 1)
    assert _fact(store) == {row for row in EXPECTED_FACT if row[4] in (1200, 300, 500)}
    star.apply_load(store, star.load_batch(landing, 1))
    assert _dims(store) == EXPECTED_DIMS
    assert _fact(store) == EXPECTED_FACT


def test_a_load_writes_only_its_own_rows(spark, store):
    landing = _landing(spark, GOLDEN)
    star.incremental_load(landing, store)
    assert {load: store.read(f"{star.FACT_TOTALS}/load-{load}").count() for load in (1, 2)} == {1: 4, 2: 3}
    written = {tuple(row) for row in star.written_by(store, 2).collect()}
    assert written == {(1, 1, 1, 1, 1200, 2, 600.0, False), (2, 4, 3, 3, 300, 3, 100.0, True),
                       (2, 2, 2, 3, 500, 1, 500.0, True)}
    assert {tuple(r) for r in star.final_fact(store, as_of=1).collect()} == {
        (1, 1, 1, 1, 1000, 2, 500.0), (2, 2, 2, 1, 700, 2, 350.0), (3, 3, 1, 2, 900, 0, None),
        (4, 1, 2, 2, 400, 1, 400.0)}


def test_overwritten_star_has_a_member_for_every_fact_row(spark, store):
    rows = [*GOLDEN, (3, "AX-M1", "D2", "South", "B1", "Hill", None, 50, 5, 120),
            (3, "AX-M1", "D9", "New", "B1", "Hill", None, 50, 5, 121)]
    fact = {tuple(r) for r in star.overwrite_star(_landing(spark, rows), store).collect()}
    assert _dims(store) == {"dim_model": {("AX-M1", "AX", 1)}, "dim_branch": {("B1", "Hill", 1)},
                            "dim_dealer": {("D2", "South", 2), ("D9", "New", 5)}, "dim_date": set()}
    assert fact == {(50, 5, 10.0, 1, 2, None, 1), (50, 5, 10.0, 1, 5, None, 1)}


def test_comparison_of_stars_counts_every_difference(spark, tmp_path):
    stores = [TableStore(spark, str(tmp_path / name)) for name in "ab"]
    landing = _landing(spark, GOLDEN)
    star.incremental_load(landing, stores[0])
    star.apply_load(stores[1], landing)
    same = {row["table_name"]: tuple(row)[1:] for row in star.compare_stars(*stores).collect()}
    assert same == {"dim_model": (4, 4, 0), "dim_branch": (3, 3, 0), "dim_dealer": (4, 4, 0),
                    "dim_date": (3, 3, 0), "fact_sales": (6, 6, 0)}
    star.withdraw_load(stores[1], 2)
    other = {row["table_name"]: tuple(row)[1:] for row in star.compare_stars(*stores).collect()}
    assert other["fact_sales"] == (6, 4, 4) and other["dim_dealer"] == (4, 4, 2)


def test_null_codes_get_no_member_and_match_in_the_fact(spark, store):
    rows = [(1, "AX-M1", None, "Nameless", "B1", "Hill", "T1", 10, 1, 1),
            (1, "AX-M1", None, "Nameless", "B1", "Hill", "T1", 5, 1, 2),
            (2, "AX-M1", None, None, "B1", "Hill", "T1", 7, 1, 60)]
    star.incremental_load(_landing(spark, rows), store)
    assert _dims(store)["dim_dealer"] == set()
    # Load 2 replaces the group's totals from load 1; the NULL dealer keys match.
    assert _fact(store) == {(1, None, 1, 1, 7, 1, 7.0)}


def test_latest_name_ties_go_to_the_greatest_name(spark):
    rows = [(1, "M-1", "D9", "A", "B1", "x", "T1", 1, 1, 5),
            (1, "M-1", "D9", "B", "B1", "x", "T1", 1, 1, 5),
            (1, "M-1", "D9", None, "B1", "x", "T1", 1, 1, 5),
            (1, "M-1", "D8", None, "B1", "x", "T1", 1, 1, 5),
            (1, "M-1", "D8", "Early", "B1", "x", "T1", 1, 1, 4)]
    got = {tuple(r) for r in candidates(_landing(spark, rows), DIM_DEALER).collect()}
    assert got == {("D9", "B"), ("D8", None)}


def test_new_member_after_gapped_keys_and_duplicated_code(spark):
    stored = spark.createDataFrame(
        [("D5", "Old", 1), ("D5", "Older", 7), ("D6", "Kept", 3)], DIM_DEALER.schema)
    cands = spark.createDataFrame([("D5", None), ("D7", "New")], "dealer_id string, dealer_name string")
    got = {tuple(r) for r in merge_dimension(stored, cands, DIM_DEALER).collect()}
    assert got == {("D5", None, 1), ("D5", None, 7), ("D6", "Kept", 3), ("D7", "New", 8)}


def test_overwrite_mode_drops_absent_members_and_reuses_present_keys(spark, store):
    rows = [(1, "M-1", "D1", "a", "B", "b", "T", 1, 1, 1), (1, "M-1", "D2", "b", "B", "b", "T", 1, 1, 2),
            (2, "M-1", "D2", "b", "B", "b", "T", 1, 1, 60), (2, "M-1", "D3", "c", "B", "b", "T", 1, 1, 61),
            (3, "M-1", "D1", "a2", "B", "b", "T", 1, 1, 120)]
    final = star.overwrite_loads(_landing(spark, rows), store, DIM_DEALER)
    assert {tuple(r) for r in final.collect()} == {("D1", "a2", 4)}
    empty = spark.createDataFrame([], "dealer_id string, dealer_name string")
    assert overwrite_dimension(None, empty, DIM_DEALER).count() == 0


def test_first_load_counts(spark, store):
    counts = {r.table_name: r.row_count
              for r in star.first_load(_landing(spark, GOLDEN), store).collect()}
    assert counts == {"silver": 7, "dim_model": 4, "dim_branch": 3, "dim_dealer": 4,
                      "dim_date": 3, "fact_sales": 7}
