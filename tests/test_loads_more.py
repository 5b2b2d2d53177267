"""Restarted first loads, overwrite mode against a plain simulation, and the two-source
star's rule for sales reported by both systems."""

import datetime as dt

from starforge.plans import portal, star
from starforge.plans.dimensions import DIM_DEALER
from starforge.sources import schemas
from starforge.sources.tables import read_landing

from test_star import GOLDEN, _dims, _landing


def test_first_load_started_again_yields_the_same_tables(spark, store):
    landing = _landing(spark, GOLDEN)
    first = {r.table_name: r.row_count for r in star.first_load(landing, store).collect()}
    dims = _dims(store)
    again = {r.table_name: r.row_count for r in star.first_load(landing, store).collect()}
    assert first == again
    assert _dims(store) == dims


def _simulate_overwrite(rows):
    """Overwrite mode in plain Python: after each load the table holds that load's
    dealers; dealers already in the table keep their keys, others continue after the
    table's largest key, in code order."""
    table = {}
    for load in sorted({r["load_id"] for r in rows}):
        latest = {}
        for r in rows:
            if r["load_id"] != load or r["dealer_id"] is None:
                continue
            rank = (r["ingested_at"], r["dealer_name"] is not None, r["dealer_name"] or "")
            if r["dealer_id"] not in latest or rank > latest[r["dealer_id"]][0]:
                latest[r["dealer_id"]] = (rank, r["dealer_name"])
        top = max((k for _, k in table.values()), default=0)
        new_table = {}
        for code in sorted(latest, key=lambda c: c.encode()):
            if code in table:
                key = table[code][1]
            else:
                top += 1
                key = top
            new_table[code] = (latest[code][1], key)
        table = new_table
    return {(code, name, key) for code, (name, key) in table.items()}


def test_overwrite_mode_matches_simulation(spark, store, data_dir):
    landing = read_landing(spark, f"{data_dir}/sf0.001")
    rows = [r.asDict() for r in landing.select("dealer_id", "dealer_name", "load_id",
                                              "ingested_at").collect()]
    got = star.overwrite_loads(landing, store, DIM_DEALER)
    assert {tuple(r) for r in got.collect()} == _simulate_overwrite(rows)


def test_two_sources_keep_a_doubly_reported_sale_once(spark):
    base = dt.datetime(2024, 1, 10, 8, 0)
    # Made-up sales: the landing holds two sales; the portal reports one of them again
    # and one new sale, and one record arrives after the last load.
    landing = spark.createDataFrame([
        ("AX-M1", "D1", "North", "B1", "Hill", "DT20240105", 100, 1, 1, "f1", base),
        ("AX-M2", "D2", "South", "B2", "Dale", "DT20240106", 200, 2, 1, "f1", base),
    ], schemas.SALES_LANDING)
    batches = spark.createDataFrame([
        (1, dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.datetime(2024, 2, 1, 2, 0), "dms"),
    ], schemas.LOAD_BATCHES)
    conformed = spark.createDataFrame([
        (10, "AX-M1", "D1", "North", "B1", "Hill", "DT20240105", 100, 1, base),
        (11, "AX-M3", "D1", "North", "B1", "Hill", "DT20240107", 300, 3, base),
        (12, "AX-M3", "D1", "North", "B1", "Hill", "DT20240107", 300, 3,
         dt.datetime(2024, 2, 5)),
    ], "record_id long, model_id string, dealer_id string, dealer_name string, "
       "branch_id string, branch_name string, date_id string, revenue long, "
       "units_sold long, received_at timestamp_ntz")
    combined = portal.combine_sources(landing, portal.assign_to_loads(conformed, batches))
    got = sorted((r.model_id, r.revenue, r.load_id, r.source_file) for r in combined.collect())
    assert got == [("AX-M1", 100, 1, "f1"), ("AX-M2", 200, 1, "f1"),
                   ("AX-M3", 300, 1, "portal/11")]
