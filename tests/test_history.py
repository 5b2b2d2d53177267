"""Type 2 history: load-by-load merging equals the one-pass derivation."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starforge.operators.merge import apply_scd2, history_from_snapshots
from starforge.plans.history import HISTORY_COLUMNS, HISTORY_SCHEMA

BASE = dt.datetime(2022, 1, 1)


def _snapshots(seed):
    rnd = random.Random(seed)
    rows = []
    for load in range(1, 9):
        for dealer in ("D1", "D2", "D3", "D4"):
            if rnd.random() < 0.7:
                rows.append((dealer, rnd.choice(["A", "a", "A ", None, "B"]), load,
                             BASE + dt.timedelta(days=30 * load)))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_incremental_history_equals_one_pass(spark, seed):
    rows = _snapshots(seed)
    snaps = spark.createDataFrame(rows, "dealer_id string, dealer_name string, load_id int, landed_at timestamp_ntz")
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    for load in sorted({r[2] for r in rows}):
        batch = snaps.where(F.col("load_id") == load)
        eff = BASE + dt.timedelta(days=30 * load)
        history = spark.createDataFrame(
            apply_scd2(history, batch, "dealer_id", "dealer_name", eff).collect(), HISTORY_SCHEMA)
        # Reapplying the same load changes nothing.
        again = apply_scd2(history, batch, "dealer_id", "dealer_name", eff)
        assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, history.collect()), key=str)
    one_pass = history_from_snapshots(snaps, "dealer_id", "dealer_name", "load_id", "landed_at")
    assert sorted(map(tuple, history.select(*HISTORY_COLUMNS).collect()), key=str) == \
        sorted(map(tuple, one_pass.collect()), key=str)


def test_change_dated_before_open_version_is_rejected(spark):
    history = spark.createDataFrame(
        [("D1", "A", dt.datetime(2022, 3, 1), None, True)], HISTORY_SCHEMA)
    snap = spark.createDataFrame([("D1", "B")], "dealer_id string, dealer_name string")
    with pytest.raises(Exception):
        apply_scd2(history, snap, "dealer_id", "dealer_name", dt.datetime(2022, 2, 1)).collect()
    same = spark.createDataFrame([("D1", "A")], "dealer_id string, dealer_name string")
    assert apply_scd2(history, same, "dealer_id", "dealer_name",
                      dt.datetime(2022, 2, 1)).count() == 1


def test_ranges_have_no_gaps(spark):
    rows = [("D1", "A", 1, BASE), ("D1", "B", 2, BASE + dt.timedelta(days=1)),
            ("D1", None, 3, BASE + dt.timedelta(days=2)), ("D1", None, 4, BASE + dt.timedelta(days=3))]
    snaps = spark.createDataFrame(rows, "dealer_id string, dealer_name string, load_id int, landed_at timestamp_ntz")
    versions = sorted(history_from_snapshots(snaps, "dealer_id", "dealer_name", "load_id",
                                             "landed_at").collect(), key=lambda r: r.valid_from)
    assert [(v.dealer_name, v.is_current) for v in versions] == [("A", False), ("B", False), (None, True)]
    assert versions[0].valid_to == versions[1].valid_from
    assert versions[1].valid_to == versions[2].valid_from
