"""The star from both systems: totals per source, sales reported twice, late records."""

import datetime as dt
import os

import pytest

from starforge import jobs
from starforge.plans import dimensions, star, two_sources
from starforge.sources import schemas

from sqlcheck import assert_matches_sql


def _landed(model, revenue, units, load, day):
    return (model, "D1", "North", "B1", "Hill", "DT20240105", revenue, units, load, "f", day)


def _record(number, model, amount, received):
    return (number, model, "D1", "North", "B1", "Hill", "2024-01-05", amount, 1, received)


def _load(number, landed):
    return (number, dt.date(2024, number, 1), dt.date(2024, number, 28), landed, "dms")


def test_no_system_replaces_the_other_and_late_records_wait(spark, store):
    # Made-up sales of one dealer and day. The portal repeats a landed sale (1), adds to a
    # group that both systems hold (2), does not parse (3) and sends one after the last load (4).
    first, second, third = (dt.datetime(2024, m, 1) for m in (2, 3, 4))
    landing = spark.createDataFrame([
        _landed("AX-M1", 100, 1, 1, first), _landed("AX-M2", 50, 1, 1, first)], schemas.SALES_LANDING)
    feed = spark.createDataFrame([
        _record(1, "AX-M1", "100.00", dt.datetime(2024, 1, 9)),
        _record(2, "ax-m2 ", "70.00", dt.datetime(2024, 2, 9)),
        _record(3, "AX-M2", "N/A", dt.datetime(2024, 2, 9)),
        _record(4, "AX-M3", "30.00", dt.datetime(2024, 3, 9))], schemas.PORTAL_SALES)
    loads = [_load(1, first), _load(2, second)]

    def totals(numbers):
        return sorted((r.source, r.model_key, r.revenue)
                      for r in two_sources.totals_by_source(store, numbers).collect())

    expected = [("dms", 1, 100), ("dms", 2, 50), ("portal", 2, 70)]
    for _ in range(2):
        two_sources.load_sources(store, landing, feed, spark.createDataFrame(loads, schemas.LOAD_BATCHES))
        assert totals([1, 2]) == expected
    assert [r.record_id for r in store.read(two_sources.PENDING).collect()] == [4]
    assert [r.record_id for r in store.read(two_sources.QUARANTINE).collect()] == [3]

    # The next load finds the late record in the store; the feed no longer sends it.
    two_sources.load_sources(store, landing, feed.limit(0), spark.createDataFrame(
        [*loads, _load(3, third)], schemas.LOAD_BATCHES))
    assert totals([1, 2, 3]) == [*expected, ("portal", 3, 30)]
    assert store.read(two_sources.PENDING).count() == 0
    both = {r.model_key: r.revenue for r in
            two_sources.totals_of_both(two_sources.totals_by_source(store, [1, 2, 3])).collect()}
    assert both == {1: 100, 2: 120, 3: 30}


def test_record_delivered_after_its_load_was_finished_joins_the_next(spark, store):
    # Made-up sales: the portal holds back record 2, received before load 1, until load 1 is finished.
    days = [dt.datetime(2024, m, 1) for m in (2, 3)]
    landing = spark.createDataFrame([_landed("AX-M1", 100, 1, 1, days[0])], schemas.SALES_LANDING)
    sent = _record(1, "AX-M2", "70.00", dt.datetime(2024, 1, 9))
    held_back = _record(2, "AX-M3", "30.00", dt.datetime(2024, 1, 10))

    def run(records, loads):
        two_sources.load_sources(store, landing, spark.createDataFrame(records, schemas.PORTAL_SALES),
                                 spark.createDataFrame(loads, schemas.LOAD_BATCHES))
        return sorted((r.source, r.model_key, r.revenue) for r in two_sources.totals_by_source(
            store, [load[0] for load in loads]).collect())

    first = [_load(1, days[0])]
    assert run([sent], first) == [("dms", 1, 100), ("portal", 2, 70)]
    assert run([sent, held_back], first) == [("dms", 1, 100), ("portal", 2, 70)]
    assert [r.record_id for r in store.read(two_sources.PENDING).collect()] == [2]
    both = [*first, _load(2, days[1])]
    for _ in range(2):
        assert run([sent], both) == [("dms", 1, 100), ("portal", 2, 70), ("portal", 3, 30)]
    assert store.read(two_sources.PENDING).count() == 0
    given = {(r.record_id, r.load_id) for r in store.read(two_sources.GIVEN).collect()}
    assert given == {(1, 1), (2, 2)}


def test_totals_by_source_match_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert_matches_sql(jobs.star_with_portal_by_source(spark, folder), two_sources.TOTALS_BY_SOURCE_SQL, folder)


def test_a_further_load_adds_few_jobs(spark, store, tmp_path):
    # Made-up sales, one per load: what a load costs beside its rows is waiting for jobs.
    def jobs_of(count, tables):
        days = [dt.datetime(2024, m, 1) for m in range(2, 2 + count)]
        landing = spark.createDataFrame(
            [_landed(f"AX-M{k}", 100, 1, k, day) for k, day in enumerate(days, 1)], schemas.SALES_LANDING)
        loads = spark.createDataFrame([_load(k, day) for k, day in enumerate(days, 1)], schemas.LOAD_BATCHES)
        group = f"{count} loads"
        spark.sparkContext.setJobGroup(group, group)
        try:
            two_sources.load_sources(tables, landing, spark.createDataFrame([], schemas.PORTAL_SALES), loads)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    few = jobs_of(2, store)
    many = jobs_of(6, type(store)(spark, str(tmp_path / "other")))
    assert few > 0
    assert many - few <= 4 * 10


@pytest.mark.parametrize("spec", dimensions.DIMENSIONS, ids=lambda spec: spec.table)
def test_loads_merged_together_leave_what_merging_each_leaves(spark, store, spec):
    # Made-up sales: codes come, go and return, names change, vanish and tie, and the stored
    # dimension holds one code twice.
    def sale(code, name, load, hour=0):
        return (code, code, name, code, name, code, 1, 1, load, "f", dt.datetime(2024, load, 1, hour))

    rows = spark.createDataFrame([
        sale("C", "c1", 1), sale("B", "b1", 1), sale("B", "b2", 1, 5), sale(None, "x", 1),
        sale("A", None, 2), sale("C", "c1", 2), sale("TWICE", "t2", 3), sale("B", None, 3), sale("A", "a3", 3),
        sale("A", "a4", 3), sale("D", "d5", 5), sale("B", "b2", 5), sale("TWICE", "t2", 5)], schemas.SALES_LANDING)
    stored = [("TWICE", "t0", 3), ("TWICE", "t1", 7), ("KEPT", None, 4)]
    store.write(spark.createDataFrame([row if spec.attribute else row[::2] for row in stored], spec.schema), spec.table)
    merged = dimensions.merge_loads(store.read(spec.table), rows, spec).cache()
    for load in (1, 2, 3, 5):
        one_by_one = star.store_dimensions(store, star.load_batch(rows, load), (spec,))[spec.table]
        together = dimensions.after_load(merged, spec, load)
        assert sorted(map(str, together.collect())) == sorted(map(str, one_by_one.collect()))
