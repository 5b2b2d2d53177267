"""Streaming queries over landed files split into several micro-batches and restarts."""

import datetime as dt

from pyspark.sql import functions as F

from starforge.plans.silver import enrich
from starforge.sources import schemas
from starforge.sources.tables import TableStore
from starforge.streaming import landing as streaming
from starforge.streaming import portal as portal_streaming

T0 = dt.datetime(2024, 3, 1, 9, 0)


def _rows(load, n, name="Name", minutes=0, dealer_prefix="D", nulls=True):
    # Made-up sales rows for the test; every fifth row has no dealer name.
    return [(f"CAT{i % 3}-M{i}", f"{dealer_prefix}{i % 4}",
             None if nulls and i % 5 == 0 else name, f"BR{i % 2}",
             "Branch", f"DT202403{1 + i % 9:02d}", 100 * i, i % 3, load, f"f{load}",
             T0 + dt.timedelta(minutes=minutes + i)) for i in range(n)]


def _write_file(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.SALES_LANDING).coalesce(1).write.parquet(f"{folder}/{name}")


def test_silver_stream_survives_restart(spark, tmp_path):
    land = str(tmp_path / "landing")
    for i in range(3):
        _write_file(spark, land, f"load{i}", _rows(i, 20, minutes=100 * i))
    out, ck = str(tmp_path / "silver"), str(tmp_path / "ck")
    streaming.stream_silver(spark, f"{land}/*", out, ck, max_files_per_trigger=1)
    _write_file(spark, land, "load9", _rows(9, 15, minutes=900))
    result = streaming.stream_silver(spark, f"{land}/*", out, ck, max_files_per_trigger=1)
    assert result.count() == 75
    expected = enrich(spark.read.schema(schemas.SALES_LANDING).parquet(f"{land}/*"))
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_dedup_drops_a_file_landed_twice(spark, tmp_path):
    land = str(tmp_path / "landing")
    rows = _rows(1, 30)
    _write_file(spark, land, "a", rows)
    _write_file(spark, land, "a_again", rows)
    _write_file(spark, land, "b", _rows(2, 10, minutes=500))
    out = streaming.stream_dedup_landing(spark, f"{land}/*", str(tmp_path / "o"),
                                         str(tmp_path / "ck"), max_files_per_trigger=1)
    assert out.count() == 40


def test_dealer_latest_ignores_late_older_files(spark, tmp_path):
    land = str(tmp_path / "landing")
    _write_file(spark, land, "1_new", _rows(2, 8, name="Newer", minutes=1000, nulls=False))
    _write_file(spark, land, "2_old", _rows(1, 8, name="Older", minutes=0, nulls=False))
    store = TableStore(spark, str(tmp_path / "tables"))
    ck = str(tmp_path / "ck")
    first = {r.dealer_id: (r.dealer_name, r.dealer_key) for r in streaming.stream_dealer_latest(
        spark, f"{land}/*", store, ck, max_files_per_trigger=1).collect()}
    assert {d: n for d, (n, _) in first.items()} == {"D0": "Newer", "D1": "Newer", "D2": "Newer",
                                                      "D3": "Newer"}
    assert sorted(k for _, k in first.values()) == [1, 2, 3, 4]
    _write_file(spark, land, "3_more", _rows(3, 8, name="Latest", minutes=5000,
                                             dealer_prefix="E", nulls=False))
    second = {r.dealer_id: (r.dealer_name, r.dealer_key) for r in streaming.stream_dealer_latest(
        spark, f"{land}/*", store, ck, max_files_per_trigger=1).collect()}
    for dealer, (_, key) in first.items():
        assert second[dealer][1] == key
    assert len({k for _, k in second.values()}) == len(second) == 8


def test_grain_totals_count_each_row_once(spark, tmp_path):
    land = str(tmp_path / "landing")
    for i in range(3):
        _write_file(spark, land, f"l{i}", _rows(i, 25, minutes=50 * i))
    store = TableStore(spark, str(tmp_path / "tables"))
    ck = str(tmp_path / "ck")
    streaming.stream_fact_grain_totals(spark, f"{land}/l0", store, ck)
    got = streaming.stream_fact_grain_totals(spark, f"{land}/*", store, str(tmp_path / "ck2"),
                                             max_files_per_trigger=1)
    rows = spark.read.schema(schemas.SALES_LANDING).parquet(f"{land}/*")
    expected = rows.groupBy(*streaming.STREAM_KEYS).agg(
        F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold"),
        F.count(F.lit(1)).alias("sale_rows"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_portal_stream_keeps_newest_version(spark, tmp_path):
    src = str(tmp_path / "portal")
    base = dt.datetime(2023, 5, 1)
    # Made-up portal records: record 1 is resent with a corrected amount; the older
    # version arrives in a later file.
    newer = [(1, "m-1 ", "d1", "Dealer", "br1", "Branch", "2023-04-30", "1,000.50", 2,
              base + dt.timedelta(days=2)),
             (2, "M-2", "D2", None, "BR2", None, "31/04/2023", "5.00", 1, base)]
    older = [(1, "M-1", "D1", "Dealer", "BR1", "Branch", "2023-04-30", "999.00", 2, base)]
    spark.createDataFrame(newer, schemas.PORTAL_SALES).coalesce(1).write.parquet(f"{src}/a")
    spark.createDataFrame(older, schemas.PORTAL_SALES).coalesce(1).write.parquet(f"{src}/b")
    got = portal_streaming.stream_portal_conform(
        spark, f"{src}/*", TableStore(spark, str(tmp_path / "t")), str(tmp_path / "ck"),
        max_files_per_trigger=1).collect()
    assert [(r.record_id, r.model_id, r.dealer_id, r.date_id, r.revenue) for r in got] == [
        (1, "M-1", "D1", "DT20230430", 1001)]


def test_watermark_closes_windows_and_drops_late_rows(spark, tmp_path):
    land = str(tmp_path / "landing")
    day = dt.datetime(2024, 3, 1, 10, 0)

    def row(d, hours, revenue):
        # Made-up sale landed `hours` after 2024-03-01 10:00.
        return ("CAT-M1", d, "Name", "BR1", "Branch", "DT20240301", revenue, 1, 1, "f",
                day + dt.timedelta(hours=hours))

    out, ck = str(tmp_path / "o"), str(tmp_path / "ck")
    _write_file(spark, land, "a", [row("D1", 0, 10), row("D1", 1, 5), row("D2", 2, 7)])
    _write_file(spark, land, "b", [row("D1", 24 * 5, 1)])
    streaming.stream_dealer_daily_revenue(spark, f"{land}/*", out, ck, watermark="1 day")
    # A file landing after the restart holds a row far behind the stored watermark.
    _write_file(spark, land, "c", [row("D1", 3, 1000)])
    result = streaming.stream_dealer_daily_revenue(spark, f"{land}/*", out, ck,
                                                  watermark="1 day")
    got = {(r.window_start, r.dealer_id): (r.revenue, r.sale_rows) for r in result.collect()}
    # March 1st closed once the watermark passed it; the late row was dropped; March 6th
    # is still open when the input ends, so it is not emitted yet.
    assert got == {(dt.datetime(2024, 3, 1), "D1"): (15, 2), (dt.datetime(2024, 3, 1), "D2"): (7, 1)}
