"""Estimates against exact answers computed by DuckDB on the same tables."""

import math

from starforge import jobs

from sqlcheck import duck_rows

DAY = ("CASE WHEN regexp_full_match(date_id, 'DT[0-9]{8}') AND substr(date_id, 3, 4) <> '0000' "
       "THEN CAST(try_strptime(substr(date_id, 3, 8), '%Y%m%d') AS DATE) END")


def test_distinct_models_per_dealer_within_ten_percent(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    _, exact = duck_rows("SELECT dealer_id, count(DISTINCT model_id) FROM sales_landing "
                         "WHERE dealer_id IS NOT NULL GROUP BY 1", source)
    got = {r.dealer_id: r.models for r in jobs.approx_distinct_models_per_dealer(spark, source).collect()}
    assert set(got) == {d for d, _ in exact}
    for dealer, n in exact:
        assert math.floor(0.9 * n) <= got[dealer] <= math.ceil(1.1 * n)
        assert (got[dealer] == 0) == (n == 0)


def test_distinct_dealers_by_month_within_five_percent(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    _, exact = duck_rows(f"SELECT strftime({DAY}, '%Y-%m') AS m, count(DISTINCT dealer_id) "
                         f"FROM sales_landing WHERE {DAY} IS NOT NULL GROUP BY 1", source)
    got = {r.month: r.dealers for r in jobs.approx_distinct_dealers_by_month(spark, source).collect()}
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert math.floor(0.95 * n) <= got[month] <= math.ceil(1.05 * n)


def test_quantiles_within_rank_tolerance(spark, data_dir):
    source = f"{data_dir}/odd"
    _, values = duck_rows(
        "SELECT split_part(model_id, '-', 1), revenue::DOUBLE / units_sold FROM sales_landing "
        "WHERE units_sold <> 0 AND revenue IS NOT NULL", source)
    by_cat = {}
    for cat, v in values:
        by_cat.setdefault(cat, []).append(v)
    got = {r.model_category: r for r in jobs.approx_rev_per_unit_quantiles(spark, source).collect()}
    assert set(got) == set(by_cat)
    for cat, vals in by_cat.items():
        vals.sort()
        n = len(vals)
        row = got[cat]
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_models_bounds(spark, data_dir):
    source = f"{data_dir}/odd"
    _, counts = duck_rows("SELECT model_id, count(*) FROM sales_landing "
                          "WHERE model_id IS NOT NULL GROUP BY 1", source)
    total = sum(c for _, c in counts)
    got = {r.model_id: r.est_rows for r in jobs.approx_heavy_models(spark, source).collect()}
    exact = dict(counts)
    for model, c in exact.items():
        if c >= 0.01 * total:
            assert model in got
        if c < 0.005 * total:
            assert model not in got
    for model, est in got.items():
        assert abs(est - exact[model]) <= 0.005 * total
