"""Physical plans: filters reach the scan, only needed columns are read, no Python
runs per row, and no window moves all member rows into one task."""

from starforge import jobs
from starforge.plans import star
from starforge.sources.tables import read_landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_filter_reaches_parquet_scan(spark, data_dir):
    batch = star.load_batch(read_landing(spark, f"{data_dir}/sf0.001"), 4)
    plan = _plan(batch)
    assert "PushedFilters: [IsNotNull(load_id), EqualTo(load_id,4)]" in plan


def test_reports_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.gold_revenue_by_category(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<model_id:string,revenue:bigint,units_sold:bigint>" in plan


def test_no_python_udfs_in_reports(spark, data_dir):
    for job in (jobs.gold_revenue_by_dealer, jobs.top_dealers_by_month,
                jobs.dealer_running_revenue, jobs.conform_portal_sales,
                jobs.resent_sales_corrections):
        plan = _plan(job(spark, f"{data_dir}/sf0.001"))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
            assert marker not in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.top_dealers_by_month(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_latest_name_is_aggregated_map_side(spark, data_dir):
    plan = _plan(jobs.gold_revenue_by_dealer(spark, f"{data_dir}/sf0.001"))
    assert plan.count("HashAggregate") >= 2 or plan.count("SortAggregate") >= 2


def test_members_are_numbered_without_a_single_partition(spark, data_dir):
    from starforge.plans import dimensions

    landing = read_landing(spark, f"{data_dir}/sf0.001")
    for spec in dimensions.DIMENSIONS:
        merged = dimensions.merge_dimension(None, dimensions.candidates(landing, spec), spec)
        assert "SinglePartition" not in _plan(merged)
        assert merged.count() == landing.select(spec.code).where(f"{spec.code} IS NOT NULL").distinct().count()
