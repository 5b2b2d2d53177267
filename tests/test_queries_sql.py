"""Each job with a SQL statement returns the same rows as DuckDB runs of that statement,
on the small scale factor and on the tables with NULLs, repeats and repeated keys."""

import os

import pytest

from starforge import jobs
from starforge.plans import (audits, changes, cleansing, dated_star, dimensions, facts, history, masters,
                             order_star, portal, prior, reports, silver, star)
from starforge.sources import bronze
from starforge.streaming import landing as streaming
from starforge.streaming import star as star_streaming

from sqlcheck import assert_matches_sql

CASES = {
    "silver_sales": (jobs.silver_sales, silver.SILVER_SQL),
    "dim_model": (jobs.dim_model, dimensions.DIM_MODEL_SQL),
    "dim_branch": (jobs.dim_branch, dimensions.DIM_BRANCH_SQL),
    "dim_dealer": (jobs.dim_dealer, dimensions.DIM_DEALER_SQL),
    "dim_date": (jobs.dim_date, dimensions.DIM_DATE_SQL),
    "fact_sales": (jobs.fact_sales, facts.FACT_SALES_SQL),
    "star_first_load": (jobs.star_first_load, star.STAR_FIRST_LOAD_SQL),
    "silver_null_profile": (jobs.silver_null_profile, audits.SILVER_NULL_PROFILE_SQL),
    "dealer_name_missing": (jobs.dealer_name_missing, audits.DEALER_NAME_MISSING_SQL),
    "branch_named_as_dealer": (jobs.branch_named_as_dealer, audits.BRANCH_NAMED_AS_DEALER_SQL),
    "silver_partitioned_write": (jobs.silver_partitioned_write, silver.PARTITION_SUMMARY_SQL),
    "silver_validated": (jobs.silver_validated, silver.SILVER_VALID_SQL),
    "gold_revenue_by_category": (jobs.gold_revenue_by_category, reports.REVENUE_BY_CATEGORY_SQL),
    "gold_revenue_by_dealer": (jobs.gold_revenue_by_dealer, reports.REVENUE_BY_DEALER_SQL),
    "gold_revenue_by_branch": (jobs.gold_revenue_by_branch, reports.REVENUE_BY_BRANCH_SQL),
    "gold_monthly_category_revenue": (jobs.gold_monthly_category_revenue,
                                      reports.MONTHLY_CATEGORY_REVENUE_SQL),
    "top_dealers_by_month": (jobs.top_dealers_by_month, reports.TOP_DEALERS_BY_MONTH_SQL),
    "dealer_month_over_month": (jobs.dealer_month_over_month, reports.DEALER_MONTH_OVER_MONTH_SQL),
    "dealer_running_revenue": (jobs.dealer_running_revenue, reports.DEALER_RUNNING_REVENUE_SQL),
    "revenue_rollup_category_dealer": (jobs.revenue_rollup_category_dealer,
                                       reports.REVENUE_ROLLUP_CATEGORY_DEALER_SQL),
    "category_share_by_branch": (jobs.category_share_by_branch, reports.CATEGORY_SHARE_BY_BRANCH_SQL),
    "top_models_by_category": (jobs.top_models_by_category, reports.TOP_MODELS_BY_CATEGORY_SQL),
    "model_category_catalog": (jobs.model_category_catalog, reports.MODEL_CATEGORY_CATALOG_SQL),
    "dealer_activity_span": (jobs.dealer_activity_span, reports.DEALER_ACTIVITY_SPAN_SQL),
    "dealer_skew_report": (jobs.dealer_skew_report, reports.DEALER_SKEW_REPORT_SQL),
    "fact_sales_grain": (jobs.fact_sales_grain, reports.FACT_SALES_GRAIN_SQL),
    "dim_date_calendar": (jobs.dim_date_calendar, reports.DIM_DATE_CALENDAR_SQL),
    "denormalized_sales": (jobs.denormalized_sales, reports.DENORMALIZED_SALES_SQL),
    "dealer_members": (jobs.dealer_members, audits.DEALER_MEMBERS_SQL),
    "landing_exact_duplicates": (jobs.landing_exact_duplicates, audits.LANDING_EXACT_DUPLICATES_SQL),
    "dealer_name_conflicts": (jobs.dealer_name_conflicts, audits.DEALER_NAME_CONFLICTS_SQL),
    "fact_grain_collisions": (jobs.fact_grain_collisions, audits.FACT_GRAIN_COLLISIONS_SQL),
    "load_reconciliation": (jobs.load_reconciliation, audits.LOAD_RECONCILIATION_SQL),
    "dealer_name_variants": (jobs.dealer_name_variants, audits.DEALER_NAME_VARIANTS_SQL),
    "resent_sales_corrections": (jobs.resent_sales_corrections, audits.RESENT_SALES_CORRECTIONS_SQL),
    "month_revenue_restatements": (jobs.month_revenue_restatements,
                                   audits.MONTH_REVENUE_RESTATEMENTS_SQL),
    "fact_orphan_key_counts": (jobs.fact_orphan_key_counts, audits.FACT_ORPHAN_KEY_COUNTS_SQL),
    "new_dealers_vs_prior": (jobs.new_dealers_vs_prior, prior.NEW_DEALERS_VS_PRIOR_SQL),
    "existing_dealers_vs_prior": (jobs.existing_dealers_vs_prior, prior.EXISTING_DEALERS_VS_PRIOR_SQL),
    "next_dealer_key": (jobs.next_dealer_key, prior.NEXT_DEALER_KEY_SQL),
    "dealer_dim_upsert_once": (jobs.dealer_dim_upsert_once, prior.DEALER_DIM_UPSERT_ONCE_SQL),
    "prior_dim_repair": (jobs.prior_dim_repair, prior.PRIOR_DIM_REPAIR_SQL),
    "portal_latest_version": (jobs.portal_latest_version, portal.PORTAL_LATEST_VERSION_SQL),
    "conform_portal_sales": (jobs.conform_portal_sales, portal.CONFORM_PORTAL_SALES_SQL),
    "portal_quarantine": (jobs.portal_quarantine, portal.PORTAL_QUARANTINE_SQL),
    "portal_record_revisions": (jobs.portal_record_revisions, portal.PORTAL_RECORD_REVISIONS_SQL),
    "portal_landing_overlap": (jobs.portal_landing_overlap, portal.PORTAL_LANDING_OVERLAP_SQL),
    "gold_category_from_incremental_star": (jobs.gold_category_from_incremental_star,
                                            star.GOLD_CATEGORY_FROM_INCREMENTAL_STAR_SQL),
    "dealer_name_as_of": (jobs.dealer_name_as_of, history.DEALER_NAME_AS_OF_SQL),
    "dealer_changes_per_load": (jobs.dealer_changes_per_load, history.DEALER_CHANGES_PER_LOAD_SQL),
    "stream_silver": (jobs.stream_silver, silver.SILVER_SQL),
    "stream_dedup_landing": (jobs.stream_dedup_landing, streaming.STREAM_DEDUP_LANDING_SQL),
    "stream_fact_grain_totals": (jobs.stream_fact_grain_totals,
                                 streaming.STREAM_FACT_GRAIN_TOTALS_SQL),
    "stream_rows_per_load": (jobs.stream_rows_per_load, streaming.STREAM_ROWS_PER_LOAD_SQL),
    "stream_portal_conform": (jobs.stream_portal_conform, portal.CONFORM_PORTAL_SALES_SQL),
    "silver_cleansed": (jobs.silver_cleansed, cleansing.CLEANSED_SQL),
    "fact_sales_type2": (jobs.fact_sales_type2, dated_star.DATED_FACT_SQL),
    "star_takeover": (jobs.star_takeover, prior.TAKEN_OVER_FACT_SQL),
    "gold_star_tables": (jobs.gold_star_tables, star.PUBLISHED_COLUMNS_SQL),
    "withdraw_load": (jobs.withdraw_load, star.withdrawn_load_sql(18)),
    "apply_new_load": (jobs.apply_new_load, star.NEW_LOAD_SQL),
    "stream_star_load": (jobs.stream_star_load, star_streaming.STAR_SALES_SQL),
    "bronze_land_once": (jobs.bronze_land_once, bronze.FILES_SQL),
    "conformed_entities": (jobs.conformed_entities, masters.CONFORMED_ENTITIES_SQL),
    "silver_record_history": (jobs.silver_record_history, masters.RECORD_HISTORY_SQL),
    "fact_change_feed": (jobs.fact_change_feed, changes.CHANGES_SQL),
    "monthly_report_as_of_load": (jobs.monthly_report_as_of_load, changes.REPORTS_AFTER_EACH_LOAD_SQL),
    "late_rows_by_dealer": (jobs.late_rows_by_dealer, audits.LATE_ROWS_BY_DEALER_SQL),
    "order_star_load": (jobs.order_star_load, order_star.DESCRIBED_LINES_SQL),
    "revenue_by_dealer_bucketed": (jobs.revenue_by_dealer_bucketed, reports.REVENUE_BY_DEALER_SQL),
    "star_backfill": (jobs.star_backfill, star.INCREMENTAL_STAR_LOAD_SQL),
    "dealer_history_backfill": (jobs.dealer_history_backfill, history.DEALER_SCD2_HISTORY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    if not os.path.isdir(source):
        source = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, source), sql, source)
