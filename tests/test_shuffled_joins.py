"""With broadcasting disabled, dimension joins are shuffled; results must not change."""

import pytest

from starforge import jobs
from starforge.plans import facts, reports

from sqlcheck import assert_matches_sql


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job,sql", [
    (jobs.star_join, facts.FACT_SALES_SQL),
    (jobs.denormalized_sales, reports.DENORMALIZED_SALES_SQL),
])
def test_results_with_shuffled_dimension_joins(spark, data_dir, no_broadcast, job, sql):
    source = f"{data_dir}/odd"
    df = job(spark, source)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert_matches_sql(df, sql, source)
