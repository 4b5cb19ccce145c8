"""Physical plans: no Python in expression paths, pushdown and pruning reach the scan."""

from __future__ import annotations

from sheetwise.plans import analytics, questions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_money_parsing_stays_in_the_jvm(spark, sf001):
    for job in (analytics.total_revenue, analytics.revenue_by_category, analytics.convert_float,
                analytics.employees_by_industry, analytics.fill_numeric_nulls, questions.route_questions,
                questions.extract_sql_fence, questions.extract_sql_flatten):
        plan = _plan(job(spark, sf001))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, job.__name__


def test_projection_and_filter_reach_the_scan(spark, sf001):
    plan = _plan(analytics.total_revenue(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<line_id:bigint,revenue:string>" in scan
    plan = _plan(analytics.filtered_top_n(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThan(year,2010)" in scan and "IsNotNull(revenue_millions)" in scan
    assert "TakeOrderedAndProject" in plan


def test_samples_use_a_group_limit(spark, sf001):
    plan = _plan(analytics.column_samples(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_catalog_join_is_broadcast_by_size(spark, sf001):
    plan = _plan(analytics.equi_join(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_product_totals_combine_before_the_shuffle(spark, sf001):
    plan = _plan(analytics.revenue_by_product(spark, sf001))
    assert "partial_count" in plan and "partial_sum" in plan
