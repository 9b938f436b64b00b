"""Plan shape: no Python evaluation, pruned scans, pushed filters, small shuffles."""

import pytest

from storelens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["weekly_store_sales", "labour_cost_pct", "shrinkage_alerts",
                                  "history_zscore_alerts", "category_region_sales", "orphan_counts",
                                  "store_coverage", "quality_summary", "sample_cap", "inject_defects"])
def test_no_python_in_plan(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_watchlist_pushes_date_range_to_scan(spark, data_dir):
    plan = _plan(jobs.labour_watchlist(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(date_id), GreaterThanOrEqual(date_id,20240107)" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.weekly_store_sales(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<date_id:int,store_id:bigint,quantity:int,unit_price:decimal(8,2)>" in plan
    assert "load_timestamp" not in plan


def _exchanges(plan: str, first_key: str) -> int:
    return plan.count(f"Exchange hashpartitioning({first_key}#")


def test_weekly_rollup_shuffles_each_fact_once(spark, data_dir):
    # sales and labour are each shuffled once, by store-week, after a map-side
    # calendar join; the only other shuffles de-duplicate the calendar (one per
    # fact before execution, identical sub-plans that Spark may reuse)
    plan = _plan(jobs.labour_cost_pct(spark, f"{data_dir}/sf0.001"))
    assert _exchanges(plan, "store_id") == 2
    assert _exchanges(plan, "date_id") <= 2
    assert "BroadcastHashJoin" in plan


def test_region_report_joins_stores_after_summing(spark, data_dir):
    plan = _plan(jobs.region_month_loss_rate(spark, f"{data_dir}/sf0.001"))
    # facts are summed by store and month before the store join, then by region
    assert _exchanges(plan, "store_id") == 1
    assert _exchanges(plan, "region") == 1
