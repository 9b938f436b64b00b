"""Every job with a SQL statement of its result agrees with DuckDB on real and odd tables."""

import pytest

from storelens.functions import calendar_sql, derive_sql
from storelens.operators import (asof_sql, baskets_sql, cube_sql, dedupe_sql, drift_sql, faults_sql, kpi_sql, profit_sql,
                                 promotions_sql, quality_sql, shrinkage_sql, stock_sql, storedays_sql, trends_sql)
from storelens.plans import jobs, loads, loads_sql, runs
from storelens.sources import conform_sql
from tests.oracle import differences, duckdb_tables, rows_of_duckdb, rows_of_spark

CASES = {
    "fiscal_week_reset": (jobs.fiscal_week_reset, calendar_sql.FISCAL_WEEK_RESET_SQL),
    "fiscal_week_reset_as_written": (jobs.fiscal_week_reset_as_written,
                                     calendar_sql.FISCAL_WEEK_RESET_AS_WRITTEN_SQL),
    "fiscal_week_elapsed": (jobs.fiscal_week_elapsed, calendar_sql.FISCAL_WEEK_ELAPSED_SQL),
    "holiday_flag": (jobs.holiday_flag, calendar_sql.HOLIDAY_FLAG_SQL),
    "trading_days": (jobs.trading_days, calendar_sql.TRADING_DAYS_SQL),
    "week_anchors": (jobs.week_anchors, calendar_sql.WEEK_ANCHORS_SQL),
    "calendar_rebuild": (jobs.calendar_rebuild, calendar_sql.CALENDAR_REBUILD_SQL),
    "shrinkage_by_detection": (jobs.shrinkage_by_detection, shrinkage_sql.SHRINKAGE_BY_DETECTION_SQL),
    "line_values": (jobs.line_values, derive_sql.LINE_VALUES_SQL),
    "product_bands": (jobs.product_bands, derive_sql.PRODUCT_BANDS_SQL),
    "labour_costing": (jobs.labour_costing, derive_sql.LABOUR_COSTING_SQL),
    "shrinkage_units": (jobs.shrinkage_units, derive_sql.SHRINKAGE_UNITS_SQL),
    "staffing_plan": (jobs.staffing_plan, derive_sql.STAFFING_PLAN_SQL),
    "demand_plan": (jobs.demand_plan, derive_sql.DEMAND_PLAN_SQL),
    "inject_defects": (jobs.inject_defects, faults_sql.INJECT_DEFECTS_SQL),
    "inject_spikes": (jobs.inject_spikes, faults_sql.INJECT_SPIKES_SQL),
    "conform_pos_feed": (jobs.conform_pos_feed, conform_sql.CONFORM_POS_FEED_SQL),
    "conform_shift_log": (jobs.conform_shift_log, conform_sql.CONFORM_SHIFT_LOG_SQL),
    "conform_loss_log": (jobs.conform_loss_log, conform_sql.CONFORM_LOSS_LOG_SQL),
    "bronze_labour_kpi": (jobs.bronze_labour_kpi, kpi_sql.BRONZE_LABOUR_KPI_SQL),
    "null_profile": (jobs.null_profile, quality_sql.NULL_PROFILE_SQL),
    "orphan_counts": (jobs.orphan_counts, quality_sql.ORPHAN_COUNTS_SQL),
    "duplicate_counts": (jobs.duplicate_counts, quality_sql.DUPLICATE_COUNTS_SQL),
    "impossible_values": (jobs.impossible_values, quality_sql.IMPOSSIBLE_VALUES_SQL),
    "date_gaps": (jobs.date_gaps, quality_sql.DATE_GAPS_SQL),
    "date_gaps_as_written": (jobs.date_gaps_as_written, quality_sql.DATE_GAPS_AS_WRITTEN_SQL),
    "store_coverage": (jobs.store_coverage, quality_sql.STORE_COVERAGE_SQL),
    "store_coverage_as_written": (jobs.store_coverage_as_written, quality_sql.STORE_COVERAGE_AS_WRITTEN_SQL),
    "labour_sales_sanity": (jobs.labour_sales_sanity, quality_sql.LABOUR_SALES_SANITY_SQL),
    "labour_sales_sanity_as_written": (jobs.labour_sales_sanity_as_written,
                                       quality_sql.LABOUR_SALES_SANITY_AS_WRITTEN_SQL),
    "quality_summary": (jobs.quality_summary, quality_sql.QUALITY_SUMMARY_SQL),
    "quality_gate": (jobs.quality_gate, quality_sql.QUALITY_GATE_SQL),
    "weekly_store_sales": (jobs.weekly_store_sales, kpi_sql.WEEKLY_STORE_SALES_SQL),
    "labour_cost_pct": (jobs.labour_cost_pct, kpi_sql.LABOUR_COST_PCT_SQL),
    "labour_watchlist": (jobs.labour_watchlist, kpi_sql.LABOUR_WATCHLIST_SQL),
    "week_on_week_sales": (jobs.week_on_week_sales, kpi_sql.WEEK_ON_WEEK_SALES_SQL),
    "category_region_sales": (jobs.category_region_sales, kpi_sql.CATEGORY_REGION_SALES_SQL),
    "top_products": (jobs.top_products, kpi_sql.TOP_PRODUCTS_SQL),
    "transaction_overview": (jobs.transaction_overview, kpi_sql.TRANSACTION_OVERVIEW_SQL),
    "price_quantity_profile": (jobs.price_quantity_profile, kpi_sql.PRICE_QUANTITY_PROFILE_SQL),
    "sales_totals": (jobs.sales_totals, kpi_sql.SALES_TOTALS_SQL),
    "weekly_shrinkage": (jobs.weekly_shrinkage, shrinkage_sql.WEEKLY_SHRINKAGE_SQL),
    "rolling_baseline": (jobs.rolling_baseline, shrinkage_sql.ROLLING_BASELINE_SQL),
    "rolling_zscores": (jobs.rolling_zscores, shrinkage_sql.ROLLING_ZSCORES_SQL),
    "shrinkage_alerts": (jobs.shrinkage_alerts, shrinkage_sql.SHRINKAGE_ALERTS_SQL),
    "history_zscore_alerts": (jobs.history_zscore_alerts, shrinkage_sql.HISTORY_ZSCORE_ALERTS_SQL),
    "alert_counts": (jobs.alert_counts, shrinkage_sql.ALERT_COUNTS_SQL),
    "shrinkage_by_cause": (jobs.shrinkage_by_cause, shrinkage_sql.SHRINKAGE_BY_CAUSE_SQL),
    "shrinkage_rate": (jobs.shrinkage_rate, shrinkage_sql.SHRINKAGE_RATE_SQL),
    "shrinkage_rate_as_written": (jobs.shrinkage_rate_as_written, shrinkage_sql.SHRINKAGE_RATE_AS_WRITTEN_SQL),
    "region_month_loss_rate": (jobs.region_month_loss_rate, shrinkage_sql.REGION_MONTH_LOSS_RATE_SQL),
    "dedupe_transactions": (jobs.dedupe_transactions, dedupe_sql.DEDUPE_TRANSACTIONS_SQL),
    "labour_day_upsert": (runs.labour_day_upsert, dedupe_sql.LABOUR_DAY_UPSERT_SQL),
    "clean_transactions_silver": (runs.clean_transactions_silver, dedupe_sql.CLEAN_TRANSACTIONS_SILVER_SQL),
    "data_quality_run": (runs.data_quality_run, quality_sql.QUALITY_GATE_SQL),
    "labour_kpi_report_run": (runs.labour_kpi_report_run, kpi_sql.LABOUR_COST_PCT_SQL),
    "shrinkage_detection_run": (runs.shrinkage_detection_run, shrinkage_sql.SHRINKAGE_ALERTS_SQL),
    "notebook_kpi_run": (runs.notebook_kpi_run, shrinkage_sql.HISTORY_ZSCORE_ALERTS_SQL),
    "store_week_scorecard": (runs.store_week_scorecard, shrinkage_sql.STORE_WEEK_SCORECARD_SQL),
    "load_star_schema": (loads.load_star_schema, loads_sql.LOAD_STAR_SCHEMA_SQL),
    "load_bronze_feeds": (loads.load_bronze_feeds, loads_sql.LOAD_BRONZE_FEEDS_SQL),
    "load_table": (loads.load_table, loads_sql.LOAD_TABLE_SQL),
    "csv_sink": (loads.csv_sink, loads_sql.CSV_SINK_SQL),
    "ingest_defaults": (loads.ingest_defaults, loads_sql.INGEST_DEFAULTS_SQL),
    "promotion_share": (jobs.promotion_share, kpi_sql.PROMOTION_SHARE_SQL),
    "hourly_sales_profile": (jobs.hourly_sales_profile, kpi_sql.HOURLY_SALES_PROFILE_SQL),
    "labour_hours_vs_plan": (jobs.labour_hours_vs_plan, derive_sql.LABOUR_HOURS_VS_PLAN_SQL),
    "arrival_lag_profile": (jobs.arrival_lag_profile, quality_sql.ARRIVAL_LAG_PROFILE_SQL),
    "bronze_shrinkage_alerts": (jobs.bronze_shrinkage_alerts, shrinkage_sql.BRONZE_SHRINKAGE_ALERTS_SQL),
    "store_basket_mix": (jobs.store_basket_mix, baskets_sql.STORE_BASKET_MIX_SQL),
    "product_affinity": (jobs.product_affinity, baskets_sql.PRODUCT_AFFINITY_SQL),
    "availability_gaps": (jobs.availability_gaps, stock_sql.AVAILABILITY_GAPS_SQL),
    "shrinkage_drift": (jobs.shrinkage_drift, drift_sql.SHRINKAGE_DRIFT_SQL),
    "loss_at_selling_price": (jobs.loss_at_selling_price, asof_sql.LOSS_AT_SELLING_PRICE_SQL),
    "promotion_overlap": (jobs.promotion_overlap, promotions_sql.PROMOTION_OVERLAP_SQL),
    "rolling_28_day_sales": (jobs.rolling_28_day_sales, trends_sql.ROLLING_28_DAY_SALES_SQL),
    "store_trends": (jobs.store_trends, trends_sql.STORE_TRENDS_SQL),
    "like_for_like_sales": (jobs.like_for_like_sales, trends_sql.LIKE_FOR_LIKE_SALES_SQL),
    "store_month_profit": (jobs.store_month_profit, profit_sql.STORE_MONTH_PROFIT_SQL),
    "shrinkage_alert_causes": (jobs.shrinkage_alert_causes, shrinkage_sql.SHRINKAGE_ALERT_CAUSES_SQL),
    "gold_star_schema": (runs.gold_star_schema, dedupe_sql.GOLD_SALES_SQL),
    "sales_cube": (jobs.sales_cube, cube_sql.SALES_CUBE_SQL),
    "load_bronze_dimensions": (loads.load_bronze_dimensions, loads_sql.LOAD_BRONZE_DIMENSIONS_SQL),
    "refresh_gold_store_days": (loads.refresh_gold_store_days, storedays_sql.STORE_DAYS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, duckdb_tables(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    assert differences(rows_of_spark(job(spark, folder)), rows_of_duckdb(con, sql)) == ""
