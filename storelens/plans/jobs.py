"""One job per report, check or transformation.

Each job takes ``(spark, folder)``, reads the Parquet tables it needs from
``folder`` and returns the result DataFrame, unevaluated.  Parameters are the
defaults the operators document.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import calendar as cal
from storelens.functions import derive
from storelens.operators import (asof, baskets, cube, dedupe, drift, faults, kpi, profit, promotions, quality, shrinkage, stock,
                                 trends)
from storelens.session import work_root
from storelens.sources import conform
from storelens.sources.tables import read_table

# Date used as "today" by checks that look for future-dated rows, so that a
# run is repeatable; pass another date to the operator for live use.
CHECK_AS_OF = dt.date(2025, 6, 30)
# Dates given to the holiday job: Good Friday in each trading year.
GOOD_FRIDAYS = (dt.date(2023, 4, 7), dt.date(2024, 3, 29), dt.date(2025, 4, 18))
LEGACY_WEEK_START = "2023-01-01"


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# calendar ---------------------------------------------------------------

def fiscal_week_reset(spark, folder):
    return cal.fiscal_week_reset(read_table(spark, folder, "dim_date"))


def fiscal_week_reset_as_written(spark, folder):
    return cal.fiscal_week_reset(read_table(spark, folder, "dim_date"), as_written=True)


def fiscal_week_elapsed(spark, folder):
    return cal.fiscal_week_elapsed(read_table(spark, folder, "dim_date"), LEGACY_WEEK_START)


def holiday_flag(spark, folder):
    return cal.holiday_flag(read_table(spark, folder, "dim_date"), GOOD_FRIDAYS, december_from=15)


def trading_days(spark, folder):
    return cal.trading_days(read_table(spark, folder, "dim_date"))


def calendar_rebuild(spark, folder):
    return cal.calendar_rebuild(read_table(spark, folder, "dim_date"))


def week_anchors(spark, folder):
    return cal.week_anchors(read_table(spark, folder, "dim_date"))


# derived columns ----------------------------------------------------------

def line_values(spark, folder):
    return derive.line_values(read_table(spark, folder, "fact_transactions"))


def product_bands(spark, folder):
    return derive.product_bands(read_table(spark, folder, "dim_product"))


def labour_costing(spark, folder):
    return derive.labour_costing(read_table(spark, folder, "fact_labour"))


def shrinkage_units(spark, folder):
    return derive.shrinkage_units(*_t(spark, folder, "fact_shrinkage", "dim_product"))


def staffing_plan(spark, folder):
    return derive.staffing_plan(*_t(spark, folder, "dim_date", "dim_store"))


def demand_plan(spark, folder):
    return derive.demand_plan(*_t(spark, folder, "dim_date", "dim_store"))


# sampling and faults ----------------------------------------------------------

def sample_cap(spark, folder):
    return faults.sample_cap(read_table(spark, folder, "fact_transactions"), 200000, 42)


def inject_defects(spark, folder):
    return faults.inject_defects(read_table(spark, folder, "fact_transactions"))


def inject_spikes(spark, folder):
    return faults.inject_spikes(read_table(spark, folder, "fact_shrinkage"))


# legacy feeds -------------------------------------------------------------------

def conform_pos_feed(spark, folder):
    return conform.conform_pos_feed(read_table(spark, folder, "pos_feed"))


def conform_shift_log(spark, folder):
    return conform.conform_shift_log(read_table(spark, folder, "shift_log"))


def conform_loss_log(spark, folder):
    return conform.conform_loss_log(read_table(spark, folder, "loss_log"))


def bronze_labour_kpi(spark, folder):
    """The weekly labour KPI computed straight from the legacy till and labour feeds."""
    pos, shift, dim_date, dim_store = _t(spark, folder, "pos_feed", "shift_log", "dim_date", "dim_store")
    return kpi.labour_cost_pct(conform.conform_pos_feed(pos), conform.conform_shift_log(shift),
                               dim_date, dim_store)


# data quality ---------------------------------------------------------------------

def null_profile(spark, folder):
    return quality.null_profile(*_t(spark, folder, "fact_transactions", "fact_labour"))


def orphan_counts(spark, folder):
    return quality.orphan_counts(*_t(spark, folder, "fact_transactions", "fact_shrinkage",
                                     "dim_store", "dim_product", "dim_date"))


def duplicate_counts(spark, folder):
    return quality.duplicate_counts(*_t(spark, folder, "fact_transactions", "fact_labour", "dim_date"))


def impossible_values(spark, folder):
    tx, labour, dim_date = _t(spark, folder, "fact_transactions", "fact_labour", "dim_date")
    return quality.impossible_values(tx, labour, dim_date, as_of=CHECK_AS_OF)


def date_gaps(spark, folder):
    return quality.date_gaps(read_table(spark, folder, "dim_date"))


def date_gaps_as_written(spark, folder):
    return quality.date_gaps(read_table(spark, folder, "dim_date"), as_written=True)


def store_coverage(spark, folder):
    return quality.store_coverage(*_t(spark, folder, "fact_transactions", "dim_store", "dim_date")).orderBy(
        "coverage_pct", "store_id")


def store_coverage_as_written(spark, folder):
    return quality.store_coverage(*_t(spark, folder, "fact_transactions", "dim_store", "dim_date"),
                                  as_written=True).orderBy("coverage_pct", "store_id")


def labour_sales_sanity(spark, folder):
    return quality.labour_sales_sanity(*_t(spark, folder, "fact_transactions", "fact_labour"))


def labour_sales_sanity_as_written(spark, folder):
    return quality.labour_sales_sanity(*_t(spark, folder, "fact_transactions", "fact_labour"),
                                       as_written=True)


def arrival_lag_profile(spark, folder):
    return quality.arrival_lag_profile(read_table(spark, folder, "fact_transactions"))


def quality_summary(spark, folder):
    return quality.quality_summary(*_t(spark, folder, "fact_transactions", "fact_shrinkage",
                                       "fact_labour"))


def quality_gate(spark, folder):
    """One verdict per check.  Four checks share one profile of the till lines, computed and kept once."""
    tx, labour, shrink, dim_date, dim_store, dim_product = _t(
        spark, folder, "fact_transactions", "fact_labour", "fact_shrinkage", "dim_date",
        "dim_store", "dim_product")
    work_root(spark)
    profile = quality.till_profile(tx).checkpoint()
    return quality.quality_gate(quality.run_checks(tx, labour, shrink, dim_date, dim_store, dim_product,
                                                   as_of=CHECK_AS_OF, profile=profile))


# sales and labour KPIs ------------------------------------------------------------

def weekly_store_sales(spark, folder):
    return kpi.weekly_store_sales(*_t(spark, folder, "fact_transactions", "dim_date", "dim_store"))


def labour_cost_pct(spark, folder):
    return kpi.labour_cost_pct(*_t(spark, folder, "fact_transactions", "fact_labour", "dim_date",
                                   "dim_store"))


def labour_watchlist(spark, folder):
    return kpi.labour_watchlist(*_t(spark, folder, "fact_transactions", "fact_labour", "dim_date",
                                    "dim_store"), year=2024, through_week=8).orderBy(
        F.col("labour_pct").desc_nulls_last(), "store_id", "fiscal_week")


def week_on_week_sales(spark, folder):
    return kpi.week_on_week_sales(*_t(spark, folder, "fact_transactions", "dim_date", "dim_store"))


def category_region_sales(spark, folder):
    return kpi.category_region_sales(*_t(spark, folder, "fact_transactions", "dim_date", "dim_store",
                                         "dim_product"))


def top_products(spark, folder):
    return kpi.top_products(*_t(spark, folder, "fact_transactions", "dim_product"), n=20)


def transaction_overview(spark, folder):
    return kpi.transaction_overview(read_table(spark, folder, "fact_transactions"))


def approx_transaction_overview(spark, folder):
    return kpi.approx_transaction_overview(read_table(spark, folder, "fact_transactions"))


def approx_weekly_product_reach(spark, folder):
    return kpi.approx_weekly_product_reach(*_t(spark, folder, "fact_transactions", "dim_date",
                                               "dim_store"))


def price_quantity_profile(spark, folder):
    return kpi.price_quantity_profile(read_table(spark, folder, "fact_transactions"))


def sales_totals(spark, folder):
    return kpi.sales_totals(read_table(spark, folder, "fact_transactions"))


def promotion_share(spark, folder):
    return kpi.promotion_share(*_t(spark, folder, "fact_transactions", "dim_date", "dim_store", "dim_product"))


def hourly_sales_profile(spark, folder):
    return kpi.hourly_sales_profile(*_t(spark, folder, "fact_transactions", "dim_store"))


def labour_hours_vs_plan(spark, folder):
    return kpi.labour_hours_vs_plan(*_t(spark, folder, "fact_labour", "dim_date", "dim_store"))


# stock loss ---------------------------------------------------------------------------

def weekly_shrinkage(spark, folder):
    return shrinkage.weekly_shrinkage(*_t(spark, folder, "fact_shrinkage", "dim_date", "dim_store"))


def rolling_baseline(spark, folder):
    return shrinkage.rolling_baseline(weekly_shrinkage(spark, folder), window=12)


def rolling_zscores(spark, folder):
    return shrinkage.rolling_zscores(rolling_baseline(spark, folder), min_history=4)


def shrinkage_alerts(spark, folder):
    return shrinkage.shrinkage_alerts(rolling_zscores(spark, folder))


def bronze_shrinkage_alerts(spark, folder):
    """Rolling-baseline alerts computed straight from the legacy stock-loss feed."""
    loss, dim_date, dim_store = _t(spark, folder, "loss_log", "dim_date", "dim_store")
    weekly = shrinkage.weekly_shrinkage(conform.conform_loss_log(loss), dim_date, dim_store)
    return shrinkage.shrinkage_alerts(shrinkage.rolling_zscores(shrinkage.rolling_baseline(weekly)))


def history_zscore_alerts(spark, folder):
    return shrinkage.history_zscore_alerts(weekly_shrinkage(spark, folder))


def alert_counts(spark, folder):
    return shrinkage.alert_counts(history_zscore_alerts(spark, folder))


def shrinkage_by_cause(spark, folder):
    return shrinkage.shrinkage_by_cause(*_t(spark, folder, "fact_shrinkage", "dim_date", "dim_store"))


def shrinkage_rate(spark, folder):
    return shrinkage.shrinkage_rate(*_t(spark, folder, "fact_transactions", "fact_shrinkage",
                                        "dim_date", "dim_store"))


def shrinkage_rate_as_written(spark, folder):
    return shrinkage.shrinkage_rate_as_written(*_t(spark, folder, "fact_transactions",
                                                   "fact_shrinkage", "dim_date", "dim_store"))


def shrinkage_by_detection(spark, folder):
    return shrinkage.shrinkage_by_detection(*_t(spark, folder, "fact_shrinkage", "dim_date", "dim_store"))


def region_month_loss_rate(spark, folder):
    return shrinkage.region_month_loss_rate(*_t(spark, folder, "fact_transactions", "fact_shrinkage",
                                                "dim_date", "dim_store"))


# repeated deliveries ---------------------------------------------------------------------

def dedupe_transactions(spark, folder):
    return dedupe.dedupe_transactions(read_table(spark, folder, "fact_transactions"))


# baskets and availability ------------------------------------------------------------------

def store_basket_mix(spark, folder):
    return baskets.store_basket_mix(*_t(spark, folder, "receipt_lines", "dim_date", "dim_store", "dim_product"))


def product_affinity(spark, folder):
    return baskets.product_affinity(read_table(spark, folder, "receipt_lines"))


def availability_gaps(spark, folder):
    return stock.availability_gaps(*_t(spark, folder, "fact_transactions", "dim_date", "dim_store", "dim_product"))


# drift, trends and overlaps ----------------------------------------------------------------

def shrinkage_drift(spark, folder):
    return drift.shrinkage_drift(*_t(spark, folder, "fact_shrinkage", "dim_date", "dim_store"))


def loss_at_selling_price(spark, folder):
    return asof.loss_at_selling_price(*_t(spark, folder, "fact_shrinkage", "fact_transactions", "dim_date"))


def promotion_overlap(spark, folder):
    return promotions.promotion_overlap(*_t(spark, folder, "fact_transactions", "dim_date", "dim_store", "dim_product"))


def rolling_28_day_sales(spark, folder):
    return trends.rolling_sales(*_t(spark, folder, "fact_transactions", "dim_date", "dim_store"), days=28)


def store_trends(spark, folder):
    return trends.store_trends(*_t(spark, folder, "fact_transactions", "dim_date", "dim_store"))


def sales_cube(spark, folder):
    return cube.sales_cube(*_t(spark, folder, "fact_transactions", "dim_date", "dim_store", "dim_product"))


def like_for_like_sales(spark, folder):
    return trends.like_for_like_sales(*_t(spark, folder, "fact_transactions", "dim_date", "dim_store"))


def store_month_profit(spark, folder):
    return profit.store_month_profit(*_t(spark, folder, "fact_transactions", "fact_labour", "fact_shrinkage", "dim_date",
                                         "dim_store", "dim_product"))


def shrinkage_alert_causes(spark, folder):
    weekly = weekly_shrinkage(spark, folder)
    alerts = shrinkage.shrinkage_alerts(shrinkage.rolling_zscores(shrinkage.rolling_baseline(weekly)))
    return shrinkage.shrinkage_alert_causes(alerts, weekly, *_t(spark, folder, "fact_shrinkage", "dim_date", "dim_product"))
