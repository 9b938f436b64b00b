"""Hand-computed cases for thresholds, rounding and the legacy (as-written) variants."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storelens.functions.calendar import fiscal_week_reset
from storelens.operators import kpi, quality, shrinkage
from tests.builders import calendar, key, labour, lines, losses, products, stores, sundays


def _by(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]


def test_fiscal_weeks_restart_on_first_sunday(spark):
    cal = calendar(spark, "2024-01-01", "2025-12-31")
    wanted = [20240101, 20240107, 20250104, 20251228]
    fixed = fiscal_week_reset(cal).filter(F.col("date_id").isin(wanted))
    assert _by(fixed.select("date_id", "fiscal_year", "fiscal_week"), "date_id") == [
        (20240101, 2023, 53), (20240107, 2024, 1), (20250104, 2024, 52), (20251228, 2025, 52)]
    legacy = fiscal_week_reset(cal, as_written=True).filter(F.col("date_id").isin(wanted))
    assert _by(legacy.select("date_id", "fiscal_year", "fiscal_week"), "date_id") == [
        (20240101, 2024, 1), (20240107, 2024, 1), (20250104, 2025, 52), (20251228, 2025, 52)]


def test_orphans_count_null_keys(spark):
    cal = calendar(spark, "2024-01-01", "2024-01-02")
    tx = lines(spark, [(1, 20240101, 1, 1, 1, "1.00"), (2, 20240101, 9, 1, 1, "1.00"),
                       (3, 20240101, None, 1, 1, "1.00")])
    got = dict(quality.orphan_counts(tx, losses(spark, []), stores(spark, 1),
                                     products(spark, [(1, "A", "C", "S", "0.50")]), cal).collect())
    assert got["Orphan: transaction -> store"] == 2
    assert got["Orphan: transaction -> product"] == 0
    assert got["Orphan: shrinkage -> store"] == 0


def test_null_keys_count_as_duplicates(spark):
    tx = lines(spark, [(1, 20240101, 1, 1, 1, "1.00"), (1, 20240101, 1, 1, 1, "1.00"),
                       (2, 20240101, 1, 1, 1, "1.00"), (None, 20240101, 1, 1, 1, "1.00")])
    got = dict(quality.duplicate_counts(tx, labour(spark, []), calendar(spark, "2024-01-01", "2024-01-01"))
               .collect())
    assert got["Duplicate transaction_ids"] == 2
    assert got["Duplicate date_ids in dim_date"] == 0


def test_date_gaps_default_and_as_written(spark):
    cal = calendar(spark, "2024-01-01", "2024-01-14").filter(F.col("date_id") != 20240110)
    d = dt.date
    assert _by(quality.date_gaps(cal), "gap_after_this_date") == [(d(2024, 1, 11), d(2024, 1, 9), 2)]
    assert _by(quality.date_gaps(cal, as_written=True), "gap_after_this_date") == [
        (d(2024, 1, 8), d(2024, 1, 5), 3), (d(2024, 1, 11), d(2024, 1, 9), 2)]


def test_store_coverage_weekdays_both_sides(spark):
    cal = calendar(spark, "2024-01-01", "2024-01-07")
    tx = lines(spark, [(i, 20240101 + i, 1, 1, 1, "1.00") for i in range(7)])
    st = stores(spark, 1, 2)
    assert _by(quality.store_coverage(tx, st, cal).select("store_id", "coverage_pct"), "store_id") == [
        (1, 100.0), (2, 0.0)]
    assert _by(quality.store_coverage(tx, st, cal, as_written=True).select("store_id", "coverage_pct"),
               "store_id") == [(1, 140.0), (2, 0.0)]


def test_labour_sanity_sums_before_joining(spark):
    tx = lines(spark, [(i, 20240101, 1, 1, 1, "100.00") for i in range(3)])
    lab = labour(spark, [(1, 20240101, 1, "30.00")])
    assert quality.labour_sales_sanity(tx, lab).count() == 0
    legacy = quality.labour_sales_sanity(tx, lab, as_written=True).collect()
    assert [(r.net_sales, r.labour_cost, r.labour_pct, r.dq_flag) for r in legacy] == [
        (300.0, 90.0, 30.0, "LABOUR HIGH")]


def test_labour_status_bands(spark):
    cal = calendar(spark, "2024-01-07", "2024-01-13")
    st = stores(spark, 1, 2, 3, 4, 5)
    tx = lines(spark, [(s, 20240108, s, 1, 1, "100.00") for s in range(1, 5)]
               + [(5, 20240108, 5, 1, 1, "0.00")])
    lab = labour(spark, [(1, 20240108, 1, "7.99"), (2, 20240108, 2, "8.00"), (3, 20240108, 3, "14.00"),
                         (4, 20240108, 4, "14.01"), (5, 20240108, 5, "10.00")])
    got = _by(kpi.labour_cost_pct(tx, lab, cal, st).select("store_id", "labour_cost_pct", "labour_status"),
              "store_id")
    assert got == [(1, 7.99, "UNDERSTAFFED"), (2, 8.0, "ON TARGET"), (3, 14.0, "ON TARGET"),
                   (4, 14.01, "OVERSPEND"), (5, None, "ON TARGET")]


def test_week_on_week_skips_empty_weeks(spark):
    cal = calendar(spark, "2024-01-07", "2024-02-10")
    weeks = sundays(dt.date(2024, 1, 7), 4)
    tx = lines(spark, [(1, key(weeks[0]), 1, 1, 1, "100.00"), (2, key(weeks[1]), 1, 1, 1, "150.00"),
                       (3, key(weeks[3]), 1, 1, 1, "120.00")])
    got = _by(kpi.week_on_week_sales(tx, cal, stores(spark, 1))
              .select("fiscal_week", "variance_gbp", "variance_pct"), "fiscal_week")
    assert got == [(1, None, None), (2, 50.0, 50.0), (4, -30.0, -20.0)]


def test_top_products_share_includes_unknown_products(spark):
    prods = products(spark, [(1, "Apple", "Fruit", "Top", "0.10"), (2, "Pear", "Fruit", "Top", "0.10"),
                             (3, "Plum", "Fruit", "Top", "0.10")])
    tx = lines(spark, [(1, 20240101, 1, 1, 1, "50.00"), (2, 20240101, 1, 2, 1, "50.00"),
                       (3, 20240101, 1, 3, 1, "20.00"), (4, 20240101, 1, 99, 1, "80.00")])
    got = _by(kpi.top_products(tx, prods, n=20).select("product_name", "sales_rank", "pct_of_total_sales"),
              "product_name")
    assert got == [("Apple", 1, 25.0), ("Pear", 1, 25.0), ("Plum", 3, 10.0)]


def _weekly_losses(spark, values):
    days = sundays(dt.date(2024, 1, 7), len(values))
    shrink = losses(spark, [(i, key(day), 1, v) for i, (day, v) in enumerate(zip(days, values))])
    return shrinkage.weekly_shrinkage(shrink, calendar(spark, "2024-01-01", "2024-12-31"), stores(spark, 1))


def _rolling_alerts(spark, values):
    weekly = _weekly_losses(spark, values)
    return shrinkage.shrinkage_alerts(shrinkage.rolling_zscores(shrinkage.rolling_baseline(weekly)))


def test_rolling_alert_levels(spark):
    history = ["10", "12", "8", "10"]
    got = _rolling_alerts(spark, history + ["20"]).collect()
    assert [(r.normal_gbp, r.z_score, r.alert_level) for r in got] == [(10.0, 6.12, "CRITICAL")]
    got = _rolling_alerts(spark, history + ["13.26"]).collect()
    assert [(r.z_score, r.alert_level) for r in got] == [(2.0, "ELEVATED")]
    got = _rolling_alerts(spark, history + ["6"]).collect()
    assert [(r.z_score, r.alert_level) for r in got] == [(-2.45, "UNUSUALLY LOW")]
    assert _rolling_alerts(spark, ["10", "10", "10", "10", "50"]).count() == 0


def test_whole_history_alert(spark):
    weekly = _weekly_losses(spark, ["10"] * 10 + ["20"])
    got = shrinkage.history_zscore_alerts(weekly).collect()
    assert [(r.store_baseline_gbp, r.z_score, r.alert_level) for r in got] == [(10.91, 3.16, "CRITICAL")]
    counts = shrinkage.alert_counts(shrinkage.history_zscore_alerts(weekly)).first()
    assert tuple(counts) == (1, 1, 0, 0)


def test_loss_rate_groups_by_week(spark):
    cal = calendar(spark, "2024-01-07", "2024-01-13")
    tx = lines(spark, [(i, 20240107 + i, 1, 1, 1, "100.00") for i in range(7)])
    shrink = losses(spark, [(1, 20240107, 1, "7.00")])
    weekly = shrinkage.shrinkage_rate(tx, shrink, cal, stores(spark, 1)).collect()
    assert [(r.shrinkage_pct, r.benchmark_status) for r in weekly] == [(1.0, "WITHIN BENCHMARK")]
    daily = shrinkage.shrinkage_rate_as_written(tx, shrink, cal, stores(spark, 1)).collect()
    assert [(r.shrinkage_pct, r.benchmark_status) for r in daily] == [(7.0, "ABOVE THRESHOLD")]


def test_empty_tables_give_zero_counts_and_null_money(spark):
    tx, lab, shrink = lines(spark, []), labour(spark, []), losses(spark, [])
    assert [tuple(r)[2:] for r in quality.null_profile(tx, lab).collect()] == [(0, None)] * 4
    summary = dict(quality.quality_summary(tx, shrink, lab).collect())
    assert summary["Total transactions loaded"] == 0.0
    assert summary["Total net sales (GBP)"] is None
    assert tuple(kpi.transaction_overview(tx).first()) == (0, 0, 0, None, None, None)


def test_fiscal_weeks_match_a_day_by_day_count(spark):
    # walk every day from 1990 to 2039, counting weeks the slow way
    start, end = dt.date(1990, 1, 1), dt.date(2039, 12, 31)
    firsts = {y: dt.date(y, 1, 1) + dt.timedelta(days=(6 - dt.date(y, 1, 1).weekday()) % 7)
              for y in range(1989, 2041)}
    want, day = {}, start
    while day <= end:
        year = day.year if day >= firsts[day.year] else day.year - 1
        anchor = firsts[year]
        sundays = sum(1 for k in range(1, (day - anchor).days + 1)
                      if (anchor + dt.timedelta(days=k)).weekday() == 6)
        want[day] = (year, 1 + sundays)
        day += dt.timedelta(days=1)
    got = {r.full_date: (r.fiscal_year, r.fiscal_week)
           for r in fiscal_week_reset(calendar(spark, str(start), str(end))).collect()}
    assert got == want


def test_fiscal_columns_on_any_dated_table(spark):
    from storelens.functions.calendar import with_fiscal_week
    days = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2025, 1, 5),)], "full_date date")
    got = _by(with_fiscal_week(days).select("full_date", "fiscal_year", "fiscal_week"), "full_date")
    assert got == [(dt.date(2024, 1, 1), 2023, 53), (dt.date(2025, 1, 5), 2025, 1)]


@pytest.mark.parametrize("values, level", [
    (["10.00"] * 4 + ["18.11"], "ELEVATED"), (["10.00"] * 9 + ["21.22"], "CRITICAL"), (["10.00"] * 4 + ["10.00"], None)])
def test_weeks_exactly_on_an_alert_band_belong_to_it(spark, values, level):
    weekly = spark.createDataFrame(
        [(1, 2024, week, "A", "N", Decimal(v)) for week, v in enumerate(values, 1)],
        "store_id int, year int, fiscal_week int, store_name string, region string, shrinkage_value decimal(18,2)")
    got = [(r.fiscal_week, r.alert_level) for r in shrinkage.history_zscore_alerts(weekly).collect()]
    assert got == ([(len(values), level)] if level else [])


def test_splitting_an_empty_till_table_gives_no_rows(spark, scratch):
    from storelens.plans import runs
    from storelens.schemas import STAR_TABLES
    for name, schema in STAR_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert runs.clean_transactions_silver(spark, scratch).count() == 0
