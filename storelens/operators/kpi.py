"""Sales and labour KPIs: weekly sales, labour cost share, week-on-week change,
category and region sales, top products and one-row load overviews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.numeric import (from_cents, line_cents, mean_of, money, ratio, rounded,
                               sum_line_values, sum_money)
from storelens.operators.sales import daily_store_sales, fiscal_weeks, store_names, weekly_totals

LABOUR_LOW = 0.08
LABOUR_HIGH = 0.14


def weekly_store_sales(tx: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Net sales, selling days and average daily sales per fiscal week, store name and region.

    Stores that share a name and region merge, as the report groups by the
    stored texts.  Lines are summed per store and day first; the calendar and
    store names meet those sums, and the distinct day count runs over them.
    """
    daily = daily_store_sales(tx).join(fiscal_weeks(dim_date), "date_id")
    named = daily.join(store_names(dim_store), "store_id")
    weekly = named.groupBy("fiscal_week", "year", "store_name", "region").agg(
        money(F.sum("sales")).alias("net_sales"),
        F.count_distinct("date_id").alias("trading_days"))
    return weekly.select(
        "fiscal_week", "year", "store_name", "region", "net_sales", "trading_days",
        rounded(mean_of(F.col("net_sales"), F.col("trading_days"))).alias("avg_daily_sales"))


def _labour_status(labour_cost, net_sales, low: float, high: float):
    share = ratio(labour_cost, net_sales)
    return (F.when(share > F.lit(high), "OVERSPEND")
            .when(share < F.lit(low), "UNDERSTAFFED")
            .otherwise("ON TARGET"))


def weekly_sales_and_labour(tx: DataFrame, labour: DataFrame, dim_date: DataFrame) -> DataFrame:
    """(store_id, year, fiscal_week, S, L, H) for store-weeks present in both facts."""
    sales = weekly_totals(tx, dim_date, {"S": sum_line_values()})
    cost = weekly_totals(labour, dim_date, {"L": sum_money(F.col("total_labour_cost")),
                                            "H": F.sum("hours_worked")})
    return sales.join(cost, ["store_id", "year", "fiscal_week"])


def labour_cost_pct(tx: DataFrame, labour: DataFrame, dim_date: DataFrame, dim_store: DataFrame,
                    low: float = LABOUR_LOW, high: float = LABOUR_HIGH) -> DataFrame:
    """Labour cost as a share of net sales per store and fiscal week, with a status.

    Both facts are summed to store-week first and then joined, so labour is
    never repeated per sales line.  A NULL share (no sales) reads ON TARGET.
    """
    both = weekly_sales_and_labour(tx, labour, dim_date).join(store_names(dim_store), "store_id")
    S, L, H = F.col("S"), F.col("L"), F.col("H")
    return both.select(
        "store_id", "year", "fiscal_week", "store_name", "region",
        rounded(S).alias("net_sales"),
        rounded(L).alias("labour_cost"),
        rounded(ratio(L, S, 100)).alias("labour_cost_pct"),
        rounded(H, 1).alias("hours_worked"),
        rounded(ratio(S, H)).alias("sales_per_hour"),
        _labour_status(L, S, low, high).alias("labour_status"))


def fiscal_year_start(year: int) -> dt.date:
    """First Sunday of January of ``year``."""
    jan1 = dt.date(year, 1, 1)
    return jan1 + dt.timedelta(days=(6 - jan1.weekday()) % 7)


def _date_key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def labour_watchlist(tx: DataFrame, labour: DataFrame, dim_date: DataFrame, dim_store: DataFrame,
                     year: int = 2024, through_week: int = 8,
                     low: float = LABOUR_LOW, high: float = LABOUR_HIGH) -> DataFrame:
    """Labour cost share per store for the first ``through_week`` weeks of a fiscal year.

    The weeks' date-key range is known before reading, so both fact scans get
    a range filter that Parquet row-group statistics can skip on.
    """
    first = fiscal_year_start(year)
    last = first + dt.timedelta(days=7 * through_week - 1)
    in_range = F.col("date_id").between(_date_key(first), _date_key(last))
    both = weekly_sales_and_labour(tx.filter(in_range), labour.filter(in_range), dim_date)
    both = both.filter((F.col("year") == year) & (F.col("fiscal_week") <= through_week))
    S, L = F.col("S"), F.col("L")
    return both.join(store_names(dim_store), "store_id").select(
        "store_id", "fiscal_week", "store_name", "region",
        rounded(S).alias("net_sales_gbp"),
        rounded(L).alias("labour_cost_gbp"),
        rounded(ratio(L, S, 100)).alias("labour_pct"),
        _labour_status(L, S, low, high).alias("status"))


def week_on_week_sales(tx: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Each store's weekly sales beside its previous recorded week.

    The lag runs over the store's own weekly rows (one per week with sales),
    so weeks without sales are skipped, never zero-filled, and each window
    partition holds one store's weeks only.
    """
    weekly = weekly_totals(tx, dim_date, {"S": sum_line_values()})
    weekly = weekly.join(dim_store.select("store_id", "store_name"), "store_id")
    prior = F.lag("S").over(Window.partitionBy("store_id").orderBy("year", "fiscal_week"))
    with_prior = weekly.withColumn("P", prior)
    S, P = F.col("S"), F.col("P")
    return with_prior.select(
        "store_id", "year", "fiscal_week", "store_name",
        rounded(S).alias("net_sales"),
        rounded(P).alias("prior_week_sales"),
        rounded(S - P).alias("variance_gbp"),
        rounded(ratio(S - P, P, 100), 1).alias("variance_pct"))


def _dense_codes(values: DataFrame, name: str) -> DataFrame:
    """Each distinct row of ``values`` (a dimension attribute, NULL included) with a dense integer code.

    Codes are numbered over the attribute's distinct values, which are few
    next to the facts; an exact code, unlike a hash, never merges two values.
    """
    distinct = values.distinct()
    order = [F.col(c).asc_nulls_first() for c in distinct.columns]
    return distinct.withColumn(name, F.dense_rank().over(Window.orderBy(*order)))


def _with_code(dim: DataFrame, key: str, codes: DataFrame, code: str) -> DataFrame:
    """(key, code) for each dimension row, matching attribute values NULL-safely."""
    attrs = [c for c in codes.columns if c != code]
    cond = [dim[c].eqNullSafe(codes[c]) for c in attrs]
    return dim.join(codes, cond).select(dim[key], codes[code])


def category_region_sales(tx: DataFrame, dim_date: DataFrame, dim_store: DataFrame,
                          dim_product: DataFrame) -> DataFrame:
    """Monthly net sales, units, distinct transactions and basket value by region and category.

    The exact distinct count shuffles one row per (group, transaction id); the
    group is carried as three small integer codes rather than its texts, and
    the texts are joined back onto the aggregated rows.
    """
    months = dim_date.select("date_id", "month_name", "year").distinct()
    month_codes = _dense_codes(months.select("year", "month_name"), "mc")
    region_codes = _dense_codes(dim_store.select("region"), "rc")
    category_codes = _dense_codes(dim_product.select("category"), "cc")
    days = _with_code(months, "date_id", month_codes, "mc")
    stores = _with_code(dim_store, "store_id", region_codes, "rc")
    products = _with_code(dim_product, "product_id", category_codes, "cc")
    lines = (tx.select("date_id", "store_id", "product_id", "transaction_id", "quantity",
                       line_cents().alias("v"))
             .join(days, "date_id").join(stores, "store_id").join(products, "product_id"))
    grouped = lines.groupBy("rc", "cc", "mc").agg(
        from_cents(F.sum("v")).alias("net_sales"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.count_distinct("transaction_id").alias("transactions"))
    named = grouped.join(region_codes, "rc").join(category_codes, "cc").join(month_codes, "mc")
    return named.select(
        "region", "category", "month_name", "year", "net_sales", "units_sold", "transactions",
        rounded(mean_of(F.col("net_sales"), F.col("transactions"))).alias("avg_basket_value"))


def top_products(tx: DataFrame, dim_product: DataFrame, n: int = 20) -> DataFrame:
    """The top ``n`` product names by net sales, with units, rank and share of all sales.

    Lines are summed per product id first (one scan, at most one row per
    product per task).  The share's denominator, all lines including unknown
    products, is one more grouping set over those sums, in which a product id
    listed repeatedly counts once.  Only the ``n`` best groups are ranked: every group with larger sales sorts before a returned row, so
    ranks on the cut equal ranks over all groups.
    """
    per_product = tx.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(line_cents()).alias("cents"))
    names = ["product_name", "category", "subcategory"]
    copy = F.row_number().over(Window.partitionBy("product_id").orderBy(*names))
    products = dim_product.select("product_id", *names, F.lit(1).alias("known"), copy.alias("copy"))
    once = F.when(F.coalesce("copy", F.lit(1)) == 1, F.col("cents"))
    groups = (per_product.join(products, "product_id", "left")
              .groupingSets([["known", *names], []], "known", *names)
              .agg(F.sum("units").cast("bigint").alias("total_units"), from_cents(F.sum("cents")).alias("T"),
                   from_cents(F.sum(once)).alias("all_sales"), F.grouping("known").alias("is_total")))
    best = (groups.filter("is_total = 1 or known = 1")
            .orderBy(F.col("is_total").desc(), F.col("T").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in names])
            .limit(n + 1))
    everything = Window.partitionBy()  # over the rows of the report
    top = best.withColumn("total", F.max(F.when(F.col("is_total") == 1, F.col("all_sales"))).over(everything)).filter("is_total = 0")
    rank = F.rank().over(Window.orderBy(F.col("T").desc_nulls_last()))
    return top.select(
        "product_name", "category", "subcategory", "total_units",
        rounded(F.col("T")).alias("total_sales"),
        rank.cast("int").alias("sales_rank"),
        rounded(ratio(F.col("T"), F.col("total"), 100)).alias("pct_of_total_sales"))


def transaction_overview(tx: DataFrame) -> DataFrame:
    """One row: line count, distinct stores and products, total sales, first and last date keys."""
    return tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products"),
        rounded(sum_line_values()).alias("total_sales_gbp"),
        F.min("date_id").alias("from_date"),
        F.max("date_id").alias("to_date"))


def approx_transaction_overview(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like ``transaction_overview`` but with HyperLogLog++ distinct counts.

    The sketches merge in the partial aggregation, so there is no distinct
    shuffle; ``rsd`` = 1% keeps estimates well inside a 5% error.
    """
    return tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.approx_count_distinct("store_id", rsd).cast("double").alias("stores"),
        F.approx_count_distinct("product_id", rsd).cast("double").alias("products"),
        F.approx_count_distinct("date_id", rsd).cast("double").alias("dates"),
        rounded(sum_line_values()).alias("total_sales_gbp"))


def approx_weekly_product_reach(tx: DataFrame, dim_date: DataFrame, dim_store: DataFrame,
                                log_size: int = 14) -> DataFrame:
    """Approximate distinct products sold per store and fiscal week, with exact line counts.

    Sketches of 2^``log_size`` buckets err by about 1% and stay small while they hold few products.

    The calendar is broadcast into the scan stage; the sketches merge in the
    partial aggregation; unknown stores are dropped after aggregating, so the
    store join sees store-weeks, not lines.
    """
    weekly = weekly_totals(tx, dim_date, {
        "line_count": F.count(F.lit(1)),
        "products_sold": F.hll_sketch_estimate(F.hll_sketch_agg("product_id", log_size)).cast("double")})
    return weekly.join(dim_store.select("store_id"), "store_id", "left_semi")


def price_quantity_profile(tx: DataFrame) -> DataFrame:
    """One row: price range and mean, quantity range and mean line value."""
    return tx.agg(
        F.min("unit_price").cast("double").alias("min_price"),
        F.max("unit_price").cast("double").alias("max_price"),
        (F.sum("unit_price").cast("double") / F.count("unit_price")).alias("avg_price"),
        F.min("quantity").alias("min_qty"),
        F.max("quantity").alias("max_qty"),
        rounded(mean_of(sum_line_values(), F.count(line_cents()))).alias("avg_transaction_value"))


def sales_totals(tx: DataFrame) -> DataFrame:
    """One row: line count, total sales, mean line value and total sales in millions."""
    total = sum_line_values()
    return tx.agg(
        F.count(F.lit(1)).alias("transactions"),
        rounded(total).alias("total_sales"),
        rounded(mean_of(total, F.count(line_cents()))).alias("avg_basket"),
        rounded(F.try_divide(total.cast("decimal(18,2)"), F.lit(1000000).cast("decimal(7,0)")),
                3).alias("total_sales_millions"))


def promotion_share(tx: DataFrame, dim_date: DataFrame, dim_store: DataFrame,
                    dim_product: DataFrame) -> DataFrame:
    """Share of each store's weekly category sales sold on promotion.

    Lines join the calendar, stores and products (unmatched lines drop); a
    line with an unknown promotion flag counts in net sales but not as
    promoted.  Lines meet the calendar and the products while they are read and
    are summed at once, so few rows are moved; stores join the sums.
    """
    sums = (tx.select("date_id", "store_id", "product_id", line_cents().alias("v"),
                      F.when(F.col("is_promotion"), line_cents()).alias("pv"))
            .join(F.broadcast(fiscal_weeks(dim_date)), "date_id")
            .join(dim_product.select("product_id", "category"), "product_id")
            .groupBy("store_id", "year", "fiscal_week", "category")
            .agg(F.sum("v").alias("v"), F.sum("pv").alias("pv")))
    stores = dim_store.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    grouped = sums.join(stores, "store_id").select(
        "store_id", "year", "fiscal_week", "category", from_cents(F.col("v") * F.col("copies")).alias("S"),
        from_cents(F.col("pv") * F.col("copies")).alias("P"))
    S, P = F.col("S"), F.col("P")
    return grouped.select(
        "store_id", "year", "fiscal_week", "category",
        rounded(S).alias("net_sales"),
        rounded(F.coalesce(P, F.when(S.isNotNull(), F.lit(0)))).alias("promo_sales"),
        rounded(ratio(F.coalesce(P, F.lit(0)), S, 100)).alias("promo_share_pct"))


def hourly_sales_profile(tx: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Net sales and lines by store format and hour of day, with each hour's share of the format.

    Lines are summed per store and hour before meeting the store list; the
    share's denominator is a window over the format's hourly rows (one per
    hour of day).
    """
    per_store = tx.groupBy("store_id", "transaction_hour").agg(
        F.sum(line_cents()).alias("v"), F.count(F.lit(1)).alias("n"))
    lines = per_store.join(dim_store.select("store_id", "store_format"), "store_id")
    hourly = lines.groupBy("store_format", "transaction_hour").agg(
        from_cents(F.sum("v")).alias("S"), F.sum("n").alias("line_count"))
    format_total = F.sum("S").over(Window.partitionBy("store_format"))
    return hourly.select(
        "store_format", "transaction_hour", rounded(F.col("S")).alias("net_sales"), "line_count",
        rounded(ratio(F.col("S"), format_total, 100)).alias("share_of_format_pct"))


def labour_hours_vs_plan(labour: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Worked hours against the floor-area staffing plan per store and fiscal week.

    The plan covers every store on every calendar day (see ``staffing_plan``);
    worked hours are the labour rows' ``hours_worked`` (NULLs ignored), NULL
    for a planned week with no labour rows.
    """
    from storelens.functions.derive import staffing_plan
    planned = weekly_totals(staffing_plan(dim_date, dim_store), dim_date,
                            {"planned": F.sum("planned_hours")})
    worked = weekly_totals(labour.join(dim_store.select("store_id"), "store_id"), dim_date,
                           {"worked": F.sum("hours_worked")})
    both = planned.join(worked, ["store_id", "year", "fiscal_week"], "left")
    p, w = F.col("planned"), F.col("worked")
    return both.select(
        "store_id", "year", "fiscal_week",
        p.cast("decimal(18,1)").alias("planned_hours"),
        w.cast("decimal(18,1)").alias("worked_hours"),
        (w - p).cast("decimal(18,1)").alias("variance_hours"),
        rounded(ratio(w - p, p, 100), 1).alias("variance_pct"))
