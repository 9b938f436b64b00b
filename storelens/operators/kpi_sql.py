"""DuckDB SQL stating the results of the sales and labour KPIs (see ``kpi``)."""

from storelens.sqltext import (CALENDAR_WEEKS, LINE, money, ratio_above, ratio_below,
                               rounded_ratio)


def _status(labour: str, sales: str, low: float = 0.08, high: float = 0.14) -> str:
    return (f"CASE WHEN {ratio_above(labour, sales, high)} THEN 'OVERSPEND' "
            f"WHEN {ratio_below(labour, sales, low)} THEN 'UNDERSTAFFED' ELSE 'ON TARGET' END")


def weekly_sales_and_labour_sql(transactions: str = "fact_transactions",
                                labour: str = "fact_labour") -> str:
    """Store-weeks present in both facts with sales S, labour L and hours H."""
    return f"""
w AS ({CALENDAR_WEEKS}),
s AS (SELECT t.store_id, w.year, w.fiscal_week, sum({LINE}) AS S
      FROM {transactions} t JOIN w ON t.date_id = w.date_id GROUP BY ALL),
l AS (SELECT f.store_id, w.year, w.fiscal_week, sum(f.total_labour_cost) AS L, sum(f.hours_worked) AS H
      FROM {labour} f JOIN w ON f.date_id = w.date_id GROUP BY ALL),
b AS (SELECT s.store_id, s.year, s.fiscal_week, S, L, H FROM s
      JOIN l ON s.store_id = l.store_id AND s.year = l.year AND s.fiscal_week = l.fiscal_week)
"""


def labour_cost_pct_sql(transactions: str = "fact_transactions", labour: str = "fact_labour") -> str:
    return f"""
WITH {weekly_sales_and_labour_sql(transactions, labour)}
SELECT b.store_id, b.year, b.fiscal_week, d.store_name, d.region,
       {money('S')} AS net_sales, {money('L')} AS labour_cost,
       {rounded_ratio('L', 'S', 100, 2)} AS labour_cost_pct,
       {money('H', 1)} AS hours_worked,
       {rounded_ratio('S', 'H', 1, 2)} AS sales_per_hour,
       {_status('L', 'S')} AS labour_status
FROM b JOIN dim_store d ON b.store_id = d.store_id
"""


LABOUR_COST_PCT_SQL = labour_cost_pct_sql()

# The same KPI over the legacy feeds, conformed inline.
BRONZE_LABOUR_KPI_SQL = labour_cost_pct_sql(
    transactions="(SELECT CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) AS date_id, "
                 "CAST(store_id AS BIGINT) AS store_id, quantity, unit_price FROM pos_feed)",
    labour="(SELECT CAST(strftime(shift_date, '%Y%m%d') AS INTEGER) AS date_id, "
           "CAST(store_id AS BIGINT) AS store_id, total_labour_cost, actual_hours AS hours_worked "
           "FROM shift_log)")

LABOUR_WATCHLIST_SQL = f"""
WITH {weekly_sales_and_labour_sql()}
SELECT b.store_id, b.fiscal_week, d.store_name, d.region,
       {money('S')} AS net_sales_gbp, {money('L')} AS labour_cost_gbp,
       {rounded_ratio('L', 'S', 100, 2)} AS labour_pct,
       {_status('L', 'S')} AS status
FROM b JOIN dim_store d ON b.store_id = d.store_id
WHERE b.year = 2024 AND b.fiscal_week <= 8
"""

WEEKLY_STORE_SALES_SQL = f"""
WITH w AS ({CALENDAR_WEEKS})
SELECT w.fiscal_week, w.year, s.store_name, s.region,
       CAST(sum({LINE}) AS DECIMAL(38,2)) AS net_sales,
       count(DISTINCT t.date_id) AS trading_days,
       {rounded_ratio(f'sum({LINE})', 'count(DISTINCT t.date_id)')} AS avg_daily_sales
FROM fact_transactions t JOIN w ON t.date_id = w.date_id JOIN dim_store s ON t.store_id = s.store_id
GROUP BY ALL
"""

WEEK_ON_WEEK_SALES_SQL = f"""
WITH w AS ({CALENDAR_WEEKS}),
s AS (SELECT t.store_id, w.year, w.fiscal_week, sum({LINE}) AS S
      FROM fact_transactions t JOIN w ON t.date_id = w.date_id GROUP BY ALL),
j AS (SELECT s.store_id, s.year, s.fiscal_week, d.store_name, S,
             lag(S) OVER (PARTITION BY s.store_id ORDER BY s.year, s.fiscal_week) AS P
      FROM s JOIN dim_store d ON s.store_id = d.store_id)
SELECT store_id, year, fiscal_week, store_name, {money('S')} AS net_sales, {money('P')} AS prior_week_sales,
       {money('S - P')} AS variance_gbp, {rounded_ratio('S - P', 'P', 100, 1)} AS variance_pct
FROM j
"""

CATEGORY_REGION_SALES_SQL = f"""
WITH m AS (SELECT DISTINCT date_id, month_name, year FROM dim_date)
SELECT s.region, p.category, m.month_name, m.year,
       CAST(sum({LINE}) AS DECIMAL(38,2)) AS net_sales,
       CAST(sum(t.quantity) AS BIGINT) AS units_sold,
       count(DISTINCT t.transaction_id) AS transactions,
       {rounded_ratio(f'sum({LINE})', 'count(DISTINCT t.transaction_id)')} AS avg_basket_value
FROM fact_transactions t JOIN m ON t.date_id = m.date_id JOIN dim_store s ON t.store_id = s.store_id
     JOIN dim_product p ON t.product_id = p.product_id
GROUP BY ALL
"""

TOP_PRODUCTS_SQL = f"""
WITH g AS (SELECT p.product_name, p.category, p.subcategory, CAST(sum(t.quantity) AS BIGINT) AS total_units,
                  sum({LINE}) AS T
           FROM fact_transactions t JOIN dim_product p ON t.product_id = p.product_id GROUP BY ALL),
tot AS (SELECT sum(quantity * unit_price) AS total FROM fact_transactions),
r AS (SELECT g.*, rank() OVER (ORDER BY T DESC NULLS LAST) AS sales_rank FROM g)
SELECT product_name, category, subcategory, total_units, {money('T')} AS total_sales,
       CAST(sales_rank AS INTEGER) AS sales_rank, {rounded_ratio('T', 'total', 100, 2)} AS pct_of_total_sales
FROM r, tot
ORDER BY T DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST, subcategory ASC NULLS LAST
LIMIT 20
"""

TRANSACTION_OVERVIEW_SQL = """
SELECT count(*) AS total_transactions, count(DISTINCT store_id) AS stores,
       count(DISTINCT product_id) AS products,
       CAST(round(sum(quantity * unit_price), 2) AS DOUBLE) AS total_sales_gbp,
       min(date_id) AS from_date, max(date_id) AS to_date
FROM fact_transactions
"""

PRICE_QUANTITY_PROFILE_SQL = f"""
SELECT CAST(min(unit_price) AS DOUBLE) AS min_price, CAST(max(unit_price) AS DOUBLE) AS max_price,
       CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_price,
       min(quantity) AS min_qty, max(quantity) AS max_qty,
       {rounded_ratio('sum(quantity * unit_price)', 'count(quantity * unit_price)')} AS avg_transaction_value
FROM fact_transactions
"""

SALES_TOTALS_SQL = f"""
SELECT count(*) AS transactions, {money('sum(quantity * unit_price)')} AS total_sales,
       {rounded_ratio('sum(quantity * unit_price)', 'count(quantity * unit_price)')} AS avg_basket,
       {rounded_ratio('sum(quantity * unit_price)', '1000000', 1, 3)} AS total_sales_millions
FROM fact_transactions
"""

PROMOTION_SHARE_SQL = f"""
WITH w AS ({CALENDAR_WEEKS}),
g AS (SELECT t.store_id, w.year, w.fiscal_week, p.category, sum({LINE}) AS S,
             sum(CASE WHEN t.is_promotion THEN {LINE} END) AS P
      FROM fact_transactions t JOIN w ON t.date_id = w.date_id
           JOIN dim_store s ON t.store_id = s.store_id JOIN dim_product p ON t.product_id = p.product_id
      GROUP BY ALL)
SELECT store_id, year, fiscal_week, category, {money('S')} AS net_sales,
       {money('coalesce(P, CASE WHEN S IS NOT NULL THEN 0 END)')} AS promo_sales,
       {rounded_ratio('coalesce(P, 0)', 'S', 100, 2)} AS promo_share_pct
FROM g
"""

HOURLY_SALES_PROFILE_SQL = f"""
WITH h AS (SELECT s.store_format, t.transaction_hour, sum({LINE}) AS S, count(*) AS line_count
           FROM fact_transactions t JOIN dim_store s ON t.store_id = s.store_id GROUP BY ALL)
SELECT store_format, transaction_hour, {money('S')} AS net_sales, line_count,
       {rounded_ratio('S', 'sum(S) OVER (PARTITION BY store_format)', 100, 2)} AS share_of_format_pct
FROM h
"""
