"""DuckDB SQL stating the final results of the streaming jobs once every line has landed."""

from storelens.sqltext import CALENDAR_WEEKS, LINE

DAILY_STORE_SALES_SQL = """
SELECT store_id, date_id, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS net_sales,
       count(*) AS line_count
FROM fact_transactions WHERE store_id IS NOT NULL AND date_id IS NOT NULL
GROUP BY store_id, date_id
"""

QUALITY_COUNTS_SQL = """
WITH l AS (
  SELECT t.*, d.date_id IS NOT NULL AS has_date, s.store_id IS NOT NULL AS has_store,
         p.product_id IS NOT NULL AS has_product
  FROM fact_transactions t
  LEFT JOIN (SELECT DISTINCT date_id FROM dim_date) d ON t.date_id = d.date_id
  LEFT JOIN (SELECT DISTINCT store_id FROM dim_store) s ON t.store_id = s.store_id
  LEFT JOIN (SELECT DISTINCT product_id FROM dim_product) p ON t.product_id = p.product_id),
c AS (
  SELECT count(*) FILTER (WHERE date_id IS NULL) AS null_date,
         count(*) FILTER (WHERE store_id IS NULL) AS null_store,
         count(*) FILTER (WHERE unit_price IS NULL) AS null_price,
         count(*) FILTER (WHERE NOT has_date) AS orphan_date,
         count(*) FILTER (WHERE NOT has_store) AS orphan_store,
         count(*) FILTER (WHERE NOT has_product) AS orphan_product,
         count(*) FILTER (WHERE unit_price <= 0) AS bad_price,
         count(*) FILTER (WHERE quantity <= 0) AS bad_quantity,
         count(*) FILTER (WHERE quantity * unit_price > 10000) AS large_line
  FROM l)
UNPIVOT c ON null_date, null_store, null_price, orphan_date, orphan_store, orphan_product,
             bad_price, bad_quantity, large_line INTO NAME rule VALUE violations
"""

WEEKLY_SALES_MERGE_SQL = f"""
WITH w AS ({CALENDAR_WEEKS})
SELECT t.store_id, w.year, w.fiscal_week, CAST(sum({LINE}) AS DECIMAL(38,2)) AS net_sales,
       count(DISTINCT t.date_id) AS trading_days, count(*) AS line_count
FROM fact_transactions t JOIN w ON t.date_id = w.date_id JOIN dim_store s ON t.store_id = s.store_id
GROUP BY ALL
"""
