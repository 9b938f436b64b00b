"""DuckDB SQL stating the result of the stock-out report (see ``stock``)."""

AVAILABILITY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT t.store_id, t.product_id, c.full_date AS day
           FROM fact_transactions t JOIN dim_date c ON t.date_id = c.date_id
           JOIN dim_store s ON t.store_id = s.store_id JOIN dim_product p ON t.product_id = p.product_id
           WHERE t.quantity > 0 AND p.is_active),
g AS (SELECT *, lead(day) OVER (PARTITION BY store_id, product_id ORDER BY day) AS back,
             count(*) OVER w AS n, max(day) OVER w - min(day) OVER w AS span
      FROM d WINDOW w AS (PARTITION BY store_id, product_id)),
e AS (SELECT *, CAST(coalesce(back, (SELECT max(full_date) FROM dim_date)) - day AS INTEGER) AS gap FROM g)
SELECT store_id, product_id, day AS last_sold, back AS back_on_sale, gap AS gap_days,
       span / (n - 1) AS usual_interval
FROM e WHERE n >= 10 AND gap * (n - 1) >= 5 * span
"""
