"""DuckDB SQL stating the results of the basket reports (see ``baskets``)."""

from storelens.sqltext import CALENDAR_WEEKS

STORE_BASKET_MIX_SQL = f"""
WITH w AS ({CALENDAR_WEEKS}),
l AS (SELECT r.store_id, w.year, w.fiscal_week, p.category, (r.date_id, r.receipt_id) AS basket
      FROM (SELECT DISTINCT * FROM receipt_lines) r JOIN w ON r.date_id = w.date_id
      JOIN dim_store s ON r.store_id = s.store_id LEFT JOIN dim_product p ON r.product_id = p.product_id),
t AS (SELECT store_id, year, fiscal_week, count(DISTINCT basket) AS baskets, count(*) AS n FROM l GROUP BY ALL)
SELECT l.store_id, l.year, l.fiscal_week, l.category, any_value(t.baskets) AS baskets,
       any_value(t.n) / any_value(t.baskets) AS lines_per_basket, count(*) AS category_lines,
       count(DISTINCT l.basket) AS category_baskets, count(*) / any_value(t.n) AS line_share
FROM l JOIN t ON l.store_id = t.store_id AND l.year = t.year AND l.fiscal_week = t.fiscal_week
GROUP BY l.store_id, l.year, l.fiscal_week, l.category
"""

PRODUCT_AFFINITY_SQL = """
WITH i AS (SELECT DISTINCT store_id, date_id, receipt_id, product_id FROM receipt_lines
           WHERE quantity > 0 AND store_id IS NOT NULL AND date_id IS NOT NULL AND receipt_id IS NOT NULL
             AND product_id IS NOT NULL),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT store_id, date_id, receipt_id FROM i)),
s AS (SELECT product_id, count(*) AS k FROM i GROUP BY ALL),
p AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS k
      FROM i a JOIN i b USING (store_id, date_id, receipt_id) WHERE a.product_id < b.product_id GROUP BY ALL)
SELECT p.a AS product_a, p.b AS product_b, p.k AS baskets_together, x.k AS baskets_a, y.k AS baskets_b,
       p.k / n.n AS support, p.k / x.k AS confidence_a_to_b, p.k / y.k AS confidence_b_to_a,
       p.k * n.n / (x.k * y.k) AS lift
FROM p JOIN s x ON p.a = x.product_id JOIN s y ON p.b = y.product_id CROSS JOIN n
WHERE p.k >= 3
"""
