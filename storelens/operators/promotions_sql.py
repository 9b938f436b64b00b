"""DuckDB SQL stating which promotion runs overlap (see ``promotions``)."""

PROMOTION_OVERLAP_SQL = """
WITH sold AS (SELECT DISTINCT t.store_id, t.product_id, p.subcategory, d.full_date AS day
              FROM fact_transactions t JOIN dim_date d ON t.date_id = d.date_id
              JOIN dim_store s ON t.store_id = s.store_id JOIN dim_product p ON t.product_id = p.product_id
              WHERE t.is_promotion AND p.subcategory IS NOT NULL),
opened AS (SELECT *, CAST(coalesce(day - lag(day) OVER w > 7, true) AS INTEGER) AS opens
           FROM sold WINDOW w AS (PARTITION BY store_id, product_id ORDER BY day)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY store_id, product_id ORDER BY day) AS run FROM opened),
runs AS (SELECT store_id, product_id, subcategory, run, min(day) AS first_day, max(day) AS last_day
         FROM numbered GROUP BY ALL)
SELECT a.store_id, a.product_id AS product_a, b.product_id AS product_b,
       greatest(a.first_day, b.first_day) AS overlap_from, least(a.last_day, b.last_day) AS overlap_to
FROM runs a JOIN runs b ON a.store_id = b.store_id AND a.subcategory = b.subcategory AND a.product_id < b.product_id
                       AND a.first_day <= b.last_day AND b.first_day <= a.last_day
"""
