"""DuckDB SQL stating the results of the de-duplication jobs (see ``dedupe``)."""

DEDUPE_TRANSACTIONS_SQL = """
SELECT transaction_id, date_id, store_id, product_id, quantity, unit_price, transaction_hour,
       is_promotion, min(load_timestamp) AS load_timestamp
FROM fact_transactions
GROUP BY transaction_id, date_id, store_id, product_id, quantity, unit_price, transaction_hour, is_promotion
"""

LABOUR_DAY_UPSERT_SQL = """
SELECT * FROM fact_labour
QUALIFY row_number() OVER (PARTITION BY store_id, date_id ORDER BY labour_id DESC) = 1
"""

CLEAN_TRANSACTIONS_SILVER_SQL = """
SELECT t.*,
       CASE WHEN t.date_id IS NULL OR t.store_id IS NULL OR t.product_id IS NULL THEN 'NULL_KEY'
            WHEN t.unit_price IS NULL THEN 'NULL_PRICE'
            WHEN NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = t.date_id) THEN 'ORPHAN_DATE'
            WHEN NOT EXISTS (SELECT 1 FROM dim_store s WHERE s.store_id = t.store_id) THEN 'ORPHAN_STORE'
            WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = t.product_id) THEN 'ORPHAN_PRODUCT'
            WHEN t.unit_price <= 0 THEN 'BAD_PRICE'
            WHEN t.quantity <= 0 THEN 'BAD_QUANTITY' END AS reason
FROM (SELECT DISTINCT * FROM fact_transactions) t
"""

GOLD_SALES_SQL = """
WITH calendar AS (SELECT CAST(strftime(unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)), '%Y%m%d') AS INTEGER)
                         AS date_id FROM dim_date),
lines AS (SELECT DISTINCT * EXCLUDE load_timestamp FROM fact_transactions)
SELECT t.transaction_id, coalesce(d.date_id, -1) AS date_id, coalesce(s.store_id, -1) AS store_id,
       coalesce(p.product_id, -1) AS product_id, t.quantity, t.unit_price, t.transaction_hour, t.is_promotion,
       t.quantity * t.unit_price AS net_sales
FROM lines t LEFT JOIN calendar d ON d.date_id = t.date_id LEFT JOIN dim_store s ON s.store_id = t.store_id
LEFT JOIN dim_product p ON p.product_id = t.product_id
"""
