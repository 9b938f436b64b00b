"""DuckDB SQL stating the monthly profit statement (see ``profit``)."""

STORE_MONTH_PROFIT_SQL = """
WITH sold AS (SELECT DISTINCT * EXCLUDE load_timestamp FROM fact_transactions),
submitted AS (SELECT * FROM fact_labour QUALIFY row_number() OVER (PARTITION BY store_id, date_id ORDER BY labour_id DESC) = 1),
facts AS (
    SELECT t.store_id, t.date_id, t.quantity * t.unit_price AS sales, t.quantity * p.unit_cost AS goods,
           CASE WHEN p.unit_cost IS NULL THEN t.quantity * t.unit_price END AS uncosted, NULL AS labour, NULL AS loss
    FROM sold t LEFT JOIN dim_product p ON p.product_id = t.product_id
    UNION ALL SELECT store_id, date_id, NULL, NULL, NULL, total_labour_cost, NULL FROM submitted
    UNION ALL SELECT store_id, date_id, NULL, NULL, NULL, NULL, shrinkage_value FROM fact_shrinkage),
totals AS (SELECT f.store_id, d.year, d.month_number, coalesce(sum(sales), 0) AS sales, coalesce(sum(goods), 0) AS goods,
                  coalesce(sum(uncosted), 0) AS uncosted, coalesce(sum(labour), 0) AS labour, coalesce(sum(loss), 0) AS loss
           FROM facts f JOIN (SELECT DISTINCT date_id, year, month_number FROM dim_date) d ON d.date_id = f.date_id
           JOIN dim_store s ON s.store_id = f.store_id GROUP BY ALL)
SELECT *, sales - goods - labour - loss AS profit FROM totals
"""
