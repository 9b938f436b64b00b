"""DuckDB SQL stating what the missing-data streams return once everything has arrived (see ``gaps``)."""

SALES_WITHOUT_LABOUR_SQL = """
SELECT t.store_id, t.date_id, sum(t.quantity * t.unit_price) AS net_sales
FROM fact_transactions t SEMI JOIN dim_date d ON t.date_id = d.date_id SEMI JOIN dim_store s ON t.store_id = s.store_id
ANTI JOIN fact_labour l ON l.store_id = t.store_id AND l.date_id = t.date_id
GROUP BY t.store_id, t.date_id
"""

SILENT_TILLS_SQL = """
WITH seen AS (SELECT DISTINCT t.store_id, t.load_timestamp AS loaded FROM fact_transactions t
              JOIN dim_store s ON t.store_id = s.store_id WHERE t.load_timestamp IS NOT NULL),
following AS (SELECT *, lead(loaded) OVER (PARTITION BY store_id ORDER BY loaded) AS back_at FROM seen)
SELECT store_id, loaded AS silent_since, back_at FROM following
WHERE coalesce(back_at, (SELECT max(loaded) FROM seen)) - loaded > INTERVAL 36 HOURS
"""
