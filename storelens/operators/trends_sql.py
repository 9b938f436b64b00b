"""DuckDB SQL stating rolling sales and store trends (see ``trends``)."""

from storelens.sqltext import CALENDAR_WEEKS

ROLLING_28_DAY_SALES_SQL = """
WITH days AS (SELECT DISTINCT date_id, full_date FROM dim_date),
sold AS (SELECT t.store_id, d.full_date, sum(t.quantity * t.unit_price) AS sales
         FROM fact_transactions t JOIN days d ON t.date_id = d.date_id JOIN dim_store s ON t.store_id = s.store_id
         GROUP BY ALL),
wanted AS (SELECT o.store_id, d.full_date FROM (SELECT store_id, min(full_date) AS first FROM sold GROUP BY ALL) o
           JOIN days d ON d.full_date >= o.first)
SELECT w.store_id, w.full_date, coalesce(sum(s.sales), 0) AS sales_28_days, count(s.store_id) AS sale_days
FROM wanted w LEFT JOIN sold s ON s.store_id = w.store_id AND s.full_date BETWEEN w.full_date - 27 AND w.full_date
GROUP BY ALL
"""

STORE_TRENDS_SQL = """
WITH days AS (SELECT DISTINCT date_id, full_date, full_date - CAST(dayofweek(full_date) AS INTEGER) AS week FROM dim_date),
full_weeks AS (SELECT week FROM days GROUP BY week HAVING count(DISTINCT full_date) = 7),
weekly AS (SELECT t.store_id, d.week, CAST(sum(t.quantity * t.unit_price) AS DOUBLE) AS sales
           FROM fact_transactions t JOIN days d ON t.date_id = d.date_id JOIN full_weeks f ON f.week = d.week
           JOIN dim_store s ON t.store_id = s.store_id GROUP BY ALL HAVING sales IS NOT NULL),
slopes AS (SELECT a.store_id, median((b.sales - a.sales) / ((b.week - a.week) / 7)) AS weekly_trend
           FROM weekly a JOIN weekly b ON a.store_id = b.store_id AND a.week < b.week GROUP BY a.store_id)
SELECT w.store_id, count(*) AS weeks, median(w.sales) AS typical_sales, any_value(s.weekly_trend) AS weekly_trend
FROM weekly w JOIN slopes s ON s.store_id = w.store_id GROUP BY w.store_id
"""

LIKE_FOR_LIKE_SALES_SQL = f"""
WITH days AS (SELECT *, full_date - CAST(dayofweek(full_date) AS INTEGER) AS week FROM ({CALENDAR_WEEKS})),
full_weeks AS (SELECT week, any_value(year) AS year, any_value(fiscal_week) AS fiscal_week
               FROM days GROUP BY week HAVING count(DISTINCT full_date) = 7),
weekly AS (SELECT t.store_id, f.week, f.year, f.fiscal_week, sum(t.quantity * t.unit_price) AS sales
           FROM fact_transactions t JOIN days d ON t.date_id = d.date_id JOIN full_weeks f ON f.week = d.week
           GROUP BY ALL HAVING sales IS NOT NULL)
SELECT upper(trim(s.region)) AS region, a.year, a.fiscal_week, count(*) AS stores, sum(a.sales) AS sales,
       sum(b.sales) AS sales_year_before,
       CASE WHEN sum(b.sales) <> 0 THEN 100.0 * CAST(sum(a.sales) - sum(b.sales) AS DOUBLE) / CAST(sum(b.sales) AS DOUBLE) END
FROM weekly a JOIN weekly b ON a.store_id = b.store_id AND b.week = a.week - 364 JOIN dim_store s ON s.store_id = a.store_id
WHERE s.open_date IS NULL OR s.open_date <= b.week GROUP BY ALL
"""
