"""DuckDB SQL stating the results of the derived-column jobs (see ``derive``)."""

from storelens.sqltext import CALENDAR_WEEKS, rounded_ratio

LINE_VALUES_SQL = """
SELECT *, CAST(round(quantity * unit_price, 2) AS DECIMAL(18,2)) AS net_sales_value,
       CASE WHEN transaction_id IS NOT NULL THEN printf('T%08d', transaction_id) END AS transaction_code,
       'SALE' AS transaction_type
FROM fact_transactions
"""

PRODUCT_BANDS_SQL = """
SELECT product_id, category, unit_price,
       CASE WHEN unit_price < 2 THEN 'Low' WHEN unit_price < 5 THEN 'Mid'
            WHEN unit_price IS NOT NULL THEN 'High' END AS margin_band,
       CASE WHEN category IS NOT NULL THEN category || '_sub' ||
            CAST((row_number() OVER (PARTITION BY category ORDER BY product_id) - 1) % 3 + 1 AS VARCHAR)
       END AS sub_code
FROM dim_product
"""

LABOUR_COSTING_SQL = """
SELECT labour_id, date_id, store_id, hours_scheduled, hours_worked, hourly_rate,
       CAST(round(hours_worked * hourly_rate, 2) AS DECIMAL(12,2)) AS total_labour_cost,
       CASE WHEN hours_worked IS NOT NULL
            THEN greatest(1, CAST(floor(CAST(hours_worked * 10 AS BIGINT) / 80) AS INTEGER)) END AS headcount
FROM fact_labour
"""

# floor(value / max(cost, 0.10)) in whole pence, so no double division is involved
SHRINKAGE_UNITS_SQL = """
SELECT f.shrinkage_id, f.product_id, f.shrinkage_value, p.unit_cost,
       CASE WHEN f.shrinkage_value IS NOT NULL AND p.unit_cost IS NOT NULL THEN greatest(1,
            CAST(floor(CAST(f.shrinkage_value * 100 AS BIGINT)
                       / CAST(greatest(p.unit_cost, 0.10) * 100 AS BIGINT)) AS BIGINT)) END AS shrinkage_units
FROM fact_shrinkage f LEFT JOIN dim_product p ON f.product_id = p.product_id
"""

STAFFING_PLAN_SQL = """
SELECT d.date_id, s.store_id,
       CAST(CASE WHEN d.is_weekend THEN (2 * 13 * s.store_size_sqft + 500) // 1000
                 ELSE (2 * s.store_size_sqft + 50) // 100 END / 10 AS DECIMAL(10,1)) AS planned_hours
FROM (SELECT DISTINCT date_id, is_weekend FROM dim_date) d CROSS JOIN dim_store s
"""

DEMAND_PLAN_SQL = """
SELECT d.date_id, s.store_id,
       CAST((s.store_size_sqft // 50)
            * CASE d.month_number WHEN 12 THEN 14 WHEN 11 THEN 11 WHEN 1 THEN 11
                                  WHEN 6 THEN 9 WHEN 7 THEN 9 WHEN 8 THEN 9 ELSE 10 END
            * CASE WHEN d.day_number IN (6, 7) THEN 13 ELSE 10 END // 100 AS BIGINT) AS expected_lines
FROM (SELECT DISTINCT date_id, month_number, day_number FROM dim_date) d CROSS JOIN dim_store s
"""

# Weekly plan (sum of the daily plans above) against worked hours.
_VARIANCE_PCT = rounded_ratio("worked - planned", "planned", 100, 1)

LABOUR_HOURS_VS_PLAN_SQL = f"""
WITH plan AS ({STAFFING_PLAN_SQL}),
w AS ({CALENDAR_WEEKS}),
p AS (SELECT plan.store_id, w.year, w.fiscal_week, sum(plan.planned_hours) AS planned
      FROM plan JOIN w ON plan.date_id = w.date_id GROUP BY ALL),
h AS (SELECT f.store_id, w.year, w.fiscal_week, sum(f.hours_worked) AS worked
      FROM fact_labour f JOIN w ON f.date_id = w.date_id JOIN dim_store s ON f.store_id = s.store_id
      GROUP BY ALL)
SELECT p.store_id, p.year, p.fiscal_week, CAST(planned AS DECIMAL(18,1)) AS planned_hours,
       CAST(worked AS DECIMAL(18,1)) AS worked_hours, CAST(worked - planned AS DECIMAL(18,1)) AS variance_hours,
       {_VARIANCE_PCT} AS variance_pct
FROM p LEFT JOIN h ON p.store_id = h.store_id AND p.year = h.year AND p.fiscal_week = h.fiscal_week
"""
