"""DuckDB SQL stating the sales cube (see ``cube``)."""

SALES_CUBE_SQL = """
WITH lines AS (SELECT d.year, d.quarter, upper(trim(s.region)) AS region, p.category, t.quantity * t.unit_price AS sales
               FROM fact_transactions t JOIN (SELECT DISTINCT * FROM dim_date) d ON t.date_id = d.date_id
               JOIN dim_store s ON t.store_id = s.store_id JOIN dim_product p ON t.product_id = p.product_id)
SELECT year, region, category, grouping(region) = 1 AS all_regions, grouping(category) = 1 AS all_categories,
       sum(sales) FILTER (quarter = 1) AS q1, sum(sales) FILTER (quarter = 2) AS q2,
       sum(sales) FILTER (quarter = 3) AS q3, sum(sales) FILTER (quarter = 4) AS q4, sum(sales) AS full_year
FROM lines GROUP BY GROUPING SETS ((year, region, category), (year, region), (year, category), (year))
"""
