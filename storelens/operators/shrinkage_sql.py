"""DuckDB SQL stating the results of the stock-loss reports (see ``shrinkage``)."""

from storelens.sources.conform_sql import CONFORM_LOSS_LOG_SQL
from storelens.sqltext import CALENDAR_WEEKS, LINE, money, ratio_above, round_double, rounded_ratio

WEEKLY_SHRINKAGE_SQL = f"""
WITH w AS ({CALENDAR_WEEKS})
SELECT f.store_id, w.year, w.fiscal_week, s.store_name, s.region,
       CAST(sum(f.shrinkage_value) AS DECIMAL(38,2)) AS shrinkage_value,
       CAST(sum(f.shrinkage_units) AS BIGINT) AS shrinkage_units,
       count(*) AS incident_count
FROM fact_shrinkage f JOIN w ON f.date_id = w.date_id JOIN dim_store s ON f.store_id = s.store_id
GROUP BY ALL
"""

_X = "CAST(shrinkage_value AS DECIMAL(18,2))"

ROLLING_BASELINE_SQL = f"""
WITH weekly AS ({WEEKLY_SHRINKAGE_SQL}),
b AS (SELECT *, count(shrinkage_value) OVER win AS n, sum({_X}) OVER win AS s1,
             sum({_X} * {_X}) OVER win AS s2
      FROM weekly
      WINDOW win AS (PARTITION BY store_id ORDER BY year, fiscal_week
                     ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT store_id, year, fiscal_week, store_name, region, shrinkage_value,
       CASE WHEN n > 0 THEN CAST(s1 AS DOUBLE) / CAST(n AS DOUBLE) END AS rolling_avg_12w,
       CASE WHEN n > 1 THEN sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) END
           AS rolling_stddev_12w,
       n AS weeks_of_history
FROM b
"""

ROLLING_ZSCORES_SQL = f"""
SELECT store_id, year, fiscal_week, store_name, region,
       {money('shrinkage_value')} AS shrinkage_value,
       {round_double('rolling_avg_12w')} AS baseline_avg,
       {round_double('rolling_stddev_12w')} AS baseline_stddev,
       weeks_of_history,
       {round_double("CASE WHEN rolling_stddev_12w <> 0 THEN (CAST(shrinkage_value AS DOUBLE) - rolling_avg_12w) / rolling_stddev_12w END")}
           AS z_score
FROM ({ROLLING_BASELINE_SQL})
WHERE weeks_of_history >= 4
"""

SHRINKAGE_ALERTS_SQL = f"""
SELECT * FROM (
  SELECT store_id, year, fiscal_week, store_name, region,
         shrinkage_value AS this_week_gbp, baseline_avg AS normal_gbp,
         {round_double('shrinkage_value - baseline_avg')} AS variance_vs_baseline_gbp,
         z_score, weeks_of_history AS baseline_weeks,
         CASE WHEN z_score >= 3.0 THEN 'CRITICAL' WHEN z_score >= 2.5 THEN 'HIGH'
              WHEN z_score >= 2.0 THEN 'ELEVATED' WHEN z_score <= -2.0 THEN 'UNUSUALLY LOW' END
             AS alert_level
  FROM ({ROLLING_ZSCORES_SQL}))
WHERE alert_level IS NOT NULL
"""

HISTORY_ZSCORE_ALERTS_SQL = f"""
WITH weekly AS ({WEEKLY_SHRINKAGE_SQL}),
m AS (SELECT *, count(shrinkage_value) OVER win AS n, sum({_X}) OVER win AS s1,
             sum({_X} * {_X}) OVER win AS s2
      FROM weekly WINDOW win AS (PARTITION BY store_id)),
z AS (SELECT *, CAST(shrinkage_value AS DOUBLE) AS x,
             CASE WHEN n > 0 THEN CAST(s1 AS DOUBLE) / CAST(n AS DOUBLE) END AS mean,
             CASE WHEN n > 0 THEN sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / CAST(n * n AS DOUBLE)) END AS d
      FROM m),
e AS (SELECT *, CASE WHEN d <> 0 THEN (x - mean) / d END AS zz, CAST(shrinkage_value * 100 AS HUGEINT) AS p,
             CAST(s1 * 100 AS HUGEINT) AS p1, CAST(s2 * 10000 AS HUGEINT) AS p2 FROM z),
s AS (SELECT *, n * p - p1 AS over, n * p2 - p1 * p1 AS spread FROM e)
SELECT store_id, year, fiscal_week, store_name, region,
       {round_double('x')} AS shrinkage_gbp, {round_double('mean')} AS store_baseline_gbp,
       {round_double('x - mean')} AS variance_gbp, {round_double('zz')} AS z_score,
       CASE WHEN over * over >= 9 * spread THEN 'CRITICAL' WHEN 4 * over * over >= 25 * spread THEN 'HIGH ALERT'
            ELSE 'ELEVATED' END AS alert_level
FROM s WHERE over > 0 AND spread > 0 AND over * over >= 4 * spread
"""

ALERT_COUNTS_SQL = f"""
SELECT count(*) AS total_alerts,
       count(*) FILTER (WHERE alert_level = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE alert_level = 'HIGH ALERT') AS high_alert,
       count(*) FILTER (WHERE alert_level = 'ELEVATED') AS elevated
FROM ({HISTORY_ZSCORE_ALERTS_SQL})
"""

SHRINKAGE_BY_CAUSE_SQL = f"""
WITH m AS (SELECT DISTINCT date_id, month_name, year FROM dim_date),
g AS (SELECT s.region, f.cause_code, m.month_name, m.year, count(*) AS incident_count,
             sum(f.shrinkage_value) AS total, count(f.shrinkage_value) AS valued
      FROM fact_shrinkage f JOIN m ON f.date_id = m.date_id JOIN dim_store s ON f.store_id = s.store_id
      GROUP BY ALL)
SELECT region, cause_code, month_name, year, incident_count,
       {money('total')} AS total_shrinkage_gbp,
       {rounded_ratio('total', 'valued')} AS avg_per_incident_gbp,
       CAST(rank() OVER (PARTITION BY region ORDER BY total DESC NULLS LAST) AS INTEGER) AS rank_by_region
FROM g
"""


def _benchmark(loss: str, sales: str, limit: float = 0.015) -> str:
    return f"CASE WHEN {ratio_above(loss, sales, limit)} THEN 'ABOVE THRESHOLD' ELSE 'WITHIN BENCHMARK' END"


SHRINKAGE_RATE_SQL = f"""
WITH w AS ({CALENDAR_WEEKS}),
s AS (SELECT t.store_id, w.year, w.fiscal_week, sum({LINE}) AS S
      FROM fact_transactions t JOIN w ON t.date_id = w.date_id GROUP BY ALL),
k AS (SELECT f.store_id, w.year, w.fiscal_week, sum(f.shrinkage_value) AS K
      FROM fact_shrinkage f JOIN w ON f.date_id = w.date_id GROUP BY ALL)
SELECT s.store_id, s.year, s.fiscal_week, d.store_name, d.region,
       {money('S')} AS net_sales, {money('K')} AS shrinkage_gbp,
       {rounded_ratio('K', 'S', 100, 3)} AS shrinkage_pct, {_benchmark('K', 'S')} AS benchmark_status
FROM s JOIN k ON s.store_id = k.store_id AND s.year = k.year AND s.fiscal_week = k.fiscal_week
     JOIN dim_store d ON s.store_id = d.store_id
"""

SHRINKAGE_RATE_AS_WRITTEN_SQL = f"""
WITH s AS (SELECT t.store_id, t.date_id, sum({LINE}) AS S FROM fact_transactions t GROUP BY ALL),
k AS (SELECT store_id, date_id, sum(shrinkage_value) AS K FROM fact_shrinkage GROUP BY ALL),
c AS (SELECT DISTINCT date_id, fiscal_week FROM dim_date)
SELECT s.store_id, s.date_id, d.store_name, d.region, c.fiscal_week,
       {money('S')} AS net_sales, {money('K')} AS shrinkage_gbp,
       {rounded_ratio('K', 'S', 100, 3)} AS shrinkage_pct, {_benchmark('K', 'S')} AS benchmark_status
FROM s JOIN k ON s.store_id = k.store_id AND s.date_id = k.date_id
     JOIN c ON s.date_id = c.date_id JOIN dim_store d ON s.store_id = d.store_id
"""

REGION_MONTH_LOSS_RATE_SQL = f"""
WITH m AS (SELECT DISTINCT date_id, year, month_number FROM dim_date),
s AS (SELECT st.region, m.year, m.month_number, sum({LINE}) AS S
      FROM fact_transactions t JOIN m ON t.date_id = m.date_id JOIN dim_store st ON t.store_id = st.store_id
      GROUP BY ALL),
k AS (SELECT st.region, m.year, m.month_number, sum(f.shrinkage_value) AS K
      FROM fact_shrinkage f JOIN m ON f.date_id = m.date_id JOIN dim_store st ON f.store_id = st.store_id
      GROUP BY ALL)
SELECT CASE WHEN s.year IS NULL THEN k.region ELSE s.region END AS region,
       coalesce(s.year, k.year) AS year, coalesce(s.month_number, k.month_number) AS month_number,
       {money('S')} AS net_sales, {money('K')} AS shrinkage_gbp,
       {rounded_ratio('K', 'S', 100, 3)} AS shrinkage_pct
FROM s FULL OUTER JOIN k ON s.region IS NOT DISTINCT FROM k.region AND s.year = k.year
     AND s.month_number = k.month_number
"""

STORE_WEEK_SCORECARD_SQL = f"""
WITH w AS ({CALENDAR_WEEKS}),
u AS (SELECT store_id, date_id, quantity * unit_price AS sales, CAST(NULL AS DECIMAL(38,2)) AS labour,
             CAST(NULL AS DECIMAL(38,2)) AS loss, 0 AS inc FROM fact_transactions
      UNION ALL SELECT store_id, date_id, NULL, total_labour_cost, NULL, 0 FROM fact_labour
      UNION ALL SELECT store_id, date_id, NULL, NULL, shrinkage_value, 1 FROM fact_shrinkage)
SELECT u.store_id, w.year, w.fiscal_week, s.store_name, s.region,
       {money('sum(sales)')} AS net_sales, {money('sum(labour)')} AS labour_cost,
       {rounded_ratio('sum(labour)', 'sum(sales)', 100, 2)} AS labour_cost_pct,
       {money('sum(loss)')} AS shrinkage_gbp,
       {rounded_ratio('sum(loss)', 'sum(sales)', 100, 3)} AS shrinkage_pct,
       CAST(sum(inc) AS BIGINT) AS incident_count
FROM u JOIN w ON u.date_id = w.date_id JOIN dim_store s ON u.store_id = s.store_id
GROUP BY ALL
"""

SHRINKAGE_BY_DETECTION_SQL = f"""
WITH m AS (SELECT DISTINCT date_id, year, month_number FROM dim_date),
g AS (SELECT s.region, m.year, m.month_number, f.detected_by, count(*) AS incident_count,
             sum(f.shrinkage_value) AS K
      FROM fact_shrinkage f JOIN m ON f.date_id = m.date_id JOIN dim_store s ON f.store_id = s.store_id
      GROUP BY ALL)
SELECT region, year, month_number, detected_by, incident_count, {money('K')} AS shrinkage_gbp,
       {rounded_ratio('K', 'sum(K) OVER (PARTITION BY region, year, month_number)', 100, 2)}
           AS share_of_month_pct
FROM g
"""

# The same alerts from the legacy stock-loss feed.
BRONZE_SHRINKAGE_ALERTS_SQL = SHRINKAGE_ALERTS_SQL.replace(
    "FROM fact_shrinkage f", f"FROM ({CONFORM_LOSS_LOG_SQL}) f")

SHRINKAGE_ALERT_CAUSES_SQL = f"""
WITH alerts AS ({SHRINKAGE_ALERTS_SQL}),
incidents AS (SELECT f.store_id, w.year, w.fiscal_week, upper(trim(f.cause_code)) AS cause_code, p.category, f.shrinkage_value AS v
              FROM fact_shrinkage f JOIN ({CALENDAR_WEEKS}) w ON w.date_id = f.date_id JOIN dim_store s ON s.store_id = f.store_id
              LEFT JOIN dim_product p ON p.product_id = f.product_id),
weeks AS (SELECT store_id, year, fiscal_week, count(v) > 0 AS valued,
                 row_number() OVER (PARTITION BY store_id ORDER BY year, fiscal_week) AS i
          FROM incidents GROUP BY store_id, year, fiscal_week),
spans AS (SELECT a.store_id, a.year, a.fiscal_week, b.year AS y, b.fiscal_week AS w, b.i = n.i AS this_week,
                 count(*) FILTER (b.valued AND b.i < n.i) OVER (PARTITION BY a.store_id, a.year, a.fiscal_week) AS base
          FROM alerts a JOIN weeks n USING (store_id, year, fiscal_week)
          JOIN weeks b ON b.store_id = a.store_id AND b.i BETWEEN n.i - 12 AND n.i),
groups AS (SELECT s.store_id, s.year, s.fiscal_week, x.cause_code, x.category,
                  CAST(coalesce(sum(x.v) FILTER (s.this_week), 0) AS DOUBLE) AS this_week_gbp,
                  CAST(coalesce(sum(x.v) FILTER (NOT s.this_week), 0) AS DOUBLE) / max(s.base) AS normal_gbp
           FROM spans s JOIN incidents x ON x.store_id = s.store_id AND x.year = s.y AND x.fiscal_week = s.w
           WHERE x.v IS NOT NULL GROUP BY ALL)
SELECT *, this_week_gbp - normal_gbp AS excess_gbp FROM groups
"""
