"""DuckDB SQL stating the results of the calendar jobs (see ``calendar``)."""

from storelens.sqltext import fiscal_anchor

_ANCHOR = fiscal_anchor("full_date")

FISCAL_WEEK_RESET_SQL = f"""
SELECT date_id, full_date, CAST(1 + (full_date - anchor) // 7 AS INTEGER) AS fiscal_week,
       CAST(year(anchor) AS INTEGER) AS fiscal_year
FROM (SELECT DISTINCT date_id, full_date, {_ANCHOR} AS anchor FROM dim_date)
"""

FISCAL_WEEK_RESET_AS_WRITTEN_SQL = f"""
SELECT date_id, full_date,
       CAST(1 + floor((full_date - DATE '1970-01-04') / 7)
              - floor((greatest(anchor, (SELECT min(full_date) FROM dim_date)) - DATE '1970-01-04') / 7)
            AS INTEGER) AS fiscal_week,
       CAST(year(full_date) AS INTEGER) AS fiscal_year
FROM (SELECT DISTINCT date_id, full_date, {_ANCHOR} AS anchor FROM dim_date)
"""

FISCAL_WEEK_ELAPSED_SQL = """
SELECT DISTINCT date_id, full_date,
       CAST(floor((full_date - DATE '2023-01-01') / 7) + 1 AS INTEGER) AS fiscal_week,
       CAST(year(full_date) AS INTEGER) AS fiscal_year
FROM dim_date
"""

HOLIDAY_FLAG_SQL = """
SELECT DISTINCT date_id, full_date,
       (full_date IN (DATE '2023-04-07', DATE '2024-03-29', DATE '2025-04-18')
        OR (month(full_date) = 12 AND day(full_date) >= 15)) AS is_bank_holiday
FROM dim_date
"""

TRADING_DAYS_SQL = """
SELECT DISTINCT * FROM dim_date WHERE is_weekend = false AND is_bank_holiday = false
"""

WEEK_ANCHORS_SQL = """
SELECT year, fiscal_week, min(date_id) AS date_id, arg_min(full_date, date_id) AS full_date
FROM dim_date GROUP BY year, fiscal_week
"""

CALENDAR_REBUILD_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS full_date
  FROM (SELECT min(full_date) AS a, max(full_date) AS b FROM dim_date),
       LATERAL (SELECT unnest(generate_series(a, b, INTERVAL 1 DAY)) AS d)),
hol AS (SELECT DISTINCT full_date FROM dim_date WHERE is_bank_holiday),
f AS (SELECT days.full_date, hol.full_date IS NOT NULL AS is_bank_holiday
      FROM days LEFT JOIN hol ON days.full_date = hol.full_date),
c AS (SELECT *, {_ANCHOR} AS anchor FROM f)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id, full_date,
       dayname(full_date) AS day_of_week, CAST(isodow(full_date) AS INTEGER) AS day_number,
       CAST(weekofyear(full_date) AS INTEGER) AS week_number,
       CAST(1 + (full_date - anchor) // 7 AS INTEGER) AS fiscal_week,
       CAST(month(full_date) AS INTEGER) AS month_number, monthname(full_date) AS month_name,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year,
       isodow(full_date) >= 6 AS is_weekend, is_bank_holiday,
       CAST(year(anchor) AS INTEGER) AS fiscal_year
FROM c
"""
