"""DuckDB SQL stating the results of the data-quality checks (see ``quality``)."""

from storelens.sqltext import money, ratio_above, ratio_below, rounded_ratio


def _nulls(table: str, column: str) -> str:
    count = f"count(*) FILTER (WHERE {column} IS NULL)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {count} AS null_count, "
            f"{rounded_ratio(count, 'count(*)', 100, 2)} AS null_pct FROM {table}")


NULL_PROFILE_SQL = "\nUNION ALL\n".join([
    _nulls("fact_transactions", "date_id"),
    _nulls("fact_transactions", "store_id"),
    _nulls("fact_transactions", "unit_price"),
    _nulls("fact_labour", "total_labour_cost"),
])


def _orphans(label: str, fact: str, dim: str, key: str) -> str:
    return (f"SELECT '{label}' AS issue_type, count(*) AS record_count FROM {fact} f "
            f"WHERE f.{key} IS NULL OR NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{key})")


ORPHAN_COUNTS_SQL = "\nUNION ALL\n".join([
    _orphans("Orphan: transaction -> store", "fact_transactions", "dim_store", "store_id"),
    _orphans("Orphan: transaction -> product", "fact_transactions", "dim_product", "product_id"),
    _orphans("Orphan: transaction -> date", "fact_transactions", "dim_date", "date_id"),
    _orphans("Orphan: shrinkage -> store", "fact_shrinkage", "dim_store", "store_id"),
])

DUPLICATE_COUNTS_SQL = """
SELECT 'Duplicate transaction_ids' AS issue,
       count(*) - count(DISTINCT transaction_id) AS duplicate_count FROM fact_transactions
UNION ALL
SELECT 'Duplicate labour records (same store+date)',
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT store_id, date_id FROM fact_labour
                                         WHERE store_id IS NOT NULL AND date_id IS NOT NULL))
FROM fact_labour
UNION ALL
SELECT 'Duplicate date_ids in dim_date', count(*) - count(DISTINCT date_id) FROM dim_date
"""

IMPOSSIBLE_VALUES_SQL = """
SELECT 'Zero or negative unit_price' AS issue, count(*) FILTER (WHERE unit_price <= 0) AS "count"
FROM fact_transactions
UNION ALL
SELECT 'Zero or negative quantity', count(*) FILTER (WHERE quantity <= 0) FROM fact_transactions
UNION ALL
SELECT 'Negative labour cost', count(*) FILTER (WHERE total_labour_cost < 0) FROM fact_labour
UNION ALL
SELECT 'Future-dated transactions', count(*) FROM fact_transactions t
JOIN (SELECT DISTINCT date_id, full_date FROM dim_date) d ON t.date_id = d.date_id
WHERE d.full_date > DATE '2025-06-30'
UNION ALL
SELECT 'Net sales above max_line per transaction', count(*) FILTER (WHERE quantity * unit_price > 10000)
FROM fact_transactions
"""


def _gaps(days: str) -> str:
    return f"""
SELECT gap_after_this_date, prev_date, gap_days FROM (
  SELECT full_date AS gap_after_this_date, lag(full_date) OVER (ORDER BY full_date) AS prev_date,
         CAST(full_date - lag(full_date) OVER (ORDER BY full_date) AS INTEGER) AS gap_days
  FROM ({days}))
WHERE gap_days > 1
"""


DATE_GAPS_SQL = _gaps("SELECT DISTINCT full_date FROM dim_date")
DATE_GAPS_AS_WRITTEN_SQL = _gaps(
    "SELECT full_date FROM dim_date WHERE is_weekend = false AND is_bank_holiday = false")

STORE_COVERAGE_SQL = f"""
WITH wd AS (SELECT DISTINCT date_id FROM dim_date WHERE is_weekend = false),
sd AS (SELECT store_id, count(DISTINCT date_id) AS days FROM fact_transactions
       WHERE date_id IN (SELECT date_id FROM wd) GROUP BY store_id),
tot AS (SELECT count(*) AS total FROM wd)
SELECT s.store_id, s.store_name, CAST(coalesce(sd.days, 0) AS BIGINT) AS days_with_transactions,
       tot.total AS total_trading_days,
       {rounded_ratio('coalesce(sd.days, 0)', 'tot.total', 100, 1)} AS coverage_pct
FROM dim_store s LEFT JOIN sd ON s.store_id = sd.store_id CROSS JOIN tot
"""

STORE_COVERAGE_AS_WRITTEN_SQL = f"""
WITH sd AS (SELECT store_id, count(DISTINCT date_id) AS days FROM fact_transactions GROUP BY store_id),
tot AS (SELECT count(*) AS total FROM dim_date WHERE is_weekend = false)
SELECT s.store_id, s.store_name, CAST(coalesce(sd.days, 0) AS BIGINT) AS days_with_transactions,
       tot.total AS total_trading_days,
       {rounded_ratio('coalesce(sd.days, 0)', 'tot.total', 100, 1)} AS coverage_pct
FROM dim_store s LEFT JOIN sd ON s.store_id = sd.store_id CROSS JOIN tot
"""


def _sanity(joined: str) -> str:
    flag = (f"CASE WHEN {ratio_above('L', 'S', 0.25)} THEN 'LABOUR HIGH' "
            f"WHEN {ratio_below('L', 'S', 0.03)} THEN 'LABOUR LOW' END")
    return f"""
SELECT * FROM (
  SELECT date_id, store_id, {money('S')} AS net_sales, {money('L')} AS labour_cost,
         {rounded_ratio('L', 'S', 100, 2)} AS labour_pct, {flag} AS dq_flag
  FROM ({joined}))
WHERE dq_flag IS NOT NULL
"""


_DAILY = """
s AS (SELECT store_id, date_id, sum(quantity * unit_price) AS S, count(*) AS N FROM fact_transactions
      WHERE store_id IS NOT NULL AND date_id IS NOT NULL GROUP BY ALL),
l AS (SELECT store_id, date_id, sum(total_labour_cost) AS C, count(*) AS k FROM fact_labour
      WHERE store_id IS NOT NULL AND date_id IS NOT NULL GROUP BY ALL)
"""

LABOUR_SALES_SANITY_SQL = f"WITH {_DAILY}" + _sanity(
    "SELECT s.store_id, s.date_id, S, C AS L FROM s JOIN l ON s.store_id = l.store_id AND s.date_id = l.date_id")

LABOUR_SALES_SANITY_AS_WRITTEN_SQL = f"WITH {_DAILY}" + _sanity(
    "SELECT s.store_id, s.date_id, CASE WHEN coalesce(k, 0) > 0 THEN S * k ELSE S END AS S, "
    "CASE WHEN coalesce(k, 0) > 0 THEN C * N END AS L "
    "FROM s LEFT JOIN l ON s.store_id = l.store_id AND s.date_id = l.date_id")

QUALITY_SUMMARY_SQL = f"""
WITH d AS (SELECT date_id, sum(quantity * unit_price) AS ds FROM fact_transactions GROUP BY date_id)
SELECT 'Total transactions loaded' AS metric, CAST(count(*) AS DOUBLE) AS value FROM fact_transactions
UNION ALL SELECT 'Distinct stores', CAST(count(DISTINCT store_id) AS DOUBLE) FROM fact_transactions
UNION ALL SELECT 'Distinct products', CAST(count(DISTINCT product_id) AS DOUBLE) FROM fact_transactions
UNION ALL SELECT 'Date range (days)', CAST(count(DISTINCT date_id) AS DOUBLE) FROM fact_transactions
UNION ALL SELECT 'Total net sales (GBP)', {money('sum(quantity * unit_price)')} FROM fact_transactions
UNION ALL SELECT 'Avg daily sales (GBP)', {rounded_ratio('sum(ds)', 'count(ds)')} FROM d
UNION ALL SELECT 'Total shrinkage (GBP)', {money('sum(shrinkage_value)')} FROM fact_shrinkage
UNION ALL SELECT 'Total labour cost (GBP)', {money('sum(total_labour_cost)')} FROM fact_labour
"""


def _violations(check: str, body: str, agg: str) -> str:
    return f"SELECT '{check}' AS \"check\", CAST({agg} AS BIGINT) AS violations FROM ({body})"


QUALITY_GATE_SQL = "SELECT \"check\", violations, violations = 0 AS passed FROM (\n" + "\nUNION ALL\n".join([
    _violations("null_profile", NULL_PROFILE_SQL, "coalesce(sum(null_count), 0)"),
    _violations("orphan_counts", ORPHAN_COUNTS_SQL, "coalesce(sum(record_count), 0)"),
    _violations("duplicate_counts", DUPLICATE_COUNTS_SQL, "coalesce(sum(duplicate_count), 0)"),
    _violations("impossible_values", IMPOSSIBLE_VALUES_SQL, 'coalesce(sum("count"), 0)'),
    _violations("date_gaps", DATE_GAPS_SQL, "count(*)"),
    _violations("store_coverage", STORE_COVERAGE_SQL,
                "count(*) FILTER (WHERE coverage_pct IS NULL OR coverage_pct < 90)"),
    _violations("labour_sales_sanity", LABOUR_SALES_SANITY_SQL, "count(*)"),
]) + "\n)"

ARRIVAL_LAG_PROFILE_SQL = """
WITH d AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch(load_timestamp) / 86400) AS INTEGER) AS load_date,
         CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS sale_date
  FROM fact_transactions),
l AS (SELECT load_date, CAST(load_date - sale_date AS INTEGER) AS lag FROM d)
SELECT load_date, count(*) AS line_count, count(*) FILTER (WHERE lag <= 0) AS same_day,
       count(*) FILTER (WHERE lag = 1) AS next_day, count(*) FILTER (WHERE lag >= 2) AS late,
       count(*) FILTER (WHERE lag IS NULL) AS unknown_lag, max(lag) AS max_lag_days
FROM l GROUP BY load_date
"""
