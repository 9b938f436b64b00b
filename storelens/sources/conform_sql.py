"""DuckDB SQL stating the results of the feed conversions (see ``conform``)."""

# The id read as digits after trimming spaces and one leading T or t.
TRANSACTION_NUMBER = ("CASE WHEN regexp_matches(trim(transaction_id), '^[Tt]?[0-9]+$') "
                      "THEN TRY_CAST(regexp_extract(trim(transaction_id), '^[Tt]?([0-9]+)$', 1) AS BIGINT) END")

CONFORM_POS_FEED_SQL = f"""
SELECT {TRANSACTION_NUMBER} AS transaction_id,
       CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(store_id AS BIGINT) AS store_id, CAST(product_id AS BIGINT) AS product_id,
       quantity, unit_price, transaction_hour, CAST(NULL AS BOOLEAN) AS is_promotion
FROM pos_feed
"""

CONFORM_SHIFT_LOG_SQL = """
SELECT CAST(NULL AS BIGINT) AS labour_id, CAST(strftime(shift_date, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(store_id AS BIGINT) AS store_id, contracted_hours AS hours_scheduled,
       actual_hours AS hours_worked, hourly_rate, total_labour_cost, CAST(NULL AS INTEGER) AS headcount
FROM shift_log
"""

CONFORM_LOSS_LOG_SQL = """
SELECT CAST(NULL AS BIGINT) AS shrinkage_id, CAST(strftime(shrinkage_date, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(store_id AS BIGINT) AS store_id, CAST(NULL AS BIGINT) AS product_id, shrinkage_value,
       CAST(NULL AS INTEGER) AS shrinkage_units, cause_code, CAST(NULL AS VARCHAR) AS detected_by
FROM loss_log
"""

# Distinct feed rows whose id is readable, conformed (continuous feed ingest).
POS_INGEST_SQL = f"""
SELECT {TRANSACTION_NUMBER} AS transaction_id,
       CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(store_id AS BIGINT) AS store_id, CAST(product_id AS BIGINT) AS product_id,
       quantity, unit_price, transaction_hour, load_timestamp
FROM (SELECT DISTINCT * FROM pos_feed)
WHERE {TRANSACTION_NUMBER} IS NOT NULL
"""

DISTINCT_POS_FEED_SQL = "SELECT DISTINCT * FROM pos_feed"
