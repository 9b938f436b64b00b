"""DuckDB SQL stating the results of the loading jobs (see ``loads``)."""


def load_report_sql(names: list[str]) -> str:
    rows = "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, 'LOADED' AS status, count(*) AS row_count FROM {n}" for n in names)
    return (f"WITH r AS ({rows})\nSELECT * FROM r\nUNION ALL\n"
            "SELECT 'TOTAL', 'LOADED', CAST(sum(row_count) AS BIGINT) FROM r")


STAR_NAMES = ["dim_date", "dim_store", "dim_product", "fact_transactions", "fact_labour", "fact_shrinkage"]
FEED_NAMES = ["pos_feed", "shift_log", "loss_log"]

LOAD_STAR_SCHEMA_SQL = load_report_sql(STAR_NAMES)
LOAD_BRONZE_DIMENSIONS_SQL = load_report_sql(["dim_date", "dim_store", "dim_product"])
LOAD_BRONZE_FEEDS_SQL = load_report_sql(FEED_NAMES)

LOAD_TABLE_SQL = "SELECT 'bronze.fact_labour' AS table_name, count(*) AS row_count FROM fact_labour"

CSV_SINK_SQL = "SELECT * FROM dim_store"

INGEST_DEFAULTS_SQL = """
SELECT transaction_id, store_id, product_id, transaction_date, transaction_hour, quantity, unit_price,
       net_sales_value, transaction_type,
       coalesce(load_timestamp, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS load_timestamp,
       coalesce(data_quality_flag, 'PENDING') AS data_quality_flag
FROM pos_feed
"""
