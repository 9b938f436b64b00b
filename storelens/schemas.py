"""Declared schemas of the star-schema tables and the legacy (bronze) feeds."""

from __future__ import annotations

from pyspark.sql import types as T

DIM_DATE = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("day_number", T.IntegerType()),
    T.StructField("week_number", T.IntegerType()),
    T.StructField("fiscal_week", T.IntegerType()),
    T.StructField("month_number", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("is_bank_holiday", T.BooleanType()),
])

DIM_STORE = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("store_format", T.StringType()),
    T.StructField("store_size_sqft", T.IntegerType()),
    T.StructField("manager_email", T.StringType()),
    T.StructField("open_date", T.DateType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("unit_cost", T.DecimalType(8, 2)),
    T.StructField("unit_price", T.DecimalType(8, 2)),
    T.StructField("is_active", T.BooleanType()),
])

FACT_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(8, 2)),
    T.StructField("transaction_hour", T.IntegerType()),
    T.StructField("is_promotion", T.BooleanType()),
    T.StructField("load_timestamp", T.TimestampType()),
])

FACT_LABOUR = T.StructType([
    T.StructField("labour_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("hours_scheduled", T.DecimalType(6, 1)),
    T.StructField("hours_worked", T.DecimalType(6, 1)),
    T.StructField("hourly_rate", T.DecimalType(6, 2)),
    T.StructField("total_labour_cost", T.DecimalType(10, 2)),
    T.StructField("headcount", T.IntegerType()),
])

FACT_SHRINKAGE = T.StructType([
    T.StructField("shrinkage_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("shrinkage_value", T.DecimalType(10, 2)),
    T.StructField("shrinkage_units", T.IntegerType()),
    T.StructField("cause_code", T.StringType()),
    T.StructField("detected_by", T.StringType()),
])

POS_FEED = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("transaction_hour", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(8, 2)),
    T.StructField("net_sales_value", T.DecimalType(10, 2)),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("load_timestamp", T.TimestampType()),
    T.StructField("data_quality_flag", T.StringType()),
])

SHIFT_LOG = T.StructType([
    T.StructField("store_id", T.IntegerType()),
    T.StructField("shift_date", T.DateType()),
    T.StructField("fiscal_week", T.IntegerType()),
    T.StructField("contracted_hours", T.DecimalType(6, 1)),
    T.StructField("actual_hours", T.DecimalType(6, 1)),
    T.StructField("hourly_rate", T.DecimalType(6, 2)),
    T.StructField("total_labour_cost", T.DecimalType(10, 2)),
])

LOSS_LOG = T.StructType([
    T.StructField("store_id", T.IntegerType()),
    T.StructField("shrinkage_date", T.DateType()),
    T.StructField("fiscal_week", T.IntegerType()),
    T.StructField("cause_code", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("shrinkage_value", T.DecimalType(10, 2)),
])

RECEIPT_LINES = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("transaction_hour", T.IntegerType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(8, 2)),
])

STAR_TABLES = {
    "dim_date": DIM_DATE,
    "dim_store": DIM_STORE,
    "dim_product": DIM_PRODUCT,
    "fact_transactions": FACT_TRANSACTIONS,
    "fact_labour": FACT_LABOUR,
    "fact_shrinkage": FACT_SHRINKAGE,
}

BRONZE_FEEDS = {
    "pos_feed": POS_FEED,
    "shift_log": SHIFT_LOG,
    "loss_log": LOSS_LOG,
}

ALL_TABLES = {**STAR_TABLES, **BRONZE_FEEDS, "receipt_lines": RECEIPT_LINES}

# The older (bronze) layout of the three dimensions.
BRONZE_DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("week_number", T.IntegerType()),
    T.StructField("fiscal_week", T.IntegerType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("is_bank_holiday", T.IntegerType()),
])

BRONZE_DIM_STORE = T.StructType([
    T.StructField("store_id", T.IntegerType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("size_sqft", T.IntegerType()),
    T.StructField("manager_id", T.IntegerType()),
    T.StructField("opening_date", T.DateType()),
    T.StructField("target_weekly_sales", T.DecimalType(12, 2)),
])

BRONZE_DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("unit_price", T.DecimalType(8, 2)),
    T.StructField("cost_price", T.DecimalType(8, 2)),
    T.StructField("margin_band", T.StringType()),
    T.StructField("supplier_id", T.IntegerType()),
    T.StructField("is_own_label", T.IntegerType()),
])

BRONZE_TABLES = {**BRONZE_FEEDS, "dim_date": BRONZE_DIM_DATE, "dim_store": BRONZE_DIM_STORE,
                 "dim_product": BRONZE_DIM_PRODUCT}
