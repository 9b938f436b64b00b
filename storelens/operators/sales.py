"""Shared sales and labour building blocks.

Weekly rollups join each fact row to the calendar inside the scan stage (the
calendar has one row per day, so broadcasting it is bounded by the trading
span, never by the data) and aggregate straight to store and fiscal week: the
partial aggregation leaves at most one row per store-week per task, so one
small shuffle follows the scan whatever the skew between stores.  Daily
partials serve the reports that work per store and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.calendar import calendar_days
from storelens.numeric import sum_line_values, sum_money


def daily_store_sales(tx: DataFrame) -> DataFrame:
    """(store_id, date_id, sales, lines): exact sales and line count per store and day."""
    return tx.groupBy("store_id", "date_id").agg(
        sum_line_values().alias("sales"), F.count(F.lit(1)).alias("lines"))


def daily_store_loss(shrink: DataFrame) -> DataFrame:
    """(store_id, date_id, loss, units, incidents): stock loss per store and day."""
    return shrink.groupBy("store_id", "date_id").agg(
        sum_money(F.col("shrinkage_value")).alias("loss"), F.sum("shrinkage_units").alias("units"),
        F.count(F.lit(1)).alias("incidents"))


def fiscal_weeks(dim_date: DataFrame) -> DataFrame:
    """(date_id, year, fiscal_week) for each calendar day, marked for broadcast.

    One row per day of the calendar: a size fixed by the trading span.
    """
    return F.broadcast(calendar_days(dim_date).select("date_id", "year", "fiscal_week"))


def weekly_totals(fact: DataFrame, dim_date: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Aggregate fact rows to (store_id, year, fiscal_week) with the given measures.

    Rows whose date is missing from the calendar drop out (inner join), as in
    every weekly report.
    """
    return (fact.join(fiscal_weeks(dim_date), "date_id")
            .groupBy("store_id", "year", "fiscal_week")
            .agg(*[m.alias(name) for name, m in measures.items()]))


def store_names(dim_store: DataFrame) -> DataFrame:
    return dim_store.select("store_id", "store_name", "region")
