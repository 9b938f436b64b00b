"""Weekly sales forecasts from each store's recent level and the chain's season."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.calendar import fiscal_week_of, fiscal_year_of, week_start
from storelens.numeric import sum_line_values

#: Recent weeks whose median is a store's level.
LEVEL_WEEKS = 13
#: Weeks from one season to the same season a year later.
YEAR = 52


def full_weeks(dim_date: DataFrame, count: int) -> list[dt.date]:
    """Start dates of the last ``count`` weeks of which the calendar has all seven days, in order."""
    weeks = (dim_date.where("full_date is not null").groupBy(week_start(F.col("full_date")).alias("week"))
             .agg(F.count_distinct("full_date").alias("days")).where("days = 7"))
    return sorted(row.week for row in weeks.orderBy(F.desc("week")).limit(count).collect())


def weekly_sales(tx: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """``store_id, week, sales`` (week by its Sunday) where a store's lines of a week have a value."""
    days = F.broadcast(dim_date.select("date_id", week_start(F.col("full_date")).alias("week")).distinct())
    return (tx.join(days, "date_id").groupBy("store_id", "week").agg(sum_line_values().alias("sales"))
            .where("sales is not null").join(dim_store.select("store_id"), "store_id", "left_semi"))


def _levels(weekly: DataFrame, before: dt.date) -> DataFrame:
    """``store_id, level``: each store's median sales over the ``LEVEL_WEEKS`` before a date."""
    recent = F.col("week").between(before - dt.timedelta(weeks=LEVEL_WEEKS), before - dt.timedelta(days=1))
    return weekly.where(recent).groupBy("store_id").agg(F.median("sales").alias("level"))


def forecast(weekly: DataFrame, weeks: list[dt.date]) -> DataFrame:
    """``store_id, week, forecast_sales`` for each of ``weeks``, learned from earlier weeks only.

    A store's level is its median weekly sales over the ``LEVEL_WEEKS`` before
    the first forecast week, or over its whole history if it sold nothing then.
    The season compares the same week of the two years before with each store's
    level at that time, and takes the median over stores; without such years it
    is 1.  Medians keep single bulk sales out of both.
    """
    first = min(weeks)
    known = weekly.where(F.col("week") < F.lit(first)).select(
        "store_id", "week", F.col("sales").cast("double").alias("sales"))
    ever = known.groupBy("store_id").agg(F.median("sales").alias("ever"))
    levels = ever.join(_levels(known, first), "store_id", "left").select(
        "store_id", F.coalesce("level", "ever").alias("level"))
    ratios = None
    for years in (1, 2):
        back = dt.timedelta(weeks=YEAR * years)
        year = (known.where(F.col("week").isin([w - back for w in weeks]))
                .join(_levels(known, first - back), "store_id")
                .select(F.date_add("week", back.days).alias("week"), F.try_divide("sales", "level").alias("ratio")))
        ratios = year if ratios is None else ratios.union(year)
    seasons = ratios.groupBy("week").agg(F.percentile_approx("ratio", 0.5).alias("season"))
    ahead = weekly.sparkSession.createDataFrame([(w,) for w in weeks], "week date").join(seasons, "week", "left")
    # one row per forecast week, so every store meets a handful of rows
    return levels.crossJoin(F.broadcast(ahead)).select(
        "store_id", "week", (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast_sales"))


def with_fiscal_week(forecasts: DataFrame, *columns: str | Column) -> DataFrame:
    """``store_id``, fiscal year and week in place of the week's start date, and ``columns``."""
    week = F.col("week")
    return forecasts.select("store_id", fiscal_year_of(week).alias("year"),
                            fiscal_week_of(week).alias("fiscal_week"), *columns)
