"""Calendar building and fiscal-week numbering.

Fiscal weeks run Sunday to Saturday.  A fiscal year Y starts on the first
Sunday of January of Y; days of early January before that Sunday belong to
the last week of Y - 1.  Everything is a closed-form column expression, so no
running counter, window or ordering is needed and any partitioning works.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A Sunday: whole weeks counted from it change exactly on Sundays.
_SUNDAY_ORIGIN = dt.date(1970, 1, 4)


def _date(value) -> Column:
    return F.lit(value).cast("date") if not isinstance(value, Column) else value


def first_sunday_of_january(year: Column) -> Column:
    """The first Sunday of January of ``year``."""
    return F.next_day(F.make_date(year - 1, F.lit(12), F.lit(31)), "Sun")


def fiscal_anchor(day: Column) -> Column:
    """The latest first-Sunday-of-January on or before ``day``."""
    this_year = first_sunday_of_january(F.year(day))
    last_year = first_sunday_of_january(F.year(day) - 1)
    return F.when(day >= this_year, this_year).otherwise(last_year)


def sundays_between(start: Column, end: Column) -> Column:
    """Number of Sundays in the half-open interval (start, end]."""
    origin = F.lit(_SUNDAY_ORIGIN)
    return (F.floor(F.datediff(end, origin) / 7) - F.floor(F.datediff(start, origin) / 7)).cast("int")


def week_start(day: Column) -> Column:
    """The Sunday that starts a day's week."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def fiscal_year_of(day: Column) -> Column:
    return F.year(fiscal_anchor(day))


def fiscal_week_of(day: Column) -> Column:
    return (F.lit(1) + sundays_between(fiscal_anchor(day), day)).cast("int")


def with_fiscal_week(df: DataFrame, date_col: str = "full_date",
                     week_col: str = "fiscal_week", year_col: str = "fiscal_year") -> DataFrame:
    """Add Sunday-start fiscal week and fiscal year columns derived from a date column."""
    day = F.col(date_col)
    return df.withColumn(year_col, fiscal_year_of(day)).withColumn(week_col, fiscal_week_of(day))


def calendar_days(dim_date: DataFrame) -> DataFrame:
    """Distinct calendar days with their fiscal year and week, keyed by ``date_id``.

    Repeated calendar rows are copies of one day, so one row per day is kept.
    The result has one row per day of the calendar, which bounds its size.
    """
    days = dim_date.select("date_id", "full_date").distinct()
    day = F.col("full_date")
    return days.select(
        "date_id", "full_date",
        fiscal_year_of(day).alias("year"),
        fiscal_week_of(day).alias("fiscal_week"),
    )


def _calendar_columns(days: DataFrame, is_holiday) -> DataFrame:
    """Canonical calendar columns for a frame with one ``full_date`` per row."""
    day = F.col("full_date")
    return days.select(
        F.date_format(day, "yyyyMMdd").cast("int").alias("date_id"),
        day,
        F.date_format(day, "EEEE").alias("day_of_week"),
        (((F.dayofweek(day) + 5) % 7) + 1).alias("day_number"),
        F.weekofyear(day).alias("week_number"),
        fiscal_week_of(day).alias("fiscal_week"),
        F.month(day).alias("month_number"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
        F.dayofweek(day).isin(1, 7).alias("is_weekend"),
        is_holiday.alias("is_bank_holiday"),
        fiscal_year_of(day).alias("fiscal_year"),
    )


def calendar_dimension(spark: SparkSession, start, end,
                       holidays: Iterable = ()) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, in the canonical layout.

    Day names and month names are written out in full, days are numbered from
    Monday = 1, ``week_number`` is the ISO week and ``fiscal_week`` and
    ``fiscal_year`` follow the Sunday-start fiscal calendar.
    """
    holiday_list = [F.lit(h).cast("date") for h in holidays]
    days = spark.range(1).select(
        F.explode(F.sequence(_date(start), _date(end))).alias("full_date"))
    is_holiday = F.col("full_date").isin(*holiday_list) if holiday_list else F.lit(False)
    return _calendar_columns(days, is_holiday)


def calendar_rebuild(dim_date: DataFrame) -> DataFrame:
    """A clean calendar over the span of an existing one.

    Every day from the first to the last ``full_date`` appears once (missing
    days filled, copies dropped) with all columns re-derived; a day is a bank
    holiday when any of its rows in the old calendar says so.
    """
    span = dim_date.agg(F.min("full_date").alias("a"), F.max("full_date").alias("b"))
    days = span.select(F.explode(F.sequence("a", "b")).alias("full_date"))
    flagged = (dim_date.filter(F.col("is_bank_holiday")).select("full_date").distinct()
               .withColumn("_holiday", F.lit(True)))
    return _calendar_columns(days.join(flagged, "full_date", "left"),
                             F.coalesce(F.col("_holiday"), F.lit(False)))


def fiscal_week_reset(dim_date: DataFrame, as_written: bool = False) -> DataFrame:
    """Re-derive each day's fiscal week and fiscal year, ignoring stored values.

    By default early-January days before the first Sunday belong to the
    previous fiscal year.  ``as_written=True`` reproduces the legacy counter:
    the count starts at the calendar's first day, restarts on each January's
    first Sunday, and the fiscal year is simply the calendar year.
    """
    days = dim_date.select("date_id", "full_date").distinct()
    day = F.col("full_date")
    if not as_written:
        return days.select("date_id", "full_date",
                           fiscal_week_of(day).alias("fiscal_week"),
                           fiscal_year_of(day).alias("fiscal_year"))
    # The calendar's first day enters as a scalar subquery.
    first_day = dim_date.agg(F.min("full_date")).scalar()
    anchor = F.greatest(first_day, fiscal_anchor(day))
    return days.select(
        "date_id", "full_date",
        (F.lit(1) + sundays_between(anchor, day)).cast("int").alias("fiscal_week"),
        F.year(day).alias("fiscal_year"),
    )


def fiscal_week_elapsed(dim_date: DataFrame, start="2023-01-01") -> DataFrame:
    """Legacy week numbers: whole weeks since ``start`` plus one, never reset."""
    days = dim_date.select("date_id", "full_date").distinct()
    day = F.col("full_date")
    return days.select(
        "date_id", "full_date",
        (F.floor(F.datediff(day, _date(start)) / 7) + 1).cast("int").alias("fiscal_week"),
        F.year(day).alias("fiscal_year"),
    )


def holiday_flag(dim_date: DataFrame, dates: Iterable = (), december_from: int | None = None) -> DataFrame:
    """Replace the bank-holiday flag from a date list and an optional December cut-off day."""
    days = dim_date.select("date_id", "full_date").distinct()
    day = F.col("full_date")
    listed = [F.lit(d).cast("date") for d in dates]
    flag = day.isin(*listed) if listed else F.lit(False)
    if december_from is not None:
        flag = flag | ((F.month(day) == 12) & (F.dayofmonth(day) >= int(december_from)))
    return days.select("date_id", "full_date", F.coalesce(flag, F.lit(False)).alias("is_bank_holiday"))


def trading_days(dim_date: DataFrame) -> DataFrame:
    """Distinct days that are neither weekend days nor bank holidays (NULL flags drop)."""
    return dim_date.distinct().filter((F.col("is_weekend") == F.lit(False))
                                      & (F.col("is_bank_holiday") == F.lit(False)))


def week_anchors(dim_date: DataFrame) -> DataFrame:
    """First day of each stored (year, fiscal_week) pair, where weekly incidents are dated."""
    return (dim_date.groupBy("year", "fiscal_week")
            .agg(F.min(F.struct("date_id", "full_date")).alias("_first"))
            .select("year", "fiscal_week", F.col("_first.date_id").alias("date_id"),
                    F.col("_first.full_date").alias("full_date")))
