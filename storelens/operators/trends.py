"""Store sales over rolling calendar spans, and long-term trends that single weeks can't bend."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.calendar import fiscal_week_of, fiscal_year_of, week_start
from storelens.numeric import from_cents, line_cents


def rolling_sales(tx: DataFrame, dim_date: DataFrame, dim_store: DataFrame, days: int = 28) -> DataFrame:
    """Each store's sales over the last ``days`` calendar days, for every day since its first line.

    The span goes by dates, not by rows, so days without sales and days missing
    in the calendar take up their place.  Lines are summed per store and day
    before anything is spread over the calendar.
    """
    calendar = F.broadcast(dim_date.select("date_id", "full_date").distinct())  # one row per calendar day
    sold = (tx.join(calendar, "date_id").groupBy("store_id", "full_date")
            .agg(F.sum(line_cents()).alias("cents"), F.lit(1).alias("sold"))
            .join(dim_store.select("store_id"), "store_id", "left_semi"))
    store = Window.partitionBy("store_id").orderBy("full_date")
    until = F.coalesce(F.lead("full_date").over(store), F.date_add(dim_date.agg(F.max("full_date")).scalar(), 1))
    known = dim_date.agg(F.collect_set("full_date")).scalar()
    # every sale day is followed by the days up to the next one, which have no sales
    filled = (sold.withColumn("until", until)
              .withColumn("day", F.explode(F.sequence("full_date", F.date_sub("until", 1))))
              .where((F.col("day") == F.col("full_date")) | F.array_contains(known, F.col("day"))))
    on_day = F.col("day") == F.col("full_date")
    span = Window.partitionBy("store_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return filled.select(
        "store_id", F.col("day").alias("full_date"),
        from_cents(F.coalesce(F.sum(F.when(on_day, F.col("cents"))).over(span), F.lit(0))).alias(f"sales_{days}_days"),
        F.count(F.when(on_day, F.col("sold"))).over(span).alias("sale_days"))


def full_week_sales(tx: DataFrame, dim_date: DataFrame) -> DataFrame:
    """``store_id, week, pence`` for weeks (by their Sunday) with all seven days in the calendar, where sales have a value."""
    days = dim_date.select("date_id", "full_date", week_start(F.col("full_date")).alias("week")).distinct()
    full = days.groupBy("week").agg(F.count_distinct("full_date").alias("days")).where("days = 7").select("week")
    return (tx.join(F.broadcast(days.join(full, "week").select("date_id", "week")), "date_id")
            .groupBy("store_id", "week").agg(F.sum(line_cents()).alias("pence")).where("pence is not null"))


def like_for_like_sales(tx: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Weekly sales per region against the week a year before, over stores that traded in both.

    A week is compared with the one 52 weeks earlier, and a store must have been open
    by then, so openings and closures do not look like growth.  Region spellings are merged.
    """
    weekly = full_week_sales(tx, dim_date)
    earlier = weekly.select("store_id", F.date_add("week", 7 * 52).alias("week"), F.col("pence").alias("before"))
    stores = dim_store.select("store_id", "open_date", F.upper(F.trim("region")).alias("region"))
    week = F.col("week")
    totals = (weekly.join(earlier, ["store_id", "week"]).join(stores, "store_id")
              .where("open_date is null or open_date <= date_sub(week, 364)")
              .groupBy("region", fiscal_year_of(week).alias("year"), fiscal_week_of(week).alias("fiscal_week"))
              .agg(F.count(F.lit(1)).alias("stores"), F.sum("pence").alias("now"), F.sum("before").alias("before")))
    growth = F.try_divide((F.col("now") - F.col("before")) * 100.0, F.col("before"))
    return totals.select("region", "year", "fiscal_week", "stores", from_cents(F.col("now")).alias("sales"),
                         from_cents(F.col("before")).alias("sales_year_before"), growth.alias("growth_pct"))


def _median_slope(weeks: pa.Table) -> pa.Table:
    """One store's typical weekly sales, and the median change per week over all pairs of its weeks."""
    week = weeks.column("week").cast(pa.int32()).to_numpy() // 7
    pence = weeks.column("pence").to_numpy()
    earlier, later = np.triu_indices(len(week), 1)
    slopes = (pence[later] - pence[earlier]) / (week[later] - week[earlier])
    return pa.table({"store_id": weeks.column("store_id")[:1], "weeks": [len(week)],
                     "typical_sales": [float(np.median(pence)) / 100], "weekly_trend": [float(np.median(slopes)) / 100]})


def store_trends(tx: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Each store's median weekly sales and its trend in pounds per week, from full weeks with sales.

    The trend is the median slope between any two weeks, so it stays put while
    fewer than a quarter of the weeks are freaks.  One store's weeks are
    handled together: one row per calendar week, however many lines it sells.
    """
    weekly = full_week_sales(tx, dim_date).join(dim_store.select("store_id"), "store_id", "left_semi")
    many = F.count(F.lit(1)).over(Window.partitionBy("store_id"))
    return (weekly.withColumn("many", many).where("many > 1").select("store_id", "week", "pence").groupBy("store_id")
            .applyInArrow(_median_slope, "store_id bigint, weeks bigint, typical_sales double, weekly_trend double"))
