"""Cleaning the legacy feeds and joining them to one row per store and day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.numeric import cents, from_cents, line_cents
from storelens.sources.conform import date_key

#: Which column dates each feed.
FEED_DAYS = {"pos_feed": "transaction_date", "shift_log": "shift_date", "loss_log": "shrinkage_date"}


def checked_feed(feed: DataFrame, day: str, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Distinct rows of a feed with a ``reason`` to reject them: UNKNOWN DATE, UNKNOWN STORE or NULL."""
    # one row per calendar day: bounded by the trading span, so broadcast
    days = F.broadcast(dim_date.select(F.col("full_date").alias("_day")).distinct())
    stores = dim_store.select(F.col("store_id").alias("_store")).distinct()
    rows = feed.distinct()
    reason = F.when(F.col("_day").isNull(), "UNKNOWN DATE").when(F.col("_store").isNull(), "UNKNOWN STORE")
    return (rows.join(days, F.col(day) == F.col("_day"), "left")
            .join(stores, F.col("store_id") == F.col("_store"), "left")
            .select(*feed.columns, reason.alias("reason")))


def store_days(pos: DataFrame, shifts: DataFrame, losses: DataFrame) -> DataFrame:
    """Sales, labour and stock loss per store and day, from cleaned feeds.

    Voided till lines do not count.  Of several versions of a store-day's
    labour the largest cost and the largest hours count.  A measure without
    any amount is NULL.  The three feeds are summed in one grouping.
    """
    kept = pos.where(F.coalesce(F.upper(F.trim("transaction_type")), F.lit("")) != "VOID")
    measures = {"sales": (kept, "pos_feed", line_cents()),
                "cost": (shifts, "shift_log", F.col("total_labour_cost")),
                "hours": (shifts, "shift_log", F.col("actual_hours")),
                "loss": (losses, "loss_log", cents(F.col("shrinkage_value")))}
    parts = [rows.select(F.col("store_id").cast("bigint").alias("store_id"),
                         date_key(F.col(FEED_DAYS[feed])).alias("date_id"), value.alias(name))
             for name, (rows, feed, value) in measures.items()]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.groupBy("store_id", "date_id").agg(
        from_cents(F.sum("sales")).alias("net_sales"), F.max("cost").alias("labour_cost"),
        F.max("hours").alias("hours_worked"), from_cents(F.sum("loss")).alias("shrinkage_gbp"))
