"""Spread of prices charged, from small summaries that can be merged over any span."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.calendar import fiscal_week_of, fiscal_year_of

#: Size of a summary: at 1,000 a quantile's rank is off by about 0.3% and hardly ever by 1%.
DETAIL = 1000


def daily_price_summaries(tx: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """``category, full_date, price_count, summary``: the prices charged per product category and day.

    A summary is a KLL quantile sketch of bounded size, built in each task and
    then merged, so the day's lines are read once and never sorted.
    """
    days = F.broadcast(dim_date.select("date_id", "full_date").distinct())  # one row per calendar day
    return (tx.where("unit_price > 0").join(days, "date_id").join(dim_product.select("product_id", "category"), "product_id")
            .groupBy("category", "full_date")
            .agg(F.count(F.lit(1)).alias("price_count"),
                 F.kll_sketch_agg_double(F.col("unit_price").cast("double"), F.lit(DETAIL)).alias("summary")))


def price_quantiles(summaries: DataFrame, *span: str) -> DataFrame:
    """``price_count`` and the 10%, 50% and 90% points of prices per ``span`` columns, from daily summaries."""
    merged = summaries.groupBy(*span).agg(F.sum("price_count").alias("price_count"),
                                          F.kll_merge_agg_double("summary", DETAIL).alias("summary"))
    return merged.select(*span, "price_count", *[
        F.kll_sketch_get_quantile_double("summary", F.lit(share / 100)).alias(f"p{share}") for share in (10, 50, 90)])


def weekly_price_quantiles(summaries: DataFrame) -> DataFrame:
    """Price spread per category and Sunday-start fiscal week."""
    day = F.col("full_date")
    return price_quantiles(summaries.withColumn("year", fiscal_year_of(day)).withColumn("fiscal_week", fiscal_week_of(day)),
                           "category", "year", "fiscal_week")
