"""Likely stock-outs, read from how often a store normally sells each product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def availability_gaps(tx: DataFrame, dim_date: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                      min_sale_days: int = 10, factor: int = 5) -> DataFrame:
    """Stretches without a sale at least ``factor`` times a product's usual interval in its store.

    The usual interval is the mean distance of the sale days of a store and
    product, of which there must be at least ``min_sale_days`` (two or more).
    The last stretch runs to the calendar's end.  Sale days are gathered as a
    set per store and product, never longer than the calendar.
    """
    if min_sale_days < 2:
        raise ValueError("min_sale_days must be at least 2")
    days = F.broadcast(dim_date.select("date_id", "full_date").distinct())  # one row per calendar day
    active = dim_product.where("is_active").select("product_id")
    end = dim_date.agg(F.max("full_date")).scalar()
    sold = (tx.where(F.col("quantity") > 0).join(days, "date_id").join(active, "product_id", "left_semi")
            .groupBy("store_id", "product_id").agg(F.sort_array(F.collect_set("full_date")).alias("days"))
            .where(F.size("days") >= min_sale_days)
            .join(dim_store.select("store_id"), "store_id", "left_semi"))
    intervals = F.size("days") - 1
    span = F.datediff(F.element_at("days", -1), F.element_at("days", 1))
    gap = F.datediff(F.coalesce("back_on_sale", end), F.col("last_sold"))
    return (sold.select("store_id", "product_id", "days", intervals.alias("intervals"), span.alias("span"),
                        F.posexplode("days").alias("i", "last_sold"))
            .withColumn("back_on_sale", F.get("days", F.col("i") + 1)).withColumn("gap_days", gap)
            .where(F.col("gap_days").cast("long") * F.col("intervals") >= F.lit(factor) * F.col("span"))
            .select("store_id", "product_id", "last_sold", "back_on_sale", "gap_days",
                    (F.col("span") / F.col("intervals")).alias("usual_interval")))
