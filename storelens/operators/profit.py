"""Monthly profit per store, from sales, cost of goods, labour and stock loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.numeric import cents, from_cents, line_cents
from storelens.operators.dedupe import dedupe_transactions, labour_day_upsert

_MEASURES = ("net_sales", "goods_cost", "uncosted_sales", "labour_cost", "stock_loss")


def store_month_profit(tx: DataFrame, labour: DataFrame, shrink: DataFrame, dim_date: DataFrame, dim_store: DataFrame,
                       dim_product: DataFrame) -> DataFrame:
    """One profit statement per store and calendar month that has any rows.

    Repeated deliveries of a till line count once, and of a store-day's labour
    rows the latest submission.  ``uncosted_sales`` is the part of sales whose cost of goods
    is unknown and therefore missing from ``goods_cost``.  The three facts are
    stacked and summed in one aggregate, before they meet the store list.
    """
    sold = dedupe_transactions(tx).join(dim_product.select("product_id", "unit_cost"), "product_id", "left")
    submitted = labour_day_upsert(labour)
    measures = {
        "net_sales": (sold, line_cents()), "goods_cost": (sold, line_cents(price="unit_cost")),
        "uncosted_sales": (sold, F.when(F.col("unit_cost").isNull(), line_cents())),
        "labour_cost": (submitted, cents(F.col("total_labour_cost"))),
        "stock_loss": (shrink, cents(F.col("shrinkage_value"))),
    }
    stacked = None
    for fact in (sold, submitted, shrink):
        part = fact.select("store_id", "date_id", *[
            (value if table is fact else F.lit(None).cast("bigint")).alias(name) for name, (table, value) in measures.items()])
        stacked = part if stacked is None else stacked.union(part)
    # one row per calendar day: bounded by the trading span, so broadcast
    months = F.broadcast(dim_date.select("date_id", "year", "month_number").distinct())
    totals = (stacked.join(months, "date_id").groupBy("store_id", "year", "month_number")
              .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _MEASURES])
              .join(dim_store.select("store_id"), "store_id", "left_semi"))
    profit = F.col("net_sales") - F.col("goods_cost") - F.col("labour_cost") - F.col("stock_loss")
    return totals.select("store_id", "year", "month_number", *[from_cents(F.col(name)).alias(name) for name in _MEASURES],
                         from_cents(profit).alias("profit"))
