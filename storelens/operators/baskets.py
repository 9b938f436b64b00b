"""Shopping baskets from whole receipts: basket size, category mix and products bought together.

A basket is what shares store, day and receipt number, because tills use
numbers again on other days and in other stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.sales import fiscal_weeks

BASKET = ("store_id", "date_id", "receipt_id")

#: About so many receipt lines go to one task, which keeps its memory the same however many there are in all.
TASK_LINES = 250_000


def whole_baskets(receipts: DataFrame) -> DataFrame:
    """``receipts`` dealt out by basket to as many partitions as their number of lines asks for.

    Counting the lines of stored tables reads file footers only.
    """
    return receipts.repartition(receipts.count() // TASK_LINES + 1, *BASKET)


def store_basket_mix(receipts: DataFrame, dim_date: DataFrame, dim_store: DataFrame,
                     dim_product: DataFrame) -> DataFrame:
    """Basket size and category mix per store and fiscal week; lines sent twice count once.

    Receipts are shuffled once, by basket: removing copies and counting each
    basket's lines and categories then happen where its lines are.
    """
    lines = whole_baskets(receipts).distinct()
    categories = dim_product.select("product_id", "category")
    per_basket = (lines.join(fiscal_weeks(dim_date), "date_id").join(categories, "product_id", "left")
                  .groupBy(*BASKET, "year", "fiscal_week", "category").agg(F.count(F.lit(1)).alias("n")))
    # each basket counts once for its store-week, on the first of its categories
    first = F.row_number().over(Window.partitionBy(*BASKET).orderBy("category")) == 1
    week = ["store_id", "year", "fiscal_week"]
    weekly = (per_basket.withColumn("first", first).groupBy(*week, "category")
              .agg(F.sum("n").alias("category_lines"), F.count(F.lit(1)).alias("category_baskets"),
                   F.count_if("first").alias("firsts"))
              .join(dim_store.select("store_id"), "store_id"))
    whole = Window.partitionBy(*week)
    baskets, all_lines = F.sum("firsts").over(whole), F.sum("category_lines").over(whole)
    return weekly.select(
        *week, "category", baskets.alias("baskets"), (all_lines / baskets).alias("lines_per_basket"),
        "category_lines", "category_baskets", (F.col("category_lines") / all_lines).alias("line_share"))


def product_affinity(receipts: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Products that at least ``min_baskets`` baskets hold together, with support, confidence and lift.

    Each basket is reduced to its distinct products, which the product range
    bounds, and its pairs are counted before they are shuffled.  Each product
    also pairs with itself, which counts the baskets that hold it.
    """
    baskets = (receipts.where(F.col("quantity") > 0).dropna(subset=[*BASKET, "product_id"])
               .groupBy(*BASKET).agg(F.sort_array(F.collect_set("product_id")).alias("products")))
    total = baskets.agg(F.count(F.lit(1))).scalar()
    pairs = (baskets.select("products", F.posexplode("products").alias("i", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("i") + 1, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_together")))
    alone = F.max(F.when(F.col("product_a") == F.col("product_b"), F.col("baskets_together")))
    together, a, b = F.col("baskets_together"), F.col("baskets_a"), F.col("baskets_b")
    return (pairs.withColumn("baskets_a", alone.over(Window.partitionBy("product_a")))
            .withColumn("baskets_b", alone.over(Window.partitionBy("product_b")))
            .where((F.col("product_a") < F.col("product_b")) & (together >= min_baskets))
            .select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b",
                    (together / total).alias("support"), (together / a).alias("confidence_a_to_b"),
                    (together / b).alias("confidence_b_to_a"),
                    (together.cast("double") * total / (a.cast("double") * b)).alias("lift")))
