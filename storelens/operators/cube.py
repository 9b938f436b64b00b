"""Quarterly sales at every level of detail in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.numeric import from_cents, line_cents

QUARTERS = (1, 2, 3, 4)


def sales_cube(tx: DataFrame, dim_date: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales per calendar year by region and category, by either and in total, with quarters as columns.

    ``all_regions`` and ``all_categories`` tell a subtotal from the group of
    stores without a region or products without a category.  Regions are merged
    across case and surrounding spaces.  Lines are summed per store, product and
    quarter before they meet either list, and subtotals are built from the details.
    """
    quarters = F.broadcast(dim_date.select("date_id", "year", "quarter").distinct())  # one row per calendar day
    sold = (tx.join(quarters, "date_id").groupBy("store_id", "product_id", "year", "quarter")
            .agg(F.sum(line_cents()).alias("cents"))
            .join(dim_store.select("store_id", F.upper(F.trim("region")).alias("region")), "store_id")
            .join(dim_product.select("product_id", "category"), "product_id"))
    detail = (sold.groupBy("year", "region", "category").pivot("quarter", list(QUARTERS))
              .agg(F.sum("cents")).withColumnsRenamed({str(q): f"q{q}" for q in QUARTERS}))
    year, region, category = F.col("year"), F.col("region"), F.col("category")
    levels = [[year, region, category], [year, region], [year, category], [year]]
    names = [f"q{q}" for q in QUARTERS]
    totals = detail.groupingSets(levels, year, region, category).agg(
        (F.grouping("region") == 1).alias("all_regions"), (F.grouping("category") == 1).alias("all_categories"),
        *[F.sum(name).alias(name) for name in names])
    sales = sum((F.coalesce(name, F.lit(0)) for name in names[1:]), F.coalesce(names[0], F.lit(0)))
    full_year = F.when(F.coalesce(*names).isNotNull(), sales)
    return totals.select("year", "region", "category", "all_regions", "all_categories",
                         *[from_cents(F.col(name)).alias(name) for name in names], from_cents(full_year).alias("full_year"))
