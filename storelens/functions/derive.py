"""Derived columns and planning tables computed from the star schema."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.numeric import from_cents, line_cents

# Demand factors by calendar month (1-12; months not listed are 1) and by day
# number (Monday = 1; Saturday and Sunday busier, other days 1).
MONTH_FACTORS = {1: "1.1", 6: "0.9", 7: "0.9", 8: "0.9", 11: "1.1", 12: "1.4"}
DAY_FACTORS = {6: "1.3", 7: "1.3"}
WEEKEND_HOURS_FACTOR = "1.3"
SQFT_PER_HOUR = 500
SQFT_PER_LINE = 50


def line_values(tx: DataFrame) -> DataFrame:
    """Add the stored line value, the text transaction code and the transaction type.

    The code is ``T`` plus the id zero-padded to at least 8 digits; longer ids
    are never truncated.
    """
    tid = F.col("transaction_id")
    return tx.select(
        "*",
        from_cents(line_cents()).cast("decimal(18,2)").alias("net_sales_value"),
        F.when(tid.isNotNull(), F.format_string("T%08d", tid)).alias("transaction_code"),
        F.lit("SALE").alias("transaction_type"))


def product_bands(dim_product: DataFrame, edges: tuple[float, float] = (2, 5)) -> DataFrame:
    """Band products by list price and give each a round-robin subcategory code.

    Products are numbered within their category by id; the code cycles
    ``<category>_sub1`` to ``_sub3``.  The window partitions by category over
    the product dimension only.
    """
    low, mid = (F.lit(Decimal(str(e))) for e in edges)
    price = F.col("unit_price")
    band = F.when(price < low, "Low").when(price < mid, "Mid").when(price.isNotNull(), "High")
    number = F.row_number().over(Window.partitionBy("category").orderBy("product_id"))
    sub = F.when(F.col("category").isNotNull(),
                 F.concat(F.col("category"), F.lit("_sub"), (((number - 1) % 3) + 1).cast("string")))
    return dim_product.select("product_id", "category", "unit_price",
                              band.alias("margin_band"), sub.alias("sub_code"))


def labour_costing(labour: DataFrame) -> DataFrame:
    """Recompute cost from hours and rate, and headcount from whole eight-hour shifts; other columns stay."""
    hours = F.col("hours_worked")
    cost = F.round(hours * F.col("hourly_rate"), 2).cast("decimal(12,2)")
    heads = F.when(hours.isNotNull(), F.greatest(F.lit(1), F.floor(hours / 8).cast("int")))
    return labour.withColumns({"total_labour_cost": cost, "headcount": heads.cast("int")})


def shrinkage_units(shrink: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units lost per incident: max(1, floor(value / max(unit cost, 0.10)))."""
    costs = dim_product.select("product_id", "unit_cost")
    value, cost = F.col("shrinkage_value"), F.col("unit_cost")
    per_unit = F.greatest(cost, F.lit(Decimal("0.10")))
    units = F.when(value.isNotNull() & cost.isNotNull(),
                   F.greatest(F.lit(1).cast("bigint"), F.floor(value / per_unit).cast("bigint")))
    return (shrink.select("shrinkage_id", "product_id", "shrinkage_value")
            .join(costs, "product_id", "left")
            .select("shrinkage_id", "product_id", "shrinkage_value", "unit_cost",
                    units.alias("shrinkage_units")))


def _factor(key, table: dict[int, str]):
    expr = None
    for k, v in table.items():
        expr = (F.when(key == k, F.lit(Decimal(v))) if expr is None
                else expr.when(key == k, F.lit(Decimal(v))))
    return expr.otherwise(F.lit(Decimal("1.0")))


def _every_store_every_day(days: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Each store paired with each calendar day.

    The plan itself is stores x days.  The calendar side has one row per day,
    a size fixed by the trading span, so it is broadcast and the stores are
    never shuffled.
    """
    return dim_store.select("store_id", "store_size_sqft").crossJoin(F.broadcast(days))


def staffing_plan(dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Planned labour hours per store and day: floor area / 500, x 1.3 at weekends, to 0.1 h."""
    days = dim_date.select("date_id", "is_weekend").distinct()
    base = F.col("store_size_sqft").cast("decimal(10,0)") / F.lit(SQFT_PER_HOUR).cast("decimal(10,0)")
    hours = F.when(F.col("is_weekend"), base * F.lit(Decimal(WEEKEND_HOURS_FACTOR))).otherwise(base)
    return _every_store_every_day(days, dim_store).select(
        "date_id", "store_id", F.round(hours, 1).cast("decimal(10,1)").alias("planned_hours"))


def demand_plan(dim_date: DataFrame, dim_store: DataFrame,
                month_factors: dict[int, str] = MONTH_FACTORS,
                day_factors: dict[int, str] = DAY_FACTORS) -> DataFrame:
    """Expected till lines per store and day from floor area, month and day-of-week factors."""
    days = dim_date.select("date_id", "month_number", "day_number").distinct()
    base = F.floor(F.col("store_size_sqft").cast("decimal(10,0)")
                   / F.lit(SQFT_PER_LINE).cast("decimal(10,0)"))
    expected = F.floor(base * _factor(F.col("month_number"), month_factors)
                       * _factor(F.col("day_number"), day_factors))
    return _every_store_every_day(days, dim_store).select(
        "date_id", "store_id", expected.cast("bigint").alias("expected_lines"))
