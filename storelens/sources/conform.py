"""Converting the legacy (bronze) feeds to the canonical star-schema layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PENDING = "PENDING"


def date_key(day: Column) -> Column:
    """A date as the integer yyyyMMdd key (NULL stays NULL)."""
    return F.date_format(day, "yyyyMMdd").cast("int")


def transaction_number(text: Column) -> Column:
    """A feed id such as ``T00010000001`` as an integer.

    Surrounding spaces and one leading ``T`` or ``t`` are dropped; anything
    but digits left over makes the id unreadable (NULL).
    """
    digits = F.regexp_extract(F.trim(text), r"^[Tt]?([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def conform_pos_feed(pos: DataFrame) -> DataFrame:
    """Legacy till lines in the canonical transaction layout; nothing is filtered."""
    return pos.select(
        transaction_number(F.col("transaction_id")).alias("transaction_id"),
        date_key(F.col("transaction_date")).alias("date_id"),
        F.col("store_id").cast("bigint").alias("store_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        "quantity", "unit_price", "transaction_hour",
        F.lit(None).cast("boolean").alias("is_promotion"))


def conform_shift_log(shift: DataFrame) -> DataFrame:
    """The legacy labour feed in the canonical store-day layout; the feed's week is dropped."""
    return shift.select(
        F.lit(None).cast("bigint").alias("labour_id"),
        date_key(F.col("shift_date")).alias("date_id"),
        F.col("store_id").cast("bigint").alias("store_id"),
        F.col("contracted_hours").alias("hours_scheduled"),
        F.col("actual_hours").alias("hours_worked"),
        "hourly_rate", "total_labour_cost",
        F.lit(None).cast("int").alias("headcount"))


def conform_loss_log(loss: DataFrame) -> DataFrame:
    """The legacy stock-loss feed as incidents; product, units and detector are unknown."""
    return loss.select(
        F.lit(None).cast("bigint").alias("shrinkage_id"),
        date_key(F.col("shrinkage_date")).alias("date_id"),
        F.col("store_id").cast("bigint").alias("store_id"),
        F.lit(None).cast("bigint").alias("product_id"),
        "shrinkage_value",
        F.lit(None).cast("int").alias("shrinkage_units"),
        "cause_code",
        F.lit(None).cast("string").alias("detected_by"))


def ingest_defaults(pos: DataFrame, loaded_at=None) -> DataFrame:
    """Fill a missing load time with ``loaded_at`` (now by default) and a missing flag with PENDING.

    Columns absent from the input are added with those values.
    """
    stamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    out = pos
    if "load_timestamp" in out.columns:
        out = out.withColumn("load_timestamp", F.coalesce(F.col("load_timestamp"), stamp))
    else:
        out = out.withColumn("load_timestamp", stamp)
    if "data_quality_flag" in out.columns:
        out = out.withColumn("data_quality_flag", F.coalesce(F.col("data_quality_flag"), F.lit(PENDING)))
    else:
        out = out.withColumn("data_quality_flag", F.lit(PENDING))
    return out


def _flag(col: str) -> Column:
    """A 0/1 integer flag as a boolean (NULL stays NULL)."""
    return (F.col(col) == 1).alias(col)


def conform_bronze_dim_date(dim_date: DataFrame) -> DataFrame:
    """The bronze calendar (Monday = 0, 0/1 flags) in the canonical layout (Monday = 1)."""
    return dim_date.select(
        F.col("date_key").alias("date_id"), "full_date",
        F.col("day_name").alias("day_of_week"),
        (F.col("day_of_week") + 1).alias("day_number"),
        "week_number", "fiscal_week",
        F.col("month").alias("month_number"), "month_name", "quarter", "year",
        _flag("is_weekend"), _flag("is_bank_holiday"))


def conform_bronze_dim_store(dim_store: DataFrame) -> DataFrame:
    """The bronze store list in the canonical layout; the manager's e-mail is unknown there."""
    return dim_store.select(
        F.col("store_id").cast("bigint").alias("store_id"), "store_name", "region",
        F.col("format").alias("store_format"), F.col("size_sqft").alias("store_size_sqft"),
        F.lit(None).cast("string").alias("manager_email"), F.col("opening_date").alias("open_date"))


def conform_bronze_dim_product(dim_product: DataFrame) -> DataFrame:
    """The bronze product list in the canonical layout; whether a product is active is unknown."""
    return dim_product.select(
        F.col("product_id").cast("bigint").alias("product_id"), "product_name", "category", "subcategory",
        F.col("cost_price").alias("unit_cost"), "unit_price", F.lit(None).cast("boolean").alias("is_active"))


def bronze_dim_date(dim_date: DataFrame) -> DataFrame:
    """The canonical calendar in the bronze layout: Monday = 0, 0/1 flags, weeks counted from its first day."""
    first_day = dim_date.agg(F.min("full_date")).scalar()
    return dim_date.select(
        F.col("date_id").alias("date_key"), "full_date", "year", F.col("month_number").alias("month"),
        "month_name", "quarter", (F.col("day_number") - 1).alias("day_of_week"),
        F.col("day_of_week").alias("day_name"), "week_number",
        (F.floor(F.datediff("full_date", first_day) / 7) + 1).cast("int").alias("fiscal_week"),
        F.col("year").alias("fiscal_year"), F.col("is_weekend").cast("int").alias("is_weekend"),
        F.col("is_bank_holiday").cast("int").alias("is_bank_holiday"))


def bronze_dim_store(dim_store: DataFrame) -> DataFrame:
    """The canonical store list in the bronze layout; manager number and sales target are unknown."""
    return dim_store.select(
        F.col("store_id").cast("int").alias("store_id"), "store_name", "region",
        F.col("store_format").alias("format"), F.col("store_size_sqft").alias("size_sqft"),
        F.lit(None).cast("int").alias("manager_id"), F.col("open_date").alias("opening_date"),
        F.lit(None).cast("decimal(12,2)").alias("target_weekly_sales"))


def bronze_dim_product(dim_product: DataFrame) -> DataFrame:
    """The canonical product list in the bronze layout, with a margin band by list price."""
    price = F.col("unit_price")
    band = F.when(price < 2, "Low").when(price < 5, "Mid").when(price.isNotNull(), "High")
    return dim_product.select(
        F.col("product_id").cast("int").alias("product_id"), "product_name", "category", "subcategory",
        "unit_price", F.col("unit_cost").alias("cost_price"), band.alias("margin_band"),
        F.lit(None).cast("int").alias("supplier_id"), F.lit(None).cast("int").alias("is_own_label"))


# Which converter turns each bronze table into which canonical table.
BRONZE_TO_CANONICAL = {
    "dim_date": ("dim_date", conform_bronze_dim_date),
    "dim_store": ("dim_store", conform_bronze_dim_store),
    "dim_product": ("dim_product", conform_bronze_dim_product),
    "pos_feed": ("fact_transactions", conform_pos_feed),
    "shift_log": ("fact_labour", conform_shift_log),
    "loss_log": ("fact_shrinkage", conform_loss_log),
}


def conform_bronze(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Convert bronze tables, keyed by bronze name, to canonical tables keyed by canonical name.

    The bronze till, labour and loss tables may be keyed ``fact_transactions``,
    ``fact_labour`` and ``fact_shrinkage`` too, as the bronze layer names them.
    """
    aliases = {"fact_transactions": "pos_feed", "fact_labour": "shift_log", "fact_shrinkage": "loss_log"}
    out = {}
    for name, df in tables.items():
        canonical, convert = BRONZE_TO_CANONICAL[aliases.get(name, name)]
        out[canonical] = convert(df)
    return out
