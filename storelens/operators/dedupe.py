"""Collapsing repeated deliveries and splitting clean from quarantined till lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_transactions(tx: DataFrame) -> DataFrame:
    """One row per till line delivered more than once, keeping the earliest load time.

    Rows equal in every column but ``load_timestamp`` are one line (NULLs
    equal NULLs).  The partial aggregation collapses copies inside each map
    task, so a line repeated a great many times costs one row per task in the
    shuffle.  Running it again changes nothing.
    """
    keys = [c for c in tx.columns if c != "load_timestamp"]
    return tx.groupBy(*keys).agg(F.min("load_timestamp").alias("load_timestamp")).select(*tx.columns)


def labour_day_upsert(labour: DataFrame) -> DataFrame:
    """One labour row per store and day: the latest submission (largest labour_id) wins.

    Taking the maximum of a struct led by ``labour_id`` is associative, so
    merging batches in any order or grouping gives the same rows.
    """
    cols = labour.columns
    ordered = ["labour_id"] + [c for c in cols if c != "labour_id"]
    latest = labour.groupBy("store_id", "date_id").agg(F.max(F.struct(*ordered)).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_labour_days(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of labour rows into the current store-day table."""
    return labour_day_upsert(target.unionByName(batch))


QUARANTINE_RULES = ("NULL_KEY", "NULL_PRICE", "ORPHAN_DATE", "ORPHAN_STORE", "ORPHAN_PRODUCT",
                    "BAD_PRICE", "BAD_QUANTITY")


def classify_transactions(tx: DataFrame, dim_date: DataFrame, dim_store: DataFrame,
                          dim_product: DataFrame) -> DataFrame:
    """Distinct till lines with ``reason``: NULL when clean, else the first rule broken."""
    dates = dim_date.select("date_id", F.lit(True).alias("_d")).distinct()
    stores = dim_store.select("store_id", F.lit(True).alias("_s")).distinct()
    products = dim_product.select("product_id", F.lit(True).alias("_p")).distinct()
    rows = (tx.distinct().join(dates, "date_id", "left").join(stores, "store_id", "left")
            .join(products, "product_id", "left"))
    price, qty = F.col("unit_price"), F.col("quantity")
    reason = (F.when(F.col("date_id").isNull() | F.col("store_id").isNull()
                     | F.col("product_id").isNull(), "NULL_KEY")
              .when(price.isNull(), "NULL_PRICE")
              .when(F.col("_d").isNull(), "ORPHAN_DATE")
              .when(F.col("_s").isNull(), "ORPHAN_STORE")
              .when(F.col("_p").isNull(), "ORPHAN_PRODUCT")
              .when(price <= 0, "BAD_PRICE")
              .when(qty <= 0, "BAD_QUANTITY"))
    return rows.select(*tx.columns, reason.alias("reason"))


#: Key of the row that stands for unknown dates, stores and products in the gold dimensions.
UNKNOWN = -1


def with_unknown(dimension: DataFrame, key: str, **values) -> DataFrame:
    """The dimension, each key once, and a row with the key ``UNKNOWN`` whose other columns are ``values`` or null."""
    row = dimension.sparkSession.range(1).select(*[
        F.lit(UNKNOWN if f.name == key else values.get(f.name)).cast(f.dataType).alias(f.name) for f in dimension.schema])
    return dimension.where(F.col(key).isNotNull() & (F.col(key) != UNKNOWN)).dropDuplicates([key]).unionByName(row)


def with_known_keys(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """``fact`` with every key that its dimension does not hold, null included, replaced by ``UNKNOWN``.

    ``dimensions`` maps key columns to dimensions with each key once, so no row is lost or doubled.
    """
    for key, dimension in dimensions.items():
        known = dimension.select(F.col(key).alias("_known"))
        fact = fact.join(known, F.col(key) == F.col("_known"), "left").withColumn(
            key, F.coalesce("_known", F.lit(UNKNOWN)).cast(fact.schema[key].dataType)).drop("_known")
    return fact
