"""Promotions of competing products that ran in one store at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days per time bucket in which runs are compared.
BUCKET_DAYS = 28


def promotion_runs(tx: DataFrame, dim_date: DataFrame, max_gap: int = 7) -> DataFrame:
    """``store_id, product_id, first_day, last_day``: runs of promotion days at most ``max_gap`` days apart.

    A store and product have at most one promotion day per calendar day, so
    their set of days stays small however many lines they sell.
    """
    days = F.broadcast(dim_date.select("date_id", "full_date").distinct())
    sold = (tx.where("is_promotion").join(days, "date_id").groupBy("store_id", "product_id")
            .agg(F.sort_array(F.collect_set("full_date")).alias("days")))
    opens = F.filter("days", lambda d, i: (i == 0) | (F.datediff(d, F.get("days", i - 1)) > max_gap))
    closes = F.filter("days", lambda d, i: (i == F.size("days") - 1) | (F.datediff(F.get("days", i + 1), d) > max_gap))
    return (sold.select("store_id", "product_id",
                        F.explode(F.arrays_zip(opens.alias("first_day"), closes.alias("last_day"))).alias("run"))
            .select("store_id", "product_id", "run.first_day", "run.last_day"))


def overlapping(runs: DataFrame, by: list[str], item: str, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Pairs of runs of different ``item`` that share a day and the ``by`` columns, each pair once.

    ``runs`` has the columns ``first_day`` and ``last_day``.  A run is placed in
    every time bucket that it touches, and only runs in one bucket are compared; a pair
    that meets in several buckets is kept in the one where its overlap starts.
    Returns ``by``, ``<item>_a`` and ``<item>_b`` (the smaller first), ``overlap_from`` and ``overlap_to``.
    """
    def bucket(day):
        return F.floor(F.unix_date(day) / bucket_days)

    placed = runs.withColumn("bucket", F.explode(F.sequence(bucket(F.col("first_day")), bucket(F.col("last_day")))))
    a = placed.select(*by, "bucket", F.col(item).alias("a"), F.col("first_day").alias("a_first"),
                      F.col("last_day").alias("a_last"))
    b = placed.select(*by, "bucket", F.col(item).alias("b"), F.col("first_day").alias("b_first"),
                      F.col("last_day").alias("b_last"))
    start, end = F.greatest("a_first", "b_first"), F.least("a_last", "b_last")
    return (a.join(b, [*by, "bucket"]).where((F.col("a") < F.col("b")) & (start <= end) & (bucket(start) == F.col("bucket")))
            .select(*by, F.col("a").alias(f"{item}_a"), F.col("b").alias(f"{item}_b"), start.alias("overlap_from"),
                    end.alias("overlap_to")))


def promotion_overlap(tx: DataFrame, dim_date: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                      max_gap: int = 7) -> DataFrame:
    """Overlapping promotion runs of different products of one subcategory in one store."""
    runs = (promotion_runs(tx, dim_date, max_gap)
            .join(dim_store.select("store_id"), "store_id", "left_semi")
            .join(dim_product.where("subcategory is not null").select("product_id", "subcategory"), "product_id"))
    return overlapping(runs, ["store_id", "subcategory"], "product_id").select(
        "store_id", F.col("product_id_a").alias("product_a"), F.col("product_id_b").alias("product_b"),
        "overlap_from", "overlap_to")
