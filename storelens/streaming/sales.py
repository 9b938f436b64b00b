"""Streaming till-line jobs: daily store sales, quality counts, hourly watermarked
sales and the weekly sales merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.calendar import calendar_days
from storelens.numeric import from_cents, line_cents, sum_line_values
from storelens.schemas import FACT_TRANSACTIONS
from storelens.sources.changelog import ChangeLogTable
from storelens.sources.versioned import VersionedTable
from storelens.streaming.merge import versioned_merge
from storelens.streaming.runner import file_stream, run_available


def daily_store_sales_stream(spark: SparkSession, landing: str, target_root: str,
                             checkpoint: str,
        files_per_batch: int | None = None) -> DataFrame:
    """Keep daily net sales and line counts per store current as till lines land.

    A stateful aggregation holds the running totals per store and day in the
    checkpointed state store (no watermark: a late line still counts); each
    micro-batch logs only the totals it changed.  Returns the current table.
    """
    lines = file_stream(spark, landing, FACT_TRANSACTIONS, files_per_batch).filter(
        F.col("store_id").isNotNull() & F.col("date_id").isNotNull())
    totals = lines.groupBy("store_id", "date_id").agg(
        F.sum(line_cents()).alias("cents"), F.count(F.lit(1)).alias("line_count"))
    changed = totals.select("store_id", "date_id", from_cents(F.col("cents")).alias("net_sales"),
                            "line_count")
    target = ChangeLogTable(spark, target_root, ["store_id", "date_id"], changed.schema)
    run_available(changed.writeStream.outputMode("update").foreachBatch(target.write), checkpoint,
                  "daily_store_sales")
    return target.read()


QUALITY_RULES = ("null_date", "null_store", "null_price", "orphan_date", "orphan_store",
                 "orphan_product", "bad_price", "bad_quantity", "large_line")


def quality_counts_stream(spark: SparkSession, landing: str, dim_date: DataFrame,
                          dim_store: DataFrame, dim_product: DataFrame, target_root: str,
                          checkpoint: str, max_line: int = 10000,
        files_per_batch: int | None = None) -> DataFrame:
    """Running counts of till lines breaking each quality rule.

    Lines are looked up in the fixed dimensions (stream-static left joins on
    distinct keys), and one global stateful aggregate counts every rule.
    """
    dates = dim_date.select("date_id", F.lit(True).alias("_d")).distinct()
    stores = dim_store.select("store_id", F.lit(True).alias("_s")).distinct()
    products = dim_product.select("product_id", F.lit(True).alias("_p")).distinct()
    lines = (file_stream(spark, landing, FACT_TRANSACTIONS, files_per_batch)
             .join(dates, "date_id", "left").join(stores, "store_id", "left")
             .join(products, "product_id", "left"))
    rules = {
        "null_date": F.col("date_id").isNull(),
        "null_store": F.col("store_id").isNull(),
        "null_price": F.col("unit_price").isNull(),
        "orphan_date": F.col("_d").isNull(),
        "orphan_store": F.col("_s").isNull(),
        "orphan_product": F.col("_p").isNull(),
        "bad_price": F.col("unit_price") <= 0,
        "bad_quantity": F.col("quantity") <= 0,
        "large_line": line_cents() > F.lit(max_line * 100),
    }
    counts = lines.agg(*[F.count_if(rule).alias(name) for name, rule in rules.items()])
    target = VersionedTable(spark, target_root)

    def as_rows(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        return batch.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("violations"))
            for name in QUALITY_RULES])).alias("_r")).select("_r.*")

    writer = counts.writeStream.outputMode("complete").foreachBatch(versioned_merge(target, as_rows))
    run_available(writer, checkpoint, "quality_counts")
    current = target.read()
    if current is None:
        # nothing has landed yet: every rule has zero violations
        current = spark.createDataFrame([(rule, 0) for rule in QUALITY_RULES], "rule string, violations bigint")
    return current


def sale_time(date_key: str = "date_id", hour: str = "transaction_hour"):
    """The sale's hour as a timestamp, from its yyyyMMdd date key and hour; NULL if unreadable."""
    day = F.try_to_timestamp(F.col(date_key).cast("string"), F.lit("yyyyMMdd"))
    return day + F.make_interval(hours=F.col(hour))


def untimely():
    """Lines without a readable sale time or a load time, or sold after they were loaded."""
    return F.coalesce(sale_time() > F.col("load_timestamp"), F.lit(True))


def untimely_sales(spark: SparkSession, landing: str) -> DataFrame:
    """The landed till lines that hourly sales leave out because of their times or store."""
    lines = spark.read.schema(FACT_TRANSACTIONS).parquet(landing)
    return lines.filter(untimely() | F.col("store_id").isNull())


def hourly_sales_watermarked(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                             lateness: str = "1 day",
        files_per_batch: int | None = None) -> DataFrame:
    """Hourly store sales by sale time, closing each hour ``lateness`` after the latest sale seen.

    Hours are emitted once closed, into an exactly-once Parquet sink; lines
    for an hour that has already closed are dropped by the watermark.  Lines
    whose sale time cannot be trusted (see ``untimely``) are left out, so that
    one of them cannot close the current hours; ``untimely_sales`` lists them.
    """
    lines = (file_stream(spark, landing, FACT_TRANSACTIONS, files_per_batch)
             .withColumn("sale_time", sale_time())
             .filter(~untimely() & F.col("store_id").isNotNull())
             .withWatermark("sale_time", lateness))
    hourly = lines.groupBy(F.window("sale_time", "1 hour"), "store_id").agg(
        sum_line_values().alias("net_sales"),
        F.count(F.lit(1)).alias("line_count"))
    out = hourly.select("store_id", F.col("window.start").alias("hour_start"),
                        F.col("window.end").alias("hour_end"), "net_sales", "line_count")
    run_available(out.writeStream.outputMode("append").format("parquet").option("path", sink),
                  checkpoint, "hourly_sales")
    return spark.read.parquet(sink)


def weekly_sales_merge_stream(spark: SparkSession, landing: str, dim_date: DataFrame,
                              dim_store: DataFrame, target_root: str, checkpoint: str,
        files_per_batch: int | None = None) -> DataFrame:
    """Keep a weekly store sales table current as till lines land.

    Lines join the fixed calendar and store list; a stateful aggregation per
    store and fiscal week holds the running sales, line count and set of sale
    dates (at most seven), so a day is counted once however many batches
    bring lines for it.  Each micro-batch writes just the store-weeks it
    touched, with their new totals.  Returns the current table.
    """
    weeks = calendar_days(dim_date).select("date_id", "year", "fiscal_week")
    lines = (file_stream(spark, landing, FACT_TRANSACTIONS, files_per_batch)
             .join(weeks, "date_id").join(dim_store.select("store_id"), "store_id"))
    keys = ["store_id", "year", "fiscal_week"]
    totals = lines.groupBy(*keys).agg(
        F.sum(line_cents()).alias("cents"), F.count(F.lit(1)).alias("line_count"),
        F.collect_set("date_id").alias("sale_dates"))
    changed = totals.select(*keys, from_cents(F.col("cents")).alias("net_sales"),
                            F.size("sale_dates").cast("bigint").alias("trading_days"), "line_count")
    target = ChangeLogTable(spark, target_root, keys, changed.schema)
    run_available(changed.writeStream.outputMode("update").foreachBatch(target.write), checkpoint,
                  "weekly_sales_merge")
    return target.read()
