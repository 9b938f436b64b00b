"""Streaming legacy-feed ingest and streaming stock-loss alerts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.calendar import calendar_days
from storelens.numeric import cents, from_cents
from storelens.operators import shrinkage
from storelens.schemas import FACT_SHRINKAGE, POS_FEED
from storelens.sources.changelog import ChangeLogTable
from storelens.sources.conform import date_key, transaction_number
from storelens.sources.tables import is_missing
from storelens.streaming.runner import file_stream, run_available


def _unseen(batch: DataFrame, batch_id: int, *tables: str) -> DataFrame:
    """The distinct feed lines of ``batch`` that no earlier batch has put into one of ``tables``.

    Equal lines were loaded, or if that is unknown sold, in the same month, so
    only those partitions of the tables are read.  Adds ``line_key`` and ``arrival_month``.
    """
    month = F.trunc(F.coalesce(F.to_date("load_timestamp"), F.col("transaction_date"), F.lit("1970-01-01")), "month")
    line = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    fresh = batch.select("*", F.sha2(line, 256).alias("line_key"), month.alias("arrival_month")).dropDuplicates(["line_key"])
    months = [row[0] for row in fresh.select("arrival_month").distinct().collect()]
    for table in tables:
        try:
            known = batch.sparkSession.read.schema("line_key string, batch_id int, arrival_month date").parquet(table)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            continue  # nothing has been written yet
        earlier = known.where((F.col("batch_id") < batch_id) & F.col("arrival_month").isin(months))
        fresh = fresh.join(earlier.select("line_key"), "line_key", "left_anti")
    return fresh


def _write_batch(lines: DataFrame, batch_id: int, table: str) -> None:
    """Write a batch's lines to its own folder, overwriting an earlier attempt, in files by month of arrival."""
    (lines.hint("rebalance", "arrival_month").write.mode("overwrite").partitionBy("arrival_month")
     .parquet(f"{table}/batch_id={batch_id}"))


def _written(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(table).select(schema.names)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)  # nothing has landed yet


def incremental_pos_load(spark: SparkSession, landing: str, bronze: str, checkpoint: str,
        files_per_batch: int | None = None) -> DataFrame:
    """Append newly landed legacy till lines to the bronze table, each distinct line once.

    New lines are compared with those that arrived in the same months, so a batch
    costs what it brings, however long the feed has run.  Each micro-batch
    writes its own folder, so a stopped load resumes without losing or
    doubling a line.  Values are stored unchanged.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_unseen(batch, batch_id, bronze), batch_id, bronze)

    feed = file_stream(spark, landing, POS_FEED, files_per_batch)
    run_available(feed.writeStream.foreachBatch(write), checkpoint, "incremental_pos_load")
    return _written(spark, bronze, POS_FEED)


def pos_ingest_stream(spark: SparkSession, landing: str, canonical: str, quarantine: str,
                      checkpoint: str,
        files_per_batch: int | None = None) -> DataFrame:
    """Conform the legacy till feed continuously, quarantining lines whose id cannot be read.

    Each distinct feed line is kept once, as in ``incremental_pos_load``; every
    micro-batch writes its own ``batch_id`` folder in both tables, so a
    replayed batch overwrites its earlier attempt.  Returns the canonical table.
    """
    def conformed(lines: DataFrame) -> DataFrame:
        return lines.select(
            transaction_number(F.col("transaction_id")).alias("transaction_id"),
            date_key(F.col("transaction_date")).alias("date_id"),
            F.col("store_id").cast("bigint").alias("store_id"),
            F.col("product_id").cast("bigint").alias("product_id"),
            "quantity", "unit_price", "transaction_hour", "load_timestamp",
            F.col("transaction_id").alias("feed_transaction_id"),
            *[c for c in ("line_key", "arrival_month") if c in lines.columns])

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = conformed(_unseen(batch, batch_id, canonical, quarantine)).persist()  # written to both tables
        _write_batch(lines.filter(F.col("transaction_id").isNotNull()).drop("feed_transaction_id"), batch_id, canonical)
        _write_batch(lines.filter(F.col("transaction_id").isNull()), batch_id, quarantine)
        lines.unpersist()

    feed = file_stream(spark, landing, POS_FEED, files_per_batch)
    run_available(feed.writeStream.foreachBatch(write), checkpoint, "pos_ingest")
    return _written(spark, canonical, conformed(spark.createDataFrame([], POS_FEED)).drop("feed_transaction_id").schema)


def shrinkage_alerts_stream(spark: SparkSession, landing: str, dim_date: DataFrame,
                            dim_store: DataFrame, weekly_root: str, alerts_root: str,
                            checkpoint: str,
        files_per_batch: int | None = None) -> DataFrame:
    """Keep rolling-baseline stock-loss alerts current as incidents land.

    Weekly loss per store lives in the checkpointed state store; each
    micro-batch logs only the store-weeks it changed.  The stores it touched
    are then rescored over their whole weekly history (a late incident can
    move its week's total and the baselines of the twelve weeks after it),
    and every week of those stores is logged with its label, a NULL label
    withdrawing an earlier alert, also where a week can no longer be scored.  Returns the current alerts.
    """
    weeks = calendar_days(dim_date).select("date_id", "year", "fiscal_week")
    stores = dim_store.select("store_id", "store_name", "region")
    incidents = (file_stream(spark, landing, FACT_SHRINKAGE, files_per_batch)
                 .join(weeks, "date_id").join(stores, "store_id"))
    keys = ["store_id", "year", "fiscal_week"]
    totals = incidents.groupBy(*keys, "store_name", "region").agg(
        F.sum(cents(F.col("shrinkage_value"))).alias("cents"),
        F.sum("shrinkage_units").alias("units"), F.count(F.lit(1)).alias("incidents"))
    changed = totals.select(*keys, "store_name", "region",
                            from_cents(F.col("cents")).alias("shrinkage_value"),
                            F.col("units").cast("bigint").alias("shrinkage_units"),
                            F.col("incidents").cast("bigint").alias("incident_count"))
    weekly_log = ChangeLogTable(spark, weekly_root, keys, changed.schema)
    alert_schema = shrinkage.label_alerts(shrinkage.rolling_zscores(shrinkage.rolling_baseline(
        spark.createDataFrame([], changed.schema)))).schema
    alert_log = ChangeLogTable(spark, alerts_root, keys, alert_schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        weekly_log.write(batch, batch_id)
        touched = batch.select("store_id").distinct()
        history = weekly_log.read().join(touched, "store_id", "left_semi")
        labels = shrinkage.label_alerts(shrinkage.rolling_zscores(shrinkage.rolling_baseline(history)))
        alert_log.write(history.select(*keys).join(labels, keys, "left").select(labels.columns), batch_id)
        batch.unpersist()

    run_available(changed.writeStream.outputMode("update").foreachBatch(apply), checkpoint,
                  "shrinkage_alerts")
    return alert_log.read().filter(F.col("alert_level").isNotNull())
