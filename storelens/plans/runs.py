"""End-to-end runs that write their results as named catalog tables.

Each run writes every result it promises to a table of its own, ``gold.<report>``
or ``silver.<table>``, where dashboards and later queries find it, and returns its
headline result read back.  A rerun replaces the tables' contents.  Writing the
intermediates also cuts lineage, so a lost executor costs at most the stage
being written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.calendar import calendar_rebuild
from storelens.numeric import from_cents, line_cents
from storelens.operators import dedupe, kpi, quality, shrinkage
from storelens.plans.jobs import CHECK_AS_OF
from storelens.session import work_root
from storelens.sources import catalog
from storelens.sources.changelog import ChangeLogTable
from storelens.sources.tables import read_table


def run_folder(spark: SparkSession, run: str) -> str:
    """A new folder for one run of a job, so no run writes over another's output."""
    return f"{work_root(spark)}/storelens/{run}/{uuid.uuid4().hex}"


def catalog_location(spark: SparkSession) -> str:
    """Where the layer databases keep their tables (stable across runs)."""
    return f"{work_root(spark)}/storelens/catalog"


def written(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the catalog table ``<layer>.<name>``, replacing its contents, and read it back."""
    spark = df.sparkSession
    catalog.create_layers(spark, catalog_location(spark))
    catalog.write_table(df, table)
    return spark.table(table)


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    names = ("fact_transactions", "fact_labour", "fact_shrinkage", "dim_date", "dim_store",
             "dim_product")
    return {n: read_table(spark, folder, n) for n in names}


def data_quality_run(spark: SparkSession, folder: str, as_of=CHECK_AS_OF,
                     min_coverage: float = quality.MIN_COVERAGE) -> DataFrame:
    """Run every validation check, keep each result and the summary, and return the gate.

    The till lines' store-day profile is written first and shared by the four
    checks that need only it, so the till lines are read three times in all.
    """
    t = _star(spark, folder)
    profile = written(quality.till_profile(t["fact_transactions"]), "silver.till_profile")
    checks = quality.run_checks(t["fact_transactions"], t["fact_labour"], t["fact_shrinkage"],
                                t["dim_date"], t["dim_store"], t["dim_product"], as_of=as_of,
                                profile=profile)
    results = {name: written(df, f"gold.{name}") for name, df in checks.items()}
    written(quality.quality_summary(t["fact_transactions"], t["fact_shrinkage"], t["fact_labour"]),
            "gold.quality_summary")
    return written(quality.quality_gate(results, min_coverage), "gold.quality_gate")


def labour_kpi_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weekly sales, week-on-week, category-region and top-product reports;
    return the labour cost share report."""
    t = _star(spark, folder)
    tx, labour, dim_date, dim_store = (t["fact_transactions"], t["fact_labour"], t["dim_date"],
                                       t["dim_store"])
    written(kpi.weekly_store_sales(tx, dim_date, dim_store), "gold.weekly_store_sales")
    written(kpi.week_on_week_sales(tx, dim_date, dim_store), "gold.week_on_week_sales")
    written(kpi.category_region_sales(tx, dim_date, dim_store, t["dim_product"]),
            "gold.category_region_sales")
    written(kpi.top_products(tx, t["dim_product"], n=20), "gold.top_products")
    return written(kpi.labour_cost_pct(tx, labour, dim_date, dim_store), "gold.labour_cost_pct")


def shrinkage_detection_run(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly loss, rolling scores and alerts, plus loss by cause and loss rate, all kept."""
    t = _star(spark, folder)
    shrink, dim_date, dim_store = t["fact_shrinkage"], t["dim_date"], t["dim_store"]
    weekly = written(shrinkage.weekly_shrinkage(shrink, dim_date, dim_store), "gold.weekly_shrinkage")
    scored = written(shrinkage.rolling_zscores(shrinkage.rolling_baseline(weekly, 12), 4),
            "gold.scored_weeks")
    written(shrinkage.shrinkage_by_cause(shrink, dim_date, dim_store), "gold.shrinkage_by_cause")
    written(shrinkage.shrinkage_rate(t["fact_transactions"], shrink, dim_date, dim_store, 0.015),
            "gold.shrinkage_rate")
    return written(shrinkage.shrinkage_alerts(scored), "gold.shrinkage_alerts")


def notebook_kpi_run(spark: SparkSession, folder: str) -> DataFrame:
    """The analyst's overview pack: load overview, price profile, sales totals, early-year labour
    watchlist, and whole-history stock-loss alerts with their counts."""
    t = _star(spark, folder)
    tx = t["fact_transactions"]
    written(kpi.transaction_overview(tx), "gold.transaction_overview")
    written(kpi.price_quantity_profile(tx), "gold.price_quantity_profile")
    written(kpi.sales_totals(tx), "gold.sales_totals")
    written(kpi.labour_watchlist(tx, t["fact_labour"], t["dim_date"], t["dim_store"], 2024, 8),
            "gold.labour_watchlist")
    weekly = shrinkage.weekly_shrinkage(t["fact_shrinkage"], t["dim_date"], t["dim_store"])
    alerts = written(shrinkage.history_zscore_alerts(weekly), "gold.history_zscore_alerts")
    written(shrinkage.alert_counts(alerts), "gold.alert_counts")
    return alerts


def store_week_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold store-week scorecard table and return it."""
    t = _star(spark, folder)
    card = shrinkage.store_week_scorecard(t["fact_transactions"], t["fact_labour"], t["fact_shrinkage"],
                                          t["dim_date"], t["dim_store"])
    return written(card, "gold.store_week_scorecard")


def gold_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold star schema, in which every fact row finds exactly one row in each dimension.

    Writes ``gold.dim_date`` (every day of the calendar's span), ``gold.dim_store`` and ``gold.dim_product``,
    each with an Unknown row, and ``gold.sales`` (each till line once), ``gold.labour`` (the latest submission
    per store and day) and ``gold.stock_loss``, whose unknown keys lead to those rows.  Returns the sales.
    """
    t = _star(spark, folder)
    dates = written(dedupe.with_unknown(calendar_rebuild(t["dim_date"]), "date_id"), "gold.dim_date")
    stores = written(dedupe.with_unknown(t["dim_store"], "store_id", store_name="Unknown"), "gold.dim_store")
    products = written(dedupe.with_unknown(t["dim_product"], "product_id", product_name="Unknown"), "gold.dim_product")
    places = {"date_id": dates, "store_id": stores}
    written(dedupe.with_known_keys(dedupe.labour_day_upsert(t["fact_labour"]), places), "gold.labour")
    written(dedupe.with_known_keys(t["fact_shrinkage"], places | {"product_id": products}), "gold.stock_loss")
    lines = dedupe.dedupe_transactions(t["fact_transactions"]).drop("load_timestamp")
    return written(dedupe.with_known_keys(lines, places | {"product_id": products})
                   .withColumn("net_sales", from_cents(line_cents())), "gold.sales")


def clean_transactions_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Split distinct till lines into ``silver.transactions`` and ``silver.transactions_quarantine``.

    Lines are judged once; rejected ones carry the first rule they break.
    Returns both tables' rows, with a null ``reason`` for clean lines.
    """
    t = _star(spark, folder)
    checked = catalog.write_files(dedupe.classify_transactions(
        t["fact_transactions"], t["dim_date"], t["dim_store"], t["dim_product"]),
        f"{run_folder(spark, 'clean_transactions_silver')}/checked")
    clean = written(checked.where("reason is null").drop("reason"), "silver.transactions")
    rejected = written(checked.where("reason is not null"), "silver.transactions_quarantine")
    return clean.withColumn("reason", F.lit(None).cast("string")).unionByName(rejected)


def labour_day_upsert(spark: SparkSession, folder: str, batch: DataFrame | None = None,
                      target: ChangeLogTable | None = None) -> DataFrame:
    """Merge labour rows into the store-day labour table (one row per store and day).

    With no ``target`` a new table is started under the work folder and the
    whole ``fact_labour`` table is merged into it.  Each merge rewrites only the
    store-days that its rows touch.
    """
    batch = read_table(spark, folder, "fact_labour") if batch is None else batch
    if target is None:
        target = ChangeLogTable(spark, f"{run_folder(spark, 'labour_day_upsert')}/labour_days",
                                ["store_id", "date_id"], batch.schema)
    days = batch.select(F.col("store_id").alias("_store"), F.col("date_id").alias("_date")).distinct()
    touched = target.read().join(days, F.col("store_id").eqNullSafe(F.col("_store"))
                                 & F.col("date_id").eqNullSafe(F.col("_date")), "left_semi")
    target.append(dedupe.merge_labour_days(touched.select(batch.columns), batch))
    return target.read().select(batch.columns)
