"""Loading jobs: star schema and legacy feeds into catalog tables, CSV export, ad hoc SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import forecast, prices, storedays
from storelens.plans.runs import catalog_location, run_folder
from storelens.schemas import ALL_TABLES, BRONZE_FEEDS, DIM_STORE, STAR_TABLES
from storelens.sources import catalog, conform, files
from storelens.sources.tables import read_table, table_path

# Load time stamped on legacy till lines that arrive without one, fixed so
# that reruns of a load write identical tables.
FEED_LOADED_AT = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

FORECAST_TEST = "store_id bigint, year int, fiscal_week int, actual_sales double, forecast_sales double"


def load_star_schema(spark: SparkSession, folder: str, layer: str = "silver") -> DataFrame:
    """Load the six star-schema tables with their declared types; rows per table and in total."""
    catalog.create_layers(spark, catalog_location(spark))
    entries = [(name, table_path(folder, name)) for name in STAR_TABLES]
    return catalog.load_manifest(spark, entries, layer=layer, schemas=STAR_TABLES)


def load_bronze_feeds(spark: SparkSession, folder: str, loaded_at=FEED_LOADED_AT) -> DataFrame:
    """Create the layers and typed bronze tables, then load the three legacy feeds.

    Till lines without a load time or quality flag get ``loaded_at`` and PENDING.
    """
    catalog.create_layers(spark, catalog_location(spark))
    entries = [(name, table_path(folder, name)) for name in BRONZE_FEEDS]

    def defaults(name: str, df: DataFrame) -> DataFrame:
        return conform.ingest_defaults(df, loaded_at) if name == "pos_feed" else df

    return catalog.load_manifest(spark, entries, layer="bronze", schemas=BRONZE_FEEDS,
                                 transform=defaults)


def load_bronze_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the typed bronze calendar, store and product tables; rows per table and in total."""
    catalog.create_layers(spark, catalog_location(spark))
    layouts = {"dim_date": conform.bronze_dim_date, "dim_store": conform.bronze_dim_store,
               "dim_product": conform.bronze_dim_product}
    return catalog.load_manifest(spark, [(name, table_path(folder, name)) for name in layouts], layer="bronze",
                                 schemas=STAR_TABLES, transform=lambda name, df: layouts[name](df))


def refresh_gold_store_days(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the legacy feeds into silver tables and build the gold store-day table from them.

    Rejected rows go to ``silver.<feed>_quarantine`` with their reason.  Each
    feed is checked once, in the shared work folder; every table is replaced, so
    a rerun leaves the same contents.
    """
    catalog.create_layers(spark, catalog_location(spark))
    dim_date, dim_store = read_table(spark, folder, "dim_date"), read_table(spark, folder, "dim_store")
    out = run_folder(spark, "refresh_gold_store_days")
    for feed, day in storedays.FEED_DAYS.items():
        checked = catalog.write_files(
            storedays.checked_feed(read_table(spark, folder, feed), day, dim_date, dim_store), f"{out}/{feed}")
        catalog.write_table(checked.where("reason is null").drop("reason"), f"silver.{feed}")
        catalog.write_table(checked.where("reason is not null"), f"silver.{feed}_quarantine")
    catalog.write_table(storedays.store_days(*[spark.table(f"silver.{feed}") for feed in storedays.FEED_DAYS]),
                        "gold.store_days")
    return spark.table("gold.store_days")


def weekly_sales_forecast(spark: SparkSession, folder: str, weeks: int = 8) -> DataFrame:
    """Forecast the last ``weeks`` full weeks from what came before them, beside their actual sales.

    The forecast of as many weeks after the last full one is written to the
    table ``gold.weekly_sales_forecast``.
    """
    catalog.create_layers(spark, catalog_location(spark))
    dim_date, dim_store = read_table(spark, folder, "dim_date"), read_table(spark, folder, "dim_store")
    tests = forecast.full_weeks(dim_date, weeks)
    if not tests:
        return spark.createDataFrame([], FORECAST_TEST)
    weekly = catalog.write_files(
        forecast.weekly_sales(read_table(spark, folder, "fact_transactions"), dim_date, dim_store),
        f"{run_folder(spark, 'weekly_sales_forecast')}/weekly_sales")
    ahead = [tests[-1] + dt.timedelta(weeks=i + 1) for i in range(weeks)]
    catalog.write_table(forecast.with_fiscal_week(forecast.forecast(weekly, ahead), "forecast_sales"),
                        "gold.weekly_sales_forecast")
    tested = forecast.forecast(weekly, tests).join(weekly, ["store_id", "week"])
    return forecast.with_fiscal_week(tested, F.col("sales").cast("double").alias("actual_sales"), "forecast_sales")


def price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise prices per category and day in ``gold.daily_price_summaries``; return their weekly spread.

    Any other span can be answered from that table without reading the lines again.
    """
    catalog.create_layers(spark, catalog_location(spark))
    tx, dim_date, dim_product = (read_table(spark, folder, n) for n in ("fact_transactions", "dim_date", "dim_product"))
    catalog.write_table(prices.daily_price_summaries(tx, dim_date, dim_product), "gold.daily_price_summaries")
    return prices.weekly_price_quantiles(spark.table("gold.daily_price_summaries"))


def load_manifest(spark: SparkSession, entries: list[tuple[str, str]], layer: str = "landing") -> DataFrame:
    """Load named Parquet sources as they are into ``layer``, skipping missing ones with a warning."""
    catalog.create_layers(spark, catalog_location(spark), layers=(*catalog.LAYERS, layer))
    return catalog.load_manifest(spark, entries, layer=layer, schemas=ALL_TABLES)


def load_table(spark: SparkSession, folder: str, source: str = "fact_labour",
               target: str = "fact_labour", layer: str = "bronze") -> DataFrame:
    """Replace ``layer.target`` with one source table's rows; one (table_name, row_count) row."""
    catalog.create_layers(spark, catalog_location(spark))
    return catalog.load_table(spark, read_table(spark, folder, source), target, layer)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Export the store dimension as headed CSV and return the export read back."""
    path = f"{run_folder(spark, 'csv_sink')}/dim_store"
    files.csv_sink(read_table(spark, folder, "dim_store"), path)
    return files.csv_scan(spark, path, DIM_STORE, multi_line=True)


def ingest_defaults(spark: SparkSession, folder: str, loaded_at=FEED_LOADED_AT) -> DataFrame:
    return conform.ingest_defaults(read_table(spark, folder, "pos_feed"), loaded_at)


# An analyst's ad hoc question over the star schema: sales, lines and
# shoppers' favourite hour per region and calendar year.
ADHOC_REGION_YEAR_SQL = """
SELECT s.region, d.year, count(*) AS lines, sum(t.quantity * t.unit_price) AS net_sales,
       mode() WITHIN GROUP (ORDER BY t.transaction_hour) AS busiest_hour
FROM fact_transactions t
JOIN (SELECT DISTINCT date_id, year FROM dim_date) d ON t.date_id = d.date_id
JOIN dim_store s ON t.store_id = s.store_id
GROUP BY s.region, d.year
"""


def run_sql(spark: SparkSession, folder: str, query: str = ADHOC_REGION_YEAR_SQL) -> DataFrame:
    """Run ad hoc SQL with the six star-schema tables registered under their own names."""
    tables = {name: read_table(spark, folder, name) for name in STAR_TABLES}
    return catalog.run_sql(spark, query, tables)
