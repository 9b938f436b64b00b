"""The tables that end-to-end runs promise can be read by name and equal their own queries."""

from decimal import Decimal

import pytest

from storelens.operators import faults
from storelens.plans import jobs, loads, runs
from storelens.schemas import FACT_TRANSACTIONS
from storelens.sources import catalog, files
from storelens.sources.tables import read_table
from tests import builders
from tests.oracle import differences, rows_of_spark

TABLES = {
    runs.data_quality_run: ["null_profile", "orphan_counts", "duplicate_counts", "impossible_values", "date_gaps",
                            "store_coverage", "labour_sales_sanity", "quality_summary", "quality_gate"],
    runs.labour_kpi_report_run: ["weekly_store_sales", "week_on_week_sales", "category_region_sales", "top_products",
                                 "labour_cost_pct"],
    runs.shrinkage_detection_run: ["weekly_shrinkage", "shrinkage_by_cause", "shrinkage_rate", "shrinkage_alerts"],
    runs.notebook_kpi_run: ["transaction_overview", "price_quantity_profile", "sales_totals", "labour_watchlist",
                            "history_zscore_alerts", "alert_counts"],
}


@pytest.mark.parametrize("run", TABLES, ids=lambda run: run.__name__)
def test_a_run_leaves_its_reports_as_named_tables(spark, data_dir, run):
    folder = f"{data_dir}/sf0.001"
    headline = run(spark, folder)
    assert headline.count() == spark.table(f"gold.{TABLES[run][-1] if run is not runs.notebook_kpi_run else 'history_zscore_alerts'}").count()
    for name in TABLES[run]:
        expected = rows_of_spark(getattr(jobs, name)(spark, folder))
        assert differences(rows_of_spark(spark.table(f"gold.{name}")), expected) == "", name


def test_clean_and_rejected_lines_have_their_own_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    both = runs.clean_transactions_silver(spark, folder)
    silver, rejected = spark.table("silver.transactions"), spark.table("silver.transactions_quarantine")
    assert silver.columns == FACT_TRANSACTIONS.fieldNames() and rejected.where("reason is null").count() == 0
    assert silver.count() + rejected.count() == both.count() == read_table(
        spark, folder, "fact_transactions").distinct().count()


def test_gold_facts_find_one_row_in_every_dimension(spark, data_dir):
    folder = f"{data_dir}/odd"
    lines = runs.gold_star_schema(spark, folder).count()
    assert runs.gold_star_schema(spark, folder).count() == lines == spark.table("gold.sales").count()
    shared = {"date_id": "dim_date", "store_id": "dim_store"}
    for fact, keys in {"sales": shared | {"product_id": "dim_product"}, "labour": shared,
                       "stock_loss": shared | {"product_id": "dim_product"}}.items():
        rows = spark.table(f"gold.{fact}")
        for key, name in keys.items():
            dimension = spark.table(f"gold.{name}")
            assert dimension.count() == dimension.select(key).distinct().count() and dimension.where(f"{key} = -1").count() == 1
            assert rows.join(dimension, key).count() == rows.count()
    assert spark.table("gold.stock_loss").count() == read_table(spark, folder, "fact_shrinkage").count()


def test_scorecard_is_a_gold_table(spark, data_dir):
    card = rows_of_spark(runs.store_week_scorecard(spark, f"{data_dir}/sf0.001"))
    assert rows_of_spark(spark.table("gold.store_week_scorecard")) == card


def test_ad_hoc_sql_sees_the_tables_by_name(spark):
    tables = {"fact_transactions": builders.lines(spark, [(1, 20240101, 1, 7, 2, "1.50"), (2, 20240102, 1, 7, 1, "4.00"),
                                                          (3, 20240101, 2, 8, 1, None)]),
              "dim_store": builders.stores(spark, 1, 2)}
    found = catalog.run_sql(spark, "SELECT s.store_name, count(*) AS n, sum(t.quantity * t.unit_price) AS sales "
                                   "FROM fact_transactions t JOIN dim_store s USING (store_id) GROUP BY ALL", tables)
    assert sorted(map(tuple, found.collect())) == [("Store 1", 2, Decimal("7.00")), ("Store 2", 1, None)]


def test_ad_hoc_regional_question(spark, scratch):
    tables = {"fact_transactions": builders.lines(spark, [(1, 20240101, 1, 7, 2, "1.50"), (2, 20240102, 1, 7, 1, "4.00"),
                                                          (3, 20200101, 1, 7, 1, "4.00")]),
              "dim_store": builders.stores(spark, 1), "dim_date": builders.calendar(spark, "2024-01-01", "2024-01-03"),
              "dim_product": builders.products(spark, []), "fact_labour": builders.labour(spark, []),
              "fact_shrinkage": builders.losses(spark, [])}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    row, = loads.run_sql(spark, scratch).collect()
    assert tuple(row) == ("North", 2024, 2, Decimal("7.00"), 12)


def test_a_csv_file_is_read_in_parts(spark, scratch):
    lines = spark.range(20000).selectExpr("id", "20240101", "1L", "2L", "3", "cast(1.25 as decimal(8,2))", "9", "true",
                                          "timestamp'2024-01-02 03:04:05.5'")
    lines = spark.createDataFrame(lines.coalesce(1).collect(), FACT_TRANSACTIONS).coalesce(1)
    files.csv_sink(lines, f"{scratch}/lines")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        read = files.csv_scan(spark, f"{scratch}/lines", FACT_TRANSACTIONS)
        assert read.rdd.getNumPartitions() > 3 and rows_of_spark(read) == rows_of_spark(lines)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_sampling_neither_shuffles_nor_writes_the_table(spark, data_dir):
    tx = read_table(spark, f"{data_dir}/sf0.01", "fact_transactions")
    picked = faults.sample_cap(tx, n=5000)
    assert picked.count() == 5000
    whole, cut = picked._jdf.queryExecution().executedPlan().toString().split("Union")[1].split("\n   +- ")
    assert "FileScan" in whole and "Exchange" not in whole
