"""The weekly forecast against last year's sales, and its independence of the weeks it is tested on."""

import datetime as dt
from statistics import median

import pytest
from pyspark.sql import functions as F

from storelens.operators import forecast
from storelens.plans import loads
from storelens.sources.tables import read_table
from tests.builders import calendar, key, lines, stores, sundays


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_last_year(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    dim_date, dim_store = read_table(spark, folder, "dim_date"), read_table(spark, folder, "dim_store")
    weekly = forecast.weekly_sales(read_table(spark, folder, "fact_transactions"), dim_date, dim_store)
    year_ago = forecast.with_fiscal_week(
        weekly.withColumn("week", F.date_add("week", 7 * forecast.YEAR)), F.col("sales").cast("double").alias("naive"))
    tested = loads.weekly_sales_forecast(spark, folder)
    assert tested.where("forecast_sales is null").isEmpty()
    rows = tested.join(year_ago, ["store_id", "year", "fiscal_week"]).collect()
    assert len(rows) >= 30
    assert (median(abs(r.forecast_sales - r.actual_sales) for r in rows)
            <= 1.1 * median(abs(r.naive - r.actual_sales) for r in rows))
    assert spark.table("gold.weekly_sales_forecast").select("year", "fiscal_week").distinct().count() == 8


def test_level_without_earlier_years_is_the_recent_median(spark):
    days = sundays(dt.date(2024, 1, 7), 6)
    tx = lines(spark, [(i, key(d), 1, 1, i + 1, "10.00") for i, d in enumerate(days)])
    dim_date = calendar(spark, "2024-01-07", "2024-02-16")
    weeks = forecast.full_weeks(dim_date, 2)
    assert weeks == days[3:5]  # the last week lacks its Saturday
    weekly = forecast.weekly_sales(tx, dim_date, stores(spark, 1))
    # 10, 20 and 30 pounds came before; the later weeks play no part
    assert [tuple(r) for r in forecast.forecast(weekly, weeks).orderBy("week").collect()] == [
        (1, days[3], 20.0), (1, days[4], 20.0)]
