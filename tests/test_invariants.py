"""Invariants: totals add up, results survive repartitioning, planted faults are found,
and the bronze layout converts to the canonical one."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.functions.calendar import calendar_days
from storelens.functions.draws import uniform
from storelens.operators import baskets, faults, kpi, quality, shrinkage
from storelens.schemas import BRONZE_DIM_DATE, BRONZE_DIM_PRODUCT, BRONZE_DIM_STORE, DIM_DATE
from storelens.sources.conform import conform_bronze
from storelens.sources.tables import read_table
from tests.oracle import rows_of_spark


def _star(spark, folder):
    names = ("fact_transactions", "fact_labour", "fact_shrinkage", "dim_date", "dim_store", "dim_product")
    return {n: read_table(spark, folder, n) for n in names}


def test_weekly_sales_add_up_to_joined_total(spark, data_dir):
    t = _star(spark, f"{data_dir}/sf0.01")
    weekly = kpi.weekly_store_sales(t["fact_transactions"], t["dim_date"], t["dim_store"])
    lines = (t["fact_transactions"].join(calendar_days(t["dim_date"]), "date_id")
             .join(t["dim_store"].select("store_id"), "store_id"))
    total = lines.agg(F.sum(F.col("quantity") * F.col("unit_price"))).first()[0]
    assert weekly.agg(F.sum("net_sales")).first()[0] == total


def test_results_survive_repartitioning(spark, data_dir):
    t = _star(spark, f"{data_dir}/odd")
    shuffled = {k: v.repartition(7).orderBy(F.rand(11)) for k, v in t.items()}
    for build in (
        lambda s: kpi.labour_cost_pct(s["fact_transactions"], s["fact_labour"], s["dim_date"], s["dim_store"]),
        lambda s: shrinkage.shrinkage_alerts(shrinkage.rolling_zscores(shrinkage.rolling_baseline(
            shrinkage.weekly_shrinkage(s["fact_shrinkage"], s["dim_date"], s["dim_store"])))),
        lambda s: quality.quality_gate(quality.run_checks(
            s["fact_transactions"], s["fact_labour"], s["fact_shrinkage"], s["dim_date"], s["dim_store"],
            s["dim_product"], as_of=dt.date(2025, 6, 30))),
        lambda s: faults.sample_cap(s["fact_transactions"], n=5000, seed=3),
    ):
        assert rows_of_spark(build(t)) == rows_of_spark(build(shuffled))


def test_planted_defects_are_found(spark, data_dir):
    t = _star(spark, f"{data_dir}/sf0.01")
    tx = t["fact_transactions"]
    dirty = faults.inject_defects(tx, orphan_id=-1)

    def orphans(frame):
        got = dict(quality.orphan_counts(frame, t["fact_shrinkage"], t["dim_store"], t["dim_product"],
                                         t["dim_date"]).collect())
        return got["Orphan: transaction -> product"]

    def duplicates(frame):
        return dict(quality.duplicate_counts(frame, t["fact_labour"], t["dim_date"]).collect())[
            "Duplicate transaction_ids"]

    # lines whose draw plants an unknown product and whose own product was known
    drawn = uniform(42, "o", F.col("transaction_id")) < 0.02
    newly = (tx.filter(drawn).join(t["dim_product"].select("product_id"), "product_id", "left_semi").count())
    assert newly > 0
    assert orphans(dirty) - orphans(tx) == newly
    reused = uniform(42, "d", F.col("transaction_id")) < 0.01
    assert tx.filter(reused).count() > 0
    assert duplicates(dirty) >= duplicates(tx)


def test_planted_spike_is_flagged(spark, data_dir):
    t = _star(spark, f"{data_dir}/sf0.01")
    spiked = faults.inject_spikes(t["fact_shrinkage"], share=0.0)
    spiked = spiked.withColumn("shrinkage_value", F.when(
        (F.col("store_id") == 2) & F.col("date_id").between(20240526, 20240601),
        F.col("shrinkage_value") * 40).otherwise(F.col("shrinkage_value")).cast("decimal(12,2)"))
    weekly = shrinkage.weekly_shrinkage(spiked, t["dim_date"], t["dim_store"])
    alerts = shrinkage.shrinkage_alerts(shrinkage.rolling_zscores(shrinkage.rolling_baseline(weekly)))
    whole = shrinkage.history_zscore_alerts(weekly)
    week = F.col("year") == 2024
    assert alerts.filter((F.col("store_id") == 2) & week & (F.col("fiscal_week") == 21)).count() == 1
    assert whole.filter((F.col("store_id") == 2) & week & (F.col("fiscal_week") == 21)).count() == 1


def test_bronze_dimensions_convert(spark):
    day = dt.date(2024, 1, 6)
    bronze = {
        "dim_date": spark.createDataFrame(
            [(20240106, day, 2024, 1, "January", 1, 5, "Saturday", 1, 53, 2023, 1, 0)], BRONZE_DIM_DATE),
        "dim_store": spark.createDataFrame(
            [(3, "Kelstead", "North", "Metro", 4200, 17, dt.date(2020, 5, 1), Decimal("9000.00"))],
            BRONZE_DIM_STORE),
        "dim_product": spark.createDataFrame(
            [(7, "Oats 1kg", "Grocery", "Cereal", Decimal("1.99"), Decimal("1.20"), "Low", 4, 1)],
            BRONZE_DIM_PRODUCT),
    }
    out = conform_bronze(bronze)
    assert out["dim_date"].columns == [f.name for f in DIM_DATE.fields]
    assert tuple(out["dim_date"].first()) == (20240106, day, "Saturday", 6, 1, 53, 1, "January", 1, 2024,
                                              True, False)
    assert tuple(out["dim_store"].first()) == (3, "Kelstead", "North", "Metro", 4200, None, dt.date(2020, 5, 1))
    assert tuple(out["dim_product"].first()) == (7, "Oats 1kg", "Grocery", "Cereal", Decimal("1.20"),
                                                 Decimal("1.99"), None)


def test_lines_of_a_task_are_bounded(spark):
    lines = spark.range(9 * baskets.TASK_LINES).select(
        (F.col("id") % 7).alias("store_id"), F.lit(1).alias("date_id"), (F.col("id") / 4).cast("bigint").alias("receipt_id"))
    dealt = baskets.whole_baskets(lines).groupBy(F.spark_partition_id().alias("task")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct(*baskets.BASKET).alias("baskets"))
    most, held = dealt.agg(F.max("lines"), F.sum("baskets")).first()
    assert most < 1.1 * baskets.TASK_LINES and held == lines.distinct().count()
