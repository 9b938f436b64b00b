"""Seeded draws, exact sampling and approximate counts, checked by brute force."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from storelens.operators import faults, kpi
from storelens.sources.tables import read_table
from tests.builders import lines, losses
from tests.oracle import rows_of_spark


def _h(text: str) -> int:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def test_inject_defects_matches_python_draws(spark, data_dir):
    tx = read_table(spark, f"{data_dir}/odd", "fact_transactions")
    got = faults.inject_defects(tx).select("transaction_id", "product_id").collect()
    src = tx.select("transaction_id", "product_id").collect()
    want = []
    for row in src:
        i, product = row.transaction_id, row.product_id
        if i is None:
            want.append((i, product))
            continue
        u, v = _h(f"42|o|{i}") / 2 ** 32, _h(f"42|d|{i}") / 2 ** 32
        k = 1 + _h(f"42|k|{i}") % 9
        want.append((i - k if v < 0.01 else i, 9999 if u < 0.02 else product))
    assert Counter(tuple(r) for r in got) == Counter(want)


def test_inject_spikes_rules(spark):
    shrink = losses(spark, [(1, 20240527, 1, "10.01"), (2, 20240527, 2, "10.01"), (3, None, 1, None)])
    got = {r.shrinkage_id: r.shrinkage_value for r in faults.inject_spikes(shrink).collect()}
    random_share = {i: _h(f"42|s|{i}") / 2 ** 32 < 0.05 for i in (1, 2, 3)}
    first = 45.05 * (5 if random_share[1] else 1)
    assert float(got[1]) == round(first, 2)
    assert float(got[2]) == (50.05 if random_share[2] else 10.01)
    assert got[3] is None


def test_sample_cap_is_exact_and_reproducible(spark):
    # many copies of one line, as a heavily repeated delivery would give
    rows = [(i, 20240101, i % 3, 1, 1, "1.00") for i in range(40)] + [(99, 20240101, 1, 1, 1, "1.00")] * 30
    tx = lines(spark, rows)
    picked = faults.sample_cap(tx, n=25, seed=7)
    again = faults.sample_cap(tx.repartition(5).orderBy(F.rand(3)), n=25, seed=7)
    assert picked.count() == 25
    assert rows_of_spark(picked) == rows_of_spark(again)
    source = rows_of_spark(tx)
    assert all(source[row] >= k for row, k in rows_of_spark(picked).items())
    assert rows_of_spark(faults.sample_cap(tx, n=1000)) == source
    assert rows_of_spark(faults.sample_cap(tx, n=70)) == source


def test_approx_counts_within_five_percent(spark, data_dir):
    tx = read_table(spark, f"{data_dir}/sf0.01", "fact_transactions")
    approx = kpi.approx_transaction_overview(tx).first()
    exact = tx.agg(F.count_distinct("store_id"), F.count_distinct("product_id"),
                   F.count_distinct("date_id")).first()
    for estimate, truth in zip((approx.stores, approx.products, approx.dates), exact):
        assert abs(estimate - truth) <= 0.05 * truth
    assert approx.total_transactions == tx.count()


def test_approx_weekly_reach_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tx, cal, st = (read_table(spark, folder, n) for n in ("fact_transactions", "dim_date", "dim_store"))
    approx = kpi.approx_weekly_product_reach(tx, cal, st)
    from storelens.functions.calendar import calendar_days
    exact = (tx.join(calendar_days(cal), "date_id").join(st.select("store_id"), "store_id")
             .groupBy("store_id", "year", "fiscal_week")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("product_id").alias("d")))
    joined = approx.join(exact, ["store_id", "year", "fiscal_week"], "full")
    bad = joined.filter((F.col("line_count") != F.col("n")) |
                        (F.abs(F.col("products_sold") - F.col("d")) > 0.05 * F.col("d")) |
                        F.col("n").isNull() | F.col("line_count").isNull())
    assert bad.count() == 0
