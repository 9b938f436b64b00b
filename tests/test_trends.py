"""Drift, as-of prices, overlaps, price summaries, deliveries and trends on small hand-built tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storelens.operators import asof, deliveries, drift, prices, promotions, trends
from storelens.schemas import FACT_SHRINKAGE, FACT_TRANSACTIONS
from storelens.sources.tables import read_table
from tests import builders


def day(number: int) -> dt.date:
    return dt.date(2023, 1, 1) + dt.timedelta(days=number)


def tills(spark, rows):
    """rows: (day number, store_id, product_id, price, hour, on promotion)."""
    return spark.createDataFrame(
        [(i, d if d is None or d > 10 ** 6 else builders.key(day(d)), s, p, 1, None if c is None else Decimal(c), h, promo, None)
         for i, (d, s, p, c, h, promo) in enumerate(rows)], FACT_TRANSACTIONS)


def plain_drift(losses):
    """Alarms of one store from its weekly losses, week after week."""
    normal = losses[:52]
    mean = sum(normal) / 52
    deviation = (sum((v - mean) ** 2 for v in normal) / 51) ** 0.5
    level, stretch, found = 0.0, [], []
    for week, loss in enumerate(losses[52:] + [None], 52):
        level = 0.0 if loss is None else max(0.0, level + min((loss - mean) / deviation, 3) - 0.5)
        if level > 0:
            stretch.append((week, level, loss - mean))
        else:
            if any(v > 5 for _, v, _ in stretch):
                found.append((stretch[0][0], next(w for w, v, _ in stretch if v > 5), stretch[-1][0],
                              round(max(v for _, v, _ in stretch), 6), round(sum(e for *_, e in stretch), 6)))
            stretch = []
    return found


def test_drift_equals_a_plain_loop(spark):
    # a creep, a lone spike, a second creep that lasts to the end; store 2 never varies, store 3 has no later week
    creep = [100 + 7 * (w % 5) for w in range(52)] + [125] * 9 + [80] * 12 + [900] + [100] * 10 + [128, 131, 90, 140] * 4
    weeks = {1: creep, 2: [50] * 70, 3: [10, 20] * 26}
    rows = [(w, builders.key(day(7 * w + 2)), store, str(v)) for store, values in weeks.items() for w, v in enumerate(values)]
    found = drift.shrinkage_drift(builders.losses(spark, rows), builders.calendar(spark, "2023-01-01", "2025-12-31"),
                                  builders.stores(spark, 1, 2, 3)).orderBy("drift_from").collect()
    assert len(found) == 2 and {r.store_id for r in found} == {1}
    assert [((r.drift_from - day(0)).days // 7, (r.alarm_week - day(0)).days // 7, (r.drift_to - day(0)).days // 7,
             round(r.peak_drift, 6), round(r.excess_gbp, 6)) for r in found] == plain_drift(creep)


def test_losses_take_the_last_price_charged(spark):
    lines = tills(spark, [(1, 1, 5, "2.00", 9, False), (3, 1, 5, "3.00", 12, False), (3, 1, 5, "9.00", None, False),
                          (3, 1, 5, "3.50", 12, False), (3, 1, 5, "3.50", 12, False), (4, 2, 5, "7.00", 9, False),
                          (9, 1, 5, "1.00", 9, False), (5, 1, 5, "0.00", 9, False), (19000101, 1, 5, "8.00", 9, False)])
    incidents = spark.createDataFrame(
        [(i, None if d is None else builders.key(day(d)), s, p, None, u, "THEFT", "CAMERA") for i, d, s, p, u in
         [(1, 0, 1, 5, 1), (2, 2, 1, 5, 2), (3, 3, 1, 5, 3), (4, 8, 1, 5, None), (5, 8, 1, None, 1), (6, None, 1, 5, 1),
          (7, 8, 3, 5, 1), (8, 900, 1, 5, 1)]], FACT_SHRINKAGE)
    calendar = builders.calendar(spark, "2023-01-01", "2023-01-31")
    found = {r.shrinkage_id: (r.priced_on, r.selling_price, r.loss_at_selling_price)
             for r in asof.loss_at_selling_price(incidents, lines, calendar).collect()}
    nothing = (None, None, None)
    assert found == {1: nothing, 2: (day(1), Decimal("2.00"), Decimal("4.00")), 3: (day(3), Decimal("3.50"), Decimal("10.50")),
                     4: (day(3), Decimal("3.50"), None), 5: nothing, 6: nothing, 7: nothing, 8: nothing}


def test_as_of_join_keeps_every_event_and_its_columns(spark):
    events = spark.createDataFrame([(k, t, "e") for k in (1, None) for t in (5, None, 1)] * 2, "k int, t int, state string")
    states = spark.createDataFrame([(1, 2, "x"), (1, 5, "y"), (None, 1, "z"), (2, 1, "w")], "k int, t int, v string")
    found = asof.latest_at(events.withColumnRenamed("state", "note"), states, ["k"], "t")
    assert Counter((r.k, r.t, r.note, r.state and r.state.v) for r in found.collect()) == Counter(
        {(1, 5, "e", "y"): 2, (1, None, "e", None): 2, (1, 1, "e", None): 2, (None, 5, "e", None): 2,
         (None, None, "e", None): 2, (None, 1, "e", None): 2})


def test_long_promotions_overlap_once(spark):
    products = builders.products(spark, [(i, f"P{i}", "Food", s, None) for i, s in enumerate(["a", "a", "b", None, None, "a"])])
    rows = [(d, 1, 0, "1.00", 9, True) for d in range(0, 200, 7)] + [(d, 1, 1, "1.00", 9, True) for d in (60, 67, 75, 190)]
    rows += [(d, 1, p, "1.00", 9, True) for p in (2, 3, 4) for d in (60, 61)] + [(60, 1, 5, "1.00", 9, False), (60, 2, 1, "1.00", 9, True)]
    found = promotions.promotion_overlap(tills(spark, rows), builders.calendar(spark, "2023-01-01", "2023-12-31"),
                                         builders.stores(spark, 1, 2), products)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 1, day(60), day(67)), (1, 0, 1, day(75), day(75)),
                                                   (1, 0, 1, day(190), day(190))]


@pytest.mark.parametrize("span", [("category", "year", "fiscal_week"), ("category",)])
def test_price_points_are_within_a_hundredth_of_the_ranks(spark, data_dir, span):
    tx, dim_date, dim_product = (read_table(spark, f"{data_dir}/sf0.01", n) for n in ("fact_transactions", "dim_date", "dim_product"))
    daily = prices.daily_price_summaries(tx, dim_date, dim_product)
    found = prices.weekly_price_quantiles(daily) if len(span) > 1 else prices.price_quantiles(daily, *span)
    weeks = dim_date.select("date_id", "full_date").distinct()
    weeks = weeks.select("date_id", prices.fiscal_year_of(F.col("full_date")).alias("year"),
                         prices.fiscal_week_of(F.col("full_date")).alias("fiscal_week"))
    charged = {}
    for row in tx.where("unit_price > 0").join(weeks, "date_id").join(dim_product, "product_id").select(
            *span, tx.unit_price.cast("double").alias("price")).collect():
        charged.setdefault(tuple(row)[:-1], []).append(row.price)
    rows = found.collect()
    assert {tuple(r)[:len(span)] for r in rows} == set(charged)
    for row in rows:
        values = charged[tuple(row)[:len(span)]]
        assert row.price_count == len(values) and row.p10 <= row.p50 <= row.p90
        for share, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert sum(v < value for v in values) <= (share + 0.01) * len(values)
            assert sum(v <= value for v in values) >= (share - 0.01) * len(values)


def test_a_delivery_diff_rebuilds_the_new_delivery(spark):
    schema = "id int, `a.b` string, copies int"
    old = spark.createDataFrame([(1, "x", 1)] * 3 + [(2, None, None)] * 2 + [(3, "gone", 1), (4, "same", 1)], schema)
    new = spark.createDataFrame([(1, "x", 1)] + [(2, None, None)] * 5 + [(4, "same", 1), (3, "changed", 1)], schema)
    diff = deliveries.delivery_diff(old, new)
    assert sorted((r.id, r.copies_change) for r in diff.collect()) == [(1, -2), (2, 3), (3, -1), (3, 1)]
    assert Counter(deliveries.apply_diff(old, diff).collect()) == Counter(new.collect())
    assert sorted((r.id, r.copies_change) for r in deliveries.delivery_diff(new, old).collect()) == [(1, 2), (2, -3), (3, -1), (3, 1)]
    assert deliveries.delivery_diff(old, old).count() == 0


def test_a_freak_week_does_not_bend_a_trend(spark):
    lines = tills(spark, [(7 * w + 1, 1, 1, "90000.00" if w == 9 else str(100 + 3 * w), 9, False) for w in range(20)])
    row, = trends.store_trends(lines, builders.calendar(spark, "2023-01-01", "2023-12-31"), builders.stores(spark, 1)).collect()
    assert (row.weeks, row.weekly_trend, row.typical_sales) == (20, 3.0, 131.5)


def test_rolling_sales_count_calendar_days(spark):
    calendar = builders.calendar(spark, "2023-01-01", "2023-02-15").where("date_id <> 20230110")
    lines = tills(spark, [(2, 1, 1, "5.00", 9, False), (2, 1, 1, None, 9, False), (30, 1, 1, None, 9, False), (4, 9, 1, "1.00", 9, False)])
    found = {r.full_date: (r.sales_28_days, r.sale_days)
             for r in trends.rolling_sales(lines, calendar, builders.stores(spark, 1)).collect()}
    assert len(found) == 43 and min(found) == day(2) and day(9) not in found
    assert found[day(29)] == (Decimal("5.00"), 1) and found[day(30)] == (Decimal("0.00"), 1)
    assert found[day(45)] == (Decimal("0.00"), 1)
