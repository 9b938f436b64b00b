"""Streaming jobs give the batch answer however arrivals are batched and restarted."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.operators import shrinkage
from storelens.schemas import POS_FEED
from storelens.streaming import feeds, sales
from tests.builders import calendar, key, lines, losses, products, stores, sundays
from tests.oracle import rows_of_spark


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def _till_lines(spark):
    # repeated lines, a NULL store, an unknown store and a line worth over 10,000
    return lines(spark, [
        (1, 20240101, 1, 1, 2, "1.50"), (1, 20240101, 1, 1, 2, "1.50"), (2, 20240102, 1, 2, 1, "3.00"),
        (3, 20240101, 2, 1, 5, None), (4, 20240103, None, 1, 1, "2.00"), (5, 20240103, 7, 1, 1, "0.00"),
        (6, 20240104, 2, 9, 3000, "4.00"), (7, 20240105, 1, 1, -1, "2.00"),
    ])


def test_daily_sales_survive_restart(spark, scratch):
    tx = _till_lines(spark)
    first, second = tx.filter(F.col("transaction_id") <= 3), tx.filter(F.col("transaction_id") > 3)
    landing, ckpt, target = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    _land(first, landing)
    sales.daily_store_sales_stream(spark, landing, target, ckpt)
    _land(second, landing)
    got = sales.daily_store_sales_stream(spark, landing, target, ckpt)
    want = (tx.filter(F.col("store_id").isNotNull() & F.col("date_id").isNotNull())
            .groupBy("store_id", "date_id")
            .agg(F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("net_sales"),
                 F.count(F.lit(1)).alias("line_count")))
    assert rows_of_spark(got) == rows_of_spark(want)
    # a rerun with nothing new changes nothing
    again = sales.daily_store_sales_stream(spark, landing, target, ckpt)
    assert rows_of_spark(again) == rows_of_spark(want)


def test_quality_counts_stream(spark, scratch):
    tx = _till_lines(spark)
    landing = f"{scratch}/in"
    _land(tx.filter(F.col("transaction_id") % 2 == 0), landing)
    _land(tx.filter(F.col("transaction_id") % 2 == 1), landing)
    got = dict(sales.quality_counts_stream(
        spark, landing, calendar(spark, "2024-01-01", "2024-01-04"), stores(spark, 1, 2),
        products(spark, [(1, "A", "C", "S", "1.00"), (2, "B", "C", "S", "1.00")]),
        f"{scratch}/out", f"{scratch}/ckpt").collect())
    assert got == {"null_date": 0, "null_store": 1, "null_price": 1, "orphan_date": 1, "orphan_store": 2,
                   "orphan_product": 1, "bad_price": 1, "bad_quantity": 1, "large_line": 1}


def test_weekly_merge_counts_days_once(spark, scratch):
    cal = calendar(spark, "2024-01-01", "2024-01-31")
    tx = lines(spark, [(1, 20240108, 1, 1, 1, "1.00"), (2, 20240108, 1, 1, 1, "2.00"),
                       (3, 20240109, 1, 1, 1, "4.00"), (4, 20240115, 1, 1, 1, "8.00")])
    landing = f"{scratch}/in"
    for tid in range(1, 5):
        _land(tx.filter(F.col("transaction_id") == tid), landing)
    got = sales.weekly_sales_merge_stream(spark, landing, cal, stores(spark, 1), f"{scratch}/out",
                                          f"{scratch}/ckpt")
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 2024, 1, Decimal("7.00"), 2, 3), (1, 2024, 2, Decimal("8.00"), 1, 1)]


def _feed(spark):
    t = dt.datetime(2024, 1, 2, 3, 0, tzinfo=dt.timezone.utc)
    row = ("T00010000001", 1, 5, dt.date(2024, 1, 1), 9, 2, Decimal("1.00"), Decimal("2.00"), "SALE", t, None)
    # made-up feed lines: an exact repeat, a padded lower-case id and two unreadable ids
    return spark.createDataFrame([row, row, (" t00010000002 ",) + row[1:], ("T12X",) + row[1:],
                                  (None,) + row[1:]], POS_FEED)


def test_incremental_pos_load_never_doubles(spark, scratch):
    feed = _feed(spark)
    landing, bronze, ckpt = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/ckpt"
    _land(feed.limit(2), landing)
    feeds.incremental_pos_load(spark, landing, bronze, ckpt)
    _land(feed, landing)
    got = feeds.incremental_pos_load(spark, landing, bronze, ckpt)
    assert rows_of_spark(got) == rows_of_spark(feed.distinct())


def test_pos_ingest_quarantines_unreadable_ids(spark, scratch):
    landing = f"{scratch}/in"
    _land(_feed(spark), landing)
    got = feeds.pos_ingest_stream(spark, landing, f"{scratch}/ok", f"{scratch}/bad", f"{scratch}/ckpt")
    assert sorted(r.transaction_id for r in got.collect()) == [10000001, 10000002]
    assert spark.read.parquet(f"{scratch}/bad").count() == 2


def test_streamed_alerts_match_batch_alerts(spark, scratch):
    cal = calendar(spark, "2024-01-01", "2024-12-31")
    days = sundays(dt.date(2024, 1, 7), 8)
    values = ["10", "12", "8", "10", "20", "9", "11", "10"]
    shrink = losses(spark, [(i, key(d), 1, v) for i, (d, v) in enumerate(zip(days, values))])
    landing = f"{scratch}/in"
    # the spike arrives last, after the weeks that follow it
    _land(shrink.filter(F.col("shrinkage_id") != 4), landing)
    _land(shrink.filter(F.col("shrinkage_id") == 4), landing)
    got = feeds.shrinkage_alerts_stream(spark, landing, cal, stores(spark, 1), f"{scratch}/w",
                                        f"{scratch}/a", f"{scratch}/ckpt")
    want = shrinkage.shrinkage_alerts(shrinkage.rolling_zscores(shrinkage.rolling_baseline(
        shrinkage.weekly_shrinkage(shrink, cal, stores(spark, 1)))))
    assert rows_of_spark(got) == rows_of_spark(want)
    assert rows_of_spark(got.select("alert_level")) == rows_of_spark(want.select("alert_level"))
    assert want.count() >= 1


def _timed(spark, rows, loaded="2024-02-01"):
    return lines(spark, rows).withColumn("load_timestamp", F.lit(loaded).cast("timestamp"))


def test_watermark_drops_lines_for_closed_hours(spark, scratch):
    landing = f"{scratch}/in"
    _land(_timed(spark, [(1, 20240101, 1, 1, 1, "1.00")]), landing)
    _land(_timed(spark, [(2, 20240105, 1, 1, 1, "2.00")]), landing)
    # a line is judged late against the watermark of the batch before, so one
    # more batch passes before the four-days-late line arrives
    _land(_timed(spark, [(3, 20240105, 1, 1, 1, "8.00")]), landing)
    _land(_timed(spark, [(4, 20240101, 1, 1, 1, "4.00")]), landing)
    got = sales.hourly_sales_watermarked(spark, landing, f"{scratch}/out", f"{scratch}/ckpt", "1 day", files_per_batch=1)
    assert [(r.net_sales, r.line_count) for r in got.orderBy("hour_start").collect()] == [
        (Decimal("1.00"), 1)]


def test_future_dated_line_does_not_close_current_hours(spark, scratch):
    landing = f"{scratch}/in"
    _land(_timed(spark, [(1, 20240101, 1, 1, 1, "1.00"), (2, 20290101, 1, 1, 1, "9.00")]), landing)
    _land(lines(spark, [(3, 20240102, 1, 1, 1, "9.00")]), landing)  # never given a load time
    _land(_timed(spark, [(4, 20240101, 1, 1, 1, "2.00")]), landing)
    _land(_timed(spark, [(5, 20240110, 1, 1, 1, "3.00")]), landing)
    got = sales.hourly_sales_watermarked(spark, landing, f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1)
    assert [(r.net_sales, r.line_count) for r in got.collect()] == [(Decimal("3.00"), 2)]
    # two lines emitted, one in an hour that is still open, two set aside
    assert sorted(r.transaction_id for r in sales.untimely_sales(spark, landing).collect()) == [2, 3]


def test_alert_is_withdrawn_when_history_goes_missing(spark, scratch):
    cal = calendar(spark, "2024-01-01", "2024-03-31")
    days = sundays(dt.date(2024, 1, 7), 5)
    shrink = losses(spark, [(i, key(d), 1, v) for i, (d, v) in enumerate(zip(days, ["10", "12", "8", "10", "30"]))])
    late = losses(spark, [(9, key(days[0] - dt.timedelta(days=7)), 1, None)])
    landing = f"{scratch}/in"
    run = lambda: feeds.shrinkage_alerts_stream(spark, landing, cal, stores(spark, 1), f"{scratch}/w", f"{scratch}/a",
                                                f"{scratch}/ckpt")
    _land(shrink, landing)
    assert run().count() == 1
    _land(late, landing)
    want = shrinkage.shrinkage_alerts(shrinkage.rolling_zscores(shrinkage.rolling_baseline(
        shrinkage.weekly_shrinkage(shrink.union(late), cal, stores(spark, 1)))))
    assert rows_of_spark(run()) == rows_of_spark(want)


def test_streams_with_nothing_landed_are_empty(spark, scratch):
    landing = f"{scratch}/in"
    lines(spark, []).write.parquet(landing)  # one file with no rows
    daily = sales.daily_store_sales_stream(spark, landing, f"{scratch}/d", f"{scratch}/c1")
    counts = dict(sales.quality_counts_stream(
        spark, landing, calendar(spark, "2024-01-01", "2024-01-02"), stores(spark, 1),
        products(spark, [(1, "A", "C", "S", "1.00")]), f"{scratch}/q", f"{scratch}/c2").collect())
    assert daily.count() == 0
    assert set(counts.values()) == {0} and len(counts) == 9
