"""Data-quality checks over the star schema and a pass/fail gate.

Checks that count rule breaches make one pass over each fact, counting every
rule with ``count_if`` in a single aggregate, instead of a scan per rule.
Dimension lookups are left joins that the planner turns into broadcast hash
joins when the dimension passes its size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.numeric import from_cents, line_cents, mean_of, ratio, rounded, sum_money

SANITY_LOW = 0.03
SANITY_HIGH = 0.25
MAX_LINE = 10000
MIN_COVERAGE = 90

# Labels of the duplicate, orphan and value-rule rows.
DUPLICATE_ISSUES = (
    "Duplicate transaction_ids",
    "Duplicate labour records (same store+date)",
    "Duplicate date_ids in dim_date",
)
ORPHAN_ISSUES = (
    "Orphan: transaction -> store",
    "Orphan: transaction -> product",
    "Orphan: transaction -> date",
    "Orphan: shrinkage -> store",
)
VALUE_ISSUES = (
    "Zero or negative unit_price",
    "Zero or negative quantity",
    "Negative labour cost",
    "Future-dated transactions",
    "Net sales above max_line per transaction",
)


def till_profile(tx: DataFrame, max_line: int = MAX_LINE) -> DataFrame:
    """Per store and day: lines, rule breaches and sales in pence, from one scan.

    Several checks read only these counts; a run that performs them together
    can compute the profile once, write it, and pass it to each (``profile=``).
    """
    return tx.groupBy("store_id", "date_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("unit_price").isNull()).alias("null_price"),
        F.count_if(F.col("unit_price") <= 0).alias("bad_price"),
        F.count_if(F.col("quantity") <= 0).alias("bad_qty"),
        F.count_if(line_cents() > F.lit(max_line * 100)).alias(f"above_{max_line}"),
        F.sum(line_cents()).alias("cents"))


def _rows(one_row: DataFrame, pairs: list[tuple[str, str]], label: str, value: str) -> DataFrame:
    """Turn a one-row aggregate into (label, value) rows, one per (text, column) pair."""
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(text).alias(label), F.col(col).alias(value)) for text, col in pairs
    ])).alias("_r")).select(f"_r.{label}", f"_r.{value}")


def null_profile(tx: DataFrame, labour: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """NULL count and percentage for the key sales and labour columns."""
    def row(table: str, column: str, nulls, rows) -> Column:
        return F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        nulls.cast("bigint").alias("null_count"),
                        rounded(ratio(nulls, rows, 100)).alias("null_pct"))
    rows = F.coalesce(F.sum("rows"), F.lit(0))
    profile = till_profile(tx) if profile is None else profile
    tx_part = profile.agg(
        rows.alias("n"),
        F.coalesce(F.sum(F.when(F.col("date_id").isNull(), F.col("rows"))), F.lit(0)).alias("d"),
        F.coalesce(F.sum(F.when(F.col("store_id").isNull(), F.col("rows"))), F.lit(0)).alias("s"),
        F.coalesce(F.sum("null_price"), F.lit(0)).alias("p"))
    tx_rows = tx_part.select(F.explode(F.array(
        row("fact_transactions", "date_id", F.col("d"), F.col("n")),
        row("fact_transactions", "store_id", F.col("s"), F.col("n")),
        row("fact_transactions", "unit_price", F.col("p"), F.col("n")))).alias("_r")).select("_r.*")
    labour_rows = labour.agg(F.count(F.lit(1)).alias("n"),
                             F.count_if(F.col("total_labour_cost").isNull()).alias("c")).select(
        F.explode(F.array(row("fact_labour", "total_labour_cost", F.col("c"), F.col("n")))).alias("_r")
    ).select("_r.*")
    return tx_rows.unionByName(labour_rows)


def _key_counts(df: DataFrame, keys: dict[str, str]) -> DataFrame:
    """(kind, key, rows): rows per distinct value of each key column, from one scan.

    Each row is fanned out to one (kind, key) pair per key column inside the
    scan stage, and the partial aggregation collapses repeats before the
    shuffle, so only distinct keys travel and a hot key costs one row per task.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(col).cast("bigint").alias("key"))
        for kind, col in keys.items()]))
    return (df.select(pairs.alias("_k")).select("_k.*")
            .groupBy("kind", "key").agg(F.count(F.lit(1)).alias("rows")))


def orphan_counts(tx: DataFrame, shrink: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                  dim_date: DataFrame) -> DataFrame:
    """Fact rows whose store, product or date key is NULL or finds no dimension row.

    Fact keys are counted first (one scan of each fact, distinct keys only),
    and only those counts meet the dimensions, in one anti join on
    (kind, key); a NULL key never matches, so it counts as an orphan.
    """
    fact_keys = (_key_counts(tx, {"tx_store": "store_id", "tx_product": "product_id",
                                  "tx_date": "date_id"})
                 .unionByName(_key_counts(shrink, {"loss_store": "store_id"})))
    known = (dim_store.select(F.lit("tx_store").alias("kind"), F.col("store_id").cast("bigint").alias("key"))
             .unionByName(dim_product.select(F.lit("tx_product").alias("kind"),
                                             F.col("product_id").cast("bigint").alias("key")))
             .unionByName(dim_date.select(F.lit("tx_date").alias("kind"),
                                          F.col("date_id").cast("bigint").alias("key")))
             .unionByName(dim_store.select(F.lit("loss_store").alias("kind"),
                                           F.col("store_id").cast("bigint").alias("key")))
             .distinct())
    orphans = fact_keys.join(known, ["kind", "key"], "left_anti")
    kinds = ["tx_store", "tx_product", "tx_date", "loss_store"]
    counts = orphans.agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rows"))), F.lit(0))
                           .cast("bigint").alias(k) for k in kinds])
    return _rows(counts, list(zip(ORPHAN_ISSUES, kinds)), "issue_type", "record_count")


def duplicate_counts(tx: DataFrame, labour: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Surplus rows per business key; a row with a NULL key part counts as surplus."""
    def surplus(df: DataFrame, keys: list[str], label: str) -> DataFrame:
        return df.agg((F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in keys]))
                      .alias("duplicate_count")).select(F.lit(label).alias("issue"), "duplicate_count")
    return (surplus(tx, ["transaction_id"], DUPLICATE_ISSUES[0])
            .unionByName(surplus(labour, ["store_id", "date_id"], DUPLICATE_ISSUES[1]))
            .unionByName(surplus(dim_date, ["date_id"], DUPLICATE_ISSUES[2])))


def impossible_values(tx: DataFrame, labour: DataFrame, dim_date: DataFrame, as_of=None,
                      max_line: int = MAX_LINE, profile: DataFrame | None = None) -> DataFrame:
    """Rows breaking basic value rules; a NULL operand breaks no rule.

    ``as_of`` defaults to today.  The rules are counted per store and day in
    one scan (the till profile), and only those counts meet the calendar to
    judge future dates, so keys missing from the calendar never count as future.
    A ready ``profile`` must have been taken with the same ``max_line``.
    """
    today = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    days = dim_date.select("date_id", "full_date").distinct()
    negative_cost = labour.agg(F.count_if(F.col("total_labour_cost") < 0)).scalar()
    profile = till_profile(tx, max_line) if profile is None else profile
    counts = profile.join(days, "date_id", "left").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
          for name, c in (("price", "bad_price"), ("qty", "bad_qty"), ("big", f"above_{max_line}"))],
        F.coalesce(F.sum(F.when(F.col("full_date") > today, F.col("rows"))), F.lit(0))
        .cast("bigint").alias("future")).withColumn("neg", negative_cost)
    return _rows(counts, list(zip(VALUE_ISSUES, ["price", "qty", "neg", "future", "big"])),
                 "issue", "count")


def date_gaps(dim_date: DataFrame, as_written: bool = False) -> DataFrame:
    """Gaps between consecutive calendar dates, reported at the date that ends each gap.

    By default all distinct days are compared, so only missing days show.
    ``as_written=True`` first drops weekends and holidays (keeping repeated
    rows), so every weekend and holiday also shows as a gap.  The calendar has
    one row per day, so the single ordered window stays small at any scale.
    """
    if as_written:
        days = dim_date.filter((F.col("is_weekend") == F.lit(False))
                               & (F.col("is_bank_holiday") == F.lit(False))).select("full_date")
    else:
        days = dim_date.select("full_date").distinct()
    prev = F.lag("full_date").over(Window.orderBy("full_date"))
    paired = days.select(F.col("full_date").alias("gap_after_this_date"), prev.alias("prev_date"))
    gap = F.datediff("gap_after_this_date", "prev_date")
    return (paired.withColumn("gap_days", gap.cast("int"))
            .filter(F.col("gap_days") > 1))


def store_coverage(tx: DataFrame, dim_store: DataFrame, dim_date: DataFrame,
                   as_written: bool = False, profile: DataFrame | None = None) -> DataFrame:
    """Share of weekday trading days on which each store sold anything.

    Both sides count calendar weekdays (holidays included).  ``as_written=True``
    counts every distinct sale day in the numerator, weekends and unknown dates
    included, against weekday calendar rows counted with repeats.
    """
    weekdays = dim_date.filter(F.col("is_weekend") == F.lit(False))
    profile = till_profile(tx) if profile is None else profile
    store_days = profile.select("store_id", "date_id").filter(F.col("date_id").isNotNull())
    if as_written:
        total = weekdays.agg(F.count(F.lit(1))).scalar()
    else:
        weekday_keys = weekdays.select("date_id").distinct()
        store_days = store_days.join(weekday_keys, "date_id", "left_semi")
        total = weekday_keys.agg(F.count(F.lit(1))).scalar()
    per_store = store_days.groupBy("store_id").agg(F.count(F.lit(1)).alias("days"))
    days = F.coalesce(F.col("days"), F.lit(0)).cast("bigint")
    return (dim_store.select("store_id", "store_name").join(per_store, "store_id", "left")
            .select("store_id", "store_name", days.alias("days_with_transactions"),
                    total.cast("bigint").alias("total_trading_days"))
            .withColumn("coverage_pct", rounded(ratio(F.col("days_with_transactions"),
                                                      F.col("total_trading_days"), 100), 1)))


def labour_sales_sanity(tx: DataFrame, labour: DataFrame, low: float = SANITY_LOW,
                        high: float = SANITY_HIGH, as_written: bool = False,
                        profile: DataFrame | None = None) -> DataFrame:
    """Store-days whose labour cost is implausibly high or low against the day's sales.

    Both facts are summed to store-day before they meet.  ``as_written=True``
    reproduces the legacy check, which joined labour to every sales line and
    so scaled labour by the line count and sales by the labour row count.
    """
    keyed = F.col("store_id").isNotNull() & F.col("date_id").isNotNull()
    profile = till_profile(tx) if profile is None else profile
    sales = profile.filter(keyed).select(
        "store_id", "date_id", from_cents(F.col("cents")).alias("S"), F.col("rows").alias("N"))
    cost = (labour.filter(keyed).groupBy("store_id", "date_id")
            .agg(sum_money(F.col("total_labour_cost")).alias("C"), F.count(F.lit(1)).alias("k")))
    if as_written:
        joined = sales.join(cost, ["store_id", "date_id"], "left")
        k = F.coalesce(F.col("k"), F.lit(0))
        S = F.when(k > 0, F.col("S") * k).otherwise(F.col("S"))
        L = F.when(k > 0, F.col("C") * F.col("N"))
    else:
        joined = sales.join(cost, ["store_id", "date_id"])
        S, L = F.col("S"), F.col("C")
    share = ratio(L, S)
    flag = F.when(share > F.lit(high), "LABOUR HIGH").when(share < F.lit(low), "LABOUR LOW")
    return (joined.select("date_id", "store_id",
                          rounded(S).alias("net_sales"), rounded(L).alias("labour_cost"),
                          rounded(ratio(L, S, 100)).alias("labour_pct"), flag.alias("dq_flag"))
            .filter(F.col("dq_flag").isNotNull()))


def quality_summary(tx: DataFrame, shrink: DataFrame, labour: DataFrame) -> DataFrame:
    """Eight headline load metrics as (metric, value) rows.

    The till lines are read once: each line yields its store, product and
    date key (with its value on the date key only), and one aggregate over
    (kind, key) gives rows, distinct keys and daily sales together.
    """
    def pair(kind: str, key: str, value):
        return F.struct(F.lit(kind).alias("kind"), F.col(key).cast("bigint").alias("key"),
                        value.cast("long").alias("v"))
    pairs = F.explode(F.array(pair("s", "store_id", F.lit(None)), pair("p", "product_id", F.lit(None)),
                              pair("d", "date_id", line_cents())))
    keys = (tx.select(pairs.alias("_k")).select("_k.*")
            .groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("v")))
    is_date, named = F.col("kind") == "d", F.col("key").isNotNull()
    daily = F.when(is_date, from_cents(F.col("v")))
    one = keys.agg(
        F.coalesce(F.sum(F.when(is_date, F.col("n"))), F.lit(0)).alias("rows"),
        F.count_if(is_date & named).alias("dates"),
        F.count_if((F.col("kind") == "s") & named).alias("stores"),
        F.count_if((F.col("kind") == "p") & named).alias("products"),
        F.sum(daily).alias("total"),
        mean_of(F.sum(daily), F.count(daily)).alias("avg_daily"),
    ).select("*", shrink.agg(sum_money(F.col("shrinkage_value"))).scalar().alias("loss"),
             labour.agg(sum_money(F.col("total_labour_cost"))).scalar().alias("cost"))
    metrics = [
        ("Total transactions loaded", F.col("rows").cast("double")),
        ("Distinct stores", F.col("stores").cast("double")),
        ("Distinct products", F.col("products").cast("double")),
        ("Date range (days)", F.col("dates").cast("double")),
        ("Total net sales (GBP)", rounded(F.col("total"))),
        ("Avg daily sales (GBP)", rounded(F.col("avg_daily"))),
        ("Total shrinkage (GBP)", rounded(F.col("loss"))),
        ("Total labour cost (GBP)", rounded(F.col("cost"))),
    ]
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in metrics
    ])).alias("_r")).select("_r.*")


def quality_gate(results: dict[str, DataFrame], min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One (check, violations, passed) row per check result.

    Counting checks fail on any counted row, listing checks on any listed row
    and coverage on any store below ``min_coverage`` percent (or unknown).
    """
    def count_of(name: str, column: str | None = None, condition: Column | None = None) -> DataFrame:
        df = results[name]
        if column is not None:
            agg = F.coalesce(F.sum(column), F.lit(0))
        elif condition is not None:
            agg = F.count_if(condition)
        else:
            agg = F.count(F.lit(1))
        return df.agg(agg.cast("bigint").alias("violations")).select(
            F.lit(name).alias("check"), "violations")
    parts = [
        count_of("null_profile", "null_count"),
        count_of("orphan_counts", "record_count"),
        count_of("duplicate_counts", "duplicate_count"),
        count_of("impossible_values", "count"),
        count_of("date_gaps"),
        count_of("store_coverage", condition=F.coalesce(
            F.col("coverage_pct") < F.lit(min_coverage), F.lit(True))),
        count_of("labour_sales_sanity"),
    ]
    gate = parts[0]
    for part in parts[1:]:
        gate = gate.unionByName(part)
    return gate.withColumn("passed", F.col("violations") == 0)


def run_checks(tx: DataFrame, labour: DataFrame, shrink: DataFrame, dim_date: DataFrame,
               dim_store: DataFrame, dim_product: DataFrame, as_of=None,
               profile: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seven validation checks with their defaults, keyed by check name.

    ``profile``, the till profile of ``tx`` when already computed, saves four
    of the checks their own pass over the till lines.
    """
    return {
        "null_profile": null_profile(tx, labour, profile=profile),
        "orphan_counts": orphan_counts(tx, shrink, dim_store, dim_product, dim_date),
        "duplicate_counts": duplicate_counts(tx, labour, dim_date),
        "impossible_values": impossible_values(tx, labour, dim_date, as_of=as_of, profile=profile),
        "date_gaps": date_gaps(dim_date),
        "store_coverage": store_coverage(tx, dim_store, dim_date, profile=profile),
        "labour_sales_sanity": labour_sales_sanity(tx, labour, profile=profile),
    }


def arrival_lag_profile(tx: DataFrame) -> DataFrame:
    """How late till lines reach the warehouse, per load day.

    The lag is whole days from the sale's date key to the day of its load
    time (UTC).  Per load day: lines, lines loaded the same day or earlier,
    the next day, two or more days late, with an unreadable sale date, and the
    longest lag.  Lines without a load time form one group with a NULL day.
    """
    sale_day = F.to_date(F.try_to_timestamp(F.col("date_id").cast("string"), F.lit("yyyyMMdd")))
    # the UTC day of the load time, whatever the session's time zone
    load_day = F.date_add(F.lit("1970-01-01").cast("date"),
                          F.floor(F.unix_seconds("load_timestamp") / 86400).cast("int"))
    lag = F.datediff(load_day, sale_day)
    lines = tx.select(load_day.alias("load_date"), lag.alias("lag"))
    return lines.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("lag") <= 0).alias("same_day"),
        F.count_if(F.col("lag") == 1).alias("next_day"),
        F.count_if(F.col("lag") >= 2).alias("late"),
        F.count_if(F.col("lag").isNull()).alias("unknown_lag"),
        F.max("lag").alias("max_lag_days"))
