"""Stock-loss (shrinkage) reports and anomaly detection.

Weekly loss per store is scored against the store's own history, either a
rolling window of previous weeks or the whole history.  Means and deviations
come from exact decimal moments (count, sum, sum of squares) taken over the
window, so the variance can never go negative and the result does not depend
on the order Spark feeds rows to the frame.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.numeric import cents, mean_of, money, ratio, round_double, rounded, sum_money
from storelens.numeric import from_cents, line_cents, sum_line_values
from storelens.operators.sales import (daily_store_loss, daily_store_sales, fiscal_weeks, store_names,
                                       weekly_totals)

ALERT_BANDS = (2.0, 2.5, 3.0)
LOSS_BENCHMARK = 0.015
_X = "decimal(18,2)"


def weekly_shrinkage(shrink: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Weekly stock-loss value, units and incident count per store."""
    weekly = weekly_totals(shrink, dim_date, {
        "shrinkage_value": sum_money(F.col("shrinkage_value")),
        "shrinkage_units": F.sum("shrinkage_units"),
        "incident_count": F.count(F.lit(1))})
    return weekly.join(store_names(dim_store), "store_id").select(
        "store_id", "year", "fiscal_week", "store_name", "region",
        money(F.col("shrinkage_value")).alias("shrinkage_value"),
        F.col("shrinkage_units").cast("bigint").alias("shrinkage_units"),
        F.col("incident_count").cast("bigint").alias("incident_count"))


def _moments(x: Column, window) -> tuple[Column, Column, Column]:
    """Count, exact sum and exact sum of squares of the non-NULL values in a frame."""
    xd = x.cast(_X)
    return (F.count(xd).over(window), F.sum(xd).over(window), F.sum(xd * xd).over(window))


def _mean(n: Column, s1: Column) -> Column:
    return F.when(n > 0, s1.cast("double") / n.cast("double"))


def _stddev(n: Column, s1: Column, s2: Column, sample: bool) -> Column:
    """Standard deviation from exact moments; the numerator n*s2 - s1^2 is exact and >= 0."""
    spread = (n.cast("decimal(20,0)") * s2 - s1 * s1).cast("double")
    if sample:
        return F.when(n > 1, F.sqrt(spread / (n * (n - 1)).cast("double")))
    return F.when(n > 0, F.sqrt(spread / (n * n).cast("double")))


def _exact_excess(x: Column, window) -> tuple[Column, Column]:
    """``over`` = n*x - s1 and ``spread`` = n*s2 - s1^2 over the frame, in whole pence without rounding."""
    pence = cents(x.cast(_X)).cast("decimal(18,0)")
    n = F.count(pence).over(window).cast("decimal(10,0)")
    s1 = F.sum(pence).over(window).cast("decimal(18,0)")
    s2 = F.sum((pence * pence).cast("decimal(28,0)")).over(window).cast("decimal(28,0)")
    return ((n * pence - s1).cast("decimal(18,0)").alias("over"),
            ((n * s2).cast("decimal(38,0)") - (s1 * s1).cast("decimal(38,0)")).cast("decimal(32,0)").alias("spread"))


def rolling_baseline(weekly: DataFrame, window: int = 12) -> DataFrame:
    """Mean, sample deviation and count of each store's previous ``window`` recorded weeks.

    The frame counts rows, not calendar weeks: weeks without incidents are
    skipped.  Each window partition is one store's weekly rows.
    """
    frame = (Window.partitionBy("store_id").orderBy("year", "fiscal_week")
             .rowsBetween(-window, -1))
    n, s1, s2 = _moments(F.col("shrinkage_value"), frame)
    return weekly.select(
        "store_id", "year", "fiscal_week", "store_name", "region",
        money(F.col("shrinkage_value")).alias("shrinkage_value"),
        _mean(n, s1).alias("rolling_avg_12w"),
        _stddev(n, s1, s2, sample=True).alias("rolling_stddev_12w"),
        n.cast("bigint").alias("weeks_of_history"))


def rolling_zscores(baseline: DataFrame, min_history: int = 4) -> DataFrame:
    """Score weeks with at least ``min_history`` weeks of history against their baseline."""
    x = F.col("shrinkage_value").cast("double")
    avg, sd = F.col("rolling_avg_12w"), F.col("rolling_stddev_12w")
    z = F.when(sd != 0, (x - avg) / sd)
    return baseline.filter(F.col("weeks_of_history") >= min_history).select(
        "store_id", "year", "fiscal_week", "store_name", "region",
        rounded(F.col("shrinkage_value")).alias("shrinkage_value"),
        round_double(avg).alias("baseline_avg"),
        round_double(sd).alias("baseline_stddev"),
        "weeks_of_history",
        round_double(z).alias("z_score"))


def label_alerts(scores: DataFrame, bands: tuple[float, float, float] = ALERT_BANDS) -> DataFrame:
    """Every scored week in the alert layout, ``alert_level`` NULL where no alert is due.

    The rounded z-score decides: CRITICAL, HIGH, ELEVATED on the high side,
    UNUSUALLY LOW on the low side.
    """
    elevated, high, critical = bands
    z = F.col("z_score")
    level = (F.when(z >= critical, "CRITICAL").when(z >= high, "HIGH")
             .when(z >= elevated, "ELEVATED").when(z <= -elevated, "UNUSUALLY LOW"))
    return scores.select(
        "store_id", "year", "fiscal_week", "store_name", "region",
        F.col("shrinkage_value").alias("this_week_gbp"),
        F.col("baseline_avg").alias("normal_gbp"),
        round_double(F.col("shrinkage_value") - F.col("baseline_avg")).alias("variance_vs_baseline_gbp"),
        "z_score",
        F.col("weeks_of_history").alias("baseline_weeks"),
        level.alias("alert_level"))


def shrinkage_alerts(scores: DataFrame, bands: tuple[float, float, float] = ALERT_BANDS) -> DataFrame:
    """Label scored weeks far above or below their baseline, on the rounded z-score; others drop."""
    return label_alerts(scores, bands).filter(F.col("alert_level").isNotNull())


def history_zscore_alerts(weekly: DataFrame, bands: tuple[float, float, float] = ALERT_BANDS) -> DataFrame:
    """Flag weeks whose loss is high against the store's whole history, current week included.

    Uses the population deviation and the unrounded z-score; only the high
    side is reported.  Bands are tested on exact decimals, because a week
    exactly on a band belongs to it: with n weeks of sum s1 and sum of squares
    s2, z >= b where (n*x - s1)^2 >= b^2 * (n*s2 - s1^2).
    """
    whole = Window.partitionBy("store_id")
    n, s1, s2 = _moments(F.col("shrinkage_value"), whole)
    x = F.col("shrinkage_value").cast("double")
    scored = weekly.select(
        "store_id", "year", "fiscal_week", "store_name", "region", x.alias("x"),
        _mean(n, s1).alias("m"), _stddev(n, s1, s2, sample=False).alias("d"),
        *_exact_excess(F.col("shrinkage_value"), whole))
    z = F.when(F.col("d") != 0, (F.col("x") - F.col("m")) / F.col("d"))
    reaches = [(F.col("over") > 0) & (F.col("spread") > 0)
               & (F.col("over") * F.col("over") >= F.lit(Decimal(str(band)) ** 2) * F.col("spread"))
               for band in bands]
    flagged = scored.withColumn("z", z).filter(reaches[0])
    level = F.when(reaches[2], "CRITICAL").when(reaches[1], "HIGH ALERT").otherwise("ELEVATED")
    return flagged.select(
        "store_id", "year", "fiscal_week", "store_name", "region",
        round_double(F.col("x")).alias("shrinkage_gbp"),
        round_double(F.col("m")).alias("store_baseline_gbp"),
        round_double(F.col("x") - F.col("m")).alias("variance_gbp"),
        round_double(F.col("z")).alias("z_score"),
        level.alias("alert_level"))


def alert_counts(alerts: DataFrame) -> DataFrame:
    """One row: total alerts and the count at each whole-history alert level."""
    level = F.col("alert_level")
    return alerts.agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(level == "CRITICAL").alias("critical"),
        F.count_if(level == "HIGH ALERT").alias("high_alert"),
        F.count_if(level == "ELEVATED").alias("elevated"))


def shrinkage_by_cause(shrink: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Monthly stock loss by region and cause, ranked within each region by total.

    Incidents are summed per store, month and cause before meeting the store
    list; the rank window runs over one region's (cause, month) rows.
    """
    # one row per calendar day: bounded by the trading span, so broadcast
    months = F.broadcast(dim_date.select("date_id", "month_name", "year").distinct())
    per_store = (shrink.select("date_id", "store_id", "cause_code", cents(F.col("shrinkage_value")).alias("v"))
                 .join(months, "date_id")
                 .groupBy("store_id", "cause_code", "month_name", "year")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("v"), F.count("v").alias("valued")))
    grouped = (per_store.join(dim_store.select("store_id", "region"), "store_id")
               .groupBy("region", "cause_code", "month_name", "year").agg(
                   F.sum("n").alias("incident_count"),
                   from_cents(F.sum("v")).alias("total"),
                   F.sum("valued").alias("valued")))
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.col("total").desc_nulls_last()))
    return grouped.select(
        "region", "cause_code", "month_name", "year", "incident_count",
        rounded(F.col("total")).alias("total_shrinkage_gbp"),
        rounded(mean_of(F.col("total"), F.col("valued"))).alias("avg_per_incident_gbp"),
        rank.cast("int").alias("rank_by_region"))


def _benchmark(loss: Column, sales: Column, limit: float) -> Column:
    return F.when(ratio(loss, sales) > F.lit(limit), "ABOVE THRESHOLD").otherwise("WITHIN BENCHMARK")


def shrinkage_rate(tx: DataFrame, shrink: DataFrame, dim_date: DataFrame, dim_store: DataFrame,
                   limit: float = LOSS_BENCHMARK) -> DataFrame:
    """Weekly stock loss as a share of the same week's net sales, against a benchmark."""
    sales = weekly_totals(tx, dim_date, {"S": sum_line_values()})
    loss = weekly_totals(shrink, dim_date, {"K": sum_money(F.col("shrinkage_value"))})
    both = sales.join(loss, ["store_id", "year", "fiscal_week"]).join(store_names(dim_store), "store_id")
    S, K = F.col("S"), F.col("K")
    return both.select(
        "store_id", "year", "fiscal_week", "store_name", "region",
        rounded(S).alias("net_sales"),
        rounded(K).alias("shrinkage_gbp"),
        rounded(ratio(K, S, 100), 3).alias("shrinkage_pct"),
        _benchmark(K, S, limit).alias("benchmark_status"))


def shrinkage_rate_as_written(tx: DataFrame, shrink: DataFrame, dim_date: DataFrame,
                              dim_store: DataFrame, limit: float = LOSS_BENCHMARK) -> DataFrame:
    """The legacy loss-rate report: one day's loss against that same day's sales only."""
    sales = daily_store_sales(tx).select("store_id", "date_id", F.col("sales").alias("S"))
    loss = daily_store_loss(shrink).select("store_id", "date_id", F.col("loss").alias("K"))
    days = dim_date.select("date_id", "fiscal_week").distinct()
    both = (sales.join(loss, ["store_id", "date_id"]).join(days, "date_id")
            .join(store_names(dim_store), "store_id"))
    S, K = F.col("S"), F.col("K")
    return both.select(
        "store_id", "date_id", "store_name", "region", "fiscal_week",
        rounded(S).alias("net_sales"),
        rounded(K).alias("shrinkage_gbp"),
        rounded(ratio(K, S, 100), 3).alias("shrinkage_pct"),
        _benchmark(K, S, limit).alias("benchmark_status"))


def _stacked_facts(tx: DataFrame, labour: DataFrame | None, shrink: DataFrame) -> DataFrame:
    """Fact rows of each kind stacked into one frame of pence measures.

    A union followed by one aggregate replaces full outer joins between the
    facts: one shuffle instead of one per join.
    """
    none = F.lit(None).cast("long")
    parts = [tx.select("store_id", "date_id", line_cents().alias("sales"), none.alias("labour"),
                       none.alias("loss"), F.lit(0).alias("incidents"))]
    if labour is not None:
        parts.append(labour.select("store_id", "date_id", none.alias("sales"),
                                   cents(F.col("total_labour_cost")).alias("labour"), none.alias("loss"),
                                   F.lit(0).alias("incidents")))
    parts.append(shrink.select("store_id", "date_id", none.alias("sales"), none.alias("labour"),
                               cents(F.col("shrinkage_value")).alias("loss"), F.lit(1).alias("incidents")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked


def region_month_loss_rate(tx: DataFrame, shrink: DataFrame, dim_date: DataFrame,
                           dim_store: DataFrame) -> DataFrame:
    """Monthly net sales, stock loss and loss rate per region (months in either fact).

    Both facts are stacked and summed per store and month (the calendar is
    broadcast into the scan stage) before meeting the store list, so a store
    list too large to broadcast is joined to store-months, not to lines.
    """
    # one row per calendar day: bounded by the trading span, so broadcast
    months = F.broadcast(dim_date.select("date_id", "year", "month_number").distinct())
    per_store = (_stacked_facts(tx, None, shrink).join(months, "date_id")
                 .groupBy("store_id", "year", "month_number")
                 .agg(F.sum("sales").alias("sales"), F.sum("loss").alias("loss")))
    grouped = (per_store.join(dim_store.select("store_id", "region"), "store_id")
               .groupBy("region", "year", "month_number")
               .agg(from_cents(F.sum("sales")).alias("S"), from_cents(F.sum("loss")).alias("K")))
    S, K = F.col("S"), F.col("K")
    return grouped.select(
        "region", "year", "month_number",
        rounded(S).alias("net_sales"),
        rounded(K).alias("shrinkage_gbp"),
        rounded(ratio(K, S, 100), 3).alias("shrinkage_pct"))


def store_week_scorecard(tx: DataFrame, labour: DataFrame, shrink: DataFrame,
                         dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """One row per store and fiscal week in any fact: sales, labour share and loss rate."""
    weekly = weekly_totals(_stacked_facts(tx, labour, shrink), dim_date, {
        "S": from_cents(F.sum("sales")), "L": from_cents(F.sum("labour")), "K": from_cents(F.sum("loss")),
        "incident_count": F.sum("incidents")})
    grouped = weekly.join(store_names(dim_store), "store_id")
    S, L, K = F.col("S"), F.col("L"), F.col("K")
    return grouped.select(
        "store_id", "year", "fiscal_week", "store_name", "region",
        rounded(S).alias("net_sales"),
        rounded(L).alias("labour_cost"),
        rounded(ratio(L, S, 100)).alias("labour_cost_pct"),
        rounded(K).alias("shrinkage_gbp"),
        rounded(ratio(K, S, 100), 3).alias("shrinkage_pct"),
        F.col("incident_count").cast("bigint").alias("incident_count"))


def shrinkage_by_detection(shrink: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Stock loss by how it was detected, per region and calendar month.

    Incidents join the calendar and stores (others drop); texts group as
    stored, NULL as its own group.  ``share_of_month_pct`` is the method's
    share of the region's loss that month, from unrounded sums; the window
    runs over a region-month's few detection methods.  Incidents are summed
    per store, month and method before meeting the store list.
    """
    # one row per calendar day: bounded by the trading span, so broadcast
    months = F.broadcast(dim_date.select("date_id", "year", "month_number").distinct())
    per_store = (shrink.select("date_id", "store_id", "detected_by", cents(F.col("shrinkage_value")).alias("v"))
                 .join(months, "date_id")
                 .groupBy("store_id", "year", "month_number", "detected_by")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("v")))
    grouped = (per_store.join(dim_store.select("store_id", "region"), "store_id")
               .groupBy("region", "year", "month_number", "detected_by")
               .agg(F.sum("n").alias("incident_count"), from_cents(F.sum("v")).alias("K")))
    month_total = F.sum("K").over(Window.partitionBy("region", "year", "month_number"))
    return grouped.select(
        "region", "year", "month_number", "detected_by", "incident_count",
        rounded(F.col("K")).alias("shrinkage_gbp"),
        rounded(ratio(F.col("K"), month_total, 100)).alias("share_of_month_pct"))


def shrinkage_alert_causes(alerts: DataFrame, weekly: DataFrame, shrink: DataFrame, dim_date: DataFrame,
                           dim_product: DataFrame, window: int = 12) -> DataFrame:
    """Every alert broken down by cause and product category, against the same group's normal week.

    ``weekly`` is the weekly loss that ``alerts`` were raised on, with the same ``window``.  A
    group's ``excess_gbp`` is its loss in the alert's week less its mean over the
    baseline weeks, so an alert's groups add up to its distance from the baseline.  Each
    alert meets only the weeks of its own store and window.
    """
    keys = ["store_id", "year", "fiscal_week"]
    numbered = weekly.select(*keys, F.row_number().over(
        Window.partitionBy("store_id").orderBy("year", "fiscal_week")).alias("number"))
    cause = F.upper(F.trim("cause_code")).alias("cause_code")
    groups = (shrink.join(fiscal_weeks(dim_date), "date_id").join(dim_product.select("product_id", "category"), "product_id", "left")
              .groupBy(*keys, cause, "category").agg(F.sum(cents(F.col("shrinkage_value"))).alias("pence"))
              .where("pence is not null").join(numbered, keys).select("store_id", "number", "cause_code", "category", "pence"))
    spread = (alerts.select(*keys, "baseline_weeks").join(numbered, keys)
              .withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(window))))
              .withColumn("number", F.col("number") - F.col("back")))
    this_week = F.coalesce(F.sum(F.when(F.col("back") == 0, F.col("pence"))), F.lit(0)) / 100
    normal = F.coalesce(F.sum(F.when(F.col("back") > 0, F.col("pence"))), F.lit(0)) / 100 / F.col("baseline_weeks")
    return (spread.join(groups, ["store_id", "number"]).groupBy(*keys, "baseline_weeks", "cause_code", "category")
            .agg(this_week.alias("this_week_gbp"), normal.alias("normal_gbp")).drop("baseline_weeks")
            .withColumn("excess_gbp", F.col("this_week_gbp") - F.col("normal_gbp")))
