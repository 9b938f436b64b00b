"""Slow, lasting rises in a store's stock loss, which scores against recent weeks miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.calendar import week_start
from storelens.numeric import cents

#: Weeks that show what is normal for a store.
NORMAL_WEEKS = 52


def weekly_losses(shrink: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """``store_id, week, pence``: each store's loss per week (by its Sunday), where any incident has a value."""
    days = F.broadcast(dim_date.select("date_id", week_start(F.col("full_date")).alias("week")).distinct())
    return (shrink.join(days, "date_id").groupBy("store_id", "week")
            .agg(F.sum(cents(F.col("shrinkage_value"))).alias("pence")).where("pence is not null")
            .join(dim_store.select("store_id"), "store_id", "left_semi"))


def shrinkage_drift(shrink: DataFrame, dim_date: DataFrame, dim_store: DataFrame,
                    slack: float = 0.5, most: float = 3.0, alarm: float = 5.0) -> DataFrame:
    """Stretches of weeks in which a store's loss drifted above its normal level for long enough.

    A store's first ``NORMAL_WEEKS`` recorded weeks give its normal mean and
    deviation.  Each later week adds its distance from that mean in deviations
    to the drift, ``most`` at most, so that a single spike raises no alarm, and takes
    ``slack`` off it; drift never falls below zero.  A stretch lasts while drift
    is above zero, and is reported if it rises above ``alarm``.  Drift needs no loop
    over the weeks: it is their running sum less the lowest that sum has been.  Stores whose
    normal weeks are all equal, or that have no later week, have no rows.
    """
    series = Window.partitionBy("store_id").orderBy("week")  # one row per week of a store
    weekly = weekly_losses(shrink, dim_date, dim_store).withColumn("number", F.row_number().over(series))
    whole = Window.partitionBy("store_id")
    early = F.when(F.col("number") <= NORMAL_WEEKS, F.col("pence")).cast("decimal(18,0)")
    n, total = F.count(early).over(whole), F.sum(early).over(whole)
    squares = F.sum((early * early).cast("decimal(28,0)")).over(whole)
    spread = n.cast("decimal(10,0)") * squares - total * total  # exact, and zero only if all weeks are equal
    scored = (weekly.select("store_id", "week", "number", "pence", n.alias("n"), total.cast("double").alias("total"),
                            spread.cast("double").alias("spread"))
              .where((F.col("number") > NORMAL_WEEKS) & (F.col("spread") > 0))
              .withColumn("excess", F.col("pence") - F.col("total") / F.col("n"))
              .withColumn("score", F.col("excess") / F.sqrt(F.col("spread") / (F.col("n") * (F.col("n") - 1)))))
    running = F.sum(F.least("score", F.lit(most)) - slack).over(series)
    lowest = F.least(F.lit(0.0), F.min("running").over(series))
    drifting = (scored.withColumn("running", running).withColumn("drift", F.col("running") - lowest)
                .withColumn("stretch", F.count_if(F.col("drift") <= 0).over(series)).where("drift > 0"))
    return (drifting.groupBy("store_id", "stretch").agg(
                F.min("week").alias("drift_from"),
                F.min(F.when(F.col("drift") > alarm, F.col("week"))).alias("alarm_week"),
                F.max("week").alias("drift_to"), F.max("drift").alias("peak_drift"),
                (F.sum("excess") / 100).alias("excess_gbp"))
            .where("alarm_week is not null").drop("stretch"))
