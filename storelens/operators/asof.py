"""As-of joins: each event with the latest state known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.numeric import cents, from_cents

#: Parts into which events without a usable key or time are dealt.
_SPREAD = 4096


def latest_at(events: DataFrame, states: DataFrame, by: list[str], at: str) -> DataFrame:
    """Every event once, with the column ``state``: the last state at or before its time ``at``.

    ``by`` names the key columns and ``at`` the time column in both tables;
    ``state`` is a struct of all columns of ``states`` but the keys, and null
    if there is none.  A null key or time matches nothing.  ``states`` should have one row
    per key and time; of several, an arbitrary one counts.

    Both tables are merged in time order and each event takes the state last
    seen, so no event meets more than one state.  The table is split by the whole
    key; events that can't match are spread evenly.
    """
    usable = F.lit(True)
    for name in (*by, at):
        usable = usable & F.col(name).isNotNull()
    event = F.struct(*[F.col(f"`{name}`") for name in events.columns])
    asked = events.select(*by, at, F.lit(1).alias("_kind"), event.alias("_event"), F.when(
        ~usable, F.xxhash64(event) % _SPREAD).alias("_part"))
    known = states.where(usable).select(*by, at, F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("_part"),
                                        F.struct(*[c for c in states.columns if c not in by]).alias("state"))
    series = Window.partitionBy(*by, "_part").orderBy(at, "_kind")
    merged = asked.unionByName(known, allowMissingColumns=True)
    return (merged.withColumn("state", F.last("state", ignorenulls=True).over(series)).where("_kind = 1")
            .select("_event.*", F.when(F.col("_part").isNull(), F.col("state")).alias("state")))


def last_prices(tx: DataFrame, dim_date: DataFrame) -> DataFrame:
    """``store_id, product_id, full_date, selling_price``: the last price charged on each day of sale.

    Within a day the latest hour counts (an unknown hour is the earliest), then the highest price.
    """
    days = F.broadcast(dim_date.select("date_id", "full_date").distinct())  # one row per calendar day
    latest = F.max(F.struct("transaction_hour", "unit_price"))
    return (tx.where("unit_price > 0").join(days, "date_id").groupBy("store_id", "product_id", "full_date")
            .agg(latest.getField("unit_price").alias("selling_price")))


def loss_at_selling_price(shrink: DataFrame, tx: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each stock-loss incident valued at the price its store last charged for the product.

    Only prices of the incident's day or earlier count, however old; without
    one, or without a product, units or a known date, the value is null.
    Till lines are first reduced to one price per store, product and day.
    """
    days = F.broadcast(dim_date.select("date_id", "full_date").distinct())
    incidents = (shrink.join(days, "date_id", "left")
                 .select("shrinkage_id", "store_id", "product_id", "full_date", "shrinkage_units"))
    priced = latest_at(incidents, last_prices(tx, dim_date), ["store_id", "product_id"], "full_date")
    price = F.col("state.selling_price")
    return priced.select("shrinkage_id", "store_id", "product_id", F.col("state.full_date").alias("priced_on"),
                         price.alias("selling_price"),
                         from_cents(F.col("shrinkage_units").cast("long") * cents(price)).alias("loss_at_selling_price"))
