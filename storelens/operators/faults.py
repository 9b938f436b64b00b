"""Reproducible sampling and fault injection for exercising the checks and detectors."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.draws import md5_prefix, uniform
from storelens.session import work_root

#: Hash buckets in which rows are counted: two digits of 2^10 each.
_DIGIT = 10


def _cut(counts: DataFrame, need: int) -> tuple[int, int] | None:
    """The first bucket at which the running row count reaches ``need``, and the rows before it.

    ``counts`` has one row per bucket (at most 2^10); None if all buckets
    together hold fewer than ``need`` rows.
    """
    upto = F.sum("rows").over(Window.orderBy("bucket"))
    reached = counts.withColumn("upto", upto).where(F.col("upto") >= need)
    first = reached.orderBy("bucket").select("bucket", F.col("upto") - F.col("rows")).first()
    return None if first is None else (first[0], first[1])


def sample_cap(df: DataFrame, n: int = 200000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement, reproducibly.

    Rows are picked in the order of a seeded 64-bit hash of their content.  One
    scan counts the rows per hash bucket (2^20 of them), which shows where the
    n-th row lies.  Rows of lower buckets are then taken as they are read; only
    the cut bucket, a millionth of the rows, is put in order, with repeated rows
    collapsed so that many copies are one row there.  The table itself is
    neither shuffled nor written.  The result depends only on its content,
    ``n`` and ``seed``.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    hashed = F.xxhash64(F.lit(seed), *columns)
    bucket = F.shiftrightunsigned(hashed, 64 - 2 * _DIGIT)
    work_root(df.sparkSession)
    # at most 2^20 small rows, read twice to find the cut
    counts = df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    high = F.shiftright("bucket", _DIGIT)
    coarse = _cut(counts.groupBy(high.alias("bucket")).agg(F.sum("rows").alias("rows")), n)
    if coarse is None:  # the table has fewer rows than asked for
        return df
    cut, before = _cut(counts.where(high == coarse[0]), n - coarse[1])
    need = n - coarse[1] - before

    edge = df.where(bucket == cut).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    order = Window.orderBy(hashed, *columns).rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("_copies").over(order), F.lit(0))
    edge = edge.withColumn("_take", F.least(F.col("_copies"), F.lit(need) - taken)).where("_take > 0")
    edge = edge.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_take").cast("int"))).alias("_copy"))
    return df.where(bucket < cut).unionByName(edge.drop("_copy"))


def inject_defects(tx: DataFrame, orphan_rate: float = 0.02, duplicate_rate: float = 0.01,
                   orphan_id: int = 9999, seed: int = 42) -> DataFrame:
    """Plant unknown products and reused transaction ids at set rates, keyed on the id."""
    tid = F.col("transaction_id")
    u = uniform(seed, "o", tid)
    v = uniform(seed, "d", tid)
    k = F.lit(1) + md5_prefix(F.concat(F.lit(f"{seed}|k|"), tid.cast("string"))) % 9
    product = F.when(u < orphan_rate, F.lit(orphan_id).cast("bigint")).otherwise(F.col("product_id"))
    new_id = F.when(v < duplicate_rate, tid - k).otherwise(tid)
    return tx.withColumn("product_id", product).withColumn("transaction_id", new_id.cast("bigint"))


def inject_spikes(shrink: DataFrame, rules: list[tuple[Column, str]] | None = None,
                  share: float = 0.05, share_factor: str = "5", seed: int = 42) -> DataFrame:
    """Multiply stock-loss values where a rule holds, then on a seeded share of rows.

    Each rule is (condition, factor); the value is rounded to pence after
    every step.  The random share is keyed on ``shrinkage_id``.
    """
    if rules is None:
        rules = [((F.col("store_id") == 1) & F.col("date_id").between(20240526, 20240601), "4.5")]
    value = F.col("shrinkage_value").cast("decimal(12,2)")
    for condition, factor in rules:
        value = F.when(condition, F.round(value * F.lit(Decimal(factor)), 2)).otherwise(value)
        value = value.cast("decimal(12,2)")
    drawn = uniform(seed, "s", F.col("shrinkage_id")) < share
    value = F.when(drawn, F.round(value * F.lit(Decimal(share_factor)), 2)).otherwise(value)
    return shrink.withColumn("shrinkage_value", value.cast("decimal(12,2)"))
