"""Exact money arithmetic against Python's Decimal, on random and tie-breaking values."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from storelens.numeric import from_cents, line_cents, mean_of, ratio, rounded


def _half_up(value: Decimal, places: int) -> float:
    return float(value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_ratios_round_half_away_from_zero(spark):
    rng = random.Random(5)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(-10**7, 10**7) or 1) for _ in range(3000)]
    # exact ties at every scale used: x.xx5 percentages and x.xxx5 loss rates
    pairs += [(1, 8), (-1, 8), (1, 16), (-3, 16), (1, 400), (12345, 100000), (5, 1000), (-5, 1000)]
    df = spark.createDataFrame([(Decimal(n) / 100, Decimal(d) / 100) for n, d in pairs],
                               "n decimal(18,2), d decimal(18,2)")
    got = df.select(rounded(ratio(F.col("n"), F.col("d"), 100)).alias("p2"),
                    rounded(ratio(F.col("n"), F.col("d"), 100), 3).alias("p3"),
                    rounded(ratio(F.col("n"), F.col("d")), 2).alias("r")).collect()
    for (n, d), row in zip(pairs, got):
        exact = Decimal(n) / Decimal(d)
        assert row.p2 == _half_up(exact * 100, 2)
        assert row.p3 == _half_up(exact * 100, 3)
        assert row.r == _half_up(exact, 2)


def test_zero_divisor_gives_null(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("0.00")), (Decimal("1.00"), None)],
                               "n decimal(18,2), d decimal(18,2)")
    assert [r[0] for r in df.select(ratio(F.col("n"), F.col("d"))).collect()] == [None, None]


def test_pence_sums_and_means_are_exact(spark):
    rng = random.Random(9)
    rows = [(rng.randint(-3, 4000), Decimal(rng.randint(0, 9_999_999)) / 100) for _ in range(5000)]
    rows.append((None, Decimal("1.00")))
    df = spark.createDataFrame(rows, "quantity int, unit_price decimal(8,2)")
    total, mean = df.agg(from_cents(F.sum(line_cents())),
                         rounded(mean_of(from_cents(F.sum(line_cents())), F.count(line_cents())))).first()
    values = [q * p for q, p in rows if q is not None]
    assert total == sum(values)
    assert mean == _half_up(sum(values) / len(values), 2)
