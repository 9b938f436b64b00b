"""Exact money arithmetic.

Money is summed as whole pence in 64-bit integers: a till line's value
(quantity times a two-place price) needs 19 digits as a decimal, past the
18 that Spark keeps in a primitive long, so decimal sums would box every
value.  Sums of pence stay primitive inside whole-stage code generation and
are exact; they turn back into ``decimal(38,2)`` after aggregation, and
rounding is half away from zero (Spark's decimal rounding).  Ratios divide
decimals cast to ``decimal(18,2)``, which leaves at least 16 fractional
digits, so rounding the quotient to pence or tenths is exact for any group
total below 10^14 pounds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
_WIDE = "decimal(18,2)"


def cents(col: Column) -> Column:
    """A two-place decimal as a whole number of pence (a long), exactly."""
    return (col * F.lit(100).cast("decimal(3,0)")).cast("long")


def line_cents(quantity: str = "quantity", price: str = "unit_price") -> Column:
    """A line's value in pence: quantity times price (NULL if either is NULL)."""
    return F.col(quantity).cast("long") * cents(F.col(price))


def from_cents(col: Column) -> Column:
    """A number of pence as ``decimal(38,2)`` pounds."""
    return (col.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def sum_money(col: Column) -> Column:
    """Exact sum of a two-place decimal column, as ``decimal(38,2)``."""
    return from_cents(F.sum(cents(col)))


def sum_line_values() -> Column:
    """Exact sum of quantity times price over the group, as ``decimal(38,2)``."""
    return from_cents(F.sum(line_cents()))


def money(col: Column) -> Column:
    """A decimal sum as ``decimal(38,2)``."""
    return col.cast(MONEY)


def rounded(col: Column, places: int = 2) -> Column:
    """Round half away from zero, returned as a double."""
    return F.round(col, places).cast("double")


def ratio(num: Column, den: Column, factor: int = 1) -> Column:
    """Exact ``factor * num / den`` as a decimal; NULL on a zero or NULL denominator."""
    scaled = num.cast(_WIDE)
    if factor != 1:
        # a narrow literal keeps the product's precision low, so the quotient
        # keeps 16 fractional digits instead of 9
        scaled = scaled * F.lit(factor).cast(f"decimal({len(str(factor))},0)")
    return F.try_divide(scaled, den.cast(_WIDE))


def mean_of(total: Column, count: Column) -> Column:
    """Exact ``total / count`` for a decimal total and an integer count."""
    return F.try_divide(total.cast(_WIDE), count.cast("decimal(18,0)"))


def round_double(col: Column, places: int = 2) -> Column:
    """Round a double half away from zero by its decimal value to 10 places.

    A mean such as 531.805 is stored as a double a hair below the half; going
    through ``decimal(38,10)`` first rounds it as the decimal it stands for.
    """
    return F.round(col.cast("decimal(38,10)"), places).cast("double")
