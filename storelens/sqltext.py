"""Building blocks for the DuckDB SQL that states what each query returns.

These SQL texts are independent statements of each operator's result, run
by the test-suite on DuckDB over the same tables.  DuckDB divides decimals
as doubles, so rounded ratios are computed in whole pence with integer
arithmetic, which rounds exactly half away from zero.
"""

from __future__ import annotations


def cents(expr: str) -> str:
    """A decimal with at most two places as an exact integer number of hundredths."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def rounded_ratio(num: str, den: str, factor: int = 1, places: int = 2) -> str:
    """``round(factor * num / den, places)`` half away from zero; NULL on a zero or NULL divisor."""
    n, d, scale = cents(num), cents(den), 10 ** places
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    quotient = f"((2 * {factor * scale} * abs({n}) + abs({d})) // (2 * abs({d})))"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE {sign} * {quotient} / {scale}.0 END)"


def money(expr: str, places: int = 2) -> str:
    """A decimal rounded half away from zero, as a double."""
    return f"CAST(round({expr}, {places}) AS DOUBLE)"


def ratio_above(num: str, den: str, limit: float) -> str:
    """``num / den > limit`` without dividing; NULL when ``den`` is zero or NULL."""
    return f"(CASE WHEN {den} > 0 THEN {num} > {limit} * {den} WHEN {den} < 0 THEN {num} < {limit} * {den} END)"


def ratio_below(num: str, den: str, limit: float) -> str:
    """``num / den < limit`` without dividing; NULL when ``den`` is zero or NULL."""
    return f"(CASE WHEN {den} > 0 THEN {num} < {limit} * {den} WHEN {den} < 0 THEN {num} > {limit} * {den} END)"


def first_sunday_of_january(year: str) -> str:
    jan1 = f"make_date(CAST({year} AS INTEGER), 1, 1)"
    return f"({jan1} + CAST((7 - dayofweek({jan1})) % 7 AS INTEGER))"


def fiscal_anchor(day: str) -> str:
    this_year = first_sunday_of_january(f"year({day})")
    last_year = first_sunday_of_january(f"year({day}) - 1")
    return f"(CASE WHEN {day} >= {this_year} THEN {this_year} ELSE {last_year} END)"


# Distinct calendar days with their Sunday-start fiscal year and week.
CALENDAR_WEEKS = f"""
SELECT date_id, full_date, CAST(year(anchor) AS INTEGER) AS year,
       CAST(1 + (full_date - anchor) // 7 AS INTEGER) AS fiscal_week
FROM (SELECT DISTINCT date_id, full_date, {fiscal_anchor('full_date')} AS anchor FROM dim_date)
"""

LINE = "t.quantity * t.unit_price"


def round_double(expr: str, places: int = 2) -> str:
    """A double rounded by its decimal value to 10 places, then half away from zero."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {places}) AS DOUBLE)"
