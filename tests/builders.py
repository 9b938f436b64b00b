"""Small hand-built star-schema tables for unit cases."""

import datetime as dt
from decimal import Decimal

from storelens.functions.calendar import calendar_dimension
from storelens.schemas import (DIM_DATE, DIM_PRODUCT, DIM_STORE, FACT_LABOUR, FACT_SHRINKAGE,
                               FACT_TRANSACTIONS)


def key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def calendar(spark, start: str, end: str):
    return calendar_dimension(spark, start, end).select(*[f.name for f in DIM_DATE.fields])


def stores(spark, *ids):
    return spark.createDataFrame(
        [(i, f"Store {i}", "North", "Standard", 4200, None, None) for i in ids], DIM_STORE)


def products(spark, rows):
    """rows: (product_id, name, category, subcategory, unit_cost)."""
    return spark.createDataFrame(
        [(p, n, c, s, None if cost is None else Decimal(cost), None, True) for p, n, c, s, cost in rows],
        DIM_PRODUCT)


def lines(spark, rows):
    """rows: (transaction_id, date_id, store_id, product_id, quantity, unit_price)."""
    return spark.createDataFrame(
        [(t, d, s, p, q, None if price is None else Decimal(price), 12, False, None)
         for t, d, s, p, q, price in rows], FACT_TRANSACTIONS)


def labour(spark, rows):
    """rows: (labour_id, date_id, store_id, total_labour_cost)."""
    return spark.createDataFrame(
        [(i, d, s, Decimal("8.0"), Decimal("8.0"), Decimal("12.00"),
          None if cost is None else Decimal(cost), 1) for i, d, s, cost in rows], FACT_LABOUR)


def losses(spark, rows):
    """rows: (shrinkage_id, date_id, store_id, value)."""
    return spark.createDataFrame(
        [(i, d, s, 1, None if v is None else Decimal(v), 1, "THEFT", "CAMERA") for i, d, s, v in rows],
        FACT_SHRINKAGE)


def sundays(first: dt.date, count: int):
    return [first + dt.timedelta(days=7 * i) for i in range(count)]
