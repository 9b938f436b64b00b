"""Seeded, partition-independent draws.

A draw is the first 8 hex digits of the MD5 digest of ``seed|tag|key`` read
as an unsigned integer and divided by 2^32.  It depends only on the row's
key, so the same rows are picked however the table is split or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix(text: Column) -> Column:
    """First 8 hex digits of MD5(text) as an integer in [0, 2^32)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def draw_text(seed: int, tag: str, key: Column) -> Column:
    return F.concat(F.lit(f"{seed}|{tag}|"), key.cast("string"))


def uniform(seed: int, tag: str, key: Column) -> Column:
    """A draw in [0, 1) keyed on ``key``; NULL when the key is NULL."""
    return md5_prefix(draw_text(seed, tag, key)) / F.lit(2 ** 32)
