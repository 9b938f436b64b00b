"""What changed between two full deliveries of a table, and applying such a change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row that the deliveries hold in different numbers, with ``copies_change``.

    ``copies_change`` is the number of copies in ``new`` less that in ``old``: positive for
    added rows, negative for removed ones.  Rows are equal if all columns
    are, null equal to null.  Copies are counted before the shuffle, so a row
    repeated very often costs one row per task.
    """
    both = old.withColumn("copies_change", F.lit(-1)).unionByName(new.withColumn("copies_change", F.lit(1)))
    return both.groupBy(*[F.col(f"`{c}`") for c in old.columns]).agg(
        F.sum("copies_change").alias("copies_change")).where("copies_change <> 0")


def apply_diff(old: DataFrame, diff: DataFrame) -> DataFrame:
    """The newer delivery, rebuilt from the older one and their ``delivery_diff``."""
    columns = [F.col(f"`{c}`") for c in old.columns]
    copies = (old.withColumn("copies_change", F.lit(1).cast("bigint")).unionByName(diff)
              .groupBy(*columns).agg(F.sum("copies_change").alias("copies_change")).where("copies_change > 0"))
    return copies.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), "copies_change")).alias("_copy")).drop("_copy")
