"""Connected components of a graph of links, by repeated star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.batches import staged


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)``; the root is the component's smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones,
    under the smallest node it knows, which ends after about as many rounds as
    the logarithm of the longest path.  Rounds are written to the shared
    folder, so none is computed twice.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smaller = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(smaller, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(smaller.select("a", F.col("root").alias("b"))).where("a <> b").distinct())
        edges = staged(small, "links")
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
