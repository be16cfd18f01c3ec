"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import stored


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id that a link touches; the component is its smallest id.

    ``links`` has the columns ``a`` and ``b``. Each pass ties all neighbours
    of an id to the smallest of them, first those above the id, then those
    below, which keeps components whole while they shrink to stars. The number
    of passes grows with the logarithm of the longest chain. Minima are
    aggregated before they are joined back, so an id with very many links is
    no burden to one task.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        tied = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        after = stored(tied.union(least.select("a", F.col("low").alias("b"))).distinct())
        if edges.exceptAll(after).isEmpty() and after.exceptAll(edges).isEmpty():
            break
        edges = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
