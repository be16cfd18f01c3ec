"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of a set of edges that doesn't depend on their order."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id that some link touches; the component is its smallest id.

    ``links`` has the columns ``a`` and ``b``; nulls and links of an id with
    itself are ignored. Each pass ties the neighbours of an id to the smallest
    of them: first those above the id, then the id's own links to those below.
    Components stay whole and shrink to stars, in a number of passes that grows
    with the logarithm of the longest chain. Smallest neighbours are aggregated
    before they are joined back, so an id with very many links costs one row
    per map task. Every pass is checkpointed to the shared folder.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.filter("a <> b and a is not null and b is not null").distinct().checkpoint()
    before = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        above = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = below.union(least.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
