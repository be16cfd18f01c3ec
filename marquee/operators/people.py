"""People who make movies together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import split_items
from marquee.session import shared_dir


def movie_people(catalog: DataFrame) -> DataFrame:
    """``id`` and ``name``, one row per movie and person in its cast or its director's chair."""
    cast = F.coalesce(split_items("cast"), F.array().cast("array<string>"))
    names = F.array_distinct(F.concat(cast, F.array("director")))
    return catalog.select("id", F.explode(names).alias("name")).filter("name <> ''")


def frequent_groups(credits: DataFrame, least_movies: int = 3, largest: int = 4) -> DataFrame:
    """``people``, ``n_people`` and ``n_movies`` of groups of two or more that share at least ``least_movies`` movies.

    ``credits`` has one row per movie ``id`` and ``name``. A group can only be
    frequent if every smaller group in it is, so people with few movies are
    dropped first, and larger groups are put together within each movie from
    frequent ones that differ in one person. No two people meet but in a movie
    that both are in, and a busy person's groups are counted before they are
    shuffled.
    """
    shared_dir(credits.sparkSession)
    held, found = credits.select("id", F.array("name").alias("people")), None
    for size in range(1, largest + 1):
        if size > 1:
            held = held.select("id", "people", F.slice("people", 1, size - 2).alias("first"), F.element_at("people", -1).alias("last"))
            a, b = held.alias("a"), held.alias("b")
            together = (F.col("a.id") == F.col("b.id")) & (F.col("a.first") == F.col("b.first")) & (F.col("a.last") < F.col("b.last"))
            held = a.join(b, together).select("a.id", F.concat("a.people", F.array("b.last")).alias("people"))
        counts = held.groupBy("people").agg(F.count(F.lit(1)).alias("n_movies")).filter(F.col("n_movies") >= least_movies).checkpoint()
        if size > 1:
            sized = counts.select("people", F.lit(size).alias("n_people"), "n_movies")
            found = sized if found is None else found.unionByName(sized)
        if size < largest:
            held = held.join(counts.select("people"), "people", "left_semi").select("id", "people").checkpoint()
    return found
