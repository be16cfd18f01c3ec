"""How many shared movies lie between people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir


def degrees_of_separation(credits: DataFrame, person: str) -> DataFrame:
    """``name``, ``degree``, ``via`` and ``movie_id`` of everybody, as seen from ``person``.

    ``credits`` has one row per movie ``id`` and ``name``. ``degree`` is the
    fewest steps to ``person``, each to somebody in the same movie, and NULL
    for people whom no chain reaches. ``via`` is the next person on the way,
    the first by name of those one degree lower who share a movie, and
    ``movie_id`` the smallest such movie.

    The search goes outwards one degree at a time. A movie is opened once, by
    the first of its people to be reached, and then left out, so all steps
    together read little more than the credits once for each degree. People of
    a movie meet its opener only, never each other.
    """
    shared_dir(credits.sparkSession)
    closed = credits.select("id", "name").distinct().checkpoint()
    everybody = closed.select("name").distinct()
    reached = everybody.filter(F.col("name") == person).select("name", F.lit(0).alias("degree"), F.lit(None).cast("string").alias("via"), F.lit(None).cast("int").alias("movie_id"))
    levels = []
    while not levels or not levels[-1].isEmpty():
        if levels:
            # Whoever is in an unopened movie with these has no lower degree than they have.
            opened = closed.join(levels[-1].select("name"), "name").groupBy("id").agg(F.min("name").alias("via")).checkpoint()
            met = closed.join(opened, "id").join(levels[-1].select("name"), "name", "left_anti")
            nearest = met.groupBy("name").agg(F.min(F.struct("via", "id")).alias("near"))
            reached = nearest.select("name", F.lit(len(levels)).alias("degree"), "near.via", F.col("near.id").alias("movie_id"))
            closed = closed.join(opened, "id", "left_anti").select("id", "name").checkpoint()
        levels.append(reached.checkpoint())
    return everybody.join(reduce(DataFrame.union, levels), "name", "left")
