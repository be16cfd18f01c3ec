"""Movies that the service lists under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import col_of, parse_date_text
from marquee.operators.components import connected_components


def comparable_title(title: str | Column = "title") -> Column:
    """A title in lower case with single spaces; NULL for a blank one."""
    spaced = F.regexp_replace(F.lower(col_of(title)), r"\s+", " ")
    return F.nullif(F.trim(spaced), F.lit(""))


def duplicate_ids(records: DataFrame) -> DataFrame:
    """``id``, ``movie_key`` and ``n_ids`` of every id that shares its movie with another.

    Two ids are one movie if a record of each has the same title and release
    date. That carries over, so a movie whose title was corrected over time
    still links all of its ids. ``movie_key`` is the movie's smallest id.
    Records without an id, a title or a usable date match nothing.

    The ids of a title and date are tied to the smallest of them only, never
    to each other.
    """
    named = records.select("id", comparable_title().alias("title"), parse_date_text("release_date").alias("released"))
    named = named.filter("id is not null and title is not null and released is not null").distinct()
    shared = named.groupBy("title", "released").agg(F.min("id").alias("b"), F.max("id").alias("high")).filter("b < high").drop("high")
    links = named.join(shared, ["title", "released"]).select(F.col("id").alias("a"), "b")
    movies = connected_components(links)
    sizes = movies.groupBy("component").agg(F.count(F.lit(1)).alias("n_ids"))
    return movies.join(sizes, "component").select("id", F.col("component").alias("movie_key"), "n_ids")
