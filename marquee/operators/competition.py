"""What else was on: movies of a shared genre that opened around the same time.

Pairs of movies are never formed. Movies of one day with the same set of genres
compete with the same others, so they are summed up first, then over the days
around each opening, and then over the sets of genres that have one in common.
Each movie is taken off its own sums at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import money_units, split_items
from marquee.session import shared_dir

_SUMS = ("movies", "known_budgets", "budget")


def _merged(first_two: str) -> Column:
    """The two best earners of a group, from those of its parts."""
    return F.slice(F.array_sort(F.flatten(F.collect_list(first_two))), 1, 2).alias(first_two)


def _summed(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys).agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in _SUMS], _merged("best"))


def release_competition(catalog: DataFrame, days: int = 7) -> DataFrame:
    """``id``, ``n_competitors``, ``competing_budget_musd`` and ``top_competitor_id`` of every dated movie with a genre.

    Competitors opened at most ``days`` before or after and share a genre. The
    budget is the exact sum of the known ones, NULL if none is; the top
    competitor has the highest known revenue, ties going to the smaller id.
    """
    shared_dir(catalog.sparkSession)
    genres = F.array_sort(F.array_distinct(F.filter(split_items("genres"), lambda x: x != "")))
    movies = catalog.select("id", F.col("release_date").alias("day"), genres.alias("genres"), money_units("budget_musd").alias("budget"), "revenue_musd")
    movies = movies.filter("day is not null and size(genres) > 0").checkpoint()
    kind = ["day", "genres"]
    place = F.row_number().over(Window.partitionBy(*kind).orderBy(F.col("revenue_musd").desc(), "id"))
    earner = F.struct((-F.col("revenue_musd")).alias("less"), "id")
    best = movies.filter("revenue_musd is not null").withColumn("place", place).filter("place <= 2").groupBy(*kind).agg(F.collect_list(earner).alias("best"))
    alike = movies.groupBy(*kind).agg(F.count(F.lit(1)).alias("movies"), F.count("budget").alias("known_budgets"), F.sum("budget").alias("budget"))
    alike = alike.join(best, kind, "left").withColumn("best", F.coalesce("best", F.array().cast("array<struct<less:double,id:int>>")))
    around = alike.withColumn("day", F.explode(F.sequence(F.date_sub("day", days), F.date_add("day", days))))
    around = _summed(around, *kind).withColumn("genre", F.explode("genres"))
    asking = alike.select(*kind, F.explode("genres").alias("genre"))
    # Sets that share several genres meet at the first of them only.
    meet = (F.col("a.day") == F.col("b.day")) & (F.col("a.genre") == F.col("b.genre")) & (F.array_min(F.array_intersect("a.genres", "b.genres")) == F.col("a.genre"))
    rivals = _summed(asking.alias("a").join(around.alias("b"), meet).select("a.day", "a.genres", *[f"b.{c}" for c in (*_SUMS, "best")]), *kind)
    found = movies.select("id", *kind, F.col("budget").alias("own")).join(rivals, kind)
    known = F.col("known_budgets") > F.when(F.col("own").isNotNull(), 1).otherwise(0)
    budget = (F.col("budget") - F.coalesce("own", F.lit(0))).cast("double") / 1_000_000.0
    return found.select("id", (F.col("movies") - 1).cast("long").alias("n_competitors"), F.when(known, budget).alias("competing_budget_musd"),
                        F.get(F.filter("best", lambda x: x["id"] != F.col("id")), F.lit(0))["id"].alias("top_competitor_id"))
