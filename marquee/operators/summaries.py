"""Group summaries of the catalog.

Every aggregate here is a single-key ``groupBy`` with partial aggregation,
so a hot key is combined map-side before the shuffle. Counts count rows;
means and sums skip NULLs. Money sums are exact (see ``money_total``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import money_mean, money_total, split_items
from marquee.operators.metrics import roi
from marquee.operators.ranking import ordered_positions


def franchise_flag() -> Column:
    return F.when(F.col("belongs_to_collection").isNotNull(), 1).otherwise(0)


def _franchise_means() -> list[Column]:
    return [
        money_mean("revenue_musd").alias("mean_revenue"),
        money_mean("budget_musd").alias("mean_budget"),
        F.avg("popularity").alias("mean_popularity"),
        F.avg("vote_average").alias("mean_rating"),
    ]


def franchise_vs_standalone(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Franchise (1) against standalone (0) means and approximate median ROI.

    ``percentile_approx`` keeps a bounded sketch per group and returns an
    actual ROI value whose rank is within n/accuracy of the middle.
    """
    g = df.withColumns({"is_franchise": franchise_flag(), "roi": roi()})
    out = g.groupBy("is_franchise").agg(F.percentile_approx("roi", 0.5, accuracy).alias("median_roi"),
                                        *_franchise_means())
    return out.select("is_franchise", "mean_revenue", "median_roi", "mean_budget",
                      "mean_popularity", "mean_rating")


def franchise_vs_standalone_exact(df: DataFrame) -> DataFrame:
    """As :func:`franchise_vs_standalone`, with the exact lower median ROI.

    The median is selected by position (ceil(n/2) of the sorted non-NULL
    ROIs) from a distributed numbering, so a large group is never sorted in
    one task.
    """
    g = df.withColumns({"is_franchise": franchise_flag(), "roi": roi()})
    means = g.groupBy("is_franchise").agg(F.count("roi").alias("_n"), *_franchise_means())
    known = g.filter(F.col("roi").isNotNull()).select("is_franchise", "roi", "id")
    pos = ordered_positions(known, ["is_franchise"], [F.col("roi").asc(), F.col("id").asc()], "_pos")
    med = (pos.join(means.select("is_franchise", "_n"), "is_franchise")
              .filter(F.col("_pos") == F.ceil(F.col("_n") / F.lit(2)))
              .select("is_franchise", F.col("roi").alias("median_roi")))
    out = means.join(med, "is_franchise", "left")
    return out.select("is_franchise", "mean_revenue", "median_roi", "mean_budget",
                      "mean_popularity", "mean_rating")


def top_franchises(df: DataFrame) -> DataFrame:
    out = (df.filter(F.col("belongs_to_collection").isNotNull())
             .groupBy("belongs_to_collection")
             .agg(F.count(F.lit(1)).alias("movie_count"),
                  money_total("budget_musd").alias("total_budget"),
                  money_mean("budget_musd").alias("mean_budget"),
                  money_total("revenue_musd").alias("total_revenue"),
                  money_mean("revenue_musd").alias("mean_revenue"),
                  F.avg("vote_average").alias("mean_rating")))
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("belongs_to_collection").asc())


def top_directors(df: DataFrame) -> DataFrame:
    out = (df.filter(F.col("director").isNotNull())
             .groupBy("director")
             .agg(F.count(F.lit(1)).alias("movie_count"),
                  money_total("revenue_musd").alias("total_revenue"),
                  F.avg("vote_average").alias("mean_rating")))
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("director").asc())


def yearly_trends(df: DataFrame) -> DataFrame:
    out = (df.withColumn("year", F.year("release_date").cast("int"))
             .groupBy("year")
             .agg(money_mean("revenue_musd").alias("avg_revenue"), F.count(F.lit(1)).alias("movie_count")))
    return out.orderBy(F.col("year").asc_nulls_first())


def franchise_type_summary(df: DataFrame) -> DataFrame:
    t = F.when(F.col("belongs_to_collection").isNotNull(), "Franchise").otherwise("Standalone")
    return (df.withColumn("type", t).groupBy("type")
              .agg(money_mean("revenue_musd").alias("revenue"),
                   F.avg("vote_average").alias("rating"),
                   F.avg("popularity").alias("popularity")))


def _distinct_items(text: str) -> Column:
    return F.array_distinct(split_items(text))


def top_cast_members(df: DataFrame) -> DataFrame:
    """Per cast name: movies listing it, exact total revenue, mean rating."""
    per_movie = (df.select(F.explode(_distinct_items("cast")).alias("name"), "revenue_musd", "vote_average")
                   .filter(F.col("name") != F.lit("")))
    out = per_movie.groupBy("name").agg(F.count(F.lit(1)).alias("movie_count"),
                                        money_total("revenue_musd").alias("total_revenue"),
                                        F.avg("vote_average").alias("mean_rating"))
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("name").asc())


def genre_summary(df: DataFrame) -> DataFrame:
    """Per genre item (``''`` for an empty list): counts, revenue, rating."""
    per_movie = df.select(F.explode(_distinct_items("genres")).alias("genre"), "revenue_musd", "vote_average")
    return per_movie.groupBy("genre").agg(F.count(F.lit(1)).alias("movie_count"),
                                          money_total("revenue_musd").alias("total_revenue"),
                                          money_mean("revenue_musd").alias("mean_revenue"),
                                          F.avg("vote_average").alias("mean_rating"))


def language_summary(df: DataFrame) -> DataFrame:
    """Per original language, compared exactly: counts, revenue, rating."""
    known = df.filter(F.col("original_language").isNotNull())
    return known.groupBy("original_language").agg(F.count(F.lit(1)).alias("movie_count"),
                                                  money_total("revenue_musd").alias("total_revenue"),
                                                  money_mean("revenue_musd").alias("mean_revenue"),
                                                  F.avg("vote_average").alias("mean_rating"))


def director_genre_summary(df: DataFrame) -> DataFrame:
    """Per director and genre item: movies, exact total revenue, mean rating.

    Each movie counts once per distinct genre item of its pipe-delimited
    genres (``''`` for an empty list); movies without a director are left out.
    """
    per_movie = (df.filter(F.col("director").isNotNull())
                   .select("director", F.explode(_distinct_items("genres")).alias("genre"), "revenue_musd",
                           "vote_average"))
    out = per_movie.groupBy("director", "genre").agg(F.count(F.lit(1)).alias("movie_count"),
                                                     money_total("revenue_musd").alias("total_revenue"),
                                                     F.avg("vote_average").alias("mean_rating"))
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("director").asc(), F.col("genre").asc())


def collection_release_span(df: DataFrame) -> DataFrame:
    """Per franchise: movies, dated movies, first and last release year, span and mean gap in years.

    The mean gap is the span divided by one less than the dated movies, and
    NULL when fewer than two are dated.
    """
    year = F.year("release_date")
    out = (df.filter(F.col("belongs_to_collection").isNotNull())
             .groupBy("belongs_to_collection")
             .agg(F.count(F.lit(1)).alias("movie_count"), F.count(year).alias("dated_movies"),
                  F.min(year).alias("first_year"), F.max(year).alias("last_year")))
    span = F.col("last_year") - F.col("first_year")
    gap = F.when(F.col("dated_movies") >= 2, span.cast("double") / (F.col("dated_movies") - F.lit(1)))
    return out.select("belongs_to_collection", "movie_count", "dated_movies", "first_year", "last_year",
                      span.alias("span_years"), gap.alias("mean_gap_years"))


def genre_year_trends(df: DataFrame) -> DataFrame:
    """Per release year and genre item: movies and exact mean revenue, undated movies as a NULL year.

    Each movie counts once per distinct genre item of its pipe-delimited
    genres (``''`` for an empty list).
    """
    per_movie = df.select(F.year("release_date").cast("int").alias("year"),
                          F.explode(_distinct_items("genres")).alias("genre"), "revenue_musd")
    out = per_movie.groupBy("year", "genre").agg(money_mean("revenue_musd").alias("avg_revenue"),
                                                 F.count(F.lit(1)).alias("movie_count"))
    return out.orderBy(F.col("year").asc_nulls_first(), F.col("genre").asc())
