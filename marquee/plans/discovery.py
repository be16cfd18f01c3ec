"""Queries that relate movies and people to each other, and fill gaps in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import competition, duplicates, influence, people, revenue_estimates, separation, similar, typos
from marquee.plans.catalog_queries import clean_catalog
from marquee.sources.tables import movie_records


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten movies most similar to each, as a recommendation table."""
    return similar.most_similar(clean_catalog(spark, tables_dir), k=10)


def duplicate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies that were loaded under several ids."""
    return duplicates.duplicate_ids(movie_records(spark, tables_dir))


def estimate_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie's revenue as its other attributes suggest it, to compare movies whose revenue is unknown."""
    return revenue_estimates.estimate_revenue(clean_catalog(spark, tables_dir))


def frequent_collaborations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pairs, trios and quartets of people who made at least three movies together."""
    return people.frequent_groups(people.movie_people(clean_catalog(spark, tables_dir)), least_movies=3, largest=4)


def find_titles_with_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog titles that are one or two typing mistakes apart."""
    return typos.similar_titles(clean_catalog(spark, tables_dir).select(duplicates.comparable_title().alias("title")))


def influential_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central everybody is in the network of shared movies."""
    return influence.influence(people.movie_people(clean_catalog(spark, tables_dir)))


def degrees_of_separation(spark: SparkSession, tables_dir: str, person: str = "Rex Calloway") -> DataFrame:
    """How many shared movies lie between everybody and one actor, and through whom."""
    return separation.degrees_of_separation(people.movie_people(clean_catalog(spark, tables_dir)), person)


def release_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each movie was up against when it opened, to relate its revenue to it."""
    return competition.release_competition(clean_catalog(spark, tables_dir), days=7)
