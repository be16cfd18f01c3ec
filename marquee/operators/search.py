"""Searches over the catalog's pipe-delimited genre and cast lists.

Matching is on whole items, exact and case-sensitive; NULL lists match
nothing, and a name containing the separator can never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.config import CATALOG_COLUMNS
from marquee.functions.columns import has_all_items, has_item, split_items
from marquee.operators.ranking import ordered_positions


def with_item_arrays(df: DataFrame) -> DataFrame:
    return df.withColumns({"genres_array": split_items("genres"), "cast_array": split_items("cast")})


def search(df: DataFrame, genres: Sequence[str] = (), cast_name: str | None = None,
           director: str | None = None) -> DataFrame:
    """Rows having every genre in ``genres``, ``cast_name`` in the cast and ``director``."""
    out = with_item_arrays(df)
    cond = F.lit(True)
    if genres:
        cond = cond & has_all_items(F.col("genres_array"), genres)
    if cast_name is not None:
        cond = cond & has_item(F.col("cast_array"), cast_name)
    if director is not None:
        cond = cond & (F.col("director") == F.lit(director))
    return out.filter(cond)


def search_genres_and_cast(df: DataFrame, genres: Sequence[str], cast_name: str) -> DataFrame:
    """Movies with all ``genres`` and ``cast_name``, best rated first."""
    return search(df, genres=genres, cast_name=cast_name).orderBy(
        F.col("vote_average").desc_nulls_last(), F.col("id").asc())


def search_cast_and_director(df: DataFrame, cast_name: str, director: str) -> DataFrame:
    """Movies with ``cast_name`` directed by ``director``, shortest first."""
    return (search(df, cast_name=cast_name, director=director)
            .orderBy(F.col("runtime").asc_nulls_first(), F.col("id").asc())
            .select("title", "director", "cast", "runtime", "vote_average"))


# Searches without conditions match every movie. They are copied to this many keys, each with a share of the movies.
EVERY_MOVIE_KEYS = 64


def _anchor(searches: DataFrame) -> DataFrame:
    """Pick one equality key per search to join on: cast, director, a genre, or all."""
    g = F.col("all_genres")
    first_genre = F.when(F.array_size(g) > 0, F.element_at(g, 1))
    kind = (F.when(F.col("cast_name").isNotNull(), F.lit("cast"))
             .when(F.col("director").isNotNull(), F.lit("director"))
             .when(first_genre.isNotNull(), F.lit("genre"))
             .otherwise(F.lit("all")))
    shares = F.transform(F.sequence(F.lit(0), F.lit(EVERY_MOVIE_KEYS - 1)), lambda i: i.cast("string"))
    value = F.coalesce(F.col("cast_name"), F.col("director"), first_genre)
    return searches.withColumn("_kind", kind).withColumn(
        "_value", F.explode(F.when(F.col("_kind") == "all", shares).otherwise(F.array(value))))


def _movie_keys(movies: DataFrame) -> DataFrame:
    """Every key a movie can be found by, one row per key."""
    gen = F.transform(F.col("_genre_items"), lambda x: F.struct(F.lit("genre").alias("k"), x.alias("v")))
    cst = F.transform(F.col("_cast_items"), lambda x: F.struct(F.lit("cast").alias("k"), x.alias("v")))
    drc = F.when(F.col("director").isNotNull(),
                 F.array(F.struct(F.lit("director").alias("k"), F.col("director").alias("v"))))
    share = F.pmod(F.xxhash64("id"), F.lit(EVERY_MOVIE_KEYS)).cast("string")
    allk = F.array(F.struct(F.lit("all").alias("k"), share.alias("v")))
    keys = F.concat(allk, F.coalesce(gen, F.array()), F.coalesce(cst, F.array()), F.coalesce(drc, F.array()))
    return movies.withColumn("_key", F.explode(keys)).withColumns(
        {"_kind": F.col("_key.k"), "_value": F.col("_key.v")}).drop("_key")


def run_saved_searches(catalog: DataFrame, searches: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Every stored search with its matching movies and their 1-based position.

    Each search joins the catalog on one equality key (its cast name, its
    director, its first genre, or, without conditions, each share of the
    movies), then the remaining conditions filter the matches; no
    search-movie pair is formed that does not share that key. Positions follow the search's
    ``sort_column`` (descending with NULLs last, or ascending with NULLs
    first), ties by id, and are numbered with a distributed ordering so a
    search matching most of the catalog is not sorted in one task.
    """
    unknown = set(sort_columns) - set(CATALOG_COLUMNS)
    if unknown:
        raise ValueError(f"saved searches sort by unknown columns: {sorted(unknown)}")
    movies = catalog.select("id", "title", "genres", "cast", "director", *[c for c in sort_columns
                                                                          if c not in ("id", "title", "genres", "cast", "director")])
    movies = movies.withColumns({"_genre_items": F.array_distinct(split_items("genres")),
                                 "_cast_items": F.array_distinct(split_items("cast"))})
    keyed = _movie_keys(movies)
    s = _anchor(searches).select("search_id", "all_genres", F.col("cast_name").alias("_s_cast"),
                                 F.col("director").alias("_s_director"), "sort_column", "sort_descending",
                                 "_kind", "_value")
    pairs = keyed.join(s, ["_kind", "_value"], "inner")
    genre_ok = (F.coalesce(F.array_size("all_genres"), F.lit(0)) == 0) | F.coalesce(
        F.forall("all_genres", lambda g: F.array_contains(F.col("_genre_items"), g)), F.lit(False))
    cast_ok = F.col("_s_cast").isNull() | F.coalesce(F.array_contains(F.col("_cast_items"), F.col("_s_cast")),
                                                     F.lit(False))
    dir_ok = F.col("_s_director").isNull() | F.coalesce(F.col("director") == F.col("_s_director"), F.lit(False))
    matched = pairs.filter(genre_ok & cast_ok & dir_ok)
    order: list[Column] = []
    for c in sort_columns:
        desc_key = F.when((F.col("sort_column") == c) & F.col("sort_descending"), F.col(c))
        asc_key = F.when((F.col("sort_column") == c) & ~F.col("sort_descending"), F.col(c))
        matched = matched.withColumns({f"_kd_{c}": desc_key, f"_ka_{c}": asc_key})
        order += [F.col(f"_kd_{c}").desc_nulls_last(), F.col(f"_ka_{c}").asc_nulls_first()]
    order.append(F.col("id").asc())
    keep = matched.select("search_id", "id", *[f"_kd_{c}" for c in sort_columns],
                          *[f"_ka_{c}" for c in sort_columns])
    positioned = ordered_positions(keep, ["search_id"], order, "position")
    titled = positioned.select("search_id", "id", "position").join(catalog.select("id", "title"), "id")
    return titled.select("search_id", "id", "title", "position")
