"""Full-text search over the movies' overviews, best match first.

An index is stored once and searched often. It has one row per word and movie,
sorted by word, so a search reads the parts of the files that hold its words.
Frequent words spread over many files and tasks.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.catalog_queries import clean_catalog
from marquee.session import new_run_dir
from marquee.sources.parquet_io import read_parquet, write_parquet_safe

#: How soon further occurrences of a word stop to count, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

SEARCHES = ("A retired detective, in winter", "captain of the storm ship", "secret letter")


def text_words(text: str | Column) -> Column:
    """Runs of letters, combining marks and digits, in lower case and in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def write_index(catalog: DataFrame, folder: str, text_col: str = "overview") -> str:
    """Store the index of all texts that are not NULL under ``folder``."""
    texts = catalog.filter(F.col(text_col).isNotNull()).select("id", "title", text_words(F.col(text_col)).alias("words"))
    lengths = texts.select("id", "title", F.size("words").alias("length"))
    write_parquet_safe(lengths, os.path.join(folder, "movies"))
    postings = texts.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
    postings = postings.groupBy("word", "id", "length").agg(F.count(F.lit(1)).alias("n"))
    write_parquet_safe(postings.repartitionByRange("word", "id").sortWithinPartitions("word", "id"), os.path.join(folder, "postings"))
    return folder


def search_index(spark: SparkSession, folder: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """``search``, ``position``, ``id``, ``title`` and ``score`` of the ``k`` best movies for every search.

    A movie matches if its text has a word of the search. Rare words and texts
    that use them often score higher, long texts lower. Equal scores, rounded
    to six decimals, go to the smaller id.
    """
    movies, postings = (read_parquet(spark, os.path.join(folder, name)) for name in ("movies", "postings"))
    asked = spark.createDataFrame([(search,) for search in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(text_words("search"))).alias("word"))
    words = sorted({row.word for row in asked.collect()})
    total, mean = movies.agg(F.count(F.lit(1)), F.avg("length")).first()
    held = postings.filter(F.col("word").isin(words))
    frequency = held.groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    rarity = F.ln(1 + (F.lit(total) - F.col("with_word") + 0.5) / (F.col("with_word") + 0.5))
    weighed = asked.join(frequency, "word").select("search", "word", rarity.alias("rarity"))
    crowding = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean))
    part = F.col("rarity") * (SATURATION + 1) * F.col("n") / (F.col("n") + crowding)
    # Parts are added in order of their words, so that rounding is the same in every run.
    parts = F.array_sort(F.collect_list(F.struct("word", part.alias("part"))))
    scored = held.join(weighed, "word").groupBy("search", "id").agg(F.round(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x["part"]), 6).alias("score"))
    place = F.row_number().over(Window.partitionBy("search").orderBy(F.col("score").desc(), "id"))
    best = scored.withColumn("position", place).filter(F.col("position") <= k)
    return best.join(movies.select("id", "title"), "id").select("search", "position", "id", "title", "score")


def search_overviews(spark: SparkSession, tables_dir: str, searches: Sequence[str] = SEARCHES) -> DataFrame:
    """Index the catalog's overviews and run ``searches`` on them."""
    return search_index(spark, write_index(clean_catalog(spark, tables_dir), new_run_dir(spark, "text-index")), searches)
