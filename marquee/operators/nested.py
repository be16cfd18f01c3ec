"""Projections of the nested raw movie record into flat columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import col_of, join_names


def collection_name(c: str | Column = "belongs_to_collection") -> Column:
    """The franchise name of a collection struct; NULL struct gives NULL."""
    return col_of(c).getField("name")


def extract_collection(df: DataFrame, column: str = "belongs_to_collection") -> DataFrame:
    """Replace the collection struct by its name."""
    return df.withColumn(column, collection_name(column))


def flatten_names(df: DataFrame, source: str, target: str | None = None) -> DataFrame:
    """Replace (or add as ``target``) an array of named structs by pipe-joined names."""
    return df.withColumn(target or source, join_names(source))


def flatten_languages(df: DataFrame, column: str = "spoken_languages") -> DataFrame:
    """Spoken languages as their own names (``name``, not ``english_name``)."""
    return df.withColumn(column, join_names(column, "name"))


def cast_names(credits: str | Column = "credits") -> Column:
    """Pipe-joined cast names; the empty string when credits or the cast is NULL."""
    return F.concat_ws("|", col_of(credits).getField("cast").getField("name"))


def cast_size(credits: str | Column = "credits") -> Column:
    return F.array_size(col_of(credits).getField("cast")).cast("int")


def crew_size(credits: str | Column = "credits") -> Column:
    return F.array_size(col_of(credits).getField("crew")).cast("int")


def directors(credits: str | Column = "credits", job: str = "Director") -> Column:
    """Crew entries whose job equals ``job`` exactly, in crew order."""
    return F.filter(col_of(credits).getField("crew"), lambda m: m.getField("job") == F.lit(job))


def first_director(credits: str | Column = "credits", job: str = "Director") -> Column:
    return F.try_element_at(directors(credits, job), F.lit(1)).getField("name")


def extract_cast(df: DataFrame, credits: str = "credits") -> DataFrame:
    return df.withColumns({"cast": cast_names(credits), "cast_size": cast_size(credits)})


def extract_crew(df: DataFrame, credits: str = "credits") -> DataFrame:
    return df.withColumns({"crew_size": crew_size(credits), "director": first_director(credits)})
