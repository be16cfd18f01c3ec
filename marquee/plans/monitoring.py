"""Monitoring queries over the load history and the fetch log.

``load_history_per_movie`` shows how each movie's popularity and votes drift
across its repeated loads, which is how trending titles show up.
``landing_delay_by_run`` measures how late each run's responses land after
they were fetched, the figure that sizes the watermark of the streaming
ingest. Both aggregate in two levels with partial aggregation, so a movie or
run holding a large share of the rows is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import tables

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def load_history(records: DataFrame) -> DataFrame:
    """Per movie id: loads, first and last load time, popularity and votes at both ends.

    Rows repeating an (id, loaded_at) pair are copies of one load and count
    once. Records without an id are left out.
    """
    loads = (records.filter(F.col("id").isNotNull())
                    .groupBy("id", "loaded_at")
                    .agg(F.max("popularity").alias("popularity"), F.max("vote_count").alias("vote_count")))
    t = F.col("loaded_at")
    per_movie = loads.groupBy("id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min(t).alias("first_loaded_at"),
        F.max(t).alias("last_loaded_at"),
        F.min_by("popularity", t).alias("first_popularity"),
        F.max_by("popularity", t).alias("last_popularity"),
        F.min("popularity").alias("min_popularity"),
        F.max("popularity").alias("max_popularity"),
        F.min_by("vote_count", t).alias("first_vote_count"),
        F.max_by("vote_count", t).alias("last_vote_count"),
    )
    return per_movie.withColumn("vote_gain", F.col("last_vote_count") - F.col("first_vote_count"))


def landing_delay(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per fetch run: landed responses, how many landed over an hour or a day late, max and mean delay.

    Delays are landed_at minus fetched_at, summed in whole microseconds so
    the mean does not depend on task order. Each response_id counts once.
    """
    delay_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    landed = (responses.groupBy("request_id", "response_id")
                       .agg(F.max(delay_us).alias("delay_us")))
    j = landed.join(requests.select("request_id", "run_id"), "request_id")
    d = F.col("delay_us")
    out = j.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(d > F.lit(HOUR_US)).alias("late_responses"),
        F.count_if(d > F.lit(DAY_US)).alias("day_late_responses"),
        (F.max(d) / F.lit(1e6)).alias("max_delay_seconds"),
        (F.sum(d) / F.count(d) / F.lit(1e6)).alias("mean_delay_seconds"),
    )
    return out


def load_history_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_history(tables.movie_records(spark, tables_dir))


def landing_delay_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_delay(tables.fetch_requests(spark, tables_dir), tables.movie_responses(spark, tables_dir))
