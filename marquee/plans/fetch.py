"""The fetch job: from a list of keys to the typed movie table.

1. Every key is fetched from the movie endpoint, and every call is landed.
2. Requests whose stored answer is a movie without usable credits are fetched
   from the credits endpoint, and those calls are landed too.
3. The ingest job turns the landed responses into the typed table, the
   quarantine and the run audit.

Each step reads what the one before it stored. Spark may therefore run any
later step again, or a user read any result again, without another call.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.fetch_replay import EMPTY_JSON, lacks_credits, parse_body, replay_outcomes, retry_wait
from marquee.plans.ingest import run_ingest
from marquee.schemas import RESPONSES_DDL
from marquee.sources.http_fetch import credits_transport, land_responses, movie_transport
from marquee.sources.parquet_io import INTERMEDIATE_COMPRESSION, read_parquet, write_parquet_safe

#: Turns requests (request_id, run_id, movie_id, requested_at) into one row per call, as ``land_responses`` does.
Fetcher = Callable[[DataFrame], DataFrame]


def live_fetchers(base_url: str, api_key: str, connections: int) -> tuple[Fetcher, Fetcher]:
    """Fetchers for the movie and the credits endpoint of the live service, with at most so many calls at a time."""
    movie, credit = movie_transport(base_url, api_key), credits_transport(base_url, api_key)
    return (lambda requests: land_responses(requests, movie, num_partitions=connections),
            lambda requests: land_responses(requests, credit, num_partitions=connections))


def _landed(spark: SparkSession, calls: DataFrame, path: str) -> DataFrame:
    write_parquet_safe(calls, path, compression=INTERMEDIATE_COMPRESSION)
    return read_parquet(spark, path, RESPONSES_DDL)


def _outlined(responses: DataFrame) -> DataFrame:
    """``responses`` with bodies cut to what tells how a call ended and whether its movie has credits."""
    body, parsed = F.col("body"), F.col("_parsed")
    outline = (F.when(parsed.isNull(), F.lit(None)).when(body.rlike(EMPTY_JSON), F.lit("{}"))
               .when(lacks_credits(parsed), F.lit('{"credits": null}')).otherwise(F.lit('{"credits": {"cast": []}}')))
    return responses.withColumn("_parsed", parse_body(body)).withColumn("body", outline).drop("_parsed")


def run_fetch(spark: SparkSession, requests: DataFrame, fetch_movies: Fetcher, fetch_credits: Fetcher,
              out_dir: str) -> dict[str, str]:
    """Fetch ``requests`` and ingest the answers; returns the path of each table stored under ``out_dir``.

    Besides the ingest job's tables these are ``movie_responses`` and
    ``credit_responses``, the landed calls.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("movie_responses", "credit_responses")}
    movies = _landed(spark, fetch_movies(requests), paths["movie_responses"])
    lacking = replay_outcomes(requests, _outlined(movies)).filter(lacks_credits(F.col("payload_v")) & F.col("payload").isNotNull())
    credit = _landed(spark, fetch_credits(lacking.select(requests.columns)), paths["credit_responses"])
    return paths | run_ingest(spark, requests, movies, credit, out_dir)


def call_log(movie_responses: DataFrame, credit_responses: DataFrame) -> DataFrame:
    """One row per landed call of both endpoints, with the seconds waited after it (none after the last).

    A call that brought a whole JSON value is the last. Only the others, whose
    bodies are short, are compared with their request's further calls.
    """
    calls = movie_responses.withColumn("endpoint", F.lit("movie")).unionByName(
        credit_responses.withColumn("endpoint", F.lit("credits")))
    answered = F.coalesce((F.col("http_status") == 200) & parse_body(F.col("body")).isNotNull(), F.lit(False))
    last = calls.groupBy("request_id", "endpoint").agg(F.max("attempt").alias("last"))
    wait = F.when(F.col("attempt") == F.col("last"), F.lit(0)).otherwise(
        retry_wait(F.col("attempt"), F.col("http_status"), F.col("retry_after")))
    columns = ["request_id", "movie_id", "endpoint", "attempt", "http_status", "body"]
    others = calls.filter(~answered).join(last, ["request_id", "endpoint"])
    return calls.filter(answered).select(*columns, F.lit(0).cast("bigint").alias("wait_seconds")).unionByName(
        others.select(*columns, wait.cast("bigint").alias("wait_seconds")))
