"""A resumable ingest: each session processes only requests no earlier session recorded.

A session writes one outcomes table holding every request it processed,
with its outcome (loaded, rejected or failed) and, for loaded requests, the
typed record. That table is written in a single job, so it is both the
session's output and its progress record. A session that fails before the
commit leaves nothing behind and is redone under the same number. Sessions
are numbered by how many have committed.

A request counts as processed once any of its movie-endpoint attempts has
landed. A session takes the requests never processed, and those that failed
but have landed more responses since, such as a retry or their credits. The
latest session's outcome of a request holds. Across stops no request is thus
loaded twice and nothing is lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import validate
from marquee.plans.ingest import ingest_frames
from marquee.schemas import RAW_COLUMNS
from marquee.sources.parquet_io import committed_subfolders, read_parquet, write_parquet_safe

SESSIONS = "sessions"


def _sessions_dir(store: str) -> str:
    return os.path.join(store, SESSIONS)


def read_outcomes(spark: SparkSession, store: str) -> DataFrame | None:
    """The latest outcome of every processed request, or None before the first session."""
    names = committed_subfolders(spark, _sessions_dir(store))
    if not names:
        return None
    rows = read_parquet(spark, [os.path.join(_sessions_dir(store), n) for n in names])
    latest = rows.groupBy("request_id").agg(F.max("processed_in").alias("processed_in"))
    return rows.join(latest, ["request_id", "processed_in"], "left_semi")


def session_outcomes(requests: DataFrame, movie_responses: DataFrame, credit_responses: DataFrame) -> DataFrame:
    """Per request with a landed attempt: outcome, typed record, payload and errors."""
    frames = ingest_frames(requests, movie_responses, credit_responses)
    landed = frames.outcomes.filter("landed").select("request_id", "run_id", "movie_id")
    # Typed values are read from every verdict and masked, not filtered, so
    # no filter on ``valid`` is pushed below the validation.
    verdicts = validate.typed(frames.verdicts, keep=("request_id", "valid", "payload", "errors"))
    j = landed.join(verdicts, "request_id", "left")
    valid = F.col("valid")
    outcome = F.when(valid, F.lit("loaded")).when(~valid, F.lit("rejected")).otherwise(F.lit("failed"))
    return j.select("request_id", "run_id", "movie_id", outcome.alias("outcome"),
                    F.when(~valid, F.col("payload")).alias("payload"), "errors",
                    *[F.when(valid, F.col(c)).alias(c) for c in RAW_COLUMNS])


def responses_landed(movie_responses: DataFrame, credit_responses: DataFrame) -> DataFrame:
    """How many responses of both endpoints each request has."""
    both = [r.select("request_id", "response_id", F.lit(name).alias("endpoint")) for name, r in (("movie", movie_responses), ("credit", credit_responses))]
    return both[0].union(both[1]).distinct().groupBy("request_id").agg(F.count(F.lit(1)).alias("responses"))


def run_session(spark: SparkSession, requests: DataFrame, movie_responses: DataFrame,
                credit_responses: DataFrame, store: str) -> str:
    """Process new requests and failed ones with more responses; returns the session folder."""
    done = read_outcomes(spark, store)
    landed = responses_landed(movie_responses, credit_responses)
    todo = requests
    if done is not None:
        grown = landed.join(done.select("request_id", "outcome", F.col("responses").alias("_before")), "request_id")
        retried = grown.filter((F.col("outcome") == "failed") & (F.col("responses") > F.col("_before")))
        settled = done.select("request_id").join(retried.select("request_id"), "request_id", "left_anti")
        todo = requests.join(settled, "request_id", "left_anti")
    keys = todo.select("request_id")
    movie = movie_responses.join(keys, "request_id", "left_semi")
    credit = credit_responses.join(keys, "request_id", "left_semi")
    number = len(committed_subfolders(spark, _sessions_dir(store)))
    target = os.path.join(_sessions_dir(store), f"session={number:06d}")
    outcomes = session_outcomes(todo, movie, credit).join(landed, "request_id", "left")
    write_parquet_safe(outcomes.withColumn("processed_in", F.lit(number)), target)
    return target


def pending_requests(spark: SparkSession, requests: DataFrame, store: str) -> DataFrame:
    """Requests no session has processed: the keys a restarted fetcher must still fetch."""
    done = read_outcomes(spark, store)
    if done is None:
        return requests
    return requests.join(done.select("request_id"), "request_id", "left_anti")


def loaded_records(spark: SparkSession, store: str) -> DataFrame | None:
    """The typed raw table of every session: request_id and the 20 raw columns."""
    done = read_outcomes(spark, store)
    if done is None:
        return None
    return done.filter(F.col("outcome") == "loaded").select("request_id", *RAW_COLUMNS)
