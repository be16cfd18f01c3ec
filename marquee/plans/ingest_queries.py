"""Named queries over the fetch log: requests and landed responses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import clean, fetch_replay
from marquee.plans import ingest, resume
from marquee.plans.etl import preprocess
from marquee.schemas import RAW_COLUMNS
from marquee.session import new_run_dir
from marquee.sources import tables
from marquee.sources.parquet_io import read_parquet, write_parquet_safe


def _stored_verdicts(spark: SparkSession, tables_dir: str) -> ingest.StoredVerdicts:
    """Replay, backfill and validate once into a fresh folder; the stored verdicts feed the reports."""
    path = os.path.join(new_run_dir(spark, "ingest-verdicts"), "verdicts")
    return ingest.read_ingest_inputs(spark, tables_dir).store(spark, path)


def fetch_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: attempts used, final status and payload text."""
    o = fetch_replay.replay_outcomes(tables.fetch_requests(spark, tables_dir), tables.movie_responses(spark, tables_dir))
    return o.select("request_id", "run_id", "movie_id", "attempts", "http_status", "payload")


def backfill_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = ingest.read_ingest_inputs(spark, tables_dir)
    return f.backfilled.select("request_id", "movie_id", "backfilled", "payload")


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = ingest.read_ingest_inputs(spark, tables_dir)
    return f.verdicts.select("request_id", "movie_id", "valid", "errors")


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine of rejected payloads with their reasons and read it back."""
    target = os.path.join(new_run_dir(spark, "quarantine"), "rejected_records")
    write_parquet_safe(_stored_verdicts(spark, tables_dir).rejected, target)
    return read_parquet(spark, target)


def typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_verdicts(spark, tables_dir).typed.drop("fetched_at")


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = tables.fetch_requests(spark, tables_dir)
    return ingest.run_audit(requests, ingest.read_ingest_inputs(spark, tables_dir))


def fetch_backoff_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: attempts, retries and the back-off the retry policy implies."""
    o = fetch_replay.replay_outcomes(tables.fetch_requests(spark, tables_dir), tables.movie_responses(spark, tables_dir))
    return o.groupBy("run_id").agg(
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("retries").cast("bigint").alias("retries"),
        F.sum("wait_seconds").cast("bigint").alias("wait_seconds"),
    )


def refetch_failed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose latest request loaded nothing and did not end in 404."""
    requests = tables.fetch_requests(spark, tables_dir)
    frames = ingest.read_ingest_inputs(spark, tables_dir)
    stored = _stored_verdicts(spark, tables_dir)
    latest = requests.groupBy("movie_id").agg(
        F.max_by(F.struct("request_id", "run_id"), F.struct("requested_at", "request_id")).alias("_l"))
    latest = latest.select("movie_id", F.col("_l.request_id").alias("last_request_id"),
                           F.col("_l.run_id").alias("last_run_id"))
    status = frames.outcomes.select(F.col("request_id").alias("last_request_id"), "http_status")
    loaded = stored.typed.select(F.col("request_id").alias("last_request_id"))
    j = latest.join(status, "last_request_id", "left").join(loaded, "last_request_id", "left_anti")
    return j.filter(~F.coalesce(F.col("http_status") == 404, F.lit(False))).select(
        "movie_id", "last_request_id", "last_run_id")


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a resumable ingest session over the landed responses and list what is still pending.

    The session records every request with a landed attempt; the pending
    requests are the ones a restarted fetcher must still fetch, and a
    further session would load only those.
    """
    store = new_run_dir(spark, "resumable-ingest")
    requests = tables.fetch_requests(spark, tables_dir)
    resume.run_session(spark, requests, tables.movie_responses(spark, tables_dir),
                       tables.credit_responses(spark, tables_dir), store)
    return resume.pending_requests(spark, requests, store).select("request_id", "run_id", "movie_id")


def fetch_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_replay.status_counts(tables.fetch_requests(spark, tables_dir),
                                      tables.movie_responses(spark, tables_dir))


def latest_snapshot_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie id: the most recently fetched valid record (ties by larger request)."""
    t = _stored_verdicts(spark, tables_dir).typed.filter(F.col("id").isNotNull())
    latest = clean.dedupe_latest(t, ["id"], ["fetched_at", "request_id"])
    return latest.select(*RAW_COLUMNS, "fetched_at")


def ingest_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole ingest job into a fresh folder and read the typed table back."""
    out = new_run_dir(spark, "ingest")
    paths = ingest.run_ingest(spark, tables.fetch_requests(spark, tables_dir),
                              tables.movie_responses(spark, tables_dir),
                              tables.credit_responses(spark, tables_dir), out)
    return read_parquet(spark, paths["typed_records"]).select("request_id", *RAW_COLUMNS)


def refresh_catalog_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, clean (latest fetch per id wins) and store the catalog; read it back."""
    out = new_run_dir(spark, "refresh")
    paths = ingest.run_ingest(spark, tables.fetch_requests(spark, tables_dir),
                              tables.movie_responses(spark, tables_dir),
                              tables.credit_responses(spark, tables_dir), out)
    typed = read_parquet(spark, paths["typed_records"])
    catalog = preprocess(typed, order_by=("fetched_at", "request_id"))
    target = f"{out}/clean_catalog"
    write_parquet_safe(catalog, target)
    return read_parquet(spark, target)
