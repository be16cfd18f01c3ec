"""The fetch job with a scripted service instead of a network."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from marquee.operators.fetch_replay import lacks_credits, replay_outcomes
from marquee.plans.fetch import _outlined, call_log, run_fetch
from marquee.schemas import RESPONSES_DDL
from marquee.sources.http_fetch import Reply, land_responses
from marquee.sources.parquet_io import read_parquet

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
CREDITS = {"cast": [], "crew": []}

# Made-up answers of both endpoints for the test, by movie id.
MOVIES = {
    1: [Reply(200, json.dumps({"id": 1, "title": "Inline", "credits": CREDITS}))],
    2: [Reply(429, "", "7"), Reply(200, json.dumps({"id": 2, "title": "Without"}))],
    3: [Reply(404, "{}")],
    4: [Reply(200, json.dumps({"id": 4, "title": "Null", "credits": None}))],
}
PEOPLE = {2: [Reply(500, ""), Reply(200, json.dumps(CREDITS))], 4: [Reply(404, "{}")]}


class Service:
    """Answers each key in order and notes every call in a file of its own."""

    def __init__(self, script, log_dir):
        self.script, self.log_dir, self.calls = script, log_dir, {}

    def __call__(self, key):
        n = self.calls[key] = self.calls.get(key, 0) + 1
        with open(os.path.join(self.log_dir, f"{key}-{n}"), "a") as log:
            log.write("called\n")
        return self.script[key][n - 1]


def _fetcher(script, log_dir):
    os.makedirs(log_dir)
    return lambda requests: land_responses(requests, Service(script, log_dir), num_partitions=2, sleep=lambda s: None)


def test_each_call_is_made_once_and_credits_only_where_missing(spark, scratch_dir):
    requests = spark.createDataFrame([(10 * k, 1, k, T0) for k in MOVIES],
                                     "request_id bigint, run_id bigint, movie_id bigint, requested_at timestamp")
    logs = [os.path.join(scratch_dir, name) for name in ("movie-calls", "credit-calls")]
    paths = run_fetch(spark, requests, _fetcher(MOVIES, logs[0]), _fetcher(PEOPLE, logs[1]), os.path.join(scratch_dir, "out"))
    tables = {name: read_parquet(spark, path) for name, path in paths.items()}
    log = call_log(tables["movie_responses"], tables["credit_responses"])
    for _ in range(2):
        waits = {(r.movie_id, r.endpoint, r.attempt): r.wait_seconds for r in log.collect()}
        assert waits == {(1, "movie", 1): 0, (2, "movie", 1): 7, (2, "movie", 2): 0, (3, "movie", 1): 0,
                         (4, "movie", 1): 0, (2, "credits", 1): 1, (2, "credits", 2): 0, (4, "credits", 1): 0}
    assert sorted(os.listdir(logs[0])) == ["1-1", "2-1", "2-2", "3-1", "4-1"]
    assert sorted(os.listdir(logs[1])) == ["2-1", "2-2", "4-1"]
    for folder in logs:
        assert all(os.path.getsize(os.path.join(folder, name)) == len("called\n") for name in os.listdir(folder))
    audit = tables["ingest_audit"].select("keys_requested", "fetch_failed", F.col("records_loaded") + F.col("records_rejected")).first()
    assert tuple(audit) == (4, 2, 2)


def test_outlines_of_bodies_tell_the_same_as_whole_bodies(spark):
    """Made-up bodies, whole and broken; what is shuffled to find missing credits stays short."""
    long = "x" * 1000
    bodies = [json.dumps({"credits": CREDITS, "title": long}), json.dumps({"title": long}), json.dumps({"credits": None}), json.dumps({"credits": []}),
              json.dumps([long]), json.dumps(long), "{}", " [ ] ", "null", "", None, '{"title": 1} x', '{"title": ']
    requests = spark.createDataFrame([(k, 1, k, T0) for k in range(len(bodies))], "request_id bigint, run_id bigint, movie_id bigint, requested_at timestamp")
    landed = spark.createDataFrame([(k, k, k, 1, 200, None, T0, T0, body) for k, body in enumerate(bodies)], RESPONSES_DDL)
    told = lambda responses: {tuple(row) for row in replay_outcomes(requests, responses).select(
        "request_id", "attempts", "http_status", F.col("payload").isNotNull(), lacks_credits(F.col("payload_v"))).collect()}
    assert told(_outlined(landed)) == told(landed)
    assert max(len(row.body or "") for row in _outlined(landed).collect()) < 30
