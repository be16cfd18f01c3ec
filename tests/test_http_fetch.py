"""The live fetcher, driven by scripted transports instead of a network."""

import datetime as dt
import json

from pyspark.sql import functions as F

from marquee.operators.fetch_replay import replay_outcomes
from marquee.sources.http_fetch import LONGEST_WAIT_S, Reply, UrlTransport, backoff_seconds, fetch_attempts, land_responses

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Made-up service answers for the test; bodies are small invented movie objects.
SCRIPT = {
    1: [Reply(200, json.dumps({"id": 1, "title": "A"}))],
    2: [Reply(429, "", "3"), Reply(503, ""), Reply(200, json.dumps({"id": 2, "title": "B"}))],
    3: [Reply(404, '{"status_code": 34}')],
    4: [Reply(None, None)] * 5 + [Reply(200, "{}")],
    5: [Reply(200, "<html>oops</html>"), Reply(429, "", "soon"), Reply(200, json.dumps({"id": 5, "title": "E"}))],
}


class ScriptedTransport:
    """Answers each key from SCRIPT in order; picklable, state is per task."""

    def __init__(self, script):
        self.script = script
        self.calls = {}

    def __call__(self, key):
        n = self.calls.get(key, 0)
        self.calls[key] = n + 1
        answers = self.script[key]
        return answers[min(n, len(answers) - 1)]


def _clock():
    t = [T0]

    def now():
        t[0] = t[0] + dt.timedelta(seconds=1)
        return t[0]
    return now


def test_retry_policy_and_waits():
    waits = []
    rows = fetch_attempts(20, 2, ScriptedTransport(SCRIPT), 5, waits.append, _clock())
    assert [r["http_status"] for r in rows] == [429, 503, 200]
    assert waits == [3.0, 2.0]
    assert len({r["response_id"] for r in rows}) == 3


def test_no_retry_on_404_and_no_final_sleep():
    waits = []
    assert len(fetch_attempts(30, 3, ScriptedTransport(SCRIPT), 5, waits.append, _clock())) == 1
    assert waits == []
    rows = fetch_attempts(40, 4, ScriptedTransport(SCRIPT), 5, waits.append, _clock())
    assert len(rows) == 5 and all(r["http_status"] is None for r in rows)
    assert waits == [1.0, 2.0, 4.0, 8.0]


def test_malformed_retry_after_falls_back_to_backoff():
    waits = []
    rows = fetch_attempts(50, 5, ScriptedTransport(SCRIPT), 5, waits.append, _clock())
    assert [r["http_status"] for r in rows] == [200, 429, 200]
    assert waits == [1.0, 2.0]


def test_landed_rows_replay_to_outcomes(spark):
    requests = spark.createDataFrame(
        [(10, 1, 1, T0), (20, 1, 2, T0), (30, 1, 3, T0), (40, 1, 4, T0), (50, 2, 5, T0)],
        "request_id bigint, run_id bigint, movie_id bigint, requested_at timestamp")
    landed = land_responses(requests, ScriptedTransport(SCRIPT), num_partitions=3, sleep=lambda s: None)
    out = {r["request_id"]: r for r in replay_outcomes(requests, landed).collect()}
    assert out[10]["attempts"] == 1 and json.loads(out[10]["payload"])["title"] == "A"
    assert out[20]["attempts"] == 3 and out[20]["http_status"] == 200 and out[20]["wait_seconds"] == 5
    assert out[30]["attempts"] == 1 and out[30]["http_status"] == 404 and out[30]["payload"] is None
    assert out[40]["attempts"] == 5 and out[40]["http_status"] is None and out[40]["payload"] is None
    assert out[50]["attempts"] == 3 and json.loads(out[50]["payload"])["id"] == 5
    assert landed.select(F.count_distinct("response_id")).first()[0] == landed.count() == 13


def test_url_transport_pickles_without_opener():
    import pickle
    t = UrlTransport("https://service.invalid/3/movie", "made-up-key")
    t._opener = object()
    assert pickle.loads(pickle.dumps(t))._opener is None


def test_no_header_makes_the_fetcher_wait_for_ever():
    assert backoff_seconds(1, Reply(429, "", "1" + "0" * 400)) == LONGEST_WAIT_S and backoff_seconds(1, Reply(429, "", "7")) == 7.0
