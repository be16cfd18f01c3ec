"""Fetch movie records from the REST service and land every attempt as a row.

The fetcher is the one step that has to run Python on executors: it makes
network calls. Keys are spread over partitions, every partition opens one
client session, and every HTTP attempt becomes a row in the landed-response
schema (``RESPONSES_DDL``). Deciding how each request ended is left to
:mod:`marquee.operators.fetch_replay`, which works on the stored rows, so
no later action calls the service again.

Retry policy: at most ``max_attempts`` attempts per key. A 200 with a body
that parses as JSON ends the call, and so does any 4xx other than 429. A 429
waits ``Retry-After`` seconds when the header is all digits. Every other
failure (5xx, timeouts, undecodable bodies, a malformed header) waits
``2^(attempt-1)`` seconds. Nothing waits after the last attempt.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.schemas import RESPONSES_DDL

# Upper bound on attempts per key, used to derive a unique response id.
ATTEMPT_SLOTS = 16

# A service that asks for more patience than this, in seconds, is asked again anyway.
LONGEST_WAIT_S = 3600.0


@dataclass(frozen=True)
class Reply:
    """One HTTP answer; ``status`` is None when the call timed out."""

    status: int | None
    body: str | None
    retry_after: str | None = None


class UrlTransport:
    """Calls ``<base_url>/<key><suffix>?api_key=...`` with one opener per partition.

    Instances are picklable; the opener is created lazily on the executor.
    Error messages never include the key or the query string.
    """

    def __init__(self, base_url: str, api_key: str, suffix: str = "", params: dict[str, str] | None = None,
                 timeout_s: float = 15.0):
        self.base_url = base_url.rstrip("/")
        self.api_key = api_key
        self.suffix = suffix
        self.params = dict(params or {})
        self.timeout_s = timeout_s
        self._opener = None

    def __getstate__(self):
        state = dict(self.__dict__)
        state["_opener"] = None
        return state

    def __call__(self, key: int) -> Reply:
        if self._opener is None:
            self._opener = urllib.request.build_opener()
        query = urllib.parse.urlencode({"api_key": self.api_key, **self.params})
        url = f"{self.base_url}/{int(key)}{self.suffix}?{query}"
        try:
            with self._opener.open(url, timeout=self.timeout_s) as resp:
                return Reply(resp.status, resp.read().decode("utf-8", "replace"), resp.headers.get("Retry-After"))
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace") if err.fp else ""
            return Reply(err.code, body, err.headers.get("Retry-After") if err.headers else None)
        except (OSError, http.client.HTTPException):
            return Reply(None, None, None)


#: Characters of bodies that a task holds before it passes them on.
HELD_CHARS = 8_000_000


def movie_transport(base_url: str, api_key: str, timeout_s: float = 15.0) -> UrlTransport:
    """The movie endpoint with credits inlined."""
    return UrlTransport(base_url, api_key, params={"append_to_response": "credits"}, timeout_s=timeout_s)


def credits_transport(base_url: str, api_key: str, timeout_s: float = 15.0) -> UrlTransport:
    return UrlTransport(base_url, api_key, suffix="/credits", timeout_s=timeout_s)


def _parses(body: str | None) -> bool:
    if body is None:
        return False
    def refuse(word: str):
        raise ValueError(f"{word} is not JSON")

    try:
        # Numbers stay text: only their form matters here, and very long ones are valid.
        json.loads(body, parse_constant=refuse, parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return False
    return True


def backoff_seconds(attempt: int, reply: Reply) -> float:
    """Wait after a failed ``attempt`` (1-based) under the retry policy; no wait is longer than LONGEST_WAIT_S."""
    header = reply.retry_after or ""
    if reply.status == 429 and header.isascii() and header.isdigit():
        return min(float(header), LONGEST_WAIT_S)
    return float(2 ** (attempt - 1))


def ends_call(reply: Reply) -> bool:
    if reply.status == 200 and _parses(reply.body):
        return True
    return reply.status is not None and 400 <= reply.status < 500 and reply.status != 429


def fetch_attempts(request_id: int, movie_id: int, transport: Callable[[Any], Reply], max_attempts: int,
                   sleep: Callable[[float], None], now: Callable[[], dt.datetime], key: Any = None) -> list[dict]:
    """Every attempt of one request as landed-response rows; the transport gets ``key``, or else the movie id."""
    rows = []
    for attempt in range(1, max_attempts + 1):
        reply = transport(movie_id if key is None else key)
        fetched = now()
        rows.append({
            "response_id": request_id * ATTEMPT_SLOTS + attempt, "request_id": request_id, "movie_id": movie_id,
            "attempt": attempt, "http_status": reply.status, "retry_after": reply.retry_after,
            "fetched_at": fetched, "landed_at": fetched, "body": reply.body,
        })
        if ends_call(reply) or attempt == max_attempts:
            break
        sleep(backoff_seconds(attempt, reply))
    return rows


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def land_responses(requests: DataFrame, transport: Callable[[Any], Reply], max_attempts: int = 5,
                   num_partitions: int | None = None, sleep: Callable[[float], None] = time.sleep,
                   now: Callable[[], dt.datetime] = _utc_now, key_col: str = "movie_id") -> DataFrame:
    """Fetch every request of ``requests`` (request_id, movie_id) and return its attempts.

    Requests are hash-spread over ``num_partitions`` tasks, and each task
    calls the service serially through its own transport. This caps
    concurrency, and therefore the request rate, at the partition count.
    Spark may rerun a task, so store the result (for example with
    :func:`marquee.sources.parquet_io.write_parquet_safe`) before it is used
    more than once. The attempt rows of a rerun task then replace those of
    the failed one.

    The transport is called with the value of ``key_col``, for services that
    need more than the movie id to find a record.
    """
    if max_attempts >= ATTEMPT_SLOTS:
        raise ValueError(f"max_attempts must be below {ATTEMPT_SLOTS}")
    keys = requests.select("request_id", "movie_id", F.col(key_col).alias("key"))
    if num_partitions:
        keys = keys.repartition(num_partitions, "request_id")
    schema = pa.schema([
        ("response_id", pa.int64()), ("request_id", pa.int64()), ("movie_id", pa.int64()),
        ("attempt", pa.int32()), ("http_status", pa.int32()), ("retry_after", pa.string()),
        ("fetched_at", pa.timestamp("us", tz="UTC")), ("landed_at", pa.timestamp("us", tz="UTC")),
        ("body", pa.string()),
    ])

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for i in range(batch.num_rows):
                request_id, movie_id, key = (batch.column(c)[i].as_py() for c in ("request_id", "movie_id", "key"))
                landed = fetch_attempts(request_id, movie_id, transport, max_attempts, sleep, now, key)
                rows.extend(landed)
                size += sum(len(row["body"] or "") for row in landed)
                if size > HELD_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return keys.mapInArrow(fetch_partition, RESPONSES_DDL)
