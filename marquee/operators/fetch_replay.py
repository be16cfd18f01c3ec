"""Fetch outcomes replayed from landed HTTP responses.

A fetcher lands every attempt it makes as a row (see
:mod:`marquee.sources.http_fetch`). These operators derive, per request,
how the call ended under the retry policy: at most five attempts, stop at
the first 200 whose body parses as JSON, stop at any 4xx other than 429,
otherwise the last attempt counts. Bodies are parsed to Variant once, next
to the scan, and carried as Variant afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON texts that carry no record: null, false, zero, "", {} and [].
EMPTY_JSON = r'^\s*(null|false|-?0+(\.0+)?([eE][+-]?[0-9]+)?|""|\{\s*\}|\[\s*\])\s*$'


def landed_attempts(responses: DataFrame, max_attempts: int = 5) -> DataFrame:
    """Counted attempts: each response_id once, attempt numbers 1..max.

    Rows are hash-partitioned by request_id first; copies of one response
    share its request, so the duplicate drop and the per-request aggregate
    that follows both reuse this one shuffle. The partition count is left to
    the session (and adaptive execution), not fixed here.
    """
    counted = responses.filter(F.col("attempt").between(1, max_attempts))
    return counted.repartition("request_id").dropDuplicates(["request_id", "response_id"])


def retry_wait(attempt: Column, status: Column, retry_after: Column) -> Column:
    """Seconds waited after an attempt: Retry-After on a 429 when all digits, else 2^(a-1)."""
    header = F.when((status == 429) & retry_after.rlike(r"^[0-9]+$"), retry_after.try_cast("bigint"))
    return F.coalesce(header, F.pow(F.lit(2), attempt - 1).cast("bigint"))


def parse_body(body: Column) -> Column:
    """A body as Variant; NULL unless all of it is one JSON value.

    The parser ignores text after a value. Parsed as the first of two array
    elements, a body with anything after its value leaves no second one.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"end"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == F.lit("end")) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def replay_outcomes(requests: DataFrame, responses: DataFrame, max_attempts: int = 5) -> DataFrame:
    """One row per request: how its call ended.

    Columns: request_id, run_id, movie_id, requested_at, attempts, http_status,
    payload (the ending body's JSON text, NULL unless the call ended with a
    non-empty JSON body), payload_v (the same parsed to Variant),
    fetched_at (of the ending attempt), landed (any attempt landed),
    retries and wait_seconds (back-off before the ending attempt).
    """
    # Of repeated keys in an object the last counts, as for the fetcher; Spark has only a session setting for it.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    status = F.col("http_status")
    # Only 200 bodies are parsed, once; the Variant of the ending attempt is
    # carried along so later stages need not parse the payload again.
    att = landed_attempts(responses, max_attempts).withColumn(
        "_v", F.when(status == 200, parse_body(F.col("body"))))
    ok200 = F.col("_v").isNotNull()
    terminal = ok200 | (status.between(400, 499) & (status != 429))
    has_record = ok200 & ~F.coalesce(F.col("body").rlike(EMPTY_JSON), F.lit(False))
    a = F.col("attempt")
    flagged = att.select(
        "request_id", "attempt", "http_status", "fetched_at",
        F.when(has_record, F.col("body")).alias("_payload"),
        F.when(has_record, F.col("_v")).alias("_payload_v"),
        F.when(terminal, a).otherwise(F.lit(1000) - a).alias("_end_key"),
        retry_wait(a, status, F.col("retry_after")).alias("_wait"),
    )
    aggs = [F.min_by(F.struct("attempt", "http_status", "fetched_at", "_payload", "_payload_v"),
                     F.col("_end_key")).alias("_end")]
    for k in range(1, max_attempts + 1):
        aggs.append(F.count_if(a == k).alias(f"_c{k}"))
        aggs.append(F.sum(F.when(a == k, F.col("_wait"))).alias(f"_w{k}"))
    per_request = flagged.groupBy("request_id").agg(*aggs)
    end = F.col("_end.attempt")
    attempts = F.lit(0)
    wait = F.lit(0).cast("bigint")
    for k in range(1, max_attempts + 1):
        attempts = attempts + F.when(F.lit(k) <= end, F.col(f"_c{k}")).otherwise(0)
        wait = wait + F.when(F.lit(k) < end, F.coalesce(F.col(f"_w{k}"), F.lit(0))).otherwise(0)
    outcome = per_request.select(
        "request_id",
        attempts.cast("int").alias("attempts"),
        F.col("_end.http_status").alias("http_status"),
        F.col("_end._payload").alias("payload"),
        F.col("_end._payload_v").alias("payload_v"),
        F.col("_end.fetched_at").alias("fetched_at"),
        wait.alias("wait_seconds"),
    )
    joined = requests.join(outcome, "request_id", "left")
    return joined.select(
        "request_id", "run_id", "movie_id", "requested_at",
        F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
        "http_status", "payload", "payload_v", "fetched_at",
        F.col("attempts").isNotNull().alias("landed"),
        F.greatest(F.coalesce(F.col("attempts"), F.lit(0)) - 1, F.lit(0)).alias("retries"),
        F.coalesce(F.col("wait_seconds"), F.lit(0).cast("bigint")).alias("wait_seconds"),
    )


def is_object(v: Column, path: str = "$") -> Column:
    """True when the Variant value at ``path`` is a JSON object."""
    return F.try_variant_get(v, path, "struct<>").isNotNull()


def lacks_credits(payload: Column) -> Column:
    """True for a movie payload (as Variant) whose ``credits`` is missing or not an object."""
    return is_object(payload) & ~is_object(payload, "$.credits")


def backfill(outcomes: DataFrame, credit_outcomes: DataFrame) -> DataFrame:
    """Complete payloads lacking an inline ``credits`` object from the credits endpoint.

    Input: replayed movie outcomes and replayed credits outcomes (both from
    :func:`replay_outcomes`). Output: one row per request with a payload
    whose credits are usable: request_id, run_id, movie_id, fetched_at,
    backfilled, payload (JSON text) and payload_v (the same as Variant).
    Requests needing credits that the credits endpoint did not supply are
    dropped. Payloads that are not JSON objects pass unchanged, for the
    validator to reject.
    """
    fetched = outcomes.filter(F.col("payload").isNotNull()).withColumnRenamed("payload_v", "_v")
    p = F.col("_v")
    credits = credit_outcomes.filter(F.col("payload").isNotNull()).select(
        "request_id", F.col("payload_v").alias("_credits"))
    j = fetched.withColumn("_needs", lacks_credits(p)).join(credits, "request_id", "left")
    kept = j.filter(~F.col("_needs") | F.col("_credits").isNotNull())
    entries = F.try_variant_get(p, "$", "map<string,variant>")
    merged = F.to_variant_object(F.map_concat(F.map_filter(entries, lambda k, _: k != F.lit("credits")),
                                              F.create_map(F.lit("credits"), F.col("_credits"))))
    out = kept.withColumn("payload_v", F.when(F.col("_needs"), merged).otherwise(p))
    text = F.when(F.col("_needs"), F.to_json("payload_v")).otherwise(F.col("payload"))
    return out.select("request_id", "run_id", "movie_id", "fetched_at",
                      F.col("_needs").alias("backfilled"), text.alias("payload"), "payload_v")


def status_counts(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Landed attempts per run and HTTP status, each response_id once."""
    landed = (responses.select("response_id", "request_id", "http_status")
                       .repartition("request_id")
                       .dropDuplicates(["request_id", "response_id"]))
    j = landed.join(requests.select("request_id", "run_id"), "request_id")
    return j.groupBy("run_id", "http_status").agg(F.count(F.lit(1)).alias("attempts"))

