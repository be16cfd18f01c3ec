"""Report how long the movie service takes to answer, hour by hour, as calls land.

A call is the first attempt of a request; nothing records when later ones
began. Requests and responses arrive in two streams, either side first. Each
micro-batch stores both as narrow rows in a folder of its own, and reading the
report joins them. No watermark is involved, so a response counts once however
late it lands, and as soon as its request is known.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import FETCH_REQUESTS_DDL, RESPONSES_DDL
from marquee.sources.parquet_io import path_exists, write_parquet_safe
from marquee.streaming import stream_path

CALLS = "calls"
_DDL = "response_id bigint, request_id bigint, at timestamp, batch int"


def start_response_time_stream(spark: SparkSession, requests: str, responses: str, store: str, max_files_per_trigger: int = 1, available_now: bool = True):
    """Start a stream that lands both sides' times under ``store``, which also keeps its progress."""
    def rows(path: str, ddl: str) -> DataFrame:
        return spark.readStream.schema(ddl).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)

    asked = rows(requests, FETCH_REQUESTS_DDL).select(F.lit(None).cast("bigint").alias("response_id"), "request_id", F.col("requested_at").alias("at"))
    answered = rows(responses, RESPONSES_DDL).filter("attempt = 1").select("response_id", "request_id", F.col("fetched_at").alias("at"))

    def land(batch: DataFrame, batch_id: int) -> None:
        write_parquet_safe(batch, os.path.join(store, CALLS, f"batch={batch_id:012d}"))

    writer = asked.unionByName(answered).writeStream.foreachBatch(land).option("checkpointLocation", os.path.join(store, "_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_response_times(spark: SparkSession, store: str, slow_seconds: float = 1.0) -> DataFrame:
    """``window_start`` (an hour in UTC), ``n_calls``, ``n_slow``, ``mean_seconds`` and ``max_seconds``."""
    path = os.path.join(store, CALLS)
    landed = spark.read.schema(_DDL).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _DDL)
    asked = landed.filter("response_id is null").groupBy("request_id").agg(F.min("at").alias("requested_at"))
    # Copies of a response are equal, so any one of them will do.
    calls = landed.filter("response_id is not null").dropDuplicates(["response_id"]).join(asked, "request_id")
    micros = F.unix_micros("at") - F.unix_micros("requested_at")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("at") / 3600) * 3600)
    timed = calls.select(hour.alias("window_start"), micros.alias("micros"))
    return timed.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if(F.col("micros") > slow_seconds * 1_000_000).alias("n_slow"),
        (F.sum("micros") / F.count(F.lit(1)) / 1_000_000).alias("mean_seconds"), (F.max("micros") / 1_000_000).alias("max_seconds"))


def drain_response_time_stream(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Run the stream until both tables are drained and read the report."""
    start_response_time_stream(spark, stream_path(tables_dir, "fetch_requests"), stream_path(tables_dir, "movie_responses"), store).awaitTermination()
    return read_response_times(spark, store)
